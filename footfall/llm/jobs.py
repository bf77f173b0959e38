"""Corpus jobs of ``(spark, folder) -> DataFrame`` over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (html_text, lexical_search, licenses, near_copies, near_duplicates, packing,
                          quality_classifier, quality_rules, sentence_pieces, suffix_dedup, toxicity, vector_search)
from footfall.llm.storage import fold, read_table, stored


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of each document; its source and language are the directories it lies in."""
    path = F.concat_ws("/", F.coalesce("source", F.lit("")), F.coalesce("lang", F.lit("")), F.col("doc_id").cast("string"))
    return licenses.scan_licenses(read_table(spark, folder, "documents"), path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 50-byte strings that smaller ids hold."""
    cut = suffix_dedup.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", *[F.col(f"__{c}").alias(c) for c in ("n_bytes", "n_removed", "n_spans")],
                      F.sha2("__kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from four of five folds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _scores(toxicity.with_toxicity(docs, model, "score"), held_out)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word n-grams."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return sentence_pieces.with_pieces(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, folder, "pages")
    return html_text.with_main_text(pages, html_text.fit_tag_weights(pages))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from two of three folds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality_classifier.fit_quality(docs, read_table(spark, folder, "labels").filter(~held_out))
    return _scores(quality_classifier.with_quality(docs, model, column="score"), held_out)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-level counts of each document and the verdict of the adaptive quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.quality_report(docs, stored(quality_rules.with_measures(docs).drop("text"), "measures"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their two-word shingles, one of each kept."""
    found = near_copies.near_copies(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def _scores(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
