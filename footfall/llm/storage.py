"""Intermediate tables in the cluster's shared folder, and small table helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import work_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new folder of the shared work root and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    steps before the table. The write's shuffle files are of no use afterwards
    and are removed when it ends.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before) if before is not None else spark.conf.unset(_CLEANUP)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled documents as ``doc_id, text, label``.

    The rows are those with the smallest hash of the id, so the choice repeats
    and does not depend on row order. Only ids and labels are broadcast, at
    most ``max_rows`` of them.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fold(doc_id, folds: int):
    """Stable fold number of a document id: CRC-32 of its text modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
