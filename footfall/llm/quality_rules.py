"""Quality rules with thresholds learned from the corpus itself.

Every document is measured with built-in column functions. Mergeable quantile
sketches per language and source describe what is usual there, and documents
far above the usual range of their group and language are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Compared measures, each with the least distance above the upper quartile that counts as unusual.
#: The distance keeps a group whose documents are all alike from rejecting small deviations.
MEASURES = {"symbol_share": 0.05, "repeat_share": 0.3, "dup_line_share": 0.5, "capital_share": 0.3, "word_length": 6.0}

#: A group of this many usual documents counts half for its own limit, and half its language does.
HALF_ROWS = 100

_FACTS = "__quality"  # one struct column, so that no column of the documents is touched


def with_measures(docs: DataFrame) -> DataFrame:
    """Add a struct column of counts and shares for each text; a null text has no words.

    Repeated three-word windows are found by sorting 64-bit values that hold a
    window's hash in the upper bits and its position in the lower ones, so a
    text of n words costs n log n however often it repeats itself.
    """
    text = F.coalesce("text", F.lit(""))
    df = docs.withColumn("__words", F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""))
    df = df.withColumn("__lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SEPARATORS)) != ""))
    n = F.size("__words")
    # Enough bits for a position; at least one, as shifts take their distance modulo 64.
    df = df.withColumn("__bits", F.length(F.bin(n.cast("long"))).cast("int"))
    word = lambda i: F.get("__words", i)
    window = lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))
    packed = F.transform(F.sequence(F.lit(0), n - 3), lambda i: _shift_left(
        _shift_right(window(i), F.col("__bits")), F.col("__bits")).bitwiseOR(i.cast("long")))
    df = df.withColumn("__windows", F.when(n >= 3, F.sort_array(packed)).otherwise(F.array().cast("array<bigint>")))
    same = lambda a, b: F.coalesce(_shift_right(a.bitwiseXOR(b), F.col("__bits")) == 0, F.lit(False))
    repeated = F.filter("__windows", lambda w, i: same(w, F.element_at("__windows", F.when(i > 0, i)))
                        | same(w, F.get("__windows", i + 1)))
    df = df.withColumn("__repeats", F.sort_array(F.transform(
        repeated, lambda w: w.bitwiseAND(_shift_left(F.lit(1).cast("bigint"), F.col("__bits")) - 1))))
    covered = F.aggregate(
        "__repeats", F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-3).cast("bigint").alias("last")),
        lambda s, at: F.struct((s["words"] + F.least(F.lit(3).cast("bigint"), at - s["last"])).alias("words"),
                               at.alias("last")))["words"]
    facts = {
        "n_words": n.cast("bigint"),
        "word_chars": F.length(F.array_join("__words", "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "n_repeat_words": covered,
        "n_lines": F.size("__lines").cast("bigint"),
        "n_capitals": (F.length(text) - F.length(F.translate(text, CAPITALS, ""))).cast("bigint"),
    }
    # A generator is a step that filters are never pushed through. Without it, a filter on
    # the facts would repeat the word-level expressions inside its own lambdas.
    return (df.select("*", F.explode(F.array(F.struct(*[c.alias(k) for k, c in facts.items()]))).alias(_FACTS))
            .drop("__words", "__lines", "__bits", "__windows", "__repeats"))


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, bits)


def base_failed() -> Column:
    """Too few words, or more than half of them inside repeated three-word windows."""
    f = F.col(_FACTS)
    return (f["n_words"] < 50) | (100 * f["n_repeat_words"] > 50 * f["n_words"])


def _measure(name: str) -> Column:
    f = F.col(_FACTS)
    share = {"symbol_share": ("n_symbols", "word_chars"), "repeat_share": ("n_repeat_words", "n_words"),
             "dup_line_share": ("n_dup_lines", "n_lines"), "capital_share": ("n_capitals", "word_chars"),
             "word_length": ("word_chars", "n_words")}[name]
    return F.coalesce(f[share[0]] / F.nullif(f[share[1]], F.lit(0)), F.lit(0.0))


def limits(measured: DataFrame, spread: float = 3.0) -> DataFrame:
    """Upper limits of every measure per language and source.

    Sketches of the groups merge into sketches of the languages and of the
    corpus. A limit lies ``spread`` interquartile ranges above the upper
    quartile. A language's limit is at most the median of its sources' limits, so
    that one large source of junk cannot raise it. A group may exceed its
    language's limit by the measure's least distance and never falls below it.
    The fewer documents a group has, the closer its limit is to that of its
    language, and likewise a language's to that of the corpus, except for word
    length, which depends on the script. A null language or source is a group of
    its own.
    """
    usual = measured.filter(~base_failed())

    def limit(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return high + F.greatest(spread * (high - low), F.lit(MEASURES[name]))

    groups = usual.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(_measure(m)).alias(m) for m in MEASURES])
    groups = groups.select("*", *[limit(m).alias(f"{m}_own") for m in MEASURES])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES],
              *[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {m}_own)").alias(f"{m}_middle") for m in MEASURES]]
    shared = lambda m: F.least(limit(m), F.col(f"{m}_middle"))
    corpus = groups.agg(*merged).select(*[shared(m).alias(f"{m}_all") for m in MEASURES])
    own_part = F.col("n") / (F.col("n") + HALF_ROWS)  # grows smoothly, so one more document shifts a limit slightly
    blend = lambda own, shared: shared + own_part * (own - shared)
    languages = groups.groupBy("lang").agg(*merged).crossJoin(F.broadcast(corpus)).select(
        "lang", *[(shared(m) if m == "word_length" else blend(shared(m), F.col(f"{m}_all"))).alias(f"{m}_lang")
                  for m in MEASURES])
    per_group = groups.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), "n", *[f"{m}_own" for m in MEASURES])
    bounded = lambda m: blend(F.greatest(f"{m}_lang", F.least(F.col(f"{m}_own"), F.col(f"{m}_lang") + MEASURES[m])), F.col(f"{m}_lang"))
    table = per_group.join(languages, F.col("__lang").eqNullSafe(F.col("lang"))).select(
        "__lang", "__source", F.struct(*[bounded(m).alias(m) for m in MEASURES]).alias("__limits"))
    return stored(table, "limits")


def judged(measured: DataFrame, limit_table: DataFrame) -> DataFrame:
    """Add ``__kept``: the base rules hold and no measure exceeds its group's limit.

    The limits are a stored table, so Spark knows their size and broadcasts them
    when they are small. Then no text is shuffled, however large a source is.
    """
    joined = measured.join(limit_table, measured["lang"].eqNullSafe(F.col("__lang"))
                           & measured["source"].eqNullSafe(F.col("__source")), "left")
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.coalesce(_measure(m) <= F.col("__limits")[m], F.lit(True))
    return joined.withColumn("__kept", ~base_failed() & usual)


def keep_usual(docs: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their own columns.

    Repeated rows are judged alike. An empty table stays empty. Texts are
    measured once: the limits and the verdicts both read the stored measures.
    The documents may have any other columns.
    """
    rows = docs.select(F.struct("*").alias("document"), "text", "lang", "source")
    measured = stored(with_measures(rows).drop("text"), "measures")
    return judged(measured, limits(measured)).filter("__kept").select("document.*")


def quality_report(docs: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Counts and verdict per document: one row for each input row."""
    measured = measured if measured is not None else with_measures(docs.select("doc_id", "text", "lang", "source"))
    f = F.col(_FACTS)
    return judged(measured, limits(measured)).select(
        "doc_id", *[f[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"), F.col("__kept").alias("kept"))
