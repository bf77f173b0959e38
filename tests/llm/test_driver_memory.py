"""Joins of tables that grow with the corpus keep them out of Spark's driver."""

from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.near_duplicates import near_duplicates


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_nothing_is_broadcast(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("one two three four five six seven eight nine "), (F.col("id") % 20).cast("string")).alias("text"))
    assert "Broadcast" not in plan(near_duplicates(docs, threshold=0.5))
    chain = spark.range(20).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert "Broadcast" not in plan(found)
    assert {r.root for r in found.collect()} == {0}
