"""Connected components of a large graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id of each connected component: one row ``id, root`` per linked id.

    ``edges`` has the columns ``a`` and ``b``. Every round merges each node into
    its smallest neighbour and keeps the edges between merged nodes, so star-
    shaped groups of any size need one round and long chains a few. Its tables
    grow with the graph and are small as files only, so none is broadcast.
    """
    steps = []
    edges = edges.filter(F.col("a") != F.col("b")).select("a", "b")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "id"),
                         "parents")
        steps.append(parents)
        left, right = (parents.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")).hint("merge") for c in ("a", "b"))
        edges = stored(edges.join(left, "a").join(right, "b").filter("a_root != b_root")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            break
    found = steps[0]
    for later in steps[1:]:
        found = (found.join(later.select(F.col("id").alias("root"), F.col("root").alias("next")).hint("merge"), "root", "left")
                 .select("id", F.coalesce("next", "root").alias("root")))
    return found
