"""Connected components of a link table, for links of any number.

Large-star / small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) as DataFrame joins and aggregates. Each round's links are written as
Parquet to the shared checkpoint folder, so the plan never grows and a lost executor only
repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (both.join(low, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst"))
    low = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = oriented.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = low.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node id) for every node that has a link.

    `edges` has bigint columns src and dst. Returns (node, component). Rounds go on until one
    leaves the link table as it was, row for row.
    """
    current = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "components")
    size = current.count()
    while size:
        before, size_before = current, size
        current = materialize(_small_star(_large_star(before)), "components")
        size = current.count()
        if size == size_before and current.join(before, ["src", "dst"], "left_anti").isEmpty():
            break
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    roots = labels.select(F.col("component").alias("src")).distinct().withColumn("component", F.col("src"))
    return labels.unionByName(roots).select(F.col("src").alias("node"), "component")
