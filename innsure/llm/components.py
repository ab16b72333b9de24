"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """`node` and `component` (its smallest node) for every end of a link.

    `links` has the columns `a` and `b`. In turn, all larger neighbours of a node, then all
    smaller ones, are linked to its smallest neighbour instead, until each component is a star.
    The number of links never grows. Each round is written to a folder of its own in `folder`,
    which must be new and shared, so that a lost executor costs no earlier round.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def relinked(from_node: DataFrame, all_larger: bool) -> DataFrame:
        least = from_node.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = from_node.join(least, "a")
        if all_larger:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.select("b", "least").union(least.select("a", "least")).toDF("a", "b").where("a != b")

    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    state, turn = None, 0
    while True:
        large = relinked(now.union(now.select("b", "a")), True).distinct()
        turn += 1
        now = stored(relinked(large, False).distinct(), str(turn))
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()
