"""Connected components of a link graph, by repeated Spark joins that turn every component into a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import saved

SALTS = 8


def _to_least(links: DataFrame) -> DataFrame:
    """Links of `a` to every `b`, with the least of `a` and its neighbours as `least`.

    The minimum is aggregated before the shuffle, and its row is repeated for
    `SALTS` join keys, so that a node with very many links is spread over tasks.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return links.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(least, ["a", "salt"])


def with_least(members: DataFrame, value: str) -> DataFrame:
    """`members` with `component_id`, the least `value` of all rows with their `component`.

    Salted like the links above, so that a component with very many rows is spread over tasks.
    """
    least = members.groupBy("component").agg(F.min(value).alias("component_id"))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return members.withColumn("salt", F.pmod(F.xxhash64(value), F.lit(SALTS)).cast("int")).join(least, ["component", "salt"]).drop("salt")


def components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Rows (`node`, `component`) for every node of `links` (`a`, `b`); the component is its least node.

    Each round first ties a node's larger neighbours to its least neighbour, then
    its smaller ones; the links left at the end join every node to its
    component's least node. The number of rounds grows with the logarithm of the
    longest chain. Self-links and repeated links are allowed; an empty table
    gives an empty result.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    mark = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = saved(small.filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
