"""Shared helpers: table readers, lineage cuts and hash-ordered budget cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.session import shared_dir, table_path

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

LAST_KEY = (1 << 63) - 1


def read(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def saved(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def slice_bits(rows: int, rows_per_slice: int = 50_000) -> int:
    """Bits of the hash key that name a slice: at least 64 slices, and more as the rows grow."""
    return max(6, (max(rows, 1) // rows_per_slice).bit_length())


def budget_cuts(rows: DataFrame, budgets: DataFrame, bits: int) -> DataFrame:
    """Where a budget ends in each group when its rows are taken in key order.

    rows: `group` (int), `key` (long, evenly hashed) and `amount` (long).
    budgets: `group` and `budget` (long), one row per group.
    Returns per group `cut` (the first key that no longer fits whole, or null if
    every row fits), `left` (what remains of the budget there) and `tied` (the
    amount of all rows with that key).

    The top bits of the key split each group into slices that follow the key
    order. Sums per slice find the slice in which the budget ends; only the rows
    of that slice are sorted, so a group with most of the rows costs no more
    than any other.
    """
    sliced = rows.withColumn("slice", F.shiftright("key", 64 - bits))
    before = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        sliced.groupBy("group", "slice").agg(F.sum("amount").alias("total"))
        .withColumn("before", F.coalesce(F.sum("total").over(before), F.lit(0)))
        .join(budgets, "group")
        .filter((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("total") > F.col("budget")))
        .select("group", "slice", (F.col("budget") - F.col("before")).alias("room"))
    )
    # Rows with equal keys share one frame, so they are taken or cut together.
    upto = Window.partitionBy("group", "slice").orderBy("key")
    cut = (
        sliced.join(ends, ["group", "slice"])
        .withColumn("upto", F.sum("amount").over(upto))
        .withColumn("tied", F.sum("amount").over(Window.partitionBy("group", "slice", "key")))
        .filter(F.col("upto") > F.col("room"))
        .groupBy("group")
        .agg(F.min(F.struct("key", (F.col("room") - F.col("upto") + F.col("tied")).alias("left"), "tied")).alias("at"))
        .select("group", F.col("at.key").alias("cut"), "at.left", "at.tied")
    )
    return budgets.select("group").join(cut, "group", "left")
