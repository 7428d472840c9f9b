"""Mix sources to target weights: hash-random order in each source, cut at the exact word budget, repeated in epochs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.llm.common import LAST_KEY, WORD, budget_cuts, read, saved, slice_bits, text_or_empty

MIX_SEED = 20
BROADCAST_SOURCES = 50_000  # up to so many rows, one per source, are sent to every task instead of shuffling documents by source


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _per_source(rows: DataFrame) -> DataFrame:
    """The one-row-per-source side of a join, broadcast if it is known to be small."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_SOURCES else rows


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"), _order_key(seed))


def _order_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id").alias("key")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Share all words over the sources by weight, no source above `max_repeats` times its size.

    sizes: `source`, `source_size`; one row per source. Sources take the given
    weights in code-point order (null last), starting again when they run out.
    Sources are sorted by the level at which they reach their limit. Walking up,
    those that the common level passes stop at their limit and the rest share
    what remains; running sums over this one-row-per-source table give the level.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = Window.orderBy("reach", "group").rowsBetween(Window.unboundedPreceding, -1)
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    levels = (
        sizes.withColumn("group", number)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("group") % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * float(max_repeats))
        .withColumn("reach", F.col("limit") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
        .withColumn("level", F.min(F.when(F.col("reach") >= F.col("level"), F.struct("reach", "group", "level"))).over(everything)["level"])
    )
    return levels.select("group", "source", "source_size",
                         F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix_plan(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """One row per source: its target, its whole passes, and the key at which the last, partial pass stops.

    sized: `source`, `key` and `size` per document.
    """
    per_source = saved(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights, max_repeats))
    rows = sized.join(_per_source(per_source.select("group", F.col("source").alias("_s"))), F.col("source").eqNullSafe(F.col("_s")))
    plan = per_source.withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
    budgets = plan.select("group", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long").alias("budget"))
    cuts = budget_cuts(rows.select("group", "key", F.col("size").alias("amount")), budgets, slice_bits(sized.count()))
    return saved(plan.join(cuts, "group").withColumn("cut", F.coalesce("cut", F.lit(LAST_KEY))))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(_per_source(plan.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _partial(size: str) -> Column:
    """Words taken from a document at the cut; rows that share its key share what is left."""
    return F.when(F.col("key") == F.col("cut"), F.expr(f"{size} * left div greatest(tied, 1)")).otherwise(0)


def words_taken(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                seed: int = MIX_SEED) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    docs: `doc_id`, `text`, `source`; other columns are ignored. Null text counts
    as empty, null source is a source of its own, and an empty table gives an
    empty result. A document's place in the order depends on its id and the seed
    alone, so reruns agree; repeated ids share one place. The taken words of a
    source add up to its target, rounded to a word: the one document at the cut
    is taken in part.
    """
    sized = saved(_sized(docs, seed))
    taken = F.col("passes") * F.col("size") + F.when(F.col("key") < F.col("cut"), F.col("size")).otherwise(_partial("size"))
    return _with_plan(sized, mix_plan(sized, weights, max_repeats)).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                    seed: int = MIX_SEED) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, with its own columns.

    Documents stay whole: the one at a source's cut is taken if at least half of
    it fits. The plan holds one row per source, so texts are read once more but
    never shuffled.
    """
    plan = mix_plan(saved(_sized(docs, seed)), weights, max_repeats)
    # The plan's columns are held in one struct under a name of its own, away from the document's columns.
    held = plan.select(F.struct(*plan.columns).alias("_plan"))
    key = F.xxhash64(F.lit(seed), "doc_id")
    at_cut = (key == F.col("_plan.cut")) & (2 * F.col("_plan.left") >= F.col("_plan.tied"))
    copies = F.col("_plan.passes") + ((key < F.col("_plan.cut")) | at_cut).cast("long")
    return (
        docs.join(_per_source(held), F.col("source").eqNullSafe(F.col("_plan.source")))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*docs.columns)
    )


def mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix weighted 1, 2, 3, … by source takes from every document."""
    return words_taken(read(spark, base_dir, "documents", "doc_id", "text", "source"))
