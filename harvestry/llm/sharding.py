"""Deal documents into equal shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.llm.common import LAST_KEY, budget_cuts, read, saved, slice_bits, text_or_empty

# Copies of each hub's target row: documents of one hub meet it in that many join keys.
SALTS = 16

# Room beyond an equal share while documents move, as others still leave; the final slots even it out.
SLACK = 0.5


def _mixed_key(hub: Column, own: Column) -> Column:
    """Order that keeps a hub's documents together, yet can be split inside a hub."""
    low = (1 << 24) - 1
    return hub.bitwiseAND(F.lit(~low)).bitwiseOR(own.bitwiseAND(F.lit(low)))


def propagate(nodes: DataFrame, shards: int, rows: int, rounds: int) -> DataFrame:
    """Move linked documents towards the shard that holds most of their neighbours, within its quota.

    nodes: `hub`, `own` and `place` (long hashes), `linked` (boolean) and a first `shard`.
    Neighbours are documents of one hub. In each round a hub picks, among shards
    with room for more linked documents, the one with most of its members; its
    other members ask to move there and are let in, by `place`, until the quota
    is full. What a full shard turns away chooses anew in the next round.
    """
    quota = int(rows * (1 + SLACK) / shards)
    bits = slice_bits(rows)
    for _ in range(rounds):
        linked = nodes.filter("linked")
        held = {r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()}  # one row per shard
        room = {s: quota - held.get(s, 0) for s in range(shards)}
        if not held or not any(v > 0 for v in room.values()):
            return nodes
        budgets = nodes.sparkSession.createDataFrame([(s, max(v, 0)) for s, v in room.items()], "group int, budget long")
        target = (
            linked.groupBy("hub", "shard").count()
            .filter(F.col("shard").isin([s for s, v in room.items() if v > 0]))
            .groupBy("hub").agg(F.max_by("shard", F.struct("count", F.xxhash64("hub", "shard"))).alias("target"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        )
        full = [s for s, v in room.items() if v <= 0]
        asking = saved(
            nodes.withColumn("salt", F.pmod("own", F.lit(SALTS)).cast("int")).join(target, ["hub", "salt"], "left").drop("salt")
            # A member of a full shard stays: its shard is already this hub's or another's home.
            .withColumn("target", F.when(F.col("linked") & (F.col("shard") != F.col("target"))
                                         & ~F.col("shard").isin(full or [-1]), F.col("target")))
        )
        moves = asking.filter("target is not null").select(
            F.col("target").alias("group"), F.col("place").alias("key"), F.lit(1).cast("long").alias("amount"))
        cuts = {r["group"]: r["cut"] for r in budget_cuts(moves, budgets, bits).collect()}  # one row per shard
        limit = F.element_at(F.create_map(*[F.lit(x) for s in range(shards) for x in (s, LAST_KEY if cuts[s] is None else cuts[s])]),
                             F.col("target"))
        enters = F.col("target").isNotNull() & (F.col("place") <= limit - 1)
        nodes = asking.withColumn("shard", F.when(enters, F.col("target")).otherwise(F.col("shard"))).drop("target")
        if moves.isEmpty():
            return nodes
    return nodes


def _even_slots(nodes: DataFrame, shards: int, rows: int) -> DataFrame:
    """Final shard and slot: counts differ by one at most, whatever the propagation left.

    Documents stand in one order: by shard, and inside it linked ones between two
    halves of the unlinked. Equal cuts of that order shift unlinked documents over
    shard borders first. Positions come from counts per slice and row numbers
    inside a slice, so no task sorts a whole shard.
    """
    zone = F.when(F.col("linked"), 1).otherwise(F.when(F.col("own") < 0, 0).otherwise(2))
    sliced = saved(nodes.withColumn("zone", zone).withColumn("slice", F.shiftright("place", 64 - slice_bits(rows))))
    counts = sliced.groupBy("shard", "zone", "slice").count()
    before = Window.partitionBy("shard").orderBy("zone", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counts.groupBy("shard").agg(F.sum("count").alias("n"))
        .select("shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)),
                                    F.lit(0)).alias("start"))
    )
    offsets = counts.withColumn("offset", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count").join(starts, "shard")
    inside = F.row_number().over(Window.partitionBy("shard", "zone", "slice").orderBy("place", "doc_id", "text_crc32"))
    base, longer = rows // shards, rows % shards
    at, edge = F.col("at"), longer * (base + 1)
    return (
        sliced.withColumn("inside", inside).join(offsets, ["shard", "zone", "slice"])
        .withColumn("at", F.col("start") + F.col("offset") + F.col("inside") - 1)
        .withColumn("shard", F.when(at < edge, F.floor(at / (base + 1))).otherwise(longer + F.floor((at - edge) / max(base, 1))).cast("int"))
        .withColumn("slot", F.when(at < edge, at % (base + 1)).otherwise((at - edge) % max(base, 1)).cast("long"))
    )


def balanced_shards(docs: DataFrame, shards: int = 24, rounds: int = 6) -> DataFrame:
    """Every document's shard and its slot there; documents of equal text count as linked.

    docs: `doc_id`, `text`; other columns are ignored. Null text counts as empty.
    Shard sizes differ by one document at most. Groups larger than a shard's quota
    fill one shard after another. Repeated rows are dealt like different ones; an
    empty table gives an empty result.
    """
    text = text_or_empty()
    facts = saved(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("hub"), F.xxhash64(F.lit(7), "doc_id").alias("own")))
    rows = facts.count()
    # A hub larger than a slice is ordered by its members' own hashes, which spread it over all slices.
    small = F.col("count") <= rows >> slice_bits(rows)
    hubs = (facts.groupBy("hub").count().filter("count > 1")
            .select("hub", F.lit(True).alias("linked"), small.alias("small"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    nodes = saved(
        facts.withColumn("salt", F.pmod("own", F.lit(SALTS)).cast("int")).join(hubs, ["hub", "salt"], "left").drop("salt")
        .withColumn("linked", F.coalesce("linked", F.lit(False)))
        .withColumn("place", F.when(F.col("small"), _mixed_key(F.col("hub"), F.col("own"))).otherwise(F.col("own"))).drop("small")
        .withColumn("shard", F.pmod(F.xxhash64("own"), F.lit(shards)).cast("int")))
    return _even_slots(propagate(nodes, shards, rows, rounds), shards, rows)


def shard_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of equal count, equal texts kept together."""
    dealt = balanced_shards(read(spark, base_dir, "documents", "doc_id", "text"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
