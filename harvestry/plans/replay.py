"""Replay of a catalogue's runs over one growing detail store."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.plans import jobs
from harvestry.plans.common import ListInputs
from harvestry.plans.harvest import RECORD, extract_pending
from harvestry.session import shared_dir
from harvestry.sinks.files import append_new, read_if_there
from harvestry.sources.tables import DETAIL_PAGES, read_table

RUN = ["catalog_id", "run_id"]
IN_RUN = RUN + ["id_registro"]


def replay_runs(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """What every run listed, already had, extracted and left open, had the runs been harvested one after the other.

    A record enters the store in the first run that lists it and has an accepted capture of it, unless an earlier harvest
    stored it. That run follows from the order of its captures, so all runs are replayed at once, and pages taken after it
    are hardly ever parsed. Written under `out`, which later replays share: the item log and quarantines of the list
    ingest, `details` (grows; nothing in it is replaced) and `dead_letters` of the captures that were tried and rejected.
    """
    shared_dir(spark)
    li = ListInputs(spark, base_dir)
    jobs.log_items(li, out)
    listed = li.union.select(*IN_RUN).checkpoint(eager=True)
    store = os.path.join(out, "details")
    kept, known = read_if_there(spark, store), li.stored.distinct()
    have = known if kept is None else known.union(kept.select(*RECORD))
    pending = listed.join(have, RECORD, "left_anti").checkpoint(eager=True)
    found, rejected = extract_pending(spark, base_dir, pending, order=("run_id", "captured_at", "capture_id"))
    append_new(found, store, RECORD)

    entered = spark.read.parquet(store).select(*RECORD, F.col("run_id").alias("entered"))
    tried = rejected.join(entered, RECORD, "left").where(F.col("entered").isNull() | (F.col("run_id") <= F.col("entered")))
    tried.drop("entered").write.mode("overwrite").parquet(os.path.join(out, "dead_letters"))

    captured = read_table(spark, base_dir, DETAIL_PAGES, IN_RUN).distinct().withColumn("captured", F.lit(True))
    state = (F.when(F.col("stored") | (F.col("entered") < F.col("run_id")), "known").when(F.col("entered") == F.col("run_id"), "extracted")
             .when(F.col("captured"), "failed").otherwise("untried"))
    states = (listed.join(known.withColumn("stored", F.lit(True)), RECORD, "left").join(entered, RECORD, "left")
              .join(captured, IN_RUN, "left").select(*RUN, state.alias("state")))
    names = ["known", "extracted", "failed", "untried"]
    counts = states.groupBy(*RUN).agg(F.count(F.lit(1)).alias("listed"), *[F.count_if(F.col("state") == n).alias(n) for n in names])
    runs = li.response_facts.where("valid").select(*RUN).distinct()
    status = (F.when(F.col("known") + F.col("extracted") == F.col("total_items"), "ok")
              .when(F.col("listed") == F.col("total_items"), "missing_details").otherwise("incomplete_index"))
    return (runs.join(li.totals.select(*RUN, "total_items"), RUN, "left").join(counts, RUN, "left")
            .na.fill(0, ["total_items", "listed", *names])
            .select(*RUN, "total_items", "listed", *names, status.alias("status")))


def harvest_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run's counts after a replay into a new folder beside the checkpoints."""
    return replay_runs(spark, base_dir, os.path.join(shared_dir(spark), f"replay-{uuid4().hex}"))
