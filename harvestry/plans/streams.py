"""Plans that run the incremental jobs over a folder of captured tables.

Each call runs the job to completion (`availableNow`) in a fresh folder under
the session's checkpoint folder and returns the folded result; running the job
again on the same folders processes only files it has not seen.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from harvestry.streaming import jobs


def stream_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    run = jobs.new_run_folder(spark, "list-ingest")
    jobs.run_list_ingest_stream(spark, base_dir, "catalog_pages*.parquet", os.path.join(run, "out"),
                                os.path.join(run, "checkpoint"))
    return jobs.read_stream_inventory(spark, os.path.join(run, "out"))


def stream_capture_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    run = jobs.new_run_folder(spark, "capture-intake")
    jobs.run_capture_intake_stream(spark, base_dir, "detail_pages*.parquet", os.path.join(run, "out"),
                                   os.path.join(run, "checkpoint"))
    return jobs.read_capture_latest(spark, os.path.join(run, "out"))


def stream_details(spark: SparkSession, base_dir: str) -> DataFrame:
    run = jobs.new_run_folder(spark, "detail-extract")
    jobs.run_detail_stream(spark, base_dir, "detail_pages*.parquet", os.path.join(run, "out"),
                           os.path.join(run, "checkpoint"))
    return jobs.read_stream_records(spark, os.path.join(run, "out"))
