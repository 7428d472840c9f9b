"""Incremental jobs with Structured Streaming.

Each job reads captured files as a stream (the file source remembers, in its
checkpoint, which files it has processed, so a restarted job repeats nothing),
and handles every micro-batch with `foreachBatch`: the batch's outputs are
written to `<out>/<table>/batch_id=<n>` with overwrite, so a micro-batch that
is replayed after a failure replaces its own output instead of adding to it.
Readers fold the per-batch outputs (distinct keys, latest per key), so a row
delivered twice changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry.functions.json import keep_last_of_repeated_keys
from harvestry.operators import detail as D
from harvestry.session import shared_dir
from harvestry.sinks.files import read_if_there
from harvestry.sources import list_pages as lp

PAGE_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.IntegerType()), T.StructField("run_id", T.IntegerType()),
    T.StructField("pass_no", T.IntegerType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
])
CAPTURE_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()), T.StructField("catalog_id", T.IntegerType()),
    T.StructField("id_registro", T.LongType()), T.StructField("run_id", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("html", T.StringType()),
])


def file_stream(spark: SparkSession, folder: str, glob: str, schema: T.StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files of `folder` matching `glob`, read as a stream."""
    keep_last_of_repeated_keys(spark)
    r = spark.readStream.schema(schema).format("parquet").option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.load(folder)


def _write_batch(df: DataFrame, out: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(out, table, f"batch_id={batch_id}"))


def _read_batches(spark: SparkSession, out: str, table: str, schema: T.StructType) -> DataFrame:
    written = read_if_there(spark, os.path.join(out, table))
    if written is None:
        return spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())]))
    return written


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    q.awaitTermination()


ITEM_LOG_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.IntegerType()), T.StructField("run_id", T.IntegerType()),
    T.StructField("pass_no", T.IntegerType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("item_no", T.IntegerType()),
    T.StructField("id_registro", T.LongType()),
] + [T.StructField(c, T.StringType()) for c in lp.ATTRIBUTE_COLUMNS[:7]]
    + [T.StructField("id_ccdi", T.IntegerType()), T.StructField("region", T.IntegerType())])


def run_list_ingest_stream(spark: SparkSession, folder: str, glob: str, out: str, checkpoint: str,
                           max_files: int | None = None) -> None:
    """Incremental list ingest: typed items appended to the item log, invalid
    responses and untypable items to dead letters, per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        resp = lp.responses(batch).drop("body")
        resp.persist()
        try:
            bad = resp.where(~F.col("valid")).select(*lp.RESPONSE_KEY, "http_status", "reason")
            _write_batch(bad, out, "invalid_responses", batch_id)
            occ = lp.item_occurrences(resp)
            items = occ.where(F.col("reject_reason").isNull()).drop("reject_reason", "item")
            _write_batch(items, out, "items", batch_id)
            rej = occ.where(F.col("reject_reason").isNotNull()).select(
                *lp.ITEM_KEY, F.col("reject_reason").alias("reason"), F.to_json("item").alias("raw_item"))
            _write_batch(rej, out, "item_rejects", batch_id)
        finally:
            resp.unpersist()

    _run(file_stream(spark, folder, glob, PAGE_SCHEMA, max_files), handle, checkpoint)


def read_stream_inventory(spark: SparkSession, out: str) -> DataFrame:
    """Distinct ids per run with their first pass, from the item log (repeats fold away)."""
    items = _read_batches(spark, out, "items", ITEM_LOG_SCHEMA)
    return items.groupBy("catalog_id", "run_id", "id_registro").agg(F.min("pass_no").alias("first_pass"))


LATEST_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.IntegerType()), T.StructField("id_registro", T.LongType()),
    T.StructField("best", T.StructType([T.StructField("captured_at", T.TimestampType()),
                                        T.StructField("capture_id", T.LongType()),
                                        T.StructField("run_id", T.IntegerType())])),
    T.StructField("captures", T.LongType()),
])


def run_capture_intake_stream(spark: SparkSession, folder: str, glob: str, out: str, checkpoint: str,
                              max_files: int | None = None) -> None:
    """Incremental detail intake: per micro-batch, the latest usable capture and
    usable count of each record (a partial), and dead letters for the rest.
    No watermark: a capture that lands days late still counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = D.usable(F.col("http_status"), F.col("html"))
        failed = (F.col("http_status") != 200) | F.col("html").isNull()
        b = batch.withColumn("_ok", F.coalesce(ok, F.lit(False))).withColumn("_transport", failed).drop("html")
        b.persist()
        try:
            part = b.where("_ok").groupBy("catalog_id", "id_registro").agg(
                F.max(F.struct("captured_at", "capture_id", "run_id")).alias("best"),
                F.count(F.lit(1)).alias("captures"))
            _write_batch(part, out, "latest_partials", batch_id)
            dead = b.where(~F.col("_ok")).select(
                F.lit("detail").alias("source"), "catalog_id", "run_id", "id_registro",
                F.concat(F.lit("capture "), F.col("capture_id").cast("string")).alias("reference"),
                F.when(F.col("_transport"), F.lit("transport")).otherwise(F.lit("too_short")).alias("phase"),
                F.col("captured_at").alias("created_at"))
            _write_batch(dead, out, "dead_letters", batch_id)
        finally:
            b.unpersist()

    _run(file_stream(spark, folder, glob, CAPTURE_SCHEMA, max_files), handle, checkpoint)


def read_capture_latest(spark: SparkSession, out: str) -> DataFrame:
    parts = _read_batches(spark, out, "latest_partials", LATEST_SCHEMA)
    agg = parts.groupBy("catalog_id", "id_registro").agg(F.max("best").alias("best"),
                                                        F.sum("captures").cast("bigint").alias("captures"))
    return agg.select("catalog_id", "id_registro", F.col("best.capture_id").alias("capture_id"),
                      F.col("best.run_id").alias("run_id"), F.col("best.captured_at").alias("captured_at"),
                      "captures")


def run_detail_stream(spark: SparkSession, folder: str, glob: str, out: str, checkpoint: str,
                      max_files: int | None = None) -> None:
    """Incremental detail extraction: each micro-batch's usable captures are
    parsed and validated; records and dead letters are appended per batch."""
    from harvestry.plans.details import DetailInputs, detail_records, stored_records

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = D.usable(F.col("http_status"), F.col("html"))
        src = batch.where(ok).select("capture_id", "html")
        di = DetailInputs(spark, folder)
        di.__dict__["captures"] = batch
        di.__dict__["parsed_source"] = src
        rec = detail_records(di)
        keys = batch.select("capture_id", "catalog_id", "id_registro", "run_id", "captured_at")
        _write_batch(stored_records(di, rec, *RECORD_FIELDS), out, "records", batch_id)
        parsed_bad = rec.where(F.col("status") != "ok").select("capture_id", F.col("status").alias("phase"))
        unusable = batch.where(~ok).select("capture_id", F.when(F.col("http_status") != 200, F.lit("transport"))
                                           .when(F.col("html").isNull(), F.lit("transport"))
                                           .otherwise(F.lit("too_short")).alias("phase"))
        dead = parsed_bad.unionByName(unusable).join(keys, "capture_id")
        _write_batch(dead, out, "dead_letters", batch_id)

    _run(file_stream(spark, folder, glob, CAPTURE_SCHEMA, max_files), handle, checkpoint)


RECORD_FIELDS = D.HEADER_FIELDS + D.GENERAL_FIELDS + ["latitud_sede", "longitud_sede", "altitud_sede"]
RECORD_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()), T.StructField("catalog_id", T.IntegerType()),
    T.StructField("id_registro", T.LongType()), T.StructField("run_id", T.IntegerType()),
    T.StructField("captured_at", T.TimestampType()),
] + [T.StructField(c, T.StringType()) for c in ["encabezado_json", "datos_generales_json", *RECORD_FIELDS]])


def read_stream_records(spark: SparkSession, out: str) -> DataFrame:
    """Detail records from the per-batch log; a capture seen in several batches counts once."""
    recs = _read_batches(spark, out, "records", RECORD_SCHEMA)
    cols = [c for c in recs.columns if c != "batch_id"]
    return recs.groupBy("capture_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("r")).select("r.*")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
