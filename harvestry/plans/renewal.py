"""Details judged and renewed by what later pages say."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.text import norm_space, slug
from harvestry.plans import details as P
from harvestry.plans import exports
from harvestry.plans.harvest import RECORD, STALE_FIELDS, run_harvest
from harvestry.session import shared_dir, ship_package
from harvestry.sources.tables import STORED_DETAILS, read_table

FIELDS = [f for names in STALE_FIELDS.values() for f in names]


def _entries(part: str, parsed: str, fixed: dict[str, Column]) -> Column:
    """The keys of one stored object as entries: `fixed` ones by their given text, all others as they stand."""
    def entry(field: Column, text: Column, json: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), field.alias("field"), text.alias("value"), json.alias("json"))

    def filled(json: Column) -> Column:
        return F.when(json.isin('""', "null", "[]", "{}"), "").otherwise(json)

    others = F.map_filter(F.col(parsed).cast("map<string,variant>"), lambda k, v: ~k.isin(*fixed))
    own = [entry(F.lit(f), text, F.to_json(F.variant_get(parsed, f"$.{f}", "variant"))) for f, text in fixed.items()]
    return F.concat(F.array(*own), F.transform(F.map_entries(others), lambda e: entry(e["key"], filled(F.to_json(e["value"])), F.to_json(e["value"]))))


def newest_values(sources: DataFrame) -> DataFrame:
    """Per record, object and key, the newest value that is not empty, and what the stored detail has.

    sources: the record, `at`, `capture_id` (null for the stored detail) and `entries`. An aggregate that Spark starts within
    each task, so a record captured again and again is no burden, and the order in which captures landed doesn't matter.
    """
    rows = sources.select(*RECORD, "at", "capture_id", F.inline("entries"))
    turn = F.when(F.col("value") != "", F.struct("at", F.coalesce("capture_id", F.lit(-1))))
    agg = rows.groupBy(*RECORD, "part", "field").agg(
        F.max_by(F.struct("value", "json", "at", "capture_id"), turn).alias("new"),
        F.max(F.when(F.col("capture_id").isNull(), F.col("value"))).alias("stored_value"))
    return agg.where(F.col("new").isNotNull()).select(*RECORD, "part", "field", "new.*", "stored_value")


def renewed_store(values: DataFrame) -> DataFrame:
    """The newest values as a detail store: one row per record with both objects as JSON, dated by its newest value."""
    def text(part: str) -> Column:
        pair = F.concat(F.to_json(F.col("field").cast("variant")), F.lit(":"), F.col("json"))
        pairs = F.sort_array(F.collect_list(F.when(F.col("part") == part, pair)))
        return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}")).alias(part)

    return values.groupBy(*RECORD).agg(F.max("at").alias("scraped_at"), *map(text, STALE_FIELDS))


def renew_details(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Write the renewed detail store as `stored_details.parquet` under `out`; return its main fields with their origin.

    A newer page that lacks a value doesn't erase it. The store keeps all keys of both objects, by the same rule, in the form
    of the earlier harvest's store, so a later harvest can start from it.
    """
    shared_dir(spark)
    di = P.DetailInputs(spark, base_dir, only_usable=True)
    captured = P.stored_records(di, P.counted_records(di), *FIELDS).select(
        *RECORD, F.col("captured_at").alias("at"), "capture_id", F.col("encabezado_json").alias("header_json"),
        F.col("datos_generales_json").alias("general_json"), *FIELDS)
    stored = read_table(spark, base_dir, STORED_DETAILS, [*RECORD, "scraped_at", "header_json", "general_json"])

    def source(rows: DataFrame, value) -> DataFrame:
        entries = [_entries(part, parsed, {f: value(parsed, f) for f in names})
                   for (part, names), parsed in zip(STALE_FIELDS.items(), ("H", "G"))]
        return exports.with_objects(rows).select(*RECORD, "at", "capture_id", F.concat(*entries).alias("entries"))

    before = stored.withColumnRenamed("scraped_at", "at").withColumn("capture_id", F.lit(None).cast("bigint"))
    values = newest_values(source(captured, lambda parsed, f: F.col(f)).union(
        source(before, lambda parsed, f: exports.json_text(F.col(parsed), f)))).checkpoint(eager=True)
    renewed_store(values).write.mode("overwrite").parquet(os.path.join(out, f"{STORED_DETAILS}.parquet"))
    changed = F.coalesce(F.col("stored_value") != F.col("value"), F.lit(False))
    return values.where(F.col("field").isin(FIELDS)).select(
        *RECORD, "field", "value", F.col("at").alias("as_of"), "capture_id", changed.alias("changed"))


def refreshed_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest known value of every record's main fields, after renewing the store into a new folder beside the checkpoints."""
    return renew_details(spark, base_dir, os.path.join(shared_dir(spark), f"renewed-{uuid4().hex}"))


# Where the list and the detail page name the same thing.
COMPARED = {"nombre_comunidad": "nombre_comunidad", "pueblo_indigena": "pueblo", "entidad_federativa": "entidad_federativa",
            "municipio": "municipio"}


def conflicting_fields(catalogue: DataFrame) -> DataFrame:
    """Fields in which a record's detail names something else than the list; case and accents don't matter.

    catalogue: harvested records with `header_json`, which holds the detail's header fields.
    """
    ship_package(catalogue.sparkSession)
    rows = exports.with_objects(catalogue).select(*RECORD, "source", "capture_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("list_value"), exports.json_text(F.col("H"), key).alias("detail_value"))
        for name, key in COMPARED.items()])))
    both = rows.where((norm_space("list_value") != "") & (norm_space("detail_value") != ""))
    differing = both.where(slug(F.col("list_value")) != slug(F.col("detail_value")))
    found = differing.groupBy(*RECORD).agg(
        F.collect_list(F.struct("field", "list_value", "detail_value", "source", "capture_id")).alias("found"))
    return found.select(*RECORD, F.inline("found"), F.size("found").cast("bigint").alias("conflicts"))


def list_detail_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed records whose detail names another community, people, state or municipality, after a first harvest."""
    out = os.path.join(shared_dir(spark), f"harvest-{uuid4().hex}")
    run_harvest(spark, base_dir, out)
    return conflicting_fields(spark.read.parquet(os.path.join(out, "catalogue")).where("source <> 'none'"))
