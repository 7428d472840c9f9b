"""Plans over the capture log, the stored details and the key/value log
that need no HTML parsing: capture health, recaptures, stored values, meta."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.functions.json import read_json, read_json_object
from harvestry.functions.text import digits_to_int
from harvestry.operators import detail as D
from harvestry.sources.tables import DETAIL_PAGES, META_ENTRIES, STORED_DETAILS, read_table

RECORD = ["catalog_id", "id_registro"]
RUN = ["catalog_id", "run_id"]


def hot_record_captures(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k records captured most often, with failures and runs.

    Counts are partial aggregates (map-side combined), so the record captured
    again and again costs one partial row per task; the top-k is a distributed
    TakeOrderedAndProject before the final ranking of k rows.
    """
    caps = read_table(spark, base_dir, DETAIL_PAGES, ["catalog_id", "id_registro", "run_id", "http_status", "html"])
    failed = (F.col("http_status") != 200) | F.col("html").isNull()
    agg = caps.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("captures"), F.count_if(failed).alias("failed"),
                                    F.count_distinct("run_id").alias("runs"))
    order = [F.col("captures").desc(), F.col("catalog_id").asc(), F.col("id_registro").asc()]
    top = agg.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *RECORD, "captures", "failed", "runs")


def save_html_switch(spark: SparkSession, base_dir: str, keep_html: bool = True) -> DataFrame:
    """Stored capture rows, with the raw page kept or dropped by switch."""
    caps = read_table(spark, base_dir, DETAIL_PAGES, ["capture_id", "catalog_id", "id_registro", "captured_at",
                                                       "http_status", "html"])
    ok = caps.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    html = F.col("html") if keep_html else F.lit(None).cast("string")
    return ok.select("capture_id", "catalog_id", "id_registro", "captured_at", html.alias("html"))


def capture_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    caps = read_table(spark, base_dir, DETAIL_PAGES, ["catalog_id", "run_id", "captured_at", "landed_at"])
    delay_us = F.unix_micros("landed_at") - F.unix_micros("captured_at")
    return caps.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(delay_us > 3600 * 1_000_000).alias("late_hour"),
        F.count_if(delay_us > 86400 * 1_000_000).alias("late_day"),
        F.max(F.floor(delay_us / 1_000_000)).cast("bigint").alias("max_delay_s"))


def recapture_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records captured more than once. Distinct pages are counted on a SHA-256
    of the page, so the shuffle moves 32 bytes per capture instead of the page."""
    caps = read_table(spark, base_dir, DETAIL_PAGES, ["catalog_id", "id_registro", "captured_at", "http_status", "html"])
    agg = caps.groupBy(*RECORD).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_if(D.usable(F.col("http_status"), F.col("html"))).alias("usable"),
        F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"),
        F.count_distinct(F.sha2("html", 256)).alias("distinct_html"))
    return agg.where(F.col("captures") >= 2)


def run_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    from harvestry.plans.details import capture_validation

    st = capture_validation(spark, base_dir).select("capture_id", "status")
    caps = read_table(spark, base_dir, DETAIL_PAGES, ["capture_id", "catalog_id", "run_id"])
    j = caps.join(st, "capture_id")
    per = j.groupBy(*RUN, "status").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy(*RUN).agg(
        F.sum("n").cast("bigint").alias("processed"),
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n"))), F.lit(0)).cast("bigint").alias("accepted"),
        F.map_from_entries(F.filter(F.collect_list(F.struct("status", "n")), lambda x: x["status"] != "ok"))
        .alias("by_reason"))
    return agg.select(*RUN, "processed", "accepted", (F.col("processed") - F.col("accepted")).alias("rejected"),
                      "by_reason")


def stored_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored details with header and general objects parsed (null when not a JSON object)."""
    sd = read_table(spark, base_dir, STORED_DETAILS, ["id_registro", "catalog_id", "scraped_at", "header_json",
                                                      "general_json"])

    def obj(c):
        return read_json_object(F.col(c))

    return sd.withColumn("h", obj("header_json")).withColumn("g", obj("general_json"))


def json_text(v, key: str):
    """Value of a key of a JSON object as text: strings as they are, other values as compact JSON."""
    item = F.variant_get(v, f"$.{key}", "variant")
    as_str = F.try_variant_get(v, f"$.{key}", "string")
    t = F.schema_of_variant(item)
    return F.when(item.isNull() | F.is_variant_null(item), F.lit("")) \
        .when(t == "STRING", as_str).otherwise(F.to_json(item))


def parse_int_text(spark: SparkSession, base_dir: str) -> DataFrame:
    sv = stored_values(spark, base_dir).where(F.col("g").isNotNull())
    raw = json_text(F.col("g"), "poblacion_total_estimada")
    return sv.select("id_registro", raw.alias("raw")).withColumn("value", digits_to_int("raw"))


def population_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna sketches, merged across tasks) per state name."""
    sv = stored_values(spark, base_dir).where(F.col("g").isNotNull() & F.col("h").isNotNull())
    rows = sv.select(json_text(F.col("h"), "entidad_federativa").alias("entidad_federativa"),
                     digits_to_int(json_text(F.col("g"), "poblacion_total_estimada")).alias("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("entidad_federativa").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("entidad_federativa", "n", F.col("q")[0].cast("bigint").alias("q25"),
                      F.col("q")[1].cast("bigint").alias("q50"), F.col("q")[2].cast("bigint").alias("q75"))


def meta_latest(meta: DataFrame) -> DataFrame:
    """Latest entry per (catalog_id, k) by set_at then entry_id, with the entry count."""
    order = F.struct("set_at", "entry_id")
    agg = meta.groupBy("catalog_id", "k").agg(F.max_by(F.struct("v", "set_at", "entry_id"), order).alias("l"),
                                              F.count(F.lit(1)).alias("entries"))
    return agg.select("catalog_id", "k", F.col("l.v").alias("v"), F.col("l.set_at").alias("set_at"),
                      F.col("l.entry_id").alias("entry_id"), "entries")


def meta_get(spark: SparkSession, base_dir: str) -> DataFrame:
    meta = read_table(spark, base_dir, META_ENTRIES, ["entry_id", "catalog_id", "k", "v", "set_at"])
    latest = meta_latest(meta)
    parsed = read_json(F.col("v"))
    # Compact rendering that keeps key order: white space outside string literals removed.
    compact = F.regexp_replace(F.trim(F.col("v")), '("(?:[^"\\\\]++|\\\\.)*+")|\\s++', "$1")
    return latest.select("catalog_id", "k", F.when(parsed.isNotNull(), compact).alias("value"),
                         parsed.isNotNull().alias("readable"), "set_at", "entries")


def last_completed_page(spark: SparkSession, base_dir: str) -> DataFrame:
    meta = read_table(spark, base_dir, META_ENTRIES, ["entry_id", "catalog_id", "k", "v", "set_at"])
    latest = meta_latest(meta.where(F.col("k") == "last_completed_page"))
    parsed = read_json(F.col("v"))
    page = F.when(F.schema_of_variant(parsed) == "BIGINT", F.try_variant_get(parsed, "$", "int"))
    return latest.select("catalog_id", page.alias("page"), "set_at")


# Reference SQL (DuckDB, tables registered as views under their names), used by
# the tests as an independent statement of what each plan returns.

CAPTURE_LATENESS_SQL = """
SELECT catalog_id, run_id, count(*) AS captures,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(captured_at) > 3600000000) AS late_hour,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(captured_at) > 86400000000) AS late_day,
       max(floor((epoch_us(landed_at) - epoch_us(captured_at)) / 1000000))::BIGINT AS max_delay_s
FROM detail_pages GROUP BY catalog_id, run_id
"""

RECAPTURE_REPORT_SQL = """
SELECT catalog_id, id_registro, count(*) AS captures,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL
                        AND length(regexp_replace(html, '^\\s+|\\s+$', '', 'g')) >= 100) AS usable,
       min(captured_at) AS first_at, max(captured_at) AS last_at, count(DISTINCT html) AS distinct_html
FROM detail_pages GROUP BY catalog_id, id_registro HAVING count(*) >= 2
"""

HOT_RECORD_CAPTURES_SQL = """
SELECT (row_number() OVER (ORDER BY captures DESC, catalog_id, id_registro))::INT AS rank,
       catalog_id, id_registro, captures, failed, runs
FROM (SELECT catalog_id, id_registro, count(*) AS captures,
             count(*) FILTER (WHERE http_status <> 200 OR html IS NULL) AS failed,
             count(DISTINCT run_id) AS runs
      FROM detail_pages GROUP BY catalog_id, id_registro)
QUALIFY rank <= 10
"""

SAVE_HTML_SWITCH_SQL = """
SELECT capture_id, catalog_id, id_registro, captured_at, html
FROM detail_pages WHERE http_status = 200 AND html IS NOT NULL
"""

LAST_COMPLETED_PAGE_SQL = """
SELECT catalog_id,
       CASE WHEN json_type(try_cast(v AS JSON)) IN ('UBIGINT', 'BIGINT') THEN try_cast(v AS INTEGER) END AS page,
       set_at
FROM meta_entries WHERE k = 'last_completed_page'
QUALIFY row_number() OVER (PARTITION BY catalog_id ORDER BY set_at DESC, entry_id DESC) = 1
"""

META_GET_SQL = """
SELECT catalog_id, k, CASE WHEN try_cast(v AS JSON) IS NOT NULL THEN json(v) END AS value,
       try_cast(v AS JSON) IS NOT NULL AS readable, set_at, entries
FROM (SELECT *, count(*) OVER (PARTITION BY catalog_id, k) AS entries FROM meta_entries)
QUALIFY row_number() OVER (PARTITION BY catalog_id, k ORDER BY set_at DESC, entry_id DESC) = 1
"""

PARSE_INT_TEXT_SQL = """
WITH g AS (
  SELECT id_registro, try_cast(general_json AS JSON) AS j FROM stored_details),
r AS (
  SELECT id_registro,
         CASE WHEN json_type(j, '$.poblacion_total_estimada') IS NULL
                   OR json_type(j, '$.poblacion_total_estimada') = 'NULL' THEN ''
              WHEN json_type(j, '$.poblacion_total_estimada') = 'VARCHAR'
                   THEN json_extract_string(j, '$.poblacion_total_estimada')
              ELSE json_extract(j, '$.poblacion_total_estimada')::VARCHAR END AS raw
  FROM g WHERE json_type(j) = 'OBJECT')
SELECT id_registro, raw,
       CASE WHEN regexp_replace(raw, '[^0-9]', '', 'g') = '' THEN 0
            ELSE regexp_replace(raw, '[^0-9]', '', 'g')::BIGINT END AS value
FROM r
"""

# A capture is usable when its status is 200 and its page, trimmed of white
# space at both ends, has at least 100 characters.
_USABLE_SQL = """http_status = 200 AND html IS NOT NULL
  AND length(regexp_replace(html, '^[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}]+|[\\s\\x{0b}\\x{1c}-\\x{1f}\\x{85}\\x{a0}]+$', '', 'g')) >= 100"""

STREAM_CAPTURE_LATEST_SQL = """
SELECT catalog_id, id_registro, arg_max(capture_id, (captured_at, capture_id)) AS capture_id,
       arg_max(run_id, (captured_at, capture_id)) AS run_id, max(captured_at) AS captured_at, count(*) AS captures
FROM detail_pages WHERE """ + _USABLE_SQL + """
GROUP BY catalog_id, id_registro
"""
