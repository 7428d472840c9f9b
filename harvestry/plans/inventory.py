"""Plans over the list-service log: ingest, inventory, reconciliation, worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.functions.text import norm_space
from harvestry.operators import inventory as inv
from harvestry.plans.common import ListInputs
from harvestry.sources import list_pages as lp
from harvestry.sources.tables import DETAIL_PAGES, read_table

ITEM_COLUMNS = lp.ITEM_KEY + ["id_registro"] + lp.ATTRIBUTE_COLUMNS


def list_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed item log: one row per element of a valid response, copies removed."""
    return ListInputs(spark, base_dir).items.select(*ITEM_COLUMNS)


def ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, how many list responses were valid or invalid and how many items were accepted or rejected."""
    li = ListInputs(spark, base_dir)
    return inv.ingest_counts(li.response_facts.dropDuplicates(lp.RESPONSE_KEY),
                             li.occurrences.dropDuplicates(lp.ITEM_KEY))


def envelope_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every invalid list response with the first reason it fails."""
    r = ListInputs(spark, base_dir).response_facts.where(~F.col("valid"))
    return r.select(*lp.RESPONSE_KEY, "http_status", "reason").dropDuplicates(lp.RESPONSE_KEY)


def item_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dead letters for elements of valid responses that cannot be typed."""
    occ = ListInputs(spark, base_dir).occurrences.where(F.col("reject_reason").isNotNull())
    out = occ.select(*lp.ITEM_KEY, F.col("reject_reason").alias("reason"), F.to_json("item").alias("raw_item"))
    return out.dropDuplicates(lp.ITEM_KEY)


def totals_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    return ListInputs(spark, base_dir).totals


def inventory_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return ListInputs(spark, base_dir).union


def reconcile_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.reconcile_rounds(li.pages, li.union, li.totals)


def index_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.index_completeness(inv.reconcile_rounds(li.pages, li.union, li.totals), li.totals)


def drift_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.drift_check(ListInputs(spark, base_dir).response_facts)


def inventory_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ListInputs(spark, base_dir).latest


def vanished_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.vanished_ids(li.latest, li.runs)


def active_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return li.active.select(*inv.RECORD, *lp.ATTRIBUTE_COLUMNS)


def pending_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.pending_worklist(li.active, li.stored)


def pending_top_n(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.pending_top_n(inv.pending_worklist(li.active, li.stored), n)


def details_current(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.details_current(li.active, li.stored)


def global_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    captures = read_table(spark, base_dir, DETAIL_PAGES, ["catalog_id"])
    return inv.global_counts(li.items, li.active, li.stored, captures)


def final_status(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.final_status(li.active, li.stored, li.runs, li.totals)


def snapshot_facts(spark: SparkSession, base_dir: str, max_pages: int | None = None) -> DataFrame:
    """One facts row per run; `partial` marks a run limited to its first `max_pages` pages."""
    li = ListInputs(spark, base_dir, max_pages)
    return inv.snapshot_facts(li.pages, li.response_facts, li.union, li.totals, partial=max_pages is not None)


def inventory_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each record's list attributes, the runs in which it held, and why it ended."""
    li = ListInputs(spark, base_dir)
    return inv.inventory_history(li.raw_items, li.response_facts)


def pass_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records that a pass over the list missed although another pass of its run has them."""
    li = ListInputs(spark, base_dir)
    rejects = li.occurrences.where(F.col("reject_reason").isNotNull()).select(*lp.ITEM_KEY).distinct()
    return inv.pass_gaps(li.raw_items, li.response_facts, rejects)


def page_range(spark: SparkSession, base_dir: str, max_pages: int | None = None) -> DataFrame:
    """Every list item of a run's pages beside the facts of the run, marked partial when `max_pages` limits the pages."""
    items = ListInputs(spark, base_dir, max_pages).items.select(*lp.ITEM_KEY, "id_registro")
    facts = snapshot_facts(spark, base_dir, max_pages).select(
        *inv.RUN, "total_items", "total_pages", "current_ids", "partial", "complete")
    return items.join(facts, inv.RUN)


def failed_pages_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.failed_pages_top(ListInputs(spark, base_dir).response_facts, 10)


def attribute_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.attribute_changes(ListInputs(spark, base_dir).raw_items)


def homonym_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.homonym_groups(ListInputs(spark, base_dir).active, norm_space)


def state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    li = ListInputs(spark, base_dir)
    return inv.state_summary(li.active, li.stored)


def approx_ids_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return inv.approx_ids_by_state(ListInputs(spark, base_dir).raw_items)


def norm_space_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw community names with their white-space-collapsed form."""
    names = ListInputs(spark, base_dir).raw_items.select(F.col("nombre_comunidad").alias("raw")).distinct()
    return names.select("raw", norm_space("raw").alias("norm")).withColumn("changed", F.col("norm") != F.col("raw"))


# Reference SQL (DuckDB, tables registered as views under their names). The
# common part types list items the same way as `harvestry.sources.list_pages`.

ITEMS_CTE_SQL = """
WITH pages AS (
  SELECT DISTINCT catalog_id, run_id, pass_no, page_no, page_size, fetched_at, http_status, body FROM catalog_pages),
parsed AS (SELECT *, try_cast(body AS JSON) AS j FROM pages),
resp AS (
  SELECT *, CASE
    WHEN http_status <> 200 OR body IS NULL THEN 'transport'
    WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json'
    WHEN json_type(j, '$.success') IS NULL OR json_type(j, '$.success') = 'NULL'
      OR (json_type(j, '$.success') = 'BOOLEAN' AND NOT json_extract(j, '$.success')::BOOLEAN)
      OR (json_type(j, '$.success') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_extract(j, '$.success')::DOUBLE = 0)
      OR (json_type(j, '$.success') = 'VARCHAR' AND json_extract_string(j, '$.success') = '') THEN 'not_success'
    WHEN json_type(j, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'data_not_list'
  END AS reason,
  coalesce(CASE WHEN json_type(j, '$.totalItems') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.totalItems')::BIGINT
                WHEN json_type(j, '$.totalItems') = 'VARCHAR'
                THEN try_cast(regexp_extract(json_extract_string(j, '$.totalItems'), '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)
           END, 0) AS total_items,
  coalesce(CASE WHEN json_type(j, '$.totalPages') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$.totalPages')::BIGINT
                WHEN json_type(j, '$.totalPages') = 'VARCHAR'
                THEN try_cast(regexp_extract(json_extract_string(j, '$.totalPages'), '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT)
           END, 0) AS total_pages
  FROM parsed),
valid AS (SELECT * FROM resp WHERE reason IS NULL),
elems AS (
  SELECT catalog_id, run_id, pass_no, page_no, fetched_at, j,
         unnest(range(json_array_length(j, '$.data')::BIGINT)) AS item_no FROM valid),
raw_items AS (
  SELECT catalog_id, run_id, pass_no, page_no, fetched_at, item_no::INT AS item_no,
         json_extract(j, '$.data[' || item_no || ']') AS it FROM elems),
fields AS (
  SELECT *, json_type(it) AS t_item, json_type(it, '$.idRegistro') AS t_id,
         json_extract_string(it, '$.idRegistro') AS s_id,
         json_type(it, '$.idCcdi') AS t_c, json_extract_string(it, '$.idCcdi') AS s_c,
         json_type(it, '$.region') AS t_r, json_extract_string(it, '$.region') AS s_r
  FROM raw_items),
typed AS (
  SELECT *,
    CASE WHEN t_id IN ('UBIGINT', 'BIGINT') THEN try_cast(s_id AS BIGINT)
         WHEN t_id = 'DOUBLE' AND try_cast(s_id AS DOUBLE) = floor(try_cast(s_id AS DOUBLE)) THEN try_cast(try_cast(s_id AS DOUBLE) AS BIGINT)
         WHEN t_id = 'VARCHAR' THEN try_cast(regexp_extract(s_id, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) END AS id_registro,
    CASE WHEN t_c IS NULL OR t_c = 'NULL' OR (t_c = 'VARCHAR' AND s_c = '') OR (t_c = 'BOOLEAN' AND s_c = 'false')
              OR (t_c IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast(s_c AS DOUBLE) = 0) THEN 0
         WHEN t_c IN ('UBIGINT', 'BIGINT') THEN try_cast(s_c AS INTEGER)
         WHEN t_c = 'DOUBLE' AND try_cast(s_c AS DOUBLE) = floor(try_cast(s_c AS DOUBLE)) THEN try_cast(try_cast(s_c AS DOUBLE) AS INTEGER)
         WHEN t_c = 'VARCHAR' THEN try_cast(regexp_extract(s_c, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) END AS id_ccdi,
    CASE WHEN t_r IS NULL OR t_r = 'NULL' OR (t_r = 'VARCHAR' AND s_r = '') OR (t_r = 'BOOLEAN' AND s_r = 'false')
              OR (t_r IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND try_cast(s_r AS DOUBLE) = 0) THEN 0
         WHEN t_r IN ('UBIGINT', 'BIGINT') THEN try_cast(s_r AS INTEGER)
         WHEN t_r = 'DOUBLE' AND try_cast(s_r AS DOUBLE) = floor(try_cast(s_r AS DOUBLE)) THEN try_cast(try_cast(s_r AS DOUBLE) AS INTEGER)
         WHEN t_r = 'VARCHAR' THEN try_cast(regexp_extract(s_r, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS INTEGER) END AS region_v
  FROM fields),
judged AS (
  SELECT *, CASE WHEN t_item <> 'OBJECT' THEN 'not_object'
                 WHEN t_id IS NULL THEN 'missing_id'
                 WHEN id_registro IS NULL THEN 'bad_id'
                 WHEN id_ccdi IS NULL OR region_v IS NULL THEN 'bad_number' END AS reject_reason
  FROM typed),
items AS (
  SELECT catalog_id, run_id, pass_no, page_no, fetched_at, item_no, id_registro,
    coalesce(CASE WHEN json_type(it, '$.descripcionPuebloIndigena') = 'VARCHAR' THEN json_extract_string(it, '$.descripcionPuebloIndigena') WHEN json_type(it, '$.descripcionPuebloIndigena') <> 'NULL' THEN json_extract(it, '$.descripcionPuebloIndigena')::VARCHAR END, '') AS pueblo_indigena,
    coalesce(CASE WHEN json_type(it, '$.gralCedula') = 'VARCHAR' THEN json_extract_string(it, '$.gralCedula') WHEN json_type(it, '$.gralCedula') <> 'NULL' THEN json_extract(it, '$.gralCedula')::VARCHAR END, '') AS cedula,
    coalesce(CASE WHEN json_type(it, '$.gralNombreComunidad') = 'VARCHAR' THEN json_extract_string(it, '$.gralNombreComunidad') WHEN json_type(it, '$.gralNombreComunidad') <> 'NULL' THEN json_extract(it, '$.gralNombreComunidad')::VARCHAR END, '') AS nombre_comunidad,
    coalesce(CASE WHEN json_type(it, '$.cveEstado') = 'VARCHAR' THEN json_extract_string(it, '$.cveEstado') WHEN json_type(it, '$.cveEstado') <> 'NULL' THEN json_extract(it, '$.cveEstado')::VARCHAR END, '') AS cve_estado,
    coalesce(CASE WHEN json_type(it, '$.gralEntidadFederativa') = 'VARCHAR' THEN json_extract_string(it, '$.gralEntidadFederativa') WHEN json_type(it, '$.gralEntidadFederativa') <> 'NULL' THEN json_extract(it, '$.gralEntidadFederativa')::VARCHAR END, '') AS entidad_federativa,
    coalesce(CASE WHEN json_type(it, '$.cveMunicipio') = 'VARCHAR' THEN json_extract_string(it, '$.cveMunicipio') WHEN json_type(it, '$.cveMunicipio') <> 'NULL' THEN json_extract(it, '$.cveMunicipio')::VARCHAR END, '') AS cve_municipio,
    coalesce(CASE WHEN json_type(it, '$.gralMunicipio') = 'VARCHAR' THEN json_extract_string(it, '$.gralMunicipio') WHEN json_type(it, '$.gralMunicipio') <> 'NULL' THEN json_extract(it, '$.gralMunicipio')::VARCHAR END, '') AS municipio,
    id_ccdi, region_v AS region
  FROM judged WHERE reject_reason IS NULL),
latest_run AS (SELECT catalog_id, max(run_id) AS latest_run FROM valid GROUP BY catalog_id),
latest AS (
  SELECT * FROM (
    SELECT i.*, min(run_id) OVER w AS first_run, max(run_id) OVER w AS last_run,
           row_number() OVER (PARTITION BY catalog_id, id_registro
                              ORDER BY run_id DESC, fetched_at DESC, pass_no DESC, page_no DESC, item_no DESC) AS rn
    FROM items i WINDOW w AS (PARTITION BY catalog_id, id_registro)) WHERE rn = 1),
active AS (
  SELECT l.* FROM latest l JOIN latest_run r ON l.catalog_id = r.catalog_id AND l.last_run = r.latest_run),
totals AS (
  SELECT r.catalog_id, r.run_id, coalesce(t.total_items, 0) AS total_items, coalesce(t.total_pages, 0) AS total_pages,
         coalesce(t.total_items, 0) > 0 AND coalesce(t.total_pages, 0) > 0 AS ok
  FROM (SELECT DISTINCT catalog_id, run_id FROM pages) r
  LEFT JOIN (SELECT catalog_id, run_id, arg_min(total_items, fetched_at) AS total_items,
                    arg_min(total_pages, fetched_at) AS total_pages
             FROM valid WHERE pass_no = 0 AND page_no = 1 GROUP BY catalog_id, run_id) t
  ON r.catalog_id = t.catalog_id AND r.run_id = t.run_id)
"""

LIST_INGEST_SQL = ITEMS_CTE_SQL + "SELECT * FROM items"

ENVELOPE_VALIDATION_SQL = ITEMS_CTE_SQL + """
SELECT catalog_id, run_id, pass_no, page_no, fetched_at, http_status, reason FROM resp WHERE reason IS NOT NULL"""

ITEM_REJECT_REASONS_SQL = ITEMS_CTE_SQL + """
SELECT catalog_id, run_id, pass_no, page_no, fetched_at, item_no, reject_reason AS reason
FROM judged WHERE reject_reason IS NOT NULL"""

INVENTORY_UNION_SQL = ITEMS_CTE_SQL + """
SELECT catalog_id, run_id, id_registro, min(pass_no) AS first_pass, count(*) AS occurrences
FROM items GROUP BY catalog_id, run_id, id_registro"""

TOTALS_GUARD_SQL = ITEMS_CTE_SQL + "SELECT * FROM totals"

DRIFT_CHECK_SQL = ITEMS_CTE_SQL + """
SELECT catalog_id, run_id,
       arg_min(total_items, (fetched_at, pass_no, page_no)) AS first_items,
       arg_min(total_pages, (fetched_at, pass_no, page_no)) AS first_pages,
       arg_max(total_items, (fetched_at, pass_no, page_no)) AS last_items,
       arg_max(total_pages, (fetched_at, pass_no, page_no)) AS last_pages,
       arg_min(total_items, (fetched_at, pass_no, page_no)) <> arg_max(total_items, (fetched_at, pass_no, page_no))
       OR arg_min(total_pages, (fetched_at, pass_no, page_no)) <> arg_max(total_pages, (fetched_at, pass_no, page_no))
       AS drifted
FROM valid GROUP BY catalog_id, run_id"""

INVENTORY_LATEST_SQL = ITEMS_CTE_SQL + """
SELECT catalog_id, id_registro, pueblo_indigena, cedula, nombre_comunidad, cve_estado, entidad_federativa,
       cve_municipio, municipio, id_ccdi, region, first_run, last_run, fetched_at AS indexed_at FROM latest"""

ACTIVE_INVENTORY_SQL = ITEMS_CTE_SQL + """
SELECT catalog_id, id_registro, pueblo_indigena, cedula, nombre_comunidad, cve_estado, entidad_federativa,
       cve_municipio, municipio, id_ccdi, region FROM active"""

VANISHED_IDS_SQL = ITEMS_CTE_SQL + """
SELECT l.catalog_id, l.id_registro, l.last_run AS last_seen_run
FROM latest l JOIN latest_run r ON l.catalog_id = r.catalog_id WHERE l.last_run < r.latest_run"""

PENDING_WORKLIST_SQL = ITEMS_CTE_SQL + """
SELECT a.catalog_id, a.id_registro FROM active a
WHERE NOT EXISTS (SELECT 1 FROM stored_details s WHERE s.catalog_id = a.catalog_id AND s.id_registro = a.id_registro)"""

PENDING_TOP_N_SQL = ITEMS_CTE_SQL + """
SELECT (row_number() OVER (ORDER BY a.id_registro))::INT AS rank, a.catalog_id, a.id_registro FROM active a
WHERE NOT EXISTS (SELECT 1 FROM stored_details s WHERE s.catalog_id = a.catalog_id AND s.id_registro = a.id_registro)
QUALIFY rank <= 100"""

DETAILS_CURRENT_SQL = ITEMS_CTE_SQL + """
SELECT a.catalog_id, count(*) AS active, count(s.id_registro) AS with_detail, count(*) - count(s.id_registro) AS pending
FROM active a LEFT JOIN stored_details s ON s.catalog_id = a.catalog_id AND s.id_registro = a.id_registro
GROUP BY a.catalog_id"""

STATE_SUMMARY_SQL = ITEMS_CTE_SQL + """
SELECT a.catalog_id, a.cve_estado, count(*) AS communities, count(DISTINCT a.cve_municipio) AS municipalities,
       count(DISTINCT a.pueblo_indigena) AS peoples, count(s.id_registro) AS with_detail
FROM active a LEFT JOIN stored_details s ON s.catalog_id = a.catalog_id AND s.id_registro = a.id_registro
GROUP BY a.catalog_id, a.cve_estado"""

RECONCILE_ROUNDS_SQL = ITEMS_CTE_SQL + """,
firsts AS (SELECT catalog_id, run_id, id_registro, min(pass_no) AS first_pass FROM items GROUP BY ALL),
passes AS (SELECT DISTINCT catalog_id, run_id, pass_no FROM pages),
news AS (SELECT catalog_id, run_id, first_pass AS pass_no, count(*) AS new_ids FROM firsts GROUP BY ALL)
SELECT p.catalog_id, p.run_id, p.pass_no, coalesce(n.new_ids, 0) AS new_ids,
       sum(coalesce(n.new_ids, 0)) OVER (PARTITION BY p.catalog_id, p.run_id ORDER BY p.pass_no)::BIGINT AS collected,
       t.total_items,
       t.total_items - sum(coalesce(n.new_ids, 0)) OVER (PARTITION BY p.catalog_id, p.run_id ORDER BY p.pass_no)::BIGINT AS gap,
       sum(coalesce(n.new_ids, 0)) OVER (PARTITION BY p.catalog_id, p.run_id ORDER BY p.pass_no) = t.total_items AS reached
FROM passes p LEFT JOIN news n USING (catalog_id, run_id, pass_no) JOIN totals t USING (catalog_id, run_id)"""

SNAPSHOT_FACTS_SQL = ITEMS_CTE_SQL + """
SELECT v.catalog_id, v.run_id, t.total_items, t.total_pages,
       (SELECT min(page_size) FROM pages p WHERE p.catalog_id = v.catalog_id AND p.run_id = v.run_id AND p.pass_no = 0) AS page_size,
       (SELECT count(DISTINCT id_registro) FROM items i WHERE i.catalog_id = v.catalog_id AND i.run_id = v.run_id) AS current_ids,
       max(v.fetched_at) AS observed_at, false AS partial,
       (SELECT count(DISTINCT id_registro) FROM items i WHERE i.catalog_id = v.catalog_id AND i.run_id = v.run_id) = t.total_items AS complete
FROM valid v JOIN totals t USING (catalog_id, run_id) GROUP BY v.catalog_id, v.run_id, t.total_items, t.total_pages"""

FAILED_PAGES_TOP10_SQL = ITEMS_CTE_SQL + """,
failed AS (
  SELECT catalog_id, run_id, pass_no, page_no FROM resp GROUP BY ALL HAVING count(*) FILTER (WHERE reason IS NULL) = 0)
SELECT catalog_id, run_id, pass_no, count(*) AS failed, list(page_no ORDER BY page_no)[1:10] AS first_pages
FROM failed GROUP BY ALL"""

FINAL_STATUS_SQL = ITEMS_CTE_SQL + """
SELECT r.catalog_id, r.latest_run AS run_id, t.total_items,
       (SELECT count(*) FROM active a WHERE a.catalog_id = r.catalog_id) AS registros,
       (SELECT count(*) FROM active a JOIN stored_details s USING (catalog_id, id_registro) WHERE a.catalog_id = r.catalog_id) AS detalles,
       t.total_items - (SELECT count(*) FROM active a JOIN stored_details s USING (catalog_id, id_registro) WHERE a.catalog_id = r.catalog_id) AS missing,
       CASE WHEN (SELECT count(*) FROM active a JOIN stored_details s USING (catalog_id, id_registro) WHERE a.catalog_id = r.catalog_id) = t.total_items THEN 'ok'
            WHEN (SELECT count(*) FROM active a WHERE a.catalog_id = r.catalog_id) = t.total_items THEN 'missing_details'
            ELSE 'incomplete_index' END AS status
FROM latest_run r JOIN totals t ON t.catalog_id = r.catalog_id AND t.run_id = r.latest_run"""

_ROUNDS_CTE = """,
firsts AS (SELECT catalog_id, run_id, id_registro, min(pass_no) AS first_pass FROM items GROUP BY ALL),
passes AS (SELECT DISTINCT catalog_id, run_id, pass_no FROM pages),
news AS (SELECT catalog_id, run_id, first_pass AS pass_no, count(*) AS new_ids FROM firsts GROUP BY ALL),
rounds AS (
  SELECT p.catalog_id, p.run_id, p.pass_no,
         sum(coalesce(n.new_ids, 0)) OVER (PARTITION BY p.catalog_id, p.run_id ORDER BY p.pass_no) AS collected
  FROM passes p LEFT JOIN news n USING (catalog_id, run_id, pass_no))
"""

INDEX_COMPLETENESS_SQL = ITEMS_CTE_SQL + _ROUNDS_CTE + """,
counted AS (
  SELECT r.catalog_id, r.run_id,
         min(r.pass_no) FILTER (WHERE r.collected = t.total_items) AS reached_at_pass,
         arg_max(r.collected, r.pass_no) AS distinct_ids
  FROM rounds r JOIN totals t USING (catalog_id, run_id) WHERE r.pass_no <= 5 GROUP BY ALL)
SELECT t.catalog_id, t.run_id, t.total_items, coalesce(c.distinct_ids, 0)::BIGINT AS distinct_ids,
       c.reached_at_pass::INT AS reached_at_pass,
       CASE WHEN NOT t.ok THEN 'no_totals'
            WHEN c.reached_at_pass IS NOT NULL THEN 'complete'
            WHEN coalesce(c.distinct_ids, 0) > t.total_items THEN 'excess'
            ELSE 'incomplete' END AS status
FROM totals t LEFT JOIN counted c USING (catalog_id, run_id)"""

STREAM_INVENTORY_SQL = ITEMS_CTE_SQL + """
SELECT catalog_id, run_id, id_registro, min(pass_no) AS first_pass FROM items GROUP BY catalog_id, run_id, id_registro"""

ATTRIBUTE_CHANGES_SQL = ITEMS_CTE_SQL + """,
per_run AS (
  SELECT catalog_id, id_registro, run_id,
         arg_max({""" + ", ".join(f"'{c}': {c}" for c in lp.ATTRIBUTE_COLUMNS) + """},
                 (fetched_at, pass_no, page_no, item_no)) AS a
  FROM items GROUP BY ALL),
paired AS (
  SELECT *, lag(run_id) OVER w AS prev_run_id, lag(a) OVER w AS p
  FROM per_run WINDOW w AS (PARTITION BY catalog_id, id_registro ORDER BY run_id))
""" + "\nUNION ALL\n".join(
    f"SELECT catalog_id, id_registro, run_id, prev_run_id, '{c}' AS field, p.{c}::VARCHAR AS old_value, "
    f"a.{c}::VARCHAR AS new_value FROM paired WHERE prev_run_id IS NOT NULL AND p.{c} IS DISTINCT FROM a.{c}"
    for c in lp.ATTRIBUTE_COLUMNS)

GLOBAL_COUNTS_SQL = ITEMS_CTE_SQL + """,
cats AS (SELECT catalog_id FROM catalog_pages UNION SELECT catalog_id FROM stored_details
         UNION SELECT catalog_id FROM detail_pages)
SELECT c.catalog_id,
       (SELECT count(DISTINCT id_registro) FROM items i WHERE i.catalog_id = c.catalog_id) AS known,
       (SELECT count(*) FROM active a WHERE a.catalog_id = c.catalog_id) AS active,
       (SELECT count(*) FROM stored_details s WHERE s.catalog_id = c.catalog_id) AS stored,
       (SELECT count(*) FROM detail_pages d WHERE d.catalog_id = c.catalog_id) AS captures
FROM cats c"""

INGEST_COUNTS_SQL = ITEMS_CTE_SQL + """
SELECT r.catalog_id, r.run_id, count(*) FILTER (WHERE r.reason IS NULL) AS valid_responses,
       count(*) FILTER (WHERE r.reason IS NOT NULL) AS invalid_responses,
       coalesce(max(j.items), 0)::BIGINT AS items, coalesce(max(j.rejected), 0)::BIGINT AS rejected_items
FROM resp r LEFT JOIN (
  SELECT catalog_id, run_id, count(*) FILTER (WHERE reject_reason IS NULL) AS items,
         count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
  FROM judged GROUP BY ALL) j USING (catalog_id, run_id)
GROUP BY r.catalog_id, r.run_id"""

# White space as the text rules define it, spelled out for DuckDB (whose \\s is ASCII only).
_WS_CLASS_SQL = ("[\\t\\n\\x{0b}\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                 "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+")


def _norm_space_sql(col: str) -> str:
    return f"regexp_replace(regexp_replace(coalesce({col}, ''), '{_WS_CLASS_SQL}', ' ', 'g'), '^ | $', '', 'g')"


NORM_SPACE_SQL = ITEMS_CTE_SQL + f"""
SELECT raw, {_norm_space_sql('raw')} AS norm, {_norm_space_sql('raw')} <> raw AS changed
FROM (SELECT DISTINCT nombre_comunidad AS raw FROM items)"""

HOMONYM_GROUPS_SQL = ITEMS_CTE_SQL + f"""
SELECT catalog_id, {_norm_space_sql('nombre_comunidad')} AS nombre_comunidad,
       {_norm_space_sql('pueblo_indigena')} AS pueblo_indigena, {_norm_space_sql('cve_estado')} AS cve_estado,
       {_norm_space_sql('cve_municipio')} AS cve_municipio, count(DISTINCT id_registro) AS records,
       list(DISTINCT id_registro ORDER BY id_registro) AS ids
FROM active GROUP BY ALL HAVING count(DISTINCT id_registro) >= 2"""

PAGE_RANGE_SQL = f"""
SELECT i.catalog_id, i.run_id, i.pass_no, i.page_no, i.fetched_at, i.item_no, i.id_registro,
       s.total_items, s.total_pages, s.current_ids, s.partial, s.complete
FROM ({LIST_INGEST_SQL}) i JOIN ({SNAPSHOT_FACTS_SQL}) s USING (catalog_id, run_id)
"""
