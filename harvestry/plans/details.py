"""Plans over captured detail pages: validation, pairing, routing, tables, records."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestry.functions.text import slug_dictionary
from harvestry.session import checkpoint_by, checkpoint_in_place, planned_partitions, shared_dir
from harvestry.operators import detail as D
from harvestry.sources.html import html_elements
from harvestry.sources.tables import DETAIL_PAGES, read_table

CAPTURE_COLUMNS = ["capture_id", "catalog_id", "id_registro", "run_id", "captured_at", "landed_at",
                   "http_status", "html"]
RECORD = ["catalog_id", "id_registro"]
SETTLEMENT_CELLS = ["clave", "nombre", "ambito", "latitud", "longitud"]


class DetailInputs:
    """Lazily built inputs shared by the detail plans of one query.

    `keep` narrows the captures down, and no page that it leaves out is parsed.
    """

    def __init__(self, spark: SparkSession, base_dir: str, only_ok_transport: bool = True, only_usable: bool = False,
                 keep: Callable[[DataFrame], DataFrame] = lambda captures: captures):
        self.spark = spark
        self.base_dir = base_dir
        self.only_ok_transport = only_ok_transport
        self.only_usable = only_usable
        self.keep = keep

    @cached_property
    def captures(self) -> DataFrame:
        return self.keep(read_table(self.spark, self.base_dir, DETAIL_PAGES, CAPTURE_COLUMNS))

    @cached_property
    def parsed_source(self) -> DataFrame:
        c = self.captures.where(F.col("html").isNotNull())
        if self.only_ok_transport:
            c = c.where(F.col("http_status") == 200)
        if self.only_usable:
            c = c.where(D.usable(F.col("http_status"), F.col("html")))
        return c.select("capture_id", "html")

    @cached_property
    def elements(self) -> DataFrame:
        return html_elements(self.parsed_source, ["capture_id"], decode_twice=True)

    @cached_property
    def pages(self) -> DataFrame:
        """Section facts and annotated elements of every page, materialised once in the shared checkpoint folder.

        Every extraction step reads this relation; cutting the lineage here runs
        the Python tokenizer once per query instead of once per consumer. A page
        is one row with only the elements and columns that the steps read, so
        that reading it many times stays cheap. The relation is hash partitioned
        by capture_id and the checkpoint records it, so the windows and
        aggregates keyed by capture_id that follow read it without another
        exchange. Adaptive execution is paused for the tokenizer too: it would run
        the joins that choose the pages once more, only to count their partitions.
        """
        with planned_partitions(self.spark):
            documents = html_elements(self.parsed_source, ["capture_id"], attr_names=(), decode_twice=True, per_document=True)
        return checkpoint_by(D.annotate(documents), ["capture_id"])

    @property
    def ann(self) -> DataFrame:
        """The annotated elements, one row each."""
        return self.pages.select("capture_id", F.inline("elements"))

    # The relations below are small next to the element relation (about one
    # row per capture, label or table row) and each feeds several later steps;
    # they are materialised once so that every consumer reads them instead of
    # re-deriving them from the elements. They stay partitioned by capture_id, so
    # joining them on it moves nothing.

    @cached_property
    def facts(self) -> DataFrame:
        return checkpoint_in_place(D.section_facts(self.pages))

    @cached_property
    def header(self) -> DataFrame:
        return checkpoint_in_place(D.route_header(self.ann, self.facts))

    @cached_property
    def routed_general(self) -> DataFrame:
        return checkpoint_in_place(D.route_general(self.ann, self.facts))

    @cached_property
    def general(self) -> DataFrame:
        return checkpoint_in_place(D.late_fill(self.ann, self.routed_general))

    @cached_property
    def table_rows(self) -> DataFrame:
        return checkpoint_in_place(D.table_rows(D.table_cells(self.ann)))

    @cached_property
    def kinds(self) -> DataFrame:
        return checkpoint_in_place(D.classify_tables(self.ann, self.table_rows))


def capture_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every capture classified: transport, too_short, structure or ok.

    One pass over the pages: the length and the transport check are computed
    in the JVM, only usable pages are handed to the tokenizer, only their div
    elements come back (the structure check needs nothing else), and every
    other capture passes through the tokenizer as a single row of keys.
    """
    caps = DetailInputs(spark, base_dir).captures
    length = F.when(F.col("html").isNotNull(), D.trimmed_length(F.col("html"))).cast("int")
    pre = caps.select("capture_id", "catalog_id", "id_registro", "http_status", length.alias("length"), "html")
    usable = (F.col("http_status") == 200) & (F.col("length") >= D.MIN_HTML_CHARS)
    pre = pre.withColumn("html", F.when(usable, F.col("html")))
    keys = ["capture_id", "catalog_id", "id_registro", "http_status", "length"]
    divs = html_elements(pre, keys, text_tags=(), attr_names=(), keep_tags=("div",), keep_documents=True,
                         per_document=True)
    facts = D.sections(divs).groupBy(*keys).agg(
        F.first("header_kind", ignorenulls=True).alias("header_kind"),
        F.first("general_kind", ignorenulls=True).alias("general_kind"))
    status = D.capture_status_from(F.col("http_status"), F.col("length"), F.col("header_kind"), F.col("general_kind"))
    return facts.select("capture_id", "catalog_id", "id_registro", status.alias("status"), "length")


def section_find(spark: SparkSession, base_dir: str) -> DataFrame:
    di = DetailInputs(spark, base_dir)
    caps = di.parsed_source.select("capture_id")
    out = caps.join(di.facts, "capture_id", "left")
    return out.select("capture_id", "header_kind", "general_kind",
                      F.coalesce("header_rows", F.lit(0)).cast("int").alias("header_rows"))


def clean_html_text(spark: SparkSession, base_dir: str) -> DataFrame:
    di = DetailInputs(spark, base_dir, only_ok_transport=False)
    return D.text_elements(di.ann)


def norm_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slug dictionary of every distinct h6 label of the detail captures."""
    di = DetailInputs(spark, base_dir, only_ok_transport=False)
    labels = di.elements.where(F.col("tag") == "h6").select(D.norm_space("text").alias("label"))
    return slug_dictionary(labels)


def header_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.positional_pairs(DetailInputs(spark, base_dir).ann)


def pairs_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    di = DetailInputs(spark, base_dir)
    pos = D.positional_pairs(di.ann)
    fb = D.nearest_row_pairs(di.ann, "in_header").join(pos.select("capture_id").distinct(), "capture_id", "left_anti")
    return fb.select("capture_id", "label", "value")


def route_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return DetailInputs(spark, base_dir).header


def route_general(spark: SparkSession, base_dir: str) -> DataFrame:
    return DetailInputs(spark, base_dir).routed_general


def population_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.population_text(DetailInputs(spark, base_dir).ann)


def association_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regional association answer of each capture with a general pane ('' when none)."""
    return DetailInputs(spark, base_dir).routed_general.select("capture_id", "asociacion_regional")


def late_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    di = DetailInputs(spark, base_dir)
    return di.general.select("capture_id", *D.GENERAL_TEXT_FIELDS)


def table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return DetailInputs(spark, base_dir).table_rows.select("capture_id", "table_no", "row_no", "cells")


def table_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    return DetailInputs(spark, base_dir).kinds.select("capture_id", "kind", "table_no", "title", "rows")


def coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    di = DetailInputs(spark, base_dir)
    return D.coordinates(di.table_rows, di.kinds)


def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture and pane, labels given more than once with different values,
    with the record keys: the values the later-value-wins rule overwrote."""
    di = DetailInputs(spark, base_dir)
    keys = di.captures.select("capture_id", "catalog_id", "id_registro")
    return D.label_conflicts(di.ann).join(keys, "capture_id").select(
        "capture_id", "catalog_id", "id_registro", "pane", "label", "occurrences", "first_value", "kept_value",
        "values")


def unrouted_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels routing keeps under `raw` instead of a typed field, per pane.

    For each (pane, slug): the number of captures that carry it, the number
    of distinct values it takes and the smallest value as an example. A
    frequent slug here is a label the routing rules do not know yet. The
    distinct count is planned by Spark as a two-level aggregate keyed first
    by (pane, slug, value), so a slug found on most pages does not gather its
    values in one task.
    """
    di = DetailInputs(spark, base_dir)
    header = di.header.select(F.lit("header").alias("pane"), F.explode("raw").alias("slug", "value"))
    general = di.routed_general.select(F.lit("general").alias("pane"), F.explode("raw").alias("slug", "value"))
    return header.unionByName(general).groupBy("pane", "slug").agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("example_value"))


def detail_records(di: DetailInputs) -> DataFrame:
    """Assembled detail record of every parsed capture with its validation outcome.

    status: 'structure' (no header block or no general pane), 'empty' (none of
    the signal fields set) or 'ok'. Columns: capture_id, status, header fields,
    general fields, coordinates, the four table lists, raw maps.
    """
    return with_status(assembled_records(di))


def assembled_records(di: DetailInputs) -> DataFrame:
    """Header fields, general fields, coordinates, table lists and raw maps of every parsed capture, missing ones empty."""
    facts = di.facts
    header = di.header
    general = di.general.withColumnRenamed("raw", "general_raw")
    coords = D.coordinates(di.table_rows, di.kinds).select(
        "capture_id", F.col("latitud").alias("latitud_sede"), F.col("longitud").alias("longitud_sede"),
        F.col("altitud").alias("altitud_sede"))
    lists = D.kind_rows(di.table_rows, di.kinds)
    rec = (facts.join(header, "capture_id", "left").join(general, "capture_id", "left")
           .join(coords, "capture_id", "left").join(lists, "capture_id", "left"))
    for c in D.HEADER_FIELDS + D.GENERAL_FIELDS + ["latitud_sede", "longitud_sede", "altitud_sede"]:
        rec = rec.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    empty_list = F.array().cast("array<map<string,string>>")
    for k in D.TABLE_KINDS:
        rec = rec.withColumn(k, F.coalesce(F.col(k), empty_list))
    return rec


def with_status(rec: DataFrame) -> DataFrame:
    """Assembled records with `status` and what it rests on."""
    header_signal = F.lit(False)
    for c in ["nombre_comunidad", "numero_registro", "pueblo", "entidad_federativa", "municipio"]:
        header_signal = header_signal | (F.col(c) != "")
    general_signal = F.lit(False)
    for c in D.GENERAL_TEXT_FIELDS + ["poblacion_total_estimada"]:
        general_signal = general_signal | (F.col(c) != "")
    for k in ["tipo_comunidad", "localidad_sede", "listado_asentamientos"]:
        general_signal = general_signal | (F.size(k) > 0)
    status = (F.when(F.col("header_kind").isNull() | F.col("general_kind").isNull(), F.lit("structure"))
              .when(~header_signal & ~general_signal, F.lit("empty")).otherwise(F.lit("ok")))
    return rec.withColumn("header_signal", header_signal).withColumn("general_signal", general_signal) \
        .withColumn("status", status)


def counted_records(di: DetailInputs) -> DataFrame:
    """Records as `detail_records`, with the population as counted: digits only, from the last label that states it."""
    population = D.population_text(di.ann).withColumnRenamed("poblacion_total_estimada", "counted")
    rec = assembled_records(di).join(population, "capture_id", "left")
    return with_status(rec.withColumn("poblacion_total_estimada", F.coalesce("counted", F.lit(""))).drop("counted"))


def validate_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures with both containers, flagged as rejected when no signal field is set."""
    rec = detail_records(DetailInputs(spark, base_dir))
    return (rec.where(F.col("status") != "structure")
            .select("capture_id", "header_signal", "general_signal", (F.col("status") == "empty").alias("rejected")))


GENERAL_JSON_TEXT = D.GENERAL_FIELDS + ["latitud_sede", "longitud_sede", "altitud_sede"]


def _object_json(fixed: list[str], lists: list[str], raw_col: str) -> F.Column:
    """Compact JSON object: fixed text keys (a raw value of the same key replaces
    the fixed one in place), then list keys, then the remaining raw keys. A raw
    value also replaces a list of the same key."""
    raw = F.coalesce(F.col(raw_col), F.create_map().cast("map<string,string>"))
    fixed_cols = [F.coalesce(F.element_at(raw, F.lit(c)), F.col(c)).alias(c) for c in fixed]
    base = F.to_json(F.struct(*fixed_cols, *[F.when(~F.map_contains_key(raw, F.lit(c)), F.col(c)).alias(c) for c in lists]))
    taken = F.array(*[F.lit(c) for c in fixed])
    extra = F.map_filter(raw, lambda k, v: ~F.array_contains(taken, k))
    extra_json = F.to_json(extra)
    return F.when(F.size(extra) == 0, base).otherwise(
        F.concat(base.substr(F.lit(1), F.length(base) - 1), F.lit(","),
                 extra_json.substr(F.lit(2), F.length(extra_json))))


def detail_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail record of every usable, valid capture, as stored: header and general objects as JSON."""
    di = DetailInputs(spark, base_dir, only_usable=True)
    return stored_records(di, detail_records(di))


def stored_records(di: DetailInputs, records: DataFrame, *fields: str) -> DataFrame:
    """The accepted ones of `detail_records`, in the form they are stored in; `fields` stay as columns beside it."""
    rec = records.where(F.col("status") == "ok")
    caps = di.captures.select("capture_id", "catalog_id", "id_registro", "run_id", "captured_at")
    out = rec.join(caps, "capture_id")
    return out.select("capture_id", "catalog_id", "id_registro", "run_id", "captured_at",
                      _object_json(D.HEADER_FIELDS, [], "raw").alias("encabezado_json"),
                      _object_json(GENERAL_JSON_TEXT, D.TABLE_KINDS, "general_raw").alias("datos_generales_json"), *fields)


def detail_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures rejected at transport, length, structure or signal checks."""
    di = DetailInputs(spark, base_dir, only_usable=True)
    return rejected_captures(measured(di.captures), detail_records(di))


def measured(captures: DataFrame) -> DataFrame:
    """The captures with the trimmed `length` of their page in its place."""
    return captures.select("capture_id", "catalog_id", "id_registro", "run_id", "captured_at", "http_status",
                           D.trimmed_length(F.col("html")).alias("length"))


def rejected_captures(caps: DataFrame, records: DataFrame) -> DataFrame:
    """Every one of the `measured` captures without an accepted record, with the first check that it fails."""
    rec = records.select("capture_id", F.col("status").alias("parse_status"))
    j = caps.join(rec, "capture_id", "left")
    phase = (F.when((F.col("http_status") != 200) | F.col("length").isNull(), F.lit("transport"))
             .when(F.col("length") < D.MIN_HTML_CHARS, F.lit("too_short"))
             .when(F.col("parse_status").isNull() | (F.col("parse_status") == "structure"), F.lit("structure"))
             .when(F.col("parse_status") == "empty", F.lit("empty")))
    msg = (F.when(phase == "transport", F.concat(F.lit("TransportError: http status "), F.col("http_status").cast("string")))
           .when(phase == "too_short", F.lit("ValueError: HTML too short"))
           .when(phase == "structure", F.lit("ValueError: expected header block and general pane not found"))
           .when(phase == "empty", F.lit("ValueError: parser produced an empty record")))
    return (j.withColumn("phase", phase).where(F.col("phase").isNotNull())
            .select(F.lit("detail").alias("source"), "catalog_id", "run_id", "id_registro",
                    F.concat(F.lit("capture "), F.col("capture_id").cast("string")).alias("reference"),
                    "phase", msg.alias("error_text"), F.col("captured_at").alias("created_at")))


def latest_usable_captures(captures: DataFrame, with_time: bool = False) -> DataFrame:
    """Per record, the usable capture with the largest captured_at (ties: largest capture_id), on request with that time."""
    u = captures.where(D.usable(F.col("http_status"), F.col("html")))
    best = u.groupBy(*RECORD).agg(F.max(F.struct("captured_at", "capture_id")).alias("at"), F.count(F.lit(1)).alias("captures"))
    return best.select(*RECORD, "at.capture_id", "captures", *["at.captured_at"] * with_time)


def latest_pages(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DetailInputs]:
    """The latest usable capture of each record, and its parsed page.

    The captures are chosen by their keys, so that only their pages are parsed.
    """
    shared_dir(spark)
    keys = read_table(spark, base_dir, DETAIL_PAGES, CAPTURE_COLUMNS)
    best = latest_usable_captures(keys, with_time=True).select("capture_id", "captured_at", *RECORD).checkpoint(eager=True)
    return best, DetailInputs(spark, base_dir, keep=lambda captures: captures.join(best.select("capture_id"), "capture_id", "left_semi"))


def settlements_on(best: DataFrame, di: DetailInputs) -> DataFrame:
    """Rows of the settlement tables on the pages that `latest_pages` gives.

    Columns: capture_id, captured_at, the record, row_no, `cells` and the cells named in `SETTLEMENT_CELLS`.
    """
    lst = di.kinds.where(F.col("kind") == "listado_asentamientos").select("capture_id", "table_ord")
    picked = di.table_rows.join(lst, ["capture_id", "table_ord"])
    agg = D.header_slugs(picked).groupBy("capture_id", "row_no").agg(*[
        F.max_by(F.when(F.col("slug") == c, F.col("value")), F.when(F.col("slug") == c, F.col("name"))).alias(c)
        for c in SETTLEMENT_CELLS])
    out = picked.select("capture_id", "row_no", "cells").join(agg, ["capture_id", "row_no"], "left").join(best, "capture_id")
    return out.select("capture_id", "captured_at", *RECORD, "row_no", "cells",
                      *[F.coalesce(c, F.lit("")).alias(c) for c in SETTLEMENT_CELLS])


def latest_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the settlement table of each record's latest usable capture."""
    return settlements_on(*latest_pages(spark, base_dir))


def settlement_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_settlements(spark, base_dir).select(*RECORD, "row_no", "clave", "nombre", "cells")


def settlement_gazetteer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every settlement named on the latest pages once: where it lies and how many communities claim it.

    Names and places come from the latest page that lists it. Both distinct counts are exact; Spark plans them as
    aggregates of partly aggregated rows, so that a settlement on very many pages is no burden.
    """
    rows = latest_settlements(spark, base_dir).where("clave <> ''")
    latest = F.max_by(F.struct("nombre", "ambito", "latitud", "longitud"), F.struct("captured_at", "capture_id", "row_no"))
    agg = rows.groupBy("catalog_id", "clave").agg(
        latest.alias("at"), F.count_distinct("id_registro").alias("communities"), F.count_distinct("nombre").alias("names"))
    return agg.select("catalog_id", "clave", "at.*", "communities", "names")


FIELD_COLUMNS = D.HEADER_FIELDS + D.GENERAL_FIELDS + ["latitud_sede", "longitud_sede", "altitud_sede"]


def capture_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record fields whose extracted value differs between accepted captures of the record.

    One row per (catalog_id, id_registro, field) with at least two distinct
    values among the record's accepted captures: how many captures and
    distinct values, and the value of the earliest and of the latest capture
    (by captured_at, then capture_id). Stored details are never refreshed, so
    this shows what a stored detail may be missing.

    Written as aggregates, not as a window over each record's captures: a
    record captured again and again is folded by map-side partial aggregation
    (distinct values are counted after a partial dedup on the value), so it
    never lands whole in one task.
    """
    di = DetailInputs(spark, base_dir)
    rec = detail_records(di).where(F.col("status") == "ok").select("capture_id", *FIELD_COLUMNS)
    keys = di.captures.select("capture_id", *RECORD, "captured_at")
    fields = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in FIELD_COLUMNS]))
    long = rec.join(keys, "capture_id").select(*RECORD, "captured_at", "capture_id", fields.alias("f"))
    order = F.struct("captured_at", "capture_id")
    agg = long.groupBy(*RECORD, F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct("f.value").alias("distinct_values"),
        F.min_by("f.value", order).alias("first_value"), F.min("captured_at").alias("first_at"),
        F.max_by("f.value", order).alias("last_value"), F.max("captured_at").alias("last_at"))
    return agg.where(F.col("distinct_values") >= 2)
