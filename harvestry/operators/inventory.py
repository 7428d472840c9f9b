"""Inventory of list items: pass merging, reconciliation checks, keyed store, worklists.

Every function takes DataFrames and returns a DataFrame. Grouping keys are
(catalog_id, run_id, ...) or (catalog_id, id_registro); all aggregates are
algebraic (count, min, max, max_by, sum), so they combine map-side before the
shuffle. Per-catalogue facts (latest run, totals) are one row per catalogue or
run; joins against them are left to AQE, which broadcasts them when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import digits_to_int
from harvestry.sources.list_pages import ATTRIBUTE_COLUMNS

RUN = ["catalog_id", "run_id"]
RECORD = ["catalog_id", "id_registro"]


def inventory_union(items: DataFrame) -> DataFrame:
    """Distinct ids per run over every pass; `items` must be copy-free."""
    return items.groupBy(*RUN, "id_registro").agg(
        F.min("pass_no").alias("first_pass"), F.count(F.lit(1)).alias("occurrences"))


def totals_guard(pages: DataFrame, resp: DataFrame) -> DataFrame:
    """Reported totals per run from the earliest valid response of pass 0, page 1."""
    runs = pages.select(*RUN).distinct()
    first = (resp.where(F.col("valid") & (F.col("pass_no") == 0) & (F.col("page_no") == 1))
             .groupBy(*RUN)
             .agg(F.min_by(F.struct("total_items", "total_pages"), F.col("fetched_at")).alias("t")))
    out = runs.join(first, RUN, "left").select(
        *RUN,
        F.coalesce(F.col("t.total_items"), F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce(F.col("t.total_pages"), F.lit(0)).cast("bigint").alias("total_pages"),
    )
    return out.withColumn("ok", (F.col("total_items") > 0) & (F.col("total_pages") > 0))


def reconcile_rounds(pages: DataFrame, union: DataFrame, totals: DataFrame) -> DataFrame:
    """Distinct ids collected after each pass against the reported total.

    Each id is counted once, at its first pass; the running sum of those counts
    over the passes of the run gives `collected` without any inequality join.
    """
    passes = pages.select(*RUN, "pass_no").distinct()
    new_ids = union.groupBy(*RUN, F.col("first_pass").alias("pass_no")).agg(F.count(F.lit(1)).alias("new_ids"))
    w = Window.partitionBy(*RUN).orderBy("pass_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = (passes.join(new_ids, RUN + ["pass_no"], "left")
              .withColumn("new_ids", F.coalesce("new_ids", F.lit(0)).cast("bigint"))
              .withColumn("collected", F.sum("new_ids").over(w).cast("bigint"))
              .join(totals.select(*RUN, "total_items"), RUN, "left")
              .withColumn("total_items", F.coalesce("total_items", F.lit(0)).cast("bigint")))
    return rounds.select(*RUN, "pass_no", "new_ids", "collected", "total_items",
                         (F.col("total_items") - F.col("collected")).alias("gap"),
                         (F.col("collected") == F.col("total_items")).alias("reached"))


def index_completeness(rounds: DataFrame, totals: DataFrame, max_rounds: int = 5) -> DataFrame:
    """Whether one pass plus at most `max_rounds` reconciliation passes reached the total."""
    counted = rounds.where(F.col("pass_no") <= max_rounds)
    agg = counted.groupBy(*RUN).agg(
        F.min(F.when(F.col("reached"), F.col("pass_no"))).cast("int").alias("reached_at_pass"),
        F.max_by("collected", "pass_no").alias("distinct_ids"))
    out = totals.join(agg, RUN, "left").withColumn("distinct_ids", F.coalesce("distinct_ids", F.lit(0)).cast("bigint"))
    status = (F.when(~F.col("ok"), F.lit("no_totals"))
              .when(F.col("reached_at_pass").isNotNull(), F.lit("complete"))
              .when(F.col("distinct_ids") > F.col("total_items"), F.lit("excess"))
              .otherwise(F.lit("incomplete")))
    return out.select(*RUN, "total_items", "distinct_ids", "reached_at_pass", status.alias("status"))


def drift_check(resp: DataFrame) -> DataFrame:
    """Reported totals of the first and last valid response of each run."""
    order = F.struct("fetched_at", "pass_no", "page_no")
    totals = F.struct("total_items", "total_pages")
    agg = resp.where("valid").groupBy(*RUN).agg(
        F.min_by(totals, order).alias("f"), F.max_by(totals, order).alias("l"))
    return agg.select(
        *RUN,
        F.col("f.total_items").alias("first_items"), F.col("f.total_pages").alias("first_pages"),
        F.col("l.total_items").alias("last_items"), F.col("l.total_pages").alias("last_pages"),
        ((F.col("f.total_items") != F.col("l.total_items")) | (F.col("f.total_pages") != F.col("l.total_pages")))
        .alias("drifted"))


def inventory_latest(items: DataFrame) -> DataFrame:
    """Keyed store: latest occurrence wins all attributes; first and last run kept."""
    order = F.struct("run_id", "fetched_at", "pass_no", "page_no", "item_no")
    value = F.struct(*ATTRIBUTE_COLUMNS, F.col("fetched_at").alias("indexed_at"))
    agg = items.groupBy(*RECORD).agg(F.max_by(value, order).alias("_v"),
                                     F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))
    return agg.select(*RECORD, *[F.col("_v")[c].alias(c) for c in ATTRIBUTE_COLUMNS],
                      "first_run", "last_run", F.col("_v.indexed_at").alias("indexed_at"))


def latest_runs(resp: DataFrame) -> DataFrame:
    """Per catalogue, the largest run with at least one valid response."""
    return resp.where("valid").groupBy("catalog_id").agg(F.max("run_id").alias("latest_run"))


def active_inventory(latest: DataFrame, runs: DataFrame) -> DataFrame:
    """Records listed in the latest run of their catalogue, latest attributes."""
    return latest.join(runs, "catalog_id").where(F.col("last_run") == F.col("latest_run")).drop("latest_run")


def vanished_ids(latest: DataFrame, runs: DataFrame) -> DataFrame:
    """Records known from earlier runs that the latest run no longer lists."""
    return (latest.join(runs, "catalog_id").where(F.col("last_run") < F.col("latest_run"))
            .select(*RECORD, F.col("last_run").alias("last_seen_run")))


def stored_keys(stored: DataFrame) -> DataFrame:
    return stored.select(*RECORD)


def pending_worklist(active: DataFrame, stored: DataFrame) -> DataFrame:
    """Active records with no stored detail (anti-join; stored details are never refreshed)."""
    return active.select(*RECORD).join(stored_keys(stored), RECORD, "left_anti")


def pending_top_n(pending: DataFrame, n: int = 100) -> DataFrame:
    """The n pending records with the smallest ids; a distributed top-k, then ranked."""
    top = pending.orderBy("id_registro").limit(n)
    return top.select(F.row_number().over(Window.orderBy("id_registro")).cast("int").alias("rank"), *RECORD)


def with_detail_flag(active: DataFrame, stored: DataFrame) -> DataFrame:
    flag = stored_keys(stored).withColumn("has_detail", F.lit(True))
    return active.join(flag, RECORD, "left").withColumn("has_detail", F.coalesce("has_detail", F.lit(False)))


def details_current(active: DataFrame, stored: DataFrame) -> DataFrame:
    flagged = with_detail_flag(active.select(*RECORD), stored)
    agg = flagged.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("active"),
                                            F.count_if("has_detail").alias("with_detail"))
    return agg.withColumn("pending", F.col("active") - F.col("with_detail"))


def state_summary(active: DataFrame, stored: DataFrame) -> DataFrame:
    flagged = with_detail_flag(active, stored)
    return flagged.groupBy("catalog_id", "cve_estado").agg(
        F.count(F.lit(1)).alias("communities"),
        F.count_distinct("cve_municipio").alias("municipalities"),
        F.count_distinct("pueblo_indigena").alias("peoples"),
        F.count_if("has_detail").alias("with_detail"))


def approx_ids_by_state(items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct ids per state; mergeable partial sketches, no id shuffle."""
    return items.groupBy("cve_estado").agg(F.approx_count_distinct("id_registro", rsd).alias("ids_approx"))


def global_counts(items: DataFrame, active: DataFrame, stored: DataFrame, captures: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("bigint")
    known = items.groupBy("catalog_id").agg(F.count_distinct("id_registro").alias("known"))
    parts = [
        known.select("catalog_id", "known", zero.alias("active"), zero.alias("stored"), zero.alias("captures")),
        active.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("active"))
        .select("catalog_id", zero.alias("known"), "active", zero.alias("stored"), zero.alias("captures")),
        stored.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("stored"))
        .select("catalog_id", zero.alias("known"), zero.alias("active"), "stored", zero.alias("captures")),
        captures.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("captures"))
        .select("catalog_id", zero.alias("known"), zero.alias("active"), zero.alias("stored"), "captures"),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("catalog_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in ["known", "active", "stored", "captures"]])


def final_status(active: DataFrame, stored: DataFrame, runs: DataFrame, totals: DataFrame) -> DataFrame:
    counts = (with_detail_flag(active.select(*RECORD), stored).groupBy("catalog_id")
              .agg(F.count(F.lit(1)).alias("registros"), F.count_if("has_detail").alias("detalles")))
    t = totals.select(F.col("catalog_id"), F.col("run_id").alias("latest_run"), "total_items")
    out = (runs.join(t, ["catalog_id", "latest_run"], "left").join(counts, "catalog_id", "left")
           .select("catalog_id", F.col("latest_run").alias("run_id"),
                   F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
                   F.coalesce("registros", F.lit(0)).cast("bigint").alias("registros"),
                   F.coalesce("detalles", F.lit(0)).cast("bigint").alias("detalles")))
    status = (F.when(F.col("detalles") == F.col("total_items"), F.lit("ok"))
              .when((F.col("registros") == F.col("total_items")) & (F.col("detalles") < F.col("total_items")),
                    F.lit("missing_details"))
              .otherwise(F.lit("incomplete_index")))
    return out.withColumn("missing", F.col("total_items") - F.col("detalles")).withColumn("status", status) \
        .select("catalog_id", "run_id", "total_items", "registros", "detalles", "missing", "status")


def snapshot_facts(pages: DataFrame, resp: DataFrame, union: DataFrame, totals: DataFrame,
                   partial: bool = False) -> DataFrame:
    valid_runs = resp.where("valid").groupBy(*RUN).agg(F.max("fetched_at").alias("observed_at"))
    size0 = pages.where(F.col("pass_no") == 0).groupBy(*RUN).agg(F.min("page_size").alias("page_size"))
    ids = union.groupBy(*RUN).agg(F.count(F.lit(1)).alias("current_ids"))
    out = (valid_runs.join(totals, RUN, "left").join(size0, RUN, "left").join(ids, RUN, "left")
           .select(*RUN, F.coalesce("total_items", F.lit(0)).cast("bigint").alias("total_items"),
                   F.coalesce("total_pages", F.lit(0)).cast("bigint").alias("total_pages"),
                   F.col("page_size").cast("int"),
                   F.coalesce("current_ids", F.lit(0)).cast("bigint").alias("current_ids"),
                   "observed_at", F.lit(partial).alias("partial")))
    return out.withColumn("complete", F.col("current_ids") == F.col("total_items"))


def failed_pages(resp: DataFrame) -> DataFrame:
    """Pages of a pass that never got a valid response."""
    pages = resp.groupBy(*RUN, "pass_no", "page_no").agg(F.max(F.col("valid").cast("int")).alias("any_valid"))
    return pages.where(F.col("any_valid") == 0)


def failed_pages_top(resp: DataFrame, k: int = 10) -> DataFrame:
    """Pages with no valid response, counted per pass, with the k smallest listed.

    The per-pass top-k is a row_number filter, which Spark runs as a partial
    group limit before the shuffle, so a pass that failed entirely still moves
    only k rows per task.
    """
    failed = failed_pages(resp)
    counts = failed.groupBy(*RUN, "pass_no").agg(F.count(F.lit(1)).alias("failed"))
    w = Window.partitionBy(*RUN, "pass_no").orderBy("page_no")
    first = (failed.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
             .groupBy(*RUN, "pass_no").agg(F.sort_array(F.collect_list("page_no")).alias("first_pages")))
    return counts.join(first, RUN + ["pass_no"]).select(*RUN, "pass_no", "failed", "first_pages")


def attribute_changes(items: DataFrame) -> DataFrame:
    """Changed list attributes between consecutive runs that list a record."""
    order = F.struct("fetched_at", "pass_no", "page_no", "item_no")
    per_run = items.groupBy(*RECORD, "run_id").agg(F.max_by(F.struct(*ATTRIBUTE_COLUMNS), order).alias("a"))
    w = Window.partitionBy(*RECORD).orderBy("run_id")
    paired = (per_run.withColumn("prev_run_id", F.lag("run_id").over(w))
              .withColumn("p", F.lag("a").over(w)).where(F.col("prev_run_id").isNotNull()))
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col("p")[c].cast("string").alias("old_value"),
                                F.col("a")[c].cast("string").alias("new_value")) for c in ATTRIBUTE_COLUMNS])
    exploded = paired.select(*RECORD, "run_id", "prev_run_id", F.explode(fields).alias("f"))
    return (exploded.where(~F.col("f.old_value").eqNullSafe(F.col("f.new_value")))
            .select(*RECORD, "run_id", "prev_run_id", "f.field", "f.old_value", "f.new_value"))


def inventory_history(items: DataFrame, resp: DataFrame) -> DataFrame:
    """Every version of each record's list attributes with its first and last run and why it ended.

    A version is a longest stretch of consecutive runs of the catalogue that list the record unchanged, so absence ends
    one. Runs count if they have a valid response. Windows are keyed by record and hold one row per run.
    """
    order = F.struct("fetched_at", "pass_no", "page_no", "item_no")
    per_run = items.groupBy(*RECORD, "run_id").agg(F.max_by(F.struct(*ATTRIBUTE_COLUMNS), order).alias("a"))
    in_catalogue = Window.partitionBy("catalog_id")
    runs = resp.where("valid").select(*RUN).distinct().select(
        *RUN, F.row_number().over(in_catalogue.orderBy("run_id")).alias("place"), F.max("run_id").over(in_catalogue).alias("latest_run"))
    w = Window.partitionBy(*RECORD).orderBy("run_id")
    goes_on = (F.lag("place").over(w) == F.col("place") - 1) & F.lag("a").over(w).eqNullSafe(F.col("a"))
    versions = (per_run.join(runs, RUN).withColumn("goes_on", F.coalesce(goes_on, F.lit(False)))
                .withColumn("version", F.count_if(~F.col("goes_on")).over(w))
                .groupBy(*RECORD, "version")
                .agg(F.min("run_id").alias("from_run"), F.max("run_id").alias("to_run"), F.min("place").alias("first"),
                     F.max("place").alias("last"), F.max("latest_run").alias("latest_run"), F.min_by("a", "run_id").alias("a")))
    following = F.lead("first").over(Window.partitionBy(*RECORD).orderBy("version"))
    ended = F.when(F.col("to_run") < F.col("latest_run"), F.when(following == F.col("last") + 1, "changed").otherwise("vanished"))
    return versions.select(*RECORD, "from_run", "to_run", ended.alias("ended"), "a.*")


def pass_gaps(items: DataFrame, resp: DataFrame, rejects: DataFrame) -> DataFrame:
    """Ids that a pass missed although another pass of the run lists them, with what may explain it.

    The passes that list an id are taken from the passes of its run, so rows are made for gaps only. `rejects` holds the
    rejected items, copies of a response removed.
    """
    passes = resp.where("valid").groupBy(*RUN).agg(F.collect_set("pass_no").alias("passes"))
    seen = items.groupBy(*RUN, "id_registro").agg(F.collect_set("pass_no").alias("seen"))
    missed = (seen.join(passes, RUN)
              .select(*RUN, F.explode(F.array_except("passes", "seen")).alias("pass_no"), "id_registro",
                      F.size("seen").cast("bigint").alias("seen_in")))
    failed = failed_pages(resp).groupBy(*RUN, "pass_no").agg(F.count(F.lit(1)).alias("failed_pages"))
    rejected = rejects.groupBy(*RUN, "pass_no").agg(F.count(F.lit(1)).alias("rejected_items"))
    why = failed.join(rejected, RUN + ["pass_no"], "full")
    return missed.join(why, RUN + ["pass_no"], "left").na.fill(0, ["failed_pages", "rejected_items"])


def population_report(records: DataFrame) -> DataFrame:
    """Communities and estimated population per people and state, with subtotals.

    In a subtotal, the column that it covers is null; an empty people or state is '' and keeps rows of its own.
    """
    number = F.coalesce(digits_to_int("poblacion_total_estimada"), F.lit(0))
    keys = [F.col(c) for c in ("catalog_id", "pueblo_indigena", "cve_estado")]
    sets = [keys, keys[:2], [keys[0], keys[2]], keys[:1]]
    return records.withColumn("n", number).groupingSets(sets, *keys).agg(
        F.count(F.lit(1)).alias("communities"), F.count_if(F.col("n") > 0).alias("with_population"),
        F.sum("n").cast("bigint").alias("population"))


def homonym_groups(active: DataFrame, norm) -> DataFrame:
    """Distinct active records of one catalogue sharing name, people, state and municipality."""
    keys = ["nombre_comunidad", "pueblo_indigena", "cve_estado", "cve_municipio"]
    normed = active.select("catalog_id", "id_registro", *[norm(F.col(k)).alias(k) for k in keys])
    grouped = normed.groupBy("catalog_id", *keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.sort_array(F.collect_list("id_registro")).alias("ids"))
    return grouped.where(F.col("records") >= 2)


def ingest_counts(facts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Per run: valid and invalid responses, accepted and rejected items.

    `facts` holds one row per logged response (copies removed) with `valid`;
    `occurrences` one row per element of a valid response with `reject_reason`.
    Both sides are counted with map-side partial aggregation.
    """
    responses = facts.groupBy(*RUN).agg(F.count_if("valid").alias("valid_responses"),
                                        F.count_if(~F.col("valid")).alias("invalid_responses"))
    elements = occurrences.groupBy(*RUN).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("items"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_items"))
    counts = responses.join(elements, RUN, "left").na.fill(0, ["items", "rejected_items"])
    return counts.select(*RUN, "valid_responses", "invalid_responses",
                         F.col("items").cast("bigint"), F.col("rejected_items").cast("bigint"))
