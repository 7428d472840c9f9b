"""Shared lazy inputs for the list-service plans.

`ListInputs` builds each derived DataFrame once per plan (responses, typed items,
inventory, totals, latest runs). Only the small per-response facts are
materialised, when first used; everything else is computed when an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.operators import inventory as inv
from harvestry.session import shared_dir
from harvestry.sources import list_pages as lp
from harvestry.sources.tables import CATALOG_PAGES, STORED_DETAILS, read_table, spread

PAGE_COLUMNS = ["catalog_id", "run_id", "pass_no", "page_no", "page_size", "fetched_at", "http_status", "body"]


class ListInputs:
    """Derived list-service inputs of one catalogue folder.

    `max_pages` limits every pass to its first pages (a partial run, as a
    quick check before a full harvest); the filter reaches the parquet scan.
    """

    def __init__(self, spark: SparkSession, base_dir: str, max_pages: int | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.max_pages = max_pages

    @cached_property
    def pages(self) -> DataFrame:
        pages = read_table(self.spark, self.base_dir, CATALOG_PAGES, PAGE_COLUMNS)
        if self.max_pages is not None:
            pages = pages.where(F.col("page_no") <= self.max_pages)
        return spread(pages)

    @cached_property
    def responses(self) -> DataFrame:
        return lp.responses(self.pages).drop("body")

    @cached_property
    def response_facts(self) -> DataFrame:
        """Small per-response columns only (no body, no parsed value).

        Materialised once in the shared checkpoint folder: several branches of
        one plan read these facts (runs, totals, validity), and without the cut
        each branch scans and parses every response body again, with a
        different filter pushed into each scan so no exchange is reused. The
        round-robin partitioning of the parsed pages is kept: a single run may
        hold most responses, so the facts are not hashed by run.
        """
        shared_dir(self.spark)
        facts = self.responses.select(*lp.RESPONSE_KEY, "http_status", "valid", "reason", "total_items",
                                      "total_pages")
        return facts.checkpoint(eager=True)

    @cached_property
    def occurrences(self) -> DataFrame:
        return lp.item_occurrences(self.responses)

    @cached_property
    def raw_items(self) -> DataFrame:
        """Accepted items, copies of a logged response not yet removed."""
        return self.occurrences.where("reject_reason is null").drop("reject_reason", "item")

    @cached_property
    def items(self) -> DataFrame:
        """Accepted items, one row per item key."""
        return lp.distinct_items(self.raw_items)

    @cached_property
    def union(self) -> DataFrame:
        return inv.inventory_union(self.items)

    @cached_property
    def totals(self) -> DataFrame:
        return inv.totals_guard(self.pages, self.response_facts)

    @cached_property
    def runs(self) -> DataFrame:
        return inv.latest_runs(self.response_facts)

    @cached_property
    def latest(self) -> DataFrame:
        return inv.inventory_latest(self.raw_items)

    @cached_property
    def active(self) -> DataFrame:
        return inv.active_inventory(self.latest, self.runs)

    @cached_property
    def stored(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, STORED_DETAILS, ["catalog_id", "id_registro"])
