"""Archive of every raw page, kept once, with an index that leads from each capture to its page."""

from __future__ import annotations

import os
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.session import shared_dir
from harvestry.sources.tables import CATALOG_PAGES, DETAIL_PAGES, LIST_HTML, MODAL_PAGES, read_table

# Column with the page and column with its time, by table.
PAGE_TABLES = {CATALOG_PAGES: ("body", "fetched_at"), DETAIL_PAGES: ("html", "captured_at"),
               LIST_HTML: ("html", "fetched_at"), MODAL_PAGES: ("html", "captured_at")}


def archive_pages(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Write the archive under `out` and return one row per distinct page with its size, number of captures and dates.

    `pages` holds each distinct text once, compressed, under its SHA-256. `index/<table>` holds every row of a table with
    the hash (null where there is no page) and the size instead of the page. Only the hashes are grouped to count
    captures; texts are shuffled once, after equal ones have been dropped within each task.
    """
    pages, captures = [], []
    for table, (page, at) in PAGE_TABLES.items():
        path = os.path.join(out, "index", table)
        rows = read_table(spark, base_dir, table).withColumn("sha256", F.sha2(page, 256))
        pages.append(rows.where(F.col("sha256").isNotNull()).select("sha256", F.col(page).alias("page")))
        rows.withColumn("bytes", F.octet_length(page).cast("bigint")).drop(page).write.mode("overwrite").parquet(path)
        index = spark.read.parquet(path).where(F.col("sha256").isNotNull()).distinct()
        captures.append(index.select("sha256", "bytes", F.col(at).alias("at")))
    (reduce(DataFrame.union, pages).dropDuplicates(["sha256"])
     .write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(out, "pages")))
    return reduce(DataFrame.union, captures).groupBy("sha256").agg(
        F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("captures"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))


def restored(spark: SparkSession, out: str, table: str) -> DataFrame:
    """The rows of `table` as they were archived under `out`, pages included."""
    page = PAGE_TABLES[table][0]
    index = spark.read.parquet(os.path.join(out, "index", table))
    pages = spark.read.parquet(os.path.join(out, "pages")).withColumnRenamed("page", page)
    return index.join(pages, "sha256", "left").drop("sha256", "bytes")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct page after archiving into a new folder beside the checkpoints."""
    return archive_pages(spark, base_dir, os.path.join(shared_dir(spark), f"archive-{uuid4().hex}"))


# Reference SQL (DuckDB, tables registered as views under their names).
PAGE_ARCHIVE_SQL = """
WITH captures AS (
    SELECT body AS page, fetched_at AS taken FROM (SELECT DISTINCT * FROM catalog_pages)
    UNION ALL SELECT html, captured_at FROM (SELECT DISTINCT * FROM detail_pages)
    UNION ALL SELECT html, fetched_at FROM (SELECT DISTINCT * FROM list_html)
    UNION ALL SELECT html, captured_at FROM (SELECT DISTINCT * FROM modal_pages))
SELECT sha256(page) AS sha256, strlen(page) AS bytes, count(*) AS captures, min(taken) AS first_at, max(taken) AS last_at
FROM captures WHERE page IS NOT NULL GROUP BY page
"""
