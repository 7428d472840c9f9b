"""Column-pruned readers of the captured tables.

Every reader selects only the columns its caller names, so the parquet scan
reads just those (ReadSchema) and filters written afterwards reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestry.functions.json import keep_last_of_repeated_keys
from harvestry.session import table_path

CATALOG_PAGES = "catalog_pages"
DETAIL_PAGES = "detail_pages"
STORED_DETAILS = "stored_details"
LIST_HTML = "list_html"
MODAL_PAGES = "modal_pages"
META_ENTRIES = "meta_entries"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    keep_last_of_repeated_keys(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin `df` over at least `min_partitions` tasks (default: the
    cluster's cores) when its scan yields fewer.

    Parsing payloads (JSON bodies, HTML) is CPU-bound per row, and a table that
    arrives as one large row group is one scan task. A large table spread over
    many files already has enough partitions and is left as it is, so this
    adds no exchange at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
