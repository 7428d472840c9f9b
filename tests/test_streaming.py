"""Incremental jobs: the folded stream result equals the batch result, a
restarted job repeats nothing, and rows delivered twice change nothing."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harvestry.plans import captures, details, inventory
from harvestry.streaming import jobs
from tests.conftest import data_dir


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_pages(tmp_path_factory):
    """catalog_pages of sf0.001 split into two files in arrival order."""
    src = os.path.join(data_dir("sf0.001"), "catalog_pages.parquet")
    folder = tmp_path_factory.mktemp("arrivals")
    table = pq.read_table(src).sort_by("fetched_at")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(folder / "catalog_pages-0.parquet"))
    pq.write_table(table.slice(half), str(folder / "catalog_pages-1.parquet"))
    return folder, table, half


def test_stream_inventory_restart_and_repeats(spark, split_pages, tmp_path):
    folder, table, half = split_pages
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_list_ingest_stream(spark, str(folder), "catalog_pages-*.parquet", out, ckpt, max_files=1)
    first = rows(jobs.read_stream_inventory(spark, out), ["catalog_id", "run_id", "id_registro", "first_pass"])
    batch = rows(inventory.inventory_union(spark, data_dir("sf0.001")),
                 ["catalog_id", "run_id", "id_registro", "first_pass"])
    assert first == batch
    items_before = spark.read.parquet(os.path.join(out, "items")).count()
    # Restart on the same folders: nothing new, nothing repeated.
    jobs.run_list_ingest_stream(spark, str(folder), "catalog_pages-*.parquet", out, ckpt)
    assert spark.read.parquet(os.path.join(out, "items")).count() == items_before
    # The first half arrives again as a new file: the folded result is unchanged.
    pq.write_table(table.slice(0, half), str(folder / "catalog_pages-2.parquet"))
    jobs.run_list_ingest_stream(spark, str(folder), "catalog_pages-*.parquet", out, ckpt)
    assert rows(jobs.read_stream_inventory(spark, out), ["catalog_id", "run_id", "id_registro", "first_pass"]) == batch


def test_stream_capture_latest_matches_batch(spark, tmp_path):
    base = data_dir("sf0.001")
    folder = tmp_path / "captures"
    folder.mkdir()
    table = pq.read_table(os.path.join(base, "detail_pages.parquet")).sort_by("landed_at")
    third = table.num_rows // 3
    for i, start in enumerate(range(0, table.num_rows, third)):
        pq.write_table(table.slice(start, third), str(folder / f"detail_pages-{i}.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_capture_intake_stream(spark, str(folder), "detail_pages-*.parquet", out, ckpt, max_files=1)
    got = rows(jobs.read_capture_latest(spark, out),
               ["catalog_id", "id_registro", "capture_id", "run_id", "captured_at", "captures"])
    caps = details.DetailInputs(spark, base).captures
    best = details.latest_usable_captures(caps).join(caps.select("capture_id", "run_id", "captured_at"), "capture_id")
    want = rows(best, ["catalog_id", "id_registro", "capture_id", "run_id", "captured_at", "captures"])
    assert got == want


def test_stream_details_match_batch(spark, tmp_path):
    base = data_dir("sf0.001")
    folder = tmp_path / "captures"
    folder.mkdir()
    shutil.copy(os.path.join(base, "detail_pages.parquet"), str(folder / "detail_pages-0.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    jobs.run_detail_stream(spark, str(folder), "detail_pages-*.parquet", out, ckpt)
    got = jobs.read_stream_records(spark, out)
    want = details.detail_extract(spark, base)
    assert rows(got, want.columns) == rows(want, want.columns)
    header = details.DetailInputs(spark, base).header
    joined = got.join(header.select("capture_id", F.col("nombre_comunidad").alias("n")), "capture_id")
    assert joined.where(F.col("n") != F.col("nombre_comunidad")).count() == 0
