"""Replayed runs, renewed details, the page archive and settlement comparisons on rows made up for the test."""

import json
import math

import pytest

from harvestry.plans import archive, renewal, replay, settlements
from tests.compare import duck, rows_of_duck, rows_of_spark
from tests.test_detail_pages import EMPTY_PAGE
from tests.test_detail_pages import SCHEMA as DETAIL_SCHEMA
from tests.test_harvest import CAPTURES, STORED, STORED_SCHEMA, day, page
from tests.test_list_pages import SCHEMA as LIST_SCHEMA
from tests.test_list_pages import body, item


def shot(cid, record, run, at, html, status=200):
    return (cid, 1, record, run, day(at), day(at), status, html)


def test_replayed_runs(spark, table_dir, tmp_path):
    def response(run, ids, total):
        return (1, run, 0, 1, 9, day(10 * run), 200, body([item(i) for i in ids], total_items=total, total_pages=1))

    table_dir("catalog_pages", [
        response(1, [1, 2, 3, 4], 4), response(1, [1, 2, 3, 4], 4),
        response(2, [1, 2, 3, 5], 4), (1, 3, 0, 1, 9, day(30), 503, None),  # run 3 has no valid response
        response(4, [2, 3, 4], 3), response(5, [], 0)], LIST_SCHEMA)
    table_dir("stored_details", [(1, 1, day(0), "{cut off", None)], STORED_SCHEMA)
    table_dir("detail_pages", [
        shot(1, 1, 1, 11, page()),                                     # stored before: never parsed
        shot(2, 2, 1, 11, page()), shot(3, 2, 2, 21, EMPTY_PAGE),      # enters in run 1; its later page is not tried
        shot(4, 3, 1, 12, EMPTY_PAGE), shot(5, 3, 2, 21, None, 503), shot(6, 3, 4, 40, page()),
        shot(7, 4, 2, 1, page()),                                      # run 2 doesn't list it
        *[shot(10 + k, 5, 2, 20 + k / 10, EMPTY_PAGE) for k in range(6)], shot(20, 5, 2, 29, page())], DETAIL_SCHEMA)
    out = str(tmp_path / "out")
    want = {(1, 1, 4, 4, 1, 1, 1, 1, "missing_details"), (1, 2, 4, 4, 2, 1, 1, 0, "missing_details"),
            (1, 4, 3, 3, 1, 1, 0, 1, "missing_details"), (1, 5, 0, 0, 0, 0, 0, 0, "ok")}
    assert {tuple(r) for r in replay.replay_runs(spark, table_dir.path, out).collect()} == want
    assert {(r["id_registro"], r["run_id"], r["capture_id"]) for r in spark.read.parquet(f"{out}/details").collect()} == {
        (2, 1, 2), (3, 4, 6), (5, 2, 20)}
    assert {r["reference"] for r in spark.read.parquet(f"{out}/dead_letters").collect()} == {
        "capture 4", "capture 5", *[f"capture {10 + k}" for k in range(6)]}
    assert {tuple(r) for r in replay.replay_runs(spark, table_dir.path, out).collect()} == want  # once more changes nothing
    assert spark.read.parquet(f"{out}/details").count() == 3 and spark.read.parquet(f"{out}/items").count() == 11


@pytest.fixture(scope="module")
def renewed(spark, tmp_path_factory):
    base, out = (str(tmp_path_factory.mktemp(n)) for n in ("renewal", "renewed"))
    later = [shot(14, 1, 2, 6, page("Ahora", "")), shot(15, 1, 2, 2, page("Entonces", "OLD-1"))]
    stored = [(1, 1, day(2), '{"numero_registro": "OLD-1", "nota": "n"}', '{"poblacion_total_estimada": 50, "lista": [1]}'), *STORED[1:],
              (50, 1, day(2), '{"pueblo": "Solo"}', None)]
    spark.createDataFrame([*CAPTURES, *later], DETAIL_SCHEMA).write.parquet(f"{base}/detail_pages.parquet")
    spark.createDataFrame(stored, STORED_SCHEMA).write.parquet(f"{base}/stored_details.parquet")
    return base, out, renewal.renew_details(spark, base, out).collect()


def test_renewed_values(renewed):
    got = {(r["catalog_id"], r["id_registro"], r["field"]): tuple(r)[3:] for r in renewed[2]}
    assert got[1, 1, "nombre_comunidad"] == ("Ahora", day(6), 14, True)
    assert got[1, 1, "numero_registro"] == ("OLD-1", day(3), 11, False)  # the newest page has none and doesn't erase it
    assert got[1, 1, "poblacion_total_estimada"] == ("1,234.", day(6), 14, True)
    assert got[1, 50, "pueblo"] == ("Solo", day(2), None, False) and (1, 50, "region") not in got
    assert got[1, 3, "numero_registro"] == ("N-3b", day(4), 31, False)   # nothing stored, so nothing changed
    assert got[2, 3, "numero_registro"] == ("OTHER", day(2), None, False)
    assert not [k for k in got if k[1] == 4]                             # every page rejected
    assert all(v[0] != "" for v in got.values())


def test_conflicts_of_list_and_detail(spark):
    rows = [
        (1, 1, "stored", None, "San  José", "Maya", "Yucatán", "", '{"nombre_comunidad": "SAN JOSE", "pueblo": "Otomí", "municipio": "X"}'),
        (1, 2, "capture", 7, "Uno", "Dos", "Tres", "Cuatro", '{"nombre_comunidad": "a", "pueblo": "b", "entidad_federativa": "c", "municipio": 4}'),
        (1, 3, "stored", None, "Uno", None, "Tres", " ", "{cut off")]
    names = "nombre_comunidad string, pueblo_indigena string, entidad_federativa string, municipio string"
    df = spark.createDataFrame(rows, f"catalog_id int, id_registro bigint, source string, capture_id bigint, {names}, header_json string")
    df = df.selectExpr("*", "cast(null as string) general_json")
    assert {tuple(r) for r in renewal.conflicting_fields(df).collect()} == {
        (1, 1, "pueblo_indigena", "Maya", "Otomí", "stored", None, 1),
        (1, 2, "nombre_comunidad", "Uno", "a", "capture", 7, 4), (1, 2, "pueblo_indigena", "Dos", "b", "capture", 7, 4),
        (1, 2, "entidad_federativa", "Tres", "c", "capture", 7, 4), (1, 2, "municipio", "Cuatro", "4", "capture", 7, 4)}


def test_archive_restores_every_capture(spark, table_dir, tmp_path):
    text = "página  \r\n"
    table_dir("catalog_pages", [(1, 1, 0, 1, 9, day(5), 200, text), (1, 1, 0, 1, 9, day(5), 200, text), (1, 1, 0, 2, 9, day(5), 0, None)], LIST_SCHEMA)
    table_dir("detail_pages", [shot(1, 1, 1, 3, text), shot(2, 1, 1, 3, text.strip()), shot(3, 1, 1, 4, "", 500)], DETAIL_SCHEMA)
    table_dir("list_html", [(1, 1, day(9), "")], "catalog_id int, page_no int, fetched_at timestamp, html string")
    table_dir("modal_pages", [(2, 1, 1, day(1), text)], "catalog_id int, page_no int, row_no int, captured_at timestamp, html string")
    out = str(tmp_path / "out")
    got = {tuple(r)[1:] for r in archive.archive_pages(spark, table_dir.path, out).collect()}
    assert got == {(11, 3, day(1), day(5)), (7, 1, day(3), day(3)), (0, 2, day(4), day(9))}
    assert spark.read.parquet(f"{out}/pages").count() == 3
    for table in archive.PAGE_TABLES:
        before = spark.read.parquet(f"{table_dir.path}/{table}.parquet")
        assert rows_of_spark(archive.restored(spark, out, table).select(*before.columns)) == rows_of_spark(before)


def test_archive_matches_reference_sql(spark, sf0001):
    assert rows_of_spark(archive.page_archive(spark, sf0001)) == rows_of_duck(duck(sf0001), archive.PAGE_ARCHIVE_SQL)


def test_shared_settlements(spark):
    rows = [(1, 1, "01", "Uno"), (1, 1, "01", "One"), (1, 1, "02", ""), (1, 1, "03", "Tres"),
            (1, 2, "01", "One"), (1, 2, "02", ""), (1, 3, "1", "Uno"), (1, 3, "03", "tres"), (2, 4, "01", "Uno")]
    rows += [(3, k, "hot", "x") for k in range(40)]
    got = {tuple(r) for r in settlements.shared_pairs(
        spark.createDataFrame(rows, "catalog_id int, id_registro bigint, clave string, nombre string")).collect()}
    assert got == {(1, 1, 2, 2, 1, 0, 1), (1, 1, 3, 1, 2, 1, 0), *[(3, a, b, 1, 0, 0, 1) for b in range(40) for a in range(b)]}


def test_reach(spark):
    seats = [(1, 1, "0", "+0.0"), (1, 2, " 90.0 ", "-180"), (1, 3, "90.1", "0"), (1, 4, "1,5", "0"), (1, 5, "10", "10"), (1, 6, "", "")]
    places = [(1, 1, 0, "0", "1"), (1, 1, 1, "0", "180"), (1, 1, 2, "0", "180.0"), (1, 1, 3, "0", "181"), (1, 1, 4, "1e1", "0"),
              (1, 2, 0, "", ""), (1, 3, 0, "0", "0")]
    place = "latitud string, longitud string"
    got = {r["id_registro"]: tuple(r)[2:] for r in settlements.reach(
        spark.createDataFrame(seats, f"catalog_id int, id_registro bigint, {place}"),
        spark.createDataFrame(places, f"catalog_id int, id_registro bigint, row_no int, {place}")).collect()}
    assert got[1] == (0.0, 0.0, 3, 2, pytest.approx(math.pi * 6371), 1)
    assert got[2] == (90.0, -180.0, 0, 1, None, None) and got[5] == (10.0, 10.0, 0, 0, None, None) and set(got) == {1, 2, 5}
