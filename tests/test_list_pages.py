"""List-service responses on hand-written pages: envelope checks, item typing,
pass merging and the batch ingest job.

All bodies are made up for the test; each row exercises one defect the page log
holds (failed transport, cut-off JSON, an HTML error page, success false, data
as an object, totals sent as text, ids as numbers, digit text or junk, copies
of a logged response, an item shifted between pages of one pass).
"""

import datetime as dt
import json
import os

import pytest

from harvestry.plans import inventory as Q

SCHEMA = ("catalog_id int, run_id int, pass_no int, page_no int, page_size int, fetched_at timestamp, "
          "http_status int, body string")
T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def body(items, total_items=5, total_pages=3, success=True, **extra):
    return json.dumps({"success": success, "totalItems": total_items, "totalPages": total_pages, "currentPage": 1,
                       "data": items, **extra}, ensure_ascii=False)


def item(i, **kw):
    base = {"idRegistro": i, "descripcionPuebloIndigena": "Maya", "gralCedula": f"C{i}",
            "gralNombreComunidad": f"Comunidad {i}", "cveEstado": "04", "gralEntidadFederativa": "Campeche",
            "cveMunicipio": "001", "gralMunicipio": "Calkiní", "idCcdi": 7, "region": 2}
    base.update(kw)
    return base


def t(m):
    return T0 + dt.timedelta(minutes=m)


ROWS = [
    # run 1, pass 0: page 2 shifts, so id 3 appears twice and id 4 not at all
    (1, 1, 0, 1, 2, t(0), 200, body([item(1), item(2)], total_items="5", total_pages="3")),
    (1, 1, 0, 2, 2, t(2), 200, body([item(2), item(3)])),
    (1, 1, 0, 3, 2, t(1), 200, body([item(5)])),
    (1, 1, 0, 3, 2, t(1), 200, body([item(5)])),                      # the same response logged twice
    # run 1, pass 1: finds id 4; one failed page
    (1, 1, 1, 1, 3, t(10), 200, body([item(1), item("4 "), item(" +3")])),
    (1, 1, 1, 2, 3, t(11), 503, None),
    # defects, each in its own response
    (1, 1, 2, 1, 2, t(20), 200, '{"success": true, "data": [1, 2'),   # cut off
    (1, 1, 2, 2, 2, t(21), 200, "<html><body>Error</body></html>"),
    (1, 1, 2, 3, 2, t(22), 200, body([item(9)], success=False)),
    (1, 1, 2, 4, 2, t(23), 200, json.dumps({"success": 1, "data": {"idRegistro": 1}})),
    (1, 1, 2, 5, 2, t(24), 0, '{"success": true, "data": []}'),
    (1, 1, 2, 6, 2, t(25), 200, json.dumps({"success": True, "data": [
        "texto", {"gralNombreComunidad": "sin id"}, item("x1"), item(6, idCcdi="abc"),
        item(7, idCcdi=None, region=False, extra="ignored"), item(None)]})),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pages")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(path / "catalog_pages.parquet"))
    spark.createDataFrame([(1, 1, T0, "{}", None)],
                          "id_registro bigint, catalog_id int, scraped_at timestamp, header_json string, "
                          "general_json string").write.parquet(str(path / "stored_details.parquet"))
    return str(path)


def test_envelope_validation(spark, base):
    got = {(r.pass_no, r.page_no): r.reason for r in Q.envelope_validation(spark, base).collect()}
    assert got == {(1, 2): "transport", (2, 1): "not_json", (2, 2): "not_json", (2, 3): "not_success",
                   (2, 4): "data_not_list", (2, 5): "transport"}


def test_item_rejects(spark, base):
    got = {r.item_no: r.reason for r in Q.item_rejects(spark, base).collect()}
    assert got == {0: "not_object", 1: "missing_id", 2: "bad_id", 3: "bad_number", 5: "bad_id"}


def test_list_ingest_types_items(spark, base):
    rows = Q.list_ingest(spark, base).collect()
    ids = sorted(r.id_registro for r in rows)
    # copies of one logged response count once; id 7 keeps missing-like numbers as 0
    assert ids == [1, 1, 2, 2, 3, 3, 4, 5, 7]
    seven = [r for r in rows if r.id_registro == 7][0]
    assert (seven.id_ccdi, seven.region, seven.cve_estado, seven.cve_municipio) == (0, 0, "04", "001")


def test_inventory_and_reconciliation(spark, base):
    union = {r.id_registro: r.first_pass for r in Q.inventory_union(spark, base).collect()}
    assert union == {1: 0, 2: 0, 3: 0, 5: 0, 4: 1, 7: 2}
    totals = Q.totals_guard(spark, base).collect()
    assert [(r.total_items, r.total_pages, r.ok) for r in totals] == [(5, 3, True)]
    rounds = sorted((r.pass_no, r.new_ids, r.collected, r.gap, r.reached)
                    for r in Q.reconcile_rounds(spark, base).collect())
    assert rounds == [(0, 4, 4, 1, False), (1, 1, 5, 0, True), (2, 1, 6, -1, False)]
    comp = Q.index_completeness(spark, base).collect()[0]
    assert (comp.reached_at_pass, comp.distinct_ids, comp.status) == (1, 6, "complete")
