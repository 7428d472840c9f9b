"""The whole harvest on hand-written responses, pages and stored details, run twice over one growing store.

All rows are made up for the test. Records 1 to 8 are listed; 9 vanished.
"""

import datetime as dt
import glob
import gzip
import json
import os
import shutil

import pytest
from harvestry.plans import details, inventory
from tests.test_detail_pages import EMPTY_PAGE, FULL_PAGE, NO_STRUCTURE
from tests.test_detail_pages import SCHEMA as DETAIL_SCHEMA
from tests.test_list_pages import SCHEMA as LIST_SCHEMA
from tests.test_list_pages import body, item

T0 = dt.datetime(2024, 5, 1)
STORED_SCHEMA = "id_registro bigint, catalog_id int, scraped_at timestamp, header_json string, general_json string"


def day(n):
    return T0 + dt.timedelta(days=n)


def page(name="San Juan", number="REG-001", population="1,234."):
    return FULL_PAGE.replace("San Juan", name).replace("REG-001", number).replace("1,234.", population)


def capture(cid, record, at, html, status=200, catalog=1):
    return (cid, catalog, record, 2, day(at), day(at), status, html)


ITEMS = [item(1), item(2, descripcionPuebloIndigena=""), item(3, cveEstado="20"), item(4), item(5, cveEstado=None), *map(item, (6, 7, 8))]
RESPONSES = [
    (1, 1, 0, 1, 9, day(0), 200, body([*ITEMS, item(9)], total_items=9, total_pages=1)),
    (1, 2, 0, 1, 9, day(9), 200, body(ITEMS, total_items=8, total_pages=1)),
    (1, 2, 0, 1, 9, day(9), 200, body(ITEMS, total_items=8, total_pages=1)),
    (1, 2, 0, 2, 9, day(9), 503, None),
]
STORED = [
    (1, 1, day(2), '{"numero_registro": "OLD-1", "pueblo": "Maya", "region": "Norte"}', '{"poblacion_total_estimada": 50}'),
    (2, 1, day(2), "{cut off", None),
    (9, 1, day(2), '{"numero_registro": "OLD-9"}', "{}"),
    (3, 2, day(2), '{"numero_registro": "OTHER"}', "{}"),  # the same id in another catalogue
]
CAPTURES = [
    capture(10, 1, 1, page("Antes")), capture(11, 1, 3, page("Ahora", "OLD-1")), capture(12, 1, 4, EMPTY_PAGE), capture(13, 1, 5, page("Nunca"), status=500),
    capture(20, 2, 3, page("Dos", "OLD-2")),
    capture(31, 3, 4, page("Tarde", "N-3b")), capture(30, 3, 3, page("Pronto", "N-3")), capture(32, 3, 3, page("Empate", "N-3c")),
    capture(40, 4, 3, EMPTY_PAGE), capture(41, 4, 4, NO_STRUCTURE), capture(42, 4, 5, None, status=0),
    *[capture(50 + k, 5, k, EMPTY_PAGE) for k in range(6)], capture(56, 5, 8, page("Quinta", "N-3", "sin dato")), capture(57, 5, 9, page("Sexta")),
    capture(60, 6, 3, page("Seis", "N-6", "2,000"), catalog=2),
    capture(70, 7, 3, page("Siete", " N-7 ", "10")),
    capture(90, 9, 3, page("Nueve")),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("harvest")
    for name, rows, schema in (("catalog_pages", RESPONSES, LIST_SCHEMA), ("detail_pages", CAPTURES, DETAIL_SCHEMA), ("stored_details", STORED, STORED_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("out") / "run")


def test_versions_end_by_change_or_absence(spark, tmp_path):
    def response(run, items, at=0, **kw):
        return (1, run, 0, 1, 9, day(run) + dt.timedelta(hours=at), 200, body(items, **kw))

    rows = [
        response(1, [item(1), item(2), item(3)]),
        response(3, [item(1), item(2, gralCedula="C2 "), item(4)]), response(3, [item(1), item(2, gralCedula="C2 "), item(4)]),
        response(5, [item(1, region=9)]), response(5, [item(1)], at=1),  # the later occurrence counts
        (1, 6, 0, 1, 9, day(6), 503, None),                              # no valid response: not a run
        response(7, [item(1, region=3), item(2), item(3)]),
        (2, 7, 0, 1, 9, day(7), 200, body([item(1)])),
    ]
    spark.createDataFrame(rows, LIST_SCHEMA).write.parquet(str(tmp_path / "catalog_pages.parquet"))
    got = {(r["catalog_id"], r["id_registro"], r["from_run"]): (r["to_run"], r["ended"], r["cedula"], r["region"])
           for r in inventory.inventory_history(spark, str(tmp_path)).collect()}
    assert got == {
        (1, 1, 1): (5, "changed", "C1", 2), (1, 1, 7): (7, None, "C1", 3),
        (1, 2, 1): (1, "changed", "C2", 2), (1, 2, 3): (3, "vanished", "C2 ", 2), (1, 2, 7): (7, None, "C2", 2),
        (1, 3, 1): (1, "vanished", "C3", 2), (1, 3, 7): (7, None, "C3", 2),
        (1, 4, 3): (3, "vanished", "C4", 2), (2, 1, 7): (7, None, "C1", 2)}


def test_pass_gaps(spark, tmp_path):
    def response(pass_no, page_no, items, run=1, status=200):
        return (1, run, pass_no, page_no, 2, day(pass_no), status, None if items is None else body(items))

    rows = [
        response(0, 1, [item(1), item(2)]), response(0, 2, [item(2)]), response(0, 2, [item(2)]),
        response(1, 1, [item(1), item("x")]), response(1, 1, [item(1), item("x")]), response(1, 2, None, status=503), response(1, 3, None, status=0),
        response(2, 1, [item(1), item(2), item(3)]),
        response(3, 1, None, status=500),            # no valid response: not a pass that can miss ids
        response(0, 1, [item(7)], run=2),
    ]
    spark.createDataFrame(rows, LIST_SCHEMA).write.parquet(str(tmp_path / "catalog_pages.parquet"))
    assert {tuple(r) for r in inventory.pass_gaps(spark, str(tmp_path)).collect()} == {
        (1, 1, 1, 2, 2, 2, 1), (1, 1, 0, 3, 1, 0, 0), (1, 1, 1, 3, 1, 2, 1)}


def test_settlement_gazetteer(spark, tmp_path):
    def listed(*rows):
        head = "<tr><th>Clave</th><th>Nombre</th><th>Ámbito</th><th>Latitud</th></tr>"
        cells = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
        at = FULL_PAGE.index("<h6>Listado de asentamientos</h6>")
        return FULL_PAGE[:at] + f"<h6>Listado de asentamientos</h6><table><thead>{head}</thead><tbody>{cells}</tbody></table></div></div></body></html>"

    rows = [
        capture(1, 1, 1, listed(("001", "Viejo", "Rural", "1"))),                       # replaced by a later page of the record
        capture(2, 1, 2, listed(("001", "Uno", "Rural", "1.50"), ("", "Sin clave", "", ""), ("1", "Otro", "", ""))),
        capture(3, 2, 3, listed(("001", "UNO", "Urbana", "1.5"), ("001", "Uno", "", "1.6"))),
        capture(4, 3, 1, listed(("001", "Uno", "Rural", "9")), catalog=2),
    ]
    spark.createDataFrame(rows, DETAIL_SCHEMA).write.parquet(str(tmp_path / "detail_pages.parquet"))
    assert {tuple(r) for r in details.settlement_gazetteer(spark, str(tmp_path)).collect()} == {
        (1, "001", "Uno", "", "1.6", "", 2, 2), (1, "1", "Otro", "", "", "", 1, 1), (2, "001", "Uno", "Rural", "9", "", 1, 1)}
