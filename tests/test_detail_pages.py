"""Detail-page extraction on hand-written pages.

Every page below is made up for the test; each one exercises a layout or a
defect that captured pages show (labels in one row and values in the next, a
label given twice, rows nested one level down, tables without thead or with a
two-line thead, empty rows, double-encoded entities, failed captures).
"""

import datetime as dt
import json

import pytest

from harvestry.plans import details as P

SCHEMA = ("capture_id bigint, catalog_id int, id_registro bigint, run_id int, captured_at timestamp, "
          "landed_at timestamp, http_status int, html string")

FULL_PAGE = """<html><body>
<div class="fixed-div">
  <div class="row"><div class="col"><h6>Nombre de la Comunidad:</h6><p>San Juan</p></div>
                   <div class="col"><h6>Pueblo:</h6><p>Maya</p></div></div>
  <div class="row"><h6>Número de Registro:</h6><h6>Región:</h6></div>
  <div class="row"><p>REG-001</p><p>Sur</p></div>
  <div class="row"><h6>Color favorito:</h6><p>Azul</p></div>
  <div class="row"><h6>Pueblo:</h6><p>Maya  Yucateco</p></div>
</div>
<ul class="nav"><li><a href="#tabDescripcion">Datos Generales</a></li></ul>
<div class="tab-content"><div class="tab-pane fade show active" id="tabDescripcion">
  <div class="row"><h6>Nombre en lengua indígena:</h6><p>Xcalak</p></div>
  <div class="row"><h6>Estimación de población total: 1,234.</h6></div>
  <div class="row"><h6>¿Pertenece a alguna asociación regional? <span>Sí</span></h6></div>
  <h6>Tipo de comunidad</h6>
  <table><tr><td>primera fila</td></tr><tr><td>Indígena</td><td>Sí</td></tr></table>
  <h6>Localidad sede</h6>
  <table><thead><tr><th>Clave</th><th>Latitud</th><th>Longitud</th><th>Altitud</th></tr></thead>
    <tbody><tr><td>0001</td><td>18.5</td><td>-87.7</td><td>10</td></tr></tbody></table>
  <h6>Listado de asentamientos</h6>
  <table><thead><tr><th colspan="2">Asentamientos</th></tr><tr><th>Clave</th><th>Nombre</th></tr></thead>
    <tbody><tr><td>01</td><td>Uno</td></tr><tr><td></td><td> </td></tr>
    <tr><td>02</td><td>Dos</td><td>extra</td></tr></tbody></table>
</div></div>
</body></html>"""

NESTED_PAGE = """<html><body>
<div class="card-header"><div class="wrap">
  <div class="row"><div><h6>Entidad Federativa:</h6></div><div><p></p><p>Quintana Roo</p></div></div>
  <div class="arrow-box"><h6>Municipio:</h6><h6>Localidad:</h6><p>Othón P. Blanco</p></div>
</div></div>
<div class="tab-pane active"><div class="row"><h6>Autodenominación del pueblo:</h6>
  <p>Maaya &amp;amp; Otros</p></div></div>
</body></html>"""

EMPTY_PAGE = ('<div class="fixed-div"><div class="row"><h6>Sin datos</h6></div></div>'
              '<div id="tabDescripcion"><div class="row"><h6>Nada</h6></div></div>' + " " * 10 + "<p></p>" * 5)
NO_STRUCTURE = "<div class='container'>" + "<p>texto</p>" * 30 + "</div>"
SHORT_99 = "<p>" + "x" * 92 + "</p>"

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _row(cid, status, html):
    return (cid, 1, 100 + cid, 1, T0 + dt.timedelta(minutes=cid), T0 + dt.timedelta(minutes=cid), status, html)


PAGES = [
    _row(1, 200, FULL_PAGE),
    _row(2, 200, NESTED_PAGE),
    _row(3, 500, None),
    _row(4, 200, "<html>Not found</html>"),
    _row(5, 200, NO_STRUCTURE),
    _row(6, 0, "  error body  "),
    _row(7, 200, EMPTY_PAGE),
    _row(8, 200, "   \n" + SHORT_99 + "\n  "),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("detail")
    spark.createDataFrame(PAGES, SCHEMA).write.parquet(str(path / "detail_pages.parquet"))
    return str(path)


def by_capture(df):
    return {r["capture_id"]: r.asDict(recursive=True) for r in df.collect()}


def test_capture_validation(spark, base):
    got = {r.capture_id: (r.status, r.length) for r in P.capture_validation(spark, base).collect()}
    assert got == {1: ("ok", len(FULL_PAGE)), 2: ("ok", len(NESTED_PAGE)), 3: ("transport", None),
                   4: ("too_short", 22), 5: ("structure", len(NO_STRUCTURE)), 6: ("transport", 10),
                   7: ("ok", len(EMPTY_PAGE.strip())), 8: ("too_short", 99)}


def test_section_find(spark, base):
    got = {r.capture_id: (r.header_kind, r.general_kind, r.header_rows) for r in P.section_find(spark, base).collect()}
    assert got[1] == ("fixed-div", "id", 5)
    assert got[2] == ("card-header", "class", 0)
    assert got[5] == (None, None, 0)
    assert 3 not in got and 6 not in got  # failed transport is never parsed


def test_header_pairs_positional(spark, base):
    got = sorted((r.capture_id, r.pos, r.label, r.value) for r in P.header_pairs(spark, base).collect())
    assert got == [
        (1, 0, "Nombre de la Comunidad:", "San Juan"),
        (1, 1, "Pueblo:", "Maya Yucateco"),       # given twice: later value, first position
        (1, 2, "Número de Registro:", "REG-001"),  # labels waiting for the next row
        (1, 3, "Región:", "Sur"),
        (1, 4, "Color favorito:", "Azul"),
    ]


def test_pairs_fallback(spark, base):
    got = sorted((r.capture_id, r.label, r.value) for r in P.pairs_fallback(spark, base).collect())
    assert got == [(2, "Entidad Federativa:", "Quintana Roo"), (2, "Localidad:", "Othón P. Blanco"),
                   (2, "Municipio:", "Othón P. Blanco")]


def test_route_header(spark, base):
    got = by_capture(P.route_header(spark, base))
    assert got[1] == {"capture_id": 1, "nombre_comunidad": "San Juan", "pueblo": "Maya Yucateco", "region": "Sur",
                      "numero_registro": "REG-001", "entidad_federativa": "", "municipio": "", "localidad": "",
                      "unidad_administrativa": "", "raw": {"color_favorito": "Azul"}}
    assert (got[2]["entidad_federativa"], got[2]["municipio"], got[2]["localidad"]) == (
        "Quintana Roo", "Othón P. Blanco", "Othón P. Blanco")
    assert got[7]["raw"] == {}


def test_general_fields(spark, base):
    g = by_capture(P.route_general(spark, base))
    assert g[1]["nombre_lengua_indigena"] == "Xcalak"
    assert g[1]["poblacion_total_estimada"] == "1,234."
    assert g[1]["asociacion_regional"] == "Sí"
    assert g[2]["autodenominacion_pueblo"] == "Maaya & Otros"   # decoded twice
    pop = {r.capture_id: r.poblacion_total_estimada for r in P.population_text(spark, base).collect()}
    assert pop == {1: "1,234."}


def test_clean_html_text(spark, base):
    rows = [r for r in P.clean_html_text(spark, base).collect() if r.capture_id == 2]
    assert [r.ord for r in rows] == list(range(len(rows)))
    texts = [(r.tag, r.text) for r in rows]
    assert ("p", "Maaya & Otros") in texts and ("p", "") in texts and ("h6", "Municipio:") in texts


def test_table_rows_and_kinds(spark, base):
    rows = sorted((r.capture_id, r.table_no, r.row_no, r.cells) for r in P.table_rows(spark, base).collect())
    assert rows == [
        (1, 0, 0, {"columna_1": "Indígena", "columna_2": "Sí"}),   # no thead: first row is not data
        (1, 1, 0, {"Clave": "0001", "Latitud": "18.5", "Longitud": "-87.7", "Altitud": "10"}),
        (1, 2, 0, {"Clave": "01", "Nombre": "Uno"}),                # two-line thead: last row names cells
        (1, 2, 1, {"Clave": "02", "Nombre": "Dos", "columna_3": "extra"}),  # empty row dropped
    ]
    kinds = sorted((r.capture_id, r.kind, r.table_no, r.title, r.rows) for r in P.table_classify(spark, base).collect())
    assert kinds == [(1, "listado_asentamientos", 2, "listado de asentamientos", 2),
                     (1, "localidad_sede", 1, "localidad sede", 1),
                     (1, "tipo_comunidad", 0, "tipo de comunidad", 1)]
    coords = [(r.capture_id, r.latitud, r.longitud, r.altitud) for r in P.coordinates(spark, base).collect()]
    assert coords == [(1, "18.5", "-87.7", "10")]


def test_settlement_list(spark, base):
    got = sorted((r.id_registro, r.row_no, r.clave, r.nombre) for r in P.settlement_list(spark, base).collect())
    assert got == [(101, 0, "01", "Uno"), (101, 1, "02", "Dos")]


def test_detail_extract_and_dead_letters(spark, base):
    recs = by_capture(P.detail_extract(spark, base))
    assert sorted(recs) == [1, 2]
    head = json.loads(recs[1]["encabezado_json"])
    assert head["nombre_comunidad"] == "San Juan" and head["color_favorito"] == "Azul"
    gen = json.loads(recs[1]["datos_generales_json"])
    assert gen["latitud_sede"] == "18.5" and gen["poblacion_total_estimada"] == "1,234."
    assert [r["Nombre"] for r in gen["listado_asentamientos"]] == ["Uno", "Dos"]
    assert gen["tipo_comunidad"] == [{"columna_1": "Indígena", "columna_2": "Sí"}]
    dead = {int(r.reference.split()[-1]): r.phase for r in P.detail_dead_letters(spark, base).collect()}
    assert dead == {3: "transport", 4: "too_short", 5: "structure", 6: "transport", 7: "empty", 8: "too_short"}
    flags = {r.capture_id: r.rejected for r in P.validate_signal(spark, base).collect()}
    assert flags == {1: False, 2: False, 7: True}


def test_capture_field_changes(spark, tmp_path):
    # Made-up recaptures of one record: the people's name changes in the third capture.
    page_b = FULL_PAGE.replace("Maya  Yucateco", "Maya Peninsular")
    rows = [(11, 1, 500, 1, T0, T0, 200, FULL_PAGE), (12, 1, 500, 1, T0 + dt.timedelta(days=1), T0, 200, FULL_PAGE),
            (13, 1, 500, 2, T0 + dt.timedelta(days=2), T0, 200, page_b), (14, 1, 500, 2, T0 + dt.timedelta(days=3),
                                                                           T0, 503, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "detail_pages.parquet"))
    got = [(r.id_registro, r.field, r.captures, r.distinct_values, r.first_value, r.last_value)
           for r in P.capture_field_changes(spark, str(tmp_path)).collect()]
    assert got == [(500, "pueblo", 3, 2, "Maya Yucateco", "Maya Peninsular")]


# Made up for the test: the header rows sit one level down (so only
# nearest-row pairing applies), one label repeats with a new value and one with
# the same value; the general pane repeats a label once without a value, once
# within one row, and repeats an empty label.
CONFLICT_PAGE = """<html><body>
<div class="card-header"><div class="wrap">
  <div class="box row"><h6>Municipio:</h6><p>Uno</p></div>
  <div class="box row"><h6>Municipio:</h6><p>Dos</p></div>
  <div class="box row"><h6>Localidad:</h6><p>Igual</p></div>
  <div class="box row"><h6>Localidad:</h6><p>Igual</p></div>
</div></div>
<div id="tabDescripcion">
  <div class="row"><h6>Nombre en lengua indígena:</h6><p>Primero</p></div>
  <div class="row"><h6>Nombre en lengua indígena:</h6></div>
  <div class="row"><h6></h6><p>a</p></div>
  <div class="row"><h6></h6><p>b</p></div>
  <div class="row"><h6>Otro:</h6><p>x</p><h6>Otro:</h6><p>y</p></div>
</div>
</body></html>"""


def test_label_conflicts(spark, table_dir):
    base = table_dir("detail_pages", [_row(1, 200, FULL_PAGE), _row(2, 200, CONFLICT_PAGE), _row(3, 200, NESTED_PAGE),
                                      _row(4, 500, None)], SCHEMA)
    got = sorted((r.capture_id, r.id_registro, r.pane, r.label, r.occurrences, r.first_value, r.kept_value,
                  tuple(r["values"])) for r in P.label_conflicts(spark, base).collect())
    assert got == [
        (1, 101, "header", "Pueblo:", 2, "Maya", "Maya Yucateco", ("Maya", "Maya Yucateco")),
        (2, 102, "general", "Nombre en lengua indígena:", 2, "Primero", "", ("Primero", "")),
        (2, 102, "general", "Otro:", 2, "x", "y", ("x", "y")),
        (2, 102, "header", "Municipio:", 2, "Uno", "Dos", ("Uno", "Dos")),
    ]
    # what routing kept is the later value
    header = by_capture(P.route_header(spark, base))
    assert header[2]["municipio"] == "Dos"


def test_unrouted_labels(spark, base):
    got = sorted(tuple(r) for r in P.unrouted_labels(spark, base).collect())
    assert ("header", "color_favorito", 1, 1, "Azul") in got
    assert all(slug != "pueblo" for _, slug, *_ in got)   # routed labels never appear


def test_unrouted_labels_count_raw_entries(spark, sf001):
    want = {}
    for pane, q in (("header", P.route_header), ("general", P.route_general)):
        for r in q(spark, sf001).collect():
            for slug, value in r["raw"].items():
                want.setdefault((pane, slug), []).append(value)
    want = {k: (len(v), len(set(v)), min(v)) for k, v in want.items()}
    got = {(r.pane, r.slug): (r.captures, r.distinct_values, r.example_value)
           for r in P.unrouted_labels(spark, sf001).collect()}
    assert got == want


def test_what_is_read_from_a_page_is_joined_where_it_lies(spark, table_dir):
    at = dt.datetime(2024, 5, 1)
    base = table_dir("detail_pages", [(n, 1, n, 1, at, at, 200, FULL_PAGE) for n in range(20)], SCHEMA)
    joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        records = P.counted_records(P.DetailInputs(spark, base))
        plan = records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joins)
    assert plan.count("SortMergeJoin") > 5
    assert plan.count("Exchange") == 1  # the slugs of the seat's cells, computed in Python, one row per page
    assert {(r["status"], r["latitud_sede"], len(r["listado_asentamientos"])) for r in records.collect()} == {("ok", "18.5", 2)}
