"""Extraction rules on pages that one rule alone decides; every page is made up for the test."""

import datetime as dt
import glob
from harvestry.plans import details

AT = dt.datetime(2024, 5, 1, 12)
DETAIL = ("capture_id bigint, catalog_id int, id_registro bigint, run_id int, captured_at timestamp, "
          "landed_at timestamp, http_status int, html string")
POP_UP = "catalog_id int, page_no int, row_no int, captured_at timestamp, html string"
LIST = "catalog_id int, page_no int, fetched_at timestamp, html string"


def detail_page(pane: str) -> str:
    return ('<div class="fixed-div"><div class="row"><h6>Pueblo:</h6><p>Maya</p></div></div>'
            f'<div class="tab-pane active" id="tabDescripcion">{pane}</div>')


def pop_up(header: str, general: str) -> str:
    return (f'<div class="modal-body"><div>{header}</div><ul class="nav-tabs"><li><button data-bs-target="#g">Datos Generales'
            f'</button></li></ul><div class="tab-content"><div class="tab-pane" id="g">{general}</div></div></div>')


def test_general_pane_rules(spark, table_dir):
    chained = ('<div class="box row"><h6>Nombre en lengua indígena</h6><p>Xcalak</p></div>'
               '<div class="box row"><h6>Significado del nombre en lengua indígena</h6><p>Dos islas</p></div>'
               '<div class="box row"><h6>Nombre en lengua indígena</h6></div>')
    nested = ('<div class="row"><h6>Otra pregunta <span>No</span></h6>'
              '<h6>¿Pertenece a una asociación? <b><span>Sí</span></b></h6></div>')
    table = ('<table><thead><tr><th>Tipo</th><th>Según el pueblo</th></tr></thead><tbody><tr><td>Indígena</td></tr></tbody></table>')
    pages = [detail_page(f'<div class="wrap">{chained}</div>'), detail_page(nested), detail_page(table)]
    base = table_dir("detail_pages", [(n, 1, n, 1, AT, AT, 200, html) for n, html in enumerate(pages)], DETAIL)

    filled = {r.capture_id: r for r in details.late_fill(spark, base).collect()}
    assert (filled[0].nombre_lengua_indigena, filled[0].significado_nombres) == ("Xcalak", "Dos islas")
    answers = {r.capture_id: r.asociacion_regional for r in details.association_value(spark, base).collect()}
    assert answers == {0: "", 1: "Sí", 2: ""}
    kinds = [(r.capture_id, r.kind) for r in details.table_classify(spark, base).collect()]
    assert kinds == [(2, "tipo_comunidad")]
