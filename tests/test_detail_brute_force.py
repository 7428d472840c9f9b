"""Detail extraction on the sf0.01 captures against a brute-force version.

The brute-force version walks each page's element list (from the tokenizer,
tested on its own) with plain Python loops that follow the rules as written:
header block and general pane, row-positional header pairs with waiting
labels, and the population read from the pane's h6 labels. The Spark plans do
the same with windows and joins over all pages at once.
"""

import re

import pyarrow.parquet as pq
import pytest

from harvestry.plans import details as P
from harvestry.sources.html import parse_document
from tests.conftest import data_dir

COLS = ["ord", "end", "parent", "depth", "tag", "cls", "eid", "attrs", "text", "near_mark", "near_table", "near_tr"]


def norm(s):
    return " ".join((s or "").split())


def classes(e):
    return re.split(r"[ \t\n\r\f]+", e["cls"] or "")


def inside(outer, e):
    return outer["ord"] < e["ord"] <= outer["end"]


def sections(els):
    divs = [e for e in els if e["tag"] == "div"]
    fixed = [d for d in divs if "fixed-div" in classes(d)]
    card = [d for d in divs if "card-header" in classes(d)]
    hdr, hkind = (fixed[0], "fixed-div") if fixed else ((card[0], "card-header") if card else (None, None))
    by_id = [d for d in divs if d["eid"] == "tabDescripcion"]
    by_cls = [d for d in divs if d["cls"] is not None and re.search("tab-pane.*active", d["cls"])]
    gen, gkind = (by_id[0], "id") if by_id else ((by_cls[0], "class") if by_cls else (None, None))
    rows = [d for d in divs if hdr is not None and d["parent"] == hdr["ord"] and "row" in classes(d)]
    return hdr, hkind, gen, gkind, rows


def header_pairs(els, rows):
    pairs, first, waiting = {}, {}, []

    def pair(labels, values):
        for i, (lab, val) in enumerate(zip(labels, values)):
            if val != "":
                first.setdefault(lab, len(first))
                pairs[lab] = val

    for row in rows:
        labels = [norm(e["text"]) for e in els if e["tag"] == "h6" and inside(row, e)]
        values = [norm(e["text"]) for e in els if e["tag"] == "p" and inside(row, e)]
        if labels and values:
            pair(labels, values)
            waiting = []
        elif labels:
            waiting = labels
        elif values and waiting:
            pair(waiting, values)
            waiting = []
    return {(lab, pairs[lab], first[lab]) for lab in pairs}


def header_occurrences(els, hdr, rows):
    """Every header pairing in the order made: positional, else nearest-row."""
    occ, waiting = [], []
    for row in rows:
        labels = [norm(e["text"]) for e in els if e["tag"] == "h6" and inside(row, e)]
        values = [norm(e["text"]) for e in els if e["tag"] == "p" and inside(row, e)]
        if labels and values:
            occ += [(lab, val) for lab, val in zip(labels, values) if val != ""]
            waiting = []
        elif labels:
            waiting = labels
        elif values and waiting:
            occ += [(lab, val) for lab, val in zip(waiting, values) if val != ""]
            waiting = []
    if occ or hdr is None:
        return occ
    for e in els:
        if e["tag"] != "h6" or not inside(hdr, e) or norm(e["text"]) == "" or e["near_mark"] < 0:
            continue
        mark = els[e["near_mark"]]
        ps = [norm(x["text"]) for x in els if x["tag"] == "p" and inside(mark, x) and norm(x["text"]) != ""]
        if ps:
            occ.append((norm(e["text"]), ps[0]))
    return occ


def general_occurrences(els, gen):
    """Each h6 of a direct row of the pane with the p at the same index ('' when none)."""
    if gen is None:
        return []
    occ = []
    rows = [d for d in els if d["tag"] == "div" and d["parent"] == gen["ord"] and "row" in classes(d)]
    for row in rows:
        labels = [norm(e["text"]) for e in els if e["tag"] == "h6" and inside(row, e)]
        values = [norm(e["text"]) for e in els if e["tag"] == "p" and inside(row, e)]
        occ += [(lab, values[i] if i < len(values) else "") for i, lab in enumerate(labels)]
    return occ


def conflicts(pane, occ):
    out = set()
    seen = {}
    for lab, val in occ:
        if lab != "":
            seen.setdefault(lab, []).append(val)
    for lab, vals in seen.items():
        distinct = list(dict.fromkeys(vals))
        if len(distinct) > 1:
            out.add((pane, lab, len(vals), vals[0], vals[-1], tuple(distinct)))
    return out


def population(els, gen):
    found = None
    for e in els:
        if e["tag"] == "h6" and gen is not None and inside(gen, e):
            t = norm(e["text"])
            if "estimación" in t.lower() or "estimacion" in t.lower():
                m = re.match(r"^[^:]*:\s*([0-9,.]+)", t)
                if m:
                    found = m.group(1)
    return found


def table_rows(els):
    out = []
    tables = [e for e in els if e["tag"] == "table"]
    for table_no, t in enumerate(tables):
        theads = [e for e in els if e["tag"] == "thead" and e["near_table"] == t["ord"]]
        tbodies = [e for e in els if e["tag"] == "tbody" and e["near_table"] == t["ord"]]
        trs = [e for e in els if e["tag"] == "tr" and e["near_table"] == t["ord"]]

        def cells(tr):
            return [norm(e["text"]) for e in els if e["tag"] in ("th", "td") and e["near_tr"] == tr["ord"]]

        headers = []
        if theads:
            head_trs = [tr for tr in trs if inside(theads[0], tr)]
            headers = cells(head_trs[-1]) if head_trs else []
        data = [tr for tr in trs if inside(tbodies[0], tr)] if tbodies else trs[1:]
        row_no = 0
        for tr in data:
            values = cells(tr)
            if all(v == "" for v in values):
                continue
            named = {}
            for i, v in enumerate(values):
                named[headers[i] if i < len(headers) else f"columna_{i + 1}"] = v
            out.append((table_no, row_no, tuple(sorted(named.items()))))
            row_no += 1
    return out


@pytest.fixture(scope="module")
def expected():
    table = pq.read_table(f"{data_dir('sf0.01')}/detail_pages.parquet", columns=["capture_id", "http_status", "html"])
    out = {"sections": {}, "pairs": set(), "population": {}, "tables": set(), "conflicts": set()}
    for cid, status, doc in zip(*(table.column(c).to_pylist() for c in ["capture_id", "http_status", "html"])):
        if status != 200 or doc is None:
            continue
        els = [dict(zip(COLS, r)) for r in parse_document(doc, decode_twice=True)]
        hdr, hkind, gen, gkind, rows = sections(els)
        out["sections"][cid] = (hkind, gkind, len(rows))
        out["pairs"] |= {(cid, *p) for p in header_pairs(els, rows)}
        out["tables"] |= {(cid, *r) for r in table_rows(els)}
        out["conflicts"] |= {(cid, *c) for c in conflicts("header", header_occurrences(els, hdr, rows))}
        out["conflicts"] |= {(cid, *c) for c in conflicts("general", general_occurrences(els, gen))}
        pop = population(els, gen)
        if pop is not None:
            out["population"][cid] = pop
    return out


def test_sections_match(spark, expected):
    got = {r.capture_id: (r.header_kind, r.general_kind, r.header_rows)
           for r in P.section_find(spark, data_dir("sf0.01")).collect()}
    assert got == expected["sections"]


def test_header_pairs_match(spark, expected):
    got = {(r.capture_id, r.label, r.value, r.pos) for r in P.header_pairs(spark, data_dir("sf0.01")).collect()}
    assert got == expected["pairs"]


def test_population_matches(spark, expected):
    got = {r.capture_id: r.poblacion_total_estimada for r in P.population_text(spark, data_dir("sf0.01")).collect()}
    assert got == expected["population"]


def test_table_rows_match(spark, expected):
    got = {(r.capture_id, r.table_no, r.row_no, tuple(sorted(r.cells.items())))
           for r in P.table_rows(spark, data_dir("sf0.01")).collect()}
    assert got == expected["tables"]


def test_label_conflicts_match(spark, expected):
    got = {(r.capture_id, r.pane, r.label, r.occurrences, r.first_value, r.kept_value, tuple(r["values"]))
           for r in P.label_conflicts(spark, data_dir("sf0.01")).collect()}
    assert got == expected["conflicts"]
