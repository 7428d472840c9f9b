"""The element relation built from one HTML document."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

from harvestry.functions.text import norm_space
from harvestry.operators import detail
from harvestry.session import checkpoint_by
from harvestry.sources import html
from harvestry.sources.html import BATCH_CHARS, element_batches, html_elements, parse_document

COLS = ["ord", "end", "parent", "depth", "tag", "cls", "eid", "attrs", "text", "near_mark", "near_table", "near_tr"]


def rows(doc, **kw):
    return [dict(zip(COLS, r)) for r in parse_document(doc, **kw)]


def test_spans_parents_and_text():
    els = rows('<div class="row"><h6>A<b>b</b></h6><p>v&nbsp;1</p></div><p>x</p>')
    assert [(e["tag"], e["ord"], e["end"], e["parent"]) for e in els] == [
        ("div", 0, 3, -1), ("h6", 1, 2, 0), ("b", 2, 2, 1), ("p", 3, 3, 0), ("p", 4, 4, -1)]
    assert els[1]["text"] == "Ab"          # descendant text joined without separator
    assert els[3]["text"] == "v\xa01"      # character references decoded
    assert els[1]["near_mark"] == 0 and els[4]["near_mark"] == -1


def test_implied_end_tags():
    # An unclosed <p> is closed by the next block start; <li>, <td>, <tr> close their open siblings.
    els = rows("<div><p>one<p>two<div>three</div></div><ul><li>a<li>b</ul>"
               "<table><tr><td>1<td>2<tr><td>3</table>")
    ps = [e for e in els if e["tag"] == "p"]
    assert [(p["text"], p["parent"]) for p in ps] == [("one", 0), ("two", 0)]
    lis = [e["text"] for e in els if e["tag"] == "li"]
    assert lis == ["a", "b"]
    tds = [e for e in els if e["tag"] == "td"]
    trs = [e["ord"] for e in els if e["tag"] == "tr"]
    assert [(t["text"], t["near_tr"]) for t in tds] == [("1", trs[0]), ("2", trs[0]), ("3", trs[1])]
    assert all(t["near_table"] == [e["ord"] for e in els if e["tag"] == "table"][0] for t in tds)


def test_unclosed_inline_inside_paragraph():
    els = rows("<p><b>bold text<p>next</p>")
    assert [(e["tag"], e["text"]) for e in els if e["tag"] == "p"] == [("p", "bold text"), ("p", "next")]


def test_double_decoding_and_scripts():
    els = rows("<h6>A &amp;amp; B</h6><p>x<script>var y = 1;</script>z</p>", decode_twice=True)
    assert els[0]["text"] == "A & B"
    assert [e["text"] for e in els if e["tag"] == "p"] == ["xz"]
    once = rows("<h6>A &amp;amp; B</h6>")
    assert once[0]["text"] == "A &amp; B"


def test_attributes_and_classes():
    els = rows('<div id="tabDescripcion" class="tab-pane fade show active" role="tabpanel">'
               '<a href="#x" data-bs-target="#tabDescripcion">Datos Generales</a></div>')
    assert els[0]["eid"] == "tabDescripcion" and els[0]["cls"] == "tab-pane fade show active"
    assert els[0]["attrs"] == {"role": "tabpanel"}
    assert els[1]["attrs"] == {"href": "#x", "data-bs-target": "#tabDescripcion"}


def test_text_nodes_and_void_elements():
    els = rows("<dl><dt>K<br>L</dt><dd>V</dd></dl>", text_nodes=True)
    tags = [e["tag"] for e in els]
    assert tags == ["dl", "dt", "#text", "br", "#text", "dd", "#text"]
    assert [e["text"] for e in els if e["tag"] == "dt"] == ["K L"]


def test_empty_and_junk_documents():
    assert rows("") == []
    assert [e["tag"] for e in rows("not html at all")] == []
    assert [e["tag"] for e in rows("</div></p><p>x")] == ["p"]


def test_elements_of_many_pages_come_in_small_batches():
    page = "<div class='row'>" + "<p>text</p>" * 100 + "</div>"
    pages = pa.RecordBatch.from_pydict({"page": list(range(2000)), "html": [page if i % 10 else None for i in range(2000)]})
    found = list(element_batches([pages], ["page"], "html", parse_document, keep_documents=True))
    most = (BATCH_CHARS // len(page) + 1) * 101
    assert max(b.num_rows for b in found) <= most + BATCH_CHARS // len(page)
    table = pa.Table.from_batches(found)
    assert table.num_rows == 1800 * 101 + 200
    assert table["page"].to_pylist() == [i for i in range(2000) for _ in range(101 if i % 10 else 1)]
    assert table.slice(1, 101).select(COLS).to_pylist() == [
        r | {"attrs": []} for r in rows(page)]


def test_plain_tags_read_as_the_parser_reads_them(monkeypatch):
    pages = ["<DIV CLASS=\"a b\" id=\"\">x<P>y</P></DIV >", "<div class='a'><p title=\"a>b\">x</p></div>", "<p a=\"1\"b=\"2\">x</p><br/>",
             "<script>\"</p>\"</script><p class=\"a&amp;b\">&lt;</p>", "<title>a<b></title><td>1<td class=\"c\">2</td>", "<p class=\"a", "</p"]
    quick = [parse_document(p) for p in pages]
    monkeypatch.setattr(html, "PLAIN_START", re.compile("(?!)"))
    monkeypatch.setattr(html, "PLAIN_END", re.compile("(?!)"))
    assert quick == [parse_document(p) for p in pages]


def test_plain_markup_is_read_in_one_step(monkeypatch):
    steps = []
    monkeypatch.setattr(html._TreeBuilder, "updatepos", lambda self, i, j: steps.append(j) or j)
    page = "<div class=\"row\">" + "<h6>Pueblo</h6> <p>Maya</p>\n" * 1000 + "</div>"
    assert len(parse_document(page)) == 2001 and len(steps) < 5


def test_white_space_of_page_texts_is_collapsed(spark):
    text = "".join(f"{c}a{c}{c}b" for c in detail.WHITE_SPACE) + "\u200b\ufeff c "
    pages = spark.createDataFrame([(1, f"<p>{text}</p><p> </p>")], "capture_id long, html string")
    got = html_elements(pages, ["capture_id"], per_document=True).select(F.inline("elements")).select("text")
    want = html_elements(pages, ["capture_id"]).select(norm_space("text"))
    assert [r[0] for r in got.collect()] == [r[0] for r in want.collect()] == [" ".join(["a b"] * len(detail.WHITE_SPACE)) + "\u200b\ufeff c", ""]


def test_rows_that_a_step_reads_twice_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            computed.add(b.num_rows)
            yield b

    def largest(rows):
        return rows.join(rows.where("id % 2 = 0").groupBy("page").agg(F.max("id").alias("largest")), "page")

    rows = spark.range(100).selectExpr("id", "id % 10 as page").mapInArrow(counted, "id long, page long")
    assert checkpoint_by(rows, ["page"], largest).count() == 50
    assert computed.value == 100


def test_pages_reach_python_in_small_batches(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"bytes": pa.array([b.nbytes], pa.int64())})

    pages = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('<p>text</p>', 1000) as html")
    html_elements(pages, ["id"])
    got = [r.bytes for r in pages.mapInArrow(sizes, "bytes long").collect()]
    assert sum(got) > 30_000_000 and max(got) < 6_000_000


def test_a_page_stays_one_row_with_the_elements_that_rules_read(spark):
    page = ("<ul><li><a>menu</a></li></ul><div class=\"fixed-div\"><div class=\"row\"><h6>Pueblo</h6><p> Maya </p></div></div>"
            "<div id=\"tabDescripcion\"><i>x</i><h6>T</h6></div>")
    pages = spark.createDataFrame([(1, page), (2, "<p>x</p>"), (3, ""), (4, None)], "capture_id long, html string")
    got = {r.capture_id: r for r in detail.annotate(html_elements(pages, ["capture_id"], per_document=True)).collect()}
    assert sorted(got) == [1, 2] and (got[1].header_kind, got[1].general_kind, got[1].header_rows) == ("fixed-div", "id", 1)
    assert [(e.ord, e.tag, e.ctext, e.in_header, e.in_general, e.hrow) for e in got[1].elements] == [
        (4, "div", None, True, False, None), (5, "h6", "Pueblo", True, False, 4), (6, "p", "Maya", True, False, 4),
        (9, "h6", "T", False, True, None)]
    assert (got[2].header_kind, got[2].header_rows, len(got[2].elements)) == (None, 0, 1)
