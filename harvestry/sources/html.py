"""HTML documents to an element relation: the one Python stage of page extraction.

`html_elements(df, keys, html_col)` parses each document with the standard
library's `html.parser` (a small tree builder that applies the usual implied end
tags) and emits one row per element:

    <keys>, ord, end, parent, depth, tag, cls, eid, attrs, text,
    near_mark, near_table, near_tr

* `ord` numbers elements in document order (pre-order, from 0); `end` is the
  largest `ord` among its descendants, so "x is inside e" is
  `e.ord < x.ord <= e.end` and needs no ancestor list.
* `parent` is the parent's `ord` (-1 at the top), `depth` its nesting level.
* `cls` and `eid` are the raw `class` and `id` attributes; `attrs` holds the
  other attributes named in `attr_names`.
* `near_mark`, `near_table`, `near_tr` are the ords of the nearest enclosing
  element whose class attribute contains `mark_class` (default 'row'), the
  nearest enclosing table and the nearest enclosing tr (-1 when none).
* `text` is the element's text content (descendant text joined without
  separators, script/style excluded, character references decoded), emitted only
  for tags in `text_tags` so container elements do not repeat the whole page.

Everything after this stage - sections, pairing, tables, routing - is DataFrame
logic over this relation. The stage is a `mapInArrow`: whole Arrow batches in
and out, no per-row serialisation.
"""

from __future__ import annotations

import html as html_lib
import re
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from harvestry.session import ship_package

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start closes an open <p> (HTML block-level start tags).
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split())
# Scope boundaries: an implied end tag never reaches past one of these.
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template button".split())
# Elements that a browser sets on lines or in cells of their own.
SET_APART = CLOSES_P | frozenset("br caption dd dt li option tbody td tfoot th thead tr".split())
NO_TEXT_TAGS = frozenset(["script", "style", "template"])
# Elements that a start tag closes if they are open, besides <p>, and those that it doesn't reach past.
CLOSES = {
    "li": (frozenset(["li"]), SCOPE_BOUNDARY | {"ul", "ol"}),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), SCOPE_BOUNDARY | {"dl"})),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table", "thead", "tbody", "tfoot"])),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset(["select"])),
}

# Tags as pages mostly write them: attributes in double quotes, no character references.
PLAIN_START = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z][a-zA-Z-]*="[^"&]*")*)>')
PLAIN_ATTRS = re.compile(r' ([a-zA-Z-]+)="([^"]*)"')
PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")
# The text up to the next tag, and that tag, if both are plain.
PLAIN_NEXT = re.compile(f"([^<&]*)(?:{PLAIN_END.pattern}|{PLAIN_START.pattern})")
# Elements whose content the parser may read in another way than markup.
RAW_TEXT_TAGS = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())

DETAIL_TEXT_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6", "p", "span", "th", "td", "a", "li", "label",
                    "dt", "dd", "b", "strong", "button", "title")
DEFAULT_ATTRS = ("href", "data-bs-target", "data-target", "aria-controls", "style", "role")

BATCH_CHARS = 250_000  # HTML whose elements are handed on together
PAGES_AT_ONCE = "4m"   # most pages that a task takes in together, by size

ELEMENT_FIELDS = [
    ("ord", T.IntegerType(), pa.int32()),
    ("end", T.IntegerType(), pa.int32()),
    ("parent", T.IntegerType(), pa.int32()),
    ("depth", T.IntegerType(), pa.int32()),
    ("tag", T.StringType(), pa.string()),
    ("cls", T.StringType(), pa.string()),
    ("eid", T.StringType(), pa.string()),
    ("attrs", T.MapType(T.StringType(), T.StringType()), pa.map_(pa.string(), pa.string())),
    ("text", T.StringType(), pa.string()),
    ("near_mark", T.IntegerType(), pa.int32()),
    ("near_table", T.IntegerType(), pa.int32()),
    ("near_tr", T.IntegerType(), pa.int32()),
]


class _TreeBuilder(HTMLParser):
    """Builds the element list of one document."""

    def __init__(self, text_tags: frozenset, attr_names: frozenset, mark_class: str = "row",
                 text_nodes: bool = False):
        super().__init__(convert_charrefs=True)
        self.text_nodes = text_nodes
        self.text_tags = text_tags
        self.attr_names = attr_names
        self.mark_class = mark_class
        # [ord, end, parent, depth, tag, cls, eid, attrs, text_start, near_mark, near_table, near_tr]
        self.elements: list[list] = []
        self.stack: list[int] = []       # ords of open elements
        self.open_p = 0                  # how many of them are <p>
        self.chunks: list[str] = []
        self.texts: dict[int, str] = {}

    # -- stack helpers -------------------------------------------------
    def _tag(self, ord_: int) -> str:
        return self.elements[ord_][4]

    def _close_top(self) -> None:
        o = self.stack.pop()
        el = self.elements[o]
        el[1] = len(self.elements) - 1
        if el[4] == "p":
            self.open_p -= 1
        if el[4] in self.text_tags:
            self.texts[o] = "".join(self.chunks[el[8]:])
        if self.text_nodes and el[4] in SET_APART:
            self.chunks.append(" ")

    def _close_through(self, index: int) -> None:
        while len(self.stack) > index:
            self._close_top()

    def _find_open(self, names: frozenset | set, boundary: frozenset | set) -> int:
        """Index in the stack of the nearest open element named in `names`, or -1."""
        for i in range(len(self.stack) - 1, -1, -1):
            t = self._tag(self.stack[i])
            if t in names:
                return i
            if t in boundary:
                return -1
        return -1

    def _implied_end(self, tag: str) -> None:
        if self.open_p and tag in CLOSES_P:
            self._close_through_open({"p"}, SCOPE_BOUNDARY)
        if tag in CLOSES:
            self._close_through_open(*CLOSES[tag])

    def _close_through_open(self, names: frozenset | set, boundary: frozenset | set) -> None:
        i = self._find_open(names, boundary)
        if i >= 0:
            self._close_through(i)

    # -- plain markup, read at once; the parser reads the rest -----------
    def parse_starttag(self, i):
        found = PLAIN_START.match(self.rawdata, i)
        if found and found[1].lower() not in RAW_TEXT_TAGS:
            self._plain_start(found[1].lower(), found[2])
            return self._plain_run(found.end())
        return super().parse_starttag(i)

    def parse_endtag(self, i):
        found = PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if found:
            self.handle_endtag(found[1].lower())
            return self._plain_run(found.end())
        return super().parse_endtag(i)

    def _plain_start(self, tag: str, attrs: str) -> None:
        self.lasttag = tag
        self.handle_starttag(tag, [(k.lower(), v) for k, v in PLAIN_ATTRS.findall(attrs)] if attrs else ())

    def _plain_run(self, i: int) -> int:
        """Read texts and tags from `i` on for as long as they are plain; returns where that ends."""
        while found := PLAIN_NEXT.match(self.rawdata, i):
            text, ended, started, attrs = found.groups()
            if started and started.lower() in RAW_TEXT_TAGS:
                break
            if text:
                self.handle_data(text)
            if ended:
                self.handle_endtag(ended.lower())
            else:
                self._plain_start(started.lower(), attrs)
            i = found.end()
        return i

    def updatepos(self, i, j):
        return j  # nothing here asks for line numbers

    # -- parser callbacks ----------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._implied_end(tag)
        cls = eid = None
        extra = {}
        for k, v in attrs:
            if k == "class":
                cls = v if v is not None else ""
            elif k == "id":
                eid = v if v is not None else ""
            elif k in self.attr_names:
                extra[k] = v if v is not None else ""
        if self.text_nodes and tag in SET_APART:
            self.chunks.append(" ")
        o = len(self.elements)
        if self.stack:
            parent = self.stack[-1]
            p = self.elements[parent]
            near_mark = parent if (p[5] and self.mark_class in p[5]) else p[9]
            near_table = parent if p[4] == "table" else p[10]
            near_tr = parent if p[4] == "tr" else p[11]
        else:
            parent = near_mark = near_table = near_tr = -1
        self.elements.append([o, o, parent, len(self.stack), tag, cls, eid, extra, len(self.chunks),
                              near_mark, near_table, near_tr])
        if tag in VOID_TAGS:
            if tag in self.text_tags:
                self.texts[o] = ""
            return
        self.stack.append(o)
        if tag == "p":
            self.open_p += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack and self._tag(self.stack[-1]) == tag:
            self._close_top()

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        for i in range(len(self.stack) - 1, -1, -1):
            if self._tag(self.stack[i]) == tag:
                self._close_through(i)
                return

    def handle_data(self, data):
        if self.stack and self._tag(self.stack[-1]) in NO_TEXT_TAGS:
            return
        self.chunks.append(data)
        if self.text_nodes:
            o = len(self.elements)
            parent = self.stack[-1] if self.stack else -1
            p = self.elements[parent] if self.stack else None
            marks = [-1, -1, -1] if p is None else [
                parent if (p[5] and self.mark_class in p[5]) else p[9],
                parent if p[4] == "table" else p[10],
                parent if p[4] == "tr" else p[11]]
            self.elements.append([o, o, parent, len(self.stack), "#text", None, None, {}, len(self.chunks) - 1,
                                  *marks])
            self.texts[o] = data

    def finish(self) -> list[list]:
        self.close()
        self._close_through(0)
        return self.elements


def parse_document(doc: str, text_tags=frozenset(DETAIL_TEXT_TAGS), attr_names=frozenset(DEFAULT_ATTRS),
                   decode_twice: bool = False, mark_class: str = "row", text_nodes: bool = False,
                   collapse: bool = False) -> list[tuple]:
    """Element rows of one document (see module docstring). With `text_nodes`,
    every text node is also emitted, as a row with tag '#text', and the texts of
    blocks and cells inside an element are set apart by a space, as a browser shows them.
    With `collapse`, texts come trimmed and with one space for every run of white space."""
    builder = _TreeBuilder(frozenset(text_tags), frozenset(attr_names), mark_class, text_nodes)
    builder.feed(doc)
    rows = []
    for el in builder.finish():
        o = el[0]
        text = builder.texts.get(o)
        if decode_twice and text and "&" in text:
            text = html_lib.unescape(text)
        if collapse and text:
            text = " ".join(text.split())
        rows.append((o, el[1], el[2], el[3], el[4], el[5], el[6], el[7], text, el[9], el[10], el[11]))
    return rows


def element_schema(key_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(list(key_fields) + [T.StructField(n, t, True) for n, t, _ in ELEMENT_FIELDS])


def parsed_batches(batches: Iterable[pa.RecordBatch], html_col: str, parse: Callable[[str], list[tuple]],
                   keep_documents: bool = False) -> Iterator[tuple[pa.RecordBatch, list[int], list[tuple]]]:
    """Elements of about `BATCH_CHARS` characters of HTML at a time: the batch, each element's row in it, the elements.

    An incoming batch can hold thousands of pages, and their elements take many times the memory of the pages. So a task
    holds the elements of a few pages only, however many pages it reads.
    """
    for batch in batches:
        idx, rows, chars = [], [], 0
        last = batch.num_rows - 1
        for i, value in enumerate(batch.column(html_col)):
            doc = value.as_py()
            found = parse(doc) if doc is not None else []
            if keep_documents and not found:
                found = [tuple({} if name == "attrs" else None for name, _, _ in ELEMENT_FIELDS)]
            idx.extend([i] * len(found))
            rows.extend(found)
            chars += len(doc or "")
            if rows and (chars >= BATCH_CHARS or i == last):
                yield batch, idx, rows
                idx, rows, chars = [], [], 0


def _element_arrays(rows: list[tuple]) -> dict[str, pa.Array]:
    return {name: pa.array([list(m.items()) if m else [] for m in values] if name == "attrs" else values, type=kind)
            for (name, _, kind), values in zip(ELEMENT_FIELDS, zip(*rows))}


def element_batches(batches: Iterable[pa.RecordBatch], keys: list[str], html_col: str, parse: Callable[[str], list[tuple]],
                    keep_documents: bool = False) -> Iterator[pa.RecordBatch]:
    """One row per element of the documents in `batches`."""
    for batch, idx, rows in parsed_batches(batches, html_col, parse, keep_documents):
        take = pa.array(idx, type=pa.int64())
        yield pa.RecordBatch.from_pydict({k: batch.column(k).take(take) for k in keys} | _element_arrays(rows))


def document_batches(batches: Iterable[pa.RecordBatch], keys: list[str], html_col: str, parse: Callable[[str], list[tuple]],
                     keep_documents: bool = False) -> Iterator[pa.RecordBatch]:
    """One row per document in `batches` that has elements, with the list of them."""
    for batch, idx, rows in parsed_batches(batches, html_col, parse, keep_documents):
        starts = [n for n, i in enumerate(idx) if n == 0 or i != idx[n - 1]]
        take = pa.array([idx[n] for n in starts], type=pa.int64())
        found = _element_arrays(rows)
        elements = pa.ListArray.from_arrays(pa.array([*starts, len(idx)], type=pa.int32()),
                                            pa.StructArray.from_arrays(list(found.values()), names=list(found)))
        yield pa.RecordBatch.from_pydict({k: batch.column(k).take(take) for k in keys} | {"elements": elements})


def html_elements(df: DataFrame, keys: list[str], html_col: str = "html",
                  text_tags=DETAIL_TEXT_TAGS, attr_names=DEFAULT_ATTRS, decode_twice: bool = False,
                  min_partitions: int | None = None, text_nodes: bool = False,
                  keep_tags=None, keep_documents: bool = False, per_document: bool = False) -> DataFrame:
    """Element relation of every non-null document of `df` (see module docstring).

    Only `keys` and `html_col` enter the Python stage, so filters and column
    pruning must be applied to `df` before calling this. When the input arrives
    in fewer partitions than the cluster has cores (one small file), it is spread
    round-robin first; large inputs keep their scan partitioning. `keep_tags`
    emits only elements with those tags (ords, spans and parents still refer to
    the whole document), for steps that look at a few element kinds.
    `keep_documents` also passes through documents that give no element (null
    html included) as one row of keys with null element fields, so a step
    that needs every input row reads the input once.
    `per_document` gives one row per document instead, with its elements in document
    order as the list `elements`: steps that look at one document at a time need no
    exchange or sort to bring them together. Their texts have white space collapsed.
    """
    spark = df.sparkSession
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", PAGES_AT_ONCE)
    src = df.select(*keys, html_col)
    if not keep_documents:
        src = src.where(df[html_col].isNotNull())
    target = min_partitions or spark.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < target:
        src = src.repartition(target)
    key_fields = [f for f in src.schema.fields if f.name in keys]
    schema = element_schema(key_fields)
    if per_document:
        schema = T.StructType(key_fields + [T.StructField("elements", T.ArrayType(element_schema([])))])
    tt, an = frozenset(text_tags), frozenset(attr_names)
    keep = frozenset(keep_tags) if keep_tags else None

    def parse(doc: str) -> list[tuple]:
        rows = parse_document(doc, tt, an, decode_twice, "row", text_nodes, collapse=per_document)
        return rows if keep is None else [r for r in rows if r[4] in keep]

    rows_of = document_batches if per_document else element_batches
    return src.mapInArrow(lambda batches: rows_of(batches, keys, html_col, parse, keep_documents), schema)
