"""Detail pages: validation, sections, label/value pairing, routing and tables.

Input is the element relation of `harvestry.sources.html` keyed by
`capture_id`. Per-capture facts (which div is the header block, which the
general pane, which rows are direct children of each) are read from each page's
own list of elements; groupings that follow are keyed by `capture_id` first and
share one exchange.

Text rule: an element's text is its text content with character references
decoded twice (the tokenizer does the second decode) and white space collapsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.text import norm_space, with_slugs

CAP = "capture_id"
MIN_HTML_CHARS = 100

HEADER_FIELDS = ["nombre_comunidad", "pueblo", "region", "numero_registro", "entidad_federativa",
                 "municipio", "localidad", "unidad_administrativa"]
GENERAL_TEXT_FIELDS = ["nombre_lengua_indigena", "significado_nombres", "pueblos_conforman",
                       "autodenominacion_pueblo"]
GENERAL_FIELDS = GENERAL_TEXT_FIELDS + ["poblacion_total_estimada", "asociacion_regional"]
TABLE_KINDS = ["tipo_comunidad", "localidad_sede", "asentamientos_cantidad", "listado_asentamientos"]

# All Unicode white space, with the four ASCII separators.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

PAIR_TAGS = ["h6", "p", "span"]
TABLE_TAGS = ["table", "thead", "tbody", "tr", "th", "td"]

_SPAN = ["ord", "end"]
_SPANS = "array<struct<ord:int,end:int,parent:int,cls:string,eid:string>>"


def has_class(cls: Column, name: str) -> Column:
    """Whether a class attribute names the class."""
    return F.coalesce(cls.rlike(f"(^|[ \\t\\n\\r\\f]){name}([ \\t\\n\\r\\f]|$)"), F.lit(False))


def _inside(span: Column) -> Column:
    return (span["ord"] < F.col("ord")) & (F.col("ord") <= span["end"])


def trimmed_length(html: Column) -> Column:
    """Length of the page with leading and trailing white space removed."""
    return F.length(F.btrim(html, F.lit(WHITE_SPACE)))


def usable(status_col: Column, html: Column) -> Column:
    """Transport ok and long enough (the checks that need no parsing)."""
    return (status_col == 200) & html.isNotNull() & (trimmed_length(html) >= MIN_HTML_CHARS)


# --------------------------------------------------------------------------
# Section facts per capture


def sections(documents: DataFrame) -> DataFrame:
    """Add the section facts of every document, and keep the divs that its rows are found by.

    Columns added: hdr / gen (the header block and the general pane, null when
    absent), header_kind, general_kind, hrows / grows (the div.row direct
    children of the block / pane).
    """
    def first(fits) -> Column:
        return F.get(F.filter("_divs", fits), F.lit(0))

    def rows_of(block: str) -> Column:
        rows = F.filter("_divs", lambda x: (x["parent"] == F.col(block)["ord"]) & has_class(x["cls"], "row"))
        return F.when(F.col(block).isNotNull(), rows).otherwise(F.array().cast(_SPANS))

    spans = F.transform(F.filter("elements", lambda x: x["tag"] == "div"),
                        lambda x: F.struct(x["ord"].alias("ord"), x["end"].alias("end"), x["parent"].alias("parent"),
                                           x["cls"].alias("cls"), x["eid"].alias("eid")))
    found = documents.withColumn("_divs", spans).withColumns({
        "_fx": first(lambda x: has_class(x["cls"], "fixed-div")), "_ch": first(lambda x: has_class(x["cls"], "card-header")),
        "_gid": first(lambda x: x["eid"] == "tabDescripcion"), "_gcl": first(lambda x: x["cls"].rlike("tab-pane.*active"))})
    found = found.withColumns({
        "hdr": F.coalesce("_fx", "_ch"), "gen": F.coalesce("_gid", "_gcl"),
        "header_kind": F.when(F.col("_fx").isNotNull(), F.lit("fixed-div")).when(F.col("_ch").isNotNull(), F.lit("card-header")),
        "general_kind": F.when(F.col("_gid").isNotNull(), F.lit("id")).when(F.col("_gcl").isNotNull(), F.lit("class"))})
    return found.withColumns({"hrows": rows_of("hdr"), "grows": rows_of("gen")}).drop("_divs", "_fx", "_ch", "_gid", "_gcl")


def annotate(documents: DataFrame) -> DataFrame:
    """One row per capture: its section facts, and the elements that extraction reads, with what it needs of them.

    Columns: capture_id, header_kind, general_kind, header_rows and the list
    `elements`. Each element has its clean text `ctext`, `mark` (its class
    contains 'row'), in_header, in_general and hrow / grow (the ord of the
    div.row direct child of the block / pane that it lies in, if any).
    """
    def within(block: Column, x: Column) -> Column:
        return F.coalesce((block["ord"] < x["ord"]) & (x["ord"] <= block["end"]), F.lit(False))

    def row_around(rows: str, x: Column) -> Column:
        return F.get(F.filter(rows, lambda r: within(r, x)), F.lit(0))["ord"]

    def is_mark(x: Column) -> Column:
        return F.coalesce(x["cls"].contains("row"), F.lit(False))

    def annotated(x: Column) -> Column:
        in_header, in_general = within(F.col("hdr"), x), within(F.col("gen"), x)
        return F.struct(
            *[x[c].alias(c) for c in ("ord", "end", "tag", "near_mark", "near_table", "near_tr")],
            x["text"].alias("ctext"), is_mark(x).alias("mark"),
            in_header.alias("in_header"), in_general.alias("in_general"),
            F.when(in_header & x["tag"].isin(*PAIR_TAGS), row_around("hrows", x)).alias("hrow"),
            F.when(in_general & x["tag"].isin(*PAIR_TAGS), row_around("grows", x)).alias("grow"))

    read = F.filter("elements", lambda x: x["tag"].isin(*PAIR_TAGS, *TABLE_TAGS) | is_mark(x))
    return sections(documents).select(CAP, "header_kind", "general_kind", F.size("hrows").alias("header_rows"),
                                      F.transform(read, annotated).alias("elements"))


def section_facts(pages: DataFrame) -> DataFrame:
    """One row per parsed capture: header_kind, general_kind, header_rows."""
    return pages.groupBy(CAP).agg(
        F.first("header_kind", ignorenulls=True).alias("header_kind"),
        F.first("general_kind", ignorenulls=True).alias("general_kind"),
        F.sum("header_rows").cast("int").alias("header_rows"))


def capture_status_from(http_status: Column, length: Column, header_kind: Column, general_kind: Column) -> Column:
    """First failing check of a capture: transport, too_short, structure, else ok.

    `length` is the trimmed page length (null for a null page).
    """
    return (F.when((http_status != 200) | length.isNull(), F.lit("transport"))
            .when(length < MIN_HTML_CHARS, F.lit("too_short"))
            .when(header_kind.isNull() | general_kind.isNull(), F.lit("structure"))
            .otherwise(F.lit("ok")))


def text_elements(ann: DataFrame, tags=("h6", "p")) -> DataFrame:
    """Clean text of the given elements with their 0-based position among them."""
    sel = ann.where(F.col("tag").isin(*tags))
    w = Window.partitionBy(CAP).orderBy("ord")
    return sel.select(CAP, (F.row_number().over(w) - 1).cast("int").alias("ord"), "tag",
                      F.col("ctext").alias("text"))


# --------------------------------------------------------------------------
# Pairing


def _row_items(ann: DataFrame, row_col: str) -> DataFrame:
    """h6/p/span elements inside the rows, with their index within (row, tag)."""
    sel = ann.where(F.col(row_col).isNotNull() & F.col("tag").isin(*PAIR_TAGS))
    w = Window.partitionBy(CAP, row_col, "tag").orderBy("ord")
    return sel.select(CAP, F.col(row_col).alias("row_ord"), "ord", "end", "tag", "ctext",
                      (F.row_number().over(w) - 1).cast("int").alias("i"))


def positional_slots(ann: DataFrame) -> DataFrame:
    """Every label/value pairing made by position within the direct rows of the
    header block, before repeated labels are folded.

    A row with labels and values pairs them by index; a labels-only row waits
    for the next non-empty row, which pairs with it if it holds only values.
    Columns: capture_id, label, value, seq (struct of pair_row, i: the order in
    which the pairings are made).
    """
    items = _row_items(ann, "hrow").where(F.col("tag").isin("h6", "p"))
    rows = items.groupBy(CAP, "row_ord").agg(F.count_if(F.col("tag") == "h6").alias("n_l"),
                                             F.count_if(F.col("tag") == "p").alias("n_v"))
    kind = F.when((F.col("n_l") > 0) & (F.col("n_v") > 0), F.lit("LV")).when(F.col("n_l") > 0, F.lit("L")) \
        .otherwise(F.lit("V"))
    w = Window.partitionBy(CAP).orderBy("row_ord")
    rows = (rows.withColumn("kind", kind)
            .withColumn("prev_kind", F.lag("kind").over(w))
            .withColumn("next_kind", F.lead("kind").over(w))
            .withColumn("next_row", F.lead("row_ord").over(w)))
    label_row = (F.when(F.col("kind") == "LV", F.col("row_ord"))
                 .when((F.col("kind") == "L") & (F.col("next_kind") == "V"), F.col("next_row")))
    value_row = (F.when(F.col("kind") == "LV", F.col("row_ord"))
                 .when((F.col("kind") == "V") & (F.col("prev_kind") == "L"), F.col("row_ord")))
    # One map per capture (row -> the rows its labels and values pair with),
    # joined back on capture_id alone: a join on (capture_id, row) would
    # shuffle the items again instead of reading them where they are.
    row_map = rows.groupBy(CAP).agg(F.map_from_entries(F.collect_list(F.struct(
        "row_ord", F.struct(label_row.alias("label_row"), value_row.alias("value_row"))))).alias("_rows"))
    j = items.join(row_map, CAP).withColumn("_r", F.element_at("_rows", F.col("row_ord")))
    slots = j.select(CAP, F.when(F.col("tag") == "h6", F.col("_r.label_row")).otherwise(F.col("_r.value_row"))
                     .alias("pair_row"),
                     "i", F.when(F.col("tag") == "h6", F.col("ctext")).alias("label"),
                     F.when((F.col("tag") == "p") & (F.col("ctext") != ""), F.col("ctext")).alias("value"))
    paired = (slots.where(F.col("pair_row").isNotNull())
              .groupBy(CAP, "pair_row", "i").agg(F.max("label").alias("label"), F.max("value").alias("value"))
              .where(F.col("label").isNotNull() & F.col("value").isNotNull()))
    return paired.select(CAP, "label", "value", F.struct("pair_row", "i").alias("seq"))


def _fold_slots(slots: DataFrame) -> DataFrame:
    """One pair per (capture, label): the later value, at the first position."""
    folded = slots.groupBy(CAP, "label").agg(F.max_by("value", "seq").alias("value"), F.min("seq").alias("first"))
    pos = (F.row_number().over(Window.partitionBy(CAP).orderBy("first")) - 1).cast("int")
    return folded.select(CAP, "label", "value", pos.alias("pos"))


def positional_pairs(ann: DataFrame) -> DataFrame:
    """Header pairs by position within the direct rows of the header block.

    A label paired again keeps its first position and takes the later value.
    """
    return _fold_slots(positional_slots(ann))


def nearest_row_slots(ann: DataFrame, scope_col: str) -> DataFrame:
    """Each non-empty h6 inside the scope paired with the first non-empty p of
    its nearest ancestor whose class contains 'row', before repeated labels are
    folded. Columns: capture_id, label, value, seq (struct of the h6's ord, 0)."""
    desc = Window.partitionBy(CAP).orderBy(F.col("ord").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nonempty_p = (F.col("tag") == "p") & (F.col("ctext") != "")
    nxt = F.last(F.when(nonempty_p, F.struct("ord", "ctext")), ignorenulls=True).over(desc)
    # The window only needs the non-empty p elements and the marks: sorting
    # those alone gives each mark the same next p as sorting every element.
    e = ann.where(nonempty_p | F.col("mark")).select(CAP, "ord", "end", "tag", "mark", "ctext").withColumn("_next_p", nxt)
    mark_value = F.when(F.col("mark") & (F.col("_next_p.ord") <= F.col("end")),
                        F.struct(F.col("ord").alias("k"), F.col("_next_p.ctext").alias("v")))
    # One map per capture (mark ord -> its first non-empty p), joined back on
    # capture_id: both sides keep the element relation's partitioning.
    marks = e.where(mark_value.isNotNull()).groupBy(CAP).agg(
        F.map_from_entries(F.collect_list(mark_value)).alias("_marks"))
    h6 = ann.where((F.col("tag") == "h6") & F.col(scope_col) & (F.col("ctext") != "")).join(marks, CAP)
    h6 = h6.select(CAP, "ord", F.col("ctext").alias("label"),
                   F.element_at("_marks", F.col("near_mark")).alias("value")).where(F.col("value").isNotNull())
    return h6.select(CAP, "label", "value", F.struct(F.col("ord").alias("pair_row"), F.lit(0).alias("i")).alias("seq"))


def nearest_row_pairs(ann: DataFrame, scope_col: str) -> DataFrame:
    """Nearest-row pairs of the scope; a repeated label takes the later value
    and keeps its first position. Columns: capture_id, label, value, pos."""
    return _fold_slots(nearest_row_slots(ann, scope_col))


def header_pair_set(ann: DataFrame) -> DataFrame:
    """Positional header pairs, or nearest-row pairs where positional gives none."""
    pos = positional_pairs(ann).withColumn("_src", F.lit(0))
    fb = nearest_row_pairs(ann, "in_header").withColumn("_src", F.lit(1))
    best = F.min("_src").over(Window.partitionBy(CAP))
    both = pos.unionByName(fb).withColumn("_best", best)
    return both.where(F.col("_src") == F.col("_best")).drop("_src", "_best")


def label_conflicts(ann: DataFrame) -> DataFrame:
    """Labels paired more than once with different values in one pane of a capture.

    Routing keeps the later value of a repeated label; this lists what it
    overwrote. 'header' reads the pairs header routing reads (positional, or
    nearest-row where positional gives none); 'general' reads the
    row-positional label/value pairs of the general pane, where a label
    without a value counts as '' because routing assigns '' too. Empty labels
    are not labels and are left out. Every group is one label of one page, so
    its size is bounded by the page.

    Columns: capture_id, pane, label, occurrences, first_value, kept_value,
    values (the distinct values in first-seen order).
    """
    pos = positional_slots(ann).withColumn("_src", F.lit(0))
    fb = nearest_row_slots(ann, "in_header").withColumn("_src", F.lit(1))
    both = pos.unionByName(fb).withColumn("_best", F.min("_src").over(Window.partitionBy(CAP)))
    header = (both.where(F.col("_src") == F.col("_best"))
              .select(CAP, F.lit("header").alias("pane"), "label", "value", "seq"))
    general = _general_label_values(_row_items(ann, "grow")).select(
        CAP, F.lit("general").alias("pane"), "label", "value",
        F.struct(F.col("row_ord").alias("pair_row"), "i").alias("seq"))
    occ = header.unionByName(general).where(F.col("label") != "")
    agg = occ.groupBy(CAP, "pane", "label").agg(
        F.count("*").cast("int").alias("occurrences"),
        F.min_by("value", "seq").alias("first_value"),
        F.max_by("value", "seq").alias("kept_value"),
        F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("_seen"))
    values = F.array_distinct(F.transform("_seen", lambda x: x["value"]))
    return agg.withColumn("values", values).where(F.size("values") > 1).select(
        CAP, "pane", "label", "occurrences", "first_value", "kept_value", "values")


def _has(s: Column, *words: str) -> Column:
    cond = F.lit(True)
    for w in words:
        cond = cond & s.contains(w)
    return cond


def header_field(s: Column) -> Column:
    """Header routing rule, first match wins; null means keep under raw[slug]."""
    return (F.when(_has(s, "nombre", "comunidad"), F.lit("nombre_comunidad"))
            .when(s == "pueblo", F.lit("pueblo"))
            .when(s == "region", F.lit("region"))
            .when(_has(s, "numero", "registro"), F.lit("numero_registro"))
            .when(_has(s, "entidad", "federativa"), F.lit("entidad_federativa"))
            .when(s == "municipio", F.lit("municipio"))
            .when(s == "localidad", F.lit("localidad"))
            .when(_has(s, "unidad", "administrativa"), F.lit("unidad_administrativa")))


def route_header(ann: DataFrame, facts: DataFrame) -> DataFrame:
    """Header pairs routed to the eight header fields; unknown labels kept by slug."""
    pairs = with_slugs(header_pair_set(ann), "label")
    routed = pairs.withColumn("field", header_field(F.col("slug")))
    agg = routed.groupBy(CAP).agg(
        *[F.max_by(F.when(F.col("field") == f, F.col("value")), F.when(F.col("field") == f, F.col("pos"))).alias(f)
          for f in HEADER_FIELDS],
        F.collect_list(F.when(F.col("field").isNull(), F.struct("pos", "slug", "value"))).alias("_raw"))
    caps = facts.where(F.col("header_kind").isNotNull()).select(CAP)
    out = caps.join(agg, CAP, "left")
    return out.select(CAP, *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in HEADER_FIELDS],
                      _fold_map(F.col("_raw"), "slug", "value").alias("raw"))


def _fold_map(entries: Column, key: str, value: str) -> Column:
    """map of key -> value from (pos, key, value) entries; later pos wins."""
    ordered = F.array_sort(F.coalesce(entries, F.array()))
    return F.map_from_entries(F.transform(
        F.filter(ordered, lambda x, i: ~F.exists(F.slice(ordered, i + 2, F.size(ordered)), lambda y: y[key] == x[key])),
        lambda x: F.struct(x[key], x[value])))


def general_field(s: Column) -> Column:
    return (F.when(_has(s, "nombre", "lengua", "indigena"), F.lit("nombre_lengua_indigena"))
            .when(_has(s, "significado", "nombre"), F.lit("significado_nombres"))
            .when(_has(s, "pueblos", "conforman"), F.lit("pueblos_conforman"))
            .when(s.contains("autodenominacion"), F.lit("autodenominacion_pueblo"))
            .when(_has(s, "estimacion", "poblacion"), F.lit("poblacion_total_estimada"))
            .when(s.contains("asociacion") | s.contains("congregacion"), F.lit("asociacion_regional")))


def _general_label_values(items: DataFrame) -> DataFrame:
    """Each h6 of a general-pane row with the p at the same index of that row
    ('' when the row has none). Columns: capture_id, row_ord, i, ord, label, value.

    A row holds at most one h6 and one p per index, so one aggregate keyed by
    (capture_id, row, index) pairs them; it reads the items in their
    capture_id partitioning, where a join on those keys would shuffle them.
    """
    is_h6 = F.col("tag") == "h6"
    lv = items.where(F.col("tag").isin("h6", "p")).groupBy(CAP, "row_ord", "i").agg(
        F.max(F.when(is_h6, F.col("ord"))).alias("ord"),
        F.max(F.when(is_h6, F.col("ctext"))).alias("label"),
        F.max(F.when(F.col("tag") == "p", F.col("ctext"))).alias("value"))
    return (lv.where(F.col("ord").isNotNull())
            .select(CAP, "row_ord", "i", "ord", "label", F.coalesce("value", F.lit("")).alias("value")))


def route_general(ann: DataFrame, facts: DataFrame) -> DataFrame:
    """General-pane rows routed to the general fields, population and association.

    Assignments happen in row order; within a row, label routing first, then the
    population found in any h6 mentioning 'estimación', then the answer in the
    span of an h6 asking whether it 'pertenece' to an 'asociación'. A later
    assignment overwrites an earlier one, also with ''.
    """
    items = _row_items(ann, "grow")
    # The first span of each row and of each h6, as one map per capture each,
    # joined on capture_id alone to keep the items' partitioning.
    last_h6 = F.last(F.when(F.col("tag") == "h6", F.struct(*_SPAN)), ignorenulls=True).over(
        Window.partitionBy(CAP, "row_ord").orderBy("ord").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = items.withColumn("_h6", last_h6).where(F.col("tag") == "span")
    row_span = (spans.groupBy(CAP, "row_ord").agg(F.min_by("ctext", "ord").alias("v"))
                .groupBy(CAP).agg(F.map_from_entries(F.collect_list(F.struct("row_ord", "v"))).alias("_row_span")))
    h6_span = (spans.where(_inside(F.col("_h6"))).groupBy(CAP, F.col("_h6.ord").alias("h6"))
               .agg(F.min_by("ctext", "ord").alias("v"))
               .groupBy(CAP).agg(F.map_from_entries(F.collect_list(F.struct("h6", "v"))).alias("_h6_span")))
    lv = (_general_label_values(items).join(row_span, CAP, "left").join(h6_span, CAP, "left")
          .withColumn("row_span", F.element_at("_row_span", F.col("row_ord")))
          .withColumn("h6_span", F.element_at("_h6_span", F.col("ord")))
          .drop("_row_span", "_h6_span"))
    lv = with_slugs(lv, "label").withColumn("field", general_field(F.col("slug")))
    pop_text = norm_space(F.regexp_extract("label", ":\\s*(.+)", 1))
    routed_value = (F.when(F.col("field") == "poblacion_total_estimada",
                           F.when(F.col("label").rlike(":\\s*(.+)"), pop_text))
                    .when(F.col("field") == "asociacion_regional",
                          F.when(F.col("row_span").isNotNull(), F.col("row_span"))
                          .when(F.col("value") != "", F.col("value")))
                    .when(F.col("field").isNotNull(), F.col("value")))
    lower = F.lower("label")
    pop_scan = F.when(lower.contains("estimación") | F.col("slug").contains("estimacion"),
                      F.nullif(F.regexp_extract("label", ":\\s*([0-9,.]+)", 1), F.lit("")))
    asoc_scan = F.when(lower.contains("pertenece") & lower.contains("asociaci"), F.col("h6_span"))
    cand = lv.select(
        CAP, "row_ord", "i", "slug", "value",
        F.array(
            F.struct(F.lit(0).alias("phase"), F.col("field").alias("field"), routed_value.alias("v")),
            F.struct(F.lit(1).alias("phase"), F.lit("poblacion_total_estimada").alias("field"), pop_scan.alias("v")),
            F.struct(F.lit(2).alias("phase"), F.lit("asociacion_regional").alias("field"), asoc_scan.alias("v")),
        ).alias("c"))
    raw = cand.where(F.col("c")[0]["field"].isNull() & (F.col("value") != "")).select(
        CAP, F.struct(F.struct("row_ord", "i").alias("pos"), "slug", "value").alias("e"))
    assigned = (cand.select(CAP, "row_ord", "i", F.explode("c").alias("c"))
                .where(F.col("c.field").isNotNull() & F.col("c.v").isNotNull())
                .select(CAP, F.col("c.field").alias("field"), F.col("c.v").alias("v"),
                        F.struct("row_ord", F.col("c.phase").alias("phase"), "i").alias("o")))
    fields = assigned.groupBy(CAP).agg(
        *[F.max_by(F.when(F.col("field") == f, F.col("v")), F.when(F.col("field") == f, F.col("o"))).alias(f)
          for f in GENERAL_FIELDS])
    raws = raw.groupBy(CAP).agg(F.collect_list(F.struct(F.col("e.pos").alias("pos"), "e.slug", "e.value")).alias("_raw"))
    caps = facts.where(F.col("general_kind").isNotNull()).select(CAP)
    out = caps.join(fields, CAP, "left").join(raws, CAP, "left")
    return out.select(CAP, *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in GENERAL_FIELDS],
                      _fold_map(F.col("_raw"), "slug", "value").alias("raw"))


def late_fill(ann: DataFrame, general: DataFrame) -> DataFrame:
    """Fill still-empty general text fields from nearest-row pairs of the pane.

    Pairs are taken in first-seen order; a pair goes to the first rule that fits
    its label and whose field is still empty by then, so a label that fits two
    rules can fill the second field once the first one has a value.
    """
    pairs = with_slugs(nearest_row_pairs(ann, "in_general"), "label").groupBy(CAP).agg(
        F.array_sort(F.collect_list(F.struct("pos", "slug", "value"))).alias("_pairs"))

    def fill(fields: Column, pair: Column) -> Column:
        s = pair["slug"]
        fits = {
            "nombre_lengua_indigena": _has(s, "nombre", "lengua", "indigena"),
            "significado_nombres": _has(s, "significado", "nombre"),
            "pueblos_conforman": _has(s, "pueblos", "conforman"),
            "autodenominacion_pueblo": s.contains("autodenominacion"),
        }
        target = F.coalesce(*[F.when(fits[f] & (fields[f] == ""), F.lit(f)) for f in GENERAL_TEXT_FIELDS], F.lit(""))
        return F.struct(*[F.when(target == f, pair["value"]).otherwise(fields[f]).alias(f) for f in GENERAL_TEXT_FIELDS])

    filled = F.aggregate("_pairs", F.struct(*GENERAL_TEXT_FIELDS), fill)
    out = general.join(pairs, CAP, "left").withColumn(
        "_filled", F.when(F.col("_pairs").isNull(), F.struct(*GENERAL_TEXT_FIELDS)).otherwise(filled))
    return out.withColumns({f: F.col("_filled")[f] for f in GENERAL_TEXT_FIELDS}).drop("_pairs", "_filled")


def population_text(ann: DataFrame) -> DataFrame:
    """Population as written in the pane's h6 labels; the last matching h6 wins."""
    h6 = ann.where((F.col("tag") == "h6") & F.col("in_general"))
    low = F.lower("ctext")
    val = F.regexp_extract("ctext", "^[^:]*:\\s*([0-9,.]+)", 1)
    hits = h6.where((low.contains("estimación") | low.contains("estimacion")) & (val != ""))
    return hits.groupBy(CAP).agg(F.max_by(val, F.col("ord")).alias("poblacion_total_estimada"))


# --------------------------------------------------------------------------
# Tables


def _per_capture_map(df: DataFrame, key: Column, value: Column, name: str) -> DataFrame:
    """One row per capture with a map key -> value built from the rows of `df`.

    `df` is keyed by capture_id first, so the grouping reuses its partitioning;
    joining the map back on capture_id alone does too, where a join on
    capture_id plus an element column would shuffle both sides. A map holds
    one page's entries.
    """
    return df.groupBy(CAP).agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name))


def _table_trs(ann: DataFrame) -> DataFrame:
    """Every tr inside a table: capture_id, table_ord, ord, in_thead, is_data.

    Data rows are the tr of the table's first tbody, else every tr but the first.
    """
    span = F.struct(*_SPAN)
    parts = ann.where(F.col("tag").isin("thead", "tbody", "tr") & (F.col("near_table") >= 0))
    shape = parts.groupBy(CAP, "near_table").agg(
        F.min(F.when(F.col("tag") == "thead", span)).alias("thead"),
        F.min(F.when(F.col("tag") == "tbody", span)).alias("tbody"),
        F.min(F.when(F.col("tag") == "tr", F.col("ord"))).alias("first_tr"))
    shape_map = _per_capture_map(shape, F.col("near_table"), F.struct("thead", "tbody", "first_tr"), "_shape")
    trs = (ann.where((F.col("tag") == "tr") & (F.col("near_table") >= 0))
           .select(CAP, F.col("near_table").alias("table_ord"), "ord")
           .join(shape_map, CAP)
           .select(CAP, "table_ord", "ord", F.element_at("_shape", F.col("table_ord")).alias("s")))
    in_tbody = F.coalesce(_inside(F.col("s.tbody")), F.lit(False))
    is_data = F.when(F.col("s.tbody").isNotNull(), in_tbody).otherwise(F.col("ord") != F.col("s.first_tr"))
    return trs.select(CAP, "table_ord", "ord", F.coalesce(_inside(F.col("s.thead")), F.lit(False)).alias("in_thead"),
                      F.coalesce(is_data, F.lit(False)).alias("is_data"))


def _row_cells(ann: DataFrame) -> DataFrame:
    """Every th/td with its tr and its 0-based index in it."""
    cw = Window.partitionBy(CAP, "near_tr").orderBy("ord")
    return (ann.where(F.col("tag").isin("th", "td") & (F.col("near_tr") >= 0))
            .select(CAP, F.col("near_tr").alias("tr"), (F.row_number().over(cw) - 1).cast("int").alias("i"),
                    F.coalesce("ctext", F.lit("")).alias("value")))


def header_cells(ann: DataFrame) -> DataFrame:
    """Headers of every table, the cells of the last tr of its first thead: capture_id, table_ord, i, value."""
    head_tr = _table_trs(ann).where("in_thead").groupBy(CAP, "table_ord").agg(F.max("ord").alias("head_tr"))
    head_map = _per_capture_map(head_tr, F.col("head_tr"), F.col("table_ord"), "_head_trs")
    return (_row_cells(ann).join(head_map, CAP)
            .select(CAP, F.element_at("_head_trs", F.col("tr")).alias("table_ord"), "i", "value")
            .where(F.col("table_ord").isNotNull()))


def table_cells(ann: DataFrame) -> DataFrame:
    """Kept data rows of every table as (capture, table, tr, i, name, value).

    Cell i is named by header i when there is one (even ''), else 'columna_<i+1>'.
    """
    tw = Window.partitionBy(CAP).orderBy("ord")
    tables = (ann.where(F.col("tag") == "table")
              .select(CAP, "ord", (F.row_number().over(tw) - 1).cast("int").alias("table_no"), "in_general"))
    table_map = _per_capture_map(tables, F.col("ord"), F.struct("table_no", "in_general"), "_tables")
    data_map = _per_capture_map(_table_trs(ann).where("is_data"), F.col("ord"), F.col("table_ord"), "_data_trs")
    header_map = _per_capture_map(header_cells(ann), F.struct("table_ord", "i"), F.col("value"), "_headers")
    data = (_row_cells(ann).join(data_map, CAP).join(header_map, CAP, "left")
            .withColumn("table_ord", F.element_at("_data_trs", F.col("tr")))
            .where(F.col("table_ord").isNotNull())
            .withColumn("header", F.element_at("_headers", F.struct("table_ord", "i")))
            .withColumn("name", F.coalesce("header", F.concat(F.lit("columna_"), (F.col("i") + 1).cast("string"))))
            .drop("_data_trs", "_headers"))
    nonempty = Window.partitionBy(CAP, "tr")
    data = data.withColumn("_any", F.max(F.col("value") != "").over(nonempty)).where("_any").drop("_any", "header")
    return (data.join(table_map, CAP)
            .withColumn("_t", F.element_at("_tables", F.col("table_ord")))
            .select(CAP, "table_ord", "tr", "i", "value", "name", F.col("_t.table_no").alias("table_no"),
                    F.col("_t.in_general").alias("in_general")))


def table_rows(cells: DataFrame) -> DataFrame:
    """One row per kept data row: cells as a header -> value map, later cell wins a repeated name."""
    per_name = cells.groupBy(CAP, "table_no", "table_ord", "in_general", "tr", "name").agg(
        F.max_by("value", "i").alias("value"), F.min("i").alias("i"))
    rows = per_name.groupBy(CAP, "table_no", "table_ord", "in_general", "tr").agg(
        F.map_from_entries(F.transform(F.array_sort(F.collect_list(F.struct("i", "name", "value"))),
                                       lambda x: F.struct(x["name"], x["value"]))).alias("cells"))
    w = Window.partitionBy(CAP, "table_no").orderBy("tr")
    return rows.withColumn("row_no", (F.row_number().over(w) - 1).cast("int"))


def table_titles(ann: DataFrame) -> DataFrame:
    """Title of each table: the last h6 starting before it, lower-cased ('' if none)."""
    w = Window.partitionBy(CAP).orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    return (ann.where(F.col("tag").isin("h6", "table")).withColumn("_title", F.last(F.when(F.col("tag") == "h6", F.col("ctext")), ignorenulls=True).over(w))
            .where(F.col("tag") == "table")
            .select(CAP, F.col("ord").alias("table_ord"), F.lower(F.coalesce("_title", F.lit(""))).alias("title")))


def classify_tables(ann: DataFrame, rows: DataFrame) -> DataFrame:
    """Kind of each general-pane table with kept rows; the last table of a kind wins."""
    titles = _per_capture_map(table_titles(ann), F.col("table_ord"), F.col("title"), "_titles")
    head_text = header_cells(ann).groupBy(CAP, "table_ord").agg(
        F.max(F.lower("value").contains("según el pueblo")).alias("segun"))
    head_map = _per_capture_map(head_text, F.col("table_ord"), F.col("segun"), "_segun")
    counts = (rows.where("in_general").groupBy(CAP, "table_no", "table_ord")
              .agg(F.count(F.lit(1)).alias("rows")))
    t = (counts.join(titles, CAP, "left").join(head_map, CAP, "left")
         .select(CAP, "table_no", "table_ord", "rows", F.element_at("_titles", F.col("table_ord")).alias("title"),
                 F.element_at("_segun", F.col("table_ord")).alias("segun")))
    title = F.coalesce(F.col("title"), F.lit(""))
    kind = (F.when(F.coalesce(F.col("segun"), F.lit(False)) | title.contains("tipo de comunidad"), F.lit("tipo_comunidad"))
            .when(title.contains("localidad sede"), F.lit("localidad_sede"))
            .when(title.contains("número de asentamientos"), F.lit("asentamientos_cantidad"))
            .when(title.contains("listado de asentamientos"), F.lit("listado_asentamientos")))
    t = t.withColumn("kind", kind).where(F.col("kind").isNotNull())
    best = t.groupBy(CAP, "kind").agg(F.max_by(F.struct("table_no", "table_ord", "title", "rows"), "table_no").alias("b"))
    return best.select(CAP, "kind", F.col("b.table_no").alias("table_no"), F.col("b.table_ord").alias("table_ord"),
                       F.coalesce(F.col("b.title"), F.lit("")).alias("title"), F.col("b.rows").alias("rows"))


def header_slugs(rows: DataFrame) -> DataFrame:
    """Explode row maps to (capture, table, row, name, value, slug)."""
    cells = rows.select(CAP, "table_no", "table_ord", "row_no", F.explode("cells").alias("name", "value"))
    return with_slugs(cells, "name")


def _rows_with_kind(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """The rows of the tables that have a kind, with that kind."""
    kind_map = _per_capture_map(kinds, F.col("table_ord"), F.col("kind"), "_kinds")
    return (rows.join(kind_map, CAP).withColumn("kind", F.element_at("_kinds", F.col("table_ord"))).drop("_kinds")
            .where(F.col("kind").isNotNull()))


def coordinates(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    seat = kinds.where(F.col("kind") == "localidad_sede")
    cells = header_slugs(_rows_with_kind(rows.where(F.col("row_no") == 0), seat))
    agg = cells.groupBy(CAP).agg(*[F.max(F.when(F.col("slug") == k, F.col("value"))).alias(k)
                                   for k in ("latitud", "longitud", "altitud")])
    return seat.select(CAP).join(agg, CAP, "left").select(
        CAP, *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in ("latitud", "longitud", "altitud")])


def kind_rows(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """The rows of the chosen table of each kind, as an ordered list of maps per capture."""
    chosen = _rows_with_kind(rows, kinds)

    def by_row(a, b):
        return F.when(a["row_no"] < b["row_no"], -1).when(a["row_no"] > b["row_no"], 1).otherwise(0)

    return chosen.groupBy(CAP).agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == k, F.struct("row_no", "cells"))), by_row),
                    lambda x: x["cells"]).alias(k) for k in TABLE_KINDS])
