"""List-service responses: envelope validation, item explode and typing.

A response is one row of the page log (`catalog_pages`). Its body is parsed once
with `read_json` into a VARIANT (strict JSON, null when unreadable); every
check and every item field is then a JVM-side expression on that value.

Outputs:
* `responses(pages)` - one row per logged response with `valid` and `reason`.
* `item_occurrences(pages)` - one row per element of `data` of a valid response,
  typed, with `reject_reason` null for accepted elements.
Copies of a logged response (equal key, hence equal everything) are removed by
the callers that must count rows, on the typed item key, never on the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.json import read_json

# Key of a logged response; rows equal on it are copies of one response.
RESPONSE_KEY = ["catalog_id", "run_id", "pass_no", "page_no", "fetched_at"]
ITEM_KEY = RESPONSE_KEY + ["item_no"]

# List-service item keys of the text attributes and the columns they fill.
TEXT_FIELDS = [
    ("descripcionPuebloIndigena", "pueblo_indigena"),
    ("gralCedula", "cedula"),
    ("gralNombreComunidad", "nombre_comunidad"),
    ("cveEstado", "cve_estado"),
    ("gralEntidadFederativa", "entidad_federativa"),
    ("cveMunicipio", "cve_municipio"),
    ("gralMunicipio", "municipio"),
]
# Item keys of the integer attributes (missing-like values read as 0).
INT_FIELDS = [("idCcdi", "id_ccdi"), ("region", "region")]
ATTRIBUTE_COLUMNS = [c for _, c in TEXT_FIELDS] + [c for _, c in INT_FIELDS]

_SIGNED_DIGITS = r"^\s*([+-]?[0-9]+)\s*$"
_NUMERIC_ZERO = r"^[+-]?0+(\.0*)?([eE][+-]?[0-9]+)?$"


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_falsy(v: Column) -> Column:
    """True when a JSON value is absent, null, false, numeric zero or ''."""
    txt = F.try_variant_get(v, "$", "string")
    t = _vtype(v)
    return (
        v.isNull()
        | F.is_variant_null(v)
        | ((t == "BOOLEAN") & (txt == "false"))
        | ((t == "STRING") & (txt == ""))
        | ((t != "STRING") & txt.rlike(_NUMERIC_ZERO))
    )


def json_total(v: Column, path: str) -> Column:
    """A reported total: a JSON number or digit text as bigint; absent/null/unreadable -> 0."""
    txt = F.try_variant_get(v, path, "string")
    return F.coalesce(F.regexp_extract(txt, _SIGNED_DIGITS, 1).try_cast("bigint"), F.lit(0).cast("bigint"))


def responses(pages: DataFrame) -> DataFrame:
    """Parse and classify every logged response.

    Adds `env` (VARIANT body), `data` (array<variant> when `data` is a JSON
    array), `valid` and `reason` ('transport', 'not_json', 'not_success',
    'data_not_list', or null when valid), `total_items`, `total_pages`.
    """
    env = read_json(F.col("body"))
    parsed = pages.withColumn("env", env)
    success = F.variant_get(F.col("env"), "$.success", "variant")
    data = F.try_variant_get(F.col("env"), "$.data", "array<variant>")
    # A strictly valid JSON text whose first non-blank character is '{' is an object.
    is_object = F.col("env").isNotNull() & F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{")
    reason = (
        F.when((F.col("http_status") != 200) | F.col("body").isNull(), F.lit("transport"))
        .when(~is_object, F.lit("not_json"))
        .when(_is_falsy(success), F.lit("not_success"))
        .when(data.isNull(), F.lit("data_not_list"))
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("data", F.when(F.col("valid"), data))
        .withColumn("total_items", F.when(F.col("valid"), json_total(F.col("env"), "$.totalItems")))
        .withColumn("total_pages", F.when(F.col("valid"), json_total(F.col("env"), "$.totalPages")))
    )


def _int_attribute(m: Column, item: Column, key: str) -> tuple[Column, Column]:
    """(value, ok) of an integer attribute: missing-like -> 0, integer or integer text -> it."""
    txt = F.element_at(m, F.lit(key))
    present = F.map_contains_key(m, F.lit(key))
    as_int = F.regexp_extract(txt, _SIGNED_DIGITS, 1).try_cast("int")
    vtype = _vtype(F.variant_get(item, f"$.{key}", "variant"))
    # The value's JSON type is inspected only for the rare texts where it decides:
    # 'false' is missing-like only as a boolean, a zero like '0.0' only as a number.
    is_false = (txt == "false") & (vtype == "BOOLEAN")
    numeric_zero = txt.rlike(_NUMERIC_ZERO) & (vtype != "STRING")
    missing = ~present | txt.isNull() | (txt == "") | (txt == "0") | numeric_zero | is_false
    value = F.when(missing, F.lit(0)).otherwise(as_int)
    return value, value.isNotNull()


def _typed_item(x: Column) -> Column:
    """Typed struct of one element (x has fields item_no, item, m)."""
    m, item = x["m"], x["item"]
    id_txt = F.element_at(m, F.lit("idRegistro"))
    id_val = F.regexp_extract(id_txt, _SIGNED_DIGITS, 1).try_cast("bigint")
    ints = {name: _int_attribute(m, item, key) for key, name in INT_FIELDS}
    reason = (
        F.when(m.isNull(), F.lit("not_object"))
        .when(~F.map_contains_key(m, F.lit("idRegistro")), F.lit("missing_id"))
        .when(id_val.isNull(), F.lit("bad_id"))
        .when(~(ints["id_ccdi"][1] & ints["region"][1]), F.lit("bad_number"))
    )
    return F.struct(
        x["item_no"].alias("item_no"),
        id_val.alias("id_registro"),
        *[F.coalesce(F.element_at(m, F.lit(k)), F.lit("")).alias(c) for k, c in TEXT_FIELDS],
        *[ints[c][0].cast("int").alias(c) for _, c in INT_FIELDS],
        reason.alias("reject_reason"),
        item.alias("item"),
    )


def item_occurrences(resp: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of `data` of valid responses, typed.

    `resp` is the output of `responses`: only a valid response carries `data`,
    so the generator emits rows for valid responses alone. No separate filter
    on `valid` is applied, because Catalyst would push it below the spreading
    exchange and parse every body twice (once for the filter, once for the
    items).

    Columns: the response key, `keep` columns, `item_no`, `id_registro`, the
    nine attributes, `reject_reason` ('not_object', 'missing_id', 'bad_id',
    'bad_number' or null) and `item` (the element as VARIANT, for dead letters).

    Typing happens inside the array (`transform`) before the rows are generated
    (`inline`): each element's map is built once, and filters on the typed
    columns stay above the generator instead of re-running the typing.
    """
    keep = keep or []
    with_maps = F.transform(F.col("data"), lambda item, i: F.struct(
        i.cast("int").alias("item_no"), item.alias("item"),
        F.try_variant_get(item, "$", "map<string,string>").alias("m")))
    typed = F.transform(with_maps, _typed_item)
    return resp.select(*RESPONSE_KEY, *keep, F.inline(typed))


def distinct_items(items: DataFrame) -> DataFrame:
    """Remove copies of logged responses: one row per item key."""
    return items.dropDuplicates(ITEM_KEY)
