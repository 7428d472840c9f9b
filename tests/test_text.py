"""Text rules: white-space collapse, digit reading and label slugs."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harvestry.functions.text import digits_to_int, norm_space, slug_ascii, slug_text

# Letters and separators that occur in captured labels and names: ASCII,
# Spanish accented letters, and the white space variants seen in pages.
LETTERS = "abcxyzABCXYZ019áéíóúüñÁÉÍÓÚÜÑçÇ:.,-()¿?/&"
SPACES = " \t\n\r\x0b\x0c\xa0  　\x1c\x1f\x85"
texts = st.text(alphabet=LETTERS + SPACES, max_size=40)


def test_norm_space_matches_python_split(spark):
    samples = ["", "  a  b ", "a\xa0\xa0b", "\ta\nb\r\n", "x y z", "\x1ca\x1fb", "a\x85b", None,
               "Nombre  de\xa0la   Comunidad:"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(norm_space("s")).collect()]
    assert got == [" ".join((s or "").split()) for s in samples]


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_norm_space_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(norm_space("s")).collect()]
    assert got == [" ".join(v.split()) for v in values]


def test_digits_to_int(spark):
    samples = ["1,673", "1.673", "1673.", "", None, "abc", "  42 personas", "0"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(digits_to_int("s")).collect()]
    assert got == [1673, 1673, 1673, 0, 0, 0, 42, 0]


def test_slug_examples():
    assert slug_text("Nombre de la Comunidad:") == "nombre_de_la_comunidad"
    assert slug_text("  Número  de\xa0Registro ") == "numero_de_registro"
    assert slug_text("Región") == "region"
    assert slug_text("") == "campo"
    assert slug_text(None) == "campo"
    assert slug_text("¿?") == "campo"
    assert slug_text("Ｆｕｌｌ ｗｉｄｔｈ") == "full_width"  # compatibility forms decompose
    assert slug_text("ﬁcha") == "ficha"


@settings(max_examples=200, deadline=None)
@given(texts)
def test_slug_laws(s):
    out = slug_text(s)
    assert slug_text(out) == out
    assert slug_text(s.upper()) == out
    stripped = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    assert slug_text(stripped) == out
    assert out == "campo" or (out.strip("_") == out and set(out) <= set("abcdefghijklmnopqrstuvwxyz0123456789_"))


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_slug_ascii_agrees_on_latin_labels(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(slug_ascii("s")).collect()]
    assert got == [slug_text(v) for v in values]


def test_slug_dictionary_runs_once_per_label(spark):
    from harvestry.functions.text import slug_dictionary

    df = spark.createDataFrame([("Región",), ("Región",), ("Municipio:",), (None,)], "label string")
    got = {r.label: r.slug for r in slug_dictionary(df).collect()}
    assert got == {"Región": "region", "Municipio:": "municipio"}
