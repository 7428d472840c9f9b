"""Text rules shared by every extraction step, as Column -> Column functions.

All of them run inside the JVM except the label slug, whose Unicode compatibility
decomposition has no Spark built-in: `with_slugs` computes it in Arrow batches.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harvestry.session import ship_package

# White space as the extraction rules define it: Unicode white space (Java's (?U)\s,
# which includes every space separator, tab, line breaks and no-break spaces) plus
# the information separators U+001C..U+001F that Python's str.split() also splits on.
WHITESPACE_RUN = "(?U)[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{2007}\\x{202f}]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_space(col: Column | str) -> Column:
    """Collapse every run of white space to one space and trim; null -> ''."""
    collapsed = F.regexp_replace(F.coalesce(_c(col), F.lit("")), WHITESPACE_RUN, " ")
    return F.regexp_replace(collapsed, "^ | $", "")


def digits_to_int(col: Column | str) -> Column:
    """Drop every character other than 0-9 and read the rest as an integer; '' -> 0.

    '1,673', '1.673' and '1673.' all give 1673.
    """
    digits = F.regexp_replace(F.coalesce(_c(col), F.lit("")), "[^0-9]", "")
    return F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


@lru_cache(maxsize=10_000)  # labels repeat from page to page
def slug_text(s: str | None) -> str:
    """Label slug: collapse white space, lower-case, NFKD, drop combining marks,
    runs of characters other than a-z/0-9 become '_', strip '_', '' -> 'campo'."""
    s = " ".join((s or "").split()).lower()
    s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
    out, prev_sep = [], False
    for ch in s:
        if "a" <= ch <= "z" or "0" <= ch <= "9":
            out.append(ch)
            prev_sep = False
        elif not prev_sep:
            out.append("_")
            prev_sep = True
    return "".join(out).strip("_") or "campo"


@F.pandas_udf(T.StringType())
def slug(labels: pd.Series) -> pd.Series:
    """Vectorised label slug (see `slug_text`); null stays null."""
    return labels.map(slug_text, na_action="ignore")


def with_slugs(df: DataFrame, col: str, out: str = "slug") -> DataFrame:
    """Add the slug of text column `col`, in place: no join and no shuffle by a few hot labels."""
    ship_package(df.sparkSession)
    return df.withColumn(out, slug(F.col(col)))


def slug_dictionary(labels: DataFrame, label_col: str = "label") -> DataFrame:
    """Map each distinct label to its slug."""
    return with_slugs(labels.select(F.col(label_col).alias("label")).where(F.col("label").isNotNull()).distinct(), "label")


def slug_ascii(col: Column | str) -> Column:
    """JVM-side slug for labels that need no decomposition beyond Latin accents."""
    c = F.lower(norm_space(col))
    c = F.translate(c, "áàäâãéèëêíìïîóòöôõúùüûñç", "aaaaaeeeeiiiiooooouuuunc")
    c = F.regexp_replace(F.regexp_replace(c, "[^a-z0-9]+", "_"), "^_+|_+$", "")
    return F.when(c == "", F.lit("campo")).otherwise(c)
