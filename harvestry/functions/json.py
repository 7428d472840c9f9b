"""Strict reading of JSON text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END = "~end~"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as JSON allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_json(text: Column) -> Column:
    """The JSON value that the whole text holds, as VARIANT; null if the text is anything else.

    Spark's parser stops after the first value and ignores what follows. Inside
    a list with an end mark the text must be exactly one value.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == _END) & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(both, "$[0]", "variant"))


def read_json_object(text: Column) -> Column:
    """Like `read_json`, but null unless the value is an object."""
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), read_json(text))
