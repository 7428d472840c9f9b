"""Input that once stopped a query or was misread; all of it is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from harvestry.functions.json import keep_last_of_repeated_keys, read_json
from harvestry.plans import captures, details

AT = dt.datetime(2024, 5, 1, 12)


def test_json_is_one_whole_value(spark):
    keep_last_of_repeated_keys(spark)
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1} trailing', "7 pages", "7", '{"a":1,"a":2}', "1,2", "", None, '"x"', '{"a":', "[1]],[2"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, v string")
    got = [r[0] for r in df.orderBy("n").select(F.to_json(read_json(F.col("v")))).collect()]
    assert got == ['{"a":1}', '{"a":1}', None, None, "7", '{"a":2}', None, None, None, '"x"', None, None]


def test_long_log_values(spark, table_dir):
    text = '{ "a" : "' + "x y" * 300_000 + '" }'
    base = table_dir("meta_entries", [(1, 1, "k", text, AT), (2, 1, "last_completed_page", "7 pages", AT)],
                     "entry_id long, catalog_id int, k string, v string, set_at timestamp")
    got = {r["k"]: r for r in captures.meta_get(spark, base).collect()}
    assert got["k"]["value"] == '{"a":"' + "x y" * 300_000 + '"}' and not got["last_completed_page"]["readable"]
    assert captures.last_completed_page(spark, base).first()["page"] is None


def test_short_pages_are_not_extracted(spark, table_dir):
    html = "<div class='fixed-div'><h6>Pueblo</h6><p>X</p></div><div class='tab-pane active'></div>"
    schema = ("capture_id long, catalog_id int, id_registro long, run_id int, captured_at timestamp, landed_at timestamp, "
              "http_status int, html string")
    base = table_dir("detail_pages", [(1, 1, 1, 1, AT, AT, 200, html)], schema)
    assert details.detail_extract(spark, base).count() == 0
