"""The whole pipeline on a few documents made up for the test."""

import corpus_pipeline
from tests.llm.rows import documents, frame


def test_stages_take_effect(spark, tmp_path):
    rows = documents() + [(2000, "Write to me@example.com about the green house near the river market today please", "b", "", "", "", "", ""),
                          (2001, "You idiot, what a stupid moron you are, pathetic clown and utter trash", "b", "", "", "", "", "")]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    got = out.collect()
    assert out.columns == [*frame(spark).columns, "piece_ids", "restored"] and got
    assert all(r["restored"] for r in got)
    assert not any("@example" in (r["text"] or "") or r["doc_id"] == 2001 for r in got)
    assert all(bool(r["piece_ids"]) == bool(r["text"]) for r in got)
    assert sum(r["text"] == "one" for r in got) in (0, 1, 2, 3)
