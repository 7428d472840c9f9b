"""Sampled segmentations: exact round trip, reproducible draws, and the right odds."""

import math
from collections import Counter

import numpy as np
import pytest

from harvestry.llm import pieces
from tests.llm.rows import documents, frame


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces(pieces.model_path())


def test_round_trip_and_reruns(spark):
    docs = frame(spark)
    first = pieces.encoded(docs, pieces.model_path())
    assert first.columns == [*docs.columns, "piece_ids"]
    back = pieces.decoded(first, pieces.model_path()).collect()
    assert len(back) == len(documents()) and all(r["decoded"] == (r["text"] or "") for r in back)
    again = {r["doc_id"]: r["piece_ids"] for r in pieces.encoded(docs.repartition(7), pieces.model_path()).collect()}
    assert all(r["piece_ids"] == again[r["doc_id"]] for r in back)
    other = {r["doc_id"]: r["piece_ids"] for r in pieces.encoded(docs, pieces.model_path(), seed=1).collect()}
    assert other != again
    assert all(r["restored"] for r in pieces.encoded(docs, pieces.model_path(), verify=True).collect())
    assert pieces.decoded(pieces.encoded(frame(spark, []), pieces.model_path()), pieces.model_path()).count() == 0


def test_columns_of_the_same_name_are_replaced(spark):
    docs = frame(spark)
    old = docs.selectExpr("*", "'old' as piece_ids", "'old' as restored")
    got = pieces.encoded(old, pieces.model_path(), verify=True)
    assert got.columns == [*docs.columns, "piece_ids", "restored"] and all(r["restored"] for r in got.collect())


def test_very_long_texts_are_cut_between_words_only(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP_CHARS", 10)
    text = "a  few words,   and ▁ more\n" * 20 + "x" * 100 + "   "
    parts = list(pieces._parts(text))
    assert "".join(p for _, p in parts) == " " + text and len(parts) > 20
    ids, _ = pieces._encode(parts, np.zeros(len(parts), np.uint64), pieces.Lattices(vocabulary))
    whole, _ = pieces._encode([(0, " " + text)], np.zeros(1, np.uint64), pieces.Lattices(vocabulary))
    assert ids.tolist() == whole.tolist() and vocabulary.decode(ids) == text


def test_draws_follow_the_weights(vocabulary):
    word = " thing"

    def ways(rest: str):
        if not rest:
            yield (), 0.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in vocabulary.ids:
                i = vocabulary.ids[rest[:k]]
                for tail, w in ways(rest[k:]):
                    yield (i, *tail), w - pieces.SHARPNESS * math.log(1 + i - min(vocabulary.ids.values()))

    odds = {ids: math.exp(w) for ids, w in ways(word)}
    n = 40_000
    ids, counts = pieces._encode([(0, word)] * n, pieces._mix(np.arange(n).astype(np.uint64)), pieces.Lattices(vocabulary))
    seen = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    assert seen.keys() <= odds.keys()
    for way, p in odds.items():
        p /= sum(odds.values())
        assert abs(seen[way] / n - p) < 5 * math.sqrt(p / n) + 1e-4
