"""Packed token sequences: exact ids, whole documents, tight and gapless sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from harvestry.llm import packing
from tests.llm.rows import documents, frame

FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_are_those_of_the_tokenizer(spark):
    texts = [t for _, t, *_ in documents() if t] + ["a <|endoftext|> b", " " * 3000 + "x", "can't  stop\n\n 12३ Ⅷ²½ \u0085  👩‍👩‍👧 日本語\t퟿", "\x00\x1c ", "a\x1c\x1cb\x85\x85c \xa0\u3000 d\u200b\u200be", "\n\n", " \n x\r\n\r\ny  "]
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as f:
        tokenizer = f.read()
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        encoder = packing.Encoder(tokenizer, f.read())
    exact = Tokenizer.from_str(tokenizer)
    for text in texts:
        assert encoder.ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_pieces_hold_whole_documents(spark):
    rows = documents()
    exact = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids = {r[0]: exact.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    pieces = packing.token_pieces(frame(spark), FOLDER, limit=100).distinct().collect()
    found = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == len(found[p["doc_id"]]) and p["piece"] == -(-p["start"] // 100)
        part = np.frombuffer(p["tokens"], "<u4").tolist()
        assert len(part) <= 100 and (p["piece"] == 0 or len(part) == 100)
        found[p["doc_id"]] += part
    assert found == ids


@pytest.mark.parametrize("group, waste", [(20_000, 0.02), (300, 0.04)])  # every group leaves some sequences open
def test_sequences_are_tight_and_gapless(spark, monkeypatch, group, waste):
    monkeypatch.setattr(packing, "GROUP_PIECES", group)
    lengths = np.random.default_rng(2).integers(1, 65, 2000).tolist()
    rows = [(k, n, "old", k) for k, n in enumerate(lengths)]
    got = packing.packed(spark.createDataFrame(rows, "name long, length long, offset string, row long"), limit=64)
    assert got.columns == ["name", "length", "row", "sequence_id", "offset"]
    bins = defaultdict(list)
    for r in got.collect():
        bins[r["sequence_id"]].append((r["offset"], r["length"], r["name"]))
    assert sorted((name, n) for b in bins.values() for _, n, name in b) == list(enumerate(lengths))
    for b in bins.values():
        ends = np.cumsum([n for _, n, _ in sorted(b)])
        assert [at for at, *_ in sorted(b)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(bins) <= (1 + waste) * sum(lengths) / 64 + 1


def test_evenest_gap_has_the_smallest_squares():
    rng = np.random.default_rng(5)
    for _ in range(300):
        bins = rng.integers(0, 4, 13)
        bins[[0, -1]] = 0
        length = int(rng.integers(1, 13))

        def squares(gap: int) -> float:
            after = bins.copy()
            if gap < 12:
                after[gap] -= 1
            after[gap - length] += gap > length
            return (after ** 2).sum() if after.min() >= 0 else np.inf

        assert squares(packing.evenest_gap(bins, length)) == min(map(squares, range(length, 13)))


def test_joined_sequences(spark):
    pieces = packing.token_pieces(frame(spark), FOLDER, limit=100)
    placed = packing.packed(pieces.selectExpr("*", "octet_length(tokens) div 4 AS length"), limit=100)
    tokens = {r["sequence_id"]: np.frombuffer(r["tokens"], "<u4") for r in packing.sequences(placed).collect()}
    for r in placed.collect():
        assert tokens[r["sequence_id"]][r["offset"]:][:r["length"]].tobytes() == r["tokens"]


def test_empty_table(spark):
    pieces = packing.token_pieces(frame(spark, []), FOLDER)
    assert packing.packed(pieces.selectExpr("*", "octet_length(tokens) div 4 AS length")).count() == 0
