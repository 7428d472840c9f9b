"""Quality classifier: heuristic labellers, a label model over their votes, and a hashed linear scorer."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read
from harvestry.llm.label_model import fit_label_model, fit_linear, linear_scores
from harvestry.session import ship_package

TRAIN_ROWS = 10_000   # documents the linear scorer is fitted on, taken in hash order
HASHED = 256
PRIOR = 0.8           # share of good text assumed before the labellers are heard

# The value of each measure from which its labeller votes "bad"; below it, it abstains.
LABELLERS = {
    "marks per word": 0.3,
    "words with a mark": 0.25,
    "other than letters": 0.2,
    "capital share": 0.5,
    "same word twice running": 0.2,
    "odd word length": 1.0,
    "repeated words": 0.6,
    "lines seen before": 0.6,
    "lines without an end": 0.9,
}

# First guess of how often a labeller objects to bad text, and how seldom to good text; none votes "good".
_START = ((0.3, 0.7, 1e-6), (0.005, 0.995, 1e-6))

_MARKS = re.compile(rb"[#*$%&|<>!=_~^{}\[\]\\]")
_RUN = re.compile(rb"(.)\1+")
# Letters become A or a, digits 9 and white space a blank; bytes of other alphabets count as small letters.
_SHAPE = bytes(32 if c in b" \t\n\r\x0b\x0c" else 65 if 65 <= c <= 90 else 57 if 48 <= c <= 57
               else 97 if 97 <= c <= 122 or c > 127 else c for c in range(256))
_END = tuple(b'.!?:;"\')')


def measures(data: bytes, words: list[bytes]) -> list[float]:
    """What the labellers look at, in the order of LABELLERS; all whole-text figures."""
    n = max(len(words), 1)
    shape = data.translate(_SHAPE)
    capitals, small = shape.count(b"A"), shape.count(b"a")
    lines = [x for x in map(bytes.strip, data.split(b"\n")) if x]
    length = sum(map(len, words)) / n
    # Long texts repeat words by nature: the share is taken against the square root of the length.
    expected = min(1.0, 8 / np.sqrt(n))
    solid = len(data) - shape.count(b" ")
    return [
        len(_MARKS.findall(data)) / n,
        sum(map(bool, map(_MARKS.search, words))) / n,
        1 - (capitals + small) / max(solid, 1),
        capitals / max(capitals + small, 1),
        sum(map(eq, words, words[1:])) / n,
        float(n > 1 and not 1.5 <= length <= 25),
        1 - min(1.0, len(set(words)) / n / expected),
        1 - len(set(lines)) / max(len(lines), 1),
        sum(x[-1] not in _END for x in lines) / len(lines) if len(lines) > 2 else 0.0,
    ]


def features(data: bytes, words: list[bytes], measured: list[float]) -> np.ndarray:
    """The measures, and the shares of word shapes hashed into a fixed number of places."""
    x = np.zeros(HASHED, np.float32)
    shapes = Counter(_RUN.sub(rb"\1", data.translate(_SHAPE)).split())
    for shape, n in shapes.items():
        x[xxhash.xxh32_intdigest(shape) % HASHED] += n
    return np.r_[np.float32(np.minimum(measured, 2)), np.sqrt(x / max(len(words), 1))]


def votes(measured: list[float]) -> list[int]:
    return [-int(m >= bad) for m, bad in zip(measured, LABELLERS.values())]


def _read(text: str | None) -> tuple[bytes, list[bytes]]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return data, data.split()


def quality_scores(docs: DataFrame, threshold: float = 0.5, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Score of every document (0 to 1, higher is better) and whether it reaches `threshold`.

    docs: `doc_id`, `text`; other columns are ignored. All documents vote into a
    table of vote patterns, from which expectation-maximisation estimates how
    reliable each labeller is. The scorer is fitted on the resulting posterior of
    at most `train_rows` documents, the first in hash order, and applied to all. Null
    counts as empty text, which scores like other very short text. Repeated rows
    each return a row; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), "text")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = Counter(tuple(votes(measures(*_read(t.as_py())))) for t in b["text"])
            yield pa.RecordBatch.from_arrays([pa.array([list(v) for v in out], pa.list_(pa.int32())), pa.array(out.values(), pa.int64())],
                                             ["votes", "n"])

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for t in b["text"]:
                data, words = _read(t.as_py())
                m = measures(data, words)
                found.append((votes(m), features(data, words, m).tobytes()))
            yield pa.RecordBatch.from_arrays([b["place"], pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.binary())],
                                             ["place", "votes", "features"])

    patterns = rows.mapInArrow(vote, "votes array<int>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    # About twice as many documents as needed are read, each where it lies; only their features are put in order.
    total = sum(r["n"] for r in patterns)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    sample = (rows.filter(place <= (1 << 33) * train_rows // max(total, 1)).select(place.alias("place"), "text")
              .mapInArrow(featured, "place long, votes array<int>, features binary").orderBy("place", "features").limit(train_rows).collect())
    width = len(LABELLERS)
    model = fit_label_model(np.array([r["votes"] for r in patterns], int).reshape(-1, width), np.array([r["n"] for r in patterns], float), PRIOR, _START)
    beta = fit_linear(np.array([np.frombuffer(r["features"], np.float32) for r in sample]).reshape(-1, width + HASHED),
                      model.posterior(np.array([r["votes"] for r in sample], int).reshape(-1, width)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = []
            for t in b["text"]:
                data, words = _read(t.as_py())
                x.append(features(data, words, measures(data, words)))
            scores = linear_scores(np.array(x).reshape(-1, width + HASHED), beta)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(scores), pa.array(scores >= threshold)], ["doc_id", "score", "kept"])

    return rows.mapInArrow(score, "doc_id long, score double, kept boolean")


def quality_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality_scores(read(spark, base_dir, "documents", "doc_id", "text"))
