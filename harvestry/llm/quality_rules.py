"""Quality rules by compression bands: text that compresses far better or worse than prose of its length is rejected."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read
from harvestry.session import ship_package

# Ratios of plain to compressed bytes. Frame overhead keeps short texts low; longer ones give the compressor more to refer to.
# Smallest ratio by length in bytes, linear in between: above random letters and digits in words, below prose.
# Under 120 bytes neither of them compresses, so such texts pass.
LOWEST = [(0, 0.4), (100, 0.9), (120, 1.0), (140, 1.05), (160, 1.08), (240, 1.15), (500, 1.3), (1_000, 1.45), (2_000, 1.6), (4_000, 1.65)]
# Largest ratio for texts up to so many bytes.
HIGHEST = [(200, 2.5), (1_000, 2.8), (4_000, 3.1), (16_000, 3.4), (None, 4.0)]
CHUNK = 4096                # bytes; the last chunk takes the remainder
CHUNK_BAND = (1.65, 3.1)
# Characters of three bytes or more, as in Chinese, carry more in each: prose reaches 1.29 in 900 bytes and 1.38 at length, as
# random characters do. Lower limits sink by this part where a text holds nothing else, and by less where it is mixed.
WIDE_DISCOUNT = 0.25
MAX_ODD_CHUNKS = 0.25       # share of chunks that may lie outside their band

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_MIX = np.random.default_rng(5).integers(1, 1 << 63, WINDOW).astype(np.uint64) | np.uint64(1)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, odd_chunks long")


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.uint64)
    if len(number) == len(words):
        return 0
    n = len(ids) - WINDOW + 1
    keys = sum(ids[k: k + n] * _MIX[k] for k in range(WINDOW))  # wraps at 64 bits
    _, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    inside = np.zeros(len(ids) + 1, np.int64)
    twice = np.flatnonzero(count[at] > 1)
    np.add.at(inside, twice, 1)
    np.add.at(inside, twice + WINDOW, -1)
    return int((np.cumsum(inside[:-1]) > 0).sum())


def duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def lenience(data: bytes) -> float:
    """Factor on lower limits, by the share of bytes in characters of three bytes or more."""
    return 1 - WIDE_DISCOUNT * min(3 * int((np.frombuffer(data, np.uint8) >= 0xE0).sum()) / max(len(data), 1), 1)


def compression(data: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, int, int]:
    """Ratio of the whole text, chunks outside their band, and chunks in all."""
    def ratio(part: bytes) -> float:
        return len(part) / len(packer.compress(part))

    edges = [*range(0, max(len(data) - CHUNK, 0) + 1, CHUNK)]
    chunks = [data[a:b] for a, b in zip(edges, [*edges[1:], len(data)])] if len(data) >= 2 * CHUNK else []
    odd = sum(not CHUNK_BAND[0] * lenience(c) <= ratio(c) <= CHUNK_BAND[1] for c in chunks)
    return (ratio(data) if data else 1.0), odd, len(chunks)


def judge(text: str | None, packer: zstandard.ZstdCompressor) -> tuple:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    chars = len(b"".join(words).decode("utf-8", "surrogatepass"))
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
    ratio, odd, chunks = compression(data, packer)
    low = np.interp(len(data), *zip(*LOWEST)) * lenience(data)
    high = next(ratio for size, ratio in HIGHEST if size is None or len(data) <= size)
    kept = not failed and bool(low <= ratio <= high) and odd <= MAX_ODD_CHUNKS * chunks
    return len(words), chars, len(_SYMBOLS.findall(text or "")), duplicate_lines(data), repeats, failed, kept, ratio, odd


def compression_rules(docs: DataFrame) -> DataFrame:
    """Word, symbol and repetition counts of every text, and whether it is kept.

    docs: `doc_id`, `text`; other columns are ignored. A text is dropped if it has
    under ten words, if over a fifth of its words lie in repeated five-word
    windows, or if its zstandard ratio leaves the band for its length, as a whole
    or in over a quarter of its chunks. Null counts as empty, which is dropped.
    Repeated rows each return a row; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for b in batches:
            if b.num_rows:
                found = zip(*(judge(t.as_py(), packer) for t in b["text"]))
                yield pa.RecordBatch.from_arrays([b["doc_id"], *map(pa.array, found)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def quality_rules_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition counts and compression verdict of every document."""
    return compression_rules(read(spark, base_dir, "documents", "doc_id", "text"))
