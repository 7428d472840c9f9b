"""Token sequences of fixed length for training: documents are cut into pieces and packed with as little waste as possible."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read, saved
from harvestry.session import ship_package

SEQUENCE = 1024        # tokens in one sequence
END = 2                # id that closes a document
GROUP_PIECES = 20_000  # pieces that one task packs at a time

VOCABULARY = "byte_bpe_50k"
# How the vocabulary splits a text before merging, as published with its rank file, but for one alternative: white space
# leaves its last character to the word behind it. Texts are cut there instead, because patterns that look ahead are slow
# and fail on very long white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f"(?<=[{_BLANK}])(?=[{_BLANK}][^{_BLANK}])")


class Encoder:
    """Ids of whole texts as the `tokenizers` library gives them.

    `tiktoken` finds the same ids from the same vocabulary in a fifth of the time. Texts that name a special token go to
    `tokenizers`.
    """

    def __init__(self, tokenizer: str, ranks: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(tokenizer)
        self.special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        pairs = map(bytes.split, ranks.splitlines())
        self.fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, special_tokens={},
                                      mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        ids: list[int] = []
        for part in _CUT.split(text):
            ids += self.fast.encode_ordinary(part)
        return np.array(ids, "<u4")


@lru_cache(1)
def _encoder(tokenizer: str, ranks: bytes) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(tokenizer, ranks)


def token_pieces(docs: DataFrame, folder: str, limit: int = SEQUENCE, end: int = END) -> DataFrame:
    """Documents as pieces of at most `limit` tokens: `doc_id`, `piece`, `start`, `tokens`.

    docs: `doc_id`, `text`; other columns are ignored. folder: holds the vocabulary, read on the driver and sent to the
    executors. Every document is closed by the id `end`. Only documents longer than `limit` are cut, so that all pieces
    but the first are full. `start` counts the document's tokens before the piece; `tokens` packs the ids as
    little-endian 32-bit numbers. Null and empty texts give one piece with the closing id; repeated rows each give their
    pieces; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    files = []
    for suffix in (".json", ".tiktoken"):
        with open(os.path.join(folder, VOCABULARY + suffix), "rb") as f:
            files.append(f.read())
    held = spark.sparkContext.broadcast((files[0].decode(), files[1]))
    closing = end.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*held.value)
        for batch in batches:
            keys, numbers, starts, tokens, size = [], [], [], [], 0
            for key, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.ids(text.as_py() or "").tobytes() + closing
                first = len(ids) // 4 % limit or limit
                for number, start in enumerate([0, *range(first, len(ids) // 4, limit)]):
                    stop = start + limit if number else first
                    keys.append(key.as_py())
                    numbers.append(number)
                    starts.append(start)
                    tokens.append(ids[4 * start:4 * stop])
                size += len(ids)
                if size > 1 << 24:
                    yield _piece_batch(keys, numbers, starts, tokens)
                    keys, numbers, starts, tokens, size = [], [], [], [], 0
            yield _piece_batch(keys, numbers, starts, tokens)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, tokens binary")


def _piece_batch(keys: list, numbers: list, starts: list, tokens: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
        ["doc_id", "piece", "start", "tokens"])


def evenest_gap(open_bins: np.ndarray, length: int) -> int:
    """The gap to fill so that the squared counts of open bins per gap become smallest; the last one is an empty bin.

    open_bins: how many bins are open with each residual gap. Filling a gap g takes a bin from count g and, unless the
    piece fits exactly, adds one to count g - length.
    """
    taken, added = open_bins[length:], open_bins[:len(open_bins) - length]
    change = np.where(taken > 0, -2 * taken + 1, np.iinfo(np.int64).max // 2)
    change[-1] = 0
    change[1:] += 2 * added[1:] + 1
    return length + int(change.argmin())


def tightest_gap(open_bins: np.ndarray, length: int) -> int:
    """The smallest gap that holds the piece; an empty bin if none does."""
    open_bins = open_bins[length:-1]
    at = int((open_bins > 0).argmax()) if len(open_bins) else 0
    return length + (at if len(open_bins) and open_bins[at] else len(open_bins))


def fill_bins(lengths: np.ndarray, limit: int, choose: Callable[[np.ndarray, int], int]) -> tuple[np.ndarray, ...]:
    """First piece of each piece's bin, the place in that bin, and the gap that stays in it. Pieces go in in the given order."""
    open_bins = np.zeros(limit + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(limit + 1)]
    first, offset, left = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for at, length in enumerate(lengths.tolist()):
        gap = choose(open_bins, length)
        if gap < limit:
            open_bins[gap] -= 1
            first[at] = waiting[gap].pop()
        offset[at] = limit - gap
        left[first[at]] = gap - length
        if gap > length:
            open_bins[gap - length] += 1
            waiting[gap - length].append(first[at])
    return first, offset, left[first]


def _pack_groups(rows: DataFrame, limit: int, choose: Callable[[np.ndarray, int], int]) -> DataFrame:
    """Pack the pieces in groups of about `GROUP_PIECES`, longest first."""
    groups = -(-rows.count() // GROUP_PIECES) or 1

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("row", "ascending")])
        first, offset, gap = fill_bins(group["length"].to_numpy(), limit, choose)
        return pa.table({"piece": group["piece"], "length": group["length"], "row": group["row"],
                         "sequence_id": group["row"].to_numpy()[first], "offset": offset, "gap": gap})

    # The row number alone decides the group, so that a repeated task packs the same pieces the same way.
    return rows.groupBy(F.pmod(F.xxhash64("row"), F.lit(groups))).applyInArrow(lambda key, group: pack(group), rows.schema)


def packed(pieces: DataFrame, limit: int = SEQUENCE) -> DataFrame:
    """The pieces with `sequence_id` and `offset`: their places in as few sequences of at most `limit` tokens as possible.

    pieces: `length` (long, 1 to `limit`) and any other columns, all returned; columns named like the two results are
    replaced. Full pieces are sequences of their own. The others are dealt evenly to groups, and each goes where the
    squared counts of open sequences per residual gap become smallest, which keeps many different gaps open and fills
    nearly all sequences exactly. Pieces of sequences that stay open are taken out, dealt anew and put into the tightest
    gap, so that few sequences in a group of thousands stay open. A sequence is named after one of its pieces. An empty
    table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    kept = pieces.drop("sequence_id", "offset")
    numbered = saved(kept.select(F.struct("*").alias("piece"), F.col("length").cast("long"), F.monotonically_increasing_id().alias("row")))
    none = F.lit(0).cast("long")
    rows = numbered.select("*", F.col("row").alias("sequence_id"), none.alias("offset"), none.alias("gap"))
    tried = saved(_pack_groups(rows.filter(F.col("length") < limit), limit, evenest_gap))
    rest = _pack_groups(tried.filter("gap > 0"), limit, tightest_gap)
    placed = rows.filter(F.col("length") >= limit).union(tried.filter("gap = 0")).union(rest)
    return placed.select("piece.*", "sequence_id", "offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences: `sequence_id` and `tokens`, the joined tokens of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["tokens"])).alias("tokens"))


def packing_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their places in the packed sequences."""
    pieces = token_pieces(read(spark, base_dir, "documents", "doc_id", "text"), os.environ["TOKENIZER_DIR"])
    facts = pieces.select("doc_id", "piece", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                          F.crc32("tokens").alias("ids_crc32"))
    return packed(facts)
