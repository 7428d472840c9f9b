"""Near-duplicate documents by SimHash: word-shingle fingerprints, linked through vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read, saved
from harvestry.llm.components import components, with_least
from harvestry.llm.local_links import roots
from harvestry.session import ship_package

SHINGLE = 4
MAX_BITS = 4
HASH_SEED = 42
LEAF = 256
HELD_LINKS = 1_000_000  # links that a task holds before it merges them into components

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text: a bit is 1 if more than half of its shingle hashes have it set.

    Words are split at ASCII white space and lower-cased in A-Z; repeated
    shingles count each time. Fewer words than a shingle make one shingle, none
    give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle, len(words))
    h = xxhash.xxh64_intdigest
    hashes = np.array([h(line[i:j], HASH_SEED) for i, j in
                       zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[at: at + 8192].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """`doc_id` and `fingerprint` (long, the 64 bits as they are) of every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in b["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _across(x: np.ndarray, i: np.ndarray, j: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between rows i and rows j, in blocks."""
    for s in range(0, len(i), LEAF):
        for t in range(0, len(j), LEAF):
            p, q = np.nonzero(_distance(x[i[s: s + LEAF], None], x[None, j[t: t + LEAF]]) <= most)
            yield i[s + p], j[t + q]


def tree_links(x: np.ndarray, most: int) -> np.ndarray:
    """Component (least row index) of each fingerprint in `x` under links of at most `most` bits.

    A vantage-point tree: rows are split at the median distance to a vantage
    fingerprint. Two rows on different sides can be linked only if both distances
    lie within `most` of the border, so only those boundary rows are compared
    across; everything else is settled inside its branch. Links are merged into
    components as they come, so memory grows with the rows, not with the links.
    """
    label = np.arange(len(x))
    held: list[tuple[np.ndarray, np.ndarray]] = []
    waiting = 0

    def merge() -> None:
        nonlocal label, waiting
        a, b = (np.concatenate(c) for c in zip(*held, (np.arange(len(x)), label)))
        label = roots(len(x), a, b)
        held.clear()
        waiting = 0

    def link(i: np.ndarray, j: np.ndarray) -> None:
        nonlocal waiting
        for a, b in _across(x, i, j, most):
            apart = label[a] != label[b]
            if apart.any():
                held.append((a[apart], b[apart]))
                waiting += len(held[-1][0])
            if waiting > HELD_LINKS:
                merge()

    stack = [np.arange(len(x))]
    while stack:
        rows = stack.pop()
        if len(rows) <= LEAF:
            link(rows, rows)
            continue
        d = _distance(x[rows], x[rows[0]]).astype(np.int64)
        border = int(np.median(d))
        inner = d <= border
        if inner.all():
            border = int(d.max()) - 1
            inner = d <= border
        if not inner.any() or inner.all():  # equal distances: no branch to prune
            link(rows, rows)
            continue
        stack += [rows[inner], rows[~inner]]
        link(rows[inner & (d > border - most)], rows[~inner & (d <= border + most)])
    merge()
    return label


def _bands(count: int) -> list[tuple[int, int]]:
    """Start bit and width of `count` bands that cover 64 bits."""
    edges = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, spare: int = 2) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints at most `max_bits` apart.

    prints: distinct `fingerprint`. Random 64-bit fingerprints all lie 32 +- 4
    bits from any vantage point, so shells of the whole distance overlap too much
    to be shards. The distance is therefore split over `max_bits` + `spare` bands:
    two fingerprints within `max_bits` are at distance zero in at least `spare`
    bands, and the shards are these zero shells, one for each choice of `spare`
    bands. Inside a shard a vantage-point tree finds the links by the whole
    distance. A shard sends each row's link to its component's least row, never
    all pairs, which keeps every connection.
    """
    ship_package(prints.sparkSession)
    shells = []
    for chosen in combinations(_bands(max_bits + spare), spare):
        mask = sum(((1 << width) - 1) << start for start, width in chosen)
        shells.append(F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)))
    dealt = prints.select("fingerprint", F.posexplode(F.array(*shells)).alias("table", "shell"))
    shards = dealt.repartition("table", "shell").sortWithinPartitions("table", "shell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def settle(x: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
            """Links inside each run of equal group numbers."""
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            sizes = np.diff(np.r_[starts, len(x)])
            a, b = [], []
            # Small shards together: rows k apart in one run are compared in one go.
            small = np.repeat(sizes <= 64, sizes)
            for k in range(1, int(sizes[sizes <= 64].max(initial=1))):
                i = np.flatnonzero((group[k:] == group[:-k]) & small[k:])
                i = i[_distance(x[i], x[i + k]) <= max_bits]
                a.append(x[i + k])
                b.append(x[i])
            for s, n in zip(starts[sizes > 64], sizes[sizes > 64]):
                part = x[s: s + n]
                root = tree_links(part, max_bits)
                far = np.flatnonzero(root != np.arange(n))
                a.append(part[far])
                b.append(part[root[far]])
            a, b = (np.concatenate(c or [np.empty(0, np.uint64)]).view(np.int64) for c in (a, b))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            x = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            key = (batch["table"].to_numpy(zero_copy_only=False), batch["shell"].to_numpy(zero_copy_only=False))
            if not len(x):
                continue
            held.append((x, *key))
            if (key[0][0], key[1][0]) == (key[0][-1], key[1][-1]) == (held[0][1][-1], held[0][2][-1]):
                continue  # still inside one shard
            x, table, shell = (np.concatenate(c) for c in zip(*held))
            group = np.cumsum(np.r_[0, (table[1:] != table[:-1]) | (shell[1:] != shell[:-1])])
            last = int(np.searchsorted(group, group[-1]))
            held = [(x[last:], table[last:], shell[last:])]
            if last:
                yield settle(x[:last], group[:last])
        if held:
            x = np.concatenate([h[0] for h in held])
            yield settle(x, np.zeros(len(x), np.int64))

    return shards.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document's `fingerprint` (16 hex digits) and `component_id`, the least id reachable by links.

    docs: `doc_id` (never null), `text`; other columns are ignored. Null and empty
    texts have the fingerprint zero and link like any other. Equal fingerprints are
    collapsed before links are searched, so copies never multiply. Repeated rows
    each return a row; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    member = components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(member, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    by_print = with_least(joined, "least").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_class(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each class the one with the least id stays, with its own columns.

    Rows without an id can't be told apart and stay. Rows that repeat an id are
    near-duplicates too, so one of them stays.
    """
    found = near_duplicates(docs, shingle, max_bits)
    gone = found.filter(F.col("doc_id") > F.col("component_id")).select(F.col("doc_id").alias("_gone")).distinct()
    kept = docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
    again = found.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("_again"))
    if again.isEmpty():
        return kept
    return kept.join(again, F.col("doc_id") == F.col("_again"), "left_anti").union(
        kept.join(again, F.col("doc_id") == F.col("_again"), "left_semi").dropDuplicates(["doc_id"]))


def simhash_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return near_duplicates(read(spark, base_dir, "documents", "doc_id", "text"))
