"""SentencePiece encoding with sampled segmentations, and lossless decoding."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from harvestry.llm.common import read
from harvestry.session import ship_package

MODEL = "piece_bpe_32k.model"
SHARPNESS = 1.5        # how much likelier a frequent piece is than a rare one; high values come close to the best segmentation
GROUP_CHARS = 1 << 18  # text that is encoded in one go
HELD_NODES = 1 << 19   # lattice nodes remembered between groups

# Pieces never cross from a word into the following blank, so each run of blanks with its word has a lattice of its own.
_CHUNK = re.compile(r" *+[^ ]++| ++")
_BORDER = re.compile(r"[^ ](?= )")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def _mix(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit numbers from any others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Pieces:
    """A vocabulary with byte fallback, read from a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes, self.ids, self.by_byte = [], {}, [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self.by_byte[value] = i
                self.bytes.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                plain = piece.replace("▁", " ")
                self.ids[plain] = i
                self.bytes.append(plain.encode())
        # Models of merges hold ranks, not probabilities; a piece's share is taken to fall with its rank.
        first = min(self.ids.values())
        self._index({p: (i, -SHARPNESS * log(1 + i - first)) for p, i in self.ids.items()})

    def _index(self, pieces: dict[str, tuple[int, float]]) -> None:
        """A prefix tree in sorted arrays; node 0 is the root, and a step is found by parent and character."""
        nodes = {"": 0}
        for p in sorted(pieces):
            for k in range(1, len(p) + 1):
                nodes.setdefault(p[:k], len(nodes))
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), n) for p, n in nodes.items() if p)
        self.steps, self.child = (np.array(c, np.int64) for c in zip(*steps))
        self.token, self.weight = np.full(len(nodes), -1, np.int64), np.zeros(len(nodes))
        for p, (i, w) in pieces.items():
            self.token[nodes[p]], self.weight[nodes[p]] = i, w
        self.begin = np.full(0x110000, -1, np.int32)  # the first step, by character
        for p, n in nodes.items():
            if len(p) == 1:
                self.begin[ord(p)] = n

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """Next nodes of the tree, -1 where no piece goes on."""
        key = node << 21 | char
        at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
        return np.where(self.steps[at] == key, self.child[at], -1)

    def decode(self, ids: np.ndarray | None) -> str:
        table = self.bytes
        return b"".join([table[i] for i in ids.tolist()])[1:].decode() if ids is not None else ""


class Lattices:
    """Piece lattices of the words met so far, with the filtered probability of each edge.

    A node is a character of a word; its edges are the pieces that end there, and
    `upto` sums their probabilities in order, so that a number below 1 picks one.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.last: dict[str, int] = {}  # a word's final node
        self.nodes = 0
        self.head = np.empty(0, np.int64)  # a node's first edge
        self.upto, self.back, self.token = np.empty(0, np.float32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _edges(self, char: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and last character, token and weight of every piece in the words, by last character."""
        first = np.arange(len(char))
        node, last, found = self.pieces.begin[char].astype(np.int64), first, []
        while len(first):
            token = self.pieces.token[node]
            if not found:  # characters without a piece: their bytes, which a negative token stands for
                odd = np.flatnonzero((node < 0) | (token < 0))
                found.append((odd, odd, -1 - char[odd], np.full(len(odd), -20.0)))
            hit = (node >= 0) & (token >= 0)
            found.append((first[hit], last[hit], token[hit], self.pieces.weight[node[hit]]))
            on = (node >= 0) & (last + 1 < end[first])
            first, last = first[on], last[on] + 1
            node = self.pieces.step(node[on], char[last])
        edges = [np.concatenate(c) for c in zip(*found)]
        order = np.argsort(edges[1], kind="stable")
        return tuple(c[order] for c in edges)

    def add(self, words: list[str]) -> None:
        """Forward filtering: the weight of all segmentations up to each place splits it between the place's edges."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        char = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(size)
        start = np.repeat(ends - size, size)
        first, last, token, weight = self._edges(char, np.repeat(ends, size))
        total = np.zeros(len(char) + 1)  # the extra place at the end stands before every word
        before = np.where(first == start[first], -1, first - 1)
        level = last - start[last]
        order = np.argsort(level.astype(np.uint16) if size.max() < 1 << 16 else level, kind="stable")
        for edge in np.split(order, np.cumsum(np.bincount(level))[:-1]):
            at = last[edge]
            heads = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            total[at[heads]] = np.logaddexp.reduceat(total[before[edge]] + weight[edge], heads)
        head = np.flatnonzero(np.r_[True, last[1:] != last[:-1]])
        share = np.cumsum(np.exp(total[before] + weight - total[last]))
        share = (share - last).astype(np.float32)  # every earlier place adds 1
        share[np.r_[head[1:], len(share)] - 1] = 2  # whatever is left goes to the last edge
        self.head = np.r_[self.head, head + len(self.upto)]
        self.upto = np.r_[self.upto, share]
        self.back = np.r_[self.back, np.where(before < 0, -1, before + self.nodes)]
        self.token = np.r_[self.token, token]
        self.last.update(zip(words, (self.nodes + ends - 1).tolist()))
        self.nodes += len(char)

    def sample(self, words: list[str], place: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling: tokens of all words in order, and how many each word has.

        A draw depends on the row's key and the place in its text alone, so it is
        the same in whatever batch the row comes.
        """
        known = self.last
        if new := [w for w in dict.fromkeys(words) if w not in known]:
            self.add(new)
        node = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        at, place, steps = np.arange(len(words)), place.copy(), []
        while len(at):
            draw = _mix(key[at] + place[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)
            edge = self._edge(node, (draw * 2.0 ** -53).astype(np.float32))
            steps.append((at, self.token[edge]))
            origin = self.back[edge]
            place[at] -= node - origin
            inside = origin >= 0
            at, node = at[inside], origin[inside]
        counts = np.zeros(len(words), np.int64)
        for at, _ in steps:
            counts[at] += 1
        ends, out = np.cumsum(counts), np.empty(counts.sum(), np.int64)
        for k, (at, found) in enumerate(steps):
            out[ends[at] - 1 - k] = found
        return self._with_bytes(out, counts)

    def _edge(self, node: np.ndarray, draw: np.ndarray) -> np.ndarray:
        edge = self.head[node]
        on = np.flatnonzero(self.upto[edge] <= draw)
        while len(on):
            edge[on] += 1
            on = on[self.upto[edge[on]] <= draw[on]]
        return edge

    def _with_bytes(self, out: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace tokens that stand for a character by those of its bytes."""
        odd = np.flatnonzero(out < 0)
        if not len(odd):
            return out, counts
        spelled = [[self.pieces.by_byte[b] for b in chr(-1 - t).encode()] for t in out[odd].tolist()]
        width = np.ones(len(out), np.int64)
        width[odd] = [len(s) for s in spelled]
        word = np.repeat(np.arange(len(counts)), counts)
        full = np.repeat(out, width)
        full[full < 0] = [b for s in spelled for b in s]
        return full, np.bincount(word, width, len(counts)).astype(np.int64)


def _parts(text: str | None) -> Iterator[tuple[int, str]]:
    """A text with the blank that SentencePiece puts before it, cut between words if it is very long."""
    text, at = " " + text if text else "", 0
    while at < len(text):
        border = _BORDER.search(text, at + GROUP_CHARS)
        end = border.end() if border else len(text)
        yield at, text[at:end]
        at = end


def _encode(parts: list[tuple[int, str]], keys: np.ndarray, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the parts, and how many each has. keys: one per part."""
    chunks = [_CHUNK.findall(text) for _, text in parts]
    words = [w for c in chunks for w in c]
    of = np.repeat(np.arange(len(parts)), [len(c) for c in chunks])
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    before = np.cumsum([0, *(len(text) for _, text in parts[:-1])])
    ids, counts = lattices.sample(words, ends - (before - [at for at, _ in parts])[of], keys[of])
    if lattices.nodes > HELD_NODES:
        lattices.clear()
    return ids, np.bincount(of, counts, len(parts)).astype(np.int64)


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts in groups of about `GROUP_CHARS`, with the row that each group starts at."""
    first, chars, group = 0, 0, []
    for text in texts:
        group.append(text.as_py())
        chars += len(group[-1] or "")
        if chars >= GROUP_CHARS:
            yield first, group
            first, chars, group = first + len(group), 0, []
    if group:
        yield first, group


def encoded(docs: DataFrame, model: str, seed: int = 0, verify: bool = False) -> DataFrame:
    """The documents with `piece_ids`, one sampled segmentation of each whole text.

    docs: `doc_id`, `text`; all columns are returned. model: path of a
    SentencePiece model with byte fallback, read on the driver and sent to the
    executors. The sample depends on id, text and seed alone, so reruns agree and
    repeated rows get the same pieces; another seed gives other segmentations of
    the same texts. With `verify`, `restored` says whether the pieces decode to
    the very text. Null and empty texts have no pieces. Columns that `docs` already
    has under these names are replaced. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("piece_ids", *["restored"] * verify)
    held = docs.sparkSession.sparkContext.broadcast(Pieces(model))
    added = [StructField("piece_ids", ArrayType(IntegerType()))] + [StructField("restored", BooleanType())] * verify

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(held.value)
        for batch in batches:
            keys = _mix(batch.column(batch.num_columns - 1).to_numpy().view(np.uint64))
            for first, texts in _groups(batch.column("text")):
                ids, counts = [np.empty(0, np.int32)], np.zeros(len(texts) + 1, np.int32)
                parts = [(row, part) for row, text in enumerate(texts) for part in _parts(text)]
                # A very long text comes in parts of its own, one at a time.
                for run_parts in ([parts] if len(parts) <= len(texts) else [[p] for p in parts]):
                    rows = [row for row, _ in run_parts]
                    if rows:
                        found, size = _encode([part for _, part in run_parts], keys[[first + r for r in rows]], lattices)
                        ids.append(found.astype(np.int32))
                        np.add.at(counts, [r + 1 for r in rows], size.astype(np.int32))
                ids, ends = np.concatenate(ids), np.cumsum(counts, dtype=np.int32)
                columns = batch.slice(first, len(texts)).columns[:-1] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))]
                if verify:
                    columns.append(pa.array([held.value.decode(ids[i:j]) == (t or "") for i, j, t in zip(ends, ends[1:], texts)]))
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], *(f.name for f in added)])

    keyed = docs.select("*", F.xxhash64(F.lit(seed), "doc_id").alias("_row_key"))
    return keyed.mapInArrow(run, StructType([*docs.schema.fields, *added]))


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """The rows with `decoded`, the exact text that `piece_ids` stand for; null and empty lists give an empty text."""
    ship_package(rows.sparkSession)
    pieces = rows.sparkSession.sparkContext.broadcast(Pieces(model))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([pieces.value.decode(i) for i in ids], dtype=object)

    return rows.withColumn("decoded", decode("piece_ids"))


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def pieces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to the very text."""
    found = encoded(read(spark, base_dir, "documents", "doc_id", "text"), model_path(), verify=True)
    return found.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")
