"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read, saved
from harvestry.llm.components import components, with_least
from harvestry.llm.local_links import roots
from harvestry.session import ship_package

MIN_COSINE = 0.95
BLOCK = 4096        # vectors in one sequence interval
LEAF = 512          # vectors compared in one matrix product
VISITORS = 8        # intervals that one task compares with another, about
GRID_DIMS = 4       # leading principal dimensions that order the sequence
BOX_DIMS = 16       # leading principal dimensions whose ranges prove a distance
BASIS_ROWS = 5000   # sample that the principal dimensions are fitted on; any basis gives the same links

BLOCK_SCHEMA = "block long, dims int, low array<double>, high array<double>, keys binary, copies binary, units binary"


def _units(vectors: DataFrame) -> DataFrame:
    """`vec_id` and the vector scaled to length one, as packed doubles; null where it can link with nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for v in b["embedding"]:
                x = None if not v.is_valid or v.values.null_count else v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                top = 0.0 if x is None or not len(x) else np.abs(x).max()
                if not (0 < top < np.inf):
                    out.append(None)
                    continue
                x = x / top  # first, so that squares neither overflow nor vanish
                out.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(out, pa.binary())], ["vec_id", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(run, "vec_id long, unit binary")


def _bases(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Principal axes for each vector length, from a bounded sample in hash order."""
    rows = distinct.orderBy("copy").limit(BASIS_ROWS).select("unit").collect()
    by_size: dict[int, list] = {}
    for r in rows:
        x = np.frombuffer(r["unit"])
        by_size.setdefault(len(x), []).append(x)
    return {n: np.linalg.svd(np.array(x), full_matrices=False)[2][:BOX_DIMS].T.copy() for n, x in by_size.items()}


def _axes(bases: dict[int, np.ndarray], dims: int) -> np.ndarray:
    """Axes for vectors of `dims` numbers; lengths that the sample missed use their own first coordinates."""
    return bases.get(dims, np.eye(dims)[:, :BOX_DIMS])


def _grid_order(distinct: DataFrame, bases: dict, reach: float) -> DataFrame:
    """Vectors with the grid cell of their leading principal coordinates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            units = [np.frombuffer(u.as_py()) for u in b["unit"]]
            cells = [np.floor(u @ _axes(bases, len(u))[:, :GRID_DIMS] / reach).astype(int).tolist() for u in units]
            yield pa.RecordBatch.from_arrays(
                [b["key"], b["copies"], b["unit"], pa.array(map(len, units), pa.int32()), pa.array(cells, pa.list_(pa.int32()))],
                ["key", "copies", "unit", "dims", "cells"])

    return distinct.select("key", "copies", "unit").mapInArrow(
        run, "key long, copies long, unit binary, dims int, cells array<int>")


def _blocks(ordered: DataFrame, bases: dict) -> DataFrame:
    """The sequence cut into intervals of `BLOCK` vectors, each packed into one row with its box."""

    def pack(block: int, keys: list, copies: list, units: list) -> dict:
        x = np.frombuffer(b"".join(units)).reshape(len(keys), -1)
        p = x @ _axes(bases, x.shape[1])
        return {"block": block, "dims": x.shape[1], "low": p.min(0).tolist(), "high": p.max(0).tolist(),
                "keys": np.array(keys, np.int64).tobytes(), "copies": np.array(copies, np.int64).tobytes(), "units": x.tobytes()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), ("dims", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                            ("keys", pa.binary()), ("copies", pa.binary()), ("units", pa.binary())])
        keys, copies, units = [], [], []
        for b in batches:
            for key, n, unit in zip(b["key"].to_pylist(), b["copies"].to_pylist(), b["unit"].to_pylist()):
                if keys and (len(keys) == BLOCK or len(unit) != len(units[0])):
                    yield pa.RecordBatch.from_pylist([pack(keys[0], keys, copies, units)], schema)
                    keys, copies, units = [], [], []
                keys.append(key)
                copies.append(n)
                units.append(unit)
        if keys:
            yield pa.RecordBatch.from_pylist([pack(keys[0], keys, copies, units)], schema)

    place = ["dims", *(F.get("cells", F.lit(k)) for k in range(GRID_DIMS)), F.xxhash64("key")]
    parts = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ordered.repartitionByRange(parts, *place).sortWithinPartitions(*place).mapInArrow(run, BLOCK_SCHEMA)


def _near_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of intervals (`home`, `visitor`) whose boxes are close enough to hold a link."""
    box = blocks.select("block", "dims", "low", "high")
    first, last = (F.floor(F.col(c)[0] / reach) for c in ("low", "high"))
    home = box.withColumn("cell", F.explode(F.sequence(first - 1, last + 1)))
    visitor = box.withColumn("cell", F.explode(F.sequence(first, last))).select(
        "cell", "dims", F.col("block").alias("visitor"), F.col("low").alias("vlow"), F.col("high").alias("vhigh"))
    gap = F.aggregate(
        F.zip_with(F.zip_with("low", "vhigh", lambda a, b: a - b), F.zip_with("vlow", "high", lambda a, b: a - b),
                   lambda a, b: F.greatest(a, b, F.lit(0.0))),
        F.lit(0.0), lambda t, g: t + g * g)
    return (home.join(visitor, ["cell", "dims"]).filter((F.col("block") <= F.col("visitor")) & (gap <= reach * reach))
            .select(F.col("block").alias("home"), "visitor").distinct())


def _close_leaves(p: np.ndarray, q: np.ndarray, reach: float) -> Iterator[tuple[slice, slice]]:
    """Halve two sequence intervals in turn, dropping pairs of parts that are provably too far apart."""
    stack = [(0, len(p), 0, len(q))]
    while stack:
        a, b, c, d = stack.pop()
        gap = np.maximum(np.maximum(p[a:b].min(0) - q[c:d].max(0), q[c:d].min(0) - p[a:b].max(0)), 0)
        if gap @ gap > reach * reach:
            continue
        if max(b - a, d - c) <= LEAF:
            yield slice(a, b), slice(c, d)
        elif b - a >= d - c:
            stack += [(a, (a + b) // 2, c, d), ((a + b) // 2, b, c, d)]
        else:
            stack += [(a, b, c, (c + d) // 2), (a, b, (c + d) // 2, d)]


def _join_blocks(home: dict, other: dict, bases: dict, cosine: float, reach: float) -> tuple[np.ndarray, ...]:
    """Links between two intervals: keys and linked copies per vector, and links that connect each component."""
    same = home["block"] == other["block"]
    x, y = (np.frombuffer(s["units"]).reshape(-1, s["dims"]) for s in (home, other))
    kx, ky = (np.frombuffer(s["keys"], np.int64) for s in (home, other))
    wx, wy = (np.frombuffer(s["copies"], np.int64) for s in (home, other))
    nx, ny = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    label = np.arange(len(x) + len(y))
    axes = _axes(bases, home["dims"])
    x32, y32 = x.astype(np.float32), y.astype(np.float32)
    for i, j in _close_leaves(x @ axes, y @ axes, reach):
        # Single precision rules out most pairs; double precision decides the rest.
        a, b = np.nonzero(x32[i] @ y32[j].T >= cosine - 1e-4)
        a, b = a + i.start, b + j.start
        if len(a):
            hit = np.einsum("ij,ij->i", x[a], y[b]) >= cosine
            a, b = a[hit], b[hit]
            np.add.at(nx, a, wy[b])
            np.add.at(ny, b, wx[a])
            part = roots(len(label), np.r_[a, label[a]], np.r_[b + len(x), label[b + len(x)]])
            label = part[label]
    keys = np.r_[kx, ky]
    far = np.flatnonzero(label != np.arange(len(label)))
    counted = (kx, nx) if same else (keys, np.r_[nx, ny])
    some = counted[1] > 0
    return counted[0][some], counted[1][some], keys[far], keys[label[far]]


def _links(blocks: DataFrame, pairs: DataFrame, bases: dict, cosine: float, reach: float) -> DataFrame:
    """Rows (`a`, `b`, `n`): `n` linked vectors of `a` where `b` is null, else a link of `a` and `b`.

    An interval that is near to many others is sent out once for each part of them, so no task receives them all.
    """
    parts = pairs.groupBy("home").agg(F.ceil(F.count("*") / VISITORS).alias("parts"))
    dealt = saved(pairs.join(parts, "home").select("home", "visitor", F.pmod(F.xxhash64("visitor"), "parts").alias("part")))
    homes = dealt.select("home", "part").distinct().join(blocks, F.col("home") == F.col("block")).select(
        "home", "part", F.lit(0).alias("visits"), *blocks.columns)
    guests = dealt.join(blocks, F.col("visitor") == F.col("block")).select("home", "part", F.lit(1).alias("visits"), *blocks.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home: dict = {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if not row["visits"]:
                    home = row
                    continue
                key, n, a, b = _join_blocks(home, row, bases, cosine, reach)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.r_[key, a]), pa.array([None] * len(key) + b.tolist(), pa.int64()),
                     pa.array(np.r_[n, np.zeros(len(a), np.int64)])], ["a", "b", "n"])

    return (homes.union(guests).repartition("home", "part").sortWithinPartitions("home", "part", "visits")
            .mapInArrow(run, "a long, b long, n long"))


def near_duplicates(vectors: DataFrame, cosine: float = MIN_COSINE) -> DataFrame:
    """Links per vector and its near-duplicate class, comparing all vectors by cosine.

    vectors: `vec_id` (never null), `embedding` (array of numbers); other columns
    are ignored. A vector that is null, empty, zero or holds null or non-finite
    numbers links with nothing, and so do vectors of different lengths. Equal
    vectors are compared once and counted by their copies. Unit vectors with
    cosine c lie sqrt(2 - 2c) apart, and no projection enlarges that distance: the
    grid, the boxes of intervals and their halves only skip what is provably
    farther. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    units = saved(_units(vectors).select("vec_id", "unit", F.md5("unit").alias("copy")))
    distinct = saved(
        units.filter("unit is not null").groupBy("copy")
        .agg(F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("least"))
        .withColumn("key", F.monotonically_increasing_id()))
    bases = _bases(distinct)
    blocks = saved(_blocks(_grid_order(distinct, bases, reach), bases))
    found = saved(_links(blocks, _near_blocks(blocks, reach), bases, cosine, reach))
    counts = found.filter("b is null").groupBy(F.col("a").alias("key")).agg((F.sum("n") - 1).alias("n_links"))
    member = components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "key")
    classed = (distinct.select("copy", "key", "least").join(counts, "key").join(member, "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    per_copy = with_least(classed, "least").select("copy", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return units.select("vec_id", "copy").join(per_copy, "copy", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def embedding_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every embedding."""
    return near_duplicates(read(spark, base_dir, "embeddings", "vec_id", "embedding"))
