"""SimHash and embedding classes against all-pairs brute force."""

import math
import random

import numpy as np
import xxhash

from harvestry.llm import embedding_dedup, simhash
from tests.llm.rows import documents, frame


def classes(keys: list, linked) -> dict:
    """Least reachable key of each, by repeated passes over all pairs."""
    least = {k: k for k in keys}
    links = [(a, b) for i, a in enumerate(keys) for b in keys[:i] if linked(a, b)]
    for _ in keys:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[k: k + 4]) for k in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark):
    rows = documents()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    want = classes(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(frame(spark)).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {(k, f"{prints[k]:016x}", want[k]) for k in prints}


def test_fingerprints_within_reach_are_linked(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in prints[:40]:
        for _ in range(8):
            prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    hub = rng.getrandbits(16) << 40
    prints = sorted({*prints, *(hub | rng.getrandbits(11) for _ in range(600))})
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    want = classes(sorted(signed), lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 4)
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long")).collect()
    pairs = {(r["a"], r["b"]) for r in links} | {(r["b"], r["a"]) for r in links}
    assert all((signed[a] ^ signed[b]).bit_count() <= 64 for a, b in pairs)
    assert classes(sorted(signed), lambda a, b: (a, b) in pairs) == want


def test_one_document_of_each_class_stays(spark):
    rows = documents()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    want = classes(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    kept = simhash.one_of_each_class(frame(spark))
    assert kept.columns == frame(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    vectors = [(c + rng.normal(size=24) * s).tolist() for c in centres for s in (0, 0.05, 0.15, 0.25, 0.3)] + [centres[0].tolist()] * 40
    vectors += [None, [], [0.0] * 24, [math.nan] * 24, [None] + [1.0] * 23, [math.inf] * 24, [1e-200] * 24, [1e300] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows = [(1000 - k, v, "x", "y", "z") for k, v in enumerate(vectors)]

    def unit(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return None
        x = np.array(v) / max(map(abs, v))
        return x / np.sqrt(x @ x)

    units = {r[0]: unit(r[1]) for r in rows}

    def linked(a, b):
        x, y = units[a], units[b]
        return x is not None and y is not None and len(x) == len(y) and x @ y >= 0.95

    want = classes(sorted(units), linked)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string, block string, n string")
    got = embedding_dedup.near_duplicates(df).collect()
    assert {tuple(r) for r in got} == {
        (k, sum(linked(k, o) for o in units if o != k), want[k], want[k] == k) for k in units}


def test_empty_tables(spark):
    assert simhash.near_duplicates(frame(spark, [])).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicates(empty).count() == 0


def test_links_merged_in_parts_give_the_same_classes(monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 63, 6).astype(np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 12, (900, 3)).astype(np.uint64))
    x = np.unique(centres[rng.integers(0, 6, 900)] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    whole = simhash.tree_links(x, 4)
    monkeypatch.setattr(simhash, "HELD_LINKS", 50)
    assert (simhash.tree_links(x, 4) == whole).all()
    near = np.bitwise_count(x[:, None] ^ x[None, :]) <= 4
    assert len(set(whole)) == 6 and (whole[:, None] == whole[None, :])[near].all()
