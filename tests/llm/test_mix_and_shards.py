"""Source mixing against plain water-filling, and the laws of balanced shards."""

import re
from collections import Counter, defaultdict

from harvestry.llm import mixing, sharding
from tests.llm.rows import documents, frame


def words(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def plain_targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    rows = [r for r in documents() if len(r[1] or "") < 5000 or r[2] != "b"]
    sizes: dict = defaultdict(int)
    for r in rows:
        sizes[r[2]] += words(r[1])
    want = plain_targets(sizes)
    source = {r[0]: r[2] for r in rows}
    got = mixing.words_taken(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    taken: Counter = Counter()
    for r in got:
        assert r["source_size"] == sizes[source[r["doc_id"]]] and abs(r["target"] - want[source[r["doc_id"]]]) < 1e-6
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 2 for s in want)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.words_taken(frame(spark, rows[::-1])).collect()))


def test_mixed_documents_are_whole_and_near_the_target(spark):
    docs = frame(spark)
    taken = {r["doc_id"]: r for r in mixing.words_taken(docs).collect()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got: Counter = Counter()
    for r in mixed.select("source", "text").collect():
        got[r["source"]] += words(r["text"])
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for s in set(source.values()):
        of_source = [r for k, r in taken.items() if source[k] == s]
        # Only the document at the cut is taken or left as a whole.
        assert abs(got[s] - of_source[0]["target"]) <= max(r["size"] for r in of_source) / 2 + 1


def test_shards_are_even_and_keep_copies_together(spark):
    rows = documents() + [(1000 + k, f"text {k // 5}", None, "", "", "", "", "") for k in range(400)]
    dealt = sharding.balanced_shards(frame(spark, rows), 8).collect()
    assert len(dealt) == len(rows)
    slots = defaultdict(list)
    for r in dealt:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(8)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes = defaultdict(set)
    for r in dealt:
        if r["doc_id"] >= 1000:
            homes[(r["doc_id"] - 1000) // 5].add(r["shard"])
    assert sum(len(h) - 1 for h in homes.values()) <= 16


def test_empty_tables(spark):
    for run in (mixing.words_taken, mixing.mixed_documents, sharding.balanced_shards):
        assert run(frame(spark, [])).count() == 0
    assert sharding.balanced_shards(frame(spark, documents()[:3]), 24).count() == 3
