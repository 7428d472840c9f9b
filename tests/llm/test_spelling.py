"""Spelling variants against all pairs compared letter by letter. The misspelt words are made up for the test."""

import random
from collections import Counter

import pytest

from harvestry.llm import spelling
from tests.llm.rows import documents, frame


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(words: list[str]) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def misspelt_words() -> list[str]:
    rng = random.Random(4)
    words = []
    for _ in range(60):
        word = "".join(rng.choice("abcdeilnorstuéñü") for _ in range(rng.randint(4, 9)))
        n = 40
        while n >= 2:  # chains of variants, each rarer than the one before
            words += [word] * (n + rng.randint(0, 2))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", "é" + word[at]]) + word[at + 1:]
            n //= rng.choice([1, 2, 3]) + 1
    return words + ["listen"] * 3 + ["silent"] * 9 + ["aaaaa"] * 3 + ["aaaaaa"] * 6 + ["baaaa"] * 6 + ["q" * 50_000] * 3 + ["q" * 50_001] * 6


@pytest.mark.parametrize("block", [2048, 20])
def test_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    words = misspelt_words()
    rows = [(w, "x", 1) for w in words] + [(None, "x", 1)] * 4
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, root string, n long")).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == expected(words)
    assert max(r["n_near"] for r in got) > 1 and any(r["form"] not in (None, r["root"]) for r in got)


def test_words_of_texts(spark):
    rows = [(1, "Über-GROSSE Häuser, naïveÉ; señor3años ab", None, None, None, None, None, None), (2, None, *[None] * 6), (3, "", *[None] * 6)]
    got = spelling.text_words(frame(spark, rows)).collect()
    assert sorted(r["word"] for r in got) == sorted(["grosse", "Häuser".lower(), "naïveÉ", "señor"])


def test_texts_with_odd_rows(spark):
    got = spelling.spelling_variants(spelling.text_words(frame(spark))).collect()
    words = [w for r in documents() for w in "".join(c if c.isalpha() else " " for c in (r[1] or "").lower()).split()]
    assert {tuple(r) for r in got} == expected(words)


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
