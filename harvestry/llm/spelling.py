"""Spelling variants: words one edit apart are grouped under the commonest form."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.common import saved, text_or_empty
from harvestry.session import ship_package

MIN_LENGTH = 5    # code points
MIN_COUNT = 3
LEAD = 2          # how many times as common a form must be as its variant
PARTS = 3         # parts of the alphabet; one edit changes at most two letter counts, so one part stays as it is
BLOCK = 1024      # words whose letter counts are multiplied at once


def text_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every occurrence of a word of `min_length` or more Latin letters: `doc_id`, `word`, with A-Z in lower case."""
    lower = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    words = docs.select("doc_id", F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word"))
    return words.filter(F.length("word") >= min_length)


def alphabet_parts(words: DataFrame) -> list[str]:
    """The letters of all words in `PARTS` parts that are about equally frequent, so that each tells many words apart."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).filter("letter <> ''").groupBy("letter").count().collect()
    parts, total = [""] * PARTS, [0] * PARTS
    for letter, n in sorted(map(tuple, letters), key=lambda x: (-x[1], x[0])):
        least = total.index(min(total))
        parts[least] += letter
        total[least] += n
    return parts


def _blocks(words: DataFrame, parts: list[str]) -> DataFrame:
    """Words packed into blocks in which every pair one edit apart meets.

    One block key stands for a part of the alphabet and a word's letters in it. Two words one edit apart have the same
    letters in at least one part. Keys are hashed to about as many blocks as fill up. Where one key has far more words,
    they are dealt to slots, and each pair of slots is a block.
    """
    keys = []
    for part in range(PARTS):
        others = "".join(parts[:part] + parts[part + 1:])
        letters = F.concat_ws("", F.array_sort(F.split(F.translate("word", others, "") if others else F.col("word"), "")))
        keys.append(F.struct(F.lit(part).alias("part"), F.xxhash64(letters).alias("letters")))
    blocks = -(-PARTS * words.count() // BLOCK) or 1
    dealt = words.select("word", "n", F.explode(F.array(*keys)).alias("k")).select(
        "word", "n", "k.part", F.pmod("k.letters", F.lit(blocks)).alias("key"))
    full = dealt.groupBy("part", "key").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("slots")).filter("slots > 1")
    cells = dealt.join(full, ["part", "key"], "left").withColumn("slots", F.coalesce("slots", F.lit(1).cast("long")))
    cells = cells.withColumn("slot", F.pmod(F.xxhash64("word"), F.col("slots"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
    cell = ["part", "key", "low", "high"]
    cells = cells.withColumns({"low": F.least("slot", "other"), "high": F.greatest("slot", "other")})
    # Dealt anew by cell, because the join may have put all slots of a key into one task.
    return cells.repartition(*cell).groupBy(*cell).agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"),
        F.collect_list(F.col("slot") == F.col("low")).alias("in_low"))


class Lengths:
    """Words of one block by length, as code points and letter counts."""

    def __init__(self, words: np.ndarray):
        size = np.fromiter(map(len, words), np.int64, len(words))
        self.at = {int(n): np.flatnonzero(size == n) for n in np.unique(size)}
        self.codes = {n: words[at].astype(f"U{n}").view(np.uint32).reshape(len(at), n) for n, at in self.at.items()}
        letters = np.unique(np.concatenate([np.unique(c) for c in self.codes.values()]))
        self.counts = {n: self._count(letters, codes) for n, codes in self.codes.items()}

    @staticmethod
    def _count(letters: np.ndarray, codes: np.ndarray) -> np.ndarray:
        rows, n = codes.shape
        flat = np.arange(rows)[:, None] * len(letters) + np.searchsorted(letters, codes)
        # Single precision holds the squares of all but very long words exactly.
        return np.bincount(flat.ravel(), minlength=rows * len(letters)).reshape(rows, -1).astype(np.float32 if n < 4096 else np.float64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows of code points differ by one edit, and the letters that it changes. b: as long as a, or one longer."""
    rows, n = np.arange(len(a)), a.shape[1]
    same = a == b[:, :n]
    at = np.where(same.all(1), n, same.argmin(1))  # the first difference
    if b.shape[1] == n:
        return (~same).sum(1) == 1, a[rows, at % n], b[rows, at % n]
    behind = (a == b[:, 1:]) | (np.arange(n) < at[:, None])
    return behind.all(1), b[rows, at], b[rows, at]


def near_pairs(words: np.ndarray, part: int, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of words one edit apart that agree in this part of the alphabet and in none before it.

    parts: the code points of each part.
    """
    block, found = Lengths(words), []
    for n, codes in block.codes.items():
        for m in (n, n + 1):
            if m not in block.codes:
                continue
            a, b = block.counts[n], block.counts[m]
            near = a @ b.T
            near *= -2
            near += (a * a).sum(1)[:, None]
            near += (b * b).sum(1)
            i, j = np.nonzero(near <= 2)
            if m == n:
                i, j = i[i < j], j[i < j]
            edit, x, y = _one_edit(codes[i], block.codes[m][j])
            i, j, x, y = i[edit], j[edit], x[edit], y[edit]
            changed = [np.isin(x, letters) | np.isin(y, letters) for letters in parts[:part + 1]]
            kept = ~changed[part] & np.logical_and.reduce([np.ones(len(x), bool), *changed[:part]])
            found.append((block.at[n][i[kept]], block.at[m][j[kept]]))
    return tuple(map(np.concatenate, zip(*found)))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of `words` (`word`, `n`; each word once) one edit apart, in both directions: `word`, `near`, `near_n`."""
    ship_package(words.sparkSession)
    parts = alphabet_parts(words)
    codes = [np.array([*map(ord, letters)], np.uint32) for letters in parts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part, low, high = (batch[name][at].as_py() for name in ("part", "low", "high"))
                text, counts, in_low = (batch[name][at].values for name in ("words", "counts", "in_low"))
                i, j = near_pairs(np.array(text.to_pylist(), object), part, codes)
                if low != high:  # pairs within a slot are found in its own block
                    side = in_low.to_numpy(zero_copy_only=False)
                    i, j = i[side[i] != side[j]], j[side[i] != side[j]]
                i, j = pa.array(np.r_[i, j]), pa.array(np.r_[j, i])
                yield pa.RecordBatch.from_arrays([text.take(i), text.take(j), counts.take(j)], ["word", "near", "near_n"])

    blocks = _blocks(words, parts).filter(F.size("words") > 1).select("part", "low", "high", "words", "counts", "in_low")
    return blocks.mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the end of its chain of forms, for every word that has a form.

    Each round joins every chain to the rest of its way, which doubles the steps taken. Counts at least double with each
    step, so that six rounds reach the end of any chain.
    """
    steps = saved(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(further, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next is not null").isEmpty():
            return steps


def spelling_variants(occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, lead: int = LEAD) -> DataFrame:
    """Words with their commonest near form and the root that the chain of forms leads to.

    occurrences: `word`, one row for each time that a word occurs; other columns are ignored. Words of at least
    `min_length` code points and `min_count` occurrences are compared. Two are near if one code point is inserted, deleted
    or replaced. Products of letter counts give squared distances; an edit changes them by at most two, and pairs that
    close are verified letter by letter.

    Returns `word`, `form` (the near word with most occurrences, the first in code-point order among equals, or null if it
    is not `lead` times as common), `root` (the word itself if it has no form), `n`, `n_near` (near words) and `form_n`.
    Null words are ignored; an empty table gives an empty result.
    """
    words = saved(occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= lead * F.col("n")
    forms = saved(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    return forms.join(_roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
