"""Toxicity by weak supervision: lexicon and pattern voters, a label model over them, and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read, saved
from harvestry.llm.label_model import LabelModel, fit_label_model, fit_linear, linear_scores
from harvestry.session import ship_package

TRAIN_ROWS = 20_000      # labelled documents that lexicons and classifier are fitted on, taken in hash order
LEXICON_TERMS = 5_000    # strongest learned terms that are kept
MIN_EVIDENCE = 2.0       # least log-odds of a learned term, after two standard errors are taken off
STEM = 4                 # letters of a word that make its stem
THRESHOLD = 0.7

# Common insults in English, French, German and Spanish.
INSULTS = frozenset("""
    idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown clowns dumb imbecile
    crétin débile abruti salaud ordure minable dégueulasse
    dummkopf trottel abschaum arschloch wertlos erbärmlich widerlich
    estúpido imbécil basura escoria inútil patético asqueroso
""".split())
ADDRESS = frozenset("you your youre u tu toi vous du dich dir euch tú usted te vos".split())

_WORD = re.compile(r"[^\W\d_]+")
VOTERS = ("annotator", "insult list", "learned words", "several learned words", "learned stems", "density", "repetition", "address")
# Annotators are taken as nearly right at first; the others as cautious.
_START = ((0.5, 0.45, 0.05), (0.05, 0.45, 0.5))


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _terms(words: set[str]) -> set[str]:
    """Words, and stems marked by a leading blank."""
    return words | {" " + w[:STEM] for w in words if len(w) > STEM}


class Lexicon:
    """Learned terms with their weight, and what a text says by them."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def features(self, words: list[str]) -> list[float]:
        known = set(words)
        hits = _terms(known) & self.weights.keys()
        learned = {h for h in hits if h[0] != " "}
        insults = known & INSULTS
        loud = learned | insults
        uses = sum(w in loud for w in words) if loud else 0
        return [
            min(len(insults), 4), min(len(learned), 4), min(len(hits) - len(learned), 4),
            float(np.log1p(sum(self.weights[h] for h in learned))),
            uses / np.sqrt(max(len(words), 1)), min(uses - len(loud), 4),
            float(any(a in ADDRESS and b in loud for k in (1, 2, 3) for a, b in zip(words, words[k:]))) if loud else 0.0,
        ]


def votes(x: list[float], label: int) -> list[int]:
    """One vote per entry of VOTERS: 1 toxic, -1 clean, 0 none."""
    insults, learned, stems, _, density, again, address = x
    return [1 if label else -1, int(insults > 0), 1 if learned else -1, int(learned > 1), 1 if stems else -1,
            int(density > 0.1), int(again > 0), int(address)]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for judging the scores: a third of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def _training(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Labelled documents outside the held-out third, in two halves.

    Of near-copies one is kept, or else words that merely stand in a toxic text
    copied many times would look toxic: texts of one label count as near-copies
    if the same three of their long words hash lowest.
    """
    known = labels.filter(F.col("toxic").isNotNull() & ~held_out()).select(F.col("doc_id").alias("_id"), "toxic")
    chosen = known.orderBy(F.xxhash64("_id"), "_id", "toxic").limit(rows)
    long_words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{8,}"), F.lit(0))
    lowest = F.slice(F.sort_array(F.array_distinct(F.transform(long_words, lambda w: F.xxhash64(w)))), 1, 3)
    mark = F.when(F.size(lowest) == 3, F.xxhash64(lowest)).otherwise(F.xxhash64("text"))
    # At most `rows` ids go to every executor, so that only the chosen texts move.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    one = texts.groupBy("toxic", mark.alias("_mark")).agg(F.min(F.struct("doc_id", "text")).alias("one"))
    return one.select("one.text", F.col("toxic").cast("int").alias("toxic"),
                      F.pmod(F.xxhash64(F.lit(3), "one.doc_id"), F.lit(2)).cast("int").alias("half"))


def _learn_terms(train: DataFrame) -> list[Lexicon]:
    """Lexicons learned from the first half, the second half and both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = Counter((term, half, toxic) for text, half, toxic in zip(*(b[c].to_pylist() for c in ("text", "half", "toxic")))
                           for term in ["", *_terms(set(_words(text)))])
            keys = list(zip(*seen)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.int32()),
                                              pa.array(seen.values(), pa.int64())], ["term", "half", "toxic", "n"])

    def total(toxic: int, *halves: int) -> Column:
        return F.sum(F.when((F.col("toxic") == toxic) & F.col("half").isin(*halves), F.col("n")).otherwise(0))

    found = saved(train.mapInArrow(count, "term string, half int, toxic int, n long").groupBy("term").agg(
        *(total(t, *h).alias(f"{'clean toxic'.split()[t]}{k}") for k, h in enumerate(((0,), (1,), (0, 1))) for t in (0, 1))))
    every = found.filter("term = ''").first()  # the empty term stands once in every text
    lexicons = []
    for k in range(3):
        a, b = F.col(f"toxic{k}") + 0.5, F.col(f"clean{k}") + 0.5
        texts = (every[f"toxic{k}"], every[f"clean{k}"]) if every else (0, 0)
        weight = F.log(a / (texts[0] + 1)) - F.log(b / (texts[1] + 1)) - 2 * F.sqrt(1 / a + 1 / (b + 1))
        strong = (found.filter("term <> ''").select("term", weight.alias("w")).filter(F.col("w") > MIN_EVIDENCE)
                  .orderBy(F.desc("w"), "term").limit(LEXICON_TERMS).collect())
        lexicons.append(Lexicon({r["term"]: r["w"] for r in strong}))
    return lexicons


def _fit(train: DataFrame, lexicons: list[Lexicon]) -> tuple[LabelModel, np.ndarray]:
    """The label model over all votes, and the classifier on its posterior labels.

    Each half is judged by the lexicon of the other half, so that terms that
    merely happen to stand in a toxic text don't look reliable.
    """
    first, second, _ = lexicons

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = Counter()
            for text, half, toxic in zip(*(b[c].to_pylist() for c in ("text", "half", "toxic"))):
                x = (first if half else second).features(_words(text))
                seen[tuple(np.round(x, 2).tolist()), tuple(votes(x, toxic))] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(x) for x, _ in seen], pa.list_(pa.float64())), pa.array([list(v) for _, v in seen], pa.list_(pa.int32())),
                 pa.array(seen.values(), pa.int64())], ["x", "votes", "n"])

    rows = train.mapInArrow(look, "x array<double>, votes array<int>, n long").groupBy("x", "votes").agg(F.sum("n").alias("n")).collect()
    # Two rows of small weight keep the fit defined without any label: nothing found is clean, insults are toxic.
    x = np.array([[0.0] * 7, [2, 2, 2, 2, 1, 1, 1], *(r["x"] for r in rows)])
    v = np.array([[-1, 0, -1, 0, -1, 0, 0, 0], [1] * len(VOTERS), *(r["votes"] for r in rows)])
    n = np.array([1.0, 1.0, *(r["n"] for r in rows)])
    model = fit_label_model(v, n, float(np.clip(n[v[:, 0] > 0].sum() / n.sum(), 0.02, 0.5)), _START, correlated=True, keep_prior=True)
    return model, fit_linear(x, model.posterior(v), n)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """The documents with `score` (0 to 1, higher is likelier toxic) for each whole text.

    docs: `doc_id`, `text`; all columns are returned, under their own names.
    labels: `doc_id`, `toxic` (0, 1 or null), of which only ids outside the
    held-out third are read, at most `train_rows` of them. Null counts as empty
    text and scores low. Repeated rows each return a row; an empty table gives an
    empty result, and without labels the insult list decides alone.
    """
    ship_package(docs.sparkSession)
    train = saved(_training(docs, labels, train_rows))
    lexicons = _learn_terms(train)
    _, beta = _fit(train, lexicons)
    lexicon = lexicons[2]

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        x = np.array([lexicon.features(_words(t)) for t in texts]).reshape(-1, len(beta) - 1)
        return pd.Series(linear_scores(x, beta))

    return docs.select("*", score("text").alias("_score"))


def toxicity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = toxicity_scores(read(spark, base_dir, "documents", "doc_id", "text"), read(spark, base_dir, "labels", "doc_id", "toxic"))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("_score").alias("score"),
                         (F.col("_score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below `threshold`, with their own columns."""
    return toxicity_scores(docs, labels).filter(F.col("_score") < threshold).select(*docs.columns)
