"""Small documents made up for the tests: prose with copies, nulls, empty and long texts, repeated rows and clashing column names."""

import random

SCHEMA = "doc_id long, text string, source string, key string, size string, label string, shard string, component string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    known = ["the", "river", "house", "walked", "slowly", "towards", "an", "old", "market", "where", "people", "sold", "bread", "and", "spoke",
             "about", "rain", "every", "morning", "small", "birds", "sang", "over", "green", "fields", "while", "children", "played"]
    return " ".join(rng.choice(known) + rng.choice(["", "", "", "s", "ed", ",", "."]) for _ in range(words))


def documents() -> list[tuple]:
    texts = [prose(k, 20 + 7 * k) for k in range(40)]
    texts += [texts[3]] * 12 + [texts[5] + " again"] * 3 + [None, None, "", " \t\n", "one", "one", "é ☃ ▁x", prose(99, 20000)]
    rows = [(100 - k, t, [None, "b", "a", "ç", "b", "b"][k % 6], "x", "y", "z", "s", "c") for k, t in enumerate(texts)]
    return rows + [rows[0], rows[45]]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
