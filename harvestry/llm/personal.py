"""Personal data by weak supervision: patterns, word lists and context vote on spans; a classifier learns from their weighed votes.

Everything that touches text is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read, text_or_empty
from harvestry.llm.label_model import fit_label_model, fit_linear

# Patterns of the kinds that are always reported. Possessive quantifiers and the
# checks of what stands before keep long runs of letters or digits linear; they
# match what the plain patterns match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
# Only whole chains of 16 to 19 digits, which are what can pass.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Common given names, by language.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Thomas Charles Daniel Matthew Anthony Mark Steven Paul Andrew Joshua Kevin Brian George
    Edward Jason Jeffrey Ryan Jacob Gary Eric Jonathan Stephen Justin Scott Benjamin Samuel Alexander Patrick Jack Oliver Harry Simon Luke
    Mary Patricia Jennifer Linda Elizabeth Susan Sarah Karen Emma Olivia Sophia Emily Jessica Margaret Nancy Lisa Betty Ashley Kimberly
    Donna Michelle Amanda Melissa Deborah Stephanie Rebecca Laura Cynthia Amy Angela Anna Nicole Samantha Katherine Christine Rachel Helen
    Jean Pierre Michel Philippe Nicolas Marie Nathalie Isabelle Sylvie Catherine François Jacques Julien Antoine Camille Chloé Céline Élodie
    Hans Peter Wolfgang Klaus Jürgen Stefan Ursula Monika Petra Sabine Heike Andreas Christian Martin Sebastian Matthias Jan Lukas Claudia Julia
    José Juan Antonio Manuel Francisco Carlos María Carmen Ana Isabel Dolores Pilar Javier Miguel Luis Pedro Diego Pablo Lucía Elena Marta
    Mohammed Muhammad Ahmed Ali Omar Hassan Ibrahim Fatima Aisha Giovanni Marco Giulia Ivan Olga Dmitri Natalia Wei Yuki Hiroshi Priya Raj Amit
""".split()
# What ends the name of a street, a company or an institution that is called after someone.
NOT_PEOPLE = """
    Street Road Avenue Lane Square Park Bridge Island River Lake Valley County City Airport Station Hotel Museum Theatre Hospital School
    College University Institute Foundation Church Award Prize Records Press Company Group Bank Straße Platz Calle Plaza Avenida
""".split()
# Starts of keys that large services hand out.
KEY_STARTS = "AKIA ASIA ghp_ gho_ glpat- xoxb- xoxp- sk_live_ sk-".split()
# Words before a secret and before a name, in the same languages.
SECRET_WORDS = "password passwd pwd token secret key apikey passwort kennwort contraseña clave".split()
TITLES = "mr mrs ms dr prof herr frau monsieur madame señor señora sr sra".split()
NAME_WORDS = [*TITLES, *"name contact nom nombre".split()]


def _any_of(words: list[str]) -> str:
    return "(?:" + "|".join(words) + ")"


# Candidates of the kinds that the votes decide. Secrets have a letter and a digit, and
# twelve characters, or six where a secret word stands before them.
_BEFORE_SECRET = _any_of(SECRET_WORDS) + r"[\s:=\"']{1,4}"
SECRET = (r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*+[A-Za-z])(?=[A-Za-z+/_-]*+[0-9])"
          rf"(?:[A-Za-z0-9+/_-]{{12,}}+|(?<=(?iu:{_BEFORE_SECRET}))[A-Za-z0-9+/_-]{{6,}}+)")
# Names are two or three capitalised words without titles. A given name starts a new
# candidate, unless it is the second of a person's given names or follows a title.
_WORD = r"\p{Lu}\p{Ll}++(?!\p{L})"
_GIVEN = _any_of(GIVEN_NAMES) + r"(?!\p{L})"
_TITLE = _any_of([t.capitalize() for t in TITLES]) + r"(?!\p{L})"
_NEXT = rf"(?: (?!{_TITLE}|{_GIVEN} \p{{Lu}}\p{{Ll}}){_WORD})"
NAME = (rf"(?<!\p{{L}})(?=\p{{Lu}})(?!{_TITLE})(?:"
        rf"(?:(?={_GIVEN})|(?<=(?iu:{_any_of(TITLES)})[.:]? )){_WORD} (?!{_TITLE}){_WORD}{_NEXT}?+"
        rf"|{_WORD}{_NEXT}{{1,2}}+)")

CONTEXT = 24            # characters before a candidate that are looked at
THRESHOLD = 0.5
TURNS = 500             # results that are gathered before they join the others of their text
BLOCK = 4096            # characters of a text that are cut at once
VOTERS = ("pattern", "word list", "context", "digits", "length")
# Votes whose meaning is known, so that a corpus with few names or few secrets still finds them.
KNOWN = {
    (0, 1, 0, 0, 0): 1,     # a given name starts it
    (0, 0, 1, 0, 0): 1,     # a title stands before it
    (0, 0, 1, 1, -1): 1,    # short, after a secret word
    (1, 0, 0, 1, 1): 1,     # long and random by its characters
    (0, -1, 0, 0, 0): 0,    # capitals only
    (-1, 1, 0, 0, 0): 0,    # a street or company called after someone
    (0, 0, 0, 1, 1): 0,     # letters and digits only, long or short
    (0, 0, 0, 1, -1): 0,
    (-1, 0, 0, 0, 1): 0,    # words with a number
}
_START = ((0.4, 0.55, 0.05), (0.1, 0.3, 0.6))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often `use` names it."""
    return F.transform(F.array(value), use)[0]


def _in_turn(items: Column, result: str, add: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """A result of type `result` for each item, where every item goes on from the place that the one before it reached.

    add: the new place and the result, from the place so far (0 at first) and an item. Adding to a list copies it, so
    results are gathered in lists of `TURNS`; very many items then take little more than linear time.
    """
    def step(held: Column, item: Column) -> Column:
        at, found = add(held["at"], item)
        return F.struct(at.alias("at"), F.concat(held["found"], F.array(found)).alias("found"))

    def some(items: Column) -> Column:
        def part(held: Column, number: Column) -> Column:
            start = F.struct(held["at"].alias("at"), F.from_json(F.lit("[]"), f"array<{result}>").alias("found"))
            done = F.aggregate(F.slice(items, number * TURNS + 1, F.lit(TURNS)), start, step)
            return F.struct(done["at"].alias("at"), F.concat(held["lists"], F.array(done["found"])).alias("lists"))

        numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / TURNS).cast("int"))
        start = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), f"array<array<{result}>>").alias("lists"))
        return F.aggregate(numbers, start, part, lambda held: F.flatten(held["lists"]))

    return _once(items, some)


def _spans(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches: `start`, `end` (code points, end exclusive), `value`, and the text just `before`."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = (lambda x: F.lower(F.right(x["between"], F.lit(context)))) if context else (lambda x: F.lit(""))

    def add(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["between"])
        end = start + F.length(x["found"])
        return end, F.struct(start.alias("start"), end.alias("end"), x["found"].alias("value"), before(x).alias("before"))

    span = "struct<start:int,end:int,value:string,before:string>"
    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    return F.when(F.size(found) > 0, _in_turn(pairs, span, add)).otherwise(F.from_json(F.lit("[]"), f"array<{span}>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' check sum is right: from the right, every second digit doubled."""
    digits = F.reverse(_digits(value))

    def term(k: Column) -> Column:
        digit = F.substring(digits, k, F.lit(1)).cast("int") * (2 - k % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + term(k)) % 10 == 0


def _byte(part: Column) -> Column:
    """Whether a run of digits is at most 255, however many zeros lead it."""
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind that is always reported; matches that fail their kind's check are left out."""
    return {
        "email": _spans(text, EMAIL),
        "ip": F.filter(_spans(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), _byte)),
        "card": F.filter(_spans(text, CARD), lambda s: _luhn(s["value"])),
        "phone": F.filter(_spans(text, PHONE), lambda s: F.length(_digits(s["value"])).between(8, 15)),
    }


def _vote(yes: Column, no: Column | bool = False) -> Column:
    return F.when(yes, 1).when(F.lit(no) if isinstance(no, bool) else no, -1).otherwise(0)


def _voted(kind: str, span: Column) -> Column:
    """The span with one vote per entry of VOTERS: 1 personal, -1 not, 0 none."""
    value, before = span["value"], span["before"]
    digits = F.length(_digits(value)) / F.length(value)
    if kind == "secret":
        votes = [
            _vote(value.rlike("^(?:[A-Z0-9]{16,}|[0-9a-f]{16,})$"), value.rlike("^[A-Za-z]+[/_-][A-Za-z]+[/_-]?[0-9]*$")),
            _vote(value.rlike("^" + _any_of(KEY_STARTS))),
            _vote(before.rlike(_BEFORE_SECRET + "$")),
            _vote(digits.between(0.15, 0.85), digits < 0.05),
            _vote(F.length(value) >= 16, F.length(value) < 14),
        ]
    else:
        introduced = before.rlike(r"(?<!\p{L})" + _any_of(NAME_WORDS) + r"[.:]? ?$")
        votes = [
            _vote(F.lit(False), ~value.rlike(r"^\p{L}{2,} \p{L}{2,}") | value.rlike(f" {_any_of(NOT_PEOPLE)}$")),
            _vote(value.rlike("^" + _any_of(GIVEN_NAMES) + " "), ~introduced),
            _vote(introduced),
            F.lit(0),
            _vote(F.lit(False), F.length(value) > 40),
        ]
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.array(*votes).alias("votes"))


def candidates(text: Column) -> Column:
    """Spans of the kinds that the votes decide, with their votes."""
    return F.concat(*(F.transform(_spans(text, pattern, CONTEXT), partial(_voted, kind))
                      for kind, pattern in (("secret", SECRET), ("name", NAME))))


def fit_classifier(docs: DataFrame) -> list[float]:
    """Weights of the votes and an intercept, learned from the candidates of all documents.

    Expectation-maximisation estimates each voter's reliability from how often
    every pattern of votes occurs; the classifier is fitted on the resulting
    posteriors and, with as much weight, on the known patterns. There are at most 3 ** voters patterns, whatever the corpus.
    """
    votes = docs.select(F.explode(candidates(text_or_empty())["votes"]).alias("votes"))
    rows = votes.groupBy("votes").count().orderBy("votes").collect()
    # Two made rows keep the fit defined when nothing is found: full agreement either way.
    v = np.array([[-1] * len(VOTERS), [1] * len(VOTERS), *(r["votes"] for r in rows)])
    n = np.array([1.0, 1.0, *(r["count"] for r in rows)])
    model = fit_label_model(v, n, 0.3, _START, correlated=True)
    return _fit_with_known(v, model.posterior(v), n).tolist()


def _fit_with_known(votes: np.ndarray, posterior: np.ndarray, counts: np.ndarray) -> np.ndarray:
    labels = [KNOWN.get(tuple(v), p) for v, p in zip(votes.tolist(), posterior)]
    share = np.full(len(KNOWN), counts.sum() / len(KNOWN))
    return fit_linear(np.array([*votes, *KNOWN], float), np.array([*labels, *KNOWN.values()], float), np.r_[counts, share])


def decided(text: Column, weights: list[float]) -> Column:
    """The candidates that the classifier takes for personal data."""
    odds = float(np.log(THRESHOLD / (1 - THRESHOLD)))

    def accepted(span: Column) -> Column:
        return reduce(Column.__add__, (span["votes"][k] * w for k, w in enumerate(weights[:-1])), F.lit(weights[-1])) >= odds

    return F.filter(candidates(text), accepted)


def _named(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def personal_spans(docs: DataFrame) -> DataFrame:
    """`doc_id`, `base` and `added` of every document: personal data as arrays of (`kind`, `start`, `end`).

    docs: `doc_id`, `text`; other columns are ignored. `base` holds emails, IP
    addresses, payment cards and phone numbers by pattern and check, in this
    order; `added` the secrets and names that the votes decide. Positions count
    code points of the whole text. Null counts as empty text, which has no spans.
    Repeated rows each return a row; an empty table gives an empty result.
    """
    text, weights = F.col("_text"), fit_classifier(docs)
    kinds = base_spans(text)
    added = F.transform(decided(text, weights), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.select("doc_id", text_or_empty().alias("_text")).select(
        "doc_id", F.concat(*(_named(k, s) for k, s in kinds.items())).alias("base"), added.alias("added"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind in brackets, as in "[email]".

    All columns are returned; `n_chars`, if there, follows the new text. Spans
    that overlap are replaced as one, named after the first. Null text stays null.
    """
    text, weights = F.col("text"), fit_classifier(docs)
    spans = F.array_sort(F.transform(
        F.concat(*(_named(k, s) for k, s in base_spans(text).items()),
                 F.transform(decided(text, weights), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def masked(blocks: Column) -> Column:
        def cut(start: Column, length: Column) -> Column:
            first, last = (F.floor(at / BLOCK).cast("int") for at in (start, start + length))
            return F.substring(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""), start % BLOCK + 1, length)

        def cover(at: Column, s: Column) -> tuple[Column, Column]:
            """What stands before the span and its mark; a span that starts inside an earlier one only extends it."""
            mark = F.concat(cut(at, s["start"] - at), F.lit("["), s["kind"], F.lit("]"))
            return F.greatest(at, s["end"]), F.when(s["start"] < at, "").otherwise(mark)

        end = F.array_max(F.transform("_spans", lambda s: s["end"]))
        return F.concat(F.array_join(_in_turn(F.col("_spans"), "string", cover), ""), F.substring(text, end + 1, F.length(text)))

    # Positions are looked up in blocks, because finding one in a whole text means reading it from its start.
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int")),
                         lambda k: F.substring(text, k * BLOCK + 1, F.lit(BLOCK)))
    out = docs.withColumn("_spans", spans).withColumn("text", F.when(F.size("_spans") > 0, _once(blocks, masked)).otherwise(text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of personal data by kind in every document, all spans, and a digest of the base ones."""
    found = personal_spans(read(spark, base_dir, "documents", "doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))
