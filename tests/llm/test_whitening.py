"""Whitened embeddings against a direct computation over all distinct vectors."""

import math

import numpy as np
import pytest

from harvestry.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<double>, n long, x string, copy string"


def vectors() -> list[tuple]:
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 12)) * np.linspace(0.1, 1, 12) @ rng.normal(size=(12, 12))
    rows = [v.tolist() for v in base] + [base[0].tolist()] * 70 + [(base[1] + 1e-9).tolist()]
    rows += [None, [None] + [0.5] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [0.0] * 12, [-0.0] * 12]
    return [(500 - k, v, k, "x", "c") for k, v in enumerate(rows)] + [(500, rows[0], 0, "x", "c")]


@pytest.mark.parametrize("weigh", [False, True])
def test_matches_direct_computation(spark, weigh):
    rows = [r for r in vectors() if r[1] and None not in r[1] and all(map(math.isfinite, r[1]))]
    x = {k: tuple(math.floor(256 * c) for c in v) for k, v, *_ in rows}
    fit = sorted(set(x.values())) if not weigh else sorted(x[k] for k, *_ in rows)
    n, sums, table = len(fit), np.array(fit).sum(0), np.array(fit, float)
    values, axes = np.linalg.eigh(np.cov(table.T, bias=True))
    got = whitened(spark.createDataFrame(vectors(), SCHEMA), weigh_copies=weigh).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == sorted((k, c) for k, *_ in rows for c in (1, 2, 3, 4))
    signs = {}
    for r in got:
        at = -r["component"]
        want = (np.array(x[r["vec_id"]]) - sums / n) @ axes[:, at] / math.sqrt(values[at])
        if r["component"] not in signs and abs(want) > 0.01:
            signs[r["component"]] = 1 if want * r["whitened"] > 0 else -1
        assert abs(abs(r["whitened"]) - abs(want)) < 1e-9 and want * r["whitened"] * signs.get(r["component"], 1) > -1e-9
        assert r["n"] == n and r["deviation"] == sum((n * a - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert math.isclose(r["explained"], values[at] / values.sum(), rel_tol=1e-9) and 0 <= r["identity_error"] < 1e-9


def test_odd_tables(spark):
    def run(rows):
        return whitened(spark.createDataFrame([(k, v, 0, "x", "c") for k, v in enumerate(rows)], SCHEMA)).collect()

    assert run([]) == run([None, []]) == run([[1.0, 2.0]] * 3) == []
    line = run([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0], [5.0], [6.0]])  # one component each, and two lengths
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 6)) for r in line) == [
        (0, 1, 1.224745), (1, 1, 0.0), (2, 1, 1.224745), (3, 1, 1.0), (4, 1, 1.0)]
    big = run([[3e14, 1.0], [-3e14, 2.0], [0.0, 5.0]])
    top = 256 * 3 * 10 ** 14
    assert {r["vec_id"]: int(r["deviation"]) for r in big}[2] == (3 * 1280 - 2048) ** 2
    assert {r["vec_id"]: int(r["deviation"]) for r in big}[0] == (3 * top) ** 2 + (3 * 256 - 2048) ** 2
