"""Weak supervision: learn how far noisy labellers can be trusted, and fit linear scorers on the labels they imply."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LabelModel:
    """How each labeller votes (against, none, for) if the true label is 0 or 1.

    `tables[label, labeller, vote + 1]` is a probability; `share` says how much of
    each labeller's evidence counts, less for those that repeat one another.
    """

    prior: float
    tables: np.ndarray
    share: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of votes in -1, 0, 1."""
        logs = np.log(self.tables[:, np.arange(votes.shape[1]), votes + 1]) * self.share
        odds = logs[1].sum(1) - logs[0].sum(1) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


# First guess of how often a labeller votes against, abstains and votes for, if the label is 0 and if it is 1.
START = ((0.5, 0.4, 0.1), (0.01, 0.59, 0.4))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, prior: float, start: tuple = START, rounds: int = 50,
                    correlated: bool = False, keep_prior: bool = False) -> LabelModel:
    """Expectation-maximisation over vote patterns and how often each occurs.

    The table of patterns has at most 3 ** labellers rows however many documents
    stand behind it. Labellers start out better than chance, which fixes what 1
    means. With `correlated`, agreement beyond what the labels explain lowers a
    labeller's share, so that near-copies of one rule do not outvote the others.
    """
    labellers = votes.shape[1]
    start = np.array(start)
    model = LabelModel(prior, np.repeat(start[:, None], labellers, 1), np.ones(labellers))
    seen = np.stack([votes == v for v in (-1, 0, 1)], 2)
    for _ in range(rounds if len(votes) else 0):
        p = model.posterior(votes)
        for label, weight in ((0, (1 - p) * counts), (1, p * counts)):
            # The start counts as a few votes, so that rare labels keep every vote possible.
            model.tables[label] = (np.einsum("p,plv->lv", weight, seen) + 4 * start[label]) / (weight.sum() + 4)
        if not keep_prior:
            model.prior = float(np.clip((p @ counts) / counts.sum(), 1e-3, 1 - 1e-3))
        if correlated:
            model.share = 1 / (1 + _excess_agreement(votes, counts, p))
    return model


def _excess_agreement(votes: np.ndarray, counts: np.ndarray, p: np.ndarray) -> np.ndarray:
    """For each labeller, the sum of its correlations with the others inside either label."""
    total = np.zeros(votes.shape[1])
    for weight in ((1 - p) * counts, p * counts):
        w = weight / max(weight.sum(), 1e-9)
        centred = votes - w @ votes
        cov = (centred * w[:, None]).T @ centred
        spread = np.sqrt(np.diag(cov)) + 1e-6
        corr = np.clip(cov / np.outer(spread, spread), 0, 1)
        total += (corr.sum(1) - np.diag(corr)) * weight.sum() / max(counts.sum(), 1)
    return total


def fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1e-3,
               steps: int = 60) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last coefficient is the intercept."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    w = np.ones(len(x)) if weight is None else weight
    w = w / max(w.sum(), 1e-9)
    beta, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-9
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge),
                               x.T @ (w * (p - y)) + ridge * beta)
        beta -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def linear_scores(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30)))
