"""Combine the votes of many imperfect labelers without labels.

Each labeler votes 1 (yes), -1 (no) or 0 (abstains). Expectation-maximisation estimates how often it
votes which way when the truth is yes or no, and from that how likely yes is for each combination of
votes. Labelers that agree more often than the truth explains are correlated; their evidence is
shared out, so that ten copies of one rule don't count ten times.

The input is a table of distinct vote combinations with counts, whose size depends on the number of
labelers and not on the number of rows they voted on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

VOTES = (-1, 0, 1)


@dataclass(frozen=True)
class LabelModel:
    """Log-odds of yes: ``prior`` plus ``evidence[j][vote]`` for every labeler j."""
    prior: float
    evidence: list[dict[int, float]]

    def probability(self, votes: Sequence[int]) -> float:
        odds = self.prior + sum(e[v] for e, v in zip(self.evidence, votes))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _shares(rows: list[tuple[tuple[int, ...], float]], labeler: int, smooth: float) -> dict[int, float]:
    total = sum(n for _, n in rows) + 3 * smooth
    return {v: (sum(n for votes, n in rows if votes[labeler] == v) + smooth) / total for v in VOTES}


def _correlation(rows: list[tuple[tuple[int, ...], float]], a: int, b: int) -> float:
    total = sum(n for _, n in rows) or 1.0
    mean_a, mean_b = (sum(n * votes[k] for votes, n in rows) / total for k in (a, b))
    covariance = sum(n * (votes[a] - mean_a) * (votes[b] - mean_b) for votes, n in rows) / total
    spread = [math.sqrt(sum(n * (votes[k] - m) ** 2 for votes, n in rows) / total) for k, m in ((a, mean_a), (b, mean_b))]
    return covariance / (spread[0] * spread[1]) if min(spread) > 1e-9 else 0.0


def fit_label_model(combinations: dict[tuple[int, ...], int], prior: float = 0.5, rounds: int = 50) -> LabelModel:
    """Fit on counts of vote combinations. ``prior`` is the starting share of yes; the labelers' own
    balance of votes starts the estimates, so most of them must be better than chance. Without any
    rows, every probability is the prior."""
    labelers = len(next(iter(combinations), ()))
    start = math.log(prior / (1 - prior))
    model = LabelModel(start, [{-1: -1.0, 0: 0.0, 1: 1.0}] * labelers)
    if not combinations:
        return model
    smooth = 0.5
    for _ in range(rounds):
        yes = [(votes, n * model.probability(votes)) for votes, n in combinations.items()]
        no = [(votes, n - y) for (votes, y), n in zip(yes, combinations.values())]
        # Correlations are taken among rows of one likely truth; a mixture of both would show only that voters are right.
        sides = [[(v, n) for v, n in combinations.items() if (model.probability(v) >= 0.5) == side] for side in (True, False)]
        weights = [1 / (1 + sum(max(0.0, sum(_correlation(rows, a, b) for rows in sides) / 2)
                                for b in range(labelers) if b != a)) for a in range(labelers)]
        if_yes, if_no = ([_shares(rows, j, smooth) for j in range(labelers)] for rows in (yes, no))
        n_yes, n_no = (sum(n for _, n in rows) + smooth for rows in (yes, no))
        model = LabelModel(math.log(n_yes / n_no), [
            {v: w * math.log(y[v] / n[v]) for v in VOTES} for w, y, n in zip(weights, if_yes, if_no)])
    return model
