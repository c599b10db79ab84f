"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import permutations

import numpy as np
import pandas as pd


def edit_distance(left: str, right: str, max_distance: int) -> int:
    """Return the Levenshtein distance. Results above `max_distance` are only lower bounds."""
    if abs(len(left) - len(right)) > max_distance:
        return max_distance + 1
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        curr_row = [i]
        for j, b in enumerate(right, 1):
            curr_row.append(
                min(prev_row[j] + 1, curr_row[-1] + 1, prev_row[j - 1] + (a != b))
            )
        prev_row = curr_row
    return prev_row[-1]


def pairwise_influence(
    teams: Iterable[set[str]], iterations: int
) -> list[tuple[str, int, float]]:
    edge_weights = Counter(pair for team in teams for pair in permutations(team, 2))
    degrees = Counter(person for person, _ in edge_weights)
    weighted_degrees = Counter(person for person, _ in edge_weights.elements())
    scores = dict.fromkeys(degrees, 1.0)
    for _ in range(iterations):
        contributions = dict.fromkeys(degrees, 0.0)
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / weighted_degrees[src]
        scores = {
            person: 0.15 + 0.85 * total for person, total in contributions.items()
        }
    return [(person, degrees[person], score) for person, score in scores.items()]


def backfitted_index(daily_pdf: pd.DataFrame, iterations: int) -> list[tuple]:
    factors = ["id", "run_week", "revenue_date"]
    effects = pd.DataFrame(0.0, index=daily_pdf.index, columns=factors)
    for _ in range(iterations):
        for factor in factors:
            residuals = np.log(daily_pdf["revenue"]) - effects.drop(columns=factor).sum(
                axis=1
            )
            effects[factor] = residuals.groupby(daily_pdf[factor]).transform("mean")
        day_effects = effects["revenue_date"].groupby(daily_pdf["revenue_date"]).first()
        day_effects -= day_effects.groupby(day_effects.index.to_period("M")).transform(
            "mean"
        )
        effects["revenue_date"] = daily_pdf["revenue_date"].map(day_effects)
    counts = daily_pdf.groupby("revenue_date").size()
    return [
        (day.date(), int(counts[day]), float(np.exp(e)))
        for day, e in day_effects.items()
    ]
