"""Weights of evidence for record linkage, learned without labelled pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 200


def learn_weights(candidates: DataFrame, unrelated: DataFrame, features: list[str]) -> tuple[dict[str, dict[str, float]], float]:
    """How much each outcome of each comparison speaks for a match, and the
    share of matches among the candidates.

    Both tables hold one row per compared pair, with a short text per feature.
    ``unrelated`` pairs tell how often strangers agree by chance; how often two
    records of one person agree is learned from the candidates by expectation
    maximisation.  Spark counts the few combinations of outcomes, and the rounds
    run on these counts.  A weight is the natural logarithm of the two rates'
    quotient.
    """
    seen, chance = (t.groupBy(*features).count().toPandas() for t in (candidates, unrelated))
    levels = {f: sorted({*seen[f], *chance[f]}) for f in features}
    codes = {f: seen[f].map(levels[f].index).to_numpy(int) for f in features}
    n = seen["count"].to_numpy(float)
    # One more of each outcome, so that none is impossible.
    by_chance = {f: np.array([1 + chance.loc[chance[f] == v, "count"].sum() for v in levels[f]], float) for f in features}
    by_chance = {f: c / c.sum() for f, c in by_chance.items()}
    share, match = 0.5, np.full(len(n), 0.5)
    for _ in range(ROUNDS if len(n) else 0):
        rates = {f: np.bincount(codes[f], n * match, len(levels[f])) + 1 for f in features}
        rates = {f: r / r.sum() for f, r in rates.items()}
        weight = sum(np.log(rates[f] / by_chance[f])[codes[f]] for f in features)
        odds = share / (1 - share) * np.exp(weight)
        match = odds / (1 + odds)
        share = min(max((n * match).sum() / n.sum(), 1e-6), 1 - 1e-6)
    if not len(n):
        return {f: {} for f in features}, share
    return {f: dict(zip(levels[f], np.log(rates[f] / by_chance[f]).tolist(), strict=True)) for f in features}, share


def total_weight(weights: dict[str, dict[str, float]]) -> Column:
    """The summed weight of a compared pair; outcomes never seen weigh nothing."""
    tables = {f: F.create_map(*[F.lit(x) for pair in values.items() for x in pair]) for f, values in weights.items() if values}
    return sum((F.coalesce(F.try_element_at(t, F.col(f)), F.lit(0.0)) for f, t in tables.items()), F.lit(0.0))
