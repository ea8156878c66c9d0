"""How often customers buy: a purchase rate for each, drawn from one gamma distribution.

A person comes back at a constant rate, and these rates follow a gamma
distribution over all persons. Its shape and scale are fitted by maximum
likelihood; a person's expected rate then lies between their own record and
that of everyone, the nearer to their own the longer they have been watched.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RateModel(NamedTuple):
    """Gamma distribution of returns a day; without ``shape``, everyone has the same ``rate``."""

    shape: float | None
    scale: float | None
    rate: float


def _counts(persons: DataFrame, key: str, *sums: str) -> np.ndarray:
    """Number of persons, and sums, by ``key``; purchase days and days watched are calendar days, so there are few."""
    found = persons.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("n"), *(F.sum(c).cast("double").alias(c) for c in sums))
    return found.orderBy(key).toPandas().to_numpy(dtype=float).T


def fit_rates(persons: DataFrame) -> RateModel:
    """Fit ``returns`` within ``days_observed``, one row per person."""
    returns, people = _counts(persons, "returns")
    days, watched, returned = _counts(persons, "days_observed", "returns")
    total, exposure = float(returned.sum()), float((watched * days).sum())
    rate = total / exposure if exposure else 0.0
    if not total:
        return RateModel(None, None, rate)
    steps = np.arange(int(returns.max()))
    more = people.sum() - np.concatenate([[0.0], np.cumsum(people)])[np.searchsorted(returns, steps, side="right")]  # with over k returns

    def shape(scale: float) -> float:
        """The best shape for a scale."""
        return float((returned / (scale + days)).sum() / (watched * days / (scale * (scale + days))).sum())

    def slope(scale: float) -> float:
        return float((more / (shape(scale) + steps)).sum() - (watched * np.log1p(days / scale)).sum())

    def likelihood(scale: float) -> float:
        r = shape(scale)
        return float((more * np.log((r + steps) / scale)).sum() - ((r * watched + returned) * np.log1p(days / scale)).sum())

    scales = np.geomspace(1e-6, 1e6, 241) * days.max()
    best = int(np.argmax([likelihood(a) for a in scales]))
    if best in (0, len(scales) - 1):  # rates do not differ more than by chance
        return RateModel(None, None, rate)
    low, high = np.log(scales[best - 1]), np.log(scales[best + 1])
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(np.exp(middle)) > 0 else (low, middle)
    scale = float(np.exp((low + high) / 2))
    return RateModel(shape(scale), scale, rate)


def expected_returns(model: RateModel, horizon: int) -> Column:
    """Purchase days to expect within ``horizon`` days."""
    if model.shape is None:
        return F.lit(horizon * model.rate)
    return horizon * (F.lit(model.shape) + F.col("returns")) / (F.lit(model.scale) + F.col("days_observed"))
