"""Quartile scores and score codes as Column expressions.

A score compares a value with three cut points.  Equal values always get equal
scores (unlike ``ntile``), and repeated cut points are allowed (unlike
``Bucketizer``).  The expressions are plain CASE chains, so they run inside
whole-stage codegen with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UP = "up"      # higher values are better: 1 if x <= q1, ..., 4 above q3
DOWN = "down"  # lower values are better: 4 if x <= q1, ..., 1 above q3


def _c(x: Column | str | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def quartile_score(value: Column | str, q1, q2, q3, direction: str = UP) -> Column:
    """Score ``value`` 1..4 against cut points ``q1 <= q2 <= q3``.

    A null value falls through every comparison: 4 for ``up``, 1 for ``down``.
    """
    v = _c(value)
    digits = (1, 2, 3, 4) if direction == UP else (4, 3, 2, 1)
    if direction not in (UP, DOWN):
        raise ValueError(f"direction must be 'up' or 'down', not {direction!r}")
    return (F.when(v <= _c(q1), digits[0])
            .when(v <= _c(q2), digits[1])
            .when(v <= _c(q3), digits[2])
            .otherwise(digits[3])).cast("int")


def score_code(*digits: Column | str) -> Column:
    """Concatenate score digits into a code such as ``'444'``."""
    return F.concat(*[_c(d).cast("string") for d in digits])


def stable_mean(total: Column, count: Column, places: int = 9) -> Column:
    """Mean rounded to ``places`` decimals, so equal means compare equal.

    Rounding removes last-bit differences that depend on summation order; it
    changes a value by less than half a unit in the 9th decimal.
    """
    return F.round(F.try_divide(total.cast("double"), count.cast("double")), places)
