"""Money columns.

Amounts carry two decimals.  They are summed as whole cents (64-bit integers),
which is exact, order-independent and stays inside whole-stage codegen; the
result converts back to a double that is the nearest one to the exact total.
Floating sums would differ in the last bits between runs, because partial
aggregates merge in arbitrary order, and that would make tie-sensitive quartile
scores unstable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents(amount: Column | str) -> Column:
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.rint(col * F.lit(100.0)).cast("long")


def from_cents(cents: Column | str) -> Column:
    col = F.col(cents) if isinstance(cents, str) else cents
    return col.cast("double") / F.lit(100.0)


def sum_cents(amount: Column | str) -> Column:
    """Exact sum of an amount column in cents; 0 when every value is null."""
    return F.coalesce(F.sum(to_cents(amount)), F.lit(0).cast("long"))
