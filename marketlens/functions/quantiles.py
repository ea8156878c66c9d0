"""Quantile cut points over a table of entities.

``method="exact"`` gives the linearly interpolated point at position p(n-1) of
the sorted values (the pandas / NumPy default), using Spark's exact
``percentile``.  That aggregate merges a map of distinct values in one task,
which is fine for day counts, order counts and per-seller means, whose distinct
values are few, but not for money over hundreds of millions of persons.  For
those, ``method="ranked"`` finds the same exact points with bounded per-task
memory: an approximate sketch brackets each target rank, only rows inside the
bracket are ranked (in parallel, one task per metric and point), and a bracket
that misses its rank is widened and tried again.

``method="auto"`` (the default of the scorers) picks per metric: integral
metrics (day counts, order and item counts) use ``percentile``, since their
distinct values are few - a day count is bounded by the date range, and counts
summing to N take at most sqrt(2N) distinct values - while fractional metrics
(money, means) use ``"ranked"``.  Both give the same exact points.

``method="approx"`` returns ``percentile_approx`` points, whose rank error is at
most n / ``accuracy``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ..session import materialize

QUARTILES = (0.25, 0.5, 0.75)
DEFAULT_ACCURACY = 10000


def _point_columns(probs: Sequence[float]) -> list[str]:
    return [f"q{int(round(p * 100))}" for p in probs]


def has_few_values(df: DataFrame, metric: str) -> bool:
    """Whether ``metric`` is integral, so exact ``percentile`` holds few distinct values."""
    return isinstance(df.schema[metric].dataType, IntegralType)


def quantile_row(df: DataFrame, metrics: Sequence[str], probs: Sequence[float] = QUARTILES,
                 method: str = "auto", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row, one ``array<double>`` column per metric holding its points."""
    if method == "auto":
        few = [m for m in metrics if has_few_values(df, m)]
        many = [m for m in metrics if m not in few]
        parts = ([quantile_row(df, few, probs, "exact", accuracy)] if few else []) + \
                ([quantile_row(df, many, probs, "ranked", accuracy)] if many else [])
        row = parts[0]
        for other in parts[1:]:
            row = row.crossJoin(other)  # one row each
        return row.select(*metrics)
    if method == "ranked":
        table = ranked_quantile_table(df, metrics, probs, accuracy)
        names = _point_columns(probs)
        return table.groupBy().agg(*[
            F.first(F.when(F.col("metric") == m, F.array(*[F.col(c) for c in names])),
                    ignorenulls=True).alias(m) for m in metrics])
    aggs = []
    for m in metrics:
        x = F.col(m).cast("double")
        if method == "exact":
            aggs.append(F.percentile(x, list(probs)).alias(m))
        elif method == "approx":
            aggs.append(F.percentile_approx(x, list(probs), accuracy).cast("array<double>").alias(m))
        else:
            raise ValueError(f"unknown quantile method {method!r}")
    return df.agg(*aggs)


def quantile_table(df: DataFrame, metrics: Sequence[str], probs: Sequence[float] = QUARTILES,
                   method: str = "auto", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """One row per metric: ``metric, q25, q50, q75`` (names follow ``probs``)."""
    if method == "ranked":
        return ranked_quantile_table(df, metrics, probs, accuracy)
    row = quantile_row(df, metrics, probs, method, accuracy)
    long = row.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("points")) for m in metrics])))
    return long.select("metric", *[F.col("points")[i].alias(name)
                                   for i, name in enumerate(_point_columns(probs))])


def attach_cuts(df: DataFrame, cuts_row: DataFrame) -> DataFrame:
    """Make the one-row cut table available on every row.

    The right side is a global aggregate, so it has exactly one row; it is
    broadcast and the join is a nested loop over one row, no shuffle.
    """
    return df.crossJoin(F.broadcast(cuts_row))


def _margins(accuracy: int) -> list[float]:
    """How far brackets reach on either side of a point, widest first; the widest hold everything."""
    return [2.0 / accuracy + 2.0 ** -j for j in range(int(math.ceil(math.log2(accuracy))) + 2)]


def ranked_quantile_table(df: DataFrame, metrics: Sequence[str],
                          probs: Sequence[float] = QUARTILES,
                          accuracy: int = DEFAULT_ACCURACY,
                          by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated points without gathering all distinct values in one task.

    With ``by``, points are computed per group of those columns (output
    ``*by, metric, q25, ...``).  The per-(group, metric, point) brackets are
    broadcast, so ``by`` must have few values, such as calendar months.

    1. One pass: count and approximate points at p +- (2/accuracy + 2/n),
       which bracket the exact ranks floor(p(n-1)) and ceil(p(n-1)).
    2. One pass: per (metric, point), the values inside the bracket (about
       4n/accuracy rows per point) collapsed to distinct values with counts,
       and the values below it collapsed to one count.
    3. Give each value its span of ranks with a running sum, pick the two
       neighbours and interpolate.  Points whose bracket misses a neighbour
       take part in another pass with a bracket eight times as wide, in the
       end with all values.
    """
    names = _point_columns(probs)
    # Rank error of the sketch is n / accuracy, and it answers at whole ranks,
    # so a bracket of p +- (2 / accuracy + 2 / n) holds both neighbours.  n is
    # known only after the pass, so the sketch is asked for a ladder of margins
    # base + 2^-j at once; each metric then takes the smallest rung >= 2 / n.
    ladder = _margins(accuracy)
    rungs = len(ladder)
    keys = [*by, "metric"]
    long = df.select(*by, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x"))
        for m in metrics]))).where(F.col("x").isNotNull())
    lows = [max(0.0, p - d) for p in probs for d in ladder]
    highs = [min(1.0, p + d) for p in probs for d in ladder]
    stats = (long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.percentile_approx("x", lows, accuracy).alias("lo"),
        F.percentile_approx("x", highs, accuracy).alias("hi")))
    # one row per (group, metric, point): the ranks wanted and the bracket around them
    rung = F.least(F.greatest(F.floor(F.log2(F.col("n") / F.lit(2.0))), F.lit(0)),
                   F.lit(rungs - 1)).cast("int")
    targets = stats.select(
        *keys, "n", "lo", "hi", rung.alias("rung"),
        F.inline(F.arrays_zip(
            F.array(*[F.lit(i) for i in range(len(probs))]).alias("idx"),
            F.array(*[F.lit(float(p)) for p in probs]).alias("p"))))
    targets = targets.select(*keys, "n", "idx", "p", "lo", "hi", "rung", (F.col("p") * (F.col("n") - 1)).alias("pos"))
    targets = materialize(targets)
    found, hit = None, F.col("v_lo").isNotNull() & F.col("v_hi").isNotNull()
    while True:
        picked = materialize(_neighbours(long, _bracketed(targets, ladder), keys))
        found = picked.where(hit) if found is None else found.unionAll(picked.where(hit))
        missed = picked.where(~hit)
        if missed.isEmpty():
            break
        # Few rows: a bracket misses only if the sketch was further off than it should be.
        again = missed.select(*(F.col(c).alias(f"_{c}") for c in (*keys, "idx")))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*keys, "idx")]
        targets = materialize(targets.join(F.broadcast(again), same, "left_semi").withColumn("rung", F.greatest(F.col("rung") - 3, F.lit(0))))
    point = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("pos") - F.floor("pos"))
    values = found.select(*keys, "idx", point.cast("double").alias("v"))
    return (values.groupBy(*keys)
            .agg(*[F.first(F.when(F.col("idx") == i, F.col("v")), ignorenulls=True).alias(name)
                   for i, name in enumerate(names)]))


def _bracketed(targets: DataFrame, ladder: Sequence[float]) -> DataFrame:
    """``targets`` with the values ``lo`` and ``hi`` between which each point is looked for."""
    margin = F.element_at(F.array(*[F.lit(d) for d in ladder]), F.col("rung") + 1)
    pick = F.col("idx") * F.lit(len(ladder)) + F.col("rung") + 1
    return targets.withColumns({
        "lo": F.when(F.col("p") - margin <= 0, F.lit(float("-inf"))).otherwise(F.element_at("lo", pick)),
        "hi": F.when(F.col("p") + margin >= 1, F.lit(float("inf"))).otherwise(F.element_at("hi", pick))})


def _neighbours(long: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The values at the ranks before and after each target's position, null where its bracket misses them.

    Values inside the bracket are collapsed to (value, multiplicity), so a
    value repeated by most rows is one row here, not a hot partition. All
    values below the bracket collapse to one flagged row that sorts first, so
    the running count gives every value its first rank directly.
    """
    joined = long.join(F.broadcast(targets.drop("n", "p", "rung", "pos")), keys)  # one row per group, metric and point
    is_below = F.col("x") < F.col("lo")
    collapsed = (joined.where(F.col("x") <= F.col("hi"))
                 .groupBy(*keys, "idx", is_below.alias("below"), F.when(~is_below, F.col("x")).alias("x"))
                 .agg(F.count("*").alias("cnt")))
    w = Window.partitionBy(*keys, "idx").orderBy(F.col("below").desc(), F.col("x"))
    spans = (collapsed.withColumn("start", F.sum("cnt").over(w) - F.col("cnt"))
             .withColumn("end", F.col("start") + F.col("cnt") - 1).where(~F.col("below")))
    checked = spans.join(F.broadcast(targets.select(*keys, "idx", "pos")), [*keys, "idx"], "right")
    at = [F.max(F.when((F.col("start") <= rank) & (rank <= F.col("end")), F.col("x"))).alias(name)
          for name, rank in (("v_lo", F.floor("pos")), ("v_hi", F.ceil("pos")))]
    return checked.groupBy(*keys, "idx", "pos").agg(*at)
