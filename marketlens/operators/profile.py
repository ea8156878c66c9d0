"""Distribution summaries of entity metrics: describe, quartiles, histograms.

Each summary is one global aggregate over the entity table (a single pass,
partial aggregation per task), reshaped into one row per metric.  Histograms
take one more pass: the one-row statistics are broadcast, every row gets its
bin per metric, and counts are aggregated per (metric, bin); all bins,
including empty ones, are generated from the statistics, not from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import DEFAULT_ACCURACY, quantile_row, quantile_table

MAX_BINS = 50


def describe(df: DataFrame, metrics: Sequence[str], quantile_method: str = "auto") -> DataFrame:
    """count, mean, sample std (null for one value), min, p25, p50, p75, max."""
    aggs = []
    for i, m in enumerate(metrics):
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}")]
    points = quantile_row(df, metrics, (0.25, 0.5, 0.75), quantile_method)
    # both sides are single global-aggregate rows
    row = df.agg(*aggs).crossJoin(points.select(*[F.col(m).alias(f"q{i}")
                                                  for i, m in enumerate(metrics)]))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"n{i}").cast("long").alias("count"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"std{i}").alias("std"),
                 F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"),
                 F.col(f"q{i}")[1].alias("p50"), F.col(f"q{i}")[2].alias("p75"),
                 F.col(f"max{i}").alias("max"))
        for i, m in enumerate(metrics)])))


def quartiles(df: DataFrame, metrics: Sequence[str], method: str = "auto") -> DataFrame:
    """``metric, q25, q50, q75``."""
    return quantile_table(df, metrics, method=method)


def _bin_count(n, lo, hi, q25, q75, max_bins: int):
    iqr = q75 - q25
    fd = F.ceil((hi - lo) / (F.lit(2.0) * iqr * F.pow(n.cast("double"), F.lit(-1.0 / 3.0))))
    k = F.when(iqr > 0, fd).otherwise(F.floor(F.sqrt(n.cast("double"))))
    k = F.greatest(F.least(k, F.lit(max_bins)), F.lit(1))
    return F.when(hi == lo, F.lit(1)).otherwise(k).cast("int")


def histogram(df: DataFrame, metrics: Sequence[str], max_bins: int = MAX_BINS,
              quantile_method: str = "auto", accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Equal-width histograms: ``metric, bin, bin_low, bin_high, rows``.

    The bin count follows the Freedman-Diaconis rule,
    ceil((hi - lo) / (2 IQR n^(-1/3))), or floor(sqrt(n)) when the IQR is 0,
    capped at ``max_bins``, at least 1, and 1 for a constant column.  Bins are
    [low, high) except the last, which includes the maximum.
    """
    aggs = []
    for i, m in enumerate(metrics):
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    points = quantile_row(df, metrics, (0.25, 0.75), quantile_method, accuracy)
    stats = df.agg(*aggs).crossJoin(points.select(*[F.col(m).alias(f"q{i}")
                                                    for i, m in enumerate(metrics)]))
    for i in range(len(metrics)):
        stats = stats.withColumn(f"k{i}", _bin_count(
            F.col(f"n{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"),
            F.col(f"q{i}")[0], F.col(f"q{i}")[1], max_bins))
    # one broadcast row of statistics; each data row emits (metric, bin) pairs
    binned = df.select(*[F.col(m).cast("double").alias(f"x{i}") for i, m in enumerate(metrics)]) \
        .crossJoin(F.broadcast(stats.select(*[c for i in range(len(metrics))
                                              for c in (f"lo{i}", f"hi{i}", f"k{i}")])))
    pairs = []
    for i, m in enumerate(metrics):
        x, lo, hi, k = F.col(f"x{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"), F.col(f"k{i}")
        # rounding may put a value on an edge one bin off; the published edges decide
        guess = F.least(F.floor((x - lo) * k / (hi - lo)), k - 1)
        width = (hi - lo) / k
        b = F.when(hi == lo, F.lit(0)).otherwise(
            guess + F.when((guess < k - 1) & (x >= lo + (guess + 1) * width), 1)
            .when((guess > 0) & (x < lo + guess * width), -1).otherwise(0)).cast("int")
        pairs.append(F.struct(F.lit(m).alias("metric"), F.when(x.isNotNull(), b).alias("bin")))
    counts = (binned.select(F.inline(F.array(*pairs))).where(F.col("bin").isNotNull())
              .groupBy("metric", "bin").agg(F.count("*").alias("rows")))
    bins = stats.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"),
                 F.col(f"k{i}").alias("k"))
        for i, m in enumerate(metrics)]))).where(F.col("k").isNotNull())
    bins = bins.select("metric", "lo", "hi", "k",
                       F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.col("k")
    bins = bins.select(
        "metric", F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * width).alias("bin_low"),
        F.when(F.col("bin") == F.col("k") - 1, F.col("hi"))
         .otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"))
    return (bins.join(counts, ["metric", "bin"], "left")
            .select("metric", "bin", "bin_low", "bin_high",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
