"""Shared quartile scorer for customers and sellers.

An entity table (one row per person or seller) is scored on an ordered list of
``(metric, direction, score column)``.  Cut points are the 25/50/75% points of
each metric over all entities, computed by one global aggregate whose single
row is broadcast to every entity row: no shuffle of the entity table, and no
per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import attach_cuts, quantile_row
from ..functions.scoring import quartile_score

MetricSpec = tuple[str, str, str]  # (metric column, 'up' | 'down', score column)


def score_by_quartiles(entities: DataFrame, specs: Sequence[MetricSpec],
                       method: str = "auto", cuts: DataFrame | None = None) -> DataFrame:
    """Add one 1..4 score column per spec, comparing with that metric's cuts."""
    metrics = [m for m, _, _ in specs]
    cut_row = cuts if cuts is not None else quantile_row(entities, metrics, method=method)
    renamed = cut_row.select(*[F.col(m).alias(f"__cuts_{m}") for m in metrics])
    scored = attach_cuts(entities, renamed)
    for metric, direction, out in specs:
        c = F.col(f"__cuts_{metric}")
        scored = scored.withColumn(out, quartile_score(metric, c[0], c[1], c[2], direction))
    return scored.drop(*[f"__cuts_{m}" for m in metrics])


def segment_counts(scored: DataFrame, segments: Sequence[tuple[str, Column]],
                   count_name: str) -> DataFrame:
    """Sizes of possibly overlapping segments in one pass; empty ones report 0."""
    row = scored.agg(*[F.count_if(pred).alias(f"__seg{i}") for i, (_, pred) in enumerate(segments)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("segment"), F.col(f"__seg{i}").cast("long").alias(count_name))
        for i, (name, _) in enumerate(segments)])))


def segment_membership(segments: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the segments a row belongs to."""
    names = F.array(*[F.when(pred, F.lit(name)) for name, pred in segments])
    return F.filter(names, lambda x: x.isNotNull())


def segment_members(scored: DataFrame, segments: Sequence[tuple[str, Column]],
                    key: str) -> DataFrame:
    """One row per (segment, member key), from one pass over the scored table."""
    return scored.select(F.explode(segment_membership(segments)).alias("segment"), key)


def code_counts(scored: DataFrame, code_col: str, count_name: str) -> DataFrame:
    """Entities per score code, for codes held by at least one entity."""
    return scored.groupBy(code_col).agg(F.count("*").alias(count_name))
