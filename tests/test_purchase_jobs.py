"""Scoring, backtest, importance and tuning of the purchase forest, and customer clusters."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from marketlens.models import clusters
from marketlens.plans import results


def test_clusters_do_not_depend_on_partitioning(spark, sf001):
    persons = results.rfm_table(spark, sf001)
    one, many = ({r.Cust_unique_Id: r for r in clusters.rfm_clusters(persons.repartition(n)).collect()} for n in (1, 7))
    assert {p: r.cluster for p, r in one.items()} == {p: r.cluster for p, r in many.items()}
    spend = {c: [r.Monetary for r in one.values() if r.cluster == c] for c in range(4)}
    means = [sum(v) / len(v) for v in spend.values()]
    assert means == sorted(means, reverse=True)
    few = persons.limit(3)
    assert len({r.cluster for r in clusters.rfm_clusters(few).collect()}) <= 3
