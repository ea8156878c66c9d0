"""The forecast of returns against a plain search for the best gamma distribution."""

from __future__ import annotations

import os
from math import lgamma, log

import numpy as np
import pytest

from marketlens.models.purchase_rate import fit_rates
from marketlens.plans import jobs

SCHEMA = "returns long, days_observed long"


def likelihood(rows, r, a):
    return sum(lgamma(r + x) - lgamma(r) + r * log(a) - (r + x) * log(a + t) for x, t in rows)


def test_recovers_the_distribution_that_made_the_returns(spark):
    rng = np.random.default_rng(3)
    days = rng.integers(0, 900, 20_000)
    rows = list(zip(rng.poisson(rng.gamma(0.7, 1 / 300, len(days)) * days).tolist(), days.tolist()))
    found = fit_rates(spark.createDataFrame(rows, SCHEMA))
    assert found.shape == pytest.approx(0.7, rel=0.08) and found.scale == pytest.approx(300, rel=0.12)
    best = likelihood(rows, found.shape, found.scale)
    for r, a in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.001, 1.001), (0.999, 0.999)):
        assert likelihood(rows, found.shape * r, found.scale * a) < best


@pytest.mark.parametrize("rows, rate", [([], 0), ([(0, 0)], 0), ([(0, 9), (0, 5)], 0), ([(1, 10)] * 50, 0.1)])
def test_one_rate_for_all_where_persons_do_not_differ(spark, rows, rate):
    found = fit_rates(spark.createDataFrame(rows, SCHEMA))
    assert found.shape is None and found.rate == pytest.approx(rate)


def test_forecast_rows_follow_from_the_written_model(spark, sf0001, workdir):
    rows = jobs.customer_value_forecast(spark, sf0001, workdir, horizon=90).collect()
    shape, scale, rate = spark.read.parquet(os.path.join(workdir, "model")).first()
    spend = {r.Cust_unique_Id: r.Monetary for r in jobs.customer_rfm_report(spark, sf0001).collect()}
    assert len(rows) == len(spend)
    for r in rows:
        want = 90 * rate if shape is None else 90 * (shape + r.purchase_days - 1) / (scale + r.days_observed)
        assert r.expected_purchases == pytest.approx(want)
        assert r.expected_spend == pytest.approx(want * spend[r.customer_unique_id] / r.purchase_days)
