"""Delivery promises: kept as often as asked for, longer for longer trips, equal in any partitioning."""

from __future__ import annotations

import math
import os

import numpy as np

from marketlens.operators.promises import fit_promises, promise
from marketlens.plans import jobs

from .conftest import data_root

SCHEMA = "order_id long, distance_band int, weight_band int, actual_days int"


def test_promises_by_cell(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(d) if d < 5 else None, int(w), int(rng.poisson(3 + 4 * d)))
            for i, (d, w) in enumerate(zip(rng.integers(0, 6, 9000), rng.choice(3, 9000, p=[0.6, 0.39, 0.01])))]
    rows += [(-1, 0, 0, None), (-2, 77, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.order_id: r.promise_days for r in promise(table, fit_promises(table.repartition(7), 0.9)).collect()}
    assert len(found) == len(rows)

    def fewest(keep) -> int:
        days = sorted(r[3] for r in rows if r[3] is not None and keep(r))
        return days[math.ceil(0.9 * len(days)) - 1]
    for order, d, w, _ in rows[::50] + rows[-2:]:
        if d == 77:
            want = fewest(lambda r: True)
        elif w == 2:  # too few orders weigh that much
            want = fewest(lambda r: r[1] == d)
        else:
            want = fewest(lambda r: r[1:3] == (d, w))
        assert found[order] == want


def test_nothing_delivered_gives_no_promise(spark):
    table = spark.createDataFrame([(1, 2, 3, None)], SCHEMA)
    assert promise(table, fit_promises(table, 0.9)).first().promise_days is None


def test_nine_in_ten_new_orders_keep_the_promise(spark, workdir):
    found = jobs.delivery_promise_run(spark, os.path.join(data_root(), "sf0.1"), workdir).toPandas()
    known = found.dropna(subset="actual_days")
    kept = (known.actual_days <= known.promise_days).mean()
    assert len(known) > 1000 and 0.85 <= kept <= 0.95
    assert found.order_id.is_unique and found.promise_days.notna().all()
    summary = spark.read.parquet(os.path.join(workdir, "summary")).first()
    assert math.isclose(summary.promise_days_kept, kept) and math.isclose(summary.shop_days_mean, found.shop_days.mean())
