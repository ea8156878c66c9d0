"""Properties of the column functions: scores, quantiles, codes, histograms, split."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.codes import dense_codes
from marketlens.functions.hashing import split_label
from marketlens.functions.quantiles import quantile_table, ranked_quantile_table
from marketlens.functions.scoring import DOWN, UP, quartile_score
from marketlens.operators import profile

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=40))
def test_scores_are_monotone_and_equal_on_ties(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    q = np.percentile(values, [25, 50, 75])
    rows = df.select("x", quartile_score("x", *map(float, q), UP).alias("u"),
                     quartile_score("x", *map(float, q), DOWN).alias("d")).collect()
    by_value = {}
    for r in rows:
        by_value.setdefault(r.x, set()).add((r.u, r.d))
        assert r.u + r.d == 5
    assert all(len(s) == 1 for s in by_value.values())
    ordered = [next(iter(by_value[v]))[0] for v in sorted(by_value)]
    assert ordered == sorted(ordered)


def test_exact_quantiles_interpolate_like_numpy(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    row = quantile_table(df, ["x"]).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)


@pytest.mark.parametrize("ties", [False, True])
def test_ranked_quantiles_are_exact(spark, ties):
    rng = np.random.default_rng(11)
    values = rng.integers(0, 3, 5000) if ties else rng.normal(size=5000)
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in values], "a double, b double")
    # a low accuracy makes the bracket narrow relative to n, exercising the rank search
    got = {r.metric: r for r in ranked_quantile_table(df, ["a", "b"], accuracy=100).collect()}
    for m, scale in (("a", 1), ("b", 2)):
        want = np.percentile(values * scale, [25, 50, 75])
        assert (got[m].q25, got[m].q50, got[m].q75) == pytest.approx(tuple(want), abs=1e-12)


@SLOW
@given(st.lists(st.integers(-3, 3), min_size=1, max_size=12), st.sampled_from([100, 10000]))
def test_ranked_quantiles_are_exact_on_few_values(spark, values, accuracy):
    # few rows: the bracket must widen by whole ranks, not only by n / accuracy
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = ranked_quantile_table(df, ["x"], accuracy=accuracy).first()
    want = np.percentile(values, [25, 50, 75])
    assert (row.q25, row.q50, row.q75) == pytest.approx(tuple(want), abs=1e-12)


def test_ranked_quantiles_per_group_match_numpy(spark):
    # groups of very different sizes, one holding most rows, one with a single row
    rng = np.random.default_rng(17)
    sizes = {"big": 4000, "mid": 300, "tiny": 3, "one": 1}
    rows, by_group = [], {}
    for g, n in sizes.items():
        values = rng.exponential(20.0, n).round(2)
        by_group[g] = values
        rows += [(g, float(v)) for v in values]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in ranked_quantile_table(df, ["x"], accuracy=100, by=["g"]).collect()}
    assert set(got) == set(sizes)
    for g, values in by_group.items():
        want = np.percentile(values, [25, 50, 75])
        assert got[g].metric == "x"
        assert (got[g].q25, got[g].q50, got[g].q75) == pytest.approx(tuple(want), abs=1e-12)


def test_auto_quantiles_mix_integral_and_fractional_metrics(spark):
    rng = np.random.default_rng(5)
    counts, money = rng.integers(1, 6, 300), rng.exponential(50.0, 300).round(2)
    df = spark.createDataFrame([(int(c), float(m)) for c, m in zip(counts, money)],
                               "orders long, spend double")
    got = {r.metric: r for r in quantile_table(df, ["orders", "spend"], method="auto").collect()}
    for m, values in (("orders", counts), ("spend", money)):
        want = np.percentile(values, [25, 50, 75])
        assert (got[m].q25, got[m].q50, got[m].q75) == pytest.approx(tuple(want), abs=1e-9)


def test_approx_quantiles_stay_within_rank_bound(spark):
    values = np.random.default_rng(3).exponential(size=20000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = quantile_table(df, ["x"], method="approx").first()
    s, n = np.sort(values), len(values)
    for p, got in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        lo = s[max(0, int(np.floor(p * (n - 1) - 0.001 * n)))]
        hi = s[min(n - 1, int(np.ceil(p * (n - 1) + 0.001 * n)))]
        assert lo <= got <= hi


def test_dense_codes_follow_code_point_order(spark):
    # made-up city spellings with case, blanks and accents
    words = ["são paulo", "SAO PAULO", " recife", "recife", "Recife", "zé", "ábaco", "abaco", None]
    df = spark.createDataFrame([(w,) for w in words * 3], "w string").repartition(4)
    got = {r.value: r.code for r in dense_codes(df, "w").collect()}
    expected = sorted({w for w in words if w is not None})
    assert got == {w: i for i, w in enumerate(expected)}


def test_histogram_counts_sum_to_rows(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([(float(v), 7.0) for v in rng.gamma(2.0, size=997)], "x double, c double")
    hist = profile.histogram(df, ["x", "c"]).collect()
    xs = sorted((r for r in hist if r.metric == "x"), key=lambda r: r.bin)
    assert sum(r.rows for r in xs) == 997
    assert [r.bin for r in xs] == list(range(len(xs)))
    assert xs[-1].bin_high == df.agg(F.max("x")).first()[0]
    constant = [r for r in hist if r.metric == "c"]
    assert len(constant) == 1 and constant[0].rows == 997


def test_split_is_the_md5_rule_and_partition_free(spark):
    keys = [f"{i:032x}" for i in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    a = {r.k: r.s for r in df.select("k", split_label("k").alias("s")).collect()}
    b = {r.k: r.s for r in df.repartition(7).select("k", split_label("k").alias("s")).collect()}
    assert a == b
    for k in keys:
        bucket = int(hashlib.md5(f"31:{k}".encode()).hexdigest()[:8], 16) % 100
        assert a[k] == ("test" if bucket < 20 else "train")


def test_missed_brackets_are_widened(spark, monkeypatch):
    from marketlens.functions import quantiles
    values = np.random.default_rng(6).exponential(size=5000)
    rows = spark.createDataFrame([(float(v),) for v in values], "x double")
    monkeypatch.setattr(quantiles, "_margins", lambda accuracy: [2.0, 0.01, *[0.0] * 12])  # brackets of a single value
    passes, whole = [], quantiles._neighbours
    monkeypatch.setattr(quantiles, "_neighbours", lambda *a: passes.append(1) or whole(*a))
    found = quantiles.ranked_quantile_table(rows, ["x"]).first()
    assert [found.q25, found.q50, found.q75] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist(), rel=1e-12)
    assert len(passes) > 1
