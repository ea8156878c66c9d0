"""Expected values of the eight-order fixture, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import history, snapshots
from marketlens.operators.facts import paid_orders
from marketlens.plans import results
from marketlens.sources.tables import marketplace

from .fixture import ITEMS, REVIEWS, write_fixture

AS_OF = dt.date(2018, 9, 1)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_rfm_codes(spark, base):
    rows = _by(results.rfm_segmentation(spark, base).collect(), "Cust_unique_Id")
    assert set(rows) == {"u1", "u2", "u3", "u4", "u6"}  # u5 never paid
    expected = {"u1": (0, 3, 180.0, "443"), "u2": (241, 1, 200.0, "214"),
                "u3": (179, 1, 80.0, "412"), "u4": (210, 1, 20.0, "311"),
                "u6": (455, 1, 0.0, "111")}
    for person, (rec, freq, money, code) in expected.items():
        r = rows[person]
        assert (r.Recency, r.Frequency, r.Monetary, r.RFMScore) == (rec, freq, money, code)


def test_rfm_cuts_and_repeat_rate(spark, base):
    cuts = _by(results.rfm_quartiles(spark, base).collect(), "metric")
    assert (cuts["Recency"].q25, cuts["Recency"].q50, cuts["Recency"].q75) == (179, 210, 241)
    assert (cuts["Frequency"].q25, cuts["Frequency"].q50, cuts["Frequency"].q75) == (1, 1, 1)
    assert (cuts["Monetary"].q25, cuts["Monetary"].q50, cuts["Monetary"].q75) == (20, 80, 180)
    rate = results.repeat_rate(spark, base).first()
    assert (rate.persons, rate.repeat_persons, rate.repeat_rate) == (5, 1, 20.0)


def test_ranked_quantiles_equal_exact_ones(spark, base):
    exact = _by(results.rfm_quartiles(spark, base).collect(), "metric")
    ranked = _by(results.rfm_quartiles(spark, base, method="ranked").collect(), "metric")
    for metric in exact:
        assert tuple(exact[metric])[1:] == pytest.approx(tuple(ranked[metric])[1:])


def test_seller_scorecard(spark, base):
    rows = _by(results.seller_scorecard(spark, base).collect(), "seller_id")
    expected = {"s1": (3, 115.0, 5.0, 2.333333, "4342"), "s2": (2, 80.0, 3.0, 0.0, "2224"),
                "s3": (1, 180.0, 1.0, 1.75, "1413"), "s4": (2, 22.0, 4.5, 5.0, "2131")}
    assert set(rows) == set(expected)
    for seller, (sales, amount, review, days, code) in expected.items():
        r = rows[seller]
        assert (r.Tot_sales, r.Tot_amount, r.Avg_review, r.SellerScore) == (sales, amount, review, code)
        assert r.Avg_delivery == pytest.approx(days, abs=1e-6)
    stats = results.global_date_stats(spark, base).first()
    assert stats.mean_days_to_del == pytest.approx(1.75)


def test_negative_rows_are_the_rest_of_the_facts(spark, base):
    kept = results.seller_facts(spark, base).count()
    rejected = results.negative_dispatch_rows(spark, base).collect()
    assert [r.order_id for r in rejected] == ["o5"]
    assert kept + len(rejected) == 9


def test_training_set(spark, base):
    rows = _by(results.training_set(spark, base, as_of=AS_OF).collect(), "customer_unique_id")
    assert set(rows) == {"u1", "u2", "u6"}
    expected = {
        "u1": (200.0, 3.666667, 274, 92, 0.0, 3, 1, 1, 1),
        "u2": (200.0, 1.0, 243, 0, 2.004148, 1, 0, 0, 0),
        "u6": (0.0, 5.0, 457, 0, 9.035093, 1, 2, 2, 0),
    }
    for person, values in expected.items():
        r = rows[person]
        got = tuple(r[c] for c in (*history.FEATURE_COLUMNS, "purchased"))
        assert got == pytest.approx(values, abs=1e-6)
    cutoff = results.cutoff_date(spark, base).first()
    assert cutoff.cutoff_date == dt.date(2018, 3, 3)


def test_segments(spark, base):
    counts = _by(results.customer_segment_counts(spark, base).collect(), "segment")
    assert counts["lost_cheap_customers"].persons == 1
    assert counts["best_customers"].persons == 0
    sellers = _by(results.seller_segment_counts(spark, base).collect(), "segment")
    assert sellers["best_sellers"].sellers == 0
    assert sellers["highest_reviewed"].sellers == 1
    assert sellers["fastest_delivering"].sellers == 1
    assert results.fast_and_top_reviewed(spark, base).first().sellers == 0


def test_code_transitions_follow_each_person(spark, base):
    m = marketplace(spark, base)
    scores = snapshots.monthly_rfm_scores(snapshots.person_month_snapshots(snapshots.person_months(
        paid_orders(m.accounts, m.headers, m.payments)))).collect()
    # brute force: walk each person's snapshots month by month
    code = {(r.customer_unique_id, r.snapshot_month): r.RFMScore for r in scores}
    want = {}
    for (person, month), to_code in code.items():
        prev = (month.replace(year=month.year - 1, month=12) if month.month == 1
                else month.replace(month=month.month - 1))
        key = (month, code.get((person, prev)), to_code)
        want[key] = want.get(key, 0) + 1
    got = {(r.snapshot_month, r.from_code, r.to_code): r.persons
           for r in results.rfm_code_transitions(spark, base).collect()}
    assert got == want
    # entering persons: u6 in June 2017, u1 in December 2017
    assert got[(dt.date(2017, 6, 1), None, code[("u6", dt.date(2017, 6, 1))])] == 1
    snapshot_counts = {(r.snapshot_month, r.RFMScore): r.persons
                       for r in results.monthly_rfm_snapshots(spark, base).collect()}
    summed = {}
    for (month, _, to_code), n in got.items():
        summed[(month, to_code)] = summed.get((month, to_code), 0) + n
    assert summed == snapshot_counts


def test_seller_segments_by_state_sum_to_the_totals(spark, base):
    card = results.seller_scorecard(spark, base).collect()
    state = {r.seller_id: r.seller_state for r in marketplace(spark, base).merchants.collect()}
    members = {"best_sellers": lambda r: r.SellerScore == "4444",
               "highest_reviewed": lambda r: r.Avg_review_Quartile == 4,
               "fastest_delivering": lambda r: r.Avg_delivery_Quartile == 4}
    want = {}
    for r in card:
        for segment, test in members.items():
            key = (state.get(r.seller_id), segment)
            want[key] = want.get(key, 0) + int(bool(test(r)))
    got = {(r.seller_state, r.segment): r.sellers
           for r in results.seller_segment_counts_by_state(spark, base).collect()}
    assert got == want
    # only s1 has a merchant row; the other sellers fall in the null state
    assert {s for s, _ in got} == {"SP", None}
    totals = {r.segment: r.sellers for r in results.seller_segment_counts(spark, base).collect()}
    for segment, n in totals.items():
        assert sum(v for (_, seg), v in got.items() if seg == segment) == n


def test_category_review_scores_pair_every_line_with_every_review(spark, base):
    # brute force: build the (order line, review) pairs the scores are defined on
    pairs = [score for o, items in ITEMS.items() for _ in items for score in REVIEWS.get(o, [])]
    orders = {o for o in ITEMS if REVIEWS.get(o)}
    rows = results.category_review_scores(spark, base).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.product_category_name, r.product_category_name_english) == ("cat", "category")
    assert (r.review_rows, r.reviewed_orders) == (len(pairs), len(orders))
    assert r.avg_review == pytest.approx(sum(pairs) / len(pairs), abs=1e-12)
