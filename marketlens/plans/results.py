"""Every result as a function of ``(spark, base)``.

``base`` is the folder holding the raw tables (``<table>.parquet`` each).  Each
function reads only the tables it needs and returns the result DataFrame;
nothing is collected.  Parameters beyond the two have the documented defaults.

Where a result reads one entity table several times (the anchor date, the
quartile cuts and the scoring pass all read the per-person totals), that
table is materialised once (``session.materialize``: checkpointed to the
shared checkpoint folder when there is one), so the joins over the raw
inputs run once per result instead of once per pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_SEED, DEFAULT_TEST_SHARE
from ..operators import catalog, delivery, facts, history, loyalty, places, profile, review_terms, rfm, sales, sellers, snapshots
from ..session import materialize
from ..sources.lookup import read_category_lookup
from ..sources.tables import marketplace, table_path

# ----------------------------------------------------------------- customers


def _paid(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return facts.paid_orders(m.accounts, m.headers, m.payments)


def _totals(spark: SparkSession, base: str, with_state: bool = False) -> DataFrame:
    """Materialised per-person totals of paid orders."""
    m = marketplace(spark, base)
    paid = facts.paid_orders(m.accounts, m.headers, m.payments, with_location=with_state)
    return materialize(rfm.person_totals(paid, with_state=with_state))


def _rfm(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_from_totals(_totals(spark, base))


def _rfm_scored(spark: SparkSession, base: str, method: str = "auto") -> DataFrame:
    return rfm.score_rfm(_rfm(spark, base), method)


def order_paid_total(spark: SparkSession, base: str) -> DataFrame:
    return facts.order_paid_total(marketplace(spark, base).payments)


def customer_order_facts(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return facts.customer_order_facts(m.accounts, m.headers, m.payments)


def last_purchase(spark: SparkSession, base: str) -> DataFrame:
    return rfm.last_purchase(_paid(spark, base))


def purchase_frequency(spark: SparkSession, base: str) -> DataFrame:
    return rfm.purchase_frequency(_paid(spark, base))


def customer_spend(spark: SparkSession, base: str, upto=None) -> DataFrame:
    return rfm.customer_spend(_paid(spark, base), upto)


def rfm_table(spark: SparkSession, base: str) -> DataFrame:
    return _rfm(spark, base)


def rfm_quartiles(spark: SparkSession, base: str, method: str = "auto") -> DataFrame:
    return profile.quartiles(_rfm(spark, base), rfm.RFM_METRICS, method)


def rfm_quartiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return rfm_quartiles(spark, base, "approx")


def rfm_segmentation(spark: SparkSession, base: str, method: str = "auto") -> DataFrame:
    return _rfm_scored(spark, base, method).select(*rfm.RFM_SEGMENTATION_COLUMNS)


def rfm_segmentation_approx(spark: SparkSession, base: str) -> DataFrame:
    return rfm_segmentation(spark, base, "approx")


def rfm_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe(_rfm(spark, base), rfm.RFM_METRICS)


def rfm_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profile.histogram(_rfm(spark, base), rfm.RFM_METRICS)


def rfm_histogram_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile.histogram(_rfm(spark, base), rfm.RFM_METRICS, quantile_method="approx")


def repeat_rate(spark: SparkSession, base: str) -> DataFrame:
    return rfm.repeat_rate(_rfm(spark, base))


def customer_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    return rfm.customer_segment_counts(_rfm_scored(spark, base))


def customer_segment_members(spark: SparkSession, base: str) -> DataFrame:
    return rfm.customer_segment_members(_rfm_scored(spark, base))


def rfm_code_counts(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_code_counts(_rfm_scored(spark, base))


def rfm_segment_counts_by_state(spark: SparkSession, base: str) -> DataFrame:
    return rfm.rfm_segment_counts_by_state(_totals(spark, base, with_state=True))


def _month_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Materialised (snapshot month, person) rows: the per-person window runs once."""
    months = materialize(snapshots.person_months(_paid(spark, base)))
    return materialize(snapshots.person_month_snapshots(months))


def monthly_rfm_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.monthly_rfm_snapshots(_month_snapshots(spark, base))


def rfm_code_transitions(spark: SparkSession, base: str) -> DataFrame:
    return snapshots.rfm_code_transitions(_month_snapshots(spark, base))


def distinct_persons_approx(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return catalog.distinct_persons_approx(m.accounts, m.headers, m.payments, m.lines)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return loyalty.cohort_retention(materialize(loyalty.cohort_months(_paid(spark, base))))


def repurchase_curve(spark: SparkSession, base: str) -> DataFrame:
    return loyalty.repurchase_curve(materialize(loyalty.person_waits(materialize(_paid(spark, base)))))


def categories_bought_together(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return loyalty.categories_bought_together(
        materialize(loyalty.category_sets(m.lines, m.products, m.headers, m.accounts)))


# ------------------------------------------------------------------ delivery


def order_delivery_delay(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return delivery.order_delivery_delay(materialize(delivery.delivered_orders(m.headers, m.reviews)))


def seller_deadline_report(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return delivery.seller_deadline_report(m.lines, m.headers)


def clean_locations(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return places.clean_locations(m.accounts, m.merchants, m.zip_geo)


def customer_seller_distance(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return places.with_correlation(materialize(
        places.line_distances(m.lines, m.headers, m.accounts, m.merchants, m.zip_geo)))


# ------------------------------------------------------------------- sellers


def _raw_sellers(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return facts.raw_seller_facts(m.lines, m.headers, m.reviews)


def _mean_dispatch_days(spark: SparkSession, base: str) -> Column:
    m = marketplace(spark, base)
    return sellers.mean_dispatch_days(m.lines, m.headers, m.reviews)


def _seller_metrics(spark: SparkSession, base: str) -> DataFrame:
    partials = materialize(sellers.seller_partials(_raw_sellers(spark, base)))
    return sellers.metrics_from_partials(partials)


def _scorecard(spark: SparkSession, base: str, method: str = "auto") -> DataFrame:
    return sellers.score_sellers(_seller_metrics(spark, base), method)


def order_dispatch_days(spark: SparkSession, base: str) -> DataFrame:
    return facts.order_dispatch_days(marketplace(spark, base).headers)


def seller_facts(spark: SparkSession, base: str) -> DataFrame:
    return sellers.split_seller_facts(_raw_sellers(spark, base), _mean_dispatch_days(spark, base))[0]


def negative_dispatch_rows(spark: SparkSession, base: str) -> DataFrame:
    rejected = sellers.split_seller_facts(_raw_sellers(spark, base), _mean_dispatch_days(spark, base))[1]
    return rejected.where(F.col("days_to_del") < 0)


def seller_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _seller_metrics(spark, base)


def seller_quartiles(spark: SparkSession, base: str, method: str = "auto") -> DataFrame:
    return profile.quartiles(_seller_metrics(spark, base), sellers.SELLER_METRICS, method)


def seller_quartiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return seller_quartiles(spark, base, "approx")


def seller_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe(_seller_metrics(spark, base), sellers.SELLER_METRICS)


def seller_histogram(spark: SparkSession, base: str) -> DataFrame:
    return profile.histogram(_seller_metrics(spark, base), sellers.SELLER_METRICS)


def seller_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return _scorecard(spark, base)


def seller_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    return sellers.seller_segment_counts(_scorecard(spark, base))


def seller_segment_counts_by_state(spark: SparkSession, base: str) -> DataFrame:
    return sellers.seller_segment_counts_by_state(_scorecard(spark, base),
                                                  marketplace(spark, base).merchants)


def seller_segment_members(spark: SparkSession, base: str) -> DataFrame:
    return sellers.seller_segment_members(_scorecard(spark, base))


def seller_code_counts(spark: SparkSession, base: str) -> DataFrame:
    return sellers.seller_code_counts(_scorecard(spark, base))


def fast_and_top_reviewed(spark: SparkSession, base: str) -> DataFrame:
    return sellers.fast_and_top_reviewed(_scorecard(spark, base))


# ------------------------------------------------------- labels and features


def _review_facts(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return facts.review_facts(m.accounts, m.headers, m.reviews, m.payments)


def order_review_facts(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return facts.order_review_facts(m.accounts, m.headers, m.reviews, m.payments)


def _dates(spark: SparkSession, base: str) -> DataFrame:
    """Materialised per-(person, purchase date) review-fact table."""
    return materialize(history.person_dates(_review_facts(spark, base)))


def _periods(spark: SparkSession, base: str, days: int = history.LABEL_WINDOW_DAYS) -> DataFrame:
    """Materialised per-person history and window aggregates."""
    return materialize(history.periods_from_dates(_dates(spark, base), days))


def cutoff_date(spark: SparkSession, base: str, days: int = history.LABEL_WINDOW_DAYS) -> DataFrame:
    return history.cutoff_summary(_dates(spark, base), days)


def history_window_split(spark: SparkSession, base: str,
                         days: int = history.LABEL_WINDOW_DAYS) -> DataFrame:
    m = marketplace(spark, base)
    last = facts.latest_review_fact_date(m.accounts, m.headers, m.reviews, m.payments)
    return history.history_window_split(_review_facts(spark, base), F.date_sub(last.scalar(), days))


def window_spend(spark: SparkSession, base: str) -> DataFrame:
    return history.window_spend(_periods(spark, base))


def purchase_labels(spark: SparkSession, base: str) -> DataFrame:
    return history.purchase_labels(_periods(spark, base))


def purchase_labels_by_window(spark: SparkSession, base: str,
                              windows=(90, 180, 365)) -> DataFrame:
    return history.purchase_labels_by_window(_dates(spark, base), windows)


def customer_avg_review(spark: SparkSession, base: str) -> DataFrame:
    return history.customer_avg_review(_periods(spark, base))


def purchase_span(spark: SparkSession, base: str) -> DataFrame:
    return history.purchase_span(_periods(spark, base))


def customer_location_latest(spark: SparkSession, base: str) -> DataFrame:
    return history.customer_location_latest(_periods(spark, base))


def location_codes(spark: SparkSession, base: str) -> DataFrame:
    return history.location_codes(history.customer_location_latest(_periods(spark, base)))


def customer_features(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return history.customer_features(_periods(spark, base), as_of)


def training_set(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return history.training_set(_periods(spark, base), as_of)


def train_test_split(spark: SparkSession, base: str, seed: int = DEFAULT_SEED,
                     test_share: int = DEFAULT_TEST_SHARE) -> DataFrame:
    return history.train_test_split(training_set(spark, base), seed, test_share)


def global_date_stats(spark: SparkSession, base: str) -> DataFrame:
    return catalog.global_date_stats(_paid(spark, base), _dates(spark, base),
                                     _mean_dispatch_days(spark, base))


# ------------------------------------------------------------------ catalogue


def category_sales_translated(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return catalog.category_sales_translated(m.lines, m.products, m.categories)


def sales_summary_report(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return sales.sales_summary(sales.order_category_sales(m.lines, m.headers, m.accounts, m.products))


def review_terms_report(spark: SparkSession, base: str) -> DataFrame:
    return review_terms.review_terms(materialize(review_terms.reviews_with_terms(marketplace(spark, base).reviews)))


def category_review_scores(spark: SparkSession, base: str) -> DataFrame:
    m = marketplace(spark, base)
    return catalog.category_review_scores(m.lines, m.products, m.categories, m.reviews)


def multi_review_orders(spark: SparkSession, base: str) -> DataFrame:
    return catalog.multi_review_orders(marketplace(spark, base).reviews)


def category_lookup_load(spark: SparkSession, base: str) -> DataFrame:
    return read_category_lookup(spark, table_path(base, "category_names"))


def result_preview(spark: SparkSession, base: str) -> DataFrame:
    return catalog.result_preview([
        ("rfm_segmentation", rfm_segmentation(spark, base), "Cust_unique_Id"),
        ("seller_scorecard", seller_scorecard(spark, base), "seller_id"),
        ("purchase_labels", purchase_labels(spark, base), "customer_unique_id"),
    ])
