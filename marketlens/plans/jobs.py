"""Whole jobs: read the raw tables, compute, write every output, report.

Each job writes its main table first and derives its reports from the written
table, not from the raw inputs again: the expensive joins and aggregations run
once, and the written table cuts the lineage (a lost executor never forces a
recomputation from the raw inputs).  Every output is written in overwrite
mode, so rerunning a job after a stop replaces its outputs.

``output`` is a folder of the caller's choosing; when omitted a fresh folder
under the session's checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import days_between
from ..functions.money import from_cents
from ..models import clusters, learners, purchase_rate
from ..models.data import KEY, numeric_features
from ..operators import facts, history, profile, promises, rfm, sellers
from ..session import scratch_path
from ..sources.links import dangling_values, link_values, links_report
from ..sources.raw_load import load_raw_tables
from ..sources.tables import marketplace
from .model_results import all_model_predictions, metrics_by_model


def _out(spark: SparkSession, output: str | None, purpose: str) -> str:
    return (output or scratch_path(spark, purpose)).rstrip("/")


def _write(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def raw_tables_load(spark: SparkSession, base: str, output: str | None = None,
                    source_format: str = "parquet") -> DataFrame:
    """Validate and write the nine raw tables; one summary row per table.

    ``source_format``: ``parquet``, or ``text`` for ``<table>.csv`` files.
    """
    out = _out(spark, output, "raw-load")
    return _write(load_raw_tables(spark, base, out, source_format=source_format), f"{out}/summary")


def raw_text_load(spark: SparkSession, extracts: str, output: str | None = None) -> DataFrame:
    """Load the nine raw tables from comma-separated text and return the loaded reviews."""
    out = _out(spark, output, "text-load")
    raw_tables_load(spark, extracts, out, "text")
    return spark.read.parquet(f"{out}/tables/order_reviews")


def table_links_report(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Check every link between the raw tables; writes ``values``, ``dangling`` (with rows affected) and ``report``."""
    out = _out(spark, output, "table-links")
    values = _write(link_values(marketplace(spark, base)), f"{out}/values")
    _write(dangling_values(values), f"{out}/dangling", partition_by="link")
    return _write(links_report(values), f"{out}/report")


def customer_value_forecast(spark: SparkSession, base: str, output: str | None = None, horizon: int = 180) -> DataFrame:
    """Purchases and spend to expect of each customer within ``horizon`` days.

    Writes the fitted ``model`` (one row) and ``forecast``, keyed by person,
    which it returns.
    """
    out = _out(spark, output, "value-forecast")
    m = marketplace(spark, base)
    days = (facts.paid_orders(m.accounts, m.headers, m.payments).groupBy("customer_unique_id", "purchase_date")
            .agg(F.sum("paid_cents").alias("cents")))
    persons = _write(days.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"),
        F.sum("cents").alias("cents")), f"{out}/persons")
    watched = persons.select(
        "customer_unique_id", "purchase_days", "cents", (F.col("purchase_days") - 1).alias("returns"),
        days_between(persons.agg(F.max("last")).scalar(), F.col("first")).cast("long").alias("days_observed"))
    model = purchase_rate.fit_rates(watched)
    _write(spark.createDataFrame([model], "shape double, scale double, rate double"), f"{out}/model")
    forecast = watched.withColumn("expected_purchases", purchase_rate.expected_returns(model, horizon))
    return _write(forecast.select(
        "customer_unique_id", "purchase_days", "days_observed", "expected_purchases",
        (F.col("expected_purchases") * from_cents("cents") / F.col("purchase_days")).alias("expected_spend")), f"{out}/forecast")


def delivery_promise_run(spark: SparkSession, base: str, output: str | None = None, share: float = 0.9,
                         days: int = 180) -> DataFrame:
    """Promise a delivery time that ``share`` of new orders keep, learned from deliveries up to ``days`` before the last purchase.

    Writes the fitted ``model``, ``promises`` per order bought since, and a
    ``summary`` that sets them beside the shop's own estimates. Returns the promises.
    """
    out = _out(spark, output, "delivery-promise")
    m = marketplace(spark, base)
    trips = _write(promises.order_trips(m.headers, m.lines, m.accounts, m.merchants, m.products, m.zip_geo), f"{out}/trips")
    cutoff = F.date_sub(trips.agg(F.max("purchase_date")).scalar(), days)
    model = _write(promises.fit_promises(trips.where(F.col("delivery_date") <= cutoff), share), f"{out}/model")
    found = _write(promises.promise(trips.where(F.col("purchase_date") > cutoff), model)
                   .select("order_id", "promise_days", "shop_days", "actual_days"), f"{out}/promises")
    _write(found.agg(*(f(c).alias(f"{c}_{name}") for c in ("promise_days", "shop_days") for name, f in (
        ("kept", lambda c: F.avg((F.col("actual_days") <= F.col(c)).cast("double"))), ("mean", F.avg)))), f"{out}/summary")
    return found


def customer_rfm_report(spark: SparkSession, base: str, output: str | None = None,
                        method: str = "auto") -> DataFrame:
    """Score persons by RFM and write the table plus its reports.

    Outputs under ``output``: ``rfm_scores`` (keyed by person), ``segments``
    (six sizes), ``repeat_rate``, ``describe`` and ``histogram``.  Returns the
    written scores.
    """
    out = _out(spark, output, "customer-report")
    m = marketplace(spark, base)
    paid = facts.paid_orders(m.accounts, m.headers, m.payments)
    totals = _write(rfm.person_totals(paid), f"{out}/person_totals")
    scored = rfm.score_rfm(rfm.rfm_from_totals(totals), method)
    stored = _write(scored.select(*rfm.RFM_SEGMENTATION_COLUMNS), f"{out}/rfm_scores")
    _write(rfm.customer_segment_counts(stored), f"{out}/segments")
    _write(rfm.repeat_rate(stored), f"{out}/repeat_rate")
    _write(profile.describe(stored, rfm.RFM_METRICS), f"{out}/describe")
    _write(profile.histogram(stored, rfm.RFM_METRICS), f"{out}/histogram")
    return stored


def rfm_clusters(spark: SparkSession, base: str, k: int = 4, seed: int = learners.DEFAULT_SEED,
                 output: str | None = None) -> DataFrame:
    """Group persons by similar recency, frequency and spend; writes ``clusters`` and ``centres``."""
    out = _out(spark, output, "clusters")
    m = marketplace(spark, base)
    totals = _write(rfm.person_totals(facts.paid_orders(m.accounts, m.headers, m.payments)), f"{out}/person_totals")
    found = _write(clusters.rfm_clusters(rfm.rfm_from_totals(totals), k, seed), f"{out}/clusters")
    _write(clusters.cluster_centres(found), f"{out}/centres")
    return found


def seller_scorecard_report(spark: SparkSession, base: str, output: str | None = None,
                            method: str = "auto") -> DataFrame:
    """Score sellers and write the scorecard plus its reports.

    Outputs: ``seller_facts`` (kept rows) and ``negative_dispatch`` (rows
    dropped for negative days), both from one imputed fact table;
    ``scorecard`` (seller_id kept), ``segments`` (three sizes) and
    ``fast_and_top_reviewed``.  Returns the written scorecard.
    """
    out = _out(spark, output, "seller-report")
    m = marketplace(spark, base)
    raw = _write(facts.raw_seller_facts(m.lines, m.headers, m.reviews), f"{out}/raw_seller_facts")
    kept, rejected = sellers.split_seller_facts(raw)
    _write(kept, f"{out}/seller_facts")
    _write(rejected, f"{out}/rejected_seller_facts")
    partials = _write(sellers.seller_partials(raw), f"{out}/seller_partials")
    metrics = sellers.metrics_from_partials(partials)
    card = _write(sellers.score_sellers(metrics, method), f"{out}/scorecard")
    _write(sellers.seller_segment_counts(card), f"{out}/segments")
    _write(sellers.fast_and_top_reviewed(card), f"{out}/fast_and_top_reviewed")
    return card


def purchase_training_set_build(spark: SparkSession, base: str, output: str | None = None,
                                as_of=None, days: int = history.LABEL_WINDOW_DAYS) -> DataFrame:
    """Build labels, features, the labelled set and the split, and write them.

    Outputs: ``labels`` and ``features`` per person, ``location_codes``
    (value -> code per column; a value missing from it takes code k, one past
    the largest), ``labelled`` and ``split`` (partitioned by split, keys kept).
    Returns the written labelled set.
    """
    out = _out(spark, output, "training-set")
    m = marketplace(spark, base)
    rf = facts.review_facts(m.accounts, m.headers, m.reviews, m.payments)
    dates = _write(history.person_dates(rf), f"{out}/person_dates")
    periods = _write(history.periods_from_dates(dates, days), f"{out}/person_periods")
    _write(history.purchase_labels(periods), f"{out}/labels")
    feats = _write(history.feature_table(periods, as_of, keep_text=True), f"{out}/feature_rows")
    _write(history.codes_in(feats), f"{out}/location_codes")
    _write(feats.select(KEY, *history.FEATURE_COLUMNS), f"{out}/features")
    stored = _write(history.labelled_rows(feats), f"{out}/labelled")
    _write(stored, f"{out}/split", partition_by="split")
    return stored


def model_comparison_run(spark: SparkSession, base: str, output: str | None = None,
                         split_path: str | None = None, seed: int = learners.DEFAULT_SEED,
                         max_depth: int = learners.DEFAULT_MAX_DEPTH) -> DataFrame:
    """Reload the written split, fit the four models, write predictions and metrics.

    ``split_path`` is the ``split`` folder written by
    :func:`purchase_training_set_build`; when omitted that job runs first.
    Outputs: ``predictions`` (partitioned by model, keys kept) and
    ``metrics``.  Metrics are computed from the written predictions.
    """
    out = _out(spark, output, "model-run")
    if split_path is None:
        purchase_training_set_build(spark, base, f"{out}/training")
        split_path = f"{out}/training/split"
    data = numeric_features(spark.read.parquet(split_path))
    preds = all_model_predictions(data, seed, max_depth)
    stored = _write(preds, f"{out}/predictions", partition_by="model")
    return _write(metrics_by_model(stored), f"{out}/metrics")
