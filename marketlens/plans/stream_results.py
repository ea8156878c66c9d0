"""Incremental results as functions of ``(spark, base)``.

Streams read the raw table files with Structured Streaming
(``trigger(availableNow=True)``: everything available, in as many
micro-batches as the source limits allow, then stop).  State, checkpoints and
keyed tables go to a fresh folder under the session's checkpoint folder unless
``state`` is given; rerunning with the same ``state`` resumes from the
checkpoint without counting a row twice.

Upserts take the rows in one of two ways; use the same one for all runs on a
``state``.  Without ``delivery``, the folder holds all rows so far: they are
split by the calendar quarter of their own date, and quarters that late rows
have changed are computed anew.  With ``delivery``, a name, the folder holds
only the rows that this delivery adds, whatever their dates; a delivery that
is repeated adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import marketplace, table_path
from ..streaming import incremental as inc


def _state(spark: SparkSession, state: str | None, purpose: str) -> str:
    return (state or scratch_path(spark, purpose)).rstrip("/")


def name_batches(df: DataFrame, ts_column: str, delivery: str | None = None) -> DataFrame:
    """``df`` with a column ``batch``: ``delivery``, or else the quarter of ``ts_column``."""
    quarter = F.concat_ws("-", F.year(ts_column), F.quarter(ts_column))  # empty for rows without a date
    return df.withColumn("batch", quarter if delivery is None else F.lit(delivery))


def order_paid_total_stream(spark: SparkSession, base: str, state: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    root = _state(spark, state, "paid-total-stream")
    payments = inc.file_stream(spark, "order_payments", table_path(base, "order_payments"), max_files)
    return inc.stream_order_paid_totals(spark, payments, f"{root}/table", f"{root}/checkpoint")


def seller_metrics_stream(spark: SparkSession, base: str, state: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    root = _state(spark, state, "seller-stream")
    m = marketplace(spark, base)
    lines = inc.file_stream(spark, "order_lines", table_path(base, "order_lines"), max_files)
    return inc.stream_seller_sums(spark, lines, m.headers, m.reviews, f"{root}/table",
                                  f"{root}/checkpoint")


def customer_rfm_stream(spark: SparkSession, base: str, state: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    root = _state(spark, state, "customer-stream")
    m = marketplace(spark, base)
    headers = inc.file_stream(spark, "order_headers", table_path(base, "order_headers"), max_files)
    payments = inc.file_stream(spark, "order_payments", table_path(base, "order_payments"), max_files)
    return inc.stream_person_totals(spark, headers, payments, m.accounts, f"{root}/state",
                                    f"{root}/checkpoint")


def customer_rfm_upsert(spark: SparkSession, base: str, state: str | None = None,
                        delivery: str | None = None) -> DataFrame:
    root = _state(spark, state, "customer-upsert")
    m = marketplace(spark, base)
    headers = name_batches(m.headers, "order_purchase_timestamp", delivery)
    return inc.upsert_person_totals(spark, f"{root}/table", headers, m.accounts, m.payments)


def customer_rfm_upsert_deliveries(spark: SparkSession, base: str, state: str | None = None,
                                   only: list[str] | None = None) -> DataFrame:
    """Merge orders that come as deliveries, all in the folder or those named in ``only``.

    A delivery counts once, however often it is sent or merged, and its orders
    count whatever their dates.
    """
    root = _state(spark, state, "customer-deliveries")
    m = marketplace(spark, base)
    sent = m.deliveries if only is None else m.deliveries.where(F.col("delivery_id").isin(only))
    orders = sent.dropDuplicates(["delivery_id", "delivery_row"]).withColumnRenamed("delivery_id", "batch")
    return inc.upsert_person_totals(spark, f"{root}/table", orders, m.accounts, m.payments)


def seller_metrics_upsert(spark: SparkSession, base: str, state: str | None = None,
                          delivery: str | None = None) -> DataFrame:
    root = _state(spark, state, "seller-upsert")
    m = marketplace(spark, base)
    lines = name_batches(m.lines, "shipping_limit_date", delivery)
    return inc.upsert_seller_sums(spark, f"{root}/table", lines, m.headers, m.reviews)
