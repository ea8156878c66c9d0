"""The three fact tables every result is built from.

* paid orders   - order header rows with an account and at least one payment
                  row, each carrying the order's paid total (customer side);
* review facts  - paid orders times their reviews (training-set side);
* seller facts  - order lines times order header rows times reviews (seller side).

Joins follow the data's grain: payments are reduced to one row per order
*before* joining (map-side partial aggregation, so a shuffle of one small row
per order instead of every payment row), and joins that share ``order_id`` are
chained so the planner keeps one hash partitioning for all of them.  Null keys
never match.  Repeated header rows are copies of one order and count again, as
the source data defines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_of, days_between
from ..functions.money import from_cents, sum_cents, to_cents


def order_paid_totals(payments: DataFrame) -> DataFrame:
    """``order_id, paid_cents, payment_rows`` per distinct order id of the payments.

    ``paid_cents`` sums the non-null values of all rows (repeated rows count
    each time) and is 0 when every value is null.
    """
    return (payments.groupBy("order_id")
            .agg(sum_cents("payment_value").alias("paid_cents"),
                 F.count("*").alias("payment_rows")))


def order_paid_total(payments: DataFrame) -> DataFrame:
    """``order_id, paid_total`` (double) per distinct order id of the payments."""
    return order_paid_totals(payments).select(
        "order_id", from_cents("paid_cents").alias("paid_total"))


def paid_orders(accounts: DataFrame, headers: DataFrame, payments: DataFrame,
                with_location: bool = False) -> DataFrame:
    """One row per order header row that has an account and a payment row.

    Columns: ``order_id, customer_id, customer_unique_id, purchase_date,
    paid_cents`` (plus ``customer_city, customer_state`` when asked).
    """
    account_cols = ["customer_id", "customer_unique_id"]
    if with_location:
        account_cols += ["customer_city", "customer_state"]
    orders = headers.select("order_id", "customer_id",
                            day_of("order_purchase_timestamp").alias("purchase_date"))
    paid = order_paid_totals(payments).select("order_id", "paid_cents")
    return (orders.join(accounts.select(*account_cols), "customer_id")
            .join(paid, "order_id"))


def customer_order_facts(accounts: DataFrame, headers: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, customer_unique_id, purchase_date, paid_total`` per paid order row."""
    return paid_orders(accounts, headers, payments).select(
        "order_id", "customer_unique_id", "purchase_date",
        from_cents("paid_cents").alias("paid_total"))


def review_facts(accounts: DataFrame, headers: DataFrame, reviews: DataFrame,
                 payments: DataFrame) -> DataFrame:
    """Paid orders times each review of the order.

    Columns: ``order_id, customer_unique_id, customer_city, customer_state,
    purchase_date, review_score, paid_cents``.
    """
    base = paid_orders(accounts, headers, payments, with_location=True)
    return (base.join(reviews.select("order_id", "review_score"), "order_id")
            .select("order_id", "customer_unique_id", "customer_city", "customer_state",
                    "purchase_date", "review_score", "paid_cents"))


def latest_review_fact_date(accounts: DataFrame, headers: DataFrame, reviews: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """One row, ``last_date``: the latest purchase date of the review facts, without building them."""
    orders = headers.select("order_id", "customer_id", day_of("order_purchase_timestamp").alias("purchase_date"))
    return (orders.join(payments.select("order_id"), "order_id", "left_semi")
            .join(reviews.select("order_id"), "order_id", "left_semi")
            .join(accounts.select("customer_id"), "customer_id", "left_semi")
            .agg(F.max("purchase_date").alias("last_date")))


def order_review_facts(accounts: DataFrame, headers: DataFrame, reviews: DataFrame,
                       payments: DataFrame) -> DataFrame:
    """Review facts with the paid total as a double, for reporting."""
    return review_facts(accounts, headers, reviews, payments).select(
        "order_id", "customer_unique_id", "customer_city", "customer_state",
        "purchase_date", "review_score", from_cents("paid_cents").alias("paid_total"))


def order_dispatch_days(headers: DataFrame) -> DataFrame:
    """Per header row: purchase date, carrier date and the days between them."""
    purchase = day_of("order_purchase_timestamp")
    carrier = day_of("order_delivered_carrier_date")
    return headers.select(
        "order_id", purchase.alias("purchase_date"), carrier.alias("carrier_date"),
        days_between(carrier, purchase).alias("dispatch_days"))


def raw_seller_facts(lines: DataFrame, headers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order lines x header rows x reviews on ``order_id``, before imputation.

    Columns: ``order_id, seller_id, price, price_cents, review_score, days``
    where ``days`` is carrier date minus purchase date (null when the carrier
    date is unknown).  All three inputs are hash-partitioned once on
    ``order_id``; the second join reuses that partitioning.
    """
    orders = headers.select(
        "order_id",
        days_between(day_of("order_delivered_carrier_date"),
                     day_of("order_purchase_timestamp")).alias("days"))
    return (lines.select("order_id", "seller_id", "price")
            .join(orders, "order_id")
            .join(reviews.select("order_id", "review_score"), "order_id")
            .select("order_id", "seller_id", "price", to_cents("price").alias("price_cents"),
                    "review_score", "days"))
