"""Delivery against promise: delays that buyers see, deadlines that sellers miss.

Header rows may be copies of one order, so each order's dates are taken once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_of, days_between


def order_columns(headers: DataFrame, *columns: str) -> DataFrame:
    """One row per order id with ``columns``, the same in all copies of an order."""
    return (headers.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(*[F.max(c).alias(c) for c in columns]))


def delivered_orders(headers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per delivered order: ``delay_days`` (late is positive), its reviews and the sum of their scores."""
    dates = order_columns(headers, "order_delivered_customer_date", "order_estimated_delivery_date")
    orders = dates.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", days_between(day_of("order_delivered_customer_date"),
                                 day_of("order_estimated_delivery_date")).alias("delay_days"))
    scores = (reviews.groupBy("order_id", "review_id").agg(F.max("review_score").alias("score"))
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.count("score").alias("scored"),
                                       F.sum("score").alias("score_sum")))
    return orders.join(scores, "order_id", "left").fillna(0, ["reviews", "scored", "score_sum"])


def order_delivery_delay(delivered: DataFrame) -> DataFrame:
    """Each delivered order beside the mean review score of all orders with the same delay.

    There are few distinct delays, so scores are summed by delay first and
    joined back, instead of bringing all orders of one delay together.
    """
    def mean(total: str, n: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))

    by_delay = (delivered.groupBy("delay_days").agg(F.sum("score_sum").alias("all_sum"), F.sum("scored").alias("all_n"))
                .select(F.col("delay_days").alias("_delay"), mean("all_sum", "all_n").alias("avg_review_at_delay")))
    return delivered.join(by_delay, F.col("delay_days").eqNullSafe(F.col("_delay")), "left").select(
        "order_id", "delay_days", "reviews", mean("score_sum", "scored").alias("avg_review"), "avg_review_at_delay")


def seller_deadline_report(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Per seller: lines handed over after their shipping limit, and lines that reached the buyer late."""
    carrier, customer = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    dates = order_columns(headers, "order_delivered_carrier_date", "order_delivered_customer_date",
                          "order_estimated_delivery_date")
    counts = (lines.select("order_id", "seller_id", "shipping_limit_date").join(dates, "order_id", "left")
              .groupBy("seller_id").agg(
                  F.count(F.lit(1)).alias("lines"),
                  F.count(carrier).alias("handed_over"),
                  F.count_if(carrier > F.col("shipping_limit_date")).alias("late_handover"),
                  F.count(customer).alias("delivered"),
                  F.count_if(day_of(customer) > day_of("order_estimated_delivery_date")).alias("late_delivery")))
    return counts.select(
        "seller_id", "lines", "handed_over", "late_handover",
        F.try_divide("late_handover", "handed_over").cast("double").alias("late_handover_share"),
        "delivered", "late_delivery",
        F.try_divide("late_delivery", "delivered").cast("double").alias("late_delivery_share"))
