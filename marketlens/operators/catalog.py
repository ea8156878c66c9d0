"""Catalogue and data-quality views: category sales, multi-review orders,
approximate distinct counts, table-wide anchor dates and result previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import from_cents, to_cents


def category_sales_translated(lines: DataFrame, products: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Sales per stored category name, with its English name.

    Products grow with the data and are joined by shuffle.  Sales are reduced
    to one row per category before the lookup is joined, so that join is small
    on both sides; no broadcast is forced, and the planner broadcasts a side
    only when its measured size is under the broadcast threshold.  Lines of
    unknown products or products without category form the null group.
    """
    named = (lines.select("order_id", "seller_id", "product_id",
                          to_cents("price").alias("price_cents"),
                          to_cents("freight_value").alias("freight_cents"))
             .join(products.select("product_id", "product_category_name"), "product_id", "left"))
    per_category = named.groupBy("product_category_name").agg(
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("freight_cents").alias("freight_cents"))
    lookup = categories.select("product_category_name", "product_category_name_english")
    return (per_category.join(lookup, "product_category_name", "left")
            .select("product_category_name", "product_category_name_english",
                    F.col("lines").cast("long"), F.col("orders").cast("long"),
                    F.col("sellers").cast("long"),
                    from_cents(F.coalesce("price_cents", F.lit(0))).alias("revenue"),
                    from_cents(F.coalesce("freight_cents", F.lit(0))).alias("freight")))


def category_review_scores(lines: DataFrame, products: DataFrame, categories: DataFrame,
                           reviews: DataFrame) -> DataFrame:
    """Review rows, reviewed orders and mean review score per stored category.

    The grain is the one sellers are scored on: every order line paired with
    every review row of its order.  That product is never built: reviews are
    reduced to one row per order (rows, scored rows, score sum) and lines to
    one row per (order, category), and the join multiplies the counts, which
    is exact for integer scores.  Both reductions are partial aggregates, so
    an order with many lines or reviews costs one row per task before the
    shuffle.  Lines of unknown products or products without category form
    the null group; orders without reviews do not count.
    """
    per_order = reviews.groupBy("order_id").agg(
        F.count("*").alias("r_rows"), F.count("review_score").alias("r_scored"),
        F.sum(F.col("review_score").cast("long")).alias("r_sum"))
    per_line = (lines.select("order_id", "product_id")
                .join(products.select("product_id", "product_category_name"), "product_id", "left")
                .groupBy("order_id", "product_category_name").agg(F.count("*").alias("l_rows")))
    pairs = per_line.join(per_order, "order_id")
    per_category = pairs.groupBy("product_category_name").agg(
        F.sum(F.col("l_rows") * F.col("r_rows")).alias("review_rows"),
        F.count("*").alias("reviewed_orders"),
        F.sum(F.col("l_rows") * F.col("r_scored")).alias("scored_rows"),
        F.sum(F.col("l_rows") * F.col("r_sum")).alias("score_sum"))
    lookup = categories.select("product_category_name", "product_category_name_english")
    return (per_category.join(lookup, "product_category_name", "left")
            .select("product_category_name", "product_category_name_english",
                    F.col("review_rows").cast("long"), F.col("reviewed_orders").cast("long"),
                    (F.col("score_sum").cast("double") / F.col("scored_rows")).alias("avg_review")))


def multi_review_orders(reviews: DataFrame) -> DataFrame:
    """Orders with two or more review rows."""
    return (reviews.groupBy("order_id")
            .agg(F.count("*").alias("review_rows"),
                 F.count_distinct("review_id").alias("distinct_reviews"),
                 F.min("review_score").alias("min_score"),
                 F.max("review_score").alias("max_score"))
            .where(F.col("review_rows") >= 2)
            .select("order_id", F.col("review_rows").cast("long"),
                    F.col("distinct_reviews").cast("long"),
                    F.col("min_score").cast("long"), F.col("max_score").cast("long")))


def distinct_persons_approx(accounts: DataFrame, headers: DataFrame, payments: DataFrame,
                            lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of persons, buying persons, sellers and products.

    Each estimate is one partial aggregate of fixed-size sketches (no shuffle
    of the values themselves).
    """
    spark = accounts.sparkSession
    paid_ids = payments.select("order_id").distinct()
    buyers = (headers.select("order_id", "customer_id").join(paid_ids, "order_id", "left_semi")
              .join(accounts.select("customer_id", "customer_unique_id"), "customer_id"))
    row = spark.range(1).select(
        accounts.agg(F.approx_count_distinct("customer_unique_id", rsd)).scalar().alias("account_persons"),
        buyers.agg(F.approx_count_distinct("customer_unique_id", rsd)).scalar().alias("buying_persons"),
        lines.agg(F.approx_count_distinct("seller_id", rsd)).scalar().alias("sellers"),
        lines.agg(F.approx_count_distinct("product_id", rsd)).scalar().alias("products"))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("estimate"))
        for m in ("account_persons", "buying_persons", "sellers", "products")])))


def key_preview(df: DataFrame, key: str, name: str, n: int = 5) -> DataFrame:
    """First ``n`` keys in ascending code-point order: ``result, position, key_value``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its n
    smallest, one task merges them), so it never sorts the whole table.
    """
    top = df.select(F.col(key).cast("string").alias("key_value")).orderBy("key_value").limit(n)
    return top.select(F.lit(name).alias("result"),
                      F.row_number().over(Window.orderBy("key_value")).cast("int").alias("position"),
                      "key_value")


def result_preview(parts: Sequence[tuple[str, DataFrame, str]], n: int = 5) -> DataFrame:
    out = None
    for name, df, key in parts:
        p = key_preview(df, key, name, n)
        out = p if out is None else out.unionByName(p)
    return out


def global_date_stats(paid: DataFrame, dates: DataFrame, mean_dispatch_days: Column,
                      days: int = 180) -> DataFrame:
    """One row of table-wide anchors, each a scalar subquery.

    ``dates`` is the per-(person, date) review-fact table.
    """
    spark = paid.sparkSession
    anchor = paid.agg(F.max("purchase_date")).scalar()
    last = dates.agg(F.max("purchase_date")).scalar()
    cutoff = F.date_sub(last, days)
    hist_last = dates.agg(F.max(F.when(F.col("purchase_date") <= cutoff,
                                       F.col("purchase_date")))).scalar()
    return spark.range(1).select(
        anchor.alias("rfm_anchor_date"), last.alias("review_fact_last_date"),
        cutoff.alias("cutoff_date"), hist_last.alias("history_last_date"),
        mean_dispatch_days.alias("mean_days_to_del"))

