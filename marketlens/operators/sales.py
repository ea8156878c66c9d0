"""Sales in every slice of month, buyer state and product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day_of
from ..functions.money import from_cents, to_cents
from .delivery import order_columns

SLICES = ("purchase_month", "customer_state", "product_category_name")


def order_category_sales(lines: DataFrame, headers: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order and category in it, with month, state, person and sums.

    ``leads`` is 1 in one row of each order and 0 in its others, so that adding
    it up counts orders where categories are not told apart.
    """
    buyers = accounts.select("customer_id", "customer_unique_id", F.upper(F.trim("customer_state")).alias("customer_state"))
    orders = (order_columns(headers, "customer_id", "order_purchase_timestamp").join(buyers, "customer_id", "left")
              .select("order_id", "customer_unique_id", "customer_state",
                      F.trunc(day_of("order_purchase_timestamp"), "month").alias("purchase_month")))
    sales = (lines.select("order_id", "product_id", to_cents("price").alias("price"), to_cents("freight_value").alias("freight"))
             .join(products.select("product_id", "product_category_name"), "product_id", "left")
             .groupBy("order_id", "product_category_name")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight").alias("freight")))
    place = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category_name"))
    return sales.withColumn("leads", (place == 1).cast("int")).join(orders, "order_id", "left")


def sales_summary(sales: DataFrame) -> DataFrame:
    """All eight ways to group by ``SLICES``; ``by_*`` tell a subtotal from the group of unknown values.

    Orders and persons are counted in each slice, since adding up smaller
    slices would count some of them twice.
    """
    grouped = {c: F.grouping(c) == 0 for c in SLICES}
    orders = F.when(grouped["product_category_name"], F.count(F.lit(1))).otherwise(F.sum("leads"))
    return sales.cube(*SLICES).agg(
        grouped["purchase_month"].alias("by_month"), grouped["customer_state"].alias("by_state"),
        grouped["product_category_name"].alias("by_category"), F.sum("lines").alias("lines"), orders.alias("orders"),
        F.count_distinct("customer_unique_id").alias("persons"), from_cents(F.sum("price")).alias("revenue"),
        from_cents(F.sum("freight")).alias("freight"),
    ).select("by_month", "by_state", "by_category", *SLICES, "lines", "orders", "persons", "revenue", "freight")
