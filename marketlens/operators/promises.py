"""Delivery promises: within how many days all but a few orders arrive.

Past orders are sorted into cells by what is known at purchase: how far the
goods travel and how much they weigh. An order gets the promise of the finest
cell around it that holds enough deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day_of, days_between
from .delivery import order_columns
from .places import line_distances

#: Sets of cells from coarse to fine; the first holds all orders.
LEVELS = ((), ("distance_band",), ("distance_band", "weight_band"))
BANDS = LEVELS[-1]


def band(amount: Column | str, unit: float) -> Column:
    """Number of the band that an amount lies in; from two units on, each is about 1.4 times as wide as the last."""
    # Rounded, since means of coordinates may differ in their last bits from run to run.
    return F.floor(2 * F.log2(1 + F.round(amount, 3) / unit)).cast("int")


def order_trips(headers: DataFrame, lines: DataFrame, accounts: DataFrame, merchants: DataFrame,
                products: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """One row per order: purchase, promised and actual day of delivery, and its bands (null where unknown).

    An order travels as far as its farthest line, and weighs what all lines do.
    """
    distances = line_distances(lines, headers, accounts, merchants, zip_geo).groupBy("order_id").agg(F.max("distance_km").alias("km"))
    weights = (lines.select("order_id", "product_id").join(products.select("product_id", "product_weight_g"), "product_id")
               .groupBy("order_id").agg(F.sum("product_weight_g").alias("grams")))
    dates = order_columns(headers, "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date")
    bought = day_of("order_purchase_timestamp")
    return dates.join(distances, "order_id", "left").join(weights, "order_id", "left").select(
        "order_id", bought.alias("purchase_date"), day_of("order_delivered_customer_date").alias("delivery_date"),
        days_between(day_of("order_estimated_delivery_date"), bought).alias("shop_days"),
        days_between(day_of("order_delivered_customer_date"), bought).alias("actual_days"),
        band("km", 50).alias("distance_band"), band("grams", 500).alias("weight_band"))


def fit_promises(delivered: DataFrame, share: float, least_orders: int = 300) -> DataFrame:
    """``level, distance_band, weight_band, orders, promise_days`` per cell with at least ``least_orders``.

    ``promise_days`` is the fewest days within which ``share`` of the cell's
    orders arrived. Orders are counted by day before cells are put together,
    so the sorted rows are few whatever the number of orders.
    """
    days = delivered.where("actual_days is not null").groupBy(*BANDS, "actual_days").agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*(F.struct(F.lit(i).alias("level"), *(
        (F.col(b) if b in level else F.lit(None).cast("int")).alias(b) for b in BANDS)) for i, level in enumerate(LEVELS)))
    cell = ["level", *BANDS]
    by_day = days.select("actual_days", "n", F.inline(cells)).groupBy(*cell, "actual_days").agg(F.sum("n").alias("n"))
    arrived = by_day.withColumn("arrived", F.sum("n").over(Window.partitionBy(*cell).orderBy("actual_days"))) \
                    .withColumn("orders", F.sum("n").over(Window.partitionBy(*cell)))
    return (arrived.where((F.col("arrived") >= share * F.col("orders")) & ((F.col("orders") >= least_orders) | (F.col("level") == 0)))
            .groupBy(*cell, "orders").agg(F.min("actual_days").alias("promise_days")))


def promise(orders: DataFrame, model: DataFrame) -> DataFrame:
    """``orders`` with ``promise_days`` from the finest cell that ``model`` has for them."""
    found = []
    for i, level in enumerate(LEVELS):
        cells = model.where(F.col("level") == i)
        name = f"_promise{i}"
        found.insert(0, name)
        if not level:
            orders = orders.withColumn(name, cells.agg(F.max("promise_days")).scalar())
            continue
        keys = cells.select(*(F.col(b).alias(f"_{b}{i}") for b in level), F.col("promise_days").alias(name))
        match = [F.col(b).eqNullSafe(F.col(f"_{b}{i}")) for b in level]
        orders = orders.join(F.broadcast(keys), match, "left").drop(*(f"_{b}{i}" for b in level))  # a few hundred cells at most
    return orders.withColumn("promise_days", F.coalesce(*found)).drop(*found)
