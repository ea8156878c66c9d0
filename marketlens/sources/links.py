"""Check that the ids in one raw table are found in the table that they point to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import Marketplace

#: Linking column -> table and column that must know its values.
LINKS = {
    "order_headers.customer_id": "buyer_accounts.customer_id",
    "order_lines.order_id": "order_headers.order_id",
    "order_payments.order_id": "order_headers.order_id",
    "order_reviews.order_id": "order_headers.order_id",
    "order_lines.seller_id": "merchants.seller_id",
    "order_lines.product_id": "catalog_products.product_id",
    "catalog_products.product_category_name": "category_names.product_category_name",
    "buyer_accounts.customer_zip_code_prefix": "zip_geo.geolocation_zip_code_prefix",
    "merchants.seller_zip_code_prefix": "zip_geo.geolocation_zip_code_prefix",
}


def link_values(tables: Marketplace) -> DataFrame:
    """``link, value, linking_rows, known`` per link and distinct value on either side; unknown values are null.

    Each table is read once, whatever the number of its links, and counted
    before the shuffle, so a value that fills most rows costs one row a task.
    """
    sides: dict[str, list] = {}
    for link, target in LINKS.items():
        for side, known in ((link, False), (target, True)):
            table, column = side.split(".")
            sides.setdefault(table, []).append(F.struct(
                F.lit(link).alias("link"), F.col(column).alias("value"), F.lit(known).alias("known")))
    rows = reduce(DataFrame.unionAll, [tables.table(table).select(F.inline(F.array(*found))) for table, found in sides.items()])
    return rows.groupBy("link", "value").agg(F.count_if(~F.col("known")).alias("linking_rows"), F.max("known").alias("known"))


def dangling_values(values: DataFrame) -> DataFrame:
    """``link, value, linking_rows`` of the values that the target lacks."""
    return values.where("value is not null and not known").select("link", "value", "linking_rows")


def links_report(values: DataFrame) -> DataFrame:
    """One row per link, those without rows included: what would get lost in a join, on either side."""
    def total(condition: str) -> Column:
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("linking_rows"))), F.lit(0))

    dangling = "value is not null and not known"
    links = values.sparkSession.createDataFrame(list(LINKS.items()), "link string, target string")
    return (links.join(values, "link", "left").groupBy("link", F.split_part("target", F.lit("."), F.lit(1)).alias("target")).agg(
        total("true").alias("linking_rows"), total("value is null").alias("null_rows"), total(dangling).alias("dangling_rows"),
        F.count_if(F.expr(dangling)).alias("dangling_keys"),
        F.count_if(F.expr("value is not null and known and linking_rows = 0")).alias("unused_keys")))
