"""Places of buyers and sellers: clean names, coordinates and distances."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.dates import day_of, days_between
from .delivery import order_columns

EARTH_RADIUS_KM = 6371.0


def clean_zip(zip_prefix: str) -> Column:
    """Trimmed, and filled up with leading zeros to five characters."""
    text = F.trim(zip_prefix)
    return F.when(F.char_length(text) < 5, F.lpad(text, 5, "0")).otherwise(text)


@F.pandas_udf(StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Letters without the marks that canonical decomposition parts from them."""
    plain = {name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
             for name in names.dropna().unique()}
    return names.map(plain)


def clean_city(city: str) -> Column:
    """Without accents, lower-cased, with single blanks between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(without_accents(city)), r"(?U)\s+", " "))


def places(zip_geo: DataFrame) -> DataFrame:
    """``zip_prefix, city, state``: the most frequent clean names of each prefix, the smaller on ties."""
    named = zip_geo.select(clean_zip("geolocation_zip_code_prefix").alias("zip_prefix"),
                           clean_city("geolocation_city").alias("city"), F.upper(F.trim("geolocation_state")).alias("state"))
    counts = named.groupBy("zip_prefix", "city", "state").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("n"), "city", "state"))
    return counts.groupBy("zip_prefix").agg(best.alias("best")).select("zip_prefix", "best.city", "best.state")


def clean_locations(accounts: DataFrame, merchants: DataFrame, zip_geo: DataFrame) -> DataFrame:
    """``kind, id, zip_prefix, city, state, matched`` per account and merchant row.

    Names come from the zip prefix where ``zip_geo`` knows it, else from the
    row itself. Prefixes are few by nature, so the planner can broadcast them.
    """
    def rows(table: DataFrame, kind: str, key: str, who: str) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), clean_zip(f"{who}_zip_code_prefix").alias("zip_prefix"),
                            F.col(f"{who}_city").alias("own_city"), F.col(f"{who}_state").alias("own_state"))

    everyone = rows(accounts, "buyer", "customer_id", "customer").unionAll(rows(merchants, "seller", "seller_id", "seller"))
    known = places(zip_geo).withColumn("found", F.lit(True))
    matched = F.col("found").isNotNull()
    return everyone.withColumn("own_city", clean_city("own_city")).join(known, "zip_prefix", "left").select(
        "kind", "id", "zip_prefix",
        F.when(matched, F.col("city")).otherwise(F.col("own_city")).alias("city"),
        F.when(matched, F.col("state")).otherwise(F.upper(F.trim("own_state"))).alias("state"),
        matched.alias("matched"))


def zip_points(zip_geo: DataFrame) -> DataFrame:
    """``zip_prefix, lat, lng``: the mean of all points of each prefix."""
    return zip_geo.groupBy(clean_zip("geolocation_zip_code_prefix").alias("zip_prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Haversine distance between two points in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    chord = (F.pow(F.sin((b - a) / 2), 2)
             + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def line_distances(lines: DataFrame, headers: DataFrame, accounts: DataFrame, merchants: DataFrame,
                   zip_geo: DataFrame) -> DataFrame:
    """``order_id, order_item_id, distance_km, dispatch_days`` per order line; unknown values are null.

    Coordinates are attached to accounts and merchants before the join with
    the much larger lines.
    """
    points = zip_points(zip_geo)

    def located(table: DataFrame, key: str, who: str) -> DataFrame:
        return (table.select(key, clean_zip(f"{who}_zip_code_prefix").alias("zip_prefix")).join(points, "zip_prefix")
                .select(key, F.col("lat").alias(f"{who}_lat"), F.col("lng").alias(f"{who}_lng")))

    orders = (order_columns(headers, "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date")
              .join(located(accounts, "customer_id", "customer"), "customer_id", "left"))
    return (lines.select("order_id", "order_item_id", "seller_id").join(orders, "order_id", "left")
            .join(located(merchants, "seller_id", "seller"), "seller_id", "left")
            .select("order_id", "order_item_id",
                    great_circle_km("customer_lat", "customer_lng", "seller_lat", "seller_lng").alias("distance_km"),
                    days_between(day_of("order_delivered_carrier_date"), day_of("order_purchase_timestamp")).alias("dispatch_days")))


def with_correlation(distances: DataFrame) -> DataFrame:
    """Add the correlation of distance and dispatch days over the lines where both are known."""
    x, y = F.col("distance_km"), F.col("dispatch_days").cast("double")
    known = distances.where(x.isNotNull() & y.isNotNull())
    spread = F.stddev_pop(x) * F.stddev_pop(y)
    return distances.withColumn("distance_dispatch_corr", known.agg(F.try_divide(F.covar_pop(x, y), spread)).scalar())
