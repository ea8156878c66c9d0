"""The eight-order edge-case fixture (made-up orders, people and sellers).

It covers what generated data tends to lack: tied cut points, a person who
moved, times of day across midnight, a split payment, an all-null payment,
an unpaid order, an unreviewed order, a missing carrier date and a negative
dispatch time.  Order ``oN`` belongs to account ``cN``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from marketlens.sources.schemas import SCHEMAS


def ts(text: str | None):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


# order, person, city, state, purchased, to carrier
ORDERS = [
    ("o1", "u1", "sao paulo", "SP", "2017-12-01 23:50", "2017-12-02 00:10"),
    ("o2", "u1", "recife", "PE", "2018-03-03 10:00", "2018-03-03 18:00"),
    ("o3", "u1", "recife", "PE", "2018-08-30 09:00", "2018-09-04 09:00"),
    ("o4", "u2", "belem", "PA", "2018-01-01 12:00", None),
    ("o5", "u3", "sao paulo", "SP", "2018-03-04 08:00", "2018-03-01 08:00"),
    ("o6", "u4", "curitiba", "PR", "2018-02-01 12:00", "2018-02-03 12:00"),
    ("o7", "u5", "curitiba", "PR", "2018-09-15 12:00", "2018-09-23 12:00"),
    ("o8", "u6", "sao paulo", "SP", "2017-06-01 12:00", "2017-06-03 12:00"),
]
# order -> payment values (None is a null value; absent means no payment row)
PAYMENTS = {"o1": [60.0, 40.0], "o2": [50.0], "o3": [30.0], "o4": [200.0], "o5": [80.0],
            "o6": [20.0], "o8": [None]}
REVIEWS = {"o1": [5], "o2": [4, 2], "o3": [5], "o4": [1], "o5": [3], "o7": [4], "o8": [5]}
ITEMS = {"o1": [("s1", 45.0), ("s1", 45.0)], "o2": [("s2", 40.0)], "o3": [("s1", 25.0)],
         "o4": [("s3", 180.0)], "o5": [("s2", 70.0)], "o6": [("s3", 15.0)], "o7": [("s4", 10.0)],
         "o8": [("s4", 12.0)]}


def write_fixture(spark: SparkSession, base: str) -> str:
    """Write the fixture as ``<table>.parquet`` folders under ``base``."""
    accounts = [(f"c{o[1:]}", person, "01000", city, state) for o, person, city, state, _, _ in ORDERS]
    headers = [(o, f"c{o[1:]}", "delivered", ts(p), ts(p), ts(c), None, ts(p)) for o, _, _, _, p, c in ORDERS]
    payments = [(o, i + 1, "credit_card", 1, v) for o, vals in PAYMENTS.items() for i, v in enumerate(vals)]
    reviews = [(f"r{o}{i}", o, s, None, None, ts("2018-09-30 00:00"), ts("2018-09-30 00:00"))
               for o, scores in REVIEWS.items() for i, s in enumerate(scores)]
    lines = [(o, i + 1, f"p{o}", seller, ts("2018-01-01 00:00"), price, 5.0)
             for o, items in ITEMS.items() for i, (seller, price) in enumerate(items)]
    data = {"buyer_accounts": accounts, "order_headers": headers, "order_payments": payments,
            "order_reviews": reviews, "order_lines": lines,
            "merchants": [("s1", "01000", "sao paulo", "SP")],
            "catalog_products": [(f"p{o}", "cat", 10, 10, 1, 100, 10, 10, 10) for o in ITEMS],
            "category_names": [("cat", "category")],
            "zip_geo": [("01000", -23.5, -46.6, "sao paulo", "SP")]}
    for name, rows in data.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(base, f"{name}.parquet"))
    return base
