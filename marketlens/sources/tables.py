"""Readers for the raw marketplace tables.

Every reader takes the folder holding the tables as an argument; one Parquet
file (or folder of files) per table, named ``<table>.parquet``.  Reads use the
declared schema, and projections made later by the operators reach the scan
(``ReadSchema``), so only the named columns are ever decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Marketplace:
    """Lazy handles on the raw tables of one data folder."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def accounts(self) -> DataFrame:
        return self.table("buyer_accounts")

    @property
    def headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @property
    def products(self) -> DataFrame:
        return self.table("catalog_products")

    @property
    def categories(self) -> DataFrame:
        return self.table("category_names")

    @property
    def zip_geo(self) -> DataFrame:
        return self.table("zip_geo")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("order_deliveries")


def marketplace(spark: SparkSession, base: str) -> Marketplace:
    return Marketplace(spark, base)
