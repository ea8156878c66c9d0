"""Category translation lookup, as a table or as delimited text.

The text form may start with a UTF-8 byte-order mark and may lack a newline
after its last row.  It is read by header with every column as text (no type
inference), the mark is stripped from the column names, and values are kept
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS

BOM = "﻿"
LOOKUP_COLUMNS = ("product_category_name", "product_category_name_english")


def strip_bom_columns(df: DataFrame) -> DataFrame:
    """Rename columns whose name carries a byte-order mark."""
    return df.toDF(*[c.replace(BOM, "") for c in df.columns])


def read_delimited_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header-bound, all-text read of a delimited file, byte-order mark removed.

    Quoted values keep their line breaks, and an empty value is null. A file
    is read by one task, so large extracts should come as several files.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
          .option("inferSchema", False).option("multiLine", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE")
          .csv(path))
    df = strip_bom_columns(df)
    first = df.columns[0]
    # a mark that survived inside the first value of the first row
    df = df.withColumn(first, F.regexp_replace(F.col(first), f"^{BOM}", ""))
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])


def read_category_lookup(spark: SparkSession, path: str) -> DataFrame:
    """``product_category_name, product_category_name_english`` from Parquet or text."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS["category_names"]).parquet(path).select(*LOOKUP_COLUMNS)
    return read_delimited_text(spark, path).select(*LOOKUP_COLUMNS)
