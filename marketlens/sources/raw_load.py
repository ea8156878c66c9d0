"""Load the raw inputs with declared schemas, quarantine bad rows, write tables.

A row is bad when its first column (the table's key) is null or blank, or when
a value cannot be read as its declared type.  Good rows are written unchanged;
bad rows go to a quarantine table with the table name, the raw row as JSON
and the reason.  Outputs are written in overwrite mode, so a rerun after a
stop replaces them instead of appending a second copy.

Inputs may be Parquet or delimited text with a header (every column read as
text; the lookup's byte-order mark is stripped from the header). Columns that
are not stored with their declared type are converted with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .lookup import read_delimited_text
from .schemas import SCHEMAS, TABLE_NAMES
from .tables import table_path


def validate(df: DataFrame, schema: StructType) -> DataFrame:
    """Typed rows with ``__bad`` (bool), ``__reason`` and ``__record`` columns.

    A column stored with another type than declared, as all those of text
    files are, is converted value by value; a column that is missing is null.
    """
    columns, failed = [], F.lit(False)
    for field in schema.fields:
        if field.name not in df.columns:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        stored = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            columns.append(stored)
            continue
        value = stored.try_cast(field.dataType)
        failed = failed | (stored.isNotNull() & (F.trim(stored.cast("string")) != "") & value.isNull())
        columns.append(value.alias(field.name))
    key = schema.fields[0].name
    missing_key = F.col(key).isNull() | (F.trim(F.col(key).cast("string")) == "")
    reason = F.when(missing_key, F.lit("missing key")).when(F.col("__type_error"), F.lit("type error"))
    return (df.select(*columns, failed.alias("__type_error"), F.to_json(F.struct("*")).alias("__record"))
            .withColumn("__reason", reason).withColumn("__bad", reason.isNotNull()))


def read_raw(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    """The rows as they are stored: typed for Parquet, all text for ``text``."""
    return spark.read.parquet(source) if source_format == "parquet" else read_delimited_text(spark, source)


def load_raw_table(spark: SparkSession, name: str, source: str, output: str,
                   source_format: str = "parquet") -> tuple[str, str]:
    """Validate and write one table; returns (good path, quarantine path)."""
    schema = SCHEMAS[name]
    checked = validate(read_raw(spark, source, source_format), schema)
    good_path = f"{output.rstrip('/')}/tables/{name}"
    bad_path = f"{output.rstrip('/')}/quarantine/{name}"
    (checked.where(~F.col("__bad")).select(*[f.name for f in schema.fields])
     .write.mode("overwrite").parquet(good_path))
    (checked.where(F.col("__bad"))
     .select(F.lit(name).alias("table_name"), F.col("__record").alias("record"),
             F.col("__reason").alias("reason"))
     .write.mode("overwrite").parquet(bad_path))
    return good_path, bad_path


def load_raw_tables(spark: SparkSession, source_base: str, output: str,
                    tables: Sequence[str] = TABLE_NAMES, source_format: str = "parquet",
                    text_suffix: str = ".csv") -> DataFrame:
    """Load every table; one summary row per table.

    ``rows_read`` is counted from the source and the other two from the
    written files, so a row that got lost would show.
    """
    rows = []
    for name in tables:
        src = (table_path(source_base, name) if source_format == "parquet"
               else f"{source_base.rstrip('/')}/{name}{text_suffix}")
        good, bad = load_raw_table(spark, name, src, output, source_format)
        written = spark.read.parquet(good).count()
        quarantined = spark.read.parquet(bad).count()
        rows.append((name, read_raw(spark, src, source_format).count(), written, quarantined))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint")
