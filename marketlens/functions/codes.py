"""Distributed ordinal codes for text values.

``dense_codes`` maps each distinct value to its 0-based rank in ascending
code-point order (Spark compares strings by UTF-8 bytes, which is code-point
order).  A global ``dense_rank()`` window would pull every value into one
task; here the distinct values are range-partitioned by a sort and written with
their partition's number, then ranked inside each partition and offset by the
counts of the partitions before it (one row per partition).  Ranks and counts
both come from the written rows, so they always agree.  Nothing goes through
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def dense_codes(values: DataFrame, column: str, value_name: str = "value",
                code_name: str = "code") -> DataFrame:
    """``value, code`` for every distinct non-null value of ``column``."""
    distinct = (values.select(F.col(column).alias(value_name))
                .where(F.col(value_name).isNotNull()).distinct())
    ranged = materialize(distinct.orderBy(value_name).withColumn("__part", F.spark_partition_id()))
    local = ranged.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("__part").orderBy(value_name)))
    sizes = ranged.groupBy("__part").agg(F.count("*").alias("__size"))
    # one row per partition: a window over it is tiny
    offsets = sizes.withColumn(
        "__offset", F.sum("__size").over(Window.orderBy("__part")) - F.col("__size"))
    return (local.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
            .select(value_name, (F.col("__offset") + F.col("__rn") - 1).cast("long").alias(code_name)))
