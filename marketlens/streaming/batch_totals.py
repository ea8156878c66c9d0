"""Totals per key, stored for each batch of rows that they come from.

A run writes the totals of the batches that are new or have other rows than
before to ``<path>/totals/run=<n>``, then the names and digests of these
batches to ``<path>/batches/run=<n>``. Only the second write makes the run
count, so a run that fails changes nothing. What a run writes grows with its
own batches, not with the table.

A batch's totals are those of the last run that wrote it. The same batch with
the same rows is passed over, and with other rows it replaces its former
totals, so late rows are neither lost nor counted twice. One run at a time may
write to a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import materialize

BATCHES = StructType([StructField("batch", StringType()), StructField("digest", StringType())])


class BatchTotals:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        """``schema``: the columns of the totals, without ``batch``."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType([BATCHES["batch"], *schema.fields])

    def _runs(self, committed: bool) -> list[int]:
        jvm = self.spark._jvm
        # Totals are written first, so their folder also shows the runs that failed.
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{'batches' if committed else 'totals'}")
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("run=")]
        return sorted(int(f.getName()[len("run="):]) for f in folders
                      if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))

    def _read(self, name: str, schema: StructType, runs: list[int]) -> DataFrame:
        schema = StructType([*schema.fields, StructField("run", LongType())])
        if not runs:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/{name}")
                .parquet(*[f"{self.path}/{name}/run={n}" for n in runs]))

    def _current(self, runs: list[int]) -> DataFrame:
        """Each batch with its digest and the run that holds its totals."""
        return (self._read("batches", BATCHES, runs).groupBy("batch")
                .agg(F.max_by("digest", "run").alias("digest"), F.max("run").alias("run")))

    def add(self, rows: DataFrame, totals: Callable[[DataFrame], DataFrame]) -> bool:
        """Store ``totals`` of the batches in ``rows`` (column ``batch``, never null) that are new or changed.

        ``totals`` gets the rows of these batches and returns one row per batch
        and key. Returns False, and writes nothing, when all batches are known.
        """
        # A sum, unlike an exclusive or, also tells repeated rows apart.
        digest = F.concat_ws("-", F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")))
        found = rows.groupBy("batch").agg(digest.alias("digest"))
        changed = materialize(found.join(self._current(self._runs(committed=True)), ["batch", "digest"], "left_anti"))
        if changed.isEmpty():
            return False
        run = max(self._runs(committed=False), default=0) + 1
        (totals(rows.join(changed.select("batch"), "batch", "left_semi")).select(self.schema.names)
         .write.parquet(f"{self.path}/totals/run={run}"))
        changed.select("batch", "digest").write.parquet(f"{self.path}/batches/run={run}")
        return True

    def read(self) -> DataFrame:
        """The current totals of every batch; a key has a row for each batch that it is in."""
        runs = self._runs(committed=True)
        return (self._read("totals", self.schema, runs)
                .join(self._current(runs).select("batch", "run"), ["batch", "run"], "left_semi").drop("run"))
