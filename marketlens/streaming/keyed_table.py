"""A keyed table stored as whole snapshots and a log of changes since the last one.

Each batch writes only the rows that it replaces, to ``<path>/c=<batch id>``.
Readers take the newest row of each key. Once the changes are as large as the
last snapshot, they are merged into a new one, ``<path>/v=<batch id>``. Writing
thus costs in proportion to what changes, and reading at most two tables' worth.

Spark writes ``_SUCCESS`` only when a write job commits, so what a failed or
stopped merge left behind is ignored.  Batch ids must increase: applying a
batch whose id is not above the newest one's is a no-op, which makes
re-delivered stream batches harmless.  All this works with plain files on any
Hadoop file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT, CHANGE = "v=", "c="


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self._written: list[str] = []

    # ------------------------------------------------------------- file system
    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def _committed(self, prefix: str) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(prefix):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[len(prefix):]))
        return sorted(out)

    def _parts(self) -> tuple[int | None, list[int]]:
        """The newest snapshot and the changes since."""
        snapshots = self._committed(SNAPSHOT)
        last = snapshots[-1] if snapshots else None
        return last, [c for c in self._committed(CHANGE) if last is None or c > last]

    def current_version(self) -> int | None:
        last, changes = self._parts()
        return changes[-1] if changes else last

    def _folder(self, prefix: str, version: int) -> str:
        return f"{self.path}/{prefix}{version:012d}"

    def _bytes(self, folders: list[str]) -> int:
        fs, jvm = self._fs()
        return sum(fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(f)).getLength() for f in folders)

    # ------------------------------------------------------------------ access
    def _read_folder(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self) -> DataFrame:
        last, changes = self._parts()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        table = self._read_folder(self._folder(SNAPSHOT, last))
        if not changes:
            return table
        log = None
        for change in changes:
            rows = self._read_folder(self._folder(CHANGE, change)).select(F.lit(change).alias("change"), F.struct("*").alias("row"))
            log = rows if log is None else log.unionAll(rows)
        newest = log.groupBy(*(F.col(f"row.{k}").alias(k) for k in self.key)).agg(F.max_by("row", "change").alias("row")).select("row.*")
        return table.join(newest.select(*self.key), self.key, "left_anti").select(*self.schema.names).unionAll(newest)

    def replace_rows(self, batch_id: int, updates: DataFrame) -> bool:
        """Rows of ``updates`` replace the rows with the same key.

        Returns False (and writes nothing) when ``batch_id`` was already applied.
        """
        current = self.current_version()
        if current is not None and batch_id <= current:
            return False
        if current is None:
            self._write(updates, SNAPSHOT, batch_id)
            return True
        self._write(updates, CHANGE, batch_id)
        last, changes = self._parts()
        if self._bytes([self._folder(CHANGE, c) for c in changes]) >= self._bytes([self._folder(SNAPSHOT, last)]):
            self._write(self.read(), SNAPSHOT, batch_id)
        return True

    def _write(self, rows: DataFrame, prefix: str, batch_id: int) -> None:
        target = self._folder(prefix, batch_id)
        rows.select(*self.schema.names).write.mode("overwrite").parquet(target)
        self._written.append(target)

    def drop_superseded(self) -> None:
        """Delete what this object wrote earlier in this run and later snapshots have replaced."""
        fs, jvm = self._fs()
        last, changes = self._parts()
        keep = {self._folder(CHANGE, c) for c in changes} | ({self._folder(SNAPSHOT, last)} if last is not None else set())
        for target in list(self._written):
            if target not in keep:
                fs.delete(jvm.org.apache.hadoop.fs.Path(target), True)
                self._written.remove(target)
