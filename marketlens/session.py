"""Session helpers: recommended settings, checkpoint folder and materialisation.

The library never creates machine-local scratch folders by itself.  Anything it
needs to write outside the caller's paths goes under the shared folder named by
``spark.checkpoint.dir``; callers (tests, local runs) set that folder when the
cluster has not.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings that matter at scale: adaptive execution re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    return opt.get() if opt.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only when it is unset."""
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(default)
    spark.conf.set("spark.checkpoint.dir", default)
    return default


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(or pass explicit output paths)")
    return f"{base.rstrip('/')}/marketlens/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder the rows are written there as Parquet, in one
    job, and read back: reliable storage that survives executor loss, read
    with column pruning and with real sizes for adaptive planning.  (An eager
    ``checkpoint()`` would compute its input twice unless it was cached.)
    Without a checkpoint folder the rows are persisted in memory and disk,
    which Spark recomputes from lineage if an executor is lost.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = scratch_path(spark, "table")
        df.write.parquet(path)
        return spark.read.parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
