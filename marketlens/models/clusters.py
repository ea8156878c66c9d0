"""Groups of customers with similar recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.rfm import RFM_METRICS
from ..session import materialize
from .blocks import BLOCK_ROWS
from .learners import DEFAULT_SEED


def rfm_clusters(persons: DataFrame, k: int = 4, seed: int = DEFAULT_SEED) -> DataFrame:
    """``persons`` (Cust_unique_Id and the three measures) with ``cluster``, from 0 by falling mean spend.

    Measures are taken as logarithms, centred and scaled. Persons with equal
    measures become one weighted point, and points are dealt out by their
    values, so the clusters do not depend on how the rows were partitioned.
    """
    logs = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in RFM_METRICS}
    stats = persons.agg(*[f(logs[c]).alias(f"{c}_{name}") for c in RFM_METRICS
                          for name, f in (("mean", F.avg), ("spread", F.stddev_pop))]).first()
    if stats[0] is None:  # nobody to group
        return persons.withColumn("cluster", F.lit(None).cast("int"))
    scaled = [((logs[c] - stats[f"{c}_mean"]) / (stats[f"{c}_spread"] or 1.0)).alias(f"_{c}") for c in RFM_METRICS]
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in RFM_METRICS], outputCol="_point")
    points = materialize(persons.groupBy(*RFM_METRICS).agg(F.count(F.lit(1)).cast("double").alias("_persons")))
    points = (points.repartition(max(1, -(-points.count() // BLOCK_ROWS)), *RFM_METRICS).sortWithinPartitions(*RFM_METRICS).select("_persons", *scaled))
    means = KMeans(k=k, seed=seed, featuresCol="_point", predictionCol="_found", weightCol="_persons", maxIter=200, tol=1e-6)
    model = means.fit(assembler.transform(points))
    found = materialize(model.transform(assembler.transform(persons.select("*", *scaled))).select(*persons.columns, "_found"))
    order = Window.orderBy(F.desc("_mean"), "_found")  # of k rows
    numbers = (found.groupBy("_found").agg(F.avg("Monetary").alias("_mean"))
               .select("_found", (F.row_number().over(order) - 1).alias("cluster")))
    return found.join(F.broadcast(numbers), "_found").drop("_found")


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """``cluster, persons`` and the mean of each measure in its own unit."""
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("persons"), *[F.avg(c).alias(c) for c in RFM_METRICS])
