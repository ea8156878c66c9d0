"""Customer recency / frequency / monetary analysis.

The person is ``customer_unique_id`` (one person may hold many accounts).  From
paid orders, each person gets:

* Recency   - days from their latest paid purchase date to the latest of anyone;
* Frequency - number of paid order rows (rows, not distinct orders);
* Monetary  - sum of the paid totals of those rows.

Everything per person is one ``groupBy`` with partial aggregation, so a person
holding a large share of all orders costs one partial row per task, not a hot
partition.  The global anchor date and the quartile cuts are one-row global
aggregates, broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import days_between
from ..functions.money import from_cents
from ..functions.scoring import DOWN, UP, score_code
from . import scorecard
from .facts import paid_orders

RFM_METRICS = ("Recency", "Frequency", "Monetary")
RFM_SPECS = (("Recency", DOWN, "R_Quartile"),
             ("Frequency", UP, "F_Quartile"),
             ("Monetary", UP, "M_Quartile"))


def _segments() -> list[tuple[str, Column]]:
    code = F.col("RFMScore")
    return [
        ("best_customers", code == "444"),
        ("loyal_customers", F.col("F_Quartile") == 4),
        ("big_spenders", F.col("M_Quartile") == 4),
        ("almost_lost", code == "244"),
        ("lost_customers", code == "144"),
        ("lost_cheap_customers", code == "111"),
    ]


CUSTOMER_SEGMENT_NAMES = ("best_customers", "loyal_customers", "big_spenders",
                          "almost_lost", "lost_customers", "lost_cheap_customers")


def person_totals(paid: DataFrame, with_state: bool = False) -> DataFrame:
    """Per person: ``last_purchase_date, Frequency, monetary_cents``.

    With ``with_state`` also ``latest_state``: the state of the account of the
    latest paid order (ties to the larger order id), trimmed and upper-cased.
    """
    aggs = [F.max("purchase_date").alias("last_purchase_date"),
            F.count("*").alias("Frequency"),
            F.sum("paid_cents").alias("monetary_cents")]
    if with_state:
        aggs.append(F.max(F.struct("purchase_date", "order_id", "customer_state"))
                    ["customer_state"].alias("latest_state"))
    totals = paid.groupBy("customer_unique_id").agg(*aggs)
    if with_state:
        totals = totals.withColumn("latest_state", F.upper(F.trim("latest_state")))
    return totals


def last_purchase(paid: DataFrame) -> DataFrame:
    return paid.groupBy("customer_unique_id").agg(F.max("purchase_date").alias("last_purchase_date"))


def purchase_frequency(paid: DataFrame) -> DataFrame:
    return paid.groupBy("customer_unique_id").agg(F.count("*").alias("Frequency"))


def customer_spend(paid: DataFrame, upto=None) -> DataFrame:
    """Total paid per person over orders dated on or before ``upto`` (all when None)."""
    rows = paid if upto is None else paid.where(F.col("purchase_date") <= F.lit(upto).cast("date"))
    return (rows.groupBy("customer_unique_id")
            .agg(from_cents(F.sum("paid_cents")).alias("Monetary")))


def rfm_from_totals(totals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``Cust_unique_Id, Recency, Frequency, Monetary`` from per-person totals."""
    anchor = totals.agg(F.max("last_purchase_date")).scalar()
    return totals.select(
        F.col("customer_unique_id").alias("Cust_unique_Id"),
        days_between(anchor, F.col("last_purchase_date")).cast("long").alias("Recency"),
        F.col("Frequency").cast("long").alias("Frequency"),
        from_cents("monetary_cents").alias("Monetary"),
        *keep)


def rfm_table(accounts: DataFrame, headers: DataFrame, payments: DataFrame) -> DataFrame:
    return rfm_from_totals(person_totals(paid_orders(accounts, headers, payments)))


def score_rfm(rfm: DataFrame, method: str = "auto") -> DataFrame:
    """Add R/F/M quartile digits and the ``RFMScore`` code (R, F, M order)."""
    scored = scorecard.score_by_quartiles(rfm, RFM_SPECS, method=method)
    return scored.withColumn("RFMScore", score_code("R_Quartile", "F_Quartile", "M_Quartile"))


RFM_SEGMENTATION_COLUMNS = ("Cust_unique_Id", "Recency", "Frequency", "Monetary",
                            "R_Quartile", "F_Quartile", "M_Quartile", "RFMScore")


def rfm_segmentation(accounts: DataFrame, headers: DataFrame, payments: DataFrame,
                     method: str = "auto") -> DataFrame:
    return score_rfm(rfm_table(accounts, headers, payments), method).select(*RFM_SEGMENTATION_COLUMNS)


def customer_segment_counts(scored: DataFrame) -> DataFrame:
    return scorecard.segment_counts(scored, _segments(), "persons")


def customer_segment_members(scored: DataFrame) -> DataFrame:
    return scorecard.segment_members(scored, _segments(), "Cust_unique_Id")


def rfm_code_counts(scored: DataFrame) -> DataFrame:
    return scorecard.code_counts(scored, "RFMScore", "persons")


def repeat_rate(rfm: DataFrame) -> DataFrame:
    """Persons, persons with more than one paid order row, and their share in percent."""
    row = rfm.agg(F.count("*").alias("persons"),
                  F.count_if(F.col("Frequency") > 1).alias("repeat_persons"))
    return row.select(
        F.col("persons").cast("long"), F.col("repeat_persons").cast("long"),
        (F.lit(100.0) * F.try_divide(F.col("repeat_persons").cast("double"),
                                     F.col("persons").cast("double"))).alias("repeat_rate"))


def rfm_segment_counts_by_state(totals: DataFrame) -> DataFrame:
    """Six segment sizes per state of each person's latest paid order.

    ``totals`` comes from ``person_totals(..., with_state=True)``.  Cuts come
    from all persons, never per state.  Each person contributes a 0/1 for all
    six segments, so every (state, segment) pair of a state held by a scored
    person appears, with 0 where nobody qualifies; no cross product is built.
    """
    scored = score_rfm(rfm_from_totals(totals, keep=("latest_state",)))
    flags = F.array(*[F.struct(F.lit(name).alias("segment"),
                               F.when(pred, 1).otherwise(0).alias("member"))
                      for name, pred in _segments()])
    return (scored.select(F.col("latest_state").alias("customer_state"), F.inline(flags))
            .groupBy("customer_state", "segment")
            .agg(F.sum("member").cast("long").alias("persons")))
