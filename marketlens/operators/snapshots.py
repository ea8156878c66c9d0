"""RFM scores recomputed as of the end of every month.

Snapshot m uses only paid orders dated on or before the last day of m.  The
work is linear in persons x months:

1. paid orders are reduced to one row per (person, month) - partial
   aggregation, so a person with many orders is one row per month;
2. a window per person (rows of one person only, at most one per month)
   turns those into running totals and the next active month;
3. each (person, month) row is repeated for the snapshot months it stays
   current (``sequence`` up to the month before the next active one), which
   gives every person a row in every snapshot from their first month on;
4. the caller materialises those snapshot rows; then, per snapshot, the
   anchor date (latest purchase so far) and exact cuts come from grouped
   aggregates, one row per month, broadcast back for scoring; spend cuts use
   the bracketed exact quantiles, grouped by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import from_cents
from ..functions.quantiles import QUARTILES, has_few_values, ranked_quantile_table
from ..functions.scoring import quartile_score, score_code
from .rfm import RFM_SPECS


def person_months(paid: DataFrame) -> DataFrame:
    """Paid orders reduced to one row per (person, month)."""
    return (paid.withColumn("month", F.trunc("purchase_date", "month"))
            .groupBy("customer_unique_id", "month")
            .agg(F.max("purchase_date").alias("m_last"), F.count("*").alias("m_n"),
                 F.sum("paid_cents").alias("m_cents")))


def person_month_snapshots(monthly: DataFrame) -> DataFrame:
    """``snapshot_month, customer_unique_id, last_purchase_date, Frequency, monetary_cents``."""
    last_month = monthly.agg(F.max("month")).scalar()
    w = Window.partitionBy("customer_unique_id").orderBy("month")
    running = monthly.select(
        "customer_unique_id", "month",
        F.max("m_last").over(w).alias("last_purchase_date"),
        F.sum("m_n").over(w).alias("Frequency"),
        F.sum("m_cents").over(w).alias("monetary_cents"),
        F.lead("month").over(w).alias("next_month"))
    until = F.coalesce(F.add_months(F.col("next_month"), -1), last_month)
    return running.select(
        F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("snapshot_month"),
        "customer_unique_id", "last_purchase_date", "Frequency", "monetary_cents")


def monthly_rfm_scores(snaps: DataFrame) -> DataFrame:
    """Per (snapshot_month, person): Recency, Frequency, Monetary, digits and RFMScore.

    ``snaps`` is ``person_month_snapshots(...)``.  It is read once for the
    anchors, once per cut-point pass and once for scoring, so callers
    materialise it rather than recompute the per-person window each time.
    """
    anchors = snaps.groupBy("snapshot_month").agg(F.max("last_purchase_date").alias("anchor"))
    rfm = (snaps.join(F.broadcast(anchors), "snapshot_month")
           .select("snapshot_month", "customer_unique_id",
                   F.datediff("anchor", "last_purchase_date").cast("long").alias("Recency"),
                   F.col("Frequency").cast("long"),
                   from_cents("monetary_cents").alias("Monetary")))
    # Day and order counts have few distinct values, so exact ``percentile``
    # per month is cheap; spend per month uses the bracketed exact method,
    # which never gathers a month's distinct amounts in one task.
    few = [m for m, _, _ in RFM_SPECS if has_few_values(rfm, m)]
    many = [m for m, _, _ in RFM_SPECS if m not in few]
    parts = []
    if few:
        parts.append(rfm.groupBy("snapshot_month").agg(*[
            F.percentile(F.col(m).cast("double"), list(QUARTILES)).alias(f"__c_{m}") for m in few]))
    if many:
        ranked = ranked_quantile_table(rfm, many, QUARTILES, by=["snapshot_month"])
        points = F.array("q25", "q50", "q75")
        parts.append(ranked.groupBy("snapshot_month").agg(*[
            F.first(F.when(F.col("metric") == m, points), ignorenulls=True).alias(f"__c_{m}")
            for m in many]))
    cuts = parts[0]
    for other in parts[1:]:
        cuts = cuts.join(other, "snapshot_month")
    # one row per snapshot month: bounded by the calendar, not by the data
    scored = rfm.join(F.broadcast(cuts), "snapshot_month")
    for metric, direction, out in RFM_SPECS:
        c = F.col(f"__c_{metric}")
        scored = scored.withColumn(out, quartile_score(metric, c[0], c[1], c[2], direction))
    return scored.withColumn("RFMScore", score_code("R_Quartile", "F_Quartile", "M_Quartile")) \
        .drop(*[f"__c_{m}" for m, _, _ in RFM_SPECS])


def monthly_rfm_snapshots(snaps: DataFrame) -> DataFrame:
    """``snapshot_month, RFMScore, persons`` for codes held in each monthly snapshot.

    ``snaps`` is ``person_month_snapshots(person_months(paid orders))``.
    """
    return (monthly_rfm_scores(snaps).groupBy("snapshot_month", "RFMScore")
            .agg(F.count("*").alias("persons")))



def rfm_code_transitions(snaps: DataFrame) -> DataFrame:
    """``snapshot_month, from_code, to_code, persons``: month-over-month code moves.

    For each snapshot month and person, ``from_code`` is the person's RFMScore
    in the snapshot before (null in their first snapshot, when they enter) and
    ``to_code`` the score in this one; ``persons`` counts each pair.  Summed
    over ``from_code`` the counts equal ``monthly_rfm_snapshots``.

    A person holds at most one snapshot row per month, so the window per
    person is bounded by the calendar however many orders they place, and the
    final count is a partial aggregate.
    """
    scores = monthly_rfm_scores(snaps).select("snapshot_month", "customer_unique_id", "RFMScore")
    w = Window.partitionBy("customer_unique_id").orderBy("snapshot_month")
    # a person's snapshots are consecutive months, so the previous row is the previous month
    previous = F.when(F.lag("snapshot_month").over(w) == F.add_months("snapshot_month", -1),
                      F.lag("RFMScore").over(w))
    moves = scores.select("snapshot_month", previous.alias("from_code"),
                          F.col("RFMScore").alias("to_code"))
    return (moves.groupBy("snapshot_month", "from_code", "to_code")
            .agg(F.count("*").alias("persons")))
