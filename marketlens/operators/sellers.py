"""Seller scorecard: volume, revenue, review and dispatch speed.

Seller facts are order lines x order header rows x reviews.  Days to dispatch
(carrier date minus purchase date) are imputed with the mean of all known
values, negatives included, and rows that are then negative drop.

``seller_metrics`` needs only one pass over the (large) fact join: each seller
keeps separate partial sums for rows with known non-negative days, rows with
unknown days, and all known days.  The global mean comes from the small
per-seller table, and whether imputed rows survive (mean >= 0) is decided
afterwards.  So the fact join is shuffled once, by ``order_id``, and the
per-seller aggregate is partial (one row per seller per task, even for a
seller with a tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_of, days_between
from ..functions.money import from_cents
from ..functions.scoring import DOWN, UP, score_code, stable_mean
from . import scorecard
from .facts import raw_seller_facts

SELLER_METRICS = ("Tot_sales", "Tot_amount", "Avg_review", "Avg_delivery")
SELLER_SPECS = (("Tot_sales", UP, "Tot_sales_Quartile"),
                ("Tot_amount", UP, "Tot_amount_Quartile"),
                ("Avg_review", UP, "Avg_review_Quartile"),
                ("Avg_delivery", DOWN, "Avg_delivery_Quartile"))
SCORECARD_COLUMNS = ("seller_id", "Tot_sales", "Tot_amount", "Avg_review", "Avg_delivery",
                     "Tot_sales_Quartile", "Avg_review_Quartile", "Tot_amount_Quartile",
                     "Avg_delivery_Quartile", "SellerScore")
SELLER_SEGMENT_NAMES = ("best_sellers", "highest_reviewed", "fastest_delivering")


def _segments() -> list[tuple[str, Column]]:
    return [("best_sellers", F.col("SellerScore") == "4444"),
            ("highest_reviewed", F.col("Avg_review_Quartile") == 4),
            ("fastest_delivering", F.col("Avg_delivery_Quartile") == 4)]


def seller_partials(raw: DataFrame) -> DataFrame:
    """Per-seller partial sums over raw facts (see module docstring)."""
    days = F.col("days")
    kept = days >= 0
    unknown = days.isNull()

    def part(cond: Column, value: Column | None = None) -> Column:
        return F.sum(F.when(cond, value if value is not None else F.lit(1)))

    return raw.groupBy("seller_id").agg(
        F.count(days).alias("known_n"), F.sum(days).alias("known_days"),
        F.count_if(kept).alias("k_n"), part(kept, F.col("price_cents")).alias("k_price"),
        part(kept, F.col("review_score")).alias("k_rev"),
        F.count_if(kept & F.col("review_score").isNotNull()).alias("k_rev_n"),
        part(kept, days).alias("k_days"),
        F.count_if(unknown).alias("u_n"), part(unknown, F.col("price_cents")).alias("u_price"),
        part(unknown, F.col("review_score")).alias("u_rev"),
        F.count_if(unknown & F.col("review_score").isNotNull()).alias("u_rev_n"))


def imputation_mean(raw: DataFrame) -> Column:
    """Scalar subquery: mean of all known dispatch days (negatives included)."""
    return raw.agg(F.avg(F.col("days").cast("double"))).scalar()


def mean_dispatch_days(lines: DataFrame, headers: DataFrame, reviews: DataFrame) -> Column:
    """The same mean as a scalar subquery that does not build the facts.

    An order's days count once for each pair of its lines and reviews, so
    counts per order are enough.
    """
    orders = headers.select("order_id", days_between(day_of("order_delivered_carrier_date"),
                                                     day_of("order_purchase_timestamp")).alias("days")).dropna()
    pairs = (orders.join(lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("l")), "order_id")
             .join(reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("r")), "order_id"))
    weight = F.col("l") * F.col("r")
    return pairs.agg(F.try_divide(F.sum(F.col("days") * weight).cast("double"), F.sum(weight).cast("double"))).scalar()


def metrics_from_partials(partials: DataFrame) -> DataFrame:
    """Finish per-seller metrics once the global mean is known."""
    mean = partials.agg(F.try_divide(F.sum("known_days").cast("double"),
                                     F.sum("known_n").cast("double"))).scalar()
    inc = F.when(mean >= 0, F.lit(1)).otherwise(F.lit(0))
    z = F.lit(0)
    n = F.col("k_n") + F.col("u_n") * inc
    price = F.coalesce(F.col("k_price"), z) + F.coalesce(F.col("u_price"), z) * inc
    rev = F.coalesce(F.col("k_rev"), z) + F.coalesce(F.col("u_rev"), z) * inc
    rev_n = F.col("k_rev_n") + F.col("u_rev_n") * inc
    days = (F.coalesce(F.col("k_days"), z).cast("double")
            + F.col("u_n").cast("double") * F.when(inc == 1, mean).otherwise(F.lit(0.0)))
    return (partials.select(
        "seller_id",
        n.cast("long").alias("Tot_sales"),
        from_cents(price).alias("Tot_amount"),
        stable_mean(rev, rev_n).alias("Avg_review"),
        stable_mean(days, n).alias("Avg_delivery"))
        .where(F.col("Tot_sales") > 0))


def seller_metrics(lines: DataFrame, headers: DataFrame, reviews: DataFrame) -> DataFrame:
    """``seller_id, Tot_sales, Tot_amount, Avg_review, Avg_delivery``."""
    return metrics_from_partials(seller_partials(raw_seller_facts(lines, headers, reviews)))


def imputed_seller_facts(raw: DataFrame, mean: Column | None = None) -> DataFrame:
    """Raw facts with ``days_to_del`` imputed (double), before dropping negatives.

    ``mean``: see ``mean_dispatch_days``; by default it is taken from ``raw``,
    which should then be a written table.
    """
    mean = imputation_mean(raw) if mean is None else mean
    return raw.select("order_id", "seller_id", "price", "review_score",
                      F.coalesce(F.col("days").cast("double"), mean).alias("days_to_del"))


def split_seller_facts(raw: DataFrame, mean: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): rows with ``days_to_del >= 0`` and the rest.

    Both sides come from the same imputed rows, so together they make up all
    facts; the rejected side is the audit trail of what the scorecard ignores.
    """
    imputed = imputed_seller_facts(raw, mean)
    kept = imputed.where(F.col("days_to_del") >= 0)
    rejected = imputed.where(~(F.col("days_to_del") >= 0) | F.col("days_to_del").isNull())
    return kept, rejected


def seller_facts(lines: DataFrame, headers: DataFrame, reviews: DataFrame) -> DataFrame:
    return split_seller_facts(raw_seller_facts(lines, headers, reviews), mean_dispatch_days(lines, headers, reviews))[0]


def negative_dispatch_rows(lines: DataFrame, headers: DataFrame, reviews: DataFrame) -> DataFrame:
    rejected = split_seller_facts(raw_seller_facts(lines, headers, reviews), mean_dispatch_days(lines, headers, reviews))[1]
    return rejected.where(F.col("days_to_del") < 0)


def score_sellers(metrics: DataFrame, method: str = "auto") -> DataFrame:
    """Quartile digits and ``SellerScore`` (sales, amount, review, delivery)."""
    scored = scorecard.score_by_quartiles(metrics, SELLER_SPECS, method=method)
    return scored.withColumn("SellerScore", score_code(
        "Tot_sales_Quartile", "Tot_amount_Quartile", "Avg_review_Quartile",
        "Avg_delivery_Quartile")).select(*SCORECARD_COLUMNS)


def seller_scorecard(lines: DataFrame, headers: DataFrame, reviews: DataFrame,
                     method: str = "auto") -> DataFrame:
    return score_sellers(seller_metrics(lines, headers, reviews), method)


def seller_segment_counts(scored: DataFrame) -> DataFrame:
    return scorecard.segment_counts(scored, _segments(), "sellers")


def seller_segment_counts_by_state(scored: DataFrame, merchants: DataFrame) -> DataFrame:
    """``seller_state, segment, sellers``: the three segment sizes per merchant state.

    Cuts come from all scored sellers, never per state.  Merchant rows are
    reduced to one state per seller first (the smallest, should a seller be
    listed twice), so no seller counts twice; sellers without a merchant row
    form the null state.  Each seller contributes a 0/1 for every segment, so
    every (state, segment) pair of a state with a scored seller appears, with
    0 where nobody qualifies.  Both join sides are one row per seller and the
    join is left to the planner.
    """
    states = (merchants.where(F.col("seller_id").isNotNull())
              .groupBy("seller_id").agg(F.min("seller_state").alias("seller_state")))
    flags = F.array(*[F.struct(F.lit(name).alias("segment"),
                               F.when(pred, 1).otherwise(0).alias("member"))
                      for name, pred in _segments()])
    return (scored.join(states, "seller_id", "left")
            .select("seller_state", F.inline(flags))
            .groupBy("seller_state", "segment")
            .agg(F.sum("member").cast("long").alias("sellers")))


def seller_segment_members(scored: DataFrame) -> DataFrame:
    return scorecard.segment_members(scored, _segments(), "seller_id")


def seller_code_counts(scored: DataFrame) -> DataFrame:
    return scorecard.code_counts(scored, "SellerScore", "sellers")


def fast_and_top_reviewed(scored: DataFrame) -> DataFrame:
    """Distinct sellers in both the highest-reviewed and fastest-delivering segments."""
    both = (F.col("Avg_review_Quartile") == 4) & (F.col("Avg_delivery_Quartile") == 4)
    return scored.agg(F.count_distinct(F.when(both, F.col("seller_id"))).cast("long").alias("sellers"))
