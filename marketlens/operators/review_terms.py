"""Words and phrases that go with bad and with good reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .places import without_accents

FIELDS = ("review_comment_title", "review_comment_message")


def field_terms(text: str) -> Column:
    """The words of a text, and its pairs of successive words joined by a blank."""
    words = F.regexp_extract_all(without_accents(F.lower(text)), F.lit(r"(\p{L}+)"), F.lit(1))
    words = F.coalesce(words, F.array().cast("array<string>"))

    def pairs(found: Column) -> Column:
        after = F.slice(found, F.lit(2), F.greatest(F.size(found) - 1, F.lit(0)))
        joined = F.zip_with(found, after, lambda a, b: F.when(b.isNotNull(), F.concat(a, F.lit(" "), b)))
        return F.concat(found, F.filter(joined, lambda pair: pair.isNotNull()))

    # Bound once, so that the text is not taken apart again for each use of its words.
    return F.flatten(F.transform(F.array(words), pairs))


def reviews_with_terms(reviews: DataFrame) -> DataFrame:
    """``score, terms`` per review of an order that says anything; copies of a review count once."""
    once = reviews.groupBy("order_id", "review_id").agg(*(F.max(c).alias(c) for c in ("review_score", *FIELDS)))
    terms = F.array_distinct(F.concat(*(field_terms(c) for c in FIELDS)))
    return once.select(F.col("review_score").alias("score"), terms.alias("terms")).where(F.size("terms") > 0)


def review_terms(reviews: DataFrame) -> DataFrame:
    """How far the mean score of the reviews with each term lies from that of all.

    ``strength`` weighs that gap by the number of reviews: strongly negative
    terms are what buyers complain about, strongly positive ones what they praise.
    """
    base = reviews.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread"))
    by_term = (reviews.select("score", F.explode("terms").alias("term")).groupBy("term")
               .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_score")))
    gap = F.col("avg_score") - F.col("mean")
    return by_term.crossJoin(F.broadcast(base)).select(
        "term", F.when(F.contains("term", F.lit(" ")), 2).otherwise(1).alias("words"), "reviews", "avg_score", gap.alias("score_gap"),
        F.try_divide(gap * F.sqrt("reviews"), F.col("spread")).alias("strength"))
