"""History / label-window split, purchase labels and per-person features.

Review facts (paid orders x their reviews) are split at a cutoff ``days``
before the latest review-fact purchase date L: facts dated on or before the
cutoff are *history*, later ones the *label window*.  Features use history
only; the label says whether the person spent anything in the window.

The facts are first reduced to one row per (person, purchase date); L and
every per-person quantity, for both periods, come from that smaller table with
ONE conditional ``groupBy``, so the fact join runs once and is shuffled once
with partial aggregation.  Location is the account of the latest history fact
(ties to the larger order id), found with a ``max`` over a struct in the same
aggregates.  Text codes come from ``dense_codes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import dense_codes
from ..functions.dates import days_between, months_between_days
from ..functions.hashing import DEFAULT_SEED, DEFAULT_TEST_SHARE, split_label
from ..functions.money import from_cents

LABEL_WINDOW_DAYS = 180
FEATURE_COLUMNS = ("total_amount", "avg_review", "diff_first_today", "diff_first_last",
                   "recency", "frequency", "customer_city", "customer_state")
LABEL_COLUMN = "purchased"


def latest_fact_date(facts: DataFrame) -> Column:
    return facts.agg(F.max("purchase_date")).scalar()


def cutoff_of(facts: DataFrame, days: int = LABEL_WINDOW_DAYS) -> Column:
    """Scalar: latest review-fact purchase date minus ``days`` calendar days."""
    return F.date_sub(latest_fact_date(facts), days)


def with_period(facts: DataFrame, cutoff: Column) -> DataFrame:
    return facts.withColumn(
        "period", F.when(F.col("purchase_date") <= cutoff, F.lit("history")).otherwise(F.lit("window")))


def history_window_split(facts: DataFrame, cutoff: Column | None = None,
                         days: int = LABEL_WINDOW_DAYS) -> DataFrame:
    """Every review fact tagged 'history' or 'window'.

    ``cutoff`` may come from a smaller table (see ``cutoff_of``); by default it
    is taken from the facts themselves.
    """
    cut = cutoff if cutoff is not None else cutoff_of(facts, days)
    return with_period(facts, cut).select(
        "order_id", "customer_unique_id", "purchase_date", "review_score",
        from_cents("paid_cents").alias("paid_total"), "period")


def cutoff_summary(dates: DataFrame, days: int = LABEL_WINDOW_DAYS) -> DataFrame:
    """``last_date, cutoff_date, history_rows, window_rows`` from the per-date table."""
    last = dates.agg(F.max("purchase_date")).scalar()
    cutoff = F.date_sub(last, days)
    row = dates.agg(
        F.coalesce(F.sum(F.when(F.col("purchase_date") <= cutoff, F.col("rows"))), F.lit(0)).alias("h"),
        F.coalesce(F.sum(F.when(F.col("purchase_date") > cutoff, F.col("rows"))), F.lit(0)).alias("w"))
    return row.select(last.alias("last_date"), cutoff.alias("cutoff_date"),
                      F.col("h").cast("long").alias("history_rows"),
                      F.col("w").cast("long").alias("window_rows"))


def person_dates(facts: DataFrame) -> DataFrame:
    """Review facts reduced to one row per (person, purchase date).

    Columns: ``customer_unique_id, purchase_date, rows, cents, rev_sum, rev_n,
    latest`` (struct of the largest order id that day with its city and
    state).  Everything per person - for history and window alike - can be
    derived from this smaller table, so the fact join runs once.
    """
    return facts.groupBy("customer_unique_id", "purchase_date").agg(
        F.count("*").alias("rows"),
        F.sum("paid_cents").alias("cents"),
        F.sum("review_score").alias("rev_sum"),
        F.count("review_score").alias("rev_n"),
        F.max(F.struct("order_id", "customer_city", "customer_state")).alias("latest"))


def periods_from_dates(dates: DataFrame, days: int = LABEL_WINDOW_DAYS, cutoff: Column | None = None) -> DataFrame:
    """Per person with any review fact, history and window aggregates together.

    Columns: ``customer_unique_id, fact_rows, h_rows, h_cents, h_rev_sum,
    h_rev_n, first_date, last_date, location`` (struct of date, order id,
    city, state of the latest history fact) and ``w_rows, w_cents``.
    ``cutoff``: the last day of history, by default ``days`` before the latest fact.
    """
    if cutoff is None:
        cutoff = F.date_sub(dates.agg(F.max("purchase_date")).scalar(), days)
    hist = F.col("purchase_date") <= cutoff
    win = ~hist
    return dates.groupBy("customer_unique_id").agg(
        F.sum("rows").alias("fact_rows"),
        F.coalesce(F.sum(F.when(hist, F.col("rows"))), F.lit(0)).alias("h_rows"),
        F.sum(F.when(hist, F.col("cents"))).alias("h_cents"),
        F.sum(F.when(hist, F.col("rev_sum"))).alias("h_rev_sum"),
        F.sum(F.when(hist, F.col("rev_n"))).alias("h_rev_n"),
        F.min(F.when(hist, F.col("purchase_date"))).alias("first_date"),
        F.max(F.when(hist, F.col("purchase_date"))).alias("last_date"),
        F.max(F.when(hist, F.struct(
            F.col("purchase_date"), F.col("latest.order_id").alias("order_id"),
            F.col("latest.customer_city").alias("customer_city"),
            F.col("latest.customer_state").alias("customer_state")))).alias("location"),
        F.coalesce(F.sum(F.when(win, F.col("rows"))), F.lit(0)).alias("w_rows"),
        F.sum(F.when(win, F.col("cents"))).alias("w_cents"))


def person_periods(facts: DataFrame, days: int = LABEL_WINDOW_DAYS) -> DataFrame:
    return periods_from_dates(person_dates(facts), days)


def window_spend(periods: DataFrame) -> DataFrame:
    """Paid totals over label-window facts, for persons with a window fact."""
    return periods.where(F.col("w_rows") > 0).select(
        "customer_unique_id", from_cents("w_cents").alias("window_spend"))


def purchase_labels(periods: DataFrame) -> DataFrame:
    """``customer_unique_id, payment_value, purchased`` for every person with a fact."""
    spend = F.coalesce(F.col("w_cents"), F.lit(0))
    return periods.select(
        "customer_unique_id", from_cents(spend).alias("payment_value"),
        F.when(spend > 0, 1).otherwise(0).cast("int").alias(LABEL_COLUMN))


labels_from_periods = purchase_labels


def purchase_labels_by_window(dates: DataFrame,
                              windows: Sequence[int] = (90, 180, 365)) -> DataFrame:
    """Labels for several window lengths from one pass over the per-date table."""
    last = dates.agg(F.max("purchase_date")).scalar()
    sums = dates.groupBy("customer_unique_id").agg(*[
        F.sum(F.when(F.col("purchase_date") > F.date_sub(last, w), F.col("cents")))
        .alias(f"w{i}") for i, w in enumerate(windows)])
    long = sums.select("customer_unique_id", F.inline(F.array(*[
        F.struct(F.lit(w).cast("int").alias("window_days"),
                 F.coalesce(F.col(f"w{i}"), F.lit(0).cast("long")).alias("cents"))
        for i, w in enumerate(windows)])))
    return long.select("window_days", "customer_unique_id",
                       from_cents("cents").alias("payment_value"),
                       F.when(F.col("cents") > 0, 1).otherwise(0).cast("int").alias(LABEL_COLUMN))


def history_persons(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("h_rows") > 0)


def customer_avg_review(periods: DataFrame) -> DataFrame:
    h = history_persons(periods)
    return h.select("customer_unique_id",
                    F.try_divide(F.col("h_rev_sum").cast("double"),
                                 F.col("h_rev_n").cast("double")).alias("avg_review"))


def purchase_span(periods: DataFrame) -> DataFrame:
    h = history_persons(periods)
    return h.select("customer_unique_id", "first_date", "last_date",
                    days_between("last_date", "first_date").cast("long").alias("diff_first_last"))


def customer_location_latest(periods: DataFrame) -> DataFrame:
    h = history_persons(periods)
    return h.select("customer_unique_id",
                    F.col("location.order_id").alias("last_order_id"),
                    F.col("location.customer_city").alias("customer_city"),
                    F.col("location.customer_state").alias("customer_state"))


def location_codes(located: DataFrame) -> DataFrame:
    """``column_name, value, code, persons`` over the located persons' city and state."""
    parts = []
    for column in ("customer_city", "customer_state"):
        counts = (located.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("persons")))
        codes = dense_codes(counts, "value")
        parts.append(counts.join(codes, "value").select(
            F.lit(column).alias("column_name"), "value", "code",
            F.col("persons").cast("long")))
    return parts[0].unionByName(parts[1])


def _features(h: DataFrame, as_of) -> DataFrame:
    """Per history person: the numeric features plus raw city/state text."""
    latest_history = h.agg(F.max("last_date")).scalar()
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return h.select(
        "customer_unique_id",
        from_cents("h_cents").alias("total_amount"),
        F.try_divide(F.col("h_rev_sum").cast("double"), F.col("h_rev_n").cast("double")).alias("avg_review"),
        days_between(as_of_col, "first_date").cast("long").alias("diff_first_today"),
        days_between("last_date", "first_date").cast("long").alias("diff_first_last"),
        months_between_days(latest_history, F.col("last_date")).alias("recency"),
        F.col("h_rows").cast("long").alias("frequency"),
        F.col("location.customer_city").alias("city_text"),
        F.col("location.customer_state").alias("state_text"),
        F.coalesce(F.col("w_cents"), F.lit(0)).alias("w_cents"),
        F.col("fact_rows"))


def encode_locations(features: DataFrame, city_codes: DataFrame, state_codes: DataFrame,
                     allow_unseen: bool = False) -> DataFrame:
    """Replace city/state text with codes.

    With ``allow_unseen`` (code tables built from other rows, as when scoring
    new data with stored mappings) a value missing from its table gets the
    next free code, one past the largest, so it still scores.
    """
    out = features
    for text, codes, name in (("city_text", city_codes, "customer_city"),
                              ("state_text", state_codes, "customer_state")):
        out = out.join(codes.select(F.col("value").alias(text), F.col("code").alias(name)),
                       text, "left")
        if allow_unseen:
            unseen = codes.agg(F.coalesce(F.max("code") + 1, F.lit(0).cast("long"))).scalar()
            out = out.withColumn(name, F.coalesce(F.col(name), unseen))
    return out


def feature_table(periods: DataFrame, as_of=None, keep_text: bool = False) -> DataFrame:
    """Features (with codes) and window cents per history person."""
    feats = _features(history_persons(periods), as_of)
    city = dense_codes(feats, "city_text")
    state = dense_codes(feats, "state_text")
    coded = encode_locations(feats, city, state)
    cols = ["customer_unique_id", *FEATURE_COLUMNS, "w_cents"]
    if keep_text:
        cols += ["city_text", "state_text"]
    return coded.select(*cols)


def codes_in(features: DataFrame) -> DataFrame:
    """``column_name, value, code``: the location codes used in a feature table that kept its text."""
    parts = [features.select(F.lit(name).alias("column_name"), F.col(text).alias("value"), F.col(name).alias("code"))
             for text, name in (("city_text", "customer_city"), ("state_text", "customer_state"))]
    return parts[0].unionByName(parts[1]).where(F.col("value").isNotNull()).distinct()


def features_with_codes(periods: DataFrame, codes: DataFrame, as_of=None) -> DataFrame:
    """Features of new rows with stored location codes (see ``codes_in``), and window cents."""
    city, state = (codes.where(F.col("column_name") == name) for name in ("customer_city", "customer_state"))
    coded = encode_locations(_features(history_persons(periods), as_of), city, state, allow_unseen=True)
    return coded.select("customer_unique_id", *FEATURE_COLUMNS, "w_cents")


def customer_features(periods: DataFrame, as_of=None) -> DataFrame:
    return feature_table(periods, as_of).select("customer_unique_id", *FEATURE_COLUMNS)


def labelled_rows(features: DataFrame, seed: int = DEFAULT_SEED,
                  test_share: int = DEFAULT_TEST_SHARE) -> DataFrame:
    """Feature rows (with ``w_cents``) plus label and split."""
    return features.select(
        "customer_unique_id", *FEATURE_COLUMNS,
        F.when(F.coalesce(F.col("w_cents"), F.lit(0)) > 0, 1).otherwise(0).cast("int").alias(LABEL_COLUMN),
        split_label("customer_unique_id", seed, test_share).alias("split"))


def training_set(periods: DataFrame, as_of=None, seed: int = DEFAULT_SEED,
                 test_share: int = DEFAULT_TEST_SHARE) -> DataFrame:
    """One row per history person: features, label and a stable split."""
    return labelled_rows(feature_table(periods, as_of), seed, test_share)


def train_test_split(training: DataFrame, seed: int = DEFAULT_SEED,
                     test_share: int = DEFAULT_TEST_SHARE) -> DataFrame:
    return training.select("customer_unique_id",
                           split_label("customer_unique_id", seed, test_share).alias("split"))
