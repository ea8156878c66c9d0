"""What customers do over all their orders: coming back, and buying across categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import days_between
from ..functions.money import from_cents


def cohort_months(paid: DataFrame) -> DataFrame:
    """``cohort_month, month, persons, cents``: who was active in each month, by month of first purchase.

    Rows become one per person and month first, so the window over a person's
    months stays small even for a reseller with very many orders.
    """
    months = (paid.groupBy("customer_unique_id", F.trunc("purchase_date", "month").alias("month"))
              .agg(F.sum("paid_cents").alias("cents")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return (months.withColumn("cohort_month", first).groupBy("cohort_month", "month")
            .agg(F.count(F.lit(1)).alias("persons"), F.sum("cents").alias("cents")))


def cohort_retention(active: DataFrame) -> DataFrame:
    """Every cohort in every month from its first to the latest of all, months without purchases included."""
    sizes = (active.where(F.col("month") == F.col("cohort_month"))
             .select("cohort_month", F.col("persons").alias("cohort_persons"), active.agg(F.max("month")).scalar().alias("last")))
    offsets = F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))
    cells = (sizes.select("cohort_month", "cohort_persons", F.explode(offsets).alias("month_offset"))
             .withColumn("month", F.add_months("cohort_month", F.col("month_offset"))))
    persons = F.coalesce("persons", F.lit(0))
    return cells.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month_offset", "cohort_persons", persons.alias("active_persons"),
        (persons / F.col("cohort_persons")).alias("retention"), from_cents(F.coalesce("cents", F.lit(0))).alias("spend"))


def category_sets(lines: DataFrame, products: DataFrame, headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """``categories, persons``: each set of categories that someone buys, and how many persons buy just that."""
    kinds = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    bought = lines.select("order_id", "product_id").join(kinds, "product_id").select("order_id", "product_category_name").distinct()
    buyers = (headers.select("order_id", "customer_id").join(accounts.select("customer_id", "customer_unique_id"), "customer_id")
              .where(F.col("customer_unique_id").isNotNull()).select("order_id", "customer_unique_id"))
    return (bought.join(buyers, "order_id").groupBy("customer_unique_id")
            .agg(F.sort_array(F.collect_set("product_category_name")).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("persons")))


def categories_bought_together(sets: DataFrame) -> DataFrame:
    """Pairs of categories with common buyers, and how much more common these are than by chance.

    Pairs are formed once for each distinct set, not for each person. A set
    has at most as many members as there are categories.
    """
    each = sets.select("persons", "categories", F.posexplode("categories").alias("place", "category_a"))
    later = F.slice("categories", F.col("place") + 2, F.size("categories"))
    pairs = (each.select("persons", "category_a", F.explode(later).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("persons").alias("persons_both")))
    single = each.groupBy("category_a").agg(F.sum("persons").alias("persons_a"))
    everyone = sets.agg(F.sum("persons")).scalar()
    return (pairs.join(single, "category_a")
            .join(single.select(F.col("category_a").alias("category_b"), F.col("persons_a").alias("persons_b")), "category_b")
            .select("category_a", "category_b", "persons_both", "persons_a", "persons_b",
                    (F.col("persons_both").cast("double") * everyone / (F.col("persons_a").cast("double") * F.col("persons_b"))).alias("lift")))


def person_waits(paid: DataFrame) -> DataFrame:
    """``wait_days, returned, persons``: days from a first purchase date to the next one, counted over persons.

    Persons who never came back wait up to the latest purchase date of all
    (``returned`` is false).
    """
    days = paid.groupBy("customer_unique_id", "purchase_date").agg(F.count(F.lit(1)).alias("orders"))
    first = F.min("purchase_date").over(Window.partitionBy("customer_unique_id"))
    waits = (days.withColumn("first", first).groupBy("customer_unique_id", "first")
             .agg(F.min(F.when(F.col("purchase_date") > F.col("first"), F.col("purchase_date"))).alias("next")))
    latest = paid.agg(F.max("purchase_date")).scalar()
    return (waits.select(days_between(F.coalesce("next", latest), F.col("first")).alias("wait_days"), F.col("next").isNotNull().alias("returned"))
            .groupBy("wait_days", "returned").agg(F.count(F.lit(1)).alias("persons")))


def repurchase_curve(waits: DataFrame) -> DataFrame:
    """``wait_days, at_risk, returned, returned_share``: the share of customers back after so many days.

    Those still waiting count for as long as they have been watched (the
    Kaplan-Meier estimate). ``waits`` has two rows a day at most, so the
    running totals fit into one task whatever the number of persons.
    """
    by_day = waits.groupBy("wait_days").agg(
        F.sum("persons").alias("ended"), F.sum(F.when(F.col("returned"), F.col("persons")).otherwise(0)).alias("returned"))
    at_risk = F.sum("ended").over(Window.orderBy(F.desc("wait_days")))
    curve = by_day.withColumn("at_risk", at_risk).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(
        Window.orderBy("wait_days").rowsBetween(Window.unboundedPreceding, 0))
    return curve.select("wait_days", "at_risk", "returned", (1 - still_away).alias("returned_share"))
