"""Calendar helpers.

All day arithmetic drops the time of day first, so 20 minutes across midnight
count as one day and 23 hours within one day as zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the average Gregorian month in days (365.2425 / 12), the unit in
# which purchase recency is expressed for the models.
AVERAGE_MONTH_DAYS = 30.436875


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp (no time-zone shift for TIMESTAMP_NTZ)."""
    return F.to_date(ts)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end`` (both dates)."""
    return F.datediff(end, start)


def months_between_days(end: Column | str, start: Column | str) -> Column:
    """Days from ``start`` to ``end`` in average Gregorian months (double)."""
    return F.datediff(end, start).cast("double") / F.lit(AVERAGE_MONTH_DAYS)
