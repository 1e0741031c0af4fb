"""Date keys and the date range of the reporting calendar."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Range covered by the calendar dimension and date-based reports: ten years (3,653 days).
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2029, 12, 31)

WEEKEND_DAYS = ("Sat", "Sun")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key to a date, even if it is outside the calendar range."""
    month_day = F.pmod(key_col, F.lit(10000))
    year = F.floor(F.col(key_col) / 10000).cast("int")
    return F.make_date(year, F.floor(month_day / 100).cast("int"), month_day % 100)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def in_calendar(date_col: str, end_date: date = CALENDAR_END) -> Column:
    """Check whether the date is between the calendar start and `end_date`, inclusive."""
    return F.col(date_col).between(CALENDAR_START, end_date)


def is_weekend(
    date_col: Column | str, weekend_days: Sequence[str] = WEEKEND_DAYS
) -> Column:
    """Check whether the date's three-letter English day name is in `weekend_days`."""
    return F.dayname(date_col).isin(*weekend_days)
