"""The calendar dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    CALENDAR_END,
    CALENDAR_START,
    WEEKEND_DAYS,
    date_key,
    is_weekend,
)
from tillstar.functions.money import zero_if_null
from tillstar.operators.ranking import get_first_version
from tillstar.sources.landed import read_raw_table

CALENDAR_SCHEMA = """date_key int, actual_date date, day_name string, day_of_month int, week int,
    month int, quarter int, year int, is_weekend boolean"""


def build_calendar(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    weekend_days: Sequence[str] = WEEKEND_DAYS,
) -> DataFrame:
    """Build the calendar dimension with one row per day from `start` to `end`, inclusive.

    `week` is the ISO week and `year` is the calendar year, so 2021-01-01 has week 53 and year 2021.
    Do not use (year, week) as a sort key.
    """
    date_col = F.date_add(F.lit(start), F.col("id").cast("int"))
    dates_df = spark.range(0, (end - start).days + 1, 1, 1).select(
        date_col.alias("actual_date")
    )
    return dates_df.select(
        date_key("actual_date").alias("date_key"),
        "actual_date",
        F.dayname("actual_date").alias("day_name"),
        F.dayofmonth("actual_date").alias("day_of_month"),
        F.weekofyear("actual_date").alias("week"),
        F.month("actual_date").alias("month"),
        F.quarter("actual_date").alias("quarter"),
        F.year("actual_date").alias("year"),
        is_weekend("actual_date", weekend_days).alias("is_weekend"),
    )


def with_calendar(df: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Join the calendar on `order_date_key`. The default inner join drops rows outside its range.

    The calendar is broadcast because it has one row per day regardless of data volume.
    """
    dates_df = calendar.withColumnRenamed("date_key", "order_date_key")
    return df.join(F.broadcast(dates_df), "order_date_key", how)


def count_orders_per_day(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count orders for every calendar day, using the date from each order's first version."""
    daily_counts_df = (
        get_first_version(orders, "order_id")
        .groupBy(F.col("order_date").alias("actual_date"))
        .agg(F.count("*").alias("order_count"))
    )
    joined_df = calendar.join(daily_counts_df, "actual_date", "left")
    return joined_df.select(
        *calendar.columns, zero_if_null("order_count").alias("order_count")
    )


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with daily order counts, to reveal date gaps in the feeds."""
    return count_orders_per_day(
        read_raw_table(spark, data_dir, "orders"), build_calendar(spark)
    )
