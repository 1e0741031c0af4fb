"""Trend reports: year-over-year revenue bridge and daily order count anomalies."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import CALENDAR_START, in_calendar
from tillstar.functions.money import zero_if_null, total, sum_or_zero
from tillstar.operators.joins import lookup_join
from tillstar.plans.calendar import build_calendar, count_orders_per_day
from tillstar.reports.basis import (
    SALES_SOURCES,
    get_main_categories,
    placed_orders,
    get_sales_lines,
)
from tillstar.sources.landed import RawTables, read_raw_table, read_raw_tables


def get_last_order_date(orders: DataFrame) -> date:
    """Return the latest order date in the calendar range, or `CALENDAR_START` if there is none."""
    orders_in_range = placed_orders(orders).filter(in_calendar("order_date"))
    return orders_in_range.agg(F.max("order_date")).first()[0] or CALENDAR_START


def build_revenue_bridge(raw: RawTables, report_date: date | None = None) -> DataFrame:
    """Decompose each main category's year-over-year revenue change into four effects.

    For a product sold in both years, the volume effect is its change in units at the prior year's
    mean price, truncated to whole cents; the remainder is the price effect. Any other product's
    change counts as a gained product if it sold units this year, and otherwise as a lost product.

    `report_date` defaults to the latest order date.
    """
    report_date = report_date or get_last_order_date(raw["orders"])
    orders = placed_orders(raw["orders"]).filter(in_calendar("order_date", report_date))
    measures = ["units", "revenue", "old_units", "old_revenue"]
    stack_years_expr = """stack(2, year, units, revenue, NULL, NULL,
                                year + 1, NULL, NULL, units, revenue)"""
    yoy_sales = (
        lookup_join(get_sales_lines(raw["order_items"]), orders, "order_id")
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(F.sum("quantity").alias("units"), total("revenue").alias("revenue"))
        .selectExpr("product_id", stack_years_expr)
        .toDF("product_id", "year", *measures)
        .filter(F.col("year").between(CALENDAR_START.year + 1, report_date.year))
        .groupBy("product_id", "year")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in measures])
    )
    sold_this_year = F.col("units") > 0
    sold_last_year = F.col("old_units") > 0
    revenue_change = F.col("revenue") - F.col("old_revenue")
    volume_effect = F.expr(
        "(units - old_units) * old_revenue * 100 DIV old_units * 0.01"
    )
    amounts = {
        "previous_revenue": F.col("old_revenue"),
        "volume_effect": F.when(sold_this_year & sold_last_year, volume_effect),
        "price_effect": F.when(
            sold_this_year & sold_last_year, revenue_change - volume_effect
        ),
        "gained_products_effect": F.when(
            sold_this_year & ~sold_last_year, revenue_change
        ),
        "lost_products_effect": F.when(~sold_this_year, revenue_change),
        "revenue": F.col("revenue"),
    }
    return (
        lookup_join(
            yoy_sales,
            get_main_categories(raw["product_categories"]),
            "product_id",
            "left",
        )
        .groupBy("category_id", "year")
        .agg(*[sum_or_zero(amount).alias(name) for name, amount in amounts.items()])
    )


def detect_anomalous_days(
    orders: DataFrame,
    report_date: date | None = None,
    lookback_weeks: int = 8,
    threshold: int = 4,
) -> DataFrame:
    """Return days whose order count is far from the trailing median for the same weekday.

    A count's standard deviation is roughly its square root (Poisson noise), so that is the unit of
    `threshold`. `report_date` defaults to the latest order date.
    """
    report_date = report_date or get_last_order_date(orders)
    daily_counts = count_orders_per_day(
        orders, build_calendar(orders.sparkSession, end=report_date)
    )
    lookback_window = (
        Window.partitionBy("day_name")
        .orderBy("actual_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    median = F.percentile("order_count", 0.5).over(lookback_window)
    baseline = F.when(F.count("*").over(lookback_window) == lookback_weeks, median)
    expected_stddev = F.sqrt(F.greatest("usual_count", F.lit(1)))
    return (
        daily_counts.select("actual_date", "order_count", baseline.alias("usual_count"))
        .withColumn(
            "deviations",
            (F.col("order_count") - F.col("usual_count")) / expected_stddev,
        )
        .filter(F.abs("deviations") > threshold)
    )


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price and assortment effects."""
    return build_revenue_bridge(
        read_raw_tables(spark, data_dir, [*SALES_SOURCES, "product_categories"])
    )


def unusual_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose order count suggests missing data, a misdated batch or a demand spike."""
    return detect_anomalous_days(read_raw_table(spark, data_dir, "orders"))
