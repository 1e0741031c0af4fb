"""Shared definitions of orders and sales lines for reports over the raw history.

Feeds can resend orders and lines. As in the star schema, only the first version is kept.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import CALENDAR_END, in_calendar
from tillstar.functions.money import line_amount, zero_if_null, sum_or_zero
from tillstar.operators.hot_keys import split_hot_keys
from tillstar.operators.merge import find_resent_keys, drop_resent_rows
from tillstar.operators.ranking import get_first_per_key, get_first_version
from tillstar.operators.rows import drop_nulls
from tillstar.sources.landed import RawTables
from tillstar.sources.scratch import materialize

SALES_SOURCES = ("orders", "order_items")

# Default as-of date (inclusive) for point-in-time reports.
REPORT_DATE = date(2025, 12, 31)


def placed_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the first version of each."""
    return get_first_version(orders, "order_id")


def get_customer_orders(orders: DataFrame, end_date: date = CALENDAR_END) -> DataFrame:
    """Return placed orders that have a customer id and fall between the calendar start and `end_date`."""
    return drop_nulls(placed_orders(orders), "customer_id").filter(
        in_calendar("order_date", end_date)
    )


def get_sales_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from the first batch of each non-null (order, product) key, with `revenue`.

    Lines are shuffled once by order, so downstream aggregations and joins can reuse the partitioning.
    Hot orders are too large for one task, so they are filtered by a join to their resent keys instead.
    """
    key_cols = ["order_id", "product_id"]
    regular_lines, hot_lines = split_hot_keys(drop_nulls(lines, *key_cols), "order_id")
    is_resent = F.col("batch_no") > F.min("batch_no").over(
        Window.partitionBy(*key_cols)
    )
    regular_lines = (
        regular_lines.withColumn("_resent", is_resent)
        .filter("_resent IS NOT TRUE")
        .drop("_resent")
    )
    hot_lines = drop_resent_rows(
        hot_lines, materialize(find_resent_keys(hot_lines, key_cols))
    )
    return regular_lines.unionByName(hot_lines).select(
        *key_cols, "quantity", line_amount().alias("revenue")
    )


def compute_order_sales(raw: RawTables) -> DataFrame:
    """Return placed orders that have at least one line, with their total `units` and `revenue`."""
    totals = (
        get_sales_lines(raw["order_items"])
        .groupBy("order_id")
        .agg(
            zero_if_null(F.sum("quantity")).alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    return placed_orders(raw["orders"]).join(totals, "order_id")


def compute_product_revenue(lines: DataFrame) -> DataFrame:
    """Sum `revenue` per product sold, including orphaned lines with no matching order."""
    return (
        get_sales_lines(lines)
        .groupBy("product_id")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )


def get_main_categories(product_categories: DataFrame) -> DataFrame:
    """Return each product's lowest category id from the first batch that assigns it a category."""
    non_null_df = drop_nulls(product_categories, "product_id", "category_id")
    return get_first_per_key(
        non_null_df, ["product_id"], ["batch_no", "category_id"]
    ).drop("batch_no")
