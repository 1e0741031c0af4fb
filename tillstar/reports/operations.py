"""Shipping, payment and delivery reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.money import zero_if_null, safe_divide, sum_or_zero
from tillstar.functions.text import normalize_text
from tillstar.operators.joins import lookup_join, with_group_share
from tillstar.operators.ranking import get_latest_version
from tillstar.operators.records import parse_well_formed_records
from tillstar.sources.landed import (
    RawTables,
    read_dirty_lines,
    read_raw_table,
    read_raw_tables,
)
from tillstar.sources.layouts import DIRTY_LAYOUTS


def summarize_shipper_workload(raw: RawTables) -> DataFrame:
    """Aggregate order count and value by shipper and status, using each record's latest version."""

    def get_latest_names(table: str, key: str, name_expr: str) -> DataFrame:
        return get_latest_version(
            raw[table].selectExpr(key, name_expr, "batch_no"), key
        ).drop("batch_no")

    summary = (
        get_latest_version(raw["orders"], "order_id")
        .groupBy("shipper_id", "order_status_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("order_value"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )
    summary = with_group_share(summary, "shipper_id", "order_count", "shipper_share")
    for table, key, name_expr in (
        ("order_statuses", "order_status_id", "status_name"),
        ("shippers", "shipper_id", "name AS shipper_name"),
    ):
        summary = lookup_join(
            summary, get_latest_names(table, key, name_expr), key, "left"
        )
    return summary.select(
        "shipper_id",
        "order_status_id",
        "shipper_name",
        "status_name",
        "order_count",
        "order_value",
        "oldest_order_date",
        "shipper_share",
    )


def summarize_payment_methods(payments: DataFrame) -> DataFrame:
    """Sum captured and refunded amounts by month and method, using each payment's latest version.

    Methods and statuses are trimmed and compared case-insensitively.
    """

    def sum_amount_for(status: str) -> Column:
        amount = F.when(normalize_text("status") == status, F.col("amount"))
        return sum_or_zero(amount).alias(f"{status}_amount")

    summary = (
        get_latest_version(payments, "payment_id")
        .groupBy(
            month_start("payment_date").alias("month_start"),
            F.nullif(normalize_text("payment_method"), F.lit("")).alias(
                "payment_method"
            ),
        )
        .agg(
            F.count("*").alias("payment_count"),
            sum_amount_for("captured"),
            sum_amount_for("refunded"),
        )
    )
    return with_group_share(summary, "month_start", "captured_amount", "captured_share")


def summarize_delivery_times(lines: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum days from order to delivery per courier in the dirty feed.

    A duration is null if it is negative or either date is missing. The exact median is computed from
    a histogram of durations, which avoids shuffling all of a courier's deliveries to one task.
    """
    order_dates = (
        parse_well_formed_records(lines, DIRTY_LAYOUTS["orders"].first(2))
        .groupBy("Order_id")
        .agg(F.min("Order_date").alias("Order_date"))
    )
    completed_deliveries = (
        parse_well_formed_records(lines, DIRTY_LAYOUTS["deliveries"])
        .filter(F.col("Delivery_status").rlike(r"(?i)\Adelivered\z"))
        .select(DIRTY_LAYOUTS["deliveries"].columns)
        .distinct()
    )
    days = F.datediff(
        F.col("Delivery_date").cast("date"), F.col("Order_date").cast("date")
    )
    histogram = (
        lookup_join(completed_deliveries, order_dates, "Order_id", "left")
        .select(
            F.col("Courier").alias("courier"), F.when(days >= 0, days).alias("days")
        )
        .groupBy("courier", "days")
        .agg(F.count("*").alias("deliveries"), F.count("days").alias("timed"))
    )
    courier_window = Window.partitionBy("courier")
    midpoint_offset = 2 * F.sum("timed").over(courier_window.orderBy("days")) - F.sum(
        "timed"
    ).over(courier_window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, F.col("days")))
    upper_median = F.min(F.when(F.col("past_half") > 0, F.col("days")))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy("courier")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            zero_if_null(F.sum("timed")).alias("timed_count"),
            safe_divide(F.sum(F.col("days") * F.col("timed")), F.sum("timed")).alias(
                "mean_days"
            ),
            ((lower_median + upper_median) / 2).alias("median_days"),
            F.max("days").alias("max_days"),
        )
    )


def shipper_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order count and value by shipper and current order status."""
    return summarize_shipper_workload(
        read_raw_tables(spark, data_dir, ["orders", "shippers", "order_statuses"])
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly captured and refunded amounts per payment method."""
    return summarize_payment_methods(read_raw_table(spark, data_dir, "payments"))


def courier_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days from order to delivery per courier, computed directly from the dirty feed."""
    return summarize_delivery_times(read_dirty_lines(spark, data_dir))
