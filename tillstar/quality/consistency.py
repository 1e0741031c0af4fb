"""Consistency checks across tables and batches: totals, payment lag, order and customer changes."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.changes.totals import compute_line_totals
from tillstar.functions.money import total, sum_or_zero
from tillstar.functions.text import differing_fields
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_first_per_key, get_first_version
from tillstar.operators.rows import drop_nulls
from tillstar.sources.landed import (
    RawTables,
    list_batch_numbers,
    read_raw_table,
    read_raw_tables,
)
from tillstar.sources.scratch import create_small_df

TOLERANCE = Decimal("0.01")


def find_mismatched_totals(raw: RawTables, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Return the orders whose stated total or captured payments differ from the sum of their lines.

    Uses the first version of each order and the lines from that batch. Payments resent with the
    same amount are deduplicated.
    """
    paid_totals_df = (
        raw["payments"]
        .filter("status = 'Captured'")
        .select("order_id", "payment_id", "amount")
        .distinct()
        .groupBy("order_id")
        .agg(total("amount").alias("paid_total"))
    )

    def matches_line_total(amount_column: str) -> Column:
        return (
            F.abs(F.col(amount_column) - F.col("line_total")) <= tolerance
        ).eqNullSafe(True)

    return (
        get_first_version(raw["orders"], "order_id")
        .join(paid_totals_df, "order_id", "left")
        .join(compute_line_totals(raw["order_items"]), ["batch_no", "order_id"], "left")
        .select(
            "order_id",
            "total_amount",
            "line_total",
            "paid_total",
            matches_line_total("total_amount").alias("total_matches"),
            matches_line_total("paid_total").alias("payment_matches"),
        )
        .filter("NOT (total_matches AND payment_matches)")
    )


def compute_payment_lag_by_method(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarize order-to-payment lag per payment method. A lag of 0 or 1 days is on time."""
    order_dates_df = orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date")
    )
    lag_days = F.datediff("payment_date", "order_date")
    return (
        lookup_join(
            get_first_version(payments, "payment_id"),
            order_dates_df,
            "order_id",
            "left",
        )
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(lag_days.isNull()).alias("unknown_count"),
            F.count_if(lag_days < 0).alias("early_count"),
            F.count_if(lag_days.between(0, 1)).alias("on_time_count"),
            F.count_if(lag_days > 1).alias("late_count"),
            F.avg(lag_days).alias("mean_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def summarize_status_changes(orders: DataFrame) -> DataFrame:
    """Return the order count and total stated value per batch and status transition.

    Orders are deduplicated to one row per batch (the first in sort order), so each window partition
    is bounded by the number of batches. Null is treated as a regular status value.
    """
    version_keys = ["order_id", "batch_no"]
    tiebreak_columns = [
        column for column in orders.columns if column not in version_keys
    ]
    order_window = Window.partitionBy("order_id").orderBy("batch_no")
    return (
        get_first_per_key(
            drop_nulls(orders, "order_id"), version_keys, tiebreak_columns
        )
        .withColumn("before", F.lag(F.struct("order_status_id")).over(order_window))
        .filter("before IS NOT NULL AND NOT before.order_status_id <=> order_status_id")
        .groupBy(
            "batch_no",
            F.col("before.order_status_id").alias("old_status_id"),
            F.col("order_status_id").alias("new_status_id"),
        )
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("order_value"),
        )
    )


def diff_snapshots(snapshots: DataFrame, key: str) -> DataFrame:
    """Return the keys added, removed or changed in each batch relative to the previous batch."""
    attributes = [
        column for column in snapshots.columns if column not in (key, "batch_no")
    ]
    versions_df = get_first_per_key(
        drop_nulls(snapshots, key), ["batch_no", key], attributes
    ).select("batch_no", key, F.struct(*attributes).alias("new"))
    next_batch_df = _build_next_batch_lookup(
        snapshots.sparkSession, list_batch_numbers(snapshots)
    )
    previous_df = versions_df.join(F.broadcast(next_batch_df), "batch_no").select(
        F.col("next_batch_no").alias("batch_no"), key, F.col("new").alias("old")
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = F.when(old != new, differing_fields(old, new, attributes))
    return (
        versions_df.join(previous_df, ["batch_no", key], "full")
        .filter(~old.eqNullSafe(new))
        .withColumns({"change_type": change_type, "changed_columns": changed_columns})
        .drop("old", "new")
    )


def _build_next_batch_lookup(
    spark: SparkSession, batch_numbers: Sequence[int]
) -> DataFrame:
    """Build a lookup table mapping each batch number, except the last, to the next one."""
    rows = [
        {"batch_no": a, "next_batch_no": b}
        for a, b in zip(batch_numbers, batch_numbers[1:])
    ]
    return create_small_df(spark, rows, "batch_no bigint, next_batch_no bigint")


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders whose stated total or captured payments don't match their line total."""
    return find_mismatched_totals(
        read_raw_tables(spark, data_dir, ["orders", "order_items", "payments"])
    )


def payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between order and payment dates for each payment method."""
    payments_df = read_raw_table(spark, data_dir, "payments")
    return compute_payment_lag_by_method(
        payments_df, read_raw_table(spark, data_dir, "orders")
    )


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status changes in later batches, which the insert-only fact table doesn't capture."""
    return summarize_status_changes(read_raw_table(spark, data_dir, "orders"))


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers added, removed or changed per batch to show what insert-only merges miss."""
    return diff_snapshots(read_raw_table(spark, data_dir, "customers"), "customer_id")
