"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import in_calendar, month_start
from tillstar.functions.money import MONEY
from tillstar.operators.rows import drop_nulls
from tillstar.reports.basis import placed_orders
from tillstar.sinks.tables import Table
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import read_raw_table
from tillstar.sources.scratch import resolve_output_folder

# 2^14 HyperLogLog buckets take at most 16 KB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# With this many counters, a frequent-items count is off by less than 0.04% of all rows.
_MAX_ITEMS_TRACKED = 10_000

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def get_buyer_sketch_table(folder: Folder) -> Table:
    """Return the table that stores one HyperLogLog sketch of distinct buyers per calendar month."""
    return Table(folder, "month_start date, sketch binary")


def update_buyer_sketches(sketch_table: Table, orders: DataFrame) -> None:
    """Merge the orders' customer ids into the monthly sketches. The update is idempotent."""
    new_sketches = (
        drop_nulls(orders, "customer_id")
        .filter(in_calendar("order_date"))
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    all_sketches = new_sketches.union(sketch_table.read())
    sketch_table.replace(
        all_sketches.groupBy("month_start").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall by rolling up the monthly sketches."""
    period_type = F.lit(["month", "year", "total"])[F.bit_count(F.grouping_id())]
    return (
        sketches.withColumn("year_start", F.trunc("month_start", "year"))
        .rollup("year_start", "month_start")
        .agg(
            period_type.alias("period_type"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .select(
            "period_type",
            F.coalesce("month_start", "year_start").alias("period_start"),
            "customer_estimate",
        )
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order totals per shipper.

    The sketch stores integer cents, so every estimate is an order total that occurs in the data.
    """
    cents = (F.col("total_amount") * 100).cast("bigint")
    estimates = F.percentile_approx(
        cents, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [
        (F.col("cents")[index].cast("decimal(12,0)") / 100).cast(MONEY).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    return (
        drop_nulls(placed_orders(orders), "total_amount")
        .groupBy("shipper_id")
        .agg(F.count("*").alias("order_count"), estimates.alias("cents"))
        .select("shipper_id", "order_count", *quantiles)
    )


def estimate_frequent_products(lines: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return products estimated to appear on at least `min_share` of all lines, in a single pass."""
    top_k = F.expr(
        f"approx_top_k(product_id, {2 * math.ceil(1 / min_share)}, {_MAX_ITEMS_TRACKED})"
    )
    return (
        drop_nulls(lines, "product_id")
        .agg(top_k.alias("leaders"), F.count("*").alias("total_lines"))
        .selectExpr("inline(leaders) AS (product_id, line_estimate)", "total_lines")
        .filter(F.col("line_estimate") >= min_share * F.col("total_lines"))
    )


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches and use them to estimate monthly, yearly and total distinct buyers."""
    sketch_table = get_buyer_sketch_table(
        resolve_output_folder(spark, output_dir) / "buyer_sketches"
    )
    update_buyer_sketches(sketch_table, read_raw_table(spark, data_dir, "orders"))
    return estimate_distinct_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value for each shipper."""
    return estimate_order_value_quantiles(read_raw_table(spark, data_dir, "orders"))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every product on at least 0.5% of order lines, and none on less than 0.3%."""
    return estimate_frequent_products(read_raw_table(spark, data_dir, "order_items"))
