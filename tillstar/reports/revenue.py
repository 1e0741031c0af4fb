"""Revenue by period, weekday and region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import in_calendar, is_weekend
from tillstar.functions.money import zero_if_null, safe_divide, total, sum_or_zero
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_first_per_key
from tillstar.reports.basis import (
    SALES_SOURCES,
    get_main_categories,
    compute_order_sales,
    placed_orders,
    get_sales_lines,
)
from tillstar.sources.landed import RawTables, read_raw_tables


def compute_period_totals(raw: RawTables) -> DataFrame:
    """Roll up revenue, units, orders and customers by month, quarter and year, with a grand total.

    Orders are pre-aggregated by customer and month because the rollup expands each row into four.
    """
    period_cols = ["year", "quarter", "month"]
    monthly_customer_sales = (
        compute_order_sales(raw)
        .filter(in_calendar("order_date"))
        .groupBy(
            "customer_id",
            *[
                F.expr(f"{date_part}(order_date) AS {date_part}")
                for date_part in period_cols
            ],
        )
        .agg(
            total("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.count("*").alias("order_count"),
        )
    )
    period_type = F.lit(["month", "quarter", "year", "total"])[
        F.bit_count(F.grouping_id())
    ]
    return (
        monthly_customer_sales.rollup(period_cols)
        .agg(
            period_type.alias("period_type"),
            total("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
        .select(
            "period_type",
            *period_cols,
            "revenue",
            "units",
            "order_count",
            "customer_count",
        )
    )


def build_daily_revenue_series(raw: RawTables) -> DataFrame:
    """Build gap-filled daily revenue with year-to-date and rolling 7-day sums and a 364-day lag.

    The windows run over one row per calendar day, so they process at most 3,653 rows.
    """
    daily_revenue = (
        compute_order_sales(raw)
        .filter(in_calendar("order_date"))
        .groupBy("order_date")
        .agg(total("revenue").alias("revenue"))
    )
    gap_end_date = F.date_sub(
        F.lead("order_date").over(Window.orderBy("order_date")), 1
    )
    gap_filled = (
        daily_revenue.withColumn("until", F.coalesce(gap_end_date, "order_date"))
        .withColumn("actual_date", F.explode(F.sequence("order_date", "until")))
        .withColumn(
            "revenue",
            zero_if_null(F.expr("if(actual_date = order_date, revenue, NULL)")),
        )
    )
    date_window = Window.orderBy("actual_date")
    return gap_filled.select(
        "actual_date",
        "revenue",
        F.sum("revenue")
        .over(date_window.partitionBy(F.year("actual_date")))
        .alias("revenue_ytd"),
        F.sum("revenue").over(date_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.lag("revenue", 364).over(date_window).alias("revenue_364d_ago"),
    )


def compute_weekend_split(raw: RawTables) -> DataFrame:
    """Compute weekend and weekday revenue per main category and year."""
    orders = placed_orders(raw["orders"]).filter(in_calendar("order_date"))
    is_weekend_order = is_weekend("order_date")
    yearly_product_sales = (
        lookup_join(get_sales_lines(raw["order_items"]), orders, "order_id")
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(
            F.count("*").alias("line_count"),
            total(F.when(is_weekend_order, F.col("revenue"))).alias("weekend_revenue"),
            total(F.when(~is_weekend_order, F.col("revenue"))).alias("weekday_revenue"),
        )
    )
    return (
        lookup_join(
            yearly_product_sales,
            get_main_categories(raw["product_categories"]),
            "product_id",
            "left",
        )
        .groupBy("category_id", "year")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("weekend_revenue").alias("weekend_revenue"),
            sum_or_zero("weekday_revenue").alias("weekday_revenue"),
        )
        .withColumn(
            "weekend_share",
            safe_divide("weekend_revenue", F.expr("weekend_revenue + weekday_revenue")),
        )
    )


def compute_regional_totals(raw: RawTables) -> DataFrame:
    """Aggregate revenue, orders and customers by country and state.

    Each customer's region comes from their first default address.
    """
    default_addresses = get_first_per_key(
        raw["addresses"].filter("is_default"),
        ["customer_id"],
        ["batch_no", "address_id", "country", "state"],
    )
    return (
        compute_order_sales(raw)
        .groupBy("customer_id")
        .agg(total("revenue").alias("revenue"), F.count("*").alias("order_count"))
        .join(default_addresses, "customer_id", "left")
        .groupBy("country", "state")
        .agg(
            total("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.count("customer_id").alias("customer_count"),
        )
    )


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by month, quarter and year with a grand total, for dashboard drill-down."""
    return compute_period_totals(read_raw_tables(spark, data_dir, SALES_SOURCES))


def revenue_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue with running totals and prior-year figures."""
    return build_daily_revenue_series(read_raw_tables(spark, data_dir, SALES_SOURCES))


def weekend_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend with weekday revenue for each product category and year."""
    return compute_weekend_split(
        read_raw_tables(spark, data_dir, [*SALES_SOURCES, "product_categories"])
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by customer country and state."""
    return compute_regional_totals(
        read_raw_tables(spark, data_dir, [*SALES_SOURCES, "addresses"])
    )
