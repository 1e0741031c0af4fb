"""Customer loyalty, cohorts, lifetime figures and scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.money import (
    TOTAL,
    zero_if_null,
    safe_divide,
    total,
    sum_or_zero,
)
from tillstar.operators.hot_keys import split_hot_keys
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_nulls, union_all
from tillstar.operators.running import with_running_sums
from tillstar.reports.basis import (
    REPORT_DATE,
    SALES_SOURCES,
    get_customer_orders,
    placed_orders,
    get_sales_lines,
)
from tillstar.sources.landed import RawTables, read_raw_table, read_raw_tables
from tillstar.sources.scratch import materialize

SCORE_LEVELS = 5


def summarize_monthly_customer_types(orders: DataFrame) -> DataFrame:
    """Customers, orders and order value per month, split into New and Returning.

    An order is New if it is dated on its customer's first day. Orders are summed per customer and
    day first, which bounds a customer's window by the length of the calendar.
    """
    days = (
        get_customer_orders(orders)
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("order_value"),
        )
    )
    first_day = F.min("order_date").over(Window.partitionBy("customer_id"))
    customer_type = F.when(F.col("order_date") == first_day, "New").otherwise(
        "Returning"
    )
    return (
        days.withColumn("customer_type", customer_type)
        .groupBy(month_start("order_date").alias("month_start"), "customer_type")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("order_count").alias("order_count"),
            total("order_value").alias("order_value"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """For each month's first-time buyers, the share that orders in every month from then on.

    The calendar's 120 months bound the sets, the maps and the window here.
    """
    active = (
        get_customer_orders(orders)
        .groupBy("customer_id")
        .agg(F.collect_set(month_start("order_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    by_cohort = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
            "active_in"
        ),
        F.max(F.max("month")).over(Window.partitionBy()).alias("last_month"),
    )
    span = F.months_between("last_month", "cohort_month").cast("int")
    cohort_size = F.col("active_in")[F.col("cohort_month")]
    month = F.add_months("cohort_month", "months_since")
    still_active = zero_if_null(F.try_element_at("active_in", month))
    return by_cohort.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), span))
    ).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        still_active.alias("active_customers"),
        safe_divide(still_active, cohort_size).alias("retention"),
    )


def compute_lifetime_metrics(raw: RawTables) -> DataFrame:
    """Per buying customer: orders, first and last date, rhythm, revenue and favourite product.

    The gaps between successive order dates add up to the span from first to last, so their mean
    needs no sorting. The sums per product and per customer share one shuffle, unless a customer has
    too many lines for that.
    """
    # The amount isn't reported, and breaks only ties between rows that are otherwise equal.
    placed = drop_nulls(
        placed_orders(raw["orders"].drop("total_amount")), "customer_id"
    )
    orders = materialize(placed.select("order_id", "customer_id", "order_date"))
    first = F.min("order_date")
    last = F.max("order_date")
    rhythm = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        first.alias("first_order_date"),
        last.alias("last_order_date"),
        safe_divide(F.datediff(last, first), F.count_distinct("order_date") - 1).alias(
            "mean_gap_days"
        ),
    )
    lines = lookup_join(get_sales_lines(raw["order_items"]), orders, "order_id")
    bought = materialize(lines.select("customer_id", "product_id", "revenue"))
    spending = union_all(
        _aggregate_customer_spend(part)
        for part in split_hot_keys(bought, "customer_id")
    )
    return lookup_join(rhythm, spending, "customer_id", "left").withColumns(
        {
            "revenue": zero_if_null("revenue"),
            "product_count": zero_if_null("product_count"),
        }
    )


def _aggregate_customer_spend(bought: DataFrame) -> DataFrame:
    return (
        bought.groupBy("customer_id", "product_id")
        .agg(sum_or_zero("revenue").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            total("revenue").alias("revenue"),
            F.count("*").alias("product_count"),
            F.expr("min_by(product_id, struct(0 - revenue, product_id))").alias(
                "top_product_id"
            ),
        )
    )


def rfm_measures(orders: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """Per customer the days since the last order, the number of orders and their value."""
    return (
        get_customer_orders(orders, report_date)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(report_date), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("order_value"),
        )
    )


def compute_rfm_scores(orders: DataFrame, report_date: date = REPORT_DATE) -> DataFrame:
    """`rfm_measures` with a score for each: 1, plus 1 per full fifth of customers who do worse.

    Running counts over the distinct values give the exact value at which each score starts. Only
    these fifteen or fewer values are collected, and scoring is a comparison with them.
    """
    measures = materialize(rfm_measures(orders, report_date))
    merits = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "value_score": F.col("order_value"),
    }
    all_merits = F.array(*[merit.cast(TOTAL) for merit in merits.values()])
    values = measures.select(F.posexplode(all_merits).alias("measure", "merit"))
    counted = values.groupBy("measure", "merit").count()
    running = with_running_sums(
        counted, ["measure", "merit"], {"up_to_here": F.col("count")}
    )
    customers = measures.count()
    worse = f"(up_to_here - count - measure * {customers}L)"
    starts = (
        running.groupBy(
            "measure", F.expr(f"1 + {SCORE_LEVELS} * {worse} DIV {customers} AS score")
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    scores = {}
    for index, (name, merit) in enumerate(merits.items()):
        reached = [
            F.when(merit >= row.merit, row.score)
            for row in starts
            if row.measure == index
        ]
        scores[name] = F.array_max(F.array(F.lit(1), *reached))
    return measures.withColumns(scores)


def monthly_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning customers, and the value of their orders, month by month."""
    return summarize_monthly_customer_types(read_raw_table(spark, data_dir, "orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each monthly cohort that orders again in each later month."""
    return compute_cohort_retention(read_raw_table(spark, data_dir, "orders"))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of lifetime figures per buying customer."""
    return compute_lifetime_metrics(read_raw_tables(spark, data_dir, SALES_SOURCES))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buying customer from 1 to 5 on recency, frequency and money spent."""
    return compute_rfm_scores(read_raw_table(spark, data_dir, "orders"))
