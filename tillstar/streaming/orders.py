"""Streaming order metrics that handle late, duplicate and corrected records.

A correction may arrive years after its order, so there is no watermark and late data is never
dropped. Results are independent of arrival order and micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.money import sum_or_zero
from tillstar.operators.ranking import get_latest_version
from tillstar.operators.rows import drop_nulls
from tillstar.sinks.ranged import UpsertTable
from tillstar.sinks.tables import Table
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import list_batch_numbers, get_raw_schema, read_raw_table
from tillstar.streaming.job import StreamJob, for_each_trigger, publish_changes
from tillstar.streaming.replay import split_in_half, replay, create_replay_folders


class DailyRevenueStream(StreamJob):
    """Maintains daily order counts and revenue, based on the current version of each order.

    Each micro-batch first upserts the changed orders, along with the versions they supersede.
    Only the resulting deltas are then applied to the daily totals.
    """

    def __init__(self, landing: Folder, folder: Folder, **source_options):
        super().__init__(landing, folder, **source_options)
        version_type = (
            "struct<batch_no: bigint, order_date: date, total_amount: decimal(12,2)>"
        )
        self.versions = UpsertTable(
            folder / "versions",
            f"order_id bigint, new {version_type}, old {version_type}",
            ["order_id"],
        )
        self.daily = Table(
            folder / "daily",
            "order_date date, order_count bigint, revenue decimal(38,2)",
        )

    def writer(self) -> DataStreamWriter:
        orders = self.parquet_stream(self.landing, get_raw_schema("orders"))
        order_totals = orders.select(
            "order_id", "order_date", "total_amount", "batch_no"
        )
        return for_each_trigger(order_totals, self.apply)

    def apply(self, orders: DataFrame, load: str) -> None:
        """Upsert a micro-batch's changed orders and apply their deltas to the daily totals."""
        incoming = get_latest_version(orders, "order_id").select(
            "order_id", F.struct("batch_no", "order_date", "total_amount").alias("new")
        )
        existing = self.versions.read_among(orders.select("order_id"))
        changes = incoming.join(
            existing.selectExpr("order_id", "new AS old"), "order_id", "left"
        ).filter(
            f"old IS NULL OR {_build_version_sort_key('new')} < {_build_version_sort_key('old')}"
        )
        self.versions.upsert(changes, load)

        deltas = self.versions.read_load(load).selectExpr(
            """stack(2, new.order_date, 1, new.total_amount, old.order_date, -1, -old.total_amount)
            AS (order_date, order_count, revenue)"""
        )
        daily_totals = (
            drop_nulls(deltas, "order_date")
            .union(self.daily.read())
            .groupBy("order_date")
            .agg(
                F.sum("order_count").alias("order_count"),
                sum_or_zero("revenue").alias("revenue"),
            )
        )
        self.daily.replace(daily_totals.filter("order_count > 0"), load)

    def tables(self) -> list[Table]:
        return [self.versions, self.daily]

    def result(self) -> DataFrame:
        return self.daily.read()


def _build_version_sort_key(column: str) -> str:
    """Build a SQL sort key that ranks an order's current version first.

    Sorts by batch number descending, then by order date and amount ascending, with nulls last.
    """
    return f"""struct(-{column}.batch_no, {column}.order_date IS NULL, {column}.order_date,
        {column}.total_amount IS NULL, {column}.total_amount)"""


class CustomerStateStream(StreamJob):
    """Keeps each customer's first, second and last order date, and publishes those that change."""

    def __init__(self, landing: Folder, folder: Folder, **source_options):
        super().__init__(landing, folder, **source_options)
        schema = """customer_id bigint, first_order_date date, returned_on date,
            last_order_date date, order_count bigint, customer_type string"""
        self.customers = UpsertTable(folder / "customers", schema, ["customer_id"])

    def writer(self) -> DataStreamWriter:
        orders = self.parquet_stream(self.landing, get_raw_schema("orders"))
        orders = drop_nulls(orders, "order_id", "customer_id", "order_date")
        # Deduplication state is keyed per order, so it is distributed across tasks. Per-customer
        # state holds only a count and the distinct order dates, regardless of order volume.
        distinct_orders = orders.select("customer_id", "order_id").dropDuplicates()
        order_events = distinct_orders.unionByName(
            orders.select("customer_id", "order_date"), True
        )
        customer_states = order_events.groupBy("customer_id").agg(
            F.count("order_id").alias("order_count"),
            F.sort_array(F.collect_set("order_date")).alias("days"),
        )
        customer_updates = customer_states.selectExpr(
            "customer_id",
            "get(days, 0) AS first_order_date",
            "get(days, 1) AS returned_on",
            "array_max(days) AS last_order_date",
            "order_count",
            "if(size(days) > 1, 'Returning', 'New') AS customer_type",
        )
        return publish_changes(customer_updates, self.customers)

    def tables(self) -> list[Table]:
        return [self.customers]

    def result(self) -> DataFrame:
        return self.customers.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all orders, with a restart midway, and return order counts and revenue per day."""
    orders = read_raw_table(spark, data_dir, "orders")
    job = DailyRevenueStream(*create_replay_folders(spark))
    return replay(job, orders, split_in_half(list_batch_numbers(orders)))


def stream_new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all orders, with a restart midway, and return each customer's final state."""
    orders = read_raw_table(spark, data_dir, "orders")
    job = CustomerStateStream(*create_replay_folders(spark))
    return replay(job, orders, split_in_half(list_batch_numbers(orders)))
