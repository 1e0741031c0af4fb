"""Streaming job that matches orders with their payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.operators.joins import lookup_join
from tillstar.operators.merge import filter_new_rows
from tillstar.operators.rows import drop_nulls
from tillstar.session import run_concurrently
from tillstar.sinks.ranged import RangePartitionedTable
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import list_batch_numbers, get_raw_schema, read_raw_tables
from tillstar.streaming.job import StreamJob, for_each_trigger
from tillstar.streaming.replay import split_in_half, land_parquet, create_replay_folders

# A payment is on time if it is dated at most this many days after its order.
PAYMENT_WINDOW_DAYS = 1

_ORDER_SCHEMA = "order_id bigint, order_date date"
_PAYMENT_SCHEMA = "payment_id bigint, payment_date date"


class PaymentMatchStream(StreamJob):
    """Matches orders to captured payments, writing each match once, as soon as both sides arrive.

    Files land in the `orders` and `payments` subfolders. Either side may arrive first and any
    number of batches late, so events can never be evicted and are persisted in tables. A
    stream-stream join would keep them all in state and send an order's payments to a single task.
    """

    def __init__(self, landing: Folder, folder: Folder, **source_options):
        super().__init__(landing, folder, **source_options)
        self.orders = RangePartitionedTable(
            folder / "orders", _ORDER_SCHEMA, "order_id"
        )
        self.payments = RangePartitionedTable(
            folder / "payments", f"order_id bigint, {_PAYMENT_SCHEMA}", "order_id"
        )
        self.matches = RangePartitionedTable(
            folder / "matches", f"{_ORDER_SCHEMA}, {_PAYMENT_SCHEMA}", "order_id"
        )

    def writer(self) -> DataStreamWriter:
        orders, payments = (
            self.parquet_stream(self.landing / name, get_raw_schema(name))
            for name in ("orders", "payments")
        )
        captured_payments = payments.filter("status = 'Captured'").select(
            self.payments.columns
        )
        events = orders.select(self.orders.columns).unionByName(
            captured_payments, allowMissingColumns=True
        )
        return for_each_trigger(events, self.match)

    def match(self, events: DataFrame, load: str) -> None:
        """Append new events and the matches they produce.

        New payments are joined to all orders, and new orders to payments from earlier loads.
        """
        append_tasks = [
            partial(_note, table, events, load)
            for table in (self.orders, self.payments)
        ]
        new_orders, new_payments = run_concurrently(self.spark, append_tasks)
        orders = self.orders.read_among(new_payments.select("order_id"))
        prior_payments = self.payments.read_among(
            new_orders.select("order_id"), before=load
        )
        new_matches = _match_on_time_payments(new_payments, orders).unionByName(
            _match_on_time_payments(prior_payments, new_orders)
        )
        self.matches.append(new_matches, load)
        for table in self.tables():
            table.compact_crowded()

    def tables(self) -> list[RangePartitionedTable]:
        return [self.orders, self.payments, self.matches]

    def result(self) -> DataFrame:
        """Return all matches and currently unmatched orders, with an `is_paid` flag."""
        matches = self.matches.read()
        order_columns = self.orders.columns
        unpaid_orders = filter_new_rows(
            self.orders.read(), matches.select(order_columns).distinct(), order_columns
        )
        all_orders = matches.unionByName(unpaid_orders, allowMissingColumns=True)
        return all_orders.withColumn("is_paid", F.isnotnull("payment_id"))


def _note(table: RangePartitionedTable, events: DataFrame, load: str) -> DataFrame:
    """Append and return the new, deduplicated events that populate all of the table's columns."""
    incoming = drop_nulls(events, *table.columns).select(table.columns)
    existing = table.read_among(incoming.select("order_id"))
    table.append(filter_new_rows(incoming.distinct(), existing, table.columns), load)
    return table.read_load(load)


def _match_on_time_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    # Explode the payment window into one row per day to turn the range join into an equi-join.
    window_dates = F.explode(
        F.sequence("order_date", F.date_add("order_date", PAYMENT_WINDOW_DAYS))
    )
    return lookup_join(
        payments,
        orders.withColumn("payment_date", window_dates),
        ["order_id", "payment_date"],
    )


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and payments, with a restart midway, and flag orders not paid within a day."""
    raw_tables = read_raw_tables(spark, data_dir, ["orders", "payments"])
    job = PaymentMatchStream(*create_replay_folders(spark))
    for batch_filter in split_in_half(list_batch_numbers(*raw_tables.values())):
        for name, table in raw_tables.items():
            land_parquet(table.filter(batch_filter), job.landing / name)
        job.run_available()
    return job.result()
