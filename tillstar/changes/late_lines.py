"""Buffer order lines that arrive before their order, product or customer.

The star schema merge drops these lines permanently. This module retries them with every batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join, clear_partitioning
from tillstar.operators.merge import filter_new_rows
from tillstar.operators.ranking import get_first_version
from tillstar.operators.rows import drop_nulls
from tillstar.session import run_concurrently
from tillstar.sinks.ranged import RangePartitionedTable
from tillstar.sinks.tables import AppendTable, PartitionedTable, get_batch_load_name
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import (
    RawTables,
    iter_pending_batches,
    get_raw_schema,
    read_raw_tables,
)
from tillstar.sources.scratch import resolve_output_folder

_LINE_KEY = ("order_id", "product_id")
_PENDING = "waiting"


class PendingLineBuffer:
    """Tracks all ingested order lines and the orders, products and customers seen so far.

    `lines` has one partition per batch for released lines, plus one for pending lines. Each batch
    adds its partition and overwrites the pending partition in a single write, so a failure cannot
    lose a line or release it twice.
    """

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.lines = PartitionedTable(
            folder / "lines",
            f"{get_raw_schema('order_items')}, released_batch_no bigint, waited_for string",
            {"released": f"coalesce(string(released_batch_no), '{_PENDING}')"},
        )
        self.orders = RangePartitionedTable(
            folder / "orders", "order_id bigint, customer_id bigint", "order_id"
        )
        self.seen = RangePartitionedTable(
            folder / "seen", "order_id bigint, product_id bigint", "order_id"
        )
        self.parents = {
            "order": self.orders,
            "product": AppendTable(folder / "products", "product_id bigint"),
            "customer": AppendTable(folder / "customers", "customer_id bigint"),
        }

    def take_batch(self, batch: RawTables, batch_no: int) -> None:
        """Release new and pending lines whose parent records all exist, and buffer the rest."""
        load_name = get_batch_load_name(batch_no)
        if self.lines.has(load_name):
            return
        incoming_df = drop_nulls(batch["order_items"], *_LINE_KEY)
        new_df = filter_new_rows(
            incoming_df,
            self.seen.read_among(incoming_df.select("order_id"), load_name),
            _LINE_KEY,
        )
        parent_writes = [
            partial(self._note, name, batch[f"{name}s"], load_name)
            for name in self.parents
        ]
        new_keys_df = clear_partitioning(new_df).select(*_LINE_KEY).distinct()
        run_concurrently(
            self.spark,
            [*parent_writes, partial(self.seen.append, new_keys_df, load_name)],
        )

        lines_df = self.waiting().unionByName(new_df, allowMissingColumns=True)
        order_ids_df = (
            self.waiting().select("order_id").union(incoming_df.select("order_id"))
        )
        self.lines.replace_parts(
            self._try(lines_df, order_ids_df, batch_no), load_name, parts=[_PENDING]
        )

    def waiting(self) -> DataFrame:
        """Return the lines that are still missing a parent record."""
        return self.lines.read_parts([_PENDING])

    def loaded(self) -> DataFrame:
        """Return all released lines, whether or not they were deferred."""
        return self.lines.read().filter("released_batch_no IS NOT NULL")

    def late_lines(self) -> DataFrame:
        """Return the lines that were deferred; `released_batch_no` is null if still pending."""
        return self.lines.read().filter("waited_for IS NOT NULL")

    def _note(self, parent_name: str, df: DataFrame, load_name: str) -> None:
        table = self.parents[parent_name]
        key = f"{parent_name}_id"
        existing_df = (
            table.read_among(df.select(key)) if table is self.orders else table.read()
        )
        new_df = filter_new_rows(df, existing_df, [key])
        table.append(
            get_first_version(new_df.select(*table.columns, "batch_no"), key), load_name
        )

    def _try(
        self, lines_df: DataFrame, order_ids_df: DataFrame, batch_no: int
    ) -> DataFrame:
        def join_parent(df: DataFrame, name: str, parent_df: DataFrame) -> DataFrame:
            return lookup_join(
                df,
                parent_df.withColumn(f"has_{name}", F.lit(True)),
                f"{name}_id",
                "left",
            )

        # Join customers to orders first, or all lines without an order would share a null join key.
        orders_df = self.orders.read_among(order_ids_df)
        orders_df = join_parent(orders_df, "customer", self.parents["customer"].read())
        lines_df = join_parent(lines_df, "order", orders_df)
        lines_df = join_parent(lines_df, "product", self.parents["product"].read())
        missing_parent = F.coalesce(
            *[F.when(F.isnull(f"has_{name}"), name) for name in self.parents]
        )
        status_columns = {
            "released_batch_no": F.when(
                missing_parent.isNull(), F.lit(batch_no).cast("bigint")
            ),
            "waited_for": F.coalesce("waited_for", missing_parent),
        }
        return lines_df.withColumns(status_columns)


def recover_late_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all batches through the pending line buffer and return the deferred lines."""
    buffer = PendingLineBuffer(
        resolve_output_folder(spark, output_dir) / "waiting_room"
    )
    table_names = ["order_items", "orders", "products", "customers"]
    for batch_no, batch in iter_pending_batches(
        read_raw_tables(spark, data_dir, table_names), buffer.lines.has_batch
    ):
        buffer.take_batch(batch, batch_no)
    return buffer.late_lines()
