"""Streaming ingestion of order lines into insert-only tables.

Source batches must arrive in order, but a micro-batch may contain part of one or span several.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import date_from_key
from tillstar.loading.quarantine import parse_for_load, reject_schema
from tillstar.operators.merge import find_resent_keys, drop_resent_rows
from tillstar.plans.dimensions import DIMENSIONS
from tillstar.plans.fact import resolve_natural_keys
from tillstar.plans.star import StarSchema
from tillstar.session import run_concurrently
from tillstar.sinks.ranged import RangePartitionedTable
from tillstar.sinks.tables import Table, get_batch_load_name, get_common_loads
from tillstar.sources.csv_files import restore_files, stream_records
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import (
    read_batch_lines,
    list_batch_numbers,
    select_batch,
    get_raw_schema,
    read_raw_table,
    read_raw_tables,
)
from tillstar.sources.layouts import BATCH_LAYOUTS
from tillstar.sources.scratch import cached
from tillstar.streaming.job import StreamJob, for_each_trigger
from tillstar.streaming.replay import (
    split_by_batch,
    split_in_half,
    replay,
    create_replay_folders,
)


class OrderLineDrops(StreamJob):
    """Ingests each order-line CSV file in `batch_no=<n>` folders once and merges its records."""

    def __init__(self, landing: Folder, folder: Folder, **source_options):
        super().__init__(landing, folder, **source_options)
        self.lines = RangePartitionedTable(
            folder / "order_items", get_raw_schema("order_items"), "order_id"
        )
        quarantine_schema = f"batch_no bigint, {reject_schema()}"
        self.quarantine = RangePartitionedTable(
            folder / "quarantine", quarantine_schema, "batch_no", ids_per_range=1000
        )

    def writer(self) -> DataStreamWriter:
        records = stream_records(self.landing.create(), **self.source_options)
        return for_each_trigger(
            parse_for_load(records, BATCH_LAYOUTS["order_items"]), self.merge
        )

    def merge(self, records: DataFrame, load: str) -> None:
        """Append valid records and quarantine rejected ones.

        Valid records whose (order_id, product_id) key appears in an earlier batch are skipped.
        """
        with cached(records):
            rejected_records = records.filter("reason IS NOT NULL")
            valid_lines = records.filter("reason IS NULL").select(self.lines.columns)
            existing_lines = self.lines.read_among(valid_lines.select("order_id"))
            resent_keys = find_resent_keys(
                valid_lines.unionByName(existing_lines), ["order_id", "product_id"]
            )
            write_tasks = [
                lambda: self.quarantine.append(rejected_records, load),
                lambda: self.lines.append(
                    drop_resent_rows(valid_lines, resent_keys), load
                ),
            ]
            run_concurrently(self.spark, write_tasks)
        for table in self.tables():
            table.compact_crowded()

    def tables(self) -> list[RangePartitionedTable]:
        return [self.lines, self.quarantine]

    def result(self) -> DataFrame:
        return self.lines.read()


class FactStream(StreamJob):
    """Loads a star schema's fact table from a stream of typed order lines.

    Orders and dimension source tables are re-read from `data_dir` in each micro-batch. A source
    batch's orders and dimension data must be available there before its order lines land.
    """

    def __init__(
        self, landing: Folder, folder: Folder, data_dir: str, **source_options
    ):
        super().__init__(landing, folder, **source_options)
        self.data_dir = data_dir
        self.star = StarSchema(folder / "star")

    def writer(self) -> DataStreamWriter:
        lines = self.parquet_stream(self.landing, get_raw_schema("order_items"))
        return for_each_trigger(lines, self.merge)

    def merge(self, lines: DataFrame, load: str) -> None:
        """For each source batch in `lines`, load the dimensions up to it and append its lines."""
        raw_tables = {
            "orders": read_raw_table(self.spark, self.data_dir, "orders"),
            "order_items": lines,
        }
        if not (batch_numbers := list_batch_numbers(lines)):
            self.star.fact.append(self.star.fact.read_folders([]), load)
        for batch_no in batch_numbers:
            self._catch_up_dimensions(batch_no)
            self.star.merge_lines(
                select_batch(raw_tables, batch_no), batch_no, f"{load}_{batch_no}"
            )
        self.star.fact.compact_crowded()

    def tables(self) -> list[Table]:
        return [self.star.fact]

    def result(self) -> DataFrame:
        return resolve_natural_keys(self.star.read()).select(
            "order_id",
            *[dimension.natural_id for dimension in DIMENSIONS],
            date_from_key("order_date_key").alias("order_date"),
            "quantity",
            "extended_price",
            "batch_no",
        )

    def _catch_up_dimensions(self, last_batch_no: int) -> None:
        sources = [source for dimension in DIMENSIONS for source in dimension.sources]
        raw_tables = read_raw_tables(self.spark, self.data_dir, sources)
        dimension_tables = [
            self.star.tables[dimension.name] for dimension in DIMENSIONS
        ]
        merged_loads = set(get_common_loads(dimension_tables))
        if get_batch_load_name(last_batch_no) in merged_loads:
            return
        for batch_no in list_batch_numbers(*raw_tables.values()):
            if (
                batch_no <= last_batch_no
                and get_batch_load_name(batch_no) not in merged_loads
            ):
                self.star.merge_dimensions(
                    select_batch(raw_tables, batch_no), get_batch_load_name(batch_no)
                )


def stream_order_item_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order-line files one source batch at a time and return the merged table."""
    lines = read_batch_lines(spark, data_dir).filter("table_name = 'order_items'")
    job = OrderLineDrops(*create_replay_folders(spark))
    return replay(
        job, lines, split_by_batch(list_batch_numbers(lines)), land=restore_files
    )


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines, with a restart midway, and return fact rows with natural keys."""
    lines = read_raw_table(spark, data_dir, "order_items")
    job = FactStream(*create_replay_folders(spark), data_dir)
    return replay(job, lines, split_in_half(list_batch_numbers(lines)))
