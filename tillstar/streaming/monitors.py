"""Streaming alerts on incoming files for high reject rates and low stock."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.money import safe_divide
from tillstar.operators.ranking import get_first_per_key, get_latest_version
from tillstar.operators.records import (
    validate_records,
    parse_records,
    filter_record_lines,
)
from tillstar.operators.rows import drop_nulls
from tillstar.sinks.ranged import UpsertTable, RangePartitionedTable
from tillstar.sinks.tables import Table
from tillstar.sources.csv_files import restore_files, stream_records
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import (
    BATCH_LINES_SCHEMA,
    read_batch_lines,
    list_batch_numbers,
)
from tillstar.sources.layouts import BATCH_LAYOUTS
from tillstar.sources.scratch import cached
from tillstar.streaming.job import StreamJob, for_each_trigger, publish_changes
from tillstar.streaming.replay import split_in_half, replay, create_replay_folders

# A file raises an alert if its reject rate exceeds 1 / ALERT_ONE_IN.
ALERT_ONE_IN = 100


class RejectMonitor(StreamJob):
    """Validates numbered CSV lines arriving in any order and tracks reject counts per file."""

    def __init__(self, landing: Folder, folder: Folder, **source_options):
        super().__init__(landing, folder, **source_options)
        schema = """batch_no bigint, table_name string, file_no bigint, record_count bigint,
            rejected_count bigint, first_rejected_line bigint, reject_rate double,
            is_alert boolean"""
        self.files = UpsertTable(
            folder / "files", schema, ["batch_no", "table_name", "file_no"]
        )

    def writer(self) -> DataStreamWriter:
        lines = self.parquet_stream(self.landing, BATCH_LINES_SCHEMA)
        record_count = F.count("*")
        rejected_count = F.count("reason")
        file_stats = (
            validate_records(filter_record_lines(lines, BATCH_LAYOUTS))
            .groupBy(self.files.keys)
            .agg(
                record_count.alias("record_count"),
                rejected_count.alias("rejected_count"),
                F.expr("min(if(reason IS NULL, NULL, line_no))").alias(
                    "first_rejected_line"
                ),
                safe_divide(rejected_count, record_count).alias("reject_rate"),
                (rejected_count * ALERT_ONE_IN > record_count).alias("is_alert"),
            )
        )
        return publish_changes(file_stats, self.files)

    def tables(self) -> list[Table]:
        return [self.files]

    def result(self) -> DataFrame:
        return self.files.read()


class LowStockAlerts(StreamJob):
    """Emits one alert each time a stock position drops to or below its reorder level.

    Watches inventory CSV files in `batch_no=<n>` folders. Batches must arrive in order, each with
    all of its files at once, because a position's snapshot is its latest record in the batch.
    """

    def __init__(self, landing: Folder, folder: Folder):
        super().__init__(landing, folder)
        snapshot_schema = """inventory_id bigint, batch_no bigint, product_id bigint,
            quantity_available bigint, reorder_level bigint"""
        self.positions = UpsertTable(
            folder / "positions", snapshot_schema, ["inventory_id"]
        )
        alert_schema = f"{snapshot_schema}, previous_quantity bigint"
        self.alerts = RangePartitionedTable(
            folder / "alerts", alert_schema, "inventory_id"
        )

    def writer(self) -> DataStreamWriter:
        lines = stream_records(self.landing.create(), **self.source_options)
        records = parse_records(lines, BATCH_LAYOUTS["inventory"])
        complete_records = drop_nulls(
            records, "inventory_id", "quantity_available", "reorder_level"
        )
        valid_records = complete_records.filter("reason IS NULL").select(
            *self.positions.columns, "last_updated"
        )
        return for_each_trigger(valid_records, self.compare)

    def compare(self, records: DataFrame, load: str) -> None:
        """Compare new and previous snapshots, appending alerts before upserting the positions."""
        latest_first = F.desc_nulls_last("last_updated")
        sort_order = [latest_first, "quantity_available", "reorder_level", "product_id"]
        snapshots = get_first_per_key(
            records, ["inventory_id", "batch_no"], sort_order
        ).drop("last_updated")
        window = Window.partitionBy("inventory_id").orderBy("batch_no")
        is_low = F.col("quantity_available") <= F.col("reorder_level")
        lag_columns = {
            "was_low": F.lag(is_low, default=False).over(window),
            "previous_quantity": F.lag("quantity_available").over(window),
        }
        with cached(snapshots):
            existing_snapshots = self.positions.read_among(
                snapshots.select("inventory_id")
            )
            alerts = (
                snapshots.withColumn("is_new", F.lit(True))
                .union(existing_snapshots.withColumn("is_new", F.lit(False)))
                .withColumns(lag_columns)
                .filter(F.col("is_new") & is_low & ~F.col("was_low"))
            )
            self.alerts.append(alerts, load)
            self.positions.upsert(get_latest_version(snapshots, "inventory_id"), load)
        self.alerts.compact_crowded()

    def tables(self) -> list[Table]:
        return [self.alerts, self.positions]

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV lines, with a restart midway, and return per-file reject stats and alerts."""
    lines = read_batch_lines(spark, data_dir)
    return replay(
        RejectMonitor(*create_replay_folders(spark)),
        lines,
        split_in_half(list_batch_numbers(lines)),
    )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all inventory files, with a restart midway, and return the low-stock alerts."""
    lines = read_batch_lines(spark, data_dir).filter("table_name = 'inventory'")
    job = LowStockAlerts(*create_replay_folders(spark))
    return replay(
        job, lines, split_in_half(list_batch_numbers(lines)), land=restore_files
    )
