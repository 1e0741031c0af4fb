"""Readers for the landed feed history in a data folder, stored as one Parquet dataset per table.

- `raw_<table>.parquet` holds a typed table, with `batch_no` identifying each row's source batch.
- `batch_csv_lines.parquet` holds batches of CSV files as one row per line.
- `dirty_csv_lines.parquet` holds the dirty feed's files in the same way, without batches.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.layouts import BATCH_LAYOUTS
from tillstar.sources.scratch import create_scratch_folder

# Typed tables by layout name; each has its layout's columns and batch_no.
RawTables = dict[str, DataFrame]

LANDED_TABLES = (
    "orders",
    "order_items",
    "products",
    "product_categories",
    "categories",
    "customers",
    "addresses",
    "shippers",
    "order_statuses",
    "payments",
)
DIRTY_LINES_SCHEMA = (
    "table_name string, file_no bigint, line_no bigint, line_text string"
)
BATCH_LINES_SCHEMA = f"{DIRTY_LINES_SCHEMA}, batch_no bigint"

# Above this many batches, partitioning the tables once is cheaper than scanning them per batch.
MAX_FILTERED_BATCHES = 6


def get_raw_schema(name: str) -> str:
    """Return the DDL schema of a raw table, including `batch_no`."""
    return f"{BATCH_LAYOUTS[name].schema}, batch_no bigint"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all batches of one raw table."""
    return spark.read.schema(get_raw_schema(name)).parquet(
        f"{data_dir}/raw_{name}.parquet"
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = LANDED_TABLES
) -> RawTables:
    """Read all batches of the named raw tables."""
    return {name: read_raw_table(spark, data_dir, name) for name in names}


def read_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines of all batches, including headers."""
    return spark.read.schema(BATCH_LINES_SCHEMA).parquet(
        f"{data_dir}/batch_csv_lines.parquet"
    )


def read_dirty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV lines of the dirty feed, including headers."""
    return spark.read.schema(DIRTY_LINES_SCHEMA).parquet(
        f"{data_dir}/dirty_csv_lines.parquet"
    )


def list_batch_numbers(*tables: DataFrame) -> list[int]:
    """Return the distinct batch numbers across the tables, oldest first."""
    batch_numbers = reduce(
        DataFrame.union, [table.select("batch_no") for table in tables]
    )
    return sorted(row.batch_no for row in batch_numbers.distinct().collect())


def select_batch(raw: RawTables, batch_no: int) -> RawTables:
    """Filter each table to a single batch."""
    return {
        name: with_batch_no(table.filter(f"batch_no = {batch_no}"), batch_no)
        for name, table in raw.items()
    }


def with_batch_no(rows: DataFrame, batch_no: int) -> DataFrame:
    """Set `batch_no` to a literal, which Spark optimizes out of joins and groupings."""
    return rows.withColumn("batch_no", F.expr(f"{batch_no}L"))


def iter_pending_batches(
    raw: RawTables, is_done: Callable[[int], bool] = lambda _: False
) -> Iterator[tuple[int, RawTables]]:
    """Yield the batch number and tables of each unprocessed batch, oldest first."""
    pending_batches = [
        batch_no
        for batch_no in list_batch_numbers(*raw.values())
        if not is_done(batch_no)
    ]
    if len(pending_batches) > MAX_FILTERED_BATCHES:
        raw = {
            name: _partition_by_batch(table.filter(f"batch_no >= {pending_batches[0]}"))
            for name, table in raw.items()
        }
    for batch_no in pending_batches:
        yield batch_no, select_batch(raw, batch_no)


def _partition_by_batch(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage partitioned by `batch_no` and read them back."""
    path = create_scratch_folder(rows.sparkSession, "batches").path
    rows.write.parquet(path, partitionBy="batch_no")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
