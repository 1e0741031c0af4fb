"""A mapping from order lines to gapless surrogate keys."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.merge import filter_new_rows
from tillstar.operators.rows import drop_nulls
from tillstar.operators.running import with_row_numbers
from tillstar.sinks.ranged import RangePartitionedTable
from tillstar.sinks.tables import get_batch_load_name
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import iter_pending_batches, read_raw_tables
from tillstar.sources.scratch import resolve_output_folder

_NATURAL_KEY = ("order_id", "product_id")


def get_key_map_table(folder: Folder) -> RangePartitionedTable:
    """Return the table mapping each (order_id, product_id) to its first batch and surrogate key."""
    schema = "order_id bigint, product_id bigint, batch_no bigint, line_key bigint"
    return RangePartitionedTable(folder, schema, "order_id", "line_key")


def allocate_line_keys(
    key_map: RangePartitionedTable, order_lines: DataFrame, load_name: str
) -> None:
    """Assign keys to a batch's new lines by order and product, after the highest stored key."""
    if key_map.has(load_name):
        return
    incoming_df = (
        drop_nulls(order_lines, *_NATURAL_KEY)
        .select(*_NATURAL_KEY, "batch_no")
        .distinct()
    )
    new_df = filter_new_rows(
        incoming_df, key_map.read_among(order_lines.select("order_id")), _NATURAL_KEY
    )
    numbered_df = with_row_numbers(
        new_df, _NATURAL_KEY, "line_key", after=key_map.highest_key()
    )
    key_map.append(numbered_df, load_name)


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys 1 to n to the order lines, batch by batch, and return the key map."""
    key_map = get_key_map_table(resolve_output_folder(spark, output_dir) / "line_keys")
    all_batches = read_raw_tables(spark, data_dir, ["order_items"])
    for batch_no, raw in iter_pending_batches(all_batches, key_map.has_batch):
        allocate_line_keys(key_map, raw["order_items"], get_batch_load_name(batch_no))
    return key_map.read()
