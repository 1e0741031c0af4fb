"""Recompute order totals from order lines and backfill them into orders and payments."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import MONEY, TOTAL, line_amount, sum_or_zero
from tillstar.operators.joins import lookup_join
from tillstar.session import run_concurrently
from tillstar.sinks.tables import Table
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import RawTables, get_raw_schema, read_raw_tables
from tillstar.sources.scratch import materialize, resolve_output_folder

_AMOUNT_COLUMNS = {"orders": "total_amount", "payments": "amount"}


def compute_line_totals(lines_df: DataFrame) -> DataFrame:
    """Sum line amounts per batch and order as `line_total`; a null quantity or price adds 0."""
    return lines_df.groupBy("batch_no", "order_id").agg(
        sum_or_zero(line_amount()).alias("line_total")
    )


def write_backfilled_totals(raw: RawTables, folder: Folder) -> dict[str, Table]:
    """Write orders and payments with their amount replaced by the order's line total.

    The total is null if the order has no lines in the row's batch. The original source amount
    is preserved in a new `old_amount` column.
    """
    totals_df = materialize(compute_line_totals(raw["order_items"]))

    def backfill_table(name: str, amount_column: str) -> Table:
        widened_schema = get_raw_schema(name).replace(MONEY, TOTAL)
        table = Table(folder / name, f"{widened_schema}, old_amount {MONEY}")
        joined_df = lookup_join(raw[name], totals_df, ["batch_no", "order_id"], "left")
        table.replace(
            joined_df.withColumns(
                {"old_amount": F.col(amount_column), amount_column: F.col("line_total")}
            )
        )
        return table

    writes = [
        partial(backfill_table, name, amount_column)
        for name, amount_column in _AMOUNT_COLUMNS.items()
    ]
    return dict(zip(_AMOUNT_COLUMNS, run_concurrently(folder.spark, writes)))


def backfill_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill line totals into orders and payments; return each row's old and new amount."""
    raw = read_raw_tables(spark, data_dir, ["orders", "order_items", "payments"])
    tables = write_backfilled_totals(
        raw, resolve_output_folder(spark, output_dir) / "backfilled"
    )
    orders_df = (
        tables["orders"].read().withColumn("payment_id", F.lit(None).cast("bigint"))
    )
    common_columns = ["batch_no", "order_id", "payment_id", "old_amount"]
    return orders_df.selectExpr(
        "'orders' AS table_name", *common_columns, "total_amount AS new_amount"
    ).union(
        tables["payments"].read().selectExpr("'payments'", *common_columns, "amount")
    )
