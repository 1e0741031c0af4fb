"""Export the latest batch's new orders as a feed whose IDs continue from the existing maximum."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import line_amount, zero_if_null, total
from tillstar.operators.joins import lookup_join
from tillstar.operators.rows import drop_nulls
from tillstar.operators.running import with_row_numbers
from tillstar.session import run_concurrently
from tillstar.sinks.exports import CsvExport
from tillstar.sources.deliveries import delivering
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import (
    RawTables,
    list_batch_numbers,
    select_batch,
    read_raw_tables,
)
from tillstar.sources.layouts import BATCH_LAYOUTS
from tillstar.sources.scratch import materialize, resolve_output_folder


def write_next_feed(
    raw: RawTables, folder: Folder, payment_method: str = "Invoice"
) -> DataFrame:
    """Write the orders first seen in the latest batch to a loadable batch folder.

    Orders and payments get consecutive IDs after the previous maximum IDs, lines are repriced at
    the batch's list prices, and each order gets a recomputed total and a matching captured payment.
    Returns one row per order with its source and new IDs, line count and total.

    A rerun overwrites the files. A warehouse does not load the folder until all files are written.
    """
    batch_no = max(list_batch_numbers(raw["orders"]), default=0)
    batch = {
        name: df.withColumnRenamed("order_id", "source_order_id")
        for name, df in select_batch(raw, batch_no).items()
    }
    prices_df = (
        batch["products"]
        .groupBy("product_id")
        .agg(F.min("base_price").alias("unit_price"))
    )
    lines_df = lookup_join(
        batch["order_items"].drop("unit_price"), prices_df, "product_id", "left"
    )
    new_orders_df = materialize(_with_totals(_renumber_orders(raw, batch_no), lines_df))

    order_lookup_df = new_orders_df.select(
        "source_order_id", "order_id", "total_amount"
    )
    feed_tables = {
        "orders": lookup_join(
            batch["orders"].drop("total_amount"), order_lookup_df, "source_order_id"
        ),
        "order_items": lookup_join(lines_df, order_lookup_df, "source_order_id"),
        "payments": new_orders_df.withColumns(
            {
                "payment_method": F.lit(payment_method),
                "payment_date": F.col("order_date"),
                "amount": F.col("total_amount"),
                "status": F.lit("Captured"),
            }
        ),
    }
    writes = [
        partial(
            CsvExport(folder / name).replace, df.select(BATCH_LAYOUTS[name].columns)
        )
        for name, df in feed_tables.items()
    ]
    with delivering(folder):
        run_concurrently(folder.spark, writes)
    return new_orders_df.drop("order_date")


def _renumber_orders(raw: RawTables, batch_no: int) -> DataFrame:
    is_earlier_batch = F.col("batch_no") < batch_no
    max_order_id = _max_key_or_zero(raw["orders"].filter(is_earlier_batch), "order_id")
    max_payment_id = _max_key_or_zero(
        raw["payments"].filter(is_earlier_batch), "payment_id"
    )
    new_orders_df = (
        drop_nulls(raw["orders"], "order_id")
        .groupBy(F.col("order_id").alias("source_order_id"))
        .agg(
            F.min("batch_no").alias("batch_no"), F.min("order_date").alias("order_date")
        )
        .filter(~is_earlier_batch)
    )
    return with_row_numbers(new_orders_df, ["source_order_id"], "number").select(
        "source_order_id",
        (F.col("number") + max_order_id).alias("order_id"),
        (F.col("number") + max_payment_id).alias("payment_id"),
        "order_date",
    )


def _max_key_or_zero(df: DataFrame, key: str) -> Column:
    return df.agg(zero_if_null(F.max(key))).scalar()


def _with_totals(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    totals_df = lines_df.groupBy("source_order_id").agg(
        F.count("*").alias("line_count"), total(line_amount()).alias("total_amount")
    )
    return orders_df.join(totals_df, "source_order_id", "left").withColumns(
        {
            "line_count": zero_if_null("line_count"),
            "total_amount": zero_if_null("total_amount"),
        }
    )


def export_incremental_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the next incremental feed to a batch folder; return one row per new order."""
    raw = read_raw_tables(
        spark, data_dir, ["orders", "order_items", "products", "payments"]
    )
    return write_next_feed(raw, resolve_output_folder(spark, output_dir))
