"""Parse and validate the dirty feed using its source-specific layouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import csv_fields
from tillstar.operators.joins import lookup_join
from tillstar.operators.records import (
    filter_record_lines,
    parse_well_formed_records,
    with_field_texts,
)
from tillstar.session import run_concurrently
from tillstar.sinks.tables import Table
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import read_dirty_lines
from tillstar.sources.layouts import BATCH_LAYOUTS, DIRTY_LAYOUTS
from tillstar.sources.scratch import materialize, resolve_output_folder


def standardize_order_lines(lines: DataFrame) -> DataFrame:
    """Map the feed's order lines to the standard layout; `reason` is set if a field is invalid.

    The feed puts price before quantity, so the standard loader would silently swap them.
    """
    return parse_well_formed_records(lines, DIRTY_LAYOUTS["order_items"]).selectExpr(
        "Order_Order_id AS order_id",
        "Product_product_id AS product_id",
        "Quantity AS quantity",
        "MRP AS unit_price",
        "reason",
    )


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Return standardized order lines with a `verdict` from value and foreign key checks."""
    items = standardize_order_lines(lines)
    for parent in ("order", "product"):
        records = parse_well_formed_records(lines, DIRTY_LAYOUTS[f"{parent}s"].first(1))
        parent_keys = records.selectExpr(
            f"{parent.title()}_id AS {parent}_id", f"true AS has_{parent}"
        )
        items = lookup_join(items, parent_keys.distinct(), f"{parent}_id", "left")
    columns = BATCH_LAYOUTS["order_items"].columns
    validation_status = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(
            F.expr(" OR ".join(f"{column} IS NULL" for column in columns)),
            "missing_value",
        )
        .when(F.isnull("has_order"), "unknown_order")
        .when(F.isnull("has_product"), "unknown_product")
        .otherwise("ok")
    )
    return items.select(*columns, validation_status.alias("verdict"))


def write_conformed_lines(lines: DataFrame, folder: Folder) -> DataFrame:
    """Write valid order lines to `order_items` and the rest to `quarantine`; return all rows."""
    validated_lines = materialize(validate_order_lines(lines))
    schema = BATCH_LAYOUTS["order_items"].schema
    order_items_table = Table(folder / "order_items", schema)
    quarantine_table = Table(folder / "quarantine", f"{schema}, verdict string")
    writes = [
        lambda: order_items_table.replace(validated_lines.filter("verdict = 'ok'")),
        lambda: quarantine_table.replace(validated_lines.filter("verdict != 'ok'")),
    ]
    run_concurrently(folder.spark, writes)
    return validated_lines


def parse_stock_flags(lines: DataFrame) -> DataFrame:
    """Return each well-formed product record's in-stock flag as raw text and as a boolean."""
    stock_index = DIRTY_LAYOUTS["products"].columns.index("Stock")
    return (
        with_field_texts(filter_record_lines(lines, ["products"]), stock_index + 1)
        .filter("NOT is_broken")
        .selectExpr(
            f"{csv_fields.cast_field('text_0', 'long')} AS product_id",
            f"nullif(text_{stock_index}, '') AS stock_text",
        )
        .withColumn("in_stock", F.expr(csv_fields.cast_field("stock_text", "boolean")))
        .withColumn(
            "is_invalid", F.expr(csv_fields.is_invalid("stock_text", "in_stock"))
        )
    )


def conform_dirty_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map the dirty feed's order lines to the standard layout and quarantine invalid rows."""
    folder = resolve_output_folder(spark, output_dir) / "conformed"
    return write_conformed_lines(read_dirty_lines(spark, data_dir), folder)


def normalise_stock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dirty feed's inconsistently formatted in-stock flags to booleans."""
    return parse_stock_flags(read_dirty_lines(spark, data_dir))
