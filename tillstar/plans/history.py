"""The star schema computed directly from landed batches, for reports that need no warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import line_amount, total
from tillstar.operators.joins import lookup_join
from tillstar.operators.merge import keep_first_batch_rows, find_resent_keys
from tillstar.operators.ranking import get_first_per_key
from tillstar.operators.rows import drop_nulls
from tillstar.plans.calendar import build_calendar
from tillstar.plans.dimensions import (
    CUSTOMER,
    ORDER_STATUS,
    PRODUCT,
    SHIPPER,
    deduplicate_shippers_and_statuses,
    with_lowest_category,
)
from tillstar.plans.fact import FACT, FACT_GRAIN, StarTables, build_fact_candidates
from tillstar.sources.landed import RawTables, read_raw_tables
from tillstar.sources.scratch import materialize

# The raw tables that determine which order lines are loaded into the fact table.
FACT_SOURCES = (
    "orders",
    "order_items",
    "products",
    "product_categories",
    "categories",
    "customers",
    "shippers",
    "order_statuses",
)


def get_first_seen_batches(
    df: DataFrame, key: str, output_column: str = "batch_no"
) -> DataFrame:
    """Return each non-null key with its earliest batch number in `output_column`."""
    return drop_nulls(df, key).groupBy(key).agg(F.min("batch_no").alias(output_column))


def build_aggregated_star(raw: RawTables, fact_columns: Sequence[str]) -> StarTables:
    """Build the star schema as if batches were merged in order, aggregated to `fact_columns`.

    Fact rows are grouped by the selected keys: `quantity` and `extended_price` are summed, and
    `line_count` is the row count. Natural keys are used in place of surrogate keys, and the
    product name is the only product or customer attribute included.

    Lines are joined to orders once. Only orders that appear in multiple batches can have
    cross-batch duplicates, so only their lines are aggregated separately and then deduplicated.
    """
    star = _build_dimensions(raw)
    resent_ids_df = find_resent_keys(raw["orders"], ["order_id"]).selectExpr(
        "order_id", "true AS is_resent"
    )
    orders_df = lookup_join(raw["orders"], resent_ids_df, "order_id", "left")
    resent_key_columns = {
        f"resent_{column}": F.expr(f"if(is_resent, {column}, NULL)")
        for column in FACT_GRAIN
    }
    measures = {"quantity": F.sum("quantity"), "extended_price": total(line_amount())}
    aggregated_df = materialize(
        build_fact_candidates(orders_df, raw["order_items"], star)
        .withColumns(resent_key_columns)
        .groupBy(
            *sorted({*fact_columns, "batch_no"} - set(measures)), *resent_key_columns
        )
        .agg(
            F.count("*").alias("line_count"),
            *[
                measures[column].alias(column)
                for column in fact_columns
                if column in measures
            ],
        )
    )
    deduplicated_df = keep_first_batch_rows(
        drop_nulls(aggregated_df, *resent_key_columns), list(resent_key_columns)
    )
    fact_df = (
        aggregated_df.filter("resent_order_id IS NULL")
        .union(deduplicated_df)
        .select(*fact_columns, "line_count")
    )
    return star | {FACT: fact_df, "dim_date": build_calendar(fact_df.sparkSession)}


def load_aggregated_star(
    spark: SparkSession, data_dir: str, *fact_columns: str
) -> StarTables:
    """Read the raw tables from `data_dir` and apply `build_aggregated_star`."""
    return build_aggregated_star(
        read_raw_tables(spark, data_dir, FACT_SOURCES), fact_columns
    )


def _build_dimensions(raw: RawTables) -> StarTables:
    raw = deduplicate_shippers_and_statuses(raw)
    products_df = with_lowest_category(
        raw["products"].select("batch_no", "product_id", "name"), raw
    )
    dimension_dfs = {
        PRODUCT: get_first_per_key(products_df, ["product_id"], ["batch_no", "name"]),
        CUSTOMER: get_first_seen_batches(raw["customers"], "customer_id"),
        SHIPPER: raw["shippers"],
        ORDER_STATUS: raw["order_statuses"],
    }
    return {
        dimension.name: df.withColumn(dimension.key, F.col(dimension.natural_id))
        for dimension, df in dimension_dfs.items()
    }
