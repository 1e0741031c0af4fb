"""The order-line fact table: joining lines to orders and looking up their dimension keys."""

from pyspark.sql import DataFrame

from tillstar.functions.dates import date_key
from tillstar.operators.joins import lookup_join
from tillstar.operators.merge import keep_first_batch_rows, find_resent_keys
from tillstar.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    ORDER_STATUS,
    PRODUCT,
    SHIPPER,
    Dimension,
)
from tillstar.sources.scratch import materialize

# Star schema tables, keyed by table name.
StarTables = dict[str, DataFrame]

FACT = "fact_order_item"
FACT_GRAIN = ("order_id", "product_key")
FACT_SCHEMA = """order_item_key bigint, order_id bigint, product_key bigint, customer_key bigint,
    shipper_key bigint, status_key bigint, order_date_key int, quantity bigint,
    unit_price decimal(12,2), extended_price decimal(12,2), batch_no bigint"""


def build_fact_candidates(
    orders: DataFrame,
    order_lines: DataFrame,
    star: StarTables,
    *,
    by_arrival: bool = True
) -> DataFrame:
    """Return the order lines that match an order in the same batch and all four dimensions.

    With `by_arrival`, lookups are point-in-time and ignore dimension rows from later batches.
    Dimension keys are looked up before lines are joined to orders. This avoids shuffling the wide
    joined rows and keeps each order's lines colocated rather than skewed by popular products.
    """

    def with_surrogate_key(df: DataFrame, dimension: Dimension) -> DataFrame:
        key_lookup_df = star[dimension.name].selectExpr(
            dimension.natural_id, dimension.key, "batch_no AS arrived_in"
        )
        matched_df = lookup_join(df, key_lookup_df, dimension.natural_id)
        eligible_df = (
            matched_df.filter("arrived_in <= batch_no") if by_arrival else matched_df
        )
        return eligible_df.drop(dimension.natural_id, "arrived_in")

    order_headers_df = orders.withColumn("order_date_key", date_key("order_date"))
    for dimension in (ORDER_STATUS, SHIPPER, CUSTOMER):
        order_headers_df = with_surrogate_key(order_headers_df, dimension)
    return lookup_join(
        with_surrogate_key(order_lines, PRODUCT),
        order_headers_df,
        ["batch_no", "order_id"],
    )


def build_deduplicated_candidates(
    orders: DataFrame, order_lines: DataFrame, star: StarTables
) -> DataFrame:
    """Build fact candidates across batches, keeping the first batch's rows per order and product.

    Only the few orders that appear in multiple batches can have cross-batch duplicates, so only
    those are deduplicated. All other order lines skip that step and its extra shuffle.
    """
    resent_ids_df = materialize(
        find_resent_keys(orders, ["order_id"]).select("order_id")
    )
    resent_inputs = [
        lookup_join(df, resent_ids_df, "order_id", "left_semi")
        for df in (orders, order_lines)
    ]
    deduplicated_df = keep_first_batch_rows(
        materialize(build_fact_candidates(*resent_inputs, star)), FACT_GRAIN
    )
    single_batch_orders_df = lookup_join(orders, resent_ids_df, "order_id", "left_anti")
    return build_fact_candidates(single_batch_orders_df, order_lines, star).unionByName(
        deduplicated_df
    )


def with_dimension_attributes(
    fact: DataFrame, dimension: Dimension, star: StarTables, *attributes: str
) -> DataFrame:
    """Join a dimension's `attributes` (column names or SQL expressions) onto the fact rows."""
    return lookup_join(
        fact, star[dimension.name].selectExpr(dimension.key, *attributes), dimension.key
    )


def resolve_natural_keys(star: StarTables) -> DataFrame:
    """Return the fact table with each dimension's surrogate key replaced by its natural key."""
    fact_df = star[FACT]
    natural_ids = {dimension.key: dimension.natural_id for dimension in DIMENSIONS}
    output_columns = [natural_ids.get(column, column) for column in fact_df.columns]
    for dimension in DIMENSIONS:
        fact_df = with_dimension_attributes(
            fact_df, dimension, star, dimension.natural_id
        )
    return fact_df.select(output_columns)
