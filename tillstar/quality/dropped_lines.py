"""Reports on why order lines are dropped from the fact table and how much revenue is affected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import line_amount, sum_or_zero
from tillstar.operators.joins import lookup_join
from tillstar.operators.merge import filter_new_rows, find_resent_keys
from tillstar.operators.rows import drop_nulls
from tillstar.plans.dimensions import with_lowest_category
from tillstar.plans.history import FACT_SOURCES, get_first_seen_batches
from tillstar.sinks.tables import Table
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import RawTables, get_raw_schema, read_raw_tables
from tillstar.sources.scratch import materialize, resolve_output_folder

DROPPED_LINES_SCHEMA = f"""{get_raw_schema("order_items")}, customer_id bigint, shipper_id bigint,
    order_status_id bigint, outcome string"""


def classify_line_outcomes(raw: RawTables) -> DataFrame:
    """Join each line to all matching order rows in its batch and classify its fact merge outcome.

    `outcome` is the first applicable value among no_order, already_loaded, no_product, no_customer,
    no_shipper, no_status and loaded.
    """
    resent_ids_df = find_resent_keys(raw["orders"], ["order_id"]).selectExpr(
        "order_id", "true AS is_resent"
    )
    orders_df = lookup_join(
        raw["orders"], materialize(resent_ids_df), "order_id", "left"
    )
    orders_df = orders_df.withColumn("order_outcome", F.lit("loaded"))
    for source, key, outcome in (
        ("order_statuses", "order_status_id", "no_status"),
        ("shippers", "shipper_id", "no_shipper"),
        ("customers", "customer_id", "no_customer"),
    ):
        orders_df = _with_arrival_flag(orders_df, raw[source], key).withColumn(
            "order_outcome",
            F.when(F.col("has_arrived"), F.col("order_outcome")).otherwise(outcome),
        )
    order_lines_df = raw["order_items"]
    join_keys = ["batch_no", "order_id"]
    late_products_df = materialize(
        _find_late_arriving_products(
            order_lines_df, with_lowest_category(raw["products"], raw)
        )
    )
    missing_product_sql = "product_id IS NULL OR batch_no <= missing_until"
    # Both joins below use this same DataFrame so that they can reuse one shuffle.
    keyed_lines_df = drop_nulls(order_lines_df, *join_keys)
    matched_df = lookup_join(
        lookup_join(keyed_lines_df, orders_df, join_keys),
        late_products_df,
        "product_id",
        "left",
    ).selectExpr(
        *order_lines_df.columns,
        "customer_id",
        "shipper_id",
        "order_status_id",
        f"if({missing_product_sql}, 'no_product', order_outcome) AS outcome",
        "is_resent",
    )
    # An outer join would also find these, but couldn't split a partition skewed by duplicate orders.
    unmatched_df = (
        filter_new_rows(
            keyed_lines_df, raw["orders"].select(join_keys).distinct(), join_keys
        )
        .unionByName(order_lines_df.filter("batch_no IS NULL OR order_id IS NULL"))
        .withColumn("outcome", F.lit("no_order"))
    )
    outcomes_df = materialize(
        matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    )
    # Only orders that appear in multiple batches can have lines that are already loaded.
    resent_outcomes_df = _mark_already_loaded(outcomes_df.filter("is_resent"))
    return (
        outcomes_df.filter("is_resent IS NULL")
        .union(resent_outcomes_df)
        .drop("is_resent")
    )


def _find_late_arriving_products(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Find products ordered before they arrive; `missing_until` is the last batch without them.

    The result is usually small enough to broadcast, even when the full product table isn't.
    """
    ordered_products_df = order_lines.groupBy("product_id").agg(
        F.min("batch_no").alias("first_ordered_in"),
        F.max("batch_no").alias("last_ordered_in"),
    )
    return (
        ordered_products_df.join(
            get_first_seen_batches(products, "product_id", "arrived_in"),
            "product_id",
            "left",
        )
        .filter("arrived_in IS NULL OR first_ordered_in < arrived_in")
        .selectExpr(
            "product_id", "coalesce(arrived_in - 1, last_ordered_in) AS missing_until"
        )
    )


def _with_arrival_flag(df: DataFrame, dimension_rows: DataFrame, key: str) -> DataFrame:
    joined_df = lookup_join(
        df, get_first_seen_batches(dimension_rows, key, "arrived_in"), key, "left"
    )
    has_arrived = F.col("arrived_in") <= F.col("batch_no")
    return joined_df.withColumn("has_arrived", has_arrived).drop("arrived_in")


def _mark_already_loaded(line_outcomes: DataFrame) -> DataFrame:
    join_keys = ["order_id", "product_id"]
    resent_lines_df = (
        line_outcomes.groupBy(join_keys)
        .agg(
            F.expr("min(batch_no) FILTER (WHERE outcome = 'loaded')").alias(
                "loaded_in"
            ),
            F.max("batch_no").alias("last_sent_in"),
        )
        .filter("loaded_in < last_sent_in")
    )
    outcome_sql = (
        "if(outcome != 'no_order' AND loaded_in < batch_no, 'already_loaded', outcome)"
    )
    joined_df = lookup_join(
        line_outcomes, materialize(resent_lines_df), join_keys, "left"
    )
    return joined_df.withColumn("outcome", F.expr(outcome_sql)).select(
        line_outcomes.columns
    )


def reconcile_order_lines(raw: RawTables, folder: Folder) -> DataFrame:
    """Write the dropped lines to `folder` and return the count and amount per batch and outcome."""
    outcomes_df = classify_line_outcomes(raw)
    Table(folder, DROPPED_LINES_SCHEMA).replace(
        outcomes_df.filter("outcome != 'loaded'")
    )
    return outcomes_df.groupBy("batch_no", "outcome").agg(
        F.count("*").alias("pair_count"), sum_or_zero(line_amount()).alias("amount")
    )


def dropped_fact_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report order line counts and revenue by batch and fact merge outcome."""
    raw = read_raw_tables(spark, data_dir, FACT_SOURCES)
    return reconcile_order_lines(
        raw, resolve_output_folder(spark, output_dir) / "dropped_lines"
    )
