"""Upsert tables for when the first version kept by the insert-only star schema is not enough.

Each batch writes only the rows it changes. Batches that were already applied are skipped, and a
failed write leaves the previous state readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import line_amount, zero_if_null, sum_or_zero
from tillstar.operators.hot_keys import split_hot_keys
from tillstar.operators.joins import lookup_join
from tillstar.operators.merge import filter_new_rows
from tillstar.operators.ranking import get_first_version, get_latest_version
from tillstar.operators.rows import drop_nulls, union_all
from tillstar.sinks.ranged import UpsertTable
from tillstar.sinks.tables import get_batch_load_name
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import iter_pending_batches, read_raw_tables
from tillstar.sources.scratch import materialize, resolve_output_folder

_CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "email", "phone", "join_date")


def current_customers_table(folder: Folder) -> UpsertTable:
    """Return the SCD Type 1 customer dimension, whose rows are overwritten on change."""
    schema = """customer_key bigint, customer_id bigint, first_name string, last_name string,
        email string, phone string, join_date date, first_batch_no bigint, changed_batch_no bigint,
        update_count bigint"""
    return UpsertTable(folder, schema, ["customer_id"], "customer_key")


def upsert_customers(
    table: UpsertTable, customers_df: DataFrame, load_name: str
) -> None:
    """Upsert a batch's new and changed customers, preserving existing surrogate keys."""
    attributes = F.struct(*_CUSTOMER_ATTRIBUTES)
    existing_df = table.read().withColumn("old", attributes).drop(*_CUSTOMER_ATTRIBUTES)
    changed_df = (
        get_latest_version(
            customers_df.withColumnRenamed("date_joined", "join_date"), "customer_id"
        )
        .join(existing_df, "customer_id", "left")
        .filter(~attributes.eqNullSafe(F.col("old")))
    )
    audit_columns = {
        "first_batch_no": F.coalesce("first_batch_no", "batch_no"),
        "changed_batch_no": F.col("batch_no"),
        "update_count": zero_if_null(F.col("update_count") + 1),
    }
    table.upsert(changed_df.withColumns(audit_columns), load_name)


class CurrentOrderLines:
    """The latest version of each order line, joined to its latest order header.

    Headers are also stored in a separate table because they can arrive batches before their lines.
    """

    def __init__(self, folder: Folder):
        header_schema = "customer_id bigint, order_status_id bigint, order_date date"
        self.headers = UpsertTable(
            folder / "headers", f"order_id bigint, {header_schema}", ["order_id"]
        )
        self.lines = UpsertTable(
            folder / "lines",
            f"""order_id bigint, product_id bigint, quantity bigint, extended_price decimal(38,2),
            {header_schema}, first_batch_no bigint, line_batch_no bigint""",
            ["order_id", "product_id"],
        )

    def upsert(self, orders_df: DataFrame, lines_df: DataFrame, load_name: str) -> None:
        """Apply one batch, rewriting the lines of every order with a header or line in the batch.

        Except for hot keys, incoming lines, existing lines and headers are merged in one shuffle.
        """
        if self.lines.has(load_name):
            return
        affected_ids_df = orders_df.select("order_id").union(
            lines_df.select("order_id")
        )
        headers_df = self._upsert_headers(orders_df, affected_ids_df, load_name)
        incoming_df = drop_nulls(lines_df, *self.lines.keys)
        existing_df = self.lines.read_among(affected_ids_df).select(
            *self.lines.keys,
            "first_batch_no",
            F.struct("quantity", "extended_price", "line_batch_no").alias("old"),
        )
        versions_df = incoming_df.unionByName(
            materialize(existing_df), allowMissingColumns=True
        )
        merged_df = union_all(
            lookup_join(self._latest_lines(split_df), headers_df, "order_id", "left")
            for split_df in split_hot_keys(versions_df, "order_id")
        )
        self.lines.upsert(merged_df, load_name)

    def _upsert_headers(
        self, orders_df: DataFrame, affected_ids_df: DataFrame, load_name: str
    ) -> DataFrame:
        """Upsert the batch's headers and return the latest header for each affected order."""
        existing_df = self.headers.read_among(affected_ids_df)
        if self.headers.has(load_name):
            return existing_df
        # total_amount is not stored and would only break ties between otherwise identical rows.
        self.headers.upsert(
            get_latest_version(orders_df.drop("total_amount"), "order_id"), load_name
        )
        incoming_df = self.headers.read_load(load_name)
        return incoming_df.unionByName(
            filter_new_rows(existing_df, incoming_df, self.headers.keys)
        )

    def _latest_lines(self, versions_df: DataFrame) -> DataFrame:
        """Sum the incoming rows per line key, falling back to the existing values in `old`."""
        new_values = F.struct(
            zero_if_null(F.sum("quantity")).alias("quantity"),
            sum_or_zero(line_amount()).alias("extended_price"),
            F.max("batch_no").alias("line_batch_no"),
        )
        merged_df = versions_df.groupBy(self.lines.keys).agg(
            F.coalesce(F.max("first_batch_no"), F.max("batch_no")).alias(
                "first_batch_no"
            ),
            F.when(F.bool_or(F.isnull("old")), new_values)
            .otherwise(F.max("old"))
            .alias("latest"),
        )
        return merged_df.select("*", "latest.*")


def product_history_table(folder: Folder) -> UpsertTable:
    """Return the SCD Type 2 table of product names and list prices, with batch validity ranges."""
    schema = """product_id bigint, version_no int, name string, base_price decimal(12,2),
        valid_from_batch bigint, valid_to_batch bigint, is_current boolean"""
    return UpsertTable(folder, schema, ["product_id", "version_no"])


def update_product_history(
    table: UpsertTable, products_df: DataFrame, load_name: str
) -> None:
    """Insert a version for each new or changed product in a batch and expire the previous one."""
    tracked_df = products_df.select("product_id", "name", "base_price", "batch_no")
    incoming_df = get_first_version(tracked_df, "product_id")
    current_df = (
        table.read()
        .filter("is_current")
        .select("product_id", F.struct("*").alias("old"))
    )
    changed_df = incoming_df.join(current_df, "product_id", "left").filter(
        "old IS NULL OR NOT (name <=> old.name AND base_price <=> old.base_price)"
    )
    new_version = F.struct(
        "product_id",
        (zero_if_null("old.version_no") + 1).alias("version_no"),
        "name",
        "base_price",
        F.col("batch_no").alias("valid_from_batch"),
        F.lit(None).cast("bigint").alias("valid_to_batch"),
        F.lit(True).alias("is_current"),
    )
    expired_version = F.col("old").withField("valid_to_batch", F.col("batch_no"))
    expired_version = expired_version.withField("is_current", F.lit(False))
    versions_df = changed_df.select(F.inline(F.array(expired_version, new_version)))
    table.upsert(drop_nulls(versions_df, "product_id"), load_name)


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch's customers into a dimension and return its final state."""
    table = current_customers_table(
        resolve_output_folder(spark, output_dir) / "current_customers"
    )
    for batch_no, batch in iter_pending_batches(
        read_raw_tables(spark, data_dir, ["customers"]), table.has_batch
    ):
        upsert_customers(table, batch["customers"], get_batch_load_name(batch_no))
    return table.read()


def upsert_fact_order_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch's order lines and headers to apply corrections and status updates."""
    fact = CurrentOrderLines(
        resolve_output_folder(spark, output_dir) / "current_order_lines"
    )
    raw = read_raw_tables(spark, data_dir, ["orders", "order_items"])
    for batch_no, batch in iter_pending_batches(raw, fact.lines.has_batch):
        fact.upsert(
            batch["orders"], batch["order_items"], get_batch_load_name(batch_no)
        )
    return fact.lines.read()


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally build and return the SCD Type 2 history of product names and list prices."""
    table = product_history_table(
        resolve_output_folder(spark, output_dir) / "product_history"
    )
    for batch_no, batch in iter_pending_batches(
        read_raw_tables(spark, data_dir, ["products"]), table.has_batch
    ):
        update_product_history(table, batch["products"], get_batch_load_name(batch_no))
    return table.read()
