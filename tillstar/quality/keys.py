"""Audits of primary and foreign key constraints that are declared but not enforced."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import is_invalid, cast_field
from tillstar.functions.money import zero_if_null
from tillstar.operators.hot_keys import find_hot_keys
from tillstar.operators.records import explode_declared_fields
from tillstar.operators.rows import (
    ROWS_PER_TASK,
    drop_nulls,
    compute_num_partitions,
    union_all,
)
from tillstar.plans.dimensions import DIMENSIONS
from tillstar.plans.fact import FACT, StarTables
from tillstar.plans.history import FACT_SOURCES
from tillstar.plans.star import backfill_star
from tillstar.sources.landed import (
    RawTables,
    read_dirty_lines,
    get_raw_schema,
    read_raw_tables,
)
from tillstar.sources.layouts import DIRTY_LAYOUTS
from tillstar.sources.scratch import materialize, create_small_df

# (child table, foreign key column, parent table). Each key references the parent's first column.
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers"),
    ("orders", "order_status_id", "order_statuses"),
    ("orders", "shipper_id", "shippers"),
    ("orders", "ship_address_id", "addresses"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("payments", "order_id", "orders"),
    ("addresses", "customer_id", "customers"),
    ("product_categories", "product_id", "products"),
    ("product_categories", "category_id", "categories"),
)

# Foreign keys of the dirty feed, in the same format.
DIRTY_FOREIGN_KEYS = (
    ("products", "Category_CategoryID", "categories"),
    ("products", "Seller_Seller_id", "sellers"),
    ("orders", "Customer_customer_id", "customers"),
    ("order_items", "Order_Order_id", "orders"),
    ("order_items", "Product_product_id", "products"),
    ("addresses", "Customer_Customer_id", "customers"),
    ("reviews", "Product_Product_id", "products"),
    ("reviews", "Customer_Customer_id", "customers"),
    ("payments", "ORDER_Order_id", "orders"),
    ("payments", "Customer_Customer_id", "customers"),
    ("wishlists", "Customer_id", "customers"),
    ("deliveries", "Order_id", "orders"),
)

# Tables with a composite key on their first two columns. All others are keyed on the first column.
LINK_TABLES = ("order_items", "product_categories", "customer_wishlist")


def count_orphans(
    raw: RawTables, foreign_keys: Sequence[tuple[str, str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """Count nulls, orphans and references to late-arriving parents per foreign key and batch.

    All foreign keys share one join. Child rows are pre-aggregated by id, so hot keys don't skew it.
    Foreign keys and parent tables are encoded as list indexes, which are cheaper to shuffle than names.
    """
    parent_names = sorted({parent for _, _, parent in foreign_keys})
    children = union_all(
        raw[child].selectExpr(
            f"{index} AS reference",
            f"{parent_names.index(parent)} AS parent",
            f"{column} AS id",
            "batch_no",
        )
        for index, (child, column, parent) in enumerate(foreign_keys)
    )
    parents = union_all(
        raw[name].selectExpr(
            f"{index} AS parent", f"{raw[name].columns[0]} AS id", "batch_no"
        )
        for index, name in enumerate(parent_names)
    )
    parent_first_batches = parents.groupBy("parent", "id").agg(
        F.min("batch_no").alias("arrived_in")
    )
    child_table = F.lit([f"raw_{child}" for child, _, _ in foreign_keys])[
        F.col("reference")
    ]
    child_column = F.lit([column for _, column, _ in foreign_keys])[F.col("reference")]
    is_orphan = F.isnotnull("id") & F.isnull("arrived_in")
    return (
        children.groupBy(children.columns)
        .agg(F.count("*").alias("uses"))
        .join(parent_first_batches, ["parent", "id"], "left")
        .groupBy(
            child_table.alias("child_table"),
            child_column.alias("child_column"),
            "batch_no",
        )
        .agg(
            F.sum("uses").alias("row_count"),
            _count_references_where(F.isnull("id")).alias("null_count"),
            _count_references_where(F.col("arrived_in") > F.col("batch_no")).alias(
                "late_count"
            ),
            _count_references_where(is_orphan).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def count_dirty_feed_orphans(
    lines: DataFrame, foreign_keys: Sequence[tuple[str, str, str]] = DIRTY_FOREIGN_KEYS
) -> DataFrame:
    """Count null, invalid and orphaned values for each foreign key in the dirty feed.

    Malformed records are excluded. The feed is parsed once and pre-aggregated by id before the join.
    """
    parent_by_column = {
        (table, column): parent for table, column, parent in foreign_keys
    }
    primary_keys = {
        (parent, DIRTY_LAYOUTS[parent].columns[0])
        for parent in parent_by_column.values()
    }
    key_columns = [
        {
            "table_name": table,
            "column_name": column,
            "parent": parent_by_column.get((table, column)),
        }
        for table, column in sorted(primary_keys | set(parent_by_column))
    ]
    schema = "table_name string, column_name string, parent string"
    key_columns_df = create_small_df(lines.sparkSession, key_columns, schema)
    id_counts = materialize(
        explode_declared_fields(lines, DIRTY_LAYOUTS)
        .join(F.broadcast(key_columns_df), ["table_name", "column_name"])
        .withColumn("id", F.expr(cast_field("text", "long")))
        .withColumn("is_invalid", F.expr(is_invalid("text", "id")))
        .groupBy("table_name", "column_name", "parent", "id", "is_invalid")
        .agg(F.count("*").alias("uses"))
    )
    parent_ids = id_counts.filter("parent IS NULL").selectExpr(
        "table_name AS parent", "id", "true AS is_known"
    )
    is_orphan = F.isnotnull("id") & F.isnull("is_known")
    return (
        drop_nulls(id_counts, "parent")
        .join(parent_ids, ["parent", "id"], "left")
        .withColumnsRenamed(
            {"table_name": "child_table", "column_name": "child_column"}
        )
        .groupBy("child_table", "child_column")
        .agg(
            F.sum("uses").alias("record_count"),
            _count_references_where(F.isnull("id") & ~F.col("is_invalid")).alias(
                "null_count"
            ),
            _count_references_where(F.col("is_invalid")).alias("invalid_count"),
            _count_references_where(is_orphan).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return non-null keys with more than one row. A `version_count` of 1 means exact duplicates.

    Each task handles about `rows_per_task` distinct rows, regardless of table size. Regular keys
    need a single shuffle. Hot keys are salted by row hash, so identical rows share a salt and
    distinct versions can be counted across many tasks and then summed.
    """
    non_null_df = drop_nulls(df, *keys)
    row_count, is_hot = find_hot_keys(non_null_df, keys, rows_per_task)
    num_partitions = compute_num_partitions(row_count, rows_per_task)

    def count_rows_and_versions(subset_df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            subset_df.repartition(num_partitions, *group_cols)
            .groupBy(subset_df.columns)
            .agg(F.count("*").alias("copies"))
            .groupBy(*group_cols)
            .agg(
                F.sum("copies").alias("row_count"), F.count("*").alias("version_count")
            )
        )

    salted_df = non_null_df.filter(is_hot).withColumn(
        "_salt", F.pmod(F.hash(*df.columns), F.lit(num_partitions))
    )
    hot_key_counts = (
        count_rows_and_versions(salted_df, *keys, "_salt")
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("version_count").alias("version_count"),
        )
    )
    return (
        count_rows_and_versions(non_null_df.filter(~is_hot), *keys)
        .unionByName(hot_key_counts)
        .filter("row_count > 1")
    )


def find_duplicate_raw_keys(raw: RawTables) -> DataFrame:
    """Return the natural keys that are duplicated within a batch of each raw table."""

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        key_cols = df.columns[: 2 if name in LINK_TABLES else 1]
        return find_duplicate_keys(df, ["batch_no", *key_cols]).selectExpr(
            f"'raw_{name}' AS table_name",
            "batch_no",
            f"{key_cols[0]} AS key_1",
            f"{key_cols[1] if name in LINK_TABLES else 'bigint(NULL)'} AS key_2",
            "row_count",
            "version_count",
        )

    return union_all(audit_table(name, df) for name, df in raw.items())


def count_orphan_fact_keys(star: StarTables) -> DataFrame:
    """Count fact rows with null or orphaned keys, and referenced dimension rows, per dimension.

    Fact and dimension keys are unioned and aggregated, so the fact table is read once and not joined.
    """
    keys_by_dimension = {
        dimension.name: (dimension.key, dimension.key) for dimension in DIMENSIONS
    }
    keys_by_dimension["dim_date"] = ("order_date_key", "date_key")
    fact_keys = F.array(*[fact_key for fact_key, _ in keys_by_dimension.values()])
    fact_refs = star[FACT].select(
        F.posexplode(fact_keys).alias("dimension", "key"),
        F.lit(1).alias("uses"),
        F.lit(0).alias("listings"),
    )
    dim_key_dfs = [
        star[name].selectExpr(
            f"{index} AS dimension", f"{key} AS key", "0 AS uses", "1 AS listings"
        )
        for index, (name, (_, key)) in enumerate(keys_by_dimension.items())
    ]
    # A placeholder row keeps each dimension in the report even if it and the fact table are empty.
    placeholders = [
        {"dimension": index, "uses": 0, "listings": 0}
        for index in range(len(keys_by_dimension))
    ]
    is_in_dimension = F.col("listings") > 0
    return (
        union_all(
            [
                fact_refs,
                *dim_key_dfs,
                create_small_df(fact_refs.sparkSession, placeholders, fact_refs.schema),
            ]
        )
        .groupBy("dimension", "key")
        .agg(F.sum("uses").alias("uses"), F.sum("listings").alias("listings"))
        .groupBy(
            F.lit(list(keys_by_dimension))[F.col("dimension")].alias("dimension_name")
        )
        .agg(
            F.sum("uses").alias("fact_rows"),
            _count_references_where(F.isnull("key")).alias("null_keys"),
            _count_references_where(F.isnotnull("key") & ~is_in_dimension).alias(
                "dangling_keys"
            ),
            F.expr("sum(if(key IS NOT NULL AND uses > 0, listings, 0))").alias(
                "used_rows"
            ),
        )
    )


def _count_references_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("uses"))))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, orphans and references to late-arriving parents for the ten raw foreign keys."""
    return count_orphans(read_raw_tables(spark, data_dir))


def dirty_feed_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid and orphaned values of the dirty feed's twelve foreign keys."""
    return count_dirty_feed_orphans(read_dirty_lines(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each batch, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_raw_keys(read_raw_tables(spark, data_dir))


def fact_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and check the fact table's five foreign keys against the stored dimensions."""
    # Addresses don't affect any key, so skip reading them.
    empty_addresses = create_small_df(spark, [], get_raw_schema("addresses"))
    raw = read_raw_tables(spark, data_dir, FACT_SOURCES) | {
        "addresses": empty_addresses
    }
    return count_orphan_fact_keys(backfill_star(spark, raw).read())
