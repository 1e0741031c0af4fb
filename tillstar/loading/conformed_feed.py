"""Conform the dirty feed to the standard batch schema so its sales can load into a star schema.

The feed's columns are mapped by meaning rather than by position. Invalid fields are set to null and
the record is kept, except for invalid order lines, which are quarantined. The feed has no shipper
or status tables; these are derived from the couriers in its deliveries table and the statuses in
its orders table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import date_from_key
from tillstar.functions.text import normalize_text
from tillstar.loading.dirty_feed import standardize_order_lines
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_first_per_key, get_first_version
from tillstar.operators.records import (
    parse_records,
    filter_record_lines,
    parse_well_formed_records,
)
from tillstar.operators.rows import drop_nulls
from tillstar.plans.dimensions import CUSTOMER, ORDER_STATUS, PRODUCT, SHIPPER
from tillstar.plans.fact import FACT, with_dimension_attributes
from tillstar.plans.star import StarSchema
from tillstar.sinks.tables import AppendTable
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import RawTables, read_dirty_lines, with_batch_no
from tillstar.sources.layouts import (
    BATCH_LAYOUTS,
    DIRTY_DOMAINS,
    DIRTY_LAYOUTS,
    SPARK_TYPES,
)
from tillstar.sources.scratch import materialize, resolve_output_folder

# Default name for an order's missing shipper or status.
UNKNOWN = "Unknown"

# Source expression per column, keyed by (target table, source table). Unmapped columns are null.
_COLUMN_SOURCES = {
    ("customers", "customers"): {
        "customer_id": "Customer_id",
        "first_name": "FirstName",
        "last_name": "LastName",
        "email": "Email",
        "phone": "Phone",
    },
    ("addresses", "addresses"): {
        "address_id": "Address_id",
        "customer_id": "Customer_Customer_id",
        "line1": "StreetName",
        "line2": "nullif(concat_ws(' ', string(Apart_no), ApartName), '')",
        "city": "City",
        "state": "State",
        "postal_code": "Pincode",
        "is_default": "true",
    },
    ("products", "products"): {
        "product_id": "Product_id",
        "name": "Product_name",
        "description": "Brand",
        "base_price": "MRP",
    },
    ("product_categories", "products"): {
        "product_id": "Product_id",
        "category_id": "Category_CategoryID",
    },
    ("categories", "categories"): {
        "category_id": "Category_id",
        "name": "Category_name",
        "description": "Description",
    },
}


def build_conformed_batch(lines: DataFrame, batch_no: int) -> RawTables:
    """Build the raw tables for a star schema merge from one delivery of the dirty feed.

    Shipper and status ids are hashes of their names, so they are stable across deliveries.
    """

    def conform_table(
        name: str, df: DataFrame, column_mapping: dict[str, str]
    ) -> DataFrame:
        columns = [
            f"cast({column_mapping.get(column, 'NULL')} AS {SPARK_TYPES[data_type]}) AS {column}"
            for column, data_type in BATCH_LAYOUTS[name].kinds.items()
        ]
        return with_batch_no(df.selectExpr(*columns), batch_no)

    raw_tables = {
        name: conform_table(
            name,
            parse_well_formed_records(lines, DIRTY_LAYOUTS[source]),
            column_mapping,
        )
        for (name, source), column_mapping in _COLUMN_SOURCES.items()
    }
    item_columns = BATCH_LAYOUTS["order_items"].columns
    valid_items = drop_nulls(standardize_order_lines(lines), *item_columns).select(
        item_columns
    )
    orders = materialize(_get_orders_with_status_and_shipper(lines, batch_no))
    shipper_mapping = {"shipper_id": "xxhash64(shipper)", "name": "shipper"}
    status_mapping = {"order_status_id": "xxhash64(status)", "status_name": "status"}
    order_mapping = {column: column for column in orders.columns}
    return raw_tables | {
        "order_items": with_batch_no(valid_items, batch_no),
        "orders": conform_table(
            "orders", orders, order_mapping | shipper_mapping | status_mapping
        ),
        "shippers": conform_table("shippers", orders, shipper_mapping).distinct(),
        "order_statuses": conform_table(
            "order_statuses", orders, status_mapping
        ).distinct(),
    }


def _get_orders_with_status_and_shipper(lines: DataFrame, batch_no: int) -> DataFrame:
    """Return one row per order with its `status` and `shipper` (its first delivery's courier)."""
    valid_statuses = DIRTY_DOMAINS["orders", "Order_status"]
    status_cases = [
        F.when(normalize_text("Order_status") == name.lower(), name)
        for name in valid_statuses
    ]
    orders = parse_well_formed_records(lines, DIRTY_LAYOUTS["orders"]).select(
        F.col("Order_id").alias("order_id"),
        F.col("Customer_customer_id").alias("customer_id"),
        F.col("Order_date").cast("date").alias("order_date"),
        F.coalesce(*status_cases, F.lit(UNKNOWN)).alias("status"),
        F.col("Order_amount").alias("total_amount"),
    )
    deliveries = parse_well_formed_records(lines, DIRTY_LAYOUTS["deliveries"]).filter(
        "Courier != ''"
    )
    first_deliveries = get_first_per_key(
        deliveries, ["Order_id"], ["Delivery_date", "Courier"]
    )
    return lookup_join(
        get_first_version(with_batch_no(orders, batch_no), "order_id"),
        first_deliveries.selectExpr("Order_id AS order_id", "Courier AS shipper"),
        "order_id",
        "left",
    ).fillna({"shipper": UNKNOWN})


def get_invalid_order_lines(lines: DataFrame) -> DataFrame:
    """Return the order line records that are malformed or have an invalid or missing value."""
    layout = DIRTY_LAYOUTS["order_items"]
    has_null = " OR ".join(f"{column} IS NULL" for column in layout.columns)
    invalid_records = parse_records(
        filter_record_lines(lines, [layout.name]), layout
    ).filter(has_null)
    return invalid_records.fillna({"reason": "missing_value"})


class DirtyFeedStar:
    """A star schema loaded incrementally from dirty feed deliveries, with a quarantine table."""

    def __init__(self, folder: Folder):
        self.star = StarSchema(folder)
        self.quarantine = AppendTable(
            folder / "quarantine",
            """batch_no bigint, file_no bigint, line_no bigint, line_text string, reason string,
            failed_columns string""",
        )

    def merge(self, lines: DataFrame) -> int:
        """Merge a delivery as the next batch and return its batch number.

        Deliveries have no sequence number, so they are identified by a content hash. The merge is
        idempotent: a replayed delivery keeps its batch number and adds no rows.
        """
        line_hash = F.xxhash64("table_name", "file_no", "line_no", "line_text")
        load_id = f"delivery_{lines.agg(F.sum(line_hash.cast('decimal(20)'))).first()[0] or 0}"
        existing_load_ids = [load.name for load in self.quarantine.loads()]
        batch_no = [*existing_load_ids, load_id].index(load_id) + 1
        if not self.star.fact.has(load_id):
            self.quarantine.append(
                with_batch_no(get_invalid_order_lines(lines), batch_no), load_id
            )
            self.star.merge_batch(build_conformed_batch(lines, batch_no), load_id)
        return batch_no


def merge_dirty_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the dirty feed, merge it into a star schema and return the stored sales."""
    target = DirtyFeedStar(resolve_output_folder(spark, output_dir) / "dirty_feed_star")
    target.merge(read_dirty_lines(spark, data_dir))
    tables = target.star.read()
    sales = with_dimension_attributes(
        tables[FACT], PRODUCT, tables, "product_id", "category_name"
    )
    sales = with_dimension_attributes(
        sales, CUSTOMER, tables, "customer_id", "default_state"
    )
    sales = with_dimension_attributes(sales, SHIPPER, tables, "name AS shipper_name")
    return with_dimension_attributes(sales, ORDER_STATUS, tables, "status_name").select(
        "order_id",
        date_from_key("order_date_key").alias("order_date"),
        "product_id",
        "category_name",
        "customer_id",
        "default_state",
        "shipper_name",
        "status_name",
        "quantity",
        "extended_price",
    )
