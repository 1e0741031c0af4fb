"""Definitions of the four merged dimensions and how each selects rows from the raw tables.

Dimensions are insert-only: each id keeps the values from the first batch in which it qualifies.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.merge import keep_first_batch_rows
from tillstar.operators.ranking import get_first_per_key
from tillstar.sources.landed import RawTables


@dataclass(frozen=True)
class Dimension:
    """The schema and source tables of a dimension.

    `choose` takes the `source` rows whose id is not yet stored, plus all raw tables, and returns
    the rows to insert. `lookups` lists the other tables it reads.
    """

    name: str
    key: str
    natural_id: str
    attributes: str
    source: str
    lookups: tuple[str, ...] = ()
    choose: Callable[[DataFrame, RawTables], DataFrame] = lambda df, _: df

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.source, *self.lookups)

    @property
    def schema(self) -> str:
        return f"{self.key} bigint, {self.natural_id} bigint, {self.attributes}, batch_no bigint"


def with_lowest_category(products: DataFrame, raw: RawTables) -> DataFrame:
    """Add each product's lowest valid category id from the same batch; drop rows without one."""
    category_keys = ["batch_no", "category_id"]
    valid_links_df = lookup_join(
        raw["product_categories"], raw["categories"], category_keys, "left_semi"
    )
    min_category_df = valid_links_df.groupBy("batch_no", "product_id").agg(
        F.min("category_id").alias("category_id")
    )
    return lookup_join(products, min_category_df, ["batch_no", "product_id"])


def choose_products(products: DataFrame, raw: RawTables) -> DataFrame:
    """Return one row per product, excluding products until a batch assigns them a category."""
    category_keys = ["batch_no", "category_id"]
    categories_df = get_first_per_key(
        raw["categories"], category_keys, ["name", "description"]
    ).selectExpr(
        *category_keys, "name AS category_name", "description AS category_description"
    )
    deduplicated_df = get_first_per_key(
        with_lowest_category(products, raw),
        ["product_id"],
        ["batch_no", "name", "description", "sku", "base_price", "created_at"],
    )
    return lookup_join(deduplicated_df, categories_df, category_keys)


def choose_customers(customers: DataFrame, raw: RawTables) -> DataFrame:
    """Return one row per customer, with a default address from the same batch if available.

    Within each batch, rows with a null id are treated as a single customer.
    """
    deduplicated_df = get_first_per_key(
        customers.withColumnRenamed("date_joined", "join_date"),
        ["customer_id", F.expr("if(customer_id IS NULL, batch_no, NULL)")],
        ["batch_no", "first_name", "last_name", "email", "phone", "join_date"],
    )
    customer_keys = ["batch_no", "customer_id"]
    default_addresses_df = get_first_per_key(
        raw["addresses"].filter("is_default"),
        customer_keys,
        ["address_id", "line1", "line2", "city", "state", "postal_code", "country"],
    )
    address_columns = ("address_id", "city", "state", "country", "postal_code")
    default_addresses_df = default_addresses_df.selectExpr(
        *customer_keys, *[f"{name} AS default_{name}" for name in address_columns]
    )
    return lookup_join(deduplicated_df, default_addresses_df, customer_keys, "left")


PRODUCT = Dimension(
    name="dim_product",
    key="product_key",
    natural_id="product_id",
    attributes="""sku string, name string, description string, base_price decimal(12,2),
        created_at timestamp_ntz, category_id bigint, category_name string,
        category_description string""",
    source="products",
    lookups=("product_categories", "categories"),
    choose=choose_products,
)
CUSTOMER = Dimension(
    name="dim_customer",
    key="customer_key",
    natural_id="customer_id",
    attributes="""first_name string, last_name string, email string, phone string, join_date date,
        default_address_id bigint, default_city string, default_state string,
        default_country string, default_postal_code string""",
    source="customers",
    lookups=("addresses",),
    choose=choose_customers,
)
# Shippers and statuses aren't deduplicated within a batch: all rows from an id's first batch load.
SHIPPER = Dimension(
    name="dim_shipper",
    key="shipper_key",
    natural_id="shipper_id",
    attributes="name string, phone string, tracking_url_template string",
    source="shippers",
)
ORDER_STATUS = Dimension(
    name="dim_order_status",
    key="status_key",
    natural_id="order_status_id",
    attributes="status_name string, description string",
    source="order_statuses",
)

DIMENSIONS = (PRODUCT, CUSTOMER, SHIPPER, ORDER_STATUS)


def deduplicate_shippers_and_statuses(raw: RawTables) -> RawTables:
    """Keep only the first batch's rows for each shipper and status id, before a multi-batch merge.

    Products and customers are ranked by batch during the merge. Shippers and statuses are inserted
    as is, so their rows from later batches must be dropped beforehand.
    """
    return raw | {
        dimension.source: keep_first_batch_rows(
            raw[dimension.source], [dimension.natural_id]
        )
        for dimension in (SHIPPER, ORDER_STATUS)
    }
