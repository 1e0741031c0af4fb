"""Jobs that prepare raw tables for analysis: deduplication, sampling and price enrichment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import TOTAL, line_amount
from tillstar.operators.joins import lookup_join
from tillstar.operators.sampling import sample_exactly
from tillstar.sinks.tables import Table
from tillstar.sources.filesystem import Folder
from tillstar.sources.landed import read_raw_table
from tillstar.sources.scratch import materialize, resolve_output_folder

SAMPLE_SIZE = 20_000
SAMPLE_SEED = 42


def write_deduplicated_links(links_df: DataFrame, folder: Folder) -> Table:
    """Deduplicate product-category links per batch and write them with their occurrence counts."""
    schema = "batch_no bigint, product_id bigint, category_id bigint, copy_count bigint"
    table = Table(folder, schema)
    grouped_links = links_df.groupBy("batch_no", "product_id", "category_id")
    table.replace(grouped_links.agg(F.count("*").alias("copy_count")))
    return table


def with_list_prices(lines_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Enrich each order line with the list price as of its batch, list amount and discount.

    Uses the lowest price from the latest catalogue batch that prices the product, at or before the
    line's batch. Prices are aggregated per product and batch first, so each window partition has at
    most one row per batch and each line joins to exactly one row.
    """
    join_keys = ["product_id", "batch_no"]
    price_batch_no = F.when(F.isnotnull("base_price"), F.col("batch_no"))
    as_of_window = Window.partitionBy("product_id").orderBy("batch_no")
    prices_df = materialize(
        products_df.select(*join_keys, "base_price")
        .unionByName(lines_df.select(join_keys), allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(F.min("base_price").alias("base_price"))
        .select(
            *join_keys,
            F.max(price_batch_no).over(as_of_window).alias("price_batch_no"),
            F.last("base_price", ignorenulls=True)
            .over(as_of_window)
            .alias("base_price"),
        )
    )
    return lookup_join(lines_df, prices_df, join_keys, "left").select(
        *lines_df.columns,
        "price_batch_no",
        "base_price",
        line_amount("base_price").cast(TOTAL).alias("list_amount"),
        (line_amount("base_price") - line_amount())
        .cast(TOTAL)
        .alias("discount_amount"),
    )


def dedupe_product_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the product-category links within each batch."""
    links_df = read_raw_table(spark, data_dir, "product_categories")
    return write_deduplicated_links(
        links_df, resolve_output_folder(spark, output_dir) / "category_links"
    ).read()


def sample_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of exactly 20,000 order lines."""
    return sample_exactly(
        read_raw_table(spark, data_dir, "order_items"), SAMPLE_SIZE, SAMPLE_SEED
    )


def price_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order line with its catalogue list price and discount."""
    lines_df = read_raw_table(spark, data_dir, "order_items")
    return with_list_prices(lines_df, read_raw_table(spark, data_dir, "products"))
