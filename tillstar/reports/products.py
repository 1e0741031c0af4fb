"""Product rankings, stock, ratings and wishlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import zero_if_null, safe_divide, total
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_latest_version, get_top_n_per_key
from tillstar.operators.records import parse_valid_tables
from tillstar.operators.rows import drop_nulls
from tillstar.operators.running import with_running_sums
from tillstar.reports.basis import (
    SALES_SOURCES,
    get_main_categories,
    compute_product_revenue,
)
from tillstar.sources.landed import RawTables, read_batch_lines, read_raw_table
from tillstar.sources.scratch import materialize


def get_top_products_by_category(
    order_items: DataFrame, product_categories: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` products by revenue in each main category, with their revenue share."""
    product_revenue = compute_product_revenue(order_items).join(
        get_main_categories(product_categories), "product_id", "left"
    )
    category_totals = product_revenue.groupBy(
        F.col("category_id").alias("total_of")
    ).agg(total("revenue").alias("category_revenue"))
    order_by = [F.desc("revenue"), "product_id"]
    return (
        get_top_n_per_key(product_revenue, ["category_id"], order_by, n, "product_rank")
        .join(category_totals, F.col("category_id").eqNullSafe(F.col("total_of")))
        .select(
            "category_id",
            "product_rank",
            "product_id",
            "revenue",
            safe_divide("revenue", "category_revenue").alias("category_share"),
        )
    )


def assign_abc_classes(
    order_items: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and add their cumulative share and ABC class.

    A product is in class A if higher-ranked products account for less than `a_percent` of revenue,
    in B if less than `b_percent`, and otherwise in C.
    """
    product_revenue = materialize(
        compute_product_revenue(order_items).filter("revenue > 0")
    )
    sum_exprs = {"product_rank": F.lit(1), "cumulative_revenue": F.col("revenue")}
    ranked = with_running_sums(
        product_revenue, [F.desc("revenue"), "product_id"], sum_exprs
    )
    total_revenue = product_revenue.agg(total("revenue")).scalar()
    preceding_revenue_x100 = (F.col("cumulative_revenue") - F.col("revenue")) * 100
    abc_class = F.when(preceding_revenue_x100 < total_revenue * a_percent, "A").when(
        preceding_revenue_x100 < total_revenue * b_percent, "B"
    )
    return ranked.withColumns(
        {
            "cumulative_share": safe_divide("cumulative_revenue", total_revenue),
            "abc_class": abc_class.otherwise("C"),
        }
    )


def build_reorder_list(raw: RawTables) -> DataFrame:
    """Return products at or below their reorder level in the latest inventory batch.

    Each product includes the units ordered in that same batch.
    """
    is_latest_batch = F.col("batch_no") == F.lit(
        raw["inventory"].agg(F.max("batch_no")).first()[0]
    )
    low_stock = (
        drop_nulls(raw["inventory"].filter(is_latest_batch), "product_id")
        .distinct()
        .groupBy("product_id")
        .agg(
            F.sum("quantity_available").alias("quantity_available"),
            F.sum("reorder_level").alias("reorder_level"),
            (F.sum("reorder_level") - F.sum("quantity_available")).alias("shortfall"),
            F.max("last_updated").alias("last_updated"),
        )
        .filter("shortfall >= 0")
    )
    demand = (
        raw["order_items"]
        .filter(is_latest_batch)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_ordered"))
    )
    reorder_list = low_stock.join(demand, "product_id", "left")
    return reorder_list.withColumn("units_ordered", zero_if_null("units_ordered"))


def get_purchases(raw: RawTables) -> DataFrame:
    """Return each purchase's customer, product and date, across all order and item versions."""
    order_cols = ["order_id", "customer_id", "order_date"]
    item_cols = ["order_id", "product_id"]
    orders = drop_nulls(raw["orders"], *order_cols).select(order_cols).distinct()
    return lookup_join(
        drop_nulls(raw["order_items"], *item_cols).select(item_cols).distinct(),
        orders,
        "order_id",
    )


def summarize_ratings(raw: RawTables) -> DataFrame:
    """Count and average valid ratings (1 to 5) per product, overall and for verified purchases."""
    reviews = get_latest_version(raw["reviews"].drop("review_text"), "review_id")
    valid_reviews = drop_nulls(reviews, "product_id").filter(
        F.col("rating").between(1, 5)
    )
    join_keys = ["customer_id", "product_id"]
    first_purchases = (
        get_purchases(raw)
        .groupBy(join_keys)
        .agg(F.min("order_date").alias("first_bought"))
    )
    verified_rating = F.when(
        F.col("first_bought") <= F.col("review_date"), F.col("rating")
    )
    return (
        lookup_join(valid_reviews, first_purchases, join_keys, "left")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            F.avg("rating").alias("mean_rating"),
            F.count(verified_rating).alias("verified_count"),
            F.avg(verified_rating).alias("verified_mean_rating"),
        )
    )


def compute_wishlist_conversion(raw: RawTables) -> DataFrame:
    """Compute the wishlist-to-order conversion rate and mean days to purchase per product."""
    join_keys = ["customer_id", "product_id"]
    wishlist_items = (
        drop_nulls(raw["customer_wishlist"], *join_keys, "added_at")
        .groupBy(join_keys)
        .agg(F.min("added_at").cast("date").alias("wished_on"))
    )
    # The set is bounded: one entry per date on which the customer bought the product.
    purchase_dates = (
        get_purchases(raw)
        .groupBy(join_keys)
        .agg(F.collect_set("order_date").alias("days"))
    )
    conversion_date = F.array_min(
        F.filter("days", lambda day: day >= F.col("wished_on"))
    )
    return (
        wishlist_items.join(purchase_dates, join_keys, "left")
        .withColumn("wait_days", F.datediff(conversion_date, "wished_on"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("wish_count"),
            F.count("wait_days").alias("converted_count"),
            safe_divide(F.count("wait_days"), F.count("*")).alias("conversion_rate"),
            F.avg("wait_days").alias("mean_wait_days"),
        )
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue in each category."""
    order_items = read_raw_table(spark, data_dir, "order_items")
    return get_top_products_by_category(
        order_items, read_raw_table(spark, data_dir, "product_categories")
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C."""
    return assign_abc_classes(read_raw_table(spark, data_dir, "order_items"))


def stock_reorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products to reorder according to the latest inventory files."""
    return build_reorder_list(
        parse_valid_tables(
            read_batch_lines(spark, data_dir), ["inventory", "order_items"]
        )
    )


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's mean rating, overall and for verified purchases."""
    return summarize_ratings(
        parse_valid_tables(
            read_batch_lines(spark, data_dir), ["reviews", *SALES_SOURCES]
        )
    )


def wishlist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's wishlist conversion rate and time to purchase."""
    table_names = ["customer_wishlist", *SALES_SOURCES]
    return compute_wishlist_conversion(
        parse_valid_tables(read_batch_lines(spark, data_dir), table_names)
    )
