"""Market basket analysis: co-purchased products and frequent itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import safe_divide
from tillstar.operators.baskets import BULK_ORDER_LINES, PAIR_KEYS, Baskets
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_top_n_per_key
from tillstar.operators.rows import drop_nulls, union_all
from tillstar.sources.landed import read_raw_table
from tillstar.sources.scratch import materialize


def find_co_purchased_products(
    baskets: Baskets, count: int = 5, min_orders: int = 2
) -> DataFrame:
    """Return the top `count` co-purchased products for each product, with confidence and lift."""
    directed_pairs = baskets.pair_counts(min_orders, best=count).selectExpr(
        "stack(2, low_id, high_id, high_id, low_id) AS (product_id, companion_id)",
        "pair_orders",
    )
    order_by = [F.desc("pair_orders"), "companion_id"]
    top_pairs = get_top_n_per_key(
        directed_pairs, ["product_id"], order_by, count, "companion_rank"
    )
    product_counts = materialize(baskets.product_counts())
    for side in ("product", "companion"):
        top_pairs = lookup_join(
            top_pairs, product_counts.toDF(f"{side}_id", f"{side}_orders"), f"{side}_id"
        )
    confidence = safe_divide("pair_orders", "product_orders")
    total_orders = baskets.order_ids().agg(F.count("*")).scalar()
    return top_pairs.select(
        "product_id",
        "companion_rank",
        "companion_id",
        "pair_orders",
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("companion_orders", total_orders)).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    lines: DataFrame,
    min_orders: int = 5,
    support_divisor: int = 5000,
    bulk_lines: int = BULK_ORDER_LINES,
) -> DataFrame:
    """Return itemsets of size 2+ in at least `min_orders` orders, with support >= 1/`support_divisor`.

    Itemsets grow by one product per iteration. Each is extended only by frequent pairs from the
    same order, so the cost scales with the size of the result rather than the size of the orders.
    """
    lines = drop_nulls(lines, "order_id", "product_id")
    total_orders = lines.select("order_id").distinct().count()
    min_support_count = max(min_orders, -(-total_orders // support_divisor))
    baskets = Baskets(lines, bulk_lines, min_support_count)
    pairs = materialize(baskets.pair_counts(min_support_count))
    pair_occurrences = materialize(baskets.occurrences(pairs))

    itemsets_by_level = [
        pairs.select(
            F.array(*PAIR_KEYS).alias("products"), F.col("pair_orders").alias("count")
        )
    ]
    order_itemsets = pair_occurrences.select(
        "order_id", F.array(*PAIR_KEYS).alias("products")
    )
    support_count = F.sum("copies").alias("count")
    while not itemsets_by_level[-1].isEmpty():
        prefixes = order_itemsets.select(
            "order_id", "products", F.element_at("products", -1).alias("low_id")
        )
        extended = F.array_append("products", F.col("high_id")).alias("products")
        candidates = lookup_join(
            prefixes, pair_occurrences, ["order_id", "low_id"]
        ).select("order_id", "copies", extended)
        candidates = materialize(candidates)
        itemsets_by_level.append(
            materialize(
                candidates.groupBy("products")
                .agg(support_count)
                .filter(F.col("count") >= min_support_count)
            )
        )
        order_itemsets = lookup_join(
            candidates, itemsets_by_level[-1], "products", "left_semi"
        )

    return union_all(itemsets_by_level).select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_ids"),
        F.size("products").alias("set_size"),
        F.col("count").alias("basket_count"),
        safe_divide("count", F.lit(total_orders)).alias("support"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five products most often ordered together with each product."""
    return find_co_purchased_products(
        Baskets(read_raw_table(spark, data_dir, "order_items"), min_orders=2)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all sets of two or more products that are frequently ordered together."""
    return find_frequent_itemsets(read_raw_table(spark, data_dir, "order_items"))
