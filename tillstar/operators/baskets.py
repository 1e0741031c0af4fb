"""Exact product co-occurrence counts for orders of any size.

An ordinary order has a bounded number of lines, so its pairs are enumerated directly. A bulk order
could contain the whole catalogue, so its pairs are never fully enumerated. Instead, candidate
pairs are generated first and then looked up in the bulk orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join, salted_join, clear_partitioning
from tillstar.operators.ranking import get_top_n_per_key
from tillstar.operators.rows import drop_nulls
from tillstar.operators.running import with_row_numbers
from tillstar.sources.scratch import materialize

# Orders with more lines than this are bulk orders. The threshold doesn't affect results.
BULK_ORDER_LINES = 512

PAIR_KEYS = ["low_id", "high_id"]


class Baskets:
    """The distinct products of each order.

    A product with fewer than `min_orders` lines can't be in a pair with that many orders, so it is
    pruned before pairs are generated. Don't query for pairs below this minimum support.
    """

    def __init__(
        self, lines: DataFrame, bulk_lines: int = BULK_ORDER_LINES, min_orders: int = 1
    ):
        lines = drop_nulls(lines, "order_id", "product_id").select(
            "order_id", "product_id"
        )
        self._order_ids = lines.select("order_id").distinct()
        if min_orders > 1:
            frequent_products = (
                lines.groupBy("product_id").count().filter(F.col("count") >= min_orders)
            )
            lines = lookup_join(
                lines, materialize(frequent_products), "product_id", "left_semi"
            )
        sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
        self._bulk_orders = materialize(sizes.filter(F.col("size") > bulk_lines))
        ordinary_items, bulk_items = (
            clear_partitioning(lines.join(self._bulk_orders, "order_id", how))
            for how in ("left_anti", "inner")
        )
        products = F.sort_array(F.collect_set("product_id")).alias("products")
        self._ordinary = materialize(ordinary_items.groupBy("order_id").agg(products))
        self._bulk_count = self._bulk_orders.count()
        self._bulk = materialize(bulk_items.distinct()) if self._bulk_count else None

    def order_ids(self) -> DataFrame:
        """Return one row per basket, even if all its products were pruned."""
        return self._order_ids

    def sizes(self) -> DataFrame:
        """Return the `size` of each basket."""
        sizes = self._ordinary.select(F.size("products").cast("bigint").alias("size"))
        if self._bulk is None:
            return sizes
        return sizes.union(self._bulk.groupBy("order_id").count().select("count"))

    def product_counts(self) -> DataFrame:
        """Return each `product_id` with the number of `orders` that contain it."""
        items = self._ordinary.select(F.explode("products").alias("product_id"))
        if self._bulk is not None:
            items = items.union(self._bulk.select("product_id"))
        return items.groupBy("product_id").agg(F.count("*").alias("orders"))

    def pair_counts(self, min_orders: int, best: int | None = None) -> DataFrame:
        """Return pairs (`low_id`, `high_id`) in at least `min_orders` orders, with `pair_orders`.

        If `best` is set, a pair may be omitted unless it is among the `best` most frequent pairs of
        one of its products, with ties broken by the lower partner id. All counts are exact.
        """
        counts = (
            _generate_product_pairs(self._ordinary)
            .groupBy(PAIR_KEYS)
            .agg(F.count("*").alias("pair_orders"))
        )
        if self._bulk is not None:
            counts = materialize(counts)
            candidates = counts.select(PAIR_KEYS)
            if self._bulk_count >= min_orders:
                candidates = candidates.union(
                    self._bulk_candidates(min_orders, best)
                ).distinct()
            bulk_counts = materialize(
                self._bulk_occurrences(candidates).groupBy(PAIR_KEYS).count()
            )
            # Most pairs are below `min_orders` and can only reach it if they occur in bulk orders too.
            is_rare = F.col("pair_orders") < min_orders
            rare_matches = lookup_join(
                counts.filter(is_rare), bulk_counts, PAIR_KEYS, "left_semi"
            )
            total = F.sum("pair_orders").alias("pair_orders")
            counts = (
                counts.filter(~is_rare)
                .union(rare_matches)
                .union(bulk_counts)
                .groupBy(PAIR_KEYS)
                .agg(total)
            )
        return counts.filter(F.col("pair_orders") >= min_orders)

    def occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return a row (`order_id`, `low_id`, `high_id`) for each occurrence of the given pairs.

        Orders are first filtered to the products in these pairs. Ordinary orders with the same
        products are then deduplicated to one representative, with their count in `copies`.
        """
        pairs = pairs.select(PAIR_KEYS)
        pair_products = pairs.selectExpr(
            "stack(2, low_id, high_id) AS product_id"
        ).distinct()
        items = self._ordinary.filter("size(products) > 1").selectExpr(
            "order_id", "explode(products) AS product_id"
        )
        distinct_baskets = (
            lookup_join(items, pair_products, "product_id", "left_semi")
            .groupBy("order_id")
            .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
            .filter("size(products) > 1")
            .groupBy("products")
            .agg(F.min("order_id").alias("order_id"), F.count("*").alias("copies"))
        )
        matches = lookup_join(
            _generate_product_pairs(distinct_baskets), pairs, PAIR_KEYS, "left_semi"
        )
        if self._bulk is None:
            return matches
        return matches.unionByName(
            self._bulk_occurrences(pairs).withColumn("copies", F.lit(1))
        )

    def _bulk_candidates(self, min_orders: int, best: int | None) -> DataFrame:
        """Return candidate pairs that may reach `min_orders` through bulk orders alone.

        Each product's bulk orders are ranked by descending size (`depth`). A pair only needs to be
        found in its smallest shared order, where both products must have a depth of at least
        `min_orders`, so the largest orders are skipped entirely.
        """
        window = Window.partitionBy("product_id").orderBy(*_order_by_size_desc())
        prefix_hashes = [
            F.bit_xor(F.xxhash64(F.lit(seed), "order_id")).over(window)
            for seed in (1, 2)
        ]
        eligible_items = self._bulk.select(
            "order_id",
            "product_id",
            F.row_number().over(window).alias("depth"),
            F.array(*prefix_hashes).alias("trail"),
        ).filter(F.col("depth") >= min_orders)
        eligible_items = materialize(eligible_items)
        partners = (
            eligible_items
            if best is None
            else materialize(self._unbeaten(eligible_items, best + 1))
        )
        partners = partners.selectExpr("order_id", "product_id AS partner_id")
        return (
            salted_join(eligible_items, partners, "order_id")
            .filter("product_id != partner_id")
            .select(
                F.least("product_id", "partner_id"),
                F.greatest("product_id", "partner_id"),
            )
        )

    def _unbeaten(self, eligible_items: DataFrame, top_n: int) -> DataFrame:
        """Prune from each bulk order the products that `top_n` others outrank for every partner.

        Products with the same prefix hash (`trail`) share the same larger orders with any partner,
        so the lower id ranks first. A product that is in all larger orders outranks every higher id.
        """
        top_items = get_top_n_per_key(
            eligible_items, ["order_id", "trail"], ["product_id"], top_n, "place"
        )
        order_ranks = with_row_numbers(
            self._bulk_orders, _order_by_size_desc(), "depth"
        )
        id_bounds = (
            top_items.filter(F.col("place") == top_n)
            .join(order_ranks, ["order_id", "depth"])
            .selectExpr("order_id", "product_id AS highest_id")
        )
        joined = lookup_join(top_items, id_bounds, "order_id", "left")
        return joined.filter("highest_id IS NULL OR product_id <= highest_id")

    def _bulk_occurrences(self, pairs: DataFrame) -> DataFrame:
        """Find the bulk orders containing each pair by probing those of its less frequent product."""
        order_counts = self._bulk.groupBy("product_id").count()
        for side in ("low", "high"):
            pairs = lookup_join(
                pairs, order_counts.toDF(f"{side}_id", f"{side}_orders"), f"{side}_id"
            )
        probes = pairs.selectExpr(
            *PAIR_KEYS,
            "if(low_orders <= high_orders, low_id, high_id) AS rarer_id",
            "if(low_orders <= high_orders, high_id, low_id) AS product_id",
        )
        product_orders = self._bulk.selectExpr("product_id AS rarer_id", "order_id")
        candidates = lookup_join(probes, product_orders, "rarer_id")
        matches = lookup_join(
            candidates, self._bulk, ["order_id", "product_id"], "left_semi"
        )
        return matches.select("order_id", *PAIR_KEYS)


def _order_by_size_desc() -> list[Column]:
    return [F.desc("size"), F.asc("order_id")]


def _generate_product_pairs(baskets: DataFrame) -> DataFrame:
    """Explode each ordinary basket's sorted `products` into pairs, keeping its other columns."""
    high_id_expr = "explode(slice(products, at + 2, size(products))) AS high_id"
    exploded = baskets.selectExpr("*", "posexplode(products) AS (at, low_id)")
    return exploded.selectExpr("*", high_id_expr).drop("products", "at")
