"""Item-to-item recommendations.

A product's score for a customer starts from the share of all customers who have bought it. Each of
the customer's purchases then adds to every product that goes with it more often than chance would
have it. The work grows with the purchases, never with customers times products.
"""

import math
from itertools import count as count_from

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import zero_if_null, safe_divide
from tillstar.operators.baskets import Baskets
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_top_n_per_key
from tillstar.operators.rows import drop_nulls
from tillstar.operators.running import with_row_numbers
from tillstar.reports.basis import SALES_SOURCES, placed_orders
from tillstar.session import run_concurrently
from tillstar.sources.landed import RawTables, read_raw_tables
from tillstar.sources.scratch import materialize

_PURCHASE_KEYS = ["customer_id", "product_id"]
_SCORE_DIGITS = 9


def recommendations(raw: RawTables, count: int = 10) -> DataFrame:
    """For each buying customer up to `count` products that they haven't bought, best first.

    `because_of_product_id` is the purchase that adds most to the score; it is null for a product
    that is offered only as a best seller.
    """
    lines = drop_nulls(raw["order_items"], "product_id")
    (bought, customers, ranking), baskets = run_concurrently(
        lines.sparkSession,
        [lambda: _compute_purchase_stats(raw["orders"], lines), lambda: Baskets(lines)],
    )
    best_sellers = materialize(
        _get_unpurchased_best_sellers(bought, customers, ranking, count)
    )
    customers = materialize(_with_score_threshold(customers, best_sellers, count))
    history = lookup_join(bought, customers, "customer_id")
    offers = _score_related_products(
        history, _find_item_neighbours(baskets, ranking)
    ).unionByName(best_sellers, allowMissingColumns=True)
    score = zero_if_null(F.max("share")) + zero_if_null(F.sum("evidence"))
    scored = offers.groupBy(_PURCHASE_KEYS).agg(
        F.round(score, _SCORE_DIGITS).alias("score"),
        F.max_by("because_of_product_id", "evidence").alias("because_of_product_id"),
    )
    unbought = scored.join(bought, _PURCHASE_KEYS, "left_anti")
    order = [F.desc("score"), "product_id"]
    return get_top_n_per_key(
        unbought, ["customer_id"], order, count, "product_rank"
    ).select(
        "customer_id", "product_rank", "product_id", "score", "because_of_product_id"
    )


def _compute_purchase_stats(
    orders: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Who bought what, each customer's `purchases`, and each product's `share` and `place`."""
    placed = placed_orders(orders.select("order_id", "customer_id", "batch_no"))
    buyers = drop_nulls(placed, "customer_id")
    bought = materialize(
        lookup_join(lines, buyers, "order_id").select(_PURCHASE_KEYS).distinct()
    )
    customers = materialize(
        bought.groupBy("customer_id").agg(F.count("*").alias("purchases"))
    )
    share = safe_divide(F.count("*"), customers.agg(F.count("*")).scalar())
    shares = bought.groupBy("product_id").agg(share.alias("share"))
    return (
        bought,
        customers,
        with_row_numbers(shares, [F.desc("share"), "product_id"], "place"),
    )


def _find_item_neighbours(baskets: Baskets, ranking: DataFrame) -> DataFrame:
    """Every pair that chance can't explain, with how much likelier one makes the other: `excess`.

    Among so many possible pairs, a few meet often by luck. By the Chernoff bound, such luck has a
    chance below exp(-surprise), so the surprise must exceed the logarithm of their number.

    `total_excess` is what all its neighbours together add to `product_id`.
    """
    popularity = materialize(baskets.product_counts())
    size = F.col("size").cast("double")
    totals = baskets.sizes().agg(
        F.count("*"), F.try_divide(F.sum(size * (size - 1)), F.sum(size) ** 2)
    )
    all_orders, meeting_rate = totals.first()
    # The chance that two lines share an order. Large orders raise it.
    meeting_rate = max(meeting_rate or 0, 1 / max(all_orders, 1))
    threshold = math.log(max(math.comb(popularity.count(), 2), 2))

    pairs = baskets.pair_counts(
        _find_min_significant_orders(meeting_rate, threshold)
    ).selectExpr(
        "stack(2, low_id, high_id, high_id, low_id) AS (because_of_product_id, product_id)",
        "pair_orders",
    )
    pairs = lookup_join(
        pairs, popularity.toDF("because_of_product_id", "own"), "because_of_product_id"
    )
    pairs = lookup_join(pairs, popularity, "product_id")
    together = F.col("pair_orders")
    own = F.col("own")
    other = F.col("orders")
    excess = _wilson_lower_bound(together, together / own) - other / all_orders
    telling = pairs.filter(
        (_compute_divergence(together, meeting_rate * own * other) > threshold)
        & (excess > 0)
    )
    telling = materialize(
        telling.select("because_of_product_id", "product_id", excess.alias("excess"))
    )
    gains = telling.groupBy("product_id").agg(F.sum("excess").alias("total_excess"))
    return lookup_join(telling, gains.join(ranking, "product_id", "left"), "product_id")


def _compute_divergence(seen, expected, log=F.log):
    """How far a count lies from what chance expects, for columns or with `math.log` for numbers."""
    return seen * log(seen / expected) - seen + expected


def _find_min_significant_orders(meeting_rate: float, threshold: float) -> int:
    """Fewer shared orders fail the test even for products that are never ordered apart."""
    return next(
        orders
        for orders in count_from(1)
        if orders * meeting_rate >= 1
        or _compute_divergence(orders, meeting_rate * orders**2, math.log) > threshold
    )


def _wilson_lower_bound(hits: Column, rate: Column) -> Column:
    """The lower end of Wilson's interval at two standard deviations, so chance adds nothing."""
    return (hits + 2 - 2 * F.sqrt(hits * (1 - rate) + 1)) / (hits / rate + 4)


def _score_related_products(history: DataFrame, neighbours: DataFrame) -> DataFrame:
    """One offer per purchase and neighbour. A customer's purchases share a weight of 1.

    A product that would miss the customer's entry score even with all its neighbours bought can't
    be recommended, so its offers are dropped before they are shuffled.
    """
    history = history.withColumnRenamed("product_id", "because_of_product_id")
    offers = lookup_join(history, neighbours, "because_of_product_id")
    highest_score = zero_if_null("share") + F.col("total_excess") / F.col("purchases")
    within_reach = offers.filter(
        highest_score + 2 * 10**-_SCORE_DIGITS >= F.col("entry_score")
    )
    return within_reach.withColumn("evidence", F.col("excess") / F.col("purchases"))


def _get_unpurchased_best_sellers(
    bought: DataFrame, customers: DataFrame, ranking: DataFrame, count: int
) -> DataFrame:
    """Each customer's `count` best sellers among the products not yet bought, with their `share`.

    In the ranking of all products, these fill the first gaps between the customer's purchases, and
    each purchase pushes the last of them down by at most one place.
    """
    taken = lookup_join(bought, ranking, "product_id").select("customer_id", "place")
    beyond = customers.select("customer_id", F.col("purchases") + count + 1)
    in_order = Window.partitionBy("customer_id").orderBy("place")
    gaps = taken.union(beyond).select(
        "customer_id",
        (F.lag("place", default=0).over(in_order) + 1).alias("first"),
        (F.least("place", F.row_number().over(in_order) + count) - 1).alias("last"),
    )
    free = gaps.filter("first <= last").selectExpr(
        "customer_id", "explode(sequence(first, last)) AS place"
    )
    return lookup_join(free, ranking, "place").select(*_PURCHASE_KEYS, "share")


def _with_score_threshold(
    customers: DataFrame, best_sellers: DataFrame, count: int
) -> DataFrame:
    """Add the score that `count` best sellers are sure to reach; 0 where fewer are left."""
    lowest = F.when(F.count("*") == count, F.min("share")).alias("entry_score")
    matched = customers.join(
        best_sellers.groupBy("customer_id").agg(lowest), "customer_id", "left"
    )
    return matched.withColumn("entry_score", zero_if_null("entry_score"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each customer ten products that they haven't bought yet."""
    return recommendations(read_raw_tables(spark, data_dir, SALES_SOURCES))
