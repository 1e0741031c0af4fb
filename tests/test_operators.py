"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, settings
from tillstar.operators.baskets import Baskets
from tillstar.operators.components import connected_components
from tillstar.operators.running import with_row_numbers, with_running_sums
from tillstar.operators.sampling import sample_exactly
from tillstar.reports.affinity import find_co_purchased_products, find_frequent_itemsets

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
ORDER_LINES_SCHEMA = "order_id bigint, product_id bigint"


def test_row_numbers_and_running_sums_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [(key, rng.choice([None, -3, 1, 8])) for key in range(-200, 800)]
    unsorted_df = create_df(
        spark, "key bigint, value bigint", rng.sample(rows, len(rows))
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_numbers(unsorted_df, ["key"], "number", after=10)
        result = with_running_sums(numbered_df, ["key"], {"so_far": F.col("value")})
    keys, values = zip(*rows)
    sums = accumulate(value or 0 for value in values)
    assert to_multiset(result) == to_multiset(zip(keys, values, range(11, 1011), sums))


def test_sampling_ignores_row_order_and_samples_duplicates_individually(spark):
    rows = [(None, None)] * 3000 + [(key, None) for key in range(3000)] * 2
    df = create_df(spark, "key bigint, other bigint", rows)
    sample = to_multiset(sample_exactly(df, 3000, seed=42, copies_per_block=500))
    assert sample.total() == 3000 and sample <= to_multiset(rows)
    assert sample[None, None] == pytest.approx(1000, abs=90)
    assert sum(count == 2 for count in sample.values()) == pytest.approx(
        3000 / 9, abs=70
    )

    reordered_df = df.orderBy(F.desc("key")).repartition(5)
    assert to_multiset(sample_exactly(reordered_df, 3000, seed=42)) == sample
    assert to_multiset(sample_exactly(df, 3000, seed=43)) != sample
    assert to_multiset(sample_exactly(df, 10_000, seed=42)) == to_multiset(rows)


def test_connected_components_handles_long_chain_hub_and_self_loops(spark):
    chain = random.Random(2).sample(range(-(2**62), 2**62, 2**40), 3000)
    hub, pair = range(1, 2000), (2**63 - 1, 5000)
    edges = [
        *zip(chain, chain[1:]),
        *((1, node) for node in hub),
        pair,
        pair,
        (9000, 9000),
    ]
    with settings(spark, NO_COALESCE_CONF):
        labelled_df = connected_components(
            create_df(spark, "a bigint, b bigint", edges)
        )
    components = (
        labelled_df.groupBy("label").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(
        map(sorted, (chain, hub, pair))
    )
    assert all(label in nodes for label, nodes in components)


@pytest.fixture(scope="module")
def orders() -> dict[int, set[int]]:
    """Generate small orders, a few large overlapping orders, and two containing every product."""
    rng, catalogue = random.Random(4), range(30)
    sizes = [rng.randint(1, 4) for _ in range(120)] + [12] * 6 + [30] * 2
    return {order: set(rng.sample(catalogue, size)) for order, size in enumerate(sizes)}


@pytest.fixture(scope="module")
def lines(spark, orders):
    rows = [
        (order, product) for order, products in orders.items() for product in products
    ]
    return create_df(
        spark,
        ORDER_LINES_SCHEMA,
        [*rows, *rows[:40], *[rows[0]] * 50, (None, 1), (1, None)],
    )


def reference_top_co_purchases(orders: dict[int, set[int]]) -> Counter:
    """Compute each product's top five co-purchases, with rank and count, by brute force."""
    expected = []
    for product in set().union(*orders.values()):
        baskets = [basket for basket in orders.values() if product in basket]
        pair_counts = Counter(
            other for basket in baskets for other in basket - {product}
        )
        ranked = sorted(
            (-count, other) for other, count in pair_counts.items() if count >= 2
        )
        expected += [
            (product, i + 1, p, -count) for i, (count, p) in enumerate(ranked[:5])
        ]
    return to_multiset(expected)


@pytest.mark.parametrize("bulk_lines", [0, 8, 1000])
def test_co_purchases_match_reference_for_any_bulk_threshold(orders, lines, bulk_lines):
    result = find_co_purchased_products(Baskets(lines, bulk_lines))
    assert to_multiset(result.drop("confidence", "lift")) == reference_top_co_purchases(
        orders
    )


def test_products_in_all_bulk_orders_allow_pair_pruning_without_changing_results(spark):
    rng = random.Random(5)
    common_products = set(range(0, 300, 3))
    orders = {
        order: common_products | set(rng.sample(range(300), 40 + 9 * order))
        for order in range(12)
    }
    rows = [
        (order, product) for order, products in orders.items() for product in products
    ]
    baskets = Baskets(create_df(spark, ORDER_LINES_SCHEMA, rows), bulk_lines=50)
    assert to_multiset(
        find_co_purchased_products(baskets).drop("confidence", "lift")
    ) == reference_top_co_purchases(orders)
    assert baskets.pair_counts(2, best=5).count() <= 300 * 16


def test_bulk_only_co_purchases_break_ties_by_lowest_id(spark):
    bulk_rows = [(order, product) for order in (1, 2) for product in range(400)]
    result = find_co_purchased_products(
        Baskets(create_df(spark, ORDER_LINES_SCHEMA, bulk_rows), bulk_lines=100),
        count=2,
    )
    expected = [(p, other) for p in range(400) for other in sorted({0, 1, 2} - {p})[:2]]
    assert to_multiset(result.select("product_id", "companion_id")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("bulk_lines", [8, 1000])
def test_frequent_itemsets_of_any_size_match_reference(orders, lines, bulk_lines):
    partial_baskets = [sorted(basket) for basket in orders.values() if len(basket) < 30]
    support_counts = Counter(
        itemset
        for basket in partial_baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        (",".join(map(str, ids)), n + 2)
        for ids, n in support_counts.items()
        if n + 2 >= 5
    ]
    result = find_frequent_itemsets(lines, bulk_lines=bulk_lines).select(
        "product_ids", "basket_count"
    )
    assert max(ids.count(",") for ids, _ in expected) >= 2
    assert to_multiset(result) == to_multiset(expected)


def test_subsets_of_frequent_itemset_are_frequent(spark):
    bundle_lines = spark.range(20_000).selectExpr("id", "explode(sequence(1L, 8L))")
    extra_order_lines = create_df(
        spark, ORDER_LINES_SCHEMA, [(-1, 1), (-1, 2), (-1, 3)]
    )
    result = find_frequent_itemsets(extra_order_lines.union(bundle_lines)).select(
        "product_ids", "basket_count"
    )
    assert to_multiset(result) == to_multiset(
        (",".join(map(str, subset)), 20_000 + (max(subset) <= 3))
        for size in range(2, 9)
        for subset in combinations(range(1, 9), size)
    )
