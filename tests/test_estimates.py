"""Test that samples and sketches stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import to_multiset, query
from tillstar import sql_specs
from tillstar.exports.preparation import sample_order_lines
from tillstar.reports import estimates
from tillstar.sources.landed import read_raw_table


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_sample_matches_population_distribution(spark, data_dir):
    sample = to_multiset(sample_order_lines(spark, data_dir))
    population = to_multiset(query(data_dir, "FROM raw_order_items")[1])
    sample_size = sample.total()
    total_rows = population.total()
    assert sample_size == min(20_000, total_rows) and sample <= population
    for column in (1, 2, 4):
        sample_counts, total_counts = (
            Counter(row[column] for row in rows.elements())
            for rows in (sample, population)
        )
        assert (
            max(
                abs(
                    sample_counts[value] / sample_size
                    - total_counts[value] / total_rows
                )
                for value in total_counts
            )
            <= 0.02
        )


def test_distinct_buyer_estimates_are_within_five_percent(spark, data_dir):
    _, exact_counts = query(
        data_dir,
        """SELECT period, if(period = 'total', NULL, date_trunc(unit, order_date)::DATE),
               count(DISTINCT customer_id)
        FROM raw_orders,
            (VALUES ('month', 'month'), ('year', 'year'), ('total', 'year')) periods (period, unit)
        WHERE customer_id IS NOT NULL AND year(order_date) BETWEEN 2020 AND 2029
        GROUP BY ALL""",
    )
    actual = estimates.approx_distinct_customers(spark, data_dir).collect()
    expected = {(period, start): count for period, start, count in exact_counts}
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_sketch_updates_are_incremental_and_idempotent(spark, odd_dir, folder):
    orders_df = read_raw_table(spark, odd_dir, "orders")
    sketch_table = estimates.get_buyer_sketch_table(folder)
    for batch_filter in ("batch_no = 0", "batch_no > 0", "batch_no = 2"):
        estimates.update_buyer_sketches(sketch_table, orders_df.filter(batch_filter))
    expected_df = estimates.approx_distinct_customers(spark, odd_dir)
    assert to_multiset(
        estimates.estimate_distinct_buyers(sketch_table.read())
    ) == to_multiset(expected_df)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    _, groups = query(
        data_dir,
        f"""SELECT shipper_id, list(total_amount ORDER BY total_amount)
        FROM ({sql_specs.build_query("placed_orders")}) WHERE total_amount IS NOT NULL GROUP BY 1""",
    )
    result = estimates.approx_order_value_quantiles(spark, data_dir)
    rows_by_shipper = {row.shipper_id: row for row in result.collect()}
    assert len(rows_by_shipper) == len(groups)
    for shipper_id, totals in groups:
        row, order_count = rows_by_shipper[shipper_id], len(totals)
        assert row.order_count == order_count and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(totals, value) + 1
            max_rank = bisect_right(totals, value)
            tolerance = 0.005 * order_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * order_count
                <= max_rank + tolerance
            )


def test_finds_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    # Products -1, -2 and -3 account for a third, 0.5% and just under 0.3% of the order lines.
    lines_df = spark.range(0, 300_100, 1, 8).selectExpr(
        """CASE WHEN id < 100000 THEN -1 WHEN id < 101500 THEN -2 WHEN id < 102399 THEN -3
                WHEN id < 300000 THEN id END AS product_id"""
    )
    result = estimates.estimate_frequent_products(lines_df).collect()
    assert {row.total_lines for row in result} == {300_000}
    estimated_counts = {row.product_id: row.line_estimate for row in result}
    assert estimated_counts == pytest.approx({-1: 100_000, -2: 1500}, abs=300)
