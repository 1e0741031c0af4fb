"""Test customer lifetime metrics: shuffle volume, edge cases and hot key handling."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import ExecutionTracker, to_multiset, create_raw_tables, settings
from tillstar.reports.customers import compute_lifetime_metrics

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# With more partitions, even a few rows would exceed the hot key threshold in these small tables.
TWO_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}
ANCIENT_DAY = date(1001, 1, 1)
DAY = date(2024, 5, 1)
PRICE = Decimal(2)


def test_order_lines_are_shuffled_once_by_order_and_once_by_customer(spark):
    raw_tables = create_raw_tables(
        spark,
        orders={1: [(order_id, order_id) for order_id in range(10)]},
        order_items={
            1: [
                (order_id, product_id)
                for order_id in range(10)
                for product_id in range(100)
            ]
        },
    )
    with settings(spark, NO_BROADCAST_CONF):
        tracker = ExecutionTracker(spark)
        assert compute_lifetime_metrics(raw_tables).toArrow().num_rows == 10
    assert 2000 <= tracker.rows_shuffled() < 2200


@pytest.mark.parametrize(
    "repeats, favourite", [(2, 1), (40_000, 2)], ids=["usual", "hot"]
)
def test_handles_nulls_duplicates_and_redelivered_rows(spark, repeats, favourite):
    raw_tables = create_raw_tables(
        spark,
        orders={
            1: [
                (1, 7, 1, 1, 1, DAY, PRICE),
                (1, 7, 1, 1, 1, DAY),
                (2, 7, 1, 1, 1, ANCIENT_DAY),
                (3, 8, 1, 1, 2, DAY),
                (3, 8, 1, 1, 1),
                (4, None),
                (5, 9),
                (None, 10),
            ],
            2: [(1, 11), (4, 11)],
        },
        order_items={
            1: [(1, 2, 1, PRICE)] * repeats
            + [(3, 6), (3, 5, 1), (1, None, 1, PRICE), (None, 1)],
            2: [
                (1, 2, 9, PRICE),
                (1, 1, 1, PRICE),
                (2, 1, 1, PRICE),
                (3, 6, 1, PRICE),
                (4, 1),
            ],
        },
    )
    with settings(spark, NO_BROADCAST_CONF | TWO_PARTITIONS_CONF):
        tracker = ExecutionTracker(spark)
        metrics = to_multiset(compute_lifetime_metrics(raw_tables))
    assert metrics == to_multiset(
        [
            (
                7,
                2,
                ANCIENT_DAY,
                DAY,
                (DAY - ANCIENT_DAY).days,
                2 * repeats + 4,
                2,
                favourite,
            ),
            (8, 1, None, None, None, 0, 2, 5),
            (9, 1, None, None, None, 0, 0, None),
        ]
    )
    # Order lines for a hot customer key are pre-aggregated before the shuffle.
    assert tracker.rows_shuffled("customer_id") < 100
