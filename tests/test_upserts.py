"""Tests for CurrentOrderLines: shuffle volume, edge-case rows and failure recovery."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import ExecutionTracker, to_multiset, create_raw_tables, settings
from tillstar.changes.upserts import CurrentOrderLines
from tillstar.sinks.tables import get_batch_load_name
from tillstar.sources.landed import RawTables, iter_pending_batches

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# With more partitions, even a few rows would count as a hot key in these small tables.
TWO_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "2"}
DAY, NEXT_DAY = date(2024, 5, 1), date(2024, 5, 2)
PRICE = Decimal(2)


def upsert_batches(fact: CurrentOrderLines, raw: RawTables) -> None:
    source_tables = {name: raw[name] for name in ("orders", "order_items")}
    for batch_no, batch in iter_pending_batches(source_tables, fact.lines.has_batch):
        fact.upsert(
            batch["orders"], batch["order_items"], get_batch_load_name(batch_no)
        )


def test_joins_lines_and_headers_in_single_shuffle(spark, folder):
    raw = create_raw_tables(
        spark,
        orders={1: [(order_id, 1) for order_id in range(100)]},
        order_items={
            1: [
                (order_id, product_id)
                for order_id in range(100)
                for product_id in range(10)
            ]
        },
    )
    with settings(spark, NO_BROADCAST_CONF):
        tracker = ExecutionTracker(spark)
        upsert_batches(CurrentOrderLines(folder), raw)
    # Headers need one extra shuffle to deduplicate by order_id.
    assert tracker.rows_shuffled("order_id") == 1000 + 2 * 100


@pytest.mark.parametrize("repeats", [2, 40_000], ids=["usual order", "hot order"])
def test_upsert_handles_nulls_duplicates_and_unmatched_rows(spark, folder, repeats):
    raw = create_raw_tables(
        spark,
        orders={
            1: [
                (1, 7, 1, 1, 1, DAY),
                (2, 8, 1, 1, 2, DAY),
                (2, 8, 1, 1, 1, NEXT_DAY),
                (None, 9),
            ],
            2: [(1, None, 4, 1, 1, DAY, PRICE), (1, None, 4, 1, 1, DAY), (3, 9, 2)],
        },
        order_items={
            1: [(1, 1, 1, PRICE)] * repeats
            + [(1, 2, 5, PRICE), (3, 1, 4), (1, None), (None, 1)],
            2: [(1, 3, 1, PRICE)] * repeats
            + [(1, 2), (2, 1, None, PRICE), (4, 1, -1, PRICE)],
        },
    )
    fact = CurrentOrderLines(folder)
    with settings(spark, NO_BROADCAST_CONF | TWO_PARTITIONS_CONF):
        upsert_batches(fact, raw)
    assert to_multiset(fact.lines.read()) == to_multiset(
        [
            (1, 1, repeats, 2 * repeats, None, 4, DAY, 1, 1),
            (1, 2, 0, 0, None, 4, DAY, 1, 2),
            (1, 3, repeats, 2 * repeats, None, 4, DAY, 2, 2),
            (2, 1, 0, 0, 8, 1, NEXT_DAY, 2, 2),
            (3, 1, 4, 0, 9, 2, None, 1, 1),
            (4, 1, -1, -2, None, None, None, 2, 2),
        ]
    )


def test_rerun_completes_batch_that_failed_after_header_upsert(
    spark, folder, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("The disk is full.")

    first_batch = create_raw_tables(
        spark, orders={1: [(1, 7, 1)]}, order_items={1: [(1, 1, 1, PRICE)]}
    )
    second_batch = create_raw_tables(spark, orders={2: [(1, 7, 4)]})
    fact = CurrentOrderLines(folder)
    upsert_batches(fact, first_batch)
    monkeypatch.setattr(fact.lines, "upsert", raise_disk_full)
    with pytest.raises(OSError):
        upsert_batches(fact, second_batch)
    assert to_multiset(fact.lines.read()) == to_multiset(
        [(1, 1, 1, 2, 7, 1, None, 1, 1)]
    )
    upsert_batches(CurrentOrderLines(folder), second_batch)
    assert to_multiset(fact.lines.read()) == to_multiset(
        [(1, 1, 1, 2, 7, 4, None, 1, 1)]
    )
