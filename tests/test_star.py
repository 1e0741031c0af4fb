"""Test the invariants of the insert-only star schema and its date dimension."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ExecutionTracker,
    to_multiset,
    create_raw_tables,
    settings,
    run_reference_sql,
)
from tillstar.plans.calendar import build_calendar
from tillstar.plans.fact import FACT, resolve_natural_keys
from tillstar.plans.star import STAR_SOURCES, StarSchema, backfill_star
from tillstar.quality.keys import count_orphan_fact_keys
from tillstar.sinks.tables import get_batch_load_name
from tillstar.sources import landed
from tillstar.sources.landed import iter_pending_batches, select_batch, read_raw_tables
from tillstar.sources.scratch import create_scratch_folder

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
TEN = Decimal("10.00")


def create_shop_tables(spark, order_items):
    """Create raw tables where batch 2 categorizes product 2 and resends order 1 with a new date."""
    return create_raw_tables(
        spark,
        orders={1: [(1, 1, 1, None, 1, MONDAY)], 2: [(1, 1, 1, None, 1, TUESDAY)]},
        order_items=order_items,
        products={1: [(1, "Tea"), (2, "Cup")], 2: [(1, "Renamed"), (2, "Tea")]},
        product_categories={1: [(1, 7), (1, 5), (1, 4)], 2: [(1, 3), (2, 3)]},
        categories={1: [(5, "Drinks"), (7, "Gifts")], 2: [(3, "Kitchen")]},
        customers={1: [(1, "Ann"), (None, "No id")], 2: [(1, "Anna"), (None, "No id")]},
        addresses={1: [(9, 1, *[None] * 6, True), (8, 1, *[None] * 6, True), (2, 1)]},
        shippers={
            1: [(1, "Post")],
            2: [(1, "Post"), (None, "No id"), (2, "Van"), (2, "Van")],
        },
        order_statuses={1: [(1, "Pending")]},
    )


@pytest.fixture(scope="module")
def raw(spark):
    first_batch_items = [(1, 1, 2, TEN), (1, 1, 2, TEN), (1, 2, 5, TEN)]
    return create_shop_tables(
        spark, {1: first_batch_items, 2: [(1, 1, 9, TEN), (1, 2, 1, TEN)]}
    )


@pytest.fixture(scope="module")
def snapshots(spark, raw):
    """Return star schema snapshots after batch 1, after batch 2, and after replaying batch 2."""
    star = StarSchema(create_scratch_folder(spark, "star"))
    states = []
    for batch_no, batch in iter_pending_batches(raw):
        star.merge_batch(batch, get_batch_load_name(batch_no))
        states.append(star.read())
    star.merge_batch(select_batch(raw, 2), "replay")
    return [*states, star.read()]


def test_fact_keeps_line_from_first_loadable_batch_including_duplicates(snapshots):
    fact = resolve_natural_keys(snapshots[1]).select(
        "product_id", "order_date_key", "extended_price"
    )
    assert to_multiset(fact) == to_multiset(
        [(1, 20240101, 2 * TEN), (1, 20240101, 2 * TEN), (2, 20240102, TEN)]
    )


def test_dimensions_keep_initial_values(snapshots):
    products = snapshots[1]["dim_product"].select(
        "product_id", "name", "category_name", "batch_no"
    )
    assert to_multiset(products) == to_multiset(
        [(1, "Tea", "Drinks", 1), (2, "Tea", "Kitchen", 2)]
    )
    customers = snapshots[1]["dim_customer"].select("first_name", "default_address_id")
    assert to_multiset(customers) == to_multiset(
        [("Ann", 8), ("No id", None), ("No id", None)]
    )
    assert to_multiset(snapshots[1]["dim_shipper"].select("shipper_id")) == to_multiset(
        [(1,), (None,), (2,), (2,)]
    )


def test_existing_rows_are_immutable_and_replay_inserts_only_null_id_rows(snapshots):
    first, second, replayed = (
        {name: to_multiset(df) for name, df in s.items()} for s in snapshots
    )
    assert all(first[name] <= second[name] <= replayed[name] for name in first)
    inserted_ids = {
        name: [row[1] for row in replayed[name] - second[name]] for name in first
    }
    assert {name: ids for name, ids in inserted_ids.items() if ids} == {
        "dim_customer": [None],
        "dim_shipper": [None],
    }


def test_out_of_order_batch_resolves_dimension_members_from_later_batch(spark, folder):
    star = StarSchema(folder)
    raw = create_shop_tables(spark, {1: [(1, 1, 2, TEN), (1, 2, 1, TEN)]})
    for batch_no in (2, 1):
        star.merge_batch(select_batch(raw, batch_no), get_batch_load_name(batch_no))
    assert to_multiset(
        resolve_natural_keys(star.read()).select("product_id", "batch_no")
    ) == to_multiset([(1, 1), (2, 1)])


def test_failed_step_blocks_later_commits_and_rerun_completes_batch(
    folder, raw, snapshots
):
    star = StarSchema(folder)
    batch = select_batch(raw, 1)
    error_expr = F.when(
        F.col("customer_id") == 1, F.raise_error(F.lit("made-up failure"))
    )
    failing_df = batch["customers"].withColumn(
        "phone", error_expr.otherwise(F.col("phone"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        star.merge_batch(batch | {"customers": failing_df}, "batch_1")
    assert [name for name, table in star.tables.items() if table.loads()] == [
        "dim_product"
    ]

    StarSchema(folder).merge_batch(batch, "batch_1")
    assert all(
        to_multiset(df) == to_multiset(snapshots[0][name])
        for name, df in star.read().items()
    )


def test_batch_with_old_order_scans_only_affected_ranges(spark, folder):
    order_ids = {1: range(1000), 2: [3, *range(1000, 1050)]}
    orders = {
        batch: [(n, 1, 1, None, 1, MONDAY) for n in ids]
        for batch, ids in order_ids.items()
    }
    raw = create_shop_tables(
        spark,
        {batch: [(n, 1, 1, TEN) for n in ids] for batch, ids in order_ids.items()},
    )
    raw["orders"] = create_raw_tables(spark, orders=orders)["orders"]
    star = StarSchema(folder, orders_per_range=100)
    star.merge_batch(select_batch(raw, 1), "batch_1")
    tracker = ExecutionTracker(spark)
    star.merge_batch(select_batch(raw, 2), "batch_2")
    assert tracker.rows_scanned("order_id", "product_key") == 100
    assert star.fact.read().count() == 1050


def test_audit_detects_orphan_fact_keys(snapshots):
    inconsistent_tables = snapshots[1] | {"dim_product": snapshots[0]["dim_product"]}
    orphan_counts = count_orphan_fact_keys(inconsistent_tables).filter(
        "dangling_keys > 0"
    )
    assert to_multiset(orphan_counts) == to_multiset([("dim_product", 3, 0, 1, 1)])


def test_backfill_matches_incremental_merge(spark, odd_dir):
    star = backfill_star(spark, read_raw_tables(spark, odd_dir, STAR_SOURCES))
    assert to_multiset(
        resolve_natural_keys(star.read()).drop("order_item_key")
    ) == run_reference_sql(odd_dir, FACT)
    for name, table in star.tables.items():
        if name != FACT:
            assert to_multiset(
                table.read().drop(table.surrogate_key)
            ) == run_reference_sql(odd_dir, name)


def test_partitioning_long_history_matches_filtering_by_batch(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(landed, "MAX_FILTERED_BATCHES", 1)
    raw = read_raw_tables(spark, odd_dir, ["orders"])
    batches = dict(iter_pending_batches(raw, is_done=lambda batch_no: batch_no == 0))
    assert list(batches) == [2, 10]
    for batch_no, batch in batches.items():
        assert to_multiset(batch["orders"]) == to_multiset(
            select_batch(raw, batch_no)["orders"]
        )


def test_amount_overflow_fails_batch_even_without_ansi_mode(spark, folder):
    star = StarSchema(folder)
    raw = create_shop_tables(spark, {1: [(1, 1, 10**9, TEN), (1, 1, 1, TEN)]})
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match="10000000000.00 does not fit"):
            star.merge_batch(select_batch(raw, 1), "batch_1")
    assert star.fact.read().isEmpty()


def test_calendar_covers_ten_years_with_iso_weeks(spark):
    days = {row.date_key: tuple(row)[1:] for row in build_calendar(spark).collect()}
    assert (len(days), min(days), max(days)) == (3653, 20200101, 20291231)
    assert days[20210101] == (date(2021, 1, 1), "Fri", 1, 53, 1, 1, 2021, False)
    assert sum(day[-1] for day in days.values()) == 1044


def test_dimension_merge_preserves_existing_calendar(spark, folder, raw):
    star = StarSchema(folder)
    star.calendar.replace(build_calendar(spark, MONDAY, TUESDAY, weekend_days=["Mon"]))
    star.merge_dimensions(raw, "none", dimensions=[])
    weekend_flags = star.calendar.read().select("actual_date", "is_weekend")
    assert to_multiset(weekend_flags) == to_multiset([(MONDAY, True), (TUESDAY, False)])
