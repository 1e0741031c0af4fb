"""Test the trend reports against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import to_multiset, create_raw_tables
from tillstar.reports.trends import build_revenue_bridge, detect_anomalous_days


def test_revenue_bridge_decomposes_year_over_year_change_into_four_effects(spark):
    orders = [(1, 1, 1, 1, 1, date(2020, 5, 1)), (2, 1, 1, 1, 1, date(2021, 5, 1))]
    retained_items = [(1, 1, 10, Decimal(2)), (2, 1, 15, Decimal(3))]
    lost_item = (1, 2, 1, Decimal(7))
    new_item = (2, 3, 2, Decimal(4))
    unpriced_item = (2, 4, None, None)
    raw = create_raw_tables(
        spark,
        orders={1: orders},
        order_items={1: [*retained_items, lost_item, new_item, unpriced_item]},
    )
    bridge = build_revenue_bridge(raw, date(2021, 12, 31))
    assert to_multiset(bridge) == to_multiset([(None, 2021, 27, 10, 15, 8, -7, 53)])


def test_report_end_date_defaults_to_last_valid_order_date(spark):
    spike_date = date(2026, 3, 3)
    mistyped_date = date(2206, 3, 3)
    orders = [(order_id, 1, 1, 1, 1, spike_date) for order_id in range(25)] + [
        (99, 1, 1, 1, 1, mistyped_date)
    ]
    raw = create_raw_tables(
        spark, orders={1: orders}, order_items={1: [(1, 1, 2, Decimal(4))]}
    )
    assert to_multiset(detect_anomalous_days(raw["orders"])) == to_multiset(
        [(spike_date, 25, 0, 25)]
    )
    assert to_multiset(build_revenue_bridge(raw)) == to_multiset(
        [(None, 2026, 0, 0, 0, 8, 0, 8)]
    )


def test_anomaly_detection_flags_gaps_and_spikes_but_not_weekly_seasonality(spark):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(90)]
    counts = {day: 80 if day.weekday() == 5 else 25 for day in days} | {
        days[70]: 0,
        days[77]: 50,
    }
    order_dates = [day for day, count in counts.items() for _ in range(count)]
    rows = [(order_id, 1, 1, 1, 1, day) for order_id, day in enumerate(order_dates)]
    orders = create_raw_tables(spark, orders={1: rows, 2: rows[-200:]})["orders"]
    anomalies = detect_anomalous_days(orders, days[-1])
    assert to_multiset(anomalies) == to_multiset(
        [(days[70], 0, 25, -5), (days[77], 50, 25, 5)]
    )
