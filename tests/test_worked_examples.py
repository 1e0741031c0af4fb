"""Job tests on a small dataset, with expected results calculated by hand, without Spark or SQL.

All names, addresses and malformed lines are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tests import odd_shop
from tests.support import to_multiset
from tillstar.jobs import JOBS
from tillstar.loading.conformed_feed import DirtyFeedStar
from tillstar.sources.layouts import BATCH_LAYOUTS, DIRTY_LAYOUTS

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
SATURDAY = date(2024, 3, 30)
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)

# Using first versions, the line amounts are 20 + 5 for order 1, 10 + 10 for order 2, 5 for order 3.
# Order 1 and its first line are corrected in batch 2, and order 3 arrives one batch after its line.
RAW_ROWS = {
    "orders": {
        1: [(1, 1, 1, 1, 1, SATURDAY, 25), (2, 2, 1, None, 1, MONDAY, 21)],
        2: [(1, 1, 2, 1, 1, SATURDAY, 35), (3, 1, 1, 9, None, TUESDAY, 5)],
    },
    "order_items": {
        1: [(1, 1, 2, 10), (1, 2, 1, 5), (2, 1, 1, 10), (2, 1, 1, 10), (3, 3, 1, 5)],
        2: [(1, 1, 3, 10), (9, 2, None, 5)],
    },
    "payments": {
        1: [
            (1, 1, "Card", SATURDAY, 25, "Captured"),
            (2, 2, "Card", SATURDAY, 20, "Captured"),
        ],
        2: [
            (2, 2, " card", TUESDAY, 20, "Refunded"),
            (3, 1, None, TUESDAY, 4, "Declined"),
        ],
    },
    "products": {
        1: [(1, "Tea", None, None, 12), (2, "Cup", None, None, 5)],
        2: [(1, "Tea", None, None, 11), (3, " ", None, None, 6)],
    },
    "product_categories": {1: [(1, 7), (1, 5), (2, 5)], 2: [(1, 4)]},
    "categories": {1: [(5, "Kitchen")]},
    "customers": {
        1: [(1, "Ann", None, "ann@example.com"), (2, "Bo", None, "bo@", "555-0100")],
        2: [
            (1, "Anna", None, " ANN@example.com"),
            (3, "Bob", None, None, "(555) 0100"),
        ],
    },
    "addresses": {1: [(1, 1, None, None, "Austin", "TX", None, "US", True)]},
    "shippers": {1: [(1, "Post")], 2: [(1, "Mail"), (1, "Parcel")]},
    "order_statuses": {1: [(1, "Open")], 2: [(2, "Sent")]},
}
BATCH_FILES = {
    "orders": ["1,1,1,,1,2024-03-30,25", "2,2,1,,1,2024-04-01", "", '3,"1'],
    "order_items": ["1,1,2,10", "2,1,1,10,surplus"],
    "inventory": ["1,1,2,5,2024-04-01", "1,1,2,5,2024-04-01", "2,1,1,,", "3,2,9,5,"],
    "reviews": ["1,1,1,5,,2024-04-01", "2,1,2,2,,2024-03-01", "3,1,1,9,,2024-04-01"],
    "customer_wishlist": [
        "1,1,2024-03-27",
        "1,1,2024-03-29",
        "2,1,2024-04-02",
        "1,2,2024-01-01",
    ],
}
DIRTY_FILES = {
    "customers": ["1,Ann,,Lee,,1990-01-01,N/A,34"],
    "categories": ["5,Kitchen,"],
    "products": ["1,Tea,12,yes,,5.0,"],
    "orders": [
        "1,2024-03-30 23:00:00,20,,shipped,1.0",
        "2,2024-04-01 08:00:00,###,,Pending,1",
    ],
    "order_items": ["1,1,10.00,2", "2,1,N/A,1", "2,1,7,", '2,"1'],
    "deliveries": [
        "1,1,Delivered,2024-04-01 01:00:00,Van",
        "2,2,DELIVERED,2024-03-01,Van",
    ],
}

# Maps each job name to (result filter, expected rows).
EXPECTED = {
    "revenue_calendar_rollup": (
        "true",
        [
            ("month", 2024, 1, 3, 25, 3, 1, 1),
            ("month", 2024, 2, 4, 25, 3, 2, 2),
            ("quarter", 2024, 1, None, 25, 3, 1, 1),
            ("quarter", 2024, 2, None, 25, 3, 2, 2),
            ("year", 2024, None, None, 50, 6, 3, 2),
            ("total", None, None, None, 50, 6, 3, 2),
        ],
    ),
    "revenue_running_totals": (
        "true",
        [
            (SATURDAY, 25, 25, 25, None),
            (date(2024, 3, 31), 0, 25, 25, None),
            (MONDAY, 20, 45, 45, None),
            (TUESDAY, 5, 50, 50, None),
        ],
    ),
    "weekend_sales_by_category": (
        "true",
        [(5, 2024, 4, 25, 20, 25 / 45), (None, 2024, 1, 0, 5, 0)],
    ),
    "revenue_by_region": ("true", [("US", "TX", 30, 2, 1), (None, None, 20, 1, 1)]),
    "top_products_per_category": (
        "true",
        [(5, 1, 1, 40, 40 / 45), (5, 2, 2, 5, 5 / 45), (None, 1, 3, 5, 1)],
    ),
    "product_abc_classes": (
        "true",
        [(1, 40, 1, 40, 0.8, "A"), (2, 5, 2, 45, 0.9, "B"), (3, 5, 3, 50, 1, "B")],
    ),
    "stock_reorder_report": ("true", [(1, 3, 5, 2, datetime(2024, 4, 1), 3)]),
    "product_rating_summary": ("true", [(1, 2, 3.5, 1, 5)]),
    "wishlist_conversion": ("true", [(1, 2, 1, 0.5, 3), (2, 1, 0, 0, None)]),
    "monthly_new_vs_returning": (
        "true",
        [
            (MARCH, "New", 1, 1, 25),
            (APRIL, "New", 1, 1, 21),
            (APRIL, "Returning", 1, 1, 5),
        ],
    ),
    "cohort_retention": (
        "true",
        [(MARCH, 0, 1, 1, 1), (MARCH, 1, 1, 1, 1), (APRIL, 0, 1, 1, 1)],
    ),
    "customer_lifetime_summary": (
        "true",
        [
            (1, 2, SATURDAY, TUESDAY, 3, 30, 3, 1),
            (2, 1, MONDAY, MONDAY, None, 20, 1, 1),
        ],
    ),
    "customer_rfm_scores": (
        "true",
        [(1, 638, 2, 30, 3, 3, 3), (2, 639, 1, 21, 1, 1, 1)],
    ),
    "shipper_status_summary": (
        "true",
        [
            (1, 2, "Mail", "Sent", 1, 35, SATURDAY, 0.5),
            (1, 1, "Mail", "Open", 1, 21, MONDAY, 0.5),
            (None, 1, None, "Open", 1, 5, TUESDAY, 1),
        ],
    ),
    "payment_method_mix": (
        "true",
        [
            (MARCH, "card", 1, 25, 0, 1),
            (APRIL, "card", 1, 0, 20, None),
            (APRIL, None, 1, 0, 0, None),
        ],
    ),
    "courier_delivery_times": ("true", [("Van", 2, 1, 2, 2, 2)]),
    "upsert_dim_customer": (
        "true",
        [
            (1, "Anna", None, " ANN@example.com", None, None, 1, 2, 1),
            (2, "Bo", None, "bo@", "555-0100", None, 1, 1, 0),
            (3, "Bob", None, None, "(555) 0100", None, 2, 2, 0),
        ],
    ),
    "upsert_fact_order_item": (
        "true",
        [
            (1, 1, 3, 30, 1, 2, SATURDAY, 1, 2),
            (1, 2, 1, 5, 1, 2, SATURDAY, 1, 1),
            (2, 1, 2, 20, 2, 1, MONDAY, 1, 1),
            (3, 3, 1, 5, 1, 1, TUESDAY, 1, 1),
            (9, 2, 0, 0, None, None, None, 2, 2),
        ],
    ),
    "product_history": (
        "true",
        [
            (1, 1, "Tea", 12, 1, 2, False),
            (1, 2, "Tea", 11, 2, None, True),
            (2, 1, "Cup", 5, 1, None, True),
            (3, 1, " ", 6, 2, None, True),
        ],
    ),
    "recover_late_lines": (
        "true",
        [(3, 3, 1, 5, 1, 2, "order"), (9, 2, None, 5, 2, None, "order")],
    ),
    "price_order_lines": (
        "order_id != 2",
        [
            (1, 1, 2, 10, 1, 1, 12, 24, 4),
            (1, 2, 1, 5, 1, 1, 5, 5, 0),
            (3, 3, 1, 5, 1, None, None, None, None),
            (1, 1, 3, 10, 2, 2, 11, 33, 3),
            (9, 2, None, 5, 2, 1, 5, None, None),
        ],
    ),
    "merge_dirty_feed": (
        "true",
        [(1, SATURDAY, 1, "Kitchen", 1, None, "Van", "Shipped", 2, 20)],
    ),
    "audit_file_shapes": (
        "table_name LIKE 'order%'",
        [
            (1, "orders", 1, 7, 1, 1, 1, 0, 1, 0),
            (1, "order_items", 1, 4, 0, 0, 0, 1, 1, 0),
        ],
    ),
    "header_drift": (
        "feed = 'batch' OR table_name = 'order_items' AND column_position > 2",
        [
            ("dirty", None, "order_items", 1, 3, "quantity", "mrp", "renamed"),
            ("dirty", None, "order_items", 1, 4, "unit_price", "quantity", "moved"),
        ],
    ),
    "infer_feed_schema": (
        "table_name = 'orders'",
        [
            ("orders", 1, "Order_id", 2, "integer", "integer"),
            ("orders", 2, "Order_date", 2, "timestamp", "timestamp"),
            ("orders", 3, "Order_amount", 2, "text", "integer"),
            ("orders", 4, "Shipping_Date", 0, "text", "text"),
            ("orders", 5, "Order_status", 2, "text", "text"),
            ("orders", 6, "Customer_customer_id", 2, "number", "number"),
        ],
    ),
    "null_profile": (
        "batch_no = 2 AND column_name IN ('quantity', 'name') AND table_name != 'raw_shippers'",
        [
            ("raw_order_items", 2, "quantity", 2, 1, 0, 0.5),
            ("raw_products", 2, "name", 2, 0, 1, 0),
        ],
    ),
    "type_profile": (
        "table_name = 'order_items' AND column_name IN ('MRP', 'Quantity')",
        [
            ("order_items", "MRP", "money", 0, 2, 1, 2 / 3),
            ("order_items", "Quantity", "long", 1, 2, 0, 1),
        ],
    ),
    "domain_violations": (
        "true",
        [
            ("orders", "Order_status", "shipped", 1, 0.5),
            ("deliveries", "Delivery_status", "DELIVERED", 1, 0.5),
        ],
    ),
    "email_violations": (
        "true",
        [(1, 2, "bo@", "malformed", 1), (2, 3, None, "missing", 1)],
    ),
    "orphan_references": (
        "null_count + late_count + orphan_count > 0",
        [
            ("raw_orders", "ship_address_id", 1, 2, 1, 0, 0, 0),
            ("raw_orders", "ship_address_id", 2, 2, 0, 0, 1, 1),
            ("raw_orders", "shipper_id", 2, 2, 1, 0, 0, 0),
            ("raw_order_items", "order_id", 1, 5, 0, 1, 0, 0),
            ("raw_order_items", "order_id", 2, 2, 0, 0, 1, 1),
            ("raw_order_items", "product_id", 1, 5, 0, 1, 0, 0),
            ("raw_product_categories", "category_id", 1, 3, 0, 0, 1, 1),
            ("raw_product_categories", "category_id", 2, 1, 0, 0, 1, 1),
        ],
    ),
    "duplicate_key_audit": (
        "true",
        [("raw_order_items", 1, 2, 1, 2, 1), ("raw_shippers", 2, 1, None, 2, 2)],
    ),
    "dropped_fact_lines": (
        "true",
        [
            (1, "loaded", 4, 45),
            (1, "no_order", 1, 5),
            (2, "already_loaded", 1, 30),
            (2, "no_order", 1, 0),
        ],
    ),
    "reconcile_totals": (
        "true",
        [(2, 21, 20, 20, False, True), (3, 5, None, None, False, False)],
    ),
    "payment_lag": (
        "true",
        [("Card", 2, 0, 1, 1, 0, -1, 0), (None, 1, 0, 0, 0, 1, 3, 3)],
    ),
    "customer_snapshot_diff": (
        "batch_no = 2",
        [
            (2, 1, "changed", "first_name,email"),
            (2, 2, "removed", None),
            (2, 3, "added", None),
        ],
    ),
    "link_duplicate_customers": ("true", [(1, 1, 1), (2, 2, 2), (3, 2, 2)]),
}


def build_typed_table(name: str) -> pa.Table:
    column_kinds = BATCH_LAYOUTS[name].kinds
    rows = [
        dict(zip(column_kinds, row), batch_no=n)
        for n, batch in RAW_ROWS[name].items()
        for row in batch
    ]
    arrow_types = {
        column: odd_shop.ARROW_TYPES[kind] for column, kind in column_kinds.items()
    }
    return pa.Table.from_pylist(rows, pa.schema(arrow_types | {"batch_no": pa.int64()}))


def build_csv_lines_table(
    files: dict[str, list[str]], layouts: dict, **constant_columns
) -> pa.Table:
    lines = [
        {
            "table_name": name,
            "file_no": 1,
            "line_no": line_no,
            "line_text": text,
            **constant_columns,
        }
        for name, records in files.items()
        for line_no, text in enumerate([",".join(layouts[name].columns), *records], 1)
    ]
    return pa.Table.from_pylist(lines)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {f"raw_{name}": build_typed_table(name) for name in RAW_ROWS} | {
        "batch_csv_lines": build_csv_lines_table(
            BATCH_FILES, BATCH_LAYOUTS, batch_no=1
        ),
        "dirty_csv_lines": build_csv_lines_table(DIRTY_FILES, DIRTY_LAYOUTS),
    }
    data_dir = odd_shop.write(tmp_path_factory.mktemp("worked"), tables)

    def run_job(job: str):
        return to_multiset(
            JOBS[job](spark, data_dir).filter(EXPECTED[job][0]).drop("customer_key")
        )

    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(run_job, job) for job in EXPECTED}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == to_multiset(EXPECTED[job][1])


def test_dirty_feed_merge_is_idempotent_and_quarantines_invalid_lines(spark, folder):
    deliveries = [
        DIRTY_FILES,
        DIRTY_FILES | {"order_items": ["1,1,99,9", "2,1,7,1"]},
        DIRTY_FILES,
    ]
    delivery_dfs = [
        spark.createDataFrame(build_csv_lines_table(files, DIRTY_LAYOUTS))
        for files in deliveries
    ]
    assert [DirtyFeedStar(folder).merge(df) for df in delivery_dfs] == [1, 2, 1]
    target = DirtyFeedStar(folder)
    sales_df = target.star.fact.read().select("order_id", "extended_price", "batch_no")
    assert to_multiset(sales_df) == to_multiset(
        [(1, Decimal(20), 1), (2, Decimal(7), 2)]
    )
    expected_rejects = [
        (1, 3, "invalid_value"),
        (1, 4, "missing_value"),
        (1, 5, "broken_line"),
    ]
    assert to_multiset(
        target.quarantine.read().select("batch_no", "line_no", "reason")
    ) == to_multiset(expected_rejects)
