"""Generate a small synthetic test dataset in which nearly every row is an edge case.

IDs come from narrow ranges, so duplicate keys occur within and across batches. Any value may be
null, ID 1 is a hot key in about a third of the rows, batch numbers have gaps, and some tables
skip a batch.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillstar.sources.landed import LANDED_TABLES
from tillstar.sources.layouts import BATCH_LAYOUTS, DIRTY_LAYOUTS, Layout

BATCHES = (0, 2, 10)
SKIPPED_TABLE_BATCHES = {("shippers", 2), ("payments", 0), ("inventory", 10)}
ROWS_PER_BATCH = {
    "order_items": 260,
    "orders": 110,
    "payments": 60,
    "product_categories": 60,
}

ARROW_TYPES = {
    "long": pa.int64(),
    "money": pa.decimal128(12, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
    "boolean": pa.bool_(),
    "text": pa.string(),
}

# Maximum ID, keyed by column name substring. The first match takes precedence.
ID_RANGES = {
    "status": 12,
    "order": 120,
    "payment": 90,
    "product": 30,
    "customer": 30,
    "id": 20,
}

DAYS = [
    *(date(2024, 12, day) for day in (28, 29, 30, 31)),
    *(date(2025, month, day) for month in (1, 6, 10) for day in (1, 2)),
    *(date(2020, 1, 1), date(2020, 2, 29), date(2021, 1, 1), date(2023, 12, 31)),
    *(date(2019, 12, 31), date(2029, 12, 31), date(2030, 1, 1), date(1500, 3, 1)),
]
VALUES_BY_TYPE = {
    "long": [-2, 0, 1, 2, 3, 4, 5, 9],
    "money": [
        Decimal(text) for text in ("0", "0.01", "-3.50", "19.99", "20", "123456.78")
    ],
    "date": DAYS,
    "timestamp": [datetime(day.year, day.month, day.day, 2, 30, 0, 1) for day in DAYS],
    "boolean": [True, True, False],
    # The emoji sorts after U+FF5E by code point, but before it by UTF-16 code unit.
    "text": [
        "",
        " ",
        "Tea",
        "tea",
        " Tea ",
        'a "b", c',
        "\\N",
        "x\\",
        "é",
        "é",
        "～",
        "😀",
    ],
}
TEXTS_BY_COLUMN = {
    "email": [
        *(
            "",
            " ",
            "no-at.example",
            "a@b@c.example",
            "a b@c.example",
            "a@example.",
            "@c.example",
        ),
        *(
            f"{name}@example.com"
            for name in ("ann", "ANN", " ann", "bo", "É", "é", *"cdefghijk")
        ),
    ],
    "phone": [
        "555-0100",
        "(555) 0100",
        "000-0000",
        "12",
        *(f"555 01{n}" for n in range(10, 70)),
    ],
    "status": [
        "Captured",
        "Captured",
        "Captured",
        "Refunded",
        " captured ",
        "Declined",
    ],
    "Order_status": ["Pending", "Cancelled", "pending", "INVALID", ""],
    "PaymentMode": ["Card", "UPI", "card", "INVALID", ""],
    "Delivery_status": ["Delivered", "DELIVERED", "Shipped", "INVALID", ""],
}
LINE_BREAKS = ["two\nlines", "two\r\nlines", "lone\rreturn", "ends\n"]

# Deliberately malformed fields, plus valid values in unusual formats.
EDGE_CASE_FIELDS = [
    *(
        "N/A",
        "unknown",
        "###",
        "NaN",
        "$12.00",
        "1e3",
        "9223372036854775808",
        "2023-02-29",
    ),
    *(
        '""',
        "\\N",
        '"\\N"',
        '"open',
        '"closed"early',
        'mid"dle',
        "\t7",
        "2.5",
        "+3",
        "Yes",
        "0",
    ),
]


def tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate the dataset's tables, keyed by name."""
    rng = random.Random(seed)
    tables_by_name = {
        f"raw_{name}": _generate_typed_table(rng, BATCH_LAYOUTS[name])
        for name in LANDED_TABLES
    }
    unknown_layout = Layout("Orders", {"note": "text"})
    batch_lines = [
        line | {"batch_no": batch_no}
        for batch_no in BATCHES
        for layout in (*BATCH_LAYOUTS.values(), unknown_layout)
        if (layout.name, batch_no) not in SKIPPED_TABLE_BATCHES
        for line in _generate_csv_lines(rng, layout)
    ]
    dirty_lines = [
        line
        for layout in DIRTY_LAYOUTS.values()
        for line in _generate_csv_lines(rng, layout)
    ]
    for name, lines in {
        "batch_csv_lines": batch_lines,
        "dirty_csv_lines": dirty_lines,
    }.items():
        tables_by_name[name] = pa.Table.from_pylist(rng.sample(lines, len(lines)))
    return tables_by_name


def write(root: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write each table as a Parquet file under `root` and return the directory path."""
    for name, table in tables_by_name.items():
        pq.write_table(table, root / f"{name}.parquet")
    return str(root)


def _generate_rows(
    rng: random.Random, layout: Layout, default_texts: list[str]
) -> list[dict]:
    def generate_value(column: str, kind: str):
        if rng.random() < 0.06:
            return None
        if column.lower().endswith("id"):
            max_id = next(
                limit
                for keyword, limit in ID_RANGES.items()
                if keyword in column.lower()
            )
            is_hot = rng.random() < 1 / 3 and column != layout.columns[0]
            return 1 if is_hot else rng.randint(1, max_id)
        return rng.choice(
            TEXTS_BY_COLUMN.get(column, default_texts)
            if kind == "text"
            else VALUES_BY_TYPE[kind]
        )

    row_count = ROWS_PER_BATCH.get(layout.name, 30)
    rows = [
        {name: generate_value(name, kind) for name, kind in layout.kinds.items()}
        for _ in range(row_count)
    ]
    return rows + rows[: row_count // 10]


def _generate_typed_table(rng: random.Random, layout: Layout) -> pa.Table:
    rows = [
        row | {"batch_no": batch_no}
        for batch_no in BATCHES
        if (layout.name, batch_no) not in SKIPPED_TABLE_BATCHES
        for row in _generate_rows(rng, layout, VALUES_BY_TYPE["text"] + LINE_BREAKS)
    ]
    fields = {name: ARROW_TYPES[kind] for name, kind in layout.kinds.items()}
    schema = pa.schema(fields | {"batch_no": pa.int64()})
    return pa.Table.from_pylist(rng.sample(rows, len(rows)), schema)


def _generate_csv_lines(rng: random.Random, layout: Layout) -> list[dict]:
    def format_field(value) -> str:
        if rng.random() < 0.03:
            return rng.choice(EDGE_CASE_FIELDS)
        if isinstance(value, str):
            return ' "' + value.replace('"', '""') + '"'
        return (
            ""
            if value is None
            else rng.choice(["{}", "{}", " {} ", '"{}"']).format(value)
        )

    def format_record(row: dict) -> str:
        fields = [*map(format_field, row.values()), "surplus"]
        return ",".join(fields[: len(row) + rng.choice([0] * 20 + [-1, 1])])

    header = ",".join(layout.columns)
    drifted_header = ",".join(
        [*layout.columns[1::-1], ' "Renamed" ', *layout.columns[3:], "extra"]
    )
    records = [
        *map(format_record, _generate_rows(rng, layout, VALUES_BY_TYPE["text"])),
        "",
        "  ",
        "\t",
        ",,",
        header,
    ]
    files = {
        1: [header, *records[::2]],
        2: [drifted_header, *records[1::2]],
        5: [header.upper()],
    }
    return [
        {
            "table_name": layout.name,
            "file_no": file_no,
            "line_no": line_no,
            "line_text": text,
        }
        for file_no, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
