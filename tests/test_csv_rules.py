"""Test the CSV feeds' field parsing and validation rules. All malformed lines are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_df, settings
from tillstar.operators.records import (
    validate_records,
    parse_records,
    explode_fields_by_position,
)
from tillstar.sources.layouts import Layout

INVALID = "invalid"

# Raw field text mapped to its expected parsed value, for each column type.
FIELD_CASES_BY_TYPE = {
    "long": {
        "12": 12,
        " +007 ": 7,
        '"12.0"': 12,
        "3.5": 4,
        "-2.5": -3,
        "2.4999999999999999999999999999999999999999999": 2,
        "0" * 50 + "1": 1,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "": None,
        '""': None,
        "\\N": None,
        **dict.fromkeys(
            ["9223372036854775807.5", "9" * 45, "1e3", "1.", ".5", "0x1F"], INVALID
        ),
        **dict.fromkeys(
            ["N/A", "NaN", "١٢", "\t1", '" 1"', '"\\N"', "1 2", "--1"], INVALID
        ),
    },
    "money": {
        "48.745": Decimal("48.75"),
        "-0.005": Decimal("-0.01"),
        "123.45000000000002": Decimal("123.45"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(["9999999999.995", "$12.00", '"1,000"', "Infinity"], INVALID),
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2024-02-29 23:59:59.999999": date(2024, 2, 29),
        "1582-10-10T00:00:00": date(1582, 10, 10),
        **dict.fromkeys(
            ["2023-02-29", "2024-2-9", "1234", "0000-01-01", "02/03/2024"], INVALID
        ),
        **dict.fromkeys(
            ["2024-01-01 24:00:00", "2024-01-01 10:00", "2024-01-01 x"], INVALID
        ),
    },
    "timestamp": {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
        **dict.fromkeys(
            ["2024-03-10 02:30:00Z", "2024-03-10 02:30:00.1234567"], INVALID
        ),
        **dict.fromkeys(["2024-03-10 23:59:60", "2024-04-31 00:00:00", "now"], INVALID),
    },
    "boolean": {
        **dict.fromkeys(["true", "T", "Yes", "y", "ON", "1"], True),
        **dict.fromkeys(["FALSE", "f", "no", "N", "Off", '"0"'], False),
        **dict.fromkeys(["2", "1.0", "yeſ", "truth"], INVALID),
    },
    "text": {
        "  plain text ": "plain text",
        '" a, ""b"" "': ' a, "b" ',
        'mid"dle\\': 'mid"dle\\',
        '""': "",
        '"\\N"': "\\N",
        "\\N": None,
        "": None,
        '"' + 'long ""text"", ' * 20_000 + '"': 'long "text", ' * 20_000,
    },
}


def create_lines_df(spark, lines):
    return create_df(
        spark, "table_name string, line_text string", [("t", line) for line in lines]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", FIELD_CASES_BY_TYPE)
def test_casts_fields_by_type_regardless_of_session_config(spark, kind, ansi):
    conf = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, conf):
        parsed_df = parse_records(
            create_lines_df(spark, FIELD_CASES_BY_TYPE[kind]),
            Layout("t", {"value": kind}),
        )
        rows = parsed_df.toArrow().to_pylist()
    actual = {
        row["line_text"]: INVALID if row["reason"] else row["value"] for row in rows
    }
    assert actual == FIELD_CASES_BY_TYPE[kind]


def test_maps_fields_by_position_and_rejects_records_with_any_invalid_field(spark):
    layout = Layout("t", {"id": "long", "name": "text", "day": "date"})
    expected = {
        "1": (1, None, None, None, None),
        "1,a,2020-01-01,surplus,###": (1, "a", date(2020, 1, 1), None, None),
        "id,name,day": (None, "name", None, "invalid_value", "id,day"),
        '1,"open': (None, None, None, "broken_line", None),
        '1,a,2020-01-01,"surplus" counts': (None, None, None, "broken_line", None),
    }
    parsed_df = parse_records(create_lines_df(spark, expected), layout).drop(
        "table_name"
    )
    assert to_multiset(parsed_df) == to_multiset(
        (line, *values) for line, values in expected.items()
    )


def reference_parse_line(line: str) -> list[str | None] | None:
    """Split a CSV line into fields character by character, or return None if it is malformed."""
    fields, rest = [], line + ","
    while rest:
        rest = rest.lstrip(" ")
        if not rest.startswith('"'):
            field, rest = rest.split(",", 1)
            fields.append(None if field.strip(" ") in ("", "\\N") else field.strip(" "))
            continue
        field, rest = "", rest[1:]
        while rest.startswith('""') or rest and not rest.startswith('"'):
            field = field + rest[0]
            rest = rest[2 if rest.startswith('""') else 1 :]
        if not re.match('" *,', rest):
            return None
        fields.append(field)
        rest = rest.split(",", 1)[1]
    return fields


@pytest.fixture(scope="module")
def random_lines() -> list[str]:
    rng = random.Random(3)
    fragments = [
        *'""",,,  ',
        "1",
        "7.5",
        "a",
        "\\",
        "\\N",
        "\t",
        "😀",
        "on",
        "2020-01-31",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(5000)]


def test_field_splitting_matches_reference_parser(spark, random_lines):
    lines_df = create_lines_df(spark, random_lines).selectExpr(
        "line_text AS table_name", "line_text"
    )
    assert to_multiset(explode_fields_by_position(lines_df)) == to_multiset(
        (line, position, field)
        for line in random_lines
        for position, field in enumerate(reference_parse_line(line) or [], 1)
    )


def test_multi_table_validation_matches_single_table_parsing(spark, random_lines):
    layout = Layout(
        "t", {"a": "long", "b": "boolean", "c": "text", "d": "date", "e": "money"}
    )
    lines_df = create_lines_df(spark, random_lines)
    result_columns = ["line_text", "reason", "failed_columns"]
    validated_df = validate_records(lines_df, {"t": layout}).select(result_columns)
    assert to_multiset(validated_df) == to_multiset(
        parse_records(lines_df, layout).select(result_columns)
    )


@pytest.mark.parametrize("kind", FIELD_CASES_BY_TYPE)
def test_validation_fast_path_does_not_accept_invalid_fields(spark, kind):
    dates = [f"2023-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    boundary_numbers = [
        f"{sign}{'9' * digits}.999" for sign in ("", "-") for digits in range(21)
    ]
    layout = Layout("t", {"value": kind})
    result_columns = ["line_text", "reason", "failed_columns"]
    lines_df = create_lines_df(
        spark, [*FIELD_CASES_BY_TYPE[kind], *dates, *boundary_numbers]
    )
    validated_df = validate_records(lines_df, {"t": layout}).select(result_columns)
    assert to_multiset(validated_df) == to_multiset(
        parse_records(lines_df, layout).select(result_columns)
    )
