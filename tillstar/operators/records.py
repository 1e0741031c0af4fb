"""Parse CSV lines into typed records. Every step runs row by row in the JVM, without a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import csv_fields
from tillstar.sources.layouts import BATCH_LAYOUTS, Layout

BROKEN_LINE = "broken_line"
INVALID_VALUE = "invalid_value"


def is_blank() -> Column:
    """Return whether `line_text` is empty or contains only spaces."""
    return F.trim("line_text") == ""


def is_record() -> Column:
    """Return whether a numbered line is a data record, i.e. neither the file header nor blank."""
    return (F.col("line_no") != 1) & ~is_blank()


def filter_record_lines(lines: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Filter numbered lines to the data records of the given tables."""
    return lines.filter(F.col("table_name").isin(*table_names) & is_record())


def with_field_texts(records: DataFrame, num_fields: int) -> DataFrame:
    """Add `is_broken` and the first `num_fields` unquoted fields as `text_0`, `text_1` and so on."""
    positions = range(num_fields)
    text_exprs = [
        f"{csv_fields.unquote_field(f'field_{i}')} AS text_{i}" for i in positions
    ]
    return (
        records.selectExpr("*", f"{csv_fields.split_line('line_text')} AS fields")
        .selectExpr(
            *records.columns,
            "fields IS NULL AS is_broken",
            *[f"trim(get(fields, {i})) AS field_{i}" for i in positions],
        )
        .selectExpr(*records.columns, "is_broken", *text_exprs)
    )


def parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Map each record's fields to the layout by position and cast them to the declared types.

    Adds the layout's columns (null where a field is null or invalid) and the validation result:
    `reason` (null for a valid record) and `failed_columns` (the invalid columns, comma-separated).
    """
    cast_exprs = {
        column: csv_fields.cast_field(f"text_{i}", kind)
        for i, (column, kind) in enumerate(layout.kinds.items())
    }
    failure_exprs = [
        f"if({csv_fields.is_invalid(f'text_{i}', column)}, '{column}', NULL)"
        for i, (column, kind) in enumerate(layout.kinds.items())
        if kind != "text"
    ]
    typed = with_field_texts(records, len(cast_exprs)).selectExpr(
        "*", *[f"{expr} AS {column}" for column, expr in cast_exprs.items()]
    )
    return _with_validation_result(
        typed, records.columns, layout.columns, failure_exprs
    )


def explode_fields_by_position(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into a row per field: `table_name`, 1-based `column_position`, `text`."""
    explode_expr = f"posexplode({csv_fields.split_line('line_text')}) AS (at, field)"
    return _with_field_text(
        lines.selectExpr("table_name", explode_expr).selectExpr(
            "table_name", "at + 1 AS column_position", "trim(field) AS field"
        )
    )


def build_declared_columns_sql(layouts: dict[str, Layout]) -> str:
    """Build SQL that maps `table_name` to its layout's (name, kind) pairs, or null if unknown."""
    branches = []
    for name, layout in layouts.items():
        structs = [
            f"struct('{col}' AS name, '{kind}' AS kind)"
            for col, kind in layout.kinds.items()
        ]
        branches.append(f"WHEN '{name}' THEN array({', '.join(structs)})")
    return f"CASE table_name {' '.join(branches)} END"


def explode_declared_fields(lines: DataFrame, layouts: dict[str, Layout]) -> DataFrame:
    """Explode well-formed records into a row per declared column, with its `kind` and `text`."""
    explode_expr = f"posexplode(if(fields IS NULL, NULL, {build_declared_columns_sql(layouts)})) AS (at, declared)"
    return _with_field_text(
        filter_record_lines(lines, layouts)
        .selectExpr("table_name", f"{csv_fields.split_line('line_text')} AS fields")
        .selectExpr("table_name", "fields", explode_expr)
        .selectExpr(
            "table_name",
            "declared.name AS column_name",
            "declared.kind",
            "trim(get(fields, at)) AS field",
        )
    )


def validate_records(
    records: DataFrame, layouts: dict[str, Layout] = BATCH_LAYOUTS
) -> DataFrame:
    """Add the validation result of `parse_records` to records from multiple tables in one pass.

    Most records take the fast path, a single match on the whole line. Only the rest are validated
    field by field.
    """
    fast_path_branches = " ".join(
        f"WHEN '{name}' THEN {csv_fields.passes_fast_validation('line_text', layout.kinds.values())}"
        for name, layout in layouts.items()
    )
    fields_expr = (
        f"transform({csv_fields.split_line('line_text')}, field -> trim(field))"
    )
    texts_expr = (
        f"transform({fields_expr}, field -> {csv_fields.unquote_field('field')})"
    )
    failures_expr = f"""zip_with(texts, {build_declared_columns_sql(layouts)}, (text, declared) ->
        if({csv_fields.is_invalid_as("text", "declared.kind")}, declared.name, NULL))"""
    parsed = (
        records.selectExpr(
            "*", f"CASE table_name {fast_path_branches} ELSE false END AS is_plain"
        )
        .selectExpr("*", f"if(is_plain, NULL, {texts_expr}) AS texts")
        .selectExpr("*", "NOT is_plain AND texts IS NULL AS is_broken")
    )
    return _with_validation_result(parsed, records.columns, [], [failures_expr])


def parse_valid_records(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse one table's numbered lines and return the valid typed records, with `batch_no`."""
    layout = BATCH_LAYOUTS[table_name]
    parsed = parse_records(filter_record_lines(lines, [table_name]), layout)
    return parsed.filter("reason IS NULL").select(*layout.columns, "batch_no")


def parse_valid_tables(
    lines: DataFrame, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Return the result of `parse_valid_records` for each table, keyed by table name."""
    return {name: parse_valid_records(lines, name) for name in table_names}


def parse_well_formed_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse one table's records, dropping malformed lines and setting invalid fields to null."""
    parsed = parse_records(filter_record_lines(lines, [layout.name]), layout)
    return parsed.filter(~F.col("reason").eqNullSafe(BROKEN_LINE))


def _with_field_text(fields: DataFrame) -> DataFrame:
    return fields.withColumn("text", F.expr(csv_fields.unquote_field("field"))).drop(
        "field"
    )


def _with_validation_result(
    df: DataFrame,
    passthrough_cols: list[str],
    value_cols: list[str],
    failure_exprs: list[str],
) -> DataFrame:
    validated = df.selectExpr(
        "*", f"concat_ws(',', {', '.join(failure_exprs) or 'NULL'}) AS failed"
    )
    result_exprs = [
        *value_cols,
        f"""CASE WHEN is_broken THEN '{BROKEN_LINE}'
                 WHEN failed != '' THEN '{INVALID_VALUE}' END AS reason""",
        "nullif(failed, '') AS failed_columns",
    ]
    # The generator blocks predicate pushdown. Filters pushed further down would re-split the line
    # for every field they reference.
    return validated.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(result_exprs)})))"
    )
