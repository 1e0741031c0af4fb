"""Value-level data quality checks: nulls, types, allowed values and email format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import csv_fields
from tillstar.functions.money import safe_divide
from tillstar.operators.records import explode_declared_fields
from tillstar.operators.rows import union_all
from tillstar.sources.landed import (
    RawTables,
    read_dirty_lines,
    read_raw_table,
    read_raw_tables,
)
from tillstar.sources.layouts import DIRTY_DOMAINS, DIRTY_LAYOUTS, Layout

# Requires no whitespace, exactly one @, a non-empty local part and a domain with an interior dot.
_EMAIL_PATTERN = r"(?s)\A(?=[^@]++@[^@]++\z)(?=[^ \t\r\n]++\z)[^@]++@.[^.]*+\.."


def compute_null_rates(raw: RawTables) -> DataFrame:
    """Profile null and blank values per table, batch and column, reading each table once."""
    counts = union_all(_count_nulls(f"raw_{name}", df) for name, df in raw.items())
    return counts.select(
        "table_name",
        "batch_no",
        "column_name",
        "row_count",
        "null_count",
        "blank_count",
        safe_divide("null_count", "row_count").alias("null_rate"),
    )


def _count_nulls(table_name: str, df: DataFrame) -> DataFrame:
    profile_exprs = [
        f"""struct('{name}' AS column_name, count_if({name} IS NULL) AS null_count,
            {f"count_if(trim({name}) = '')" if dtype == "string" else "0L"} AS blank_count)"""
        for name, dtype in df.drop("batch_no").dtypes
    ]
    return (
        df.groupBy("batch_no")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"array({', '.join(profile_exprs)}) AS profiles"),
        )
        .selectExpr(
            f"'{table_name}' AS table_name", "batch_no", "row_count", "inline(profiles)"
        )
    )


def profile_type_validity(
    lines: DataFrame, layouts: dict[str, Layout] = DIRTY_LAYOUTS
) -> DataFrame:
    """Count null, valid and invalid values for each non-text column."""
    fields = explode_declared_fields(lines, layouts).filter("kind != 'text'")
    counts = fields.groupBy(
        "table_name", "column_name", F.col("kind").alias("declared_type")
    ).agg(
        F.expr("count_if(text IS NULL OR text = '')").alias("null_count"),
        F.expr("count_if(text != '')").alias("filled_count"),
        F.expr(f"count_if({csv_fields.is_invalid_as('text', 'kind')})").alias(
            "invalid_count"
        ),
    )
    valid_count = F.col("filled_count") - F.col("invalid_count")
    return counts.select(
        "table_name",
        "column_name",
        "declared_type",
        "null_count",
        valid_count.alias("valid_count"),
        "invalid_count",
        safe_divide(valid_count, "filled_count").alias("valid_rate"),
    )


def find_disallowed_values(
    lines: DataFrame,
    allowed_values: dict[tuple[str, str], tuple[str, ...]] = DIRTY_DOMAINS,
    layouts: dict[str, Layout] = DIRTY_LAYOUTS,
) -> DataFrame:
    """Return each value outside its column's allowed set, including null, with its share of records."""
    group_cols = ["table_name", "column_name"]
    is_allowed = F.coalesce(
        *[
            F.when(
                (F.col("table_name") == table) & (F.col("column_name") == name),
                F.col("text").isin(*values).eqNullSafe(True),
            )
            for (table, name), values in allowed_values.items()
        ]
    )
    value_counts = (
        explode_declared_fields(
            lines, {table: layouts[table] for table, _ in allowed_values}
        )
        .withColumn("is_allowed", is_allowed)
        .filter("is_allowed IS NOT NULL")
        .groupBy(*group_cols, F.col("text").alias("bad_value"))
        .agg(
            F.count("*").alias("record_count"),
            F.bool_or("is_allowed").alias("is_allowed"),
        )
    )
    column_totals = value_counts.groupBy(group_cols).agg(
        F.sum("record_count").alias("records")
    )
    return (
        value_counts.filter("NOT is_allowed")
        .join(F.broadcast(column_totals), group_cols)
        .select(
            *group_cols,
            "bad_value",
            "record_count",
            safe_divide("record_count", "records").alias("record_share"),
        )
    )


def find_invalid_emails(customers: DataFrame) -> DataFrame:
    """Return customers with a missing or malformed email address, per batch."""
    trimmed_email = F.trim(F.coalesce("email", F.lit("")))
    violation_type = F.when(trimmed_email == "", "missing").otherwise("malformed")
    return (
        customers.filter(~trimmed_email.rlike(_EMAIL_PATTERN))
        .groupBy("batch_no", "customer_id", "email", violation_type.alias("problem"))
        .agg(F.count("*").alias("row_count"))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate of every column in every raw table, per batch."""
    return compute_null_rates(read_raw_tables(spark, data_dir))


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values in each typed column of the dirty feed match the declared type."""
    return profile_type_validity(read_dirty_lines(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statuses and payment modes in the dirty feed that are not among the allowed values."""
    return find_disallowed_values(read_dirty_lines(spark, data_dir))


def email_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers whose email is missing or malformed."""
    return find_invalid_emails(read_raw_table(spark, data_dir, "customers"))
