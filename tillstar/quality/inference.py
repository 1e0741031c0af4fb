"""Column type inference for CSV files without a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.csv_fields import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    matches,
    cast_field,
)
from tillstar.functions.money import zero_if_null
from tillstar.operators.ranking import get_first_per_key
from tillstar.operators.records import is_record, explode_fields_by_position
from tillstar.sources.landed import read_dirty_lines

# Sentinel strings that feeds use for missing values.
PLACEHOLDERS = ("N/A", "unknown", "###")

# Candidate types from narrowest to widest, each with the SQL predicate that `text` must satisfy.
_TYPE_CHECKS = {
    "integer": matches("text", r"[+-]?\d++")
    + " AND try_cast(text AS bigint) IS NOT NULL",
    "number": matches("text", NUMBER_PATTERN),
    "date": matches("text", DATE_PATTERN) + " AND try_cast(text AS date) IS NOT NULL",
    "timestamp": cast_field("text", "timestamp") + " IS NOT NULL",
    "boolean": matches("text", "(?i)true|false"),
}


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values, per table and header column.

    All values are scanned, with no sampling. `cleaned_type` is the type excluding placeholders.
    Each value gets a bitmask of compatible types, and their bitwise AND determines the column type.
    """
    type_mask_sql = " + ".join(
        f"if({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(_TYPE_CHECKS.values())
    )
    values_df = explode_fields_by_position(lines.filter(is_record())).filter(
        "text != ''"
    )
    column_stats_df = (
        values_df.withColumn("fits", F.expr(type_mask_sql))
        .groupBy("table_name", "column_position")
        .agg(
            F.count("*").alias("value_count"),
            F.bit_and("fits").alias("all_fit"),
            F.bit_and(F.when(~F.col("text").isin(*PLACEHOLDERS), F.col("fits"))).alias(
                "real_fit"
            ),
        )
    )
    headers_df = get_first_per_key(
        lines.filter("line_no = 1"), ["table_name"], ["file_no"]
    )
    return (
        explode_fields_by_position(headers_df)
        .join(column_stats_df, ["table_name", "column_position"], "left")
        .select(
            "table_name",
            "column_position",
            F.col("text").alias("column_name"),
            zero_if_null("value_count").alias("value_count"),
            _pick_narrowest_type("all_fit").alias("inferred_type"),
            _pick_narrowest_type("real_fit").alias("cleaned_type"),
        )
    )


def _pick_narrowest_type(mask_column: str) -> Column:
    candidate_types = [
        F.when(F.getbit(mask_column, F.lit(bit)) == 1, name)
        for bit, name in enumerate(_TYPE_CHECKS)
    ]
    return F.coalesce(*candidate_types, F.lit("text"))


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the dirty feed's files from all their values."""
    return infer_types(read_dirty_lines(spark, data_dir))
