"""Structural checks on CSV files, for problems that a permissive load silently ignores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import csv_fields
from tillstar.operators.joins import lookup_join
from tillstar.operators.records import build_declared_columns_sql, is_blank
from tillstar.sources.landed import read_batch_lines, read_dirty_lines
from tillstar.sources.layouts import BATCH_LAYOUTS
from tillstar.sources.scratch import materialize

_FILE_KEYS = ["batch_no", "table_name", "file_no"]
_LINE_SHAPES = ("blank", "broken", "short", "long", "exact")


def profile_file_structure(lines: DataFrame) -> DataFrame:
    """Count each file's lines after the header by structural category, plus repeated headers."""
    lines = lines.filter(F.col("table_name").isin(*BATCH_LAYOUTS))
    headers_df = (
        lines.filter("line_no = 1")
        .groupBy(_FILE_KEYS)
        .agg(F.min("line_text").alias("header"))
    )
    # Materialize the headers so Spark sees they can be broadcast, which avoids shuffling the lines.
    field_counts_df = lookup_join(
        lines, materialize(headers_df), _FILE_KEYS, "left"
    ).selectExpr(
        "*",
        f"array_size({build_declared_columns_sql(BATCH_LAYOUTS)}) AS expected_fields",
        f"array_size({csv_fields.split_line('line_text')}) AS fields",
    )
    line_shape = (
        F.when(F.col("line_no") == 1, "header")
        .when(is_blank(), "blank")
        .when(F.isnull("fields"), "broken")
        .when(F.col("fields") < F.col("expected_fields"), "short")
        .when(F.col("fields") > F.col("expected_fields"), "long")
        .otherwise("exact")
    )
    return (
        field_counts_df.withColumn("shape", line_shape)
        .groupBy(*_FILE_KEYS, "expected_fields")
        .agg(
            *[
                F.count_if(F.col("shape") == name).alias(f"{name}_lines")
                for name in _LINE_SHAPES
            ],
            F.expr("count_if(line_no != 1 AND line_text = header)").alias(
                "repeated_headers"
            ),
        )
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return one row per file and position where the header differs from the declared schema.

    The loader maps columns by position, so a moved column silently loads into the wrong field.
    Header names are compared ignoring case and surrounding spaces and quotes.
    """
    file_keys = [
        column for column in lines.columns if column not in ("line_no", "line_text")
    ]
    headers_df = lines.filter("line_no = 1").selectExpr(
        *file_keys,
        f"coalesce(({build_declared_columns_sql(BATCH_LAYOUTS)}).name, array()) AS declared",
        """transform(split(line_text, ','), name -> lower(btrim(name, ' "'))) AS found""",
    )
    column_pairs_df = headers_df.select(
        "*", F.posexplode(F.arrays_zip("declared", "found")).alias("at", "pair")
    )
    declared_name = F.col("pair.declared")
    header_name = F.col("pair.found")
    drift_type = (
        F.when(header_name.isNull(), "missing")
        .when(declared_name.isNull(), "extra")
        .when(F.array_contains("declared", header_name), "moved")
        .otherwise("renamed")
    )
    return column_pairs_df.filter(~declared_name.eqNullSafe(header_name)).select(
        *file_keys,
        (F.col("at") + 1).alias("column_position"),
        declared_name.alias("declared_name"),
        header_name.alias("header_name"),
        drift_type.alias("drift"),
    )


def audit_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, broken, short, long and exact lines of each batch file."""
    return profile_file_structure(read_batch_lines(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the renamed, moved, missing and extra columns in the headers of both feeds."""
    batch_lines_df = read_batch_lines(spark, data_dir).withColumn(
        "feed", F.lit("batch")
    )
    dirty_lines_df = read_dirty_lines(spark, data_dir).withColumn(
        "feed", F.lit("dirty")
    )
    all_lines_df = batch_lines_df.unionByName(dirty_lines_df, allowMissingColumns=True)
    return detect_schema_drift(
        all_lines_df.select("feed", *_FILE_KEYS, "line_no", "line_text")
    )
