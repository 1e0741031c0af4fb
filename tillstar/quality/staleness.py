"""Staleness checks that compare the insert-only dimensions with their source feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import safe_divide
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import get_latest_version
from tillstar.operators.rows import union_all
from tillstar.plans.dimensions import (
    DIMENSIONS,
    Dimension,
    deduplicate_shippers_and_statuses,
)
from tillstar.plans.fact import StarTables
from tillstar.plans.star import STAR_SOURCES
from tillstar.sources.landed import RawTables, read_raw_tables


def count_stale_attributes(star: StarTables, raw: RawTables) -> DataFrame:
    """Count members that differ from their latest source record, per dimension and source attribute.

    Members with a null id have no later version and are excluded. Comparisons are null-safe.
    """
    counts = union_all(
        _count_stale_members(dimension, star[dimension.name], raw[dimension.source])
        for dimension in DIMENSIONS
    )
    return counts.withColumn("stale_rate", safe_divide("stale_count", "member_count"))


def _count_stale_members(
    dimension: Dimension, dimension_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    key = dimension.natural_id
    latest_df = get_latest_version(
        source_df.withColumnRenamed("date_joined", "join_date"), key
    )
    attributes = latest_df.drop(key, "batch_no").columns
    count_exprs = [
        f"""struct('{dimension.name}' AS dimension_name, '{name}' AS column_name,
            count(*) AS member_count, count_if(NOT {name} <=> latest.{name}) AS stale_count)"""
        for name in attributes
    ]
    return (
        lookup_join(
            dimension_df,
            latest_df.select(key, F.struct(*attributes).alias("latest")),
            key,
        )
        .selectExpr(f"array({', '.join(count_exprs)}) AS counts")
        .select(F.inline("counts"))
    )


def stale_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension values that changed in later batches but remain stale in the star schema."""
    raw = read_raw_tables(spark, data_dir, STAR_SOURCES)
    deduplicated = deduplicate_shippers_and_statuses(raw)
    dimension_tables = {
        dim.name: dim.choose(deduplicated[dim.source], deduplicated)
        for dim in DIMENSIONS
    }
    return count_stale_attributes(dimension_tables, raw)
