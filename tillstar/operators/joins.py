"""Skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import safe_divide

_MAX_PARTITIONS = 2**31 - 1


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table of any size.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits the skewed partitions of `df`. It can only split when both sides come directly
    from a shuffle, which isn't the case if the table was just grouped or ranked by the join key.
    """
    on = on if isinstance(on, (str, Column)) else list(on)
    return df.join(clear_partitioning(lookup_df), on, how)


def salted_join(
    left: DataFrame, right: DataFrame, on: str, pairs_per_salt: int = 250_000
) -> DataFrame:
    """Inner join with salting, scaling the number of salts per key to its output size.

    Intended for joins with high fan-out, where AQE sees only the small input. Each salt gets a
    subset of the key's left rows and a copy of all its right rows.
    """
    left_counts, right_counts = (side.groupBy(on).count() for side in (left, right))
    num_salts = F.least("own", F.ceil(F.col("own") / pairs_per_salt * F.col("met")))
    salts = (
        left_counts.toDF(on, "own")
        .join(right_counts.toDF(on, "met"), on)
        .select(on, num_salts.alias("_salts"))
    )
    salted = lookup_join(left, salts, on).withColumn(
        "_salt", F.pmod(F.hash(*left.columns), "_salts")
    )
    replicated = lookup_join(right, salts, on).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    repartitioned = salted.repartition(
        left.sparkSession.sparkContext.defaultParallelism, on, "_salt"
    )
    return repartitioned.join(replicated.hint("merge"), [on, "_salt"]).drop(
        "_salt", "_salts"
    )


def clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning of `df` from the planner without moving any rows.

    Use it between a join and an aggregation on the same key. By default, Spark skips skew join
    optimisation in favour of reusing the partitioning across both.
    """
    return df.coalesce(_MAX_PARTITIONS)


def with_group_share(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group total, or null if that total is 0.

    Null keys form their own group. Unlike a window, this doesn't move a group into one partition.
    """
    totals = df.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum(value_col).alias("_sum")
    )
    joined = lookup_join(df, totals, F.col(group_col).eqNullSafe(F.col("_group")))
    return joined.select(*df.columns, safe_divide(value_col, "_sum").alias(output_col))
