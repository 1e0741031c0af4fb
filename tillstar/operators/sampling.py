"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_BLOCK = 100_000


def sample_exactly(
    df: DataFrame, size: int, seed: int, copies_per_block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or all rows if there are fewer.

    Each row is hashed on the seed, its values and its index among duplicates, and the lowest hashes
    are selected. The sample is therefore independent of row order and partitioning.
    """
    numbered = _number_duplicates(df, copies_per_block)
    # xxhash64 skips nulls, so null flags distinguish rows that differ only in null positions.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns), "_copy")
    # Pre-filter to about twice the sample size before the final sort. By the Chernoff bound, the
    # probability that fewer than `size` rows remain is below e^-100.
    candidate_fraction = (2 * size + 400) / max(df.count(), 1)
    hashed = numbered.withColumn("_ticket", row_hash)
    candidates = hashed.filter(F.col("_ticket") / 2.0**64 + 0.5 <= candidate_fraction)
    return candidates.orderBy("_ticket", *df.columns).limit(size).select(df.columns)


def _number_duplicates(df: DataFrame, block_size: int) -> DataFrame:
    """Number identical rows in `_copy`, splitting large groups of duplicates across tasks."""
    counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    small_groups = counts.filter(F.col("_copies") <= block_size).withColumn(
        "_first", F.lit(1)
    )
    block_starts = F.explode(F.sequence(F.lit(1), "_copies", F.lit(block_size)))
    large_groups = (
        counts.filter(F.col("_copies") > block_size)
        .withColumn("_first", block_starts)
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_first", *df.columns
        )
    )
    block_end = F.least(F.col("_first") + block_size - 1, "_copies")
    copy_numbers = F.explode(F.sequence("_first", block_end))
    return small_groups.union(large_groups).select(
        *df.columns, copy_numbers.alias("_copy")
    )
