"""General-purpose DataFrame helpers."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

# A task that aggregates this many rows uses tens of MB of memory.
ROWS_PER_TASK = 250_000


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to Parquet."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def compute_num_partitions(row_count: int, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Return the partition count to repartition to before a high-cardinality aggregation.

    AQE sizes partitions by compressed bytes, which greatly underestimates the memory such an
    aggregation needs, and never creates more than the session's number of shuffle partitions.
    """
    return max(math.ceil(row_count / rows_per_task), 1)
