"""Top-N selection and deduplication by key.

Spark applies a limit on `row_number` within each input partition before the shuffle, so a hot key
sends only a few rows per partition to its task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Column names in `order_by` sort ascending with nulls last.
    """
    sort_cols = [
        F.asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def get_first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Column names in `order_by` sort ascending with nulls last."""
    return get_top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def get_first_version(df: DataFrame, key: str) -> DataFrame:
    """Return each non-null key's row from its earliest batch; ties keep the row that sorts first."""
    return _deduplicate_by_key(df, key, F.asc("batch_no"))


def get_latest_version(df: DataFrame, key: str) -> DataFrame:
    """Return each non-null key's row from its latest batch; ties keep the row that sorts first."""
    return _deduplicate_by_key(df, key, F.desc("batch_no"))


def _deduplicate_by_key(df: DataFrame, key: str, batch_order: Column) -> DataFrame:
    tiebreakers = [column for column in df.columns if column not in (key, "batch_no")]
    return get_first_per_key(
        df.filter(F.col(key).isNotNull()), [key], [batch_order, *tiebreakers]
    )
