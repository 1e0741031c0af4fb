"""Insert-only merges: each key is inserted from the first batch that contains it.

A key containing a null never matches, so such rows are always inserted. Duplicates of a new key
within its first batch are all inserted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join, clear_partitioning


def filter_new_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key isn't in `target`. If `target` may be skewed, pass its distinct keys."""
    return lookup_join(source, target.select(*keys), keys, "left_anti")


def filter_by_ids(target: DataFrame, ids: DataFrame) -> DataFrame:
    """Return target rows matching `ids`, a single-column DataFrame that may contain duplicates.

    This makes the cost of a merge scale with the batch rather than the full history. Ids increase
    over time, so filtering on the minimum id lets the Parquet scan skip older files. From the
    remaining files, only rows that can conflict with the batch reach the merge.
    """
    (id_col,) = ids.columns
    recent = target.filter(F.col(id_col) >= ids.agg(F.min(id_col)).scalar())
    return clear_partitioning(lookup_join(recent, ids.distinct(), id_col, "left_semi"))


def find_resent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one batch, each with its `first_batch_no`."""
    batch_ranges = df.groupBy(*keys).agg(
        F.min("batch_no").alias("first_batch_no"),
        F.max("batch_no").alias("last_batch_no"),
    )
    return batch_ranges.filter("first_batch_no < last_batch_no").drop("last_batch_no")


def drop_resent_rows(df: DataFrame, resent_keys: DataFrame) -> DataFrame:
    """Drop rows that arrive after their key's first batch, as returned by `find_resent_keys`."""
    keys = [column for column in resent_keys.columns if column != "first_batch_no"]
    resent_keys = resent_keys.withColumnsRenamed({key: f"known_{key}" for key in keys})
    keys_match = " AND ".join(f"{key} = known_{key}" for key in keys)
    return lookup_join(
        df,
        resent_keys,
        F.expr(f"{keys_match} AND batch_no > first_batch_no"),
        "left_anti",
    )


def keep_first_batch_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that would be inserted by merging each batch in order into an empty table."""
    return drop_resent_rows(df, find_resent_keys(df, keys))
