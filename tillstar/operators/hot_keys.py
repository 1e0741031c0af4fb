"""Hot key detection, so that only skewed keys incur the cost of being spread across tasks.

Aggregations, windows and a join can all reuse one shuffle on a key, but all rows of a key then end
up in a single task. That is safe once the hot keys have been split off.
"""

from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import ROWS_PER_TASK, compute_num_partitions

# Rows are counted per hash bucket, which bounds the data collected to the driver for any table.
_NUM_BUCKETS = 1024


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int, min_partitions: int = 1
) -> tuple[int, Column]:
    """Return the row count and a non-null predicate that matches rows with hot keys.

    A hash bucket is hot if it exceeds the median size by a quarter of `rows_per_task`, or by twice
    the average partition size at `min_partitions`. Every key in a hot bucket is treated as hot, so
    all rows of a key are classified the same way.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS)
    )
    threshold = median_size + min(rows_per_task / 4, 2 * row_count / min_partitions)
    hot_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    )
    return row_count, bucket.isin(hot_buckets) if hot_buckets else F.lit(False)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into non-skewed rows, repartitioned by `key`, and hot-key rows, left unshuffled.

    `df` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    # Operators that reuse the shuffle also share a task's memory.
    rows_per_task = ROWS_PER_TASK // 2
    # A table joined to the result gets the same partition count, and it may be the larger side.
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count, is_hot = find_hot_keys(df, [key], rows_per_task, min_partitions)
    num_partitions = max(
        compute_num_partitions(row_count, rows_per_task), min_partitions
    )
    return df.filter(~is_hot).repartition(num_partitions, key), df.filter(is_hot)
