"""Global row numbers and running sums without a single-partition sort.

The rows are range-partitioned into equal sizes. Each partition is computed independently and
offset by the totals of the preceding ones. Only those totals, one row per partition, are collected
to the driver. The partitions are materialized first, because Spark samples the range boundaries
and would pick different ones on re-evaluation. `order_by` must define a total order with no ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import zero_if_null
from tillstar.sources.scratch import materialize, create_small_df

# monotonically_increasing_id holds a row's index within its partition in the lowest 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_by`, starting at `after` + 1."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ranges = materialize(
        sorted_df.withColumns({"_range": F.spark_partition_id(), output_col: row_index})
    )
    row_number = F.col(f"_before_{output_col}") + F.col(output_col) + after + 1
    numbered = _with_partition_offsets(ranges, {output_col: F.lit(1)}).withColumn(
        output_col, row_number
    )
    return numbered.select(*df.columns, output_col)


def with_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: dict[str, Column]
) -> DataFrame:
    """Add a running sum through the current row for each entry in `sums`, treating nulls as 0."""
    partitioned = df.repartitionByRange(*order_by)
    ranges = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (F.col(f"_before_{name}") + F.sum(zero_if_null(value)).over(window)).alias(name)
        for name, value in sums.items()
    ]
    return _with_partition_offsets(ranges, sums).select(*df.columns, *running_sums)


def _with_partition_offsets(ranges: DataFrame, sums: dict[str, Column]) -> DataFrame:
    totals = ranges.groupBy("_range").agg(
        *[
            F.sum(zero_if_null(value)).alias(f"_before_{name}")
            for name, value in sums.items()
        ]
    )
    offsets, running_totals = [], {f"_before_{name}": 0 for name in sums}
    for range_total in sorted(totals.collect()):
        offsets.append({"_range": range_total["_range"], **running_totals})
        running_totals = {
            column: value + range_total[column]
            for column, value in running_totals.items()
        }
    offsets_df = create_small_df(ranges.sparkSession, offsets, totals.schema)
    return ranges.join(F.broadcast(offsets_df), "_range")
