"""Test the duplicate key audit: shuffle volume, edge cases and hot key handling."""

import pytest

from tests.support import ExecutionTracker, to_multiset, create_df
from tillstar.quality.keys import find_duplicate_keys

SCHEMA = "key bigint, name string, note string"


def test_shuffles_regular_keys_once_and_salts_hot_keys(spark):
    df = spark.range(10_000).selectExpr("if(id % 5 = 0, 0, id) AS key", "id AS value")
    tracker = ExecutionTracker(spark)
    assert to_multiset(
        find_duplicate_keys(df, ["key"], rows_per_task=1000)
    ) == to_multiset([(0, 2000, 2000)])
    assert 10_000 <= tracker.rows_shuffled("key") < 10_100
    assert 2000 <= tracker.rows_shuffled("key", "_salt") < 2100


@pytest.mark.parametrize(
    "rows_per_task", [1000, 12, 2], ids=["usual", "one hot", "all hot"]
)
def test_uses_null_safe_equality_and_exact_string_comparison(spark, rows_per_task):
    rows = [(1,), (1,), (2, "a"), (2, None, "a"), (4, "a"), (None, "a"), (None, "a")]
    rows += [(3, name) for name in ("a", "a", "A", "a ", "", None, "\u00e9", "e\u0301")]
    duplicates_df = find_duplicate_keys(
        create_df(spark, SCHEMA, rows), ["key"], rows_per_task
    )
    assert to_multiset(duplicates_df) == to_multiset([(1, 2, 1), (2, 2, 2), (3, 8, 7)])


def test_empty_input_has_no_duplicate_keys(spark):
    duplicates_df = find_duplicate_keys(create_df(spark, SCHEMA, []), ["key"])
    assert (
        duplicates_df.columns == ["key", "row_count", "version_count"]
        and duplicates_df.isEmpty()
    )
