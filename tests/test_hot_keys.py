"""Test splitting hot keys from regular keys, which need only a single shuffle."""

from pyspark.sql import functions as F

from tests.support import to_multiset, settings
from tillstar.operators.hot_keys import find_hot_keys, split_hot_keys


def test_split_isolates_all_hot_key_rows_and_preserves_row_count(spark):
    df = spark.range(200_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    )
    regular_df, hot_df = split_hot_keys(df, "key")
    assert to_multiset(
        hot_df.groupBy("key").count().filter("count > 1")
    ) == to_multiset([(0, 40_000), (None, 40_000)])
    assert 119_000 < regular_df.count() == 200_000 - hot_df.count()


def test_hot_key_threshold_decreases_with_more_shuffle_partitions(spark):
    df = spark.range(10_000).selectExpr("if(id < 500, 0, id) AS key")
    for num_partitions, expected_count in (("2", 0), ("100", 500)):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert (
                split_hot_keys(df, "key")[1].filter("key = 0").count() == expected_count
            )


def test_regular_key_partitions_scale_with_row_count(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        regular_dfs = [
            split_hot_keys(spark.range(row_count), "id")[0]
            for row_count in (10, 1_000_000)
        ]
        assert [df.rdd.getNumPartitions() for df in regular_dfs] == [2, 8]


def test_uniform_keys_are_not_hot_when_all_buckets_exceed_rows_per_task(spark):
    df = spark.range(2_000_000)
    row_count, is_hot = find_hot_keys(df, ["id"], rows_per_task=1000)
    assert row_count == 2_000_000 and df.filter(is_hot).isEmpty()


def test_empty_input_returns_empty_splits(spark):
    splits = split_hot_keys(spark.range(5).filter(F.col("id") < 0), "id")
    assert [df.count() for df in splits] == [0, 0]
