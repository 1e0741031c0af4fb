"""Test the physical plan properties that determine how jobs scale on a large cluster."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    ExecutionTracker,
    to_multiset,
    create_df,
    create_raw_tables,
    settings,
)
from tillstar.jobs import JOBS
from tillstar.models.recommendations import recommendations
from tillstar.operators.joins import lookup_join
from tillstar.operators.merge import filter_by_ids
from tillstar.operators.ranking import get_first_per_key
from tillstar.operators.records import parse_valid_records
from tillstar.plans.history import build_aggregated_star
from tillstar.plans.star import backfill_star
from tillstar.quality.dropped_lines import reconcile_order_lines
from tillstar.quality.keys import find_duplicate_keys
from tillstar.sinks.ranged import RangePartitionedTable
from tillstar.sources.landed import RawTables, read_batch_lines
from tillstar.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def create_skewed_df(spark) -> DataFrame:
    """Create a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "uuid() AS load"
    )


def create_large_orders(spark) -> RawTables:
    """Create 100 orders of 100 lines each. Batch 2 resends order 0 and introduces product 99."""
    return create_raw_tables(
        spark,
        orders={
            1: [(order, 1, 1, None, 1) for order in range(100)],
            2: [(0, 1, 1, None, 1)],
        },
        order_items={
            1: [(order, product) for order in range(100) for product in range(100)],
            2: [(0, 0), (0, 99), (0, 100), (0, None), (1, 0), (None, 0)],
        },
        products={1: [(product,) for product in range(99)], 2: [(99,)]},
        product_categories={1: [(product, 1) for product in range(99)], 2: [(99, 1)]},
        categories={1: [(1,)], 2: [(1,)]},
        customers={1: [(1,)]},
        shippers={1: [(1,)]},
        order_statuses={1: [(1,)]},
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_lookup_join_uses_skew_join_after_aggregation_on_join_key(spark, plan_of):
    lookup_df = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLDS_CONF):
        joined_df = lookup_join(create_skewed_df(spark), lookup_df, "key")
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in plan_of(joined_df)


def test_filter_by_ids_uses_skew_join_despite_downstream_aggregation(spark, plan_of):
    ids = spark.range(90_000).toDF("key")
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLDS_CONF):
        aggregated_df = (
            filter_by_ids(create_skewed_df(spark), ids)
            .groupBy("key")
            .agg(F.max("load"))
        )
        assert aggregated_df.toArrow().num_rows == 60_001
        assert "skew=true" in plan_of(aggregated_df)


def test_first_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(9).selectExpr("id % 2 AS key", "id")
    plan = plan_of(get_first_per_key(df, ["key"], ["id"]))
    assert plan.index("Exchange") < plan.index("1, Partial")


def test_filter_by_ids_skips_files_with_older_ids(spark):
    target_df = materialize(spark.range(0, 8000, 1, 8))
    ids = create_df(spark, "id bigint", [(7500,), (None,), (7001,), (7001,), (9000,)])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = filter_by_ids(target_df, ids)
        assert to_multiset(matched_df) == to_multiset([(7001,), (7500,)])
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


def test_single_table_load_pushes_down_filter_and_parses_each_line_once(
    spark, odd_dir, plan_of
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(parse_valid_records(read_batch_lines(spark, odd_dir), "orders"))
    assert "EqualTo(table_name,orders)" in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_duplicate_key_check_scales_partitions_with_row_count(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id % 1000 AS value"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        duplicates = find_duplicate_keys(df, ["key"])
        assert to_multiset(duplicates) == to_multiset([(0, 200_000, 1000)])
        assert duplicates.rdd.getNumPartitions() == 3


def test_recommendation_candidates_are_pruned_before_shuffle(spark):
    baskets = [
        (customer, [product]) for customer in range(100) for product in range(30)
    ]
    baskets += [(customer, [40, 41]) for customer in range(100, 120)] + [
        (120, [40])
    ] * 2
    baskets += [(121, [40]), *[(121, [product]) for product in range(3, 30)]]
    raw = create_raw_tables(
        spark,
        orders={1: [(order, customer) for order, (customer, _) in enumerate(baskets)]},
        order_items={
            1: [
                (n, product)
                for n, (_, items) in enumerate(baskets)
                for product in items
            ]
        },
    )
    with settings(spark, NO_BROADCAST_CONF):
        tracker = ExecutionTracker(spark)
        top_three = to_multiset(recommendations(raw, count=3))
    assert 0 < tracker.rows_shuffled("place") < 1000
    # When count exceeds the number of products, no candidates can be pruned.
    assert top_three == to_multiset(
        recommendations(raw, count=50).filter("product_rank <= 3")
    )


def test_reconciliation_shuffles_lines_by_order_id_once(spark, folder):
    with settings(spark, NO_BROADCAST_CONF):
        tracker = ExecutionTracker(spark)
        outcomes = to_multiset(
            reconcile_order_lines(create_large_orders(spark), folder).drop("amount")
        )
    assert 10_000 < tracker.rows_shuffled("order_id") < 12_000
    assert outcomes == to_multiset(
        [
            (1, "loaded", 9900),
            (1, "no_product", 100),
            (2, "already_loaded", 1),
            (2, "loaded", 1),
            (2, "no_product", 2),
            (2, "no_order", 2),
        ]
    )


def test_each_order_is_pre_aggregated_in_one_task(spark):
    raw = create_large_orders(spark)
    raw["orders"] = raw["orders"].withColumn(
        "order_date", F.expr("date_from_unix_date(order_id)")
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        tracker = ExecutionTracker(spark)
        build_aggregated_star(raw, ["customer_key", "order_date_key"])
    # One partial sum for each of 99 orders, plus one for each of the resent order's 101 lines.
    assert tracker.rows_shuffled("order_date_key") == 200


def test_backfill_deduplicates_only_lines_of_resent_orders(spark):
    with settings(spark, NO_BROADCAST_CONF):
        tracker = ExecutionTracker(spark)
        star = backfill_star(spark, create_large_orders(spark))
    assert 0 < tracker.rows_shuffled("order_id", "product_key") < 1000
    assert to_multiset(star.fact.read().groupBy("batch_no").count()) == to_multiset(
        [(1, 9900), (2, 1)]
    )


def test_remove_does_not_shuffle_retained_rows(spark, folder):
    table = RangePartitionedTable(folder, "id bigint", "id", ids_per_range=1000)
    table.append(spark.range(3000))
    tracker = ExecutionTracker(spark)
    table.remove(F.expr("id >= 1000 AND id % 2 = 1"), "without_odd_ids")
    assert tracker.rows_shuffled() < 100
    assert to_multiset(table.read()) == to_multiset(
        (n,) for n in [*range(1000), *range(1000, 3000, 2)]
    )
    assert to_multiset(table.read_among(spark.range(2000, 2002))) == to_multiset(
        [(2000,)]
    )
