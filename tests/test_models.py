"""Evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, query, create_raw_tables, run_reference_sql
from tillstar.models import categories, forecast, recommendations, returning, segments
from tillstar.sources.landed import read_raw_table, read_raw_tables


def area_under_roc(scores, labels) -> float:
    ranks = scores.rank()[labels]
    positives = len(ranks)
    negatives = len(scores) - len(ranks)
    return (ranks.sum() - positives * (positives + 1) / 2) / (positives * negatives)


def test_forecast_outperforms_prior_year_mean(spark, large_dir):
    daily_pdf = forecast.forecast_daily_revenue(spark, large_dir).toPandas()
    actual = daily_pdf.actual_revenue.astype(float)
    assert sorted(daily_pdf.actual_date) == [
        date(2025, 10, day) for day in range(1, 29)
    ]
    mae = (
        daily_pdf[["forecast_revenue", "baseline_revenue"]]
        .sub(actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_revenue < mae.baseline_revenue


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(2100)]
    history = [
        (n, 1, 1, 1, 1, day, Decimal(70))
        for n, day in enumerate(days)
        if day.weekday() == 5
    ]
    history += [
        (None, 1, 1, 1, 1, days[-1], Decimal(999)),
        (-1, 1, 1, 1, 1, None, Decimal(999)),
    ]
    future_orders = [(-2, 1, 1, 1, 1, date(2025, 10, 1), Decimal(10**6))]
    orders = create_raw_tables(spark, orders={1: history, 2: future_orders})["orders"]
    for row in forecast.forecast_revenue(orders).collect():
        assert row.forecast_revenue == pytest.approx(
            70 * (row.actual_date.weekday() == 5), abs=0.1
        )
        assert row.baseline_revenue == 10


def test_forecast_is_robust_to_single_outlier(spark):
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(2100)]
    regular_orders = [(n, 1, 1, 1, 1, day, Decimal(100)) for n, day in enumerate(days)]
    outlier = (-1, 1, 1, 1, 1, date(2024, 10, 9), Decimal(10**8))
    orders = create_raw_tables(spark, orders={1: [*regular_orders, outlier]})["orders"]
    for row in forecast.forecast_revenue(orders).collect():
        assert row.forecast_revenue == pytest.approx(100, rel=0.1)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_non_empty(spark, samples, size):
    result = segments.segment_customers(spark, str(samples / size))
    assert to_multiset(result.drop("segment")) == run_reference_sql(
        str(samples / size), "rfm_measures"
    )
    customers = result.toPandas()
    log_rfm = np.log1p(customers.iloc[:, 1:4].astype(float).clip(lower=0))
    features = (log_rfm - log_rfm.mean()) / log_rfm.std()
    centroids = features.groupby(customers.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), customers.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.35 * (features.values**2).sum()


def test_identical_customers_share_one_segment(spark):
    orders = [(n, n, 1, 1, 1, date(2025, 1, 1), Decimal(-5)) for n in range(3)]
    result = segments.customer_segments(
        create_raw_tables(spark, orders={1: orders})["orders"]
    )
    assert to_multiset(result.select("segment")) == to_multiset([(0,)] * 3)


def test_repeat_purchase_auc_meets_recency_baseline_without_label_leakage(
    spark, large_dir
):
    orders = read_raw_table(spark, large_dir, "orders")
    scored = (
        returning.predict_repeat_purchases(orders).toPandas().set_index("customer_id")
    )
    assert scored.return_score.between(0, 1).all()
    recency_auc = area_under_roc(scored.last_order_date, scored.did_return)
    assert area_under_roc(scored.return_score, scored.did_return) >= recency_auc

    shifted_date = F.when(
        F.col("order_date") > returning.CUTOFF_DATE, F.lit(date(2027, 1, 1))
    )
    shifted_orders = orders.withColumn(
        "order_date", F.coalesce(shifted_date, "order_date")
    )
    rescored = (
        returning.predict_repeat_purchases(shifted_orders)
        .toPandas()
        .set_index("customer_id")
    )
    assert not rescored.did_return.any()
    assert (rescored.return_score - scored.return_score).abs().max() < 1e-6


def test_suggested_categories_outperform_majority_class_baseline(spark, large_dir):
    suggestions = categories.suggest_missing_categories(spark, large_dir).toPandas()
    _, [(baseline_hits,)] = query(
        large_dir,
        """SELECT count(DISTINCT product_id) AS products FROM raw_product_categories
        GROUP BY category_id ORDER BY products DESC LIMIT 1""",
    )
    assert suggestions.suggested_category_id.notna().all()
    assert (suggestions.is_hit.isna() == (suggestions.link_count == 0)).all()
    assert suggestions.is_hit.sum() >= 2 * baseline_hits


def test_category_suggestion_ignores_products_own_labels(spark):
    tea_ids, cup_ids = range(1, 30), range(30, 50)
    products = [(n, "green tea") for n in tea_ids] + [
        (n, None, "Blue CUP") for n in cup_ids
    ]
    products += [(90, "unique wording"), (91, "a cup"), (92,), (None, "tea")]
    links = (
        [(n, 1) for n in tea_ids]
        + [(n, 2) for n in cup_ids]
        + [(90, 3), (90, 3), (91, 99)]
    )
    category_batches = {1: [(1,), (2,), (3,)]}
    raw = create_raw_tables(
        spark,
        products={1: products},
        product_categories={2: links},
        categories=category_batches,
    )
    result = categories.suggest_categories(raw)
    assert result.where("is_hit").count() == 49
    edge_cases = [(90, 1, 1, False), (91, 0, 2, None), (92, 0, 1, None)]
    assert to_multiset(result.where("product_id >= 90")) == to_multiset(edge_cases)


def test_recommendations_outperform_best_seller_baseline(spark, large_dir):
    raw = read_raw_tables(spark, large_dir, ["orders", "order_items"])
    history = {name: df.where("batch_no = 1") for name, df in raw.items()}
    recommended = recommendations.recommendations(history).toArrow().to_pylist()
    _, purchases = query(
        large_dir,
        """SELECT customer_id, product_id, batch_no > 1 FROM raw_orders
        JOIN raw_order_items USING (batch_no, order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL""",
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_holdout in purchases:
        (holdout if is_holdout else train)[customer].add(product)
    purchase_counts = Counter(
        product for _, product, is_holdout in purchases if not is_holdout
    )
    best_sellers = [product for product, _ in purchase_counts.most_common(100)]

    def recommend_best_sellers(customer: int) -> set[int]:
        return set(
            [product for product in best_sellers if product not in train[customer]][:10]
        )

    customers = {row["customer_id"] for row in recommended}
    hits = sum(row["product_id"] in holdout[row["customer_id"]] for row in recommended)
    assert hits > sum(
        len(recommend_best_sellers(customer) & holdout[customer])
        for customer in customers
    )


def test_recommendations_rank_strong_co_purchase_first_and_exclude_purchased_products(
    spark,
):
    baskets = [(1, 2)] * 20 + [(3,)] * 40 + [(1, 1)]
    orders = [(n, n) for n in range(len(baskets))] + [(None, 60), (99, None)]
    lines = [(n, product) for n, basket in enumerate(baskets) for product in basket]
    raw = create_raw_tables(
        spark, orders={1: orders}, order_items={1: [*lines, (60, None), (99, 3)]}
    )
    result = (
        recommendations.recommendations(raw)
        .where("customer_id IN (0, 60)")
        .drop("score")
    )
    assert to_multiset(result) == to_multiset(
        [(0, 1, 3, None), (60, 1, 2, 1), (60, 2, 3, None)]
    )


def test_recommendations_fall_back_to_unpurchased_best_sellers_for_any_history_size(
    spark,
):
    history = {customer: range(customer) for customer in range(1, 91)}
    history |= {0: range(0, 90, 2), -1: [n for n in range(90) if n % 7]}
    purchases = [
        (customer, product) for customer in history for product in history[customer]
    ]
    raw = create_raw_tables(
        spark,
        orders={
            1: [(order, customer) for order, (customer, _) in enumerate(purchases)]
        },
        order_items={
            1: [(order, product) for order, (_, product) in enumerate(purchases)]
        },
    )
    buyer_counts = Counter(product for _, product in purchases)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    expected = [
        (customer, rank, product)
        for customer in history
        for rank, product in enumerate(
            [p for p in ranking if p not in history[customer]][:10], 1
        )
    ]
    result = recommendations.recommendations(raw)
    assert to_multiset(
        result.select("customer_id", "product_rank", "product_id")
    ) == to_multiset(expected)
