"""Repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.reports.basis import get_customer_orders
from tillstar.sources.landed import read_raw_table
from tillstar.sources.scratch import materialize

CUTOFF_DATE = date(2024, 12, 31)
HORIZON_DAYS = 181


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date = CUTOFF_DATE, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each customer's probability of ordering within the horizon, and the actual outcome.

    Only customers known at `cutoff` are scored. A logistic regression is trained on features as of
    one horizon before the cutoff and labels observed by the cutoff, so no later data leaks into
    the scores.
    """
    horizon = timedelta(days=horizon_days)
    customer_orders = get_customer_orders(orders, cutoff + horizon)
    snapshots = materialize(
        _build_customer_features(
            customer_orders, [cutoff - horizon, cutoff], horizon_days
        )
    )
    examples = snapshots.withColumns(
        {
            "features": array_to_vector("inputs"),
            "label": F.col("did_return").cast("double"),
        }
    )
    train_df = examples.filter(F.col("as_of") < cutoff)
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("did_return")
    ).first()
    if 0 < positive_count < train_count:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        weights = map(float, model.coefficients)
        terms = [F.col("inputs")[i] * weight for i, weight in enumerate(weights)]
        score = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    else:
        # With fewer than two classes in the training set, fall back to the smoothed base rate.
        score = F.lit((positive_count + 1) / (train_count + 2))
    return snapshots.filter(F.col("as_of") == cutoff).select(
        "customer_id", "last_order_date", "did_return", score.alias("return_score")
    )


def _build_customer_features(
    orders: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build features per customer and date, labelled by whether an order followed in the horizon."""
    age = F.datediff("as_of", "order_date")
    past_order_age = F.when(age >= 0, age)
    recency = F.min(past_order_age)
    tenure = F.max(past_order_age)
    order_count = F.count(past_order_age)
    # Expected orders since the last one, at the customer's historical order rate. Adding 30 days
    # keeps the rate defined for customers who have ordered on a single day only.
    missed_orders = recency * order_count / (tenure - recency + 30)
    features = [
        recency,
        tenure,
        order_count,
        missed_orders,
        F.count_if(past_order_age < horizon_days),
        F.count_if(past_order_age < 2 * horizon_days),
    ]
    return (
        orders.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.max(F.when(age >= 0, F.col("order_date"))).alias("last_order_date"),
            F.bool_or(age.between(-horizon_days, -1)).alias("did_return"),
            F.array(*map(F.log1p, features)).alias("inputs"),
        )
        .filter("last_order_date IS NOT NULL")
    )


def predict_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of ordering in H1 2025, as of the end of 2024."""
    return predict_repeat_purchases(read_raw_table(spark, data_dir, "orders"))
