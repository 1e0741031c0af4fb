"""Forecast daily revenue from trend, weekday and month features."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import in_calendar
from tillstar.functions.money import zero_if_null, safe_divide, total
from tillstar.plans.calendar import build_calendar
from tillstar.reports.basis import placed_orders
from tillstar.sources.landed import read_raw_table
from tillstar.sources.scratch import materialize

LAST_TRAINING_DAY = date(2025, 9, 30)
HORIZON_DAYS = 28
BASELINE_DAYS = 364
HALF_LIFE_YEARS = 0.75

# The loss is quadratic up to this quantile of the absolute residuals and linear above it.
_HUBER_QUANTILE = 0.9
_IRLS_ITERATIONS = 3


def forecast_revenue(
    orders: DataFrame,
    last_training_day: date = LAST_TRAINING_DAY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return forecast, actual and baseline (trailing-year mean) revenue for each horizon day.

    The model is a linear regression with exponentially decaying weights, so it follows the recent
    trend. Daily revenue is neither clipped nor filtered; Huber loss limits the influence of
    outliers.
    """
    end_date = last_training_day + timedelta(days=horizon_days)
    revenue_by_date = (
        placed_orders(orders)
        .filter(in_calendar("order_date", end_date))
        .groupBy(F.col("order_date").alias("actual_date"))
        .agg(total("total_amount").alias("revenue"))
    )
    daily_series = materialize(
        build_calendar(orders.sparkSession, end=end_date)
        .join(revenue_by_date, "actual_date", "left")
        .select(
            "actual_date",
            zero_if_null("revenue").alias("actual_revenue"),
            F.datediff(F.lit(last_training_day), "actual_date").alias("age_days"),
        )
    )
    years_ago = F.col("age_days") / 365.25
    feature_columns = {
        "years_ago": years_ago,
        **{f"weekday_{day}": F.weekday("actual_date") == day for day in range(1, 7)},
        **{f"month_{month}": F.month("actual_date") == month for month in range(2, 13)},
    }
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    features_df = assembler.transform(daily_series.withColumns(feature_columns))
    training_columns = {
        "label": F.col("actual_revenue").cast("double"),
        "recency": 0.5 ** (years_ago / HALF_LIFE_YEARS),
    }
    model = _fit_robust_regression(
        features_df.filter("age_days >= 0").withColumns(training_columns)
    )

    trailing_year = daily_series.filter(F.col("age_days").between(0, BASELINE_DAYS - 1))
    baseline = trailing_year.agg(
        safe_divide(total("actual_revenue"), F.count("*"))
    ).scalar()
    return model.transform(features_df.filter("age_days < 0")).select(
        "actual_date",
        "actual_revenue",
        baseline.alias("baseline_revenue"),
        F.greatest("prediction", F.lit(0.0)).alias("forecast_revenue"),
    )


def _fit_robust_regression(training_df: DataFrame) -> LinearRegressionModel:
    """Approximate Huber regression with iteratively reweighted least squares (IRLS).

    Predictions are initialized to the median label. A small ridge penalty keeps the fit solvable
    when day or month features have zero variance.
    """
    regression = LinearRegression(weightCol="weight", regParam=1e-6, solver="normal")
    abs_residual = F.greatest(F.abs(F.col("label") - F.col("prediction")), F.lit(0.01))
    predictions = training_df.withColumn(
        "prediction", F.lit(training_df.agg(F.median("label")).first()[0])
    )
    for _ in range(_IRLS_ITERATIONS):
        huber_delta = predictions.agg(
            F.percentile(abs_residual, _HUBER_QUANTILE)
        ).first()[0]
        weight = F.col("recency") * F.least(F.lit(1.0), huber_delta / abs_residual)
        model = regression.fit(
            predictions.withColumn("weight", weight).drop("prediction")
        )
        predictions = model.transform(training_df)
    return model


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on daily order value through September 2025 and forecast the next four weeks."""
    return forecast_revenue(read_raw_table(spark, data_dir, "orders"))
