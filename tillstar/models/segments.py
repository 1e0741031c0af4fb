"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.reports.customers import rfm_measures
from tillstar.sources.landed import read_raw_table
from tillstar.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "order_count", "order_value")


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Return each purchasing customer's RFM measures and zero-based `segment`.

    The measures are long-tailed, so they are log-transformed and standardised before clustering.
    """
    measures = materialize(rfm_measures(orders))
    if measures.isEmpty():
        return measures.withColumn("segment", F.lit(0))
    log_features = F.array(
        *[F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    )
    features_df = measures.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        features_df
    )
    scaled_df = scaler.transform(features_df)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return (
        kmeans.fit(scaled_df).transform(scaled_df).select(*measures.columns, "segment")
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster purchasing customers into five segments."""
    return customer_segments(read_raw_table(spark, data_dir, "orders"))
