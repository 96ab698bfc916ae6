"""Customer segmentation with k-means clustering."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, datediff, lit, log1p

from tillworks.defaults import REPORT_DATE
from tillworks.operators.normalize import filter_dated_orders
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_orders

FEATURE_COLUMNS = ("recency_days", "order_days", "products")


def build_purchase_features(orders: DataFrame, report_day: date) -> DataFrame:
    """Compute each customer's recency, distinct order days and distinct products from orders before `report_day`."""
    return (
        filter_dated_orders(orders)
        .dropna(subset=["customer_id"])
        .filter(col("order_date") < report_day)
        .groupBy("customer_id")
        .agg(
            datediff(lit(report_day), F.max("order_date")).alias("recency_days"),
            count_distinct("order_date").alias("order_days"),
            count_distinct("product_id").alias("products"),
        )
    )


def assign_segments(features: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add each customer's `segment`, numbered from 0 in no particular order.

    Features are log-transformed and standardised before clustering. On a linear scale, the walk-in account is
    an outlier that would form its own cluster and mask the differences between other customers.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn(
        "logs", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.005, predictionCol="segment"
    )
    return (
        Pipeline(stages=[scaler, kmeans])
        .fit(vectors)
        .transform(vectors)
        .select(*features.columns, "segment")
    )


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    report_day: date = REPORT_DATE,
    segments: int = 5,
    seed: int = 1
) -> DataFrame:
    """Segment customers by purchase recency, frequency and product variety."""
    return assign_segments(
        build_purchase_features(read_orders(spark, data_dir), report_day),
        segments,
        seed,
    )
