"""Predict delivery lead times with Huber regression."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    month,
    percentile,
    when,
)

from tillworks.operators.normalize import filter_dated_orders
from tillworks.operators.sales import with_dimensions
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_catalogue, read_customers, read_orders

FEATURE_COLUMNS = ["country", "category", "month"]
# Feature hashing keeps the model size fixed, even when dirty values inflate cardinality.
NUM_HASH_FEATURES = 2**15


def _compute_median_lead_times(labeled_orders: DataFrame) -> DataFrame:
    """Return the median lead time as `label` and the number of `orders` per combination of `FEATURE_COLUMNS`.

    A placeholder order date of 1970 gives a lead time of decades, which can be the median of a rare combination.
    The Huber loss limits the influence of such outliers while still fitting countries with consistently slow delivery.
    """
    histogram = labeled_orders.groupBy(*FEATURE_COLUMNS, "actual_days").count()
    median = percentile("actual_days", 0.5, col("count"))
    return materialize(
        histogram.groupBy(*FEATURE_COLUMNS).agg(
            median.alias("label"), F.sum("count").alias("orders")
        )
    )


def predict_lead_times(
    orders: DataFrame, customers: DataFrame, catalogue: DataFrame, cutoff: date
) -> DataFrame:
    """Return `predicted_days` for each order on or after `cutoff`, with its `actual_days` where known.

    Lead time is modelled as the sum of destination country, category and month-of-year effects. Orders before
    the cutoff are pre-aggregated to one weighted row per feature combination, so the regression
    iterates over a small table.
    """
    lead_days = datediff("delivery_date", "order_date")
    categories = catalogue.select("product_id", "category")
    countries = customers.select("customer_id", "country")
    order_features = with_dimensions(
        filter_dated_orders(orders), categories, countries
    ).select(
        "id",
        "order_date",
        when(lead_days >= 0, lead_days).alias("actual_days"),
        coalesce("country", lit("unknown")).alias("country"),
        coalesce("category", lit("unknown")).alias("category"),
        month("order_date").cast("string").alias("month"),
    )
    training_data = _compute_median_lead_times(
        order_features.filter(col("order_date") < cutoff).dropna(subset=["actual_days"])
    )
    scoring_data = order_features.filter(col("order_date") >= cutoff)
    if training_data.isEmpty():
        predictions = scoring_data.withColumn("prediction", lit(0.0))
    else:
        encoder = FeatureHasher(
            inputCols=FEATURE_COLUMNS,
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
        )
        regression = LinearRegression(
            loss="huber", weightCol="orders", regParam=0.01, maxIter=100, tol=1e-5
        )
        predictions = (
            Pipeline(stages=[encoder, regression])
            .fit(training_data)
            .transform(scoring_data)
        )
    clipped_prediction = greatest("prediction", lit(0.0))
    return predictions.select(
        "id", "order_date", "actual_days", clipped_prediction.alias("predicted_days")
    )


def predict_delivery_days(
    spark: SparkSession, data_dir: str, *, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict delivery days for orders on or after `cutoff`, using a model trained on earlier orders."""
    return predict_lead_times(
        read_orders(spark, data_dir),
        read_customers(spark, data_dir),
        read_catalogue(spark, data_dir),
        cutoff,
    )
