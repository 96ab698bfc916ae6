"""Predict repeat purchases with logistic regression."""

from datetime import date, timedelta
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    when,
)

from tillworks.operators.normalize import filter_dated_orders
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_orders

YEAR = timedelta(days=365)
RECENT_DAYS = (90, 180, 365)


def build_customer_features(
    order_days: DataFrame, as_of_date: date, horizon: timedelta
) -> DataFrame:
    """Build point-in-time `features` and the `ordered_again` label for customers who ordered before `as_of_date`."""
    age = datediff(lit(as_of_date), "order_date")
    past_age = when(age > 0, age)
    stats = [
        F.min(past_age),
        F.max(past_age),
        count(past_age),
        *(count_if(past_age <= n) for n in RECENT_DAYS),
    ]
    return (
        order_days.groupBy("customer_id")
        .agg(
            bool_or(age.between(1 - horizon.days, 0)).alias("ordered_again"),
            bool_or(age > 0).alias("is_known"),
            array(F.min(past_age) / F.max(past_age), *map(log1p, stats)).alias(
                "habits"
            ),
        )
        .filter("is_known")
        .select(
            "customer_id", "ordered_again", array_to_vector("habits").alias("features")
        )
    )


def predict_repeat_probabilities(
    orders: DataFrame, cutoff: date, last_day: date
) -> DataFrame:
    """Return each customer's `probability` of ordering from `cutoff` through `last_day`, with the actual outcome.

    To avoid leakage, training uses only data from before the cutoff. The training window has the same horizon
    and starts on the same day in an earlier year, to match seasonality. If history is too short, the latest fully
    observed window is used. If that does not contain both classes either, all customers get the smoothed base rate.
    """
    order_days = materialize(
        filter_dated_orders(orders)
        .select("customer_id", "order_date")
        .dropna()
        .distinct()
    )
    history = order_days.filter(col("order_date") < cutoff)
    horizon = last_day - cutoff + timedelta(days=1)
    customers = build_customer_features(order_days, cutoff, horizon)
    for train_cutoff in (cutoff - YEAR * ceil(horizon / YEAR), cutoff - horizon):
        train_df = build_customer_features(history, train_cutoff, horizon)
        train_df = materialize(
            train_df.select(
                "features", train_df.ordered_again.cast("double").alias("label")
            )
        )
        total, positives = train_df.agg(
            count("*"), count_if(train_df.label == 1)
        ).first()
        if 0 < positives < total:
            model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-5).fit(
                train_df
            )
            return customers.select(
                "customer_id",
                "ordered_again",
                _predict_probability(model).alias("probability"),
            )
    return customers.select(
        "customer_id",
        "ordered_again",
        lit((positives + 1) / (total + 2)).alias("probability"),
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Compute the predicted probability for `features` directly from the model's coefficients.

    `transform` would send the model's training summary to the executors. The summary references the session,
    which cannot be serialized once any job has used an `Observation` in it.
    """
    features = vector_to_array("features")
    weights = model.coefficients.toArray().tolist()
    margin = (
        sum(features[i] * weight for i, weight in enumerate(weights)) + model.intercept
    )
    return 1 / (1 + exp(-margin))


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 7, 1),
    last_day: date = date(2024, 12, 31)
) -> DataFrame:
    """Predict repeat purchase probabilities to identify customers at risk of churn."""
    return predict_repeat_probabilities(read_orders(spark, data_dir), cutoff, last_day)
