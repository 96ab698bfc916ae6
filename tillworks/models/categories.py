"""Predict categories from product names with multinomial naive Bayes.

The model is a table of word counts that is joined to the names. Its vocabulary grows with the catalogue,
so it is never collected to the driver.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_table

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Additive smoothing pseudocount, so a word unseen in a category has nonzero probability.
SMOOTHING = 0.5


def _words(col_name: str) -> Column:
    return explode(
        array_distinct(regexp_extract_all(lower(col_name), lit(WORD_PATTERN), 0))
    ).alias("word")


def predict_categories(examples: DataFrame, names: DataFrame) -> DataFrame:
    """Train on `examples` of `name` and `category`, and add `predicted_category` to the distinct `names`.

    Candidate categories are those that share a word with the name. Names with no known word fall back to the
    most frequent category.
    """
    examples = examples.dropna(subset=["category"])
    word_counts = materialize(
        examples.select("category", _words("name")).groupBy("category", "word").count()
    )
    vocabulary = word_counts.select("word").distinct()
    priors = examples.groupBy("category").agg(count("*").alias("examples"))
    category_stats = (
        word_counts.groupBy("category")
        .agg(F.sum("count").alias("words"))
        .join(priors, "category")
        .select(
            "category",
            log("examples").alias("log_prior"),
            log(
                SMOOTHING
                / (col("words") + SMOOTHING * vocabulary.agg(count("*")).scalar())
            ).alias("log_unseen"),
        )
    )

    words = names.select("name", _words("name"))
    known_word_counts = (
        lookup_join(words, vocabulary, "word", "left_semi")
        .groupBy("name")
        .agg(count("*").alias("known_words"))
    )
    word_scores = (
        lookup_join(words, word_counts, "word", "inner")
        .groupBy("name", "category")
        .agg(F.sum(log1p(col("count") / SMOOTHING)).alias("evidence"))
    )
    log_posterior = (
        col("log_prior") + col("known_words") * col("log_unseen") + col("evidence")
    )
    predictions = (
        lookup_join(word_scores, category_stats, "category", "inner", profile=examples)
        .join(known_word_counts, "name")
        .groupBy("name")
        .agg(
            F.max(struct(F.round(log_posterior, 9), "category"))["category"].alias(
                "best"
            )
        )
    )
    fallback_category = priors.agg(
        F.max(struct("examples", "category"))["category"]
    ).scalar()
    return names.join(predictions, "name", "left").select(
        "name", coalesce("best", fallback_category).alias("predicted_category")
    )


def classify_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and source category for each catalogue name that is not yet in the served products."""
    served_products = read_table(spark, data_dir, "served_products").select(
        "name", "category"
    )
    raw_products = read_table(spark, data_dir, "raw_products").select(
        col("product").alias("name"), "category"
    )
    new_products = materialize(
        raw_products.filter(raw_products.name != "")
        .distinct()
        .join(served_products.select("name").distinct(), "name", "left_anti")
    )
    predictions = predict_categories(
        served_products, new_products.select("name").distinct()
    )
    return new_products.join(predictions, "name").withColumnRenamed("name", "product")
