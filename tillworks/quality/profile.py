"""Column-level data profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, length, lit, struct, when

from tillworks.sources.extracts import read_table


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Compute the table's `row_count` and each column's non-null `filled_count` in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(df[f"`{name}`"]).alias("filled_count"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("tallies")).select(inline("tallies"))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return each string column's null, empty and distinct counts, maximum length and most frequent value.

    All statistics are exact and derived from a single count aggregation by column and value.
    """
    string_cols = [name for name, sql_type in df.dtypes if sql_type == "string"]
    value, count = col("value"), col("count")
    value_counts = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value)))
    profile = value_counts.groupBy("column_name").agg(
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.sum(when(value == "", count)).alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(when(value.isNotNull(), count)).alias("top_count"),
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(string_cols)).alias("column_name")
    )
    count_cols = [name for name in profile.columns if name.endswith("_count")]
    return column_names_df.join(profile, "column_name", "left").fillna(0, count_cols)


def profile_customer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the customer extract to size its serving columns and detect placeholder values."""
    return profile_text_columns(read_table(spark, data_dir, "raw_customers"))
