"""Detect schema drift in the order export before it breaks the load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    transform,
)

from tillworks.schemas import RAW_ORDER_COLUMNS
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_table
from tillworks.sources.json_drops import (
    array_elements,
    json_type,
    object_members,
    allow_duplicate_json_keys,
)

DECLARED_FIELDS = (*RAW_ORDER_COLUMNS, "product.product_id", "product.quantity")


def profile_json_fields(order_files: DataFrame) -> DataFrame:
    """Return counts and the first landing time per field and JSON type, including nested product fields.

    Skips files that are not a single valid JSON array and elements that are not objects. Each file has few
    distinct record schemas, so records are counted by schema and only one per schema is inspected.
    """
    file_cols = ["file_name", "landed_at"]
    with allow_duplicate_json_keys(order_files.sparkSession):
        observed_fields = materialize(
            order_files.select(
                *file_cols, explode(array_elements(col("file_text"))).alias("element")
            )
            .groupBy(*file_cols, schema_of_variant("element"))
            .agg(
                count("*").alias("records"),
                object_members(any_value("element")).alias("record"),
            )
            .select(*file_cols, "records", inline(_extract_field_types(col("record"))))
            .groupBy("field_path", "json_type")
            .agg(
                F.sum("records").alias("record_count"),
                count_distinct("file_name").alias("file_count"),
                F.min("landed_at").alias("first_landed_at"),
            )
        )
    return observed_fields.withColumn(
        "declared", col("field_path").isin(*DECLARED_FIELDS)
    )


def _extract_field_types(record: Column) -> Column:
    """Return the distinct (`field_path`, `json_type`) pairs for a record and its nested product."""

    def describe_fields(fields: Column, prefix: str) -> Column:
        entries = transform(
            map_entries(fields),
            lambda entry: struct(
                concat(lit(prefix), entry["key"]).alias("field_path"),
                json_type(entry["value"]).alias("json_type"),
            ),
        )
        return coalesce(entries, array())

    return array_union(
        describe_fields(record, ""),
        describe_fields(object_members(record["product"]), "product."),
    )


def order_json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields in the archived order files with the declared order schema."""
    return profile_json_fields(read_table(spark, data_dir, "order_files"))
