"""Suggest data corrections for source owners to review. The load never applies them automatically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    trim,
    when,
    year,
)

from tillworks.functions.dates import is_invalid_date, parse_date, utc_day
from tillworks.functions.numbers import parse_integer
from tillworks.scratch import materialize
from tillworks.sources.extracts import read_table

TIME_OF_DAY_PATTERN = r"[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z"
ISO_DATE_PATTERN = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
SHORT_YEAR_DATE_PATTERN = r"\A([0-9]{1,2}/[0-9]{1,2}/)([0-9]{2})\z"


def _parse_fallback_formats(
    date_text: Column, landing_day: Column
) -> dict[str, Column]:
    """Parse a date string with each fallback format seen in exports. At most one result is non-null."""
    landing_year = year(landing_day)
    year_offset = pmod(
        landing_year
        - parse_integer(regexp_extract(date_text, SHORT_YEAR_DATE_PATTERN, 2)),
        lit(100),
    )
    date_with_century = concat(
        regexp_extract(date_text, SHORT_YEAR_DATE_PATTERN, 1),
        (landing_year - year_offset).cast("string"),
    )
    return {
        "surrounding_text": parse_date(date_text),
        "iso": when(
            date_text.rlike(ISO_DATE_PATTERN),
            parse_date(regexp_replace(date_text, ISO_DATE_PATTERN, "$2/$3/$1")),
        ),
        "two_digit_year": parse_date(date_with_century),
    }


def propose_order_date_repairs(raw_orders: DataFrame, max_lag_days: int) -> DataFrame:
    """Return orders with unparseable dates, with a `proposed_date` and `layout` where a fallback format matches.

    Leading and trailing spaces and any time component are ignored. A date is proposed only if it falls on the
    order's landing date or at most `max_lag_days` earlier.
    """
    invalid_orders = raw_orders.filter(is_invalid_date(col("order_date"))).withColumns(
        {
            "bare": regexp_replace(trim("order_date"), TIME_OF_DAY_PATTERN, ""),
            "landing_day": utc_day(col("landed_at")),
        }
    )
    proposals = [
        when(
            datediff("landing_day", parsed_date).between(0, max_lag_days),
            struct(
                parsed_date.alias("proposed_date"), lit(format_name).alias("layout")
            ),
        )
        for format_name, parsed_date in _parse_fallback_formats(
            col("bare"), col("landing_day")
        ).items()
    ]
    return invalid_orders.withColumn("best", coalesce(*proposals)).select(
        "id", "landed_at", "order_date", "best.*"
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values in each column that differ from their canonical spelling only in case or spacing.

    The canonical spelling is the most frequent one, with ties broken by ascending code point order.
    """
    spelling_counts = materialize(
        df.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("label", lower(trim(regexp_replace("spelling", " +", " "))))
    )
    most_frequent = F.min(struct(-col("row_count"), "spelling"))["spelling"]
    canonical_spellings = spelling_counts.groupBy("column_name", "label").agg(
        most_frequent.alias("usual_spelling"),
        F.max("row_count").alias("usual_row_count"),
    )
    variants = spelling_counts.join(
        canonical_spellings, ["column_name", "label"]
    ).filter(col("spelling") != col("usual_spelling"))
    return variants.drop("label")


def recover_order_dates(
    spark: SparkSession, data_dir: str, *, max_lag_days: int = 365
) -> DataFrame:
    """Propose corrections for malformed order dates, which the KPIs report under a null year."""
    return propose_order_date_repairs(
        read_table(spark, data_dir, "raw_orders"), max_lag_days
    )


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings that split a country, city or category across multiple report rows."""
    location_variants = find_spelling_variants(
        read_table(spark, data_dir, "raw_customers"), ["country", "city"]
    )
    category_variants = find_spelling_variants(
        read_table(spark, data_dir, "raw_products"), ["category", "sub_category"]
    )
    return location_variants.unionByName(category_variants)
