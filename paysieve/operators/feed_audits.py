"""Data quality checks for loaded feeds: column profiles, duplicate rows and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.feeds import Feed
from paysieve.functions.numeric import finite, sum_or_zero
from paysieve.functions.times import SECONDS_PER_HOUR
from paysieve.operators.frames import explode_variants, with_placeholders
from paysieve.operators.ordered import with_running_maxima
from paysieve.operators.standardize import seconds_since_start


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute missing-value counts, exact distinct count, min, max and mean for each numeric or string column.

    For strings, min, max and mean use the length. All columns share one scan and one shuffle of their distinct values.
    """
    null = F.lit(None)
    variants = (
        {
            "position": F.lit(position),
            "text": F.col(name) if data_type == "string" else null.cast("string"),
            "number": (F.length(name) if data_type == "string" else F.col(name)).cast(
                "double"
            ),
        }
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    value_counts_df = (
        df.select(explode_variants(*variants))
        .groupBy("position", "text", "number")
        .count()
    )

    count = F.col("count")
    number = finite("number")
    is_null = F.col("number").isNull()
    return (
        with_placeholders(value_counts_df, "position", range(len(df.columns)))
        .groupBy(F.get(F.lit(df.columns), F.col("position")).alias("column_name"))
        .agg(
            sum_or_zero(count).alias("row_count"),
            sum_or_zero(F.when(is_null, count)).alias("null_count"),
            sum_or_zero(F.when(~is_null & number.isNull(), count)).alias(
                "non_finite_count"
            ),
            F.count(number).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.try_divide(
                F.sum(number * count), F.sum(F.when(number.isNotNull(), count))
            ).alias("mean_value"),
        )
    )


def find_duplicate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per group of payments that match on every feed field but have different record ids."""
    duplicate_count = F.count("*") - 1
    return (
        df.groupBy(*(field.column for field in feed.fields))
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            duplicate_count.alias("extra_copies"),
            (duplicate_count * finite("amount")).alias("extra_amount"),
        )
        .filter(F.col("extra_copies") > 0)
        .select(
            "first_record_id",
            "last_record_id",
            "extra_copies",
            "extra_amount",
            "is_fraud",
        )
    )


def find_late_rows(
    feeds_df: DataFrame, tolerance_s: float = SECONDS_PER_HOUR
) -> DataFrame:
    """Return standardized feed rows whose event time lags their source's running maximum by over ``tolerance_s``."""
    events_df = feeds_df.select(
        "data_source", "record_id", "is_fraud", seconds_since_start().alias("time")
    )
    return (
        with_running_maxima(events_df, ["data_source"], ["record_id"], ["time"])
        .select(
            "data_source",
            "record_id",
            (F.col("time_before") - F.col("time")).alias("lateness_s"),
            "is_fraud",
        )
        .filter(F.col("lateness_s") > tolerance_s)
    )
