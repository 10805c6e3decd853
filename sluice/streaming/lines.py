"""Streaming reports over landing lines as they arrive.

The stream carries raw lines with their file and arrival time (the shape of
the `person_lines` table). Each line is parsed and checked with the same
expressions as the batch job; aggregations keep small per-key state (one row
per hour or per file), so their state does not grow with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.checks import ERRORS, column
from sluice.operators.routing import error_count
from sluice.operators.validate import validate_fields
from sluice.plans.reports import hourly
from sluice.sources.files import declared_text_schema
from sluice.sources.lines import parse_json_lines

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("dir_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

POS = "_pos"
# ISO local time text that the `updated` key holds, read as UTC.
UPDATED_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines arriving as Parquet files in `folder`."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def checked_line_records(lines: DataFrame, rules, keep: list[str], names=("name", "age", "office")) -> DataFrame:
    """Every line with its records checked; lines without records keep one row with a null position."""
    schema = declared_text_schema(list(names), errors=True)
    return validate_fields(parse_json_lines(lines, schema, keep=keep, position=POS), rules)


def hourly_quality(lines: DataFrame, rules) -> DataFrame:
    """Per arrival hour: lines, records and rejected records (complete or update mode)."""
    recs = checked_line_records(lines, rules, keep=["line_id", "arrived_at"])
    is_record = F.col(POS).isNotNull()
    first_of_line = F.col(POS).isNull() | (F.col(POS) == 0)
    return recs.groupBy(hourly(F.col("arrived_at")).alias("hour_start")).agg(
        F.sum(first_of_line.cast("int")).cast("bigint").alias("lines"),
        F.sum(is_record.cast("int")).cast("bigint").alias("records"),
        F.sum((is_record & (error_count(recs) > 0)).cast("int")).cast("bigint").alias("ko_records"),
    )


def windowed_ko_counts(lines: DataFrame, rules, watermark: str = "2 hours") -> DataFrame:
    """Hourly windows of records and rejections, emitted once the watermark passes (append mode).

    Lines whose arrival time is behind the watermark are dropped.
    """
    recs = checked_line_records(lines.withWatermark("arrived_at", watermark), rules, keep=["arrived_at"])
    is_record = F.col(POS).isNotNull()
    return (
        recs.groupBy(F.window("arrived_at", "1 hour"))
        .agg(
            F.sum(is_record.cast("int")).cast("bigint").alias("records"),
            F.sum((is_record & (error_count(recs) > 0)).cast("int")).cast("bigint").alias("ko_records"),
        )
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records", "ko_records")
    )


def updated_time(updated) -> F.Column:
    """The `updated` text as a UTC instant, or null unless it is yyyy-MM-ddTHH:mm:ss."""
    return F.when(
        updated.rlike(UPDATED_SHAPE), F.try_to_timestamp(F.concat(updated, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    )


def late_updates(lines: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Per file: records whose arrival lags their `updated` time by more than the threshold."""
    schema = declared_text_schema(["updated"])
    recs = parse_json_lines(lines, schema, keep=["dir_path", "file_name", "arrived_at"])
    lag = (F.unix_micros("arrived_at") - F.unix_micros(updated_time(F.col("updated")))) / F.lit(3.6e9)
    late = recs.select("dir_path", "file_name", lag.alias("lag")).filter(F.col("lag") > threshold_hours)
    return late.groupBy("dir_path", "file_name").agg(
        F.count(F.lit(1)).alias("late_records"), F.max("lag").alias("max_lag_hours")
    )


def message_totals(records: DataFrame) -> DataFrame:
    """Running count of records carrying each message (complete or update mode)."""
    return (
        records.select(F.explode(F.array_distinct(column(ERRORS))).alias("message"))
        .groupBy("message")
        .agg(F.count(F.lit(1)).alias("records"))
    )
