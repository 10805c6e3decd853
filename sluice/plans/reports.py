"""Data-quality reports over validated frames and over what sinks wrote.

All reports are aggregations that Spark computes with a partial (map-side)
aggregate before the shuffle, so a hot stem or office only costs one partial
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.checks import ERRORS, IS_INT, NOT_NULL, column, failure
from sluice.operators.routing import KO, OK, error_count, status
from sluice.plans.dataflow import RunResult
from sluice.operators.combine import union_all
from sluice.sinks.outputs import folder_summary, read_output, stem_folders
from sluice.sources.files import CORRUPT, SOURCE_FILE
from sluice.sources.paths import join


def union_frames(frames: Sequence[DataFrame]) -> DataFrame | None:
    """One frame from frames whose columns may differ (per-file schemas).

    A column typed differently by different frames is carried as text in all
    of them (nested values as JSON text), so no value is coerced to another
    frame's type; a column some frames lack is null there.
    """
    types: dict[str, set[str]] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    mixed = {name for name, seen in types.items() if len(seen) > 1}

    def as_text(df: DataFrame) -> DataFrame:
        if not mixed.intersection(df.columns):
            return df
        cols = []
        for f in df.schema.fields:
            if f.name not in mixed:
                cols.append(column(f.name))
            elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
                cols.append(F.to_json(column(f.name)).alias(f.name))
            else:
                cols.append(column(f.name).cast("string").alias(f.name))
        return df.select(*cols)

    return union_all([as_text(df) for df in frames], allow_missing_columns=True)


def with_status(df: DataFrame, validated: bool = True) -> DataFrame:
    """Add 'status' (OK/KO) and make sure the error list and corrupt text exist."""
    if ERRORS not in df.columns:
        df = df.withColumn(ERRORS, F.array().cast(T.ArrayType(T.StringType())))
    if CORRUPT not in df.columns:
        df = df.withColumn(CORRUPT, F.lit(None).cast("string"))
    return df.withColumn("status", status(df, validated))


def source_rows(result: RunResult, source: str) -> DataFrame | None:
    """Every final row of one source of a run, with its status."""
    df = union_frames(result.frames.get(source, []))
    return None if df is None else with_status(df, result.validated(source))


def carrying(text: str) -> Column:
    """Number of rows whose error list holds `text`."""
    return F.sum(F.coalesce(F.array_contains(column(ERRORS), text), F.lit(False)).cast("int")).cast("bigint")


def rejection_summary(df: DataFrame, messages: Sequence[tuple[str, str]]) -> DataFrame:
    """Per stem: records, OK and KO rows, and rows carrying each named message."""
    ko = (error_count(df) > 0).cast("int")
    return df.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(1 - ko).cast("bigint").alias("ok_rows"),
        F.sum(ko).cast("bigint").alias("ko_rows"),
        *[carrying(text).alias(name) for name, text in messages],
    )


def message_counts(df: DataFrame) -> DataFrame:
    """Rows carrying each distinct message text."""
    return (
        df.select(F.explode(F.array_distinct(column(ERRORS))).alias("message"))
        .groupBy("message")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def check_impact(df: DataFrame) -> DataFrame:
    """Per column: all records, and those that NOT_NULL and IS_INT would reject.

    `is_int_fails` is null for array and struct columns, which IS_INT refuses.
    All columns are counted in one pass over the records.
    """
    impacts = []
    for f in df.schema.fields:
        if f.name in (SOURCE_FILE, CORRUPT):
            continue
        nested = isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
        impacts.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count(F.lit(1)).alias("records"),
                F.count_if(failure(df.schema, f.name, NOT_NULL)).alias("not_null_fails"),
                (F.lit(None).cast("bigint") if nested else F.count_if(failure(df.schema, f.name, IS_INT))).alias("is_int_fails"),
            )
        )
    return df.agg(F.array(*impacts).alias("impacts")).select(F.inline("impacts"))


def route_counts(spark: SparkSession, path: str) -> DataFrame | None:
    """Per stem folder of a JSON sink path: rows that came by the OK and by the KO route.

    Rejected rows carry their messages in the output, accepted ones none.
    """
    df = read_output(spark, path, schema=T.StructType([T.StructField(ERRORS, T.ArrayType(T.StringType()))]))
    if df is None:
        return None
    ko = F.coalesce(F.size(column(ERRORS)) > 0, F.lit(False))
    return df.groupBy(SOURCE_FILE).agg(F.count_if(~ko).alias("ok_rows"), F.count_if(ko).alias("ko_rows"))


def top_by(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """The n rows with the largest `value`, ties by `key` ascending, ranked from 1.

    Spark keeps a bounded top-n per task and merges them, so only n rows per
    task reach the final ranking.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, value)


def hourly(ts: Column) -> Column:
    """Start of the UTC hour holding `ts`, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def sink_rows(spark: SparkSession, result: RunResult, out_base: str | None, base: str | None = None) -> DataFrame:
    """Per sink path (as the document names it), stem and status: rows and part files found."""
    frames = []
    seen = set()
    for sink in result.plan.sinks:
        for p in sink.paths:
            if (p, sink.status) in seen:
                continue
            seen.add((p, sink.status))
            summary = folder_summary(spark, join(out_base if out_base is not None else base, p), sink.fmt)
            if summary is not None:
                frames.append(summary.select(F.lit(p).alias("sink_path"), SOURCE_FILE, F.lit(sink.status).alias("status"), "rows", "part_files"))
    if not frames:
        return spark.createDataFrame([], "sink_path string, source_file string, status string, rows bigint, part_files bigint")
    return union_all(frames)


def stale_cleanup_plan(spark: SparkSession, result: RunResult, existing: DataFrame) -> DataFrame:
    """Stem folders the clearStale sinks of a run would set aside, known before it writes.

    `result` is a run built with `write=False`. `existing` lists the output
    folders present now as (sink_path, stem, rows), with sink paths as the
    document names them. An OVERWRITE sink with clearStale sets aside the
    folder of every stem this run read that routes no row to the sink's
    status. Routed stems come from one aggregation per source; the document's
    targets and the stems read are listing-sized.
    """
    targets = [
        (p, s.status, s.input)
        for s in result.plan.sinks
        if s.mode == "OVERWRITE" and s.options.get("clearStale", False)
        for p in s.paths
    ]
    read = [(name, stem) for name, stems in result.stems_read.items() for stem in stems]
    routed = union_all(
        [
            rows.select(F.lit(name).alias("input"), F.col(SOURCE_FILE).alias("stem"), "status").distinct()
            for name in {t[2] for t in targets}
            if (rows := source_rows(result, name)) is not None
        ]
    )
    quiet = spark.createDataFrame(targets, "sink_path string, status string, input string").join(
        spark.createDataFrame(read, "input string, stem string"), "input"
    )
    if routed is not None:
        quiet = quiet.join(routed, ["input", "stem", "status"], "left_anti")
    return quiet.join(existing.select("sink_path", "stem", "rows"), ["sink_path", "stem"]).select(
        "sink_path", "stem", "status", F.col("rows").cast("bigint").alias("old_rows")
    )


def folders_present(spark: SparkSession, path: str) -> list[str]:
    """Stem folder names under a path."""
    return [stem for stem, _ in stem_folders(spark, path)]


__all__ = [
    "KO",
    "OK",
    "carrying",
    "check_impact",
    "folders_present",
    "hourly",
    "message_counts",
    "rejection_summary",
    "route_counts",
    "sink_rows",
    "source_rows",
    "stale_cleanup_plan",
    "top_by",
    "union_frames",
    "with_status",
]
