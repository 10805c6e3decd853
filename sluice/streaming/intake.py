"""Streaming intake: validate and route files as they arrive.

Arrivals come as a stream of notifications: small JSON Lines manifest files,
one `{"path": ...}` per landed data file, dropped into a manifest folder (the
shape of storage event notifications). Each micro-batch reads exactly the
files it was notified of, with a declared schema (no inference on a stream),
and checks, enriches and routes them like a batch dataflow.

Reading the data files through notifications rather than by watching their
folder keeps any file name safe: Spark's streaming file source lists a file
whose name holds glob characters ('[', '{', '*', ...) incorrectly and then
reads its neighbours twice, while the batch reader takes escaped paths.

Exactly once: the checkpoint records which notifications each batch took,
and every write is tagged with the batch id, so a batch replayed after a
failure replaces its own output instead of adding it again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.checks import ERRORS, column
from sluice.operators.fields import add_fields
from sluice.operators.validate import validate_fields
from sluice.sinks.writer import APPEND, Target, write_targets
from sluice.sources.files import read_files
from sluice.sources.paths import FileSystem

ARRIVAL_SCHEMA = T.StructType([T.StructField("path", T.StringType())])
# A micro-batch never takes more notifications than this, so the file list
# each batch hands to the reader stays bounded.
DEFAULT_FILES_PER_TRIGGER = 1000


def arrivals(spark: SparkSession, manifest_folder: str, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Stream of notified data-file paths."""
    return (
        spark.readStream.schema(ARRIVAL_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .json(manifest_folder)
    )


def batch_files(batch: DataFrame) -> list[str]:
    """The distinct files one micro-batch was notified of (bounded by the trigger size)."""
    return sorted(r.path for r in batch.select("path").distinct().collect() if r.path)


def checked_records(
    spark: SparkSession,
    files: Sequence[str],
    schema: T.StructType,
    rules: Iterable[tuple[str, Sequence[str]]],
    fields: Iterable[Mapping] = (),
    run_ts: _dt.datetime | None = None,
) -> DataFrame:
    """Records of the given files with checks then additions applied."""
    df = read_files(spark, files, "JSON", schema)
    return add_fields(validate_fields(df, rules), list(fields), run_ts)


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, query_name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def route_arrivals(
    notices: DataFrame,
    schema: T.StructType,
    rules: Iterable[tuple[str, Sequence[str]]],
    fields: Iterable[Mapping],
    ok_path: str,
    ko_path: str,
    checkpoint: str,
    fmt: str = "JSON",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that appends each batch's OK and KO rows under <path>/<stem>/."""
    targets = [Target(ok_path, "OK", fmt, APPEND), Target(ko_path, "KO", fmt, APPEND)]
    rules, fields = list(rules), list(fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch_files(batch)
        if files:
            spark = batch.sparkSession
            df = checked_records(spark, files, schema, rules, fields)
            write_targets(spark, [df], targets, tag=f"batch{batch_id:08d}")

    return _start(notices, handle, checkpoint, query_name)


def message_counts_of(df: DataFrame) -> DataFrame:
    """Records carrying each message text."""
    return (
        df.select(F.explode(F.array_distinct(column(ERRORS))).alias("message"))
        .groupBy("message")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def running_message_totals(
    notices: DataFrame,
    schema: T.StructType,
    rules: Iterable[tuple[str, Sequence[str]]],
    totals_folder: str,
    checkpoint: str,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query keeping running totals per message as files arrive.

    Batch n writes version n of the totals (version n-1 plus the batch's own
    counts) to <totals_folder>/v=<n>; a replayed batch rewrites the same
    version, so totals never count a file twice. `latest_totals` reads the
    newest version.
    """
    rules = list(rules)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch_files(batch)
        spark = batch.sparkSession
        counts = message_counts_of(checked_records(spark, files, schema, rules)) if files else None
        previous = latest_totals(spark, totals_folder, before=batch_id)
        parts = [p for p in (previous, counts) if p is not None]
        if not parts:
            return
        merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        total = merged.groupBy("message").agg(F.sum("records").cast("bigint").alias("records"))
        total.write.mode("overwrite").parquet(f"{totals_folder}/v={batch_id:08d}")

    return _start(notices, handle, checkpoint, query_name)


def latest_totals(spark: SparkSession, totals_folder: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of running totals (optionally older than a batch)."""
    fs = FileSystem(spark, totals_folder)
    if not fs.exists(totals_folder):
        return None
    versions = sorted(
        int(e.name.split("=", 1)[1])
        for e in fs.list(totals_folder)
        if e.is_dir and e.name.startswith("v=") and fs.exists(f"{e.path}/_SUCCESS")
    )
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{totals_folder}/v={versions[-1]:08d}")
