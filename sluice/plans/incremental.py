"""Incremental runs: read only the files that are new or changed since their output was written.

Files sharing a stem share an output folder, so they are due together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.files import infer_schema, read_files


def due_files(files: DataFrame, written: DataFrame) -> DataFrame:
    """The rows of `files` whose stem has no output, or output older than one of its files.

    `files` has (stem, modified_at) and any further columns; `written` has
    (stem, written_at), one row per output record or folder.
    """
    latest = written.groupBy("stem").agg(F.max("written_at").alias("written_at"))
    changed = files.groupBy("stem").agg(F.max("modified_at").alias("changed_at"))
    due = changed.join(latest, "stem", "left").filter(F.col("written_at").isNull() | (F.col("changed_at") > F.col("written_at")))
    return files.join(due.select("stem"), "stem", "left_semi")


def read_with_text(spark: SparkSession, files: Sequence[str], text_fields: Sequence[str]) -> DataFrame:
    """JSON files with inferred types, except that `text_fields` exist and are text.

    A small set of files may lack a field, or hold it as numbers only. Declaring
    the checked fields keeps the checks independent of which files are due.
    """
    inferred = [f for f in infer_schema(spark, files).fields if f.name not in text_fields]
    return read_files(spark, files, schema=T.StructType([*inferred, *[T.StructField(n, T.StringType()) for n in text_fields]]))
