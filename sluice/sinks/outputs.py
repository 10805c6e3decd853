"""Read back what sinks wrote: one folder per input-file stem under a sink path."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.files import CSV, CSV_NULL_MARKER, JSON, SOURCE_FILE
from sluice.sources.paths import FileSystem, decoded_file_name, glob_escape, is_data_file_name, share_listing

PART_FILE = "part_file"
PARTITION = SOURCE_FILE + "="


def stem_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(stem, folder) for every visible stem folder under a sink path, in either layout."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        return []
    return sorted((_plain(e.name), e.path) for e in fs.list(path) if e.is_dir and is_data_file_name(e.name))


def _plain(folder: str) -> str:
    return unquote(folder.removeprefix(PARTITION)) if folder.startswith(PARTITION) else folder


def folder_of(file_path: Column) -> Column:
    """Stem of the folder holding a file, from the scan's encoded file path.

    A partition folder has the stem in escaped form behind its column's name.
    """
    folder = decoded_file_name(F.regexp_extract(file_path, r"/([^/]+)/[^/]+$", 1))
    return F.when(folder.startswith(PARTITION), decoded_file_name(F.substr(folder, F.lit(len(PARTITION) + 1)))).otherwise(folder)


def read_output(spark: SparkSession, path: str, fmt: str = JSON, schema: T.StructType | None = None) -> DataFrame | None:
    """Rows written under a sink path, with `source_file` (the stem) and `part_file`.

    The sink path is read as one root, files found recursively (hidden staging
    folders are skipped), so listing costs one pass however many stems exist.
    """
    if not stem_folders(spark, path):
        return None
    share_listing(spark)
    reader = spark.read.option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == JSON:
        df = reader.json(glob_escape(path))
    elif fmt == CSV:
        # As CSV sources are read: only an unquoted empty field is null.
        reader = reader.option("header", True).option("multiLine", True).option("nullValue", CSV_NULL_MARKER)
        df = reader.csv(glob_escape(path))
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return df.withColumn(SOURCE_FILE, folder_of(F.col("_metadata.file_path"))).withColumn(
        PART_FILE, F.col("_metadata.file_name")
    )


def read_output_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """Physical lines written under a sink path: (source_file, part_file, line)."""
    if not stem_folders(spark, path):
        return None
    share_listing(spark)
    df = spark.read.option("recursiveFileLookup", True).text(glob_escape(path))
    return df.select(
        folder_of(F.col("_metadata.file_path")).alias(SOURCE_FILE),
        F.col("_metadata.file_name").alias(PART_FILE),
        F.col("value").alias("line"),
    )


def folder_summary(spark: SparkSession, path: str, fmt: str = JSON) -> DataFrame | None:
    """Per stem folder: rows and part files written."""
    df = read_output(spark, path, fmt, T.StructType([T.StructField("_any", T.StringType())]))
    if df is None:
        return None
    # Rows are counted per file first, so that a stem is taken from each path once.
    files = df.groupBy(F.col("_metadata.file_path").alias("path"), PART_FILE).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(folder_of(F.col("path")).alias(SOURCE_FILE)).agg(F.sum("rows").alias("rows"), F.countDistinct(PART_FILE).alias("part_files"))
