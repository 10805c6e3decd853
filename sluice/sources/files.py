"""File sources: JSON Lines (and CSV) folders with file lineage.

A source path is a file or a folder of files. Every row remembers the file it
came from as `source_file`, the file's stem, which later decides its output
folder. JSON lines are read in Spark's permissive mode: blank lines give no
row, a one-line array gives one row per element, and any other line that is
not one JSON object gives one row whose text is kept in `_corrupt_record`. Spark's
reader stops after the first object of a line, so `{"a":1} {"a":2}` gives that
object. With `strict` such a line is corrupt too: its text is parsed by
expressions (see `lines.py`), which takes about three times as long.

Types are inferred once per source over all of its files (one distributed
pass), or declared up front to skip that pass. `scope='FILE'` types each file
alone, as separate per-file reads would, grouping files of equal schema so
that each distinct schema is one plan.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.combine import map_frames
from sluice.sources.paths import decoded_file_name, glob_escape, list_data_files, load_files, share_listing, stem_column

SOURCE_FILE = "source_file"
FILE_NAME = "file_name"
CORRUPT = "_corrupt_record"

JSON = "JSON"
CSV = "CSV"
FORMATS = (JSON, CSV)

# A null marker no CSV field holds, so that only unquoted empty fields read as null.
CSV_NULL_MARKER = "\u0000"

SCOPE_SOURCE = "SOURCE"
SCOPE_FILE = "FILE"
SCOPES = (SCOPE_SOURCE, SCOPE_FILE)


def declared_text_schema(names: Sequence[str], errors: bool = False) -> T.StructType:
    """All-text schema for the given keys, plus `_corrupt_record`.

    With `errors`, an `arraycoderrorbyfield` list of text is declared too, so
    messages carried by the input survive a declared read.
    """
    fields = [T.StructField(n, T.StringType()) for n in names]
    if errors:
        fields.append(T.StructField("arraycoderrorbyfield", T.ArrayType(T.StringType())))
    fields.append(T.StructField(CORRUPT, T.StringType()))
    return T.StructType(fields)


def _reader(spark: SparkSession, fmt: str, schema: T.StructType | None):
    share_listing(spark)
    reader = spark.read
    if fmt == JSON:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).option("allowSingleQuotes", False)
    elif fmt == CSV:
        # An unquoted empty field is null and a quoted "" is the empty string:
        # Spark's default null marker ("") would turn both into null.
        reader = (
            reader.option("header", True)
            .option("mode", "PERMISSIVE")
            .option("multiLine", True)
            .option("nullValue", CSV_NULL_MARKER)
        )
    else:
        raise ValueError(f"unknown source format {fmt!r}")
    if schema is not None:
        reader = reader.schema(schema)
    return reader


def with_lineage(df: DataFrame, keep_file_name: bool = False) -> DataFrame:
    """Add `source_file` (the stem) from the scan's file metadata."""
    if SOURCE_FILE in df.columns:
        raise ValueError(f"input already has a column named {SOURCE_FILE!r}")
    name = decoded_file_name(F.col("_metadata.file_name"))
    out = df.withColumn(SOURCE_FILE, stem_column(name))
    if keep_file_name:
        out = out.withColumn(FILE_NAME, name)
    return out


def read_files(
    spark: SparkSession,
    files: Sequence[str],
    fmt: str = JSON,
    schema: T.StructType | None = None,
    keep_file_name: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read explicit files in one scan, with lineage columns."""
    if not files:
        raise ValueError("no files to read")
    if strict and fmt == JSON:
        return _read_strictly(spark, files, schema, keep_file_name)
    if fmt == JSON and schema is None:
        schema = infer_schema(spark, files)
    return with_lineage(load_files(_reader(spark, fmt, schema), fmt.lower(), files), keep_file_name)


def _read_strictly(spark: SparkSession, files: Sequence[str], schema: T.StructType | None, keep_file_name: bool) -> DataFrame:
    """JSON Lines files parsed line by line, with lineage columns."""
    # Imported here: both modules build on this one.
    from sluice.sources.lines import parse_json_lines, scan_lines
    from sluice.sources.shapes import infer_types

    schema = schema or infer_types(spark, files)[1]
    lineage = [SOURCE_FILE, FILE_NAME] if keep_file_name else [SOURCE_FILE]
    records = parse_json_lines(scan_lines(spark, files), schema, keep=lineage)
    return records.select(*[F.col(f"`{name}`") for name in schema.names], *lineage)


def infer_schema(spark: SparkSession, files: Sequence[str], fmt: str = JSON) -> T.StructType:
    """The schema Spark infers over `files` together (one distributed pass)."""
    reader = _reader(spark, fmt, None)
    if fmt == CSV:
        return reader.option("inferSchema", False).csv([glob_escape(f) for f in files]).schema
    # Given files, Spark's inference checks the path of each again; given their lines, it does not.
    lines = load_files(spark.read, "text", files).select("value")
    texts = getattr(lines._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return T.StructType.fromJson(json.loads(reader._jreader.json(texts).schema().json()))


def read_source(
    spark: SparkSession,
    path: str,
    fmt: str = JSON,
    schema: T.StructType | None = None,
    scope: str = SCOPE_SOURCE,
    keep_file_name: bool = False,
    strict: bool = False,
) -> list[DataFrame]:
    """Read a source path into frames, one per distinct schema.

    The usual result is one frame. An empty folder gives no frame. With
    `scope='FILE'`, files are typed alone and files sharing a schema are read
    together, so the number of frames is the number of distinct schemas.
    """
    if scope not in SCOPES:
        raise ValueError(f"unknown schema scope {scope!r}")
    files = list_data_files(spark, path)
    if not files:
        return []
    if schema is not None or scope == SCOPE_SOURCE:
        return [read_files(spark, files, fmt, schema, keep_file_name, strict)]
    # Imported here: shapes builds on this module's readers.
    from sluice.sources.shapes import file_schemas

    return read_typed_groups(spark, files, file_schemas(spark, files, fmt), fmt, keep_file_name, strict)


def schema_groups(files: Sequence[str], schemas: dict[str, T.StructType]) -> list[tuple[T.StructType, list[str]]]:
    """Files grouped by equal schema: most files first, then by schema text.

    A source typed per file is read with one scan per group.
    """
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for f in files:
        s = schemas[f]
        groups.setdefault(s.json(), (s, []))[1].append(f)
    return sorted(groups.values(), key=lambda g: (-len(g[1]), g[0].simpleString()))


def read_typed_groups(
    spark: SparkSession,
    files: Sequence[str],
    schemas: dict[str, T.StructType],
    fmt: str = JSON,
    keep_file_name: bool = False,
    strict: bool = False,
) -> list[DataFrame]:
    """One frame per distinct schema, each reading the files typed with it.

    `schemas` gives each file's own schema. Files without a column of their
    own, such as those that hold only `{}`, still have records: they are read
    with the most frequent schema, as rows of nulls. When no file has a
    column, the files are read once with inference.
    """
    groups = schema_groups(files, schemas)
    typed = [(s, fs) for s, fs in groups if len(s.fields) > 0]
    if not typed:
        return [read_files(spark, files, fmt, None, keep_file_name, strict)]
    typed[0] = (typed[0][0], typed[0][1] + [f for s, fs in groups if not s.fields for f in fs])
    # Building a scan (path checks, listing, analysis) is driver work; the
    # scans of the schema groups are built concurrently.
    return map_frames(lambda g: read_files(spark, g[1], fmt, g[0], keep_file_name, strict), typed)
