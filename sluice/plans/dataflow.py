"""Run dataflow documents: read sources, validate, add fields, write sinks.

Phases always run in this order, whatever order the document lists steps in:

1. the whole document is checked; nothing is read for data or written
   unless it may run (inference of source columns is the only read);
2. every source is read (one scan plan per distinct schema);
3. all VALIDATE_FIELDS steps of a source, in document order, as one
   projection;
4. all ADD_FIELDS steps of a source, in order, each seeing earlier fields;
5. every sink, in document order across sources; each source is scanned once
   for all its sinks.

Each run stamps CURRENT_TIMESTAMP with one time, so all rows and sinks of a
run agree. Relative paths in the document resolve against `base`.
"""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.combine import map_frames
from sluice.operators.fields import add_fields, run_time
from sluice.operators.validate import validate_steps
from sluice.plans.document import DocumentError, Plan, SinkSpec, SourceSpec, check_document
from sluice.sinks.writer import FOLDERS, Routable, Target, Written, write_sinks
from sluice.sources.files import CSV, SCOPE_FILE, SCOPE_SOURCE, SOURCE_FILE, read_source, read_typed_groups
from sluice.sources.shapes import infer_types
from sluice.sources.paths import FileSystem, join, list_data_files, stem_of


@dataclass
class RunResult:
    """What a run produced."""

    plan: Plan
    run_ts: _dt.datetime
    frames: dict[str, list[DataFrame]] = field(default_factory=dict)
    stems_read: dict[str, list[str]] = field(default_factory=dict)
    written: list[Written] = field(default_factory=list)

    def validated(self, source: str) -> bool:
        """Whether any check applies to the source; without one, all its rows are accepted."""
        return any(checks for rules in self.plan.validations(source) for _, checks in rules)


class SchemaCache:
    """Columns of each source path as read, inferred once per path.

    The frames built for inference are kept, so a run after the check reuses
    the same scans (file listing and inferred schema) instead of listing and
    inferring again. A JSON source typed per file (schema scope FILE) is
    typed by one pass that gives every file's schema and the merged one, so
    the check and the run share that single pass. A cache describes the
    files as they were when first read.
    """

    def __init__(self, spark: SparkSession, base: str | None):
        self.spark = spark
        self.base = base
        self._frames: dict[tuple, list[DataFrame] | None] = {}
        self._types: dict[tuple, tuple[list[str], dict[str, T.StructType], T.StructType]] = {}

    @staticmethod
    def _key(source: SourceSpec) -> tuple:
        per_file = source.scope == SCOPE_FILE and source.fmt != CSV
        return (source.path, source.fmt, SCOPE_FILE if per_file else SCOPE_SOURCE, source.strict)

    def _typed(self, source: SourceSpec, path: str) -> tuple[list[str], dict[str, T.StructType], T.StructType]:
        """The files of a source typed per file, each one's columns and the merged ones."""
        key = self._key(source)
        if key not in self._types:
            files = list_data_files(self.spark, path)
            self._types[key] = (files, *(infer_types(self.spark, files) if files else ({}, T.StructType())))
        return self._types[key]

    def frames(self, source: SourceSpec) -> list[DataFrame] | None:
        """The source's frames as a run reads them; None if its path is missing.

        One frame with types merged over all files, or for schema scope FILE
        one frame per distinct file schema.
        """
        key = self._key(source)
        if key not in self._frames:
            path = join(self.base, source.path)
            fs = FileSystem(self.spark, path)
            if not fs.exists(path):
                self._frames[key] = None
            elif key[2] == SCOPE_FILE:
                files, schemas, _ = self._typed(source, path)
                self._frames[key] = read_typed_groups(self.spark, files, schemas, source.fmt, strict=source.strict) if files else []
            else:
                self._frames[key] = read_source(self.spark, path, source.fmt, strict=source.strict)
        return self._frames[key]

    @contextmanager
    def kept(self, sources: Iterable[SourceSpec]) -> Iterator[None]:
        """Inside this context, files that several of `sources` stand for are parsed by the first run that reads them.

        Later runs take the parsed rows from memory, or from disk where they do not fit.
        """
        keyed = [(self._key(source), source) for source in sources]
        uses = Counter(key for key, _ in keyed)
        shared = {key: source for key, source in keyed if uses[key] > 1}
        frames = [df.persist() for source in shared.values() for df in self.frames(source) or []]
        try:
            yield
        finally:
            for df in frames:
                df.unpersist()

    def __call__(self, source: SourceSpec) -> T.StructType | None:
        path = join(self.base, source.path)
        if self._key(source)[2] == SCOPE_FILE and FileSystem(self.spark, path).exists(path):
            # The scans, one per distinct schema, are built when a run needs them.
            schema = self._typed(source, path)[2]
        else:
            frames = self.frames(source)
            if frames is None:
                return None
            schema = frames[0].schema if frames else T.StructType()
        return T.StructType([f for f in schema.fields if f.name != SOURCE_FILE])


def plan_document(spark: SparkSession, body, base: str | None = None, columns_of=None) -> Plan:
    """Check a document and return its plan, or raise DocumentError."""
    plan, defects = check_document(body, columns_of or SchemaCache(spark, base))
    if defects:
        raise DocumentError(defects)
    return plan


def run_dataflows(
    spark: SparkSession,
    body,
    base: str | None = None,
    run_ts: _dt.datetime | None = None,
    inputs: Mapping[str, DataFrame] | None = None,
    write: bool = True,
    columns_of=None,
    sink_base: str | None = None,
) -> RunResult:
    """Run every dataflow of a document as one namespace.

    `inputs` may supply a DataFrame (with a `source_file` stem column) in
    place of a source's files. With `write=False` the final frames are built
    but no sink is written. Sink paths resolve against `sink_base` when
    given, else against `base`.
    """
    inputs = dict(inputs or {})
    cache = columns_of if isinstance(columns_of, SchemaCache) else SchemaCache(spark, base)
    if columns_of is None or columns_of is cache:

        def columns_of(src: SourceSpec):
            if src.name in inputs:
                return inputs[src.name].schema
            return cache(src)

    plan = plan_document(spark, body, base, columns_of)
    result = RunResult(plan, run_ts or run_time())

    for src in plan.sources:
        if src.name in inputs:
            result.frames[src.name] = [inputs[src.name]]
            result.stems_read[src.name] = []
            continue
        path = join(base, src.path)
        files = list_data_files(spark, path)
        result.stems_read[src.name] = sorted({stem_of(f.rsplit("/", 1)[-1]) for f in files})
        # The scans built while checking the document are reused (per-file
        # typed for schema scope FILE); CSV sources are read as text, named
        # by their header line.
        result.frames[src.name] = list(cache.frames(src) or [])

    for name, frames in result.frames.items():
        steps = plan.validations(name)
        additions = plan.additions(name)

        checked = {f for rules in steps for f, _ in rules}

        def transform(df: DataFrame) -> DataFrame:
            # A file typed alone may lack a field that its source has.
            for missing in sorted(checked - set(df.columns)) if len(frames) > 1 else ():
                df = df.withColumn(missing, F.lit(None).cast("string"))
            df = validate_steps(df, steps)
            for fields in additions:
                df = add_fields(df, fields, result.run_ts)
            return df

        result.frames[name] = map_frames(transform, frames)

    if write:
        sources = {name: Routable(frames, result.stems_read[name], result.validated(name)) for name, frames in result.frames.items()}
        sink_root = sink_base if sink_base is not None else base
        sinks = [(s.input, target_of(s, join(sink_root, p))) for s in plan.sinks for p in s.paths]
        result.written = write_sinks(spark, sources, sinks)
    return result


def target_of(sink: SinkSpec, path: str) -> Target:
    """One of a sink's paths as the writer takes it."""
    options = sink.options
    return Target(
        path, sink.status, sink.fmt, sink.mode,
        bool(options.get("clearStale", False)), bool(options.get("singleFile", True)), options.get("layout", FOLDERS),
    )
