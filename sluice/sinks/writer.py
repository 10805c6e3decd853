"""Sinks: write routed rows per input-file stem, to JSON Lines or CSV.

Sinks take effect in the order they are given in, whichever source they read:

1. Stage. Each source is scanned once for all of its sinks. A row is routed
   (OK or KO), fanned out to the targets of its route and written by one
   partitioned write keyed by (target, stem) into a hidden folder. JSON lines
   are rendered before the shuffle that brings a stem together, so the task of
   a large stem only copies text.
2. Publish. When all sources are staged, every stem's folder `<path>/<stem>`
   goes through the sinks that concern it, one after the other. OVERWRITE puts
   the staged folder in place of the present one. APPEND adds part files. With
   `clear_stale`, stems that this run read and that now route nothing lose
   their folder. A stem without routed rows gets none.

Replaced output is not deleted. It moves to the session's checkpoint folder,
away from all sink paths, or next to the sink path where that folder is unset
or on another file system.

By default each stem folder gets one part file. `single_file=False` skips the
shuffle and lets each scan task write its own part. A run stopped while
staging leaves nothing visible, and a rerun of an OVERWRITE job replaces what
a stopped run published.

Publishing moves one folder per stem from the driver. Where that is too slow
(very many stems, or an object store), `layout=PARTITIONS` writes a sink as a
partitioned dataset, `<path>/source_file=<stem>/`, straight into its path.
Spark's own committer does the work there, with no call per stem, and
OVERWRITE is Spark's dynamic partition overwrite. Each such sink scans its
source by itself.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.checks import ERRORS, column
from sluice.operators.combine import map_frames, union_all
from sluice.operators.routing import KO, OK, status
from sluice.sources.files import CSV, JSON, SOURCE_FILE
from sluice.sinks.text_files import NO_VALUE, write_text_files
from sluice.sources.paths import FileSystem

OVERWRITE = "OVERWRITE"
APPEND = "APPEND"
SAVE_MODES = (OVERWRITE, APPEND)
FOLDERS = "FOLDERS"
PARTITIONS = "PARTITIONS"
LAYOUTS = (FOLDERS, PARTITIONS)

TARGET = "_sink_target"
# A staged folder whose subfolders have the plain names of their stems.
STEMS = "_sink_stems"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
PUBLISH_THREADS = 16
# Local moves take so little time that more threads hinder each other.
LOCAL_PUBLISH_THREADS = 4


@dataclass(frozen=True)
class Target:
    """One output folder of a sink: rows of `status` go to `path/<stem>`."""

    path: str
    status: str = OK
    fmt: str = JSON
    mode: str = APPEND
    clear_stale: bool = False
    single_file: bool = True
    layout: str = FOLDERS

    def __post_init__(self):
        if self.status not in (OK, KO):
            raise ValueError(f"unknown status {self.status!r}")
        if self.fmt not in (JSON, CSV):
            raise ValueError(f"unknown sink format {self.fmt!r}")
        if self.mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {self.mode!r}")
        if self.layout not in LAYOUTS:
            raise ValueError(f"unknown sink layout {self.layout!r}")
        if self.layout == PARTITIONS and self.clear_stale:
            raise ValueError(f"layout {PARTITIONS} cannot clear stale output")


@dataclass(frozen=True)
class Routable:
    """The final rows of a source, which carry `source_file` (the stem).

    `stems_read` are the stems of the files that this run read, used by
    `clear_stale` sinks. Without `validated`, every row takes the OK route.
    """

    frames: Sequence[DataFrame]
    stems_read: Iterable[str] = ()
    validated: bool = True


@dataclass(frozen=True)
class Written:
    """A stem folder this run wrote or removed."""

    path: str
    stem: str
    status: str
    action: str  # 'replaced', 'appended' or 'cleared'


def csv_ready(df: DataFrame) -> DataFrame:
    """CSV has no nested values: arrays, structs and maps become JSON text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(column(f.name)).alias(f.name))
        else:
            cols.append(column(f.name))
    return df.select(*cols)


def _routed(df: DataFrame, targets: Sequence[Target], ids: Sequence[int], validated: bool) -> DataFrame:
    """One copy of each row per target of its route, tagged with the target id.

    OK copies carry no error list, since the OK route drops it.
    """
    ok_ids = [i for i in ids if targets[i].status == OK]
    ko_ids = [i for i in ids if targets[i].status == KO]

    def id_array(values: list[int]) -> Column:
        return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<int>")

    row_status = status(df, validated)
    fanned = df.withColumn(TARGET, F.explode(F.when(row_status == F.lit(OK), id_array(ok_ids)).otherwise(id_array(ko_ids))))
    if ERRORS in df.columns:
        fanned = fanned.withColumn(ERRORS, F.when(row_status == F.lit(OK), F.lit(None)).otherwise(column(ERRORS)))
    return fanned


def _rendered(df: DataFrame, fmt: str) -> DataFrame:
    """Rows as the sink's writer takes them: CSV columns, or JSON Lines text with nulls left out.

    Each frame's rows are rendered with its own types, so frames whose files
    are typed alone can be written together.
    """
    if fmt == CSV:
        return csv_ready(df)
    payload = [column(c) for c in df.columns if c not in (TARGET, SOURCE_FILE)]
    options = {"timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"}
    return df.select(*[c for c in (TARGET, SOURCE_FILE) if c in df.columns], F.to_json(F.struct(*payload), options).alias("value"))


def _write(df: DataFrame, fmt: str, keys: Sequence[str], single_file: bool, path: str, mode: str = "error") -> None:
    """One partitioned write; with `single_file` all rows of a key go to one task."""
    data = df.repartition(*keys) if single_file else df
    writer = data.write.mode(mode).partitionBy(*keys).option("partitionOverwriteMode", "dynamic")
    if fmt == CSV:
        writer.option("timestampFormat", TIMESTAMP_FORMAT).option("timeZone", "UTC").option("header", True).csv(path)
    else:
        writer.text(path)


def _write_local(df: DataFrame, root: str) -> None:
    """What `_write` does with JSON Lines and one file per stem, on a local or mounted file system."""
    name = f"part-00000-{uuid.uuid4()}.txt"

    def place(target: int, stem: str) -> str:
        return f"{STEMS}={target}/{stem or NO_VALUE}/{name}"

    write_text_files(df, [TARGET, SOURCE_FILE], "value", root, place)


def _stage(fs: FileSystem, source: Routable, targets: Sequence[Target], ids: Sequence[int], staging: str) -> None:
    """Write one source's rows for the targets `ids` under the staging folder.

    JSON targets share one write, since an OK row's missing error list is an
    absent key; CSV headers differ by route.
    """
    groups: dict[tuple, list[int]] = {}
    for i in ids:
        t = targets[i]
        groups.setdefault((t.fmt, t.status if t.fmt == CSV else None, t.single_file), []).append(i)
    for (fmt, route, single_file), members in groups.items():

        def routed(df: DataFrame) -> DataFrame:
            data = _routed(df, targets, members, source.validated)
            return _rendered(data.drop(ERRORS) if route == OK else data, fmt)

        frames = map_frames(routed, source.frames)
        for n, data in enumerate(frames if fmt == CSV else [union_all(frames)]):
            path = f"{staging}/write-{members[0]}-{n}"
            if fmt == JSON and single_file and fs.is_local:
                _write_local(data, fs.full_uri(path))
            else:
                _write(data, fmt, (TARGET, SOURCE_FILE), single_file, path)


def _staged_stems(fs: FileSystem, staging: str) -> dict[int, dict[str, list[str]]]:
    """target id -> stem -> staged folders holding its part files."""
    found: dict[int, dict[str, list[str]]] = {}
    for write in fs.list(staging) if fs.exists(staging) else []:
        for target_dir in fs.list(write.path):
            if target_dir.is_dir and target_dir.name.startswith(TARGET + "="):
                stems = found.setdefault(int(target_dir.name.split("=", 1)[1]), {})
                for stem_dir in fs.list(target_dir.path):
                    if stem_dir.is_dir and stem_dir.name.startswith(SOURCE_FILE + "="):
                        stems.setdefault(unquote(stem_dir.name.split("=", 1)[1]), []).append(stem_dir.path)
            elif target_dir.is_dir and target_dir.name.startswith(STEMS + "="):
                stems = found.setdefault(int(target_dir.name.split("=", 1)[1]), {})
                for stem_dir in fs.list(target_dir.path):
                    stems.setdefault(stem_dir.name, []).append(stem_dir.path)
    return found


class _Replaced:
    """Where the output that a run replaces goes."""

    def __init__(self, spark: SparkSession, fs: FileSystem, run: str):
        self.fs, self.run = fs, run
        kept = spark.sparkContext.getCheckpointDir()
        self.root = kept if kept and FileSystem(spark, kept).uri() == fs.uri() else None

    def take(self, sink: int, target: Target, stem: str, path: str) -> None:
        """Move a folder or file of a sink's stem out of the sink's path."""
        path = path.rstrip("/")
        root = (self.root or target.path.rstrip("/").rpartition("/")[0]).rstrip("/")
        folder = f"{root}/_replaced-{self.run}/{sink}/{stem}"
        self.fs.mkdirs(folder)
        self.fs.rename(path, folder + "/" + path.rsplit("/", 1)[-1])


def _publish(fs: FileSystem, replaced: _Replaced, sink: int, target: Target, stem: str, staged: list[str], prefix: str, present: bool) -> Written:
    """Bring one stem's staged parts into <path>/<stem>, which is there already if `present`."""
    final = target.path.rstrip("/") + "/" + stem
    if target.mode == OVERWRITE:
        if present:
            replaced.take(sink, target, stem, final)
        fs.rename(staged[0], final)
        for extra in staged[1:]:
            for part in fs.list(extra):
                fs.rename(part.path, final + "/" + part.name)
        return Written(target.path, stem, target.status, "replaced")
    if present and prefix:
        # A tagged write (one streaming batch) may be retried: files that an
        # earlier attempt published are set aside, not doubled.
        for old in fs.list(final):
            if old.name.startswith(prefix):
                replaced.take(sink, target, stem, old.path)
    fs.mkdirs(final)
    for folder in staged:
        for part in fs.list(folder):
            if not part.name.startswith(("_", ".")):
                fs.rename(part.path, final + "/" + prefix + part.name)
    return Written(target.path, stem, target.status, "appended")


def _write_partitions(source: Routable, target: Target) -> None:
    """Write a sink as a partitioned dataset, straight into its path."""
    def routed(df: DataFrame) -> DataFrame:
        rows = df.filter(status(df, source.validated) == target.status)
        return _rendered(rows.drop(ERRORS) if target.status == OK else rows, target.fmt)

    frames = map_frames(routed, source.frames)
    # Only the first frame may replace: the others add to the same run's output.
    for n, data in enumerate(frames if target.fmt == CSV else [union_all(frames)]):
        _write(data, target.fmt, (SOURCE_FILE,), target.single_file, target.path, "overwrite" if target.mode == OVERWRITE and n == 0 else "append")


def write_sinks(
    spark: SparkSession, sources: Mapping[str, Routable], sinks: Sequence[tuple[str, Target]], tag: str | None = None
) -> list[Written]:
    """Write sources to sinks, given as (source name, target) in the order they take effect in.

    Sinks may share paths, also those of different sources. `tag` names the
    write (such as a streaming batch id) so that a retried APPEND write
    replaces its own earlier files instead of adding them twice. Returns the
    stem folders that changed; those of `PARTITIONS` sinks are left to Spark
    and not listed.
    """
    sinks = [(name, target) for name, target in sinks if sources[name].frames or target.clear_stale]
    if not sinks:
        return []
    targets = [target for _, target in sinks]
    fs = FileSystem(spark, targets[0].path)
    run = uuid.uuid4().hex
    replaced = _Replaced(spark, fs, run)
    staging = targets[0].path.rstrip("/") + f"/_staging-{run}"
    try:
        for name, source in sources.items():
            ids = [i for i, (of, t) in enumerate(sinks) if of == name and t.layout == FOLDERS]
            if ids and source.frames:
                _stage(fs, source, targets, ids, staging)
        for name, target in sinks:
            if target.layout == PARTITIONS and sources[name].frames:
                _write_partitions(sources[name], target)
        staged = _staged_stems(fs, staging)

        # What happens to each stem folder, in the order of the sinks; None clears it.
        steps: dict[tuple[str, str], list[tuple[int, list[str] | None]]] = {}
        present: dict[str, set[str]] = {}
        for i, (name, target) in enumerate(sinks):
            path, stems = target.path.rstrip("/"), staged.get(i, {})
            stale = set(sources[name].stems_read) - set(stems) if target.clear_stale and target.mode == OVERWRITE else ()
            for stem in [*sorted(stems), *sorted(stale)]:
                steps.setdefault((path, stem), []).append((i, stems.get(stem)))
            if (stems or stale) and path not in present:
                fs.mkdirs(path)
                # One listing tells which stem folders exist already.
                present[path] = {e.name for e in fs.list(path) if e.is_dir}

        def publish(item) -> list[Written]:
            (path, stem), changes = item
            there, done = stem in present[path], []
            for i, parts in changes:
                if parts:
                    label = "-".join(filter(None, (tag, f"sink{i}"))) + "-" if tag or len(changes) > 1 else ""
                    done.append(_publish(fs, replaced, i, targets[i], stem, parts, label, there))
                elif there:
                    replaced.take(i, targets[i], stem, f"{path}/{stem}")
                    done.append(Written(targets[i].path, stem, targets[i].status, "cleared"))
                there = bool(parts)
            return done

        # Moves are metadata operations; folders are filled concurrently.
        with ThreadPoolExecutor(max_workers=LOCAL_PUBLISH_THREADS if fs.is_local else PUBLISH_THREADS) as pool:
            return [w for done in pool.map(publish, steps.items()) for w in done]
    finally:
        if fs.exists(staging):
            fs.delete(staging)


def write_targets(
    spark: SparkSession,
    frames: Sequence[DataFrame],
    targets: Sequence[Target],
    stems_read: Iterable[str] = (),
    tag: str | None = None,
    validated: bool = True,
) -> list[Written]:
    """Write the frames of one source to all of its targets, in order (see `write_sinks`)."""
    source = Routable(list(frames), list(stems_read), validated)
    return write_sinks(spark, {"": source}, [("", target) for target in targets], tag)
