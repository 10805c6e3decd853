"""Paths, listings and file stems.

Listing and moving files go through Hadoop's FileSystem of the session, so
any Hadoop-compatible URI works (local, HDFS, object stores). Files of the local
file system, shared mounts included, are listed and moved by the operating
system itself, since one call into the JVM takes longer than a move. Only
metadata passes through the driver; file contents are read and written by tasks.
"""

from __future__ import annotations

import os
import re
import shutil
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def glob_escape(path: str) -> str:
    """Escape Hadoop glob characters so Spark reads the path literally."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def is_data_file_name(name: str) -> bool:
    """Side files such as _SUCCESS and .crc files are not data."""
    return not (name.startswith(".") or name.startswith("_"))


def stem_of(name: str) -> str:
    """File name less its last dot-extension; a name with no dot is its own stem."""
    cut = name.rfind(".")
    return name if cut < 0 else name[:cut]


def stem_column(file_name: Column) -> Column:
    """Spark expression of `stem_of` over a file-name column."""
    extension = F.substring_index(file_name, ".", -1)
    stem = F.substr(file_name, F.lit(1), F.length(file_name) - F.length(extension) - 1)
    return F.when(file_name.contains("."), stem).otherwise(file_name)


def decoded_file_name(encoded: Column) -> Column:
    """Plain file name from the percent-encoded `_metadata.file_name`.

    A literal '+' is not an encoded space, so it is protected before decoding.
    """
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_LISTING_TASKS = "10000"


def share_listing(spark: SparkSession) -> None:
    """Let a few tasks per core list the files of a scan, unless the session sets their number.

    By default Spark starts a task for each path, up to 10,000 of them, and
    each takes longer to start than to list hundreds of files.
    """
    if spark.conf.get(LISTING_TASKS) == DEFAULT_LISTING_TASKS:
        spark.conf.set(LISTING_TASKS, str(max(32, 4 * spark.sparkContext.defaultParallelism)))


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool


class FileSystem:
    """Thin access to the file system of one path scheme."""

    is_local = False

    def __new__(cls, spark: SparkSession, path: str):
        if cls is FileSystem and _hadoop_file_system(spark, path).getUri().getScheme() == "file":
            return super().__new__(_LocalFileSystem)
        return super().__new__(cls)

    def __init__(self, spark: SparkSession, path: str):
        self._fs = _hadoop_file_system(spark, path)
        # Looked up once: finding a class by its name takes milliseconds.
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        return bool(self._fs.getFileStatus(self._path(path)).isDirectory())

    def list(self, path: str) -> list[Entry]:
        entries = []
        for status in self._fs.listStatus(self._path(path)):
            full = str(status.getPath().toString())
            entries.append(Entry(full, full.rstrip("/").rsplit("/", 1)[-1], bool(status.isDirectory())))
        return entries

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create_empty(self, path: str) -> None:
        self._fs.create(self._path(path), False).close()

    def delete(self, path: str) -> bool:
        """Remove a file or folder tree; False when nothing was there."""
        return bool(self._fs.delete(self._path(path), True))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def uri(self) -> str:
        """Scheme and authority that name this file system."""
        return str(self._fs.getUri().toString())

    def qualify(self, path: str) -> str:
        return str(self._fs.makeQualified(self._path(path)).toString())

    def full_uri(self, path: str) -> str:
        """The path as an encoded URI that names an authority, if only an empty one."""
        return re.sub(r"^(\w+):/(?!/)", r"\1:///", str(self._fs.makeQualified(self._path(path)).toUri().toString()))


def _hadoop_file_system(spark: SparkSession, path: str):
    context = spark.sparkContext
    return context._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(context._jsc.hadoopConfiguration())


def local_path(path: str) -> str:
    """A path or `file:` URI as the operating system takes it."""
    return os.path.abspath(re.sub(r"^file:(//(?=/))?", "", path))


def _checksum(path: str) -> str:
    """Where Hadoop keeps a local file's checksum."""
    folder, name = os.path.split(path)
    return f"{folder}/.{name}.crc"


class _LocalFileSystem(FileSystem):
    """Files of the local file system; each one's checksum file is hidden and moves with it."""

    is_local = True

    def exists(self, path: str) -> bool:
        return os.path.exists(local_path(path))

    def is_dir(self, path: str) -> bool:
        return os.path.isdir(local_path(path))

    def list(self, path: str) -> list[Entry]:
        with os.scandir(local_path(path)) as found:
            return [Entry(f"file:{e.path}", e.name, e.is_dir()) for e in found if not (e.name.startswith(".") and e.name.endswith(".crc"))]

    def mkdirs(self, path: str) -> None:
        os.makedirs(local_path(path), exist_ok=True)

    def create_empty(self, path: str) -> None:
        with open(local_path(path), "x"):
            pass

    def rename(self, src: str, dst: str) -> None:
        old, new = local_path(src), local_path(dst)
        if os.path.lexists(new):
            raise OSError(f"could not move {src} to {dst}, which exists")
        try:
            os.rename(old, new)
        except OSError:
            # The folder above is missing, or is on another device.
            os.makedirs(os.path.dirname(new), exist_ok=True)
            shutil.move(old, new)
        if os.path.exists(_checksum(old)):
            shutil.move(_checksum(old), _checksum(new))


class FolderFiles(list):
    """The sorted data files of a folder, which a scan finds by the folder's path alone."""

    def __init__(self, folder: str, files: list[str]):
        super().__init__(sorted(files))
        self.folder = folder


def load_files(reader: DataFrameReader, fmt: str, files: list[str]) -> DataFrame:
    """The scan of `files` in a Spark format.

    Spark checks each path that it is given on its own, so a whole folder is
    given as one path. Its subfolders are neither read nor taken for partitions.
    """
    if not isinstance(files, FolderFiles):
        return reader.format(fmt).load([glob_escape(f) for f in files])
    found = reader.option("recursiveFileLookup", True).format(fmt).load(glob_escape(files.folder))
    # These conditions concern the file alone, so Spark leaves other files out of the scan.
    path, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    inside = F.length(path) - F.length(name) == F.lit(len(encoded_path(found.sparkSession, files.folder)) + 1)
    return found.filter(inside & ~name.startswith("_") & ~name.startswith("."))


def encoded_path(spark: SparkSession, path: str) -> str:
    """A full path as `_metadata.file_path` has it."""
    return str(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).toUri().toString())


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files a source path stands for.

    A file is read alone. A folder gives its regular files directly inside,
    whatever their extension; names starting with '.' or '_' and subfolders
    are skipped. A missing path is an error.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"source path {path} does not exist")
    if not fs.is_dir(path):
        return [fs.qualify(path)]
    files = [e.path for e in fs.list(path) if not e.is_dir and is_data_file_name(e.name)]
    return FolderFiles(fs.qualify(path), files) if files else []


def join(base: str | None, path: str) -> str:
    """Resolve a document path against a base folder; absolute paths and URIs stay."""
    if base is None or path.startswith("/") or re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path):
        return path
    return base.rstrip("/") + "/" + path
