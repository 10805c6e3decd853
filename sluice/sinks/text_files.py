"""Write text files of given names on file systems that every task reaches by a path.

Spark's writers name their files themselves. On a local or mounted file system
they also start a process for each file to set its permissions, which takes
longer than writing a small file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pa_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "_parts"
# The name that Spark gives to a folder for a missing value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition(column: str, value: object) -> str:
    """The name of the folder that Spark's partitioned writes make for a value."""
    if value is None or value == "":
        return f"{column}={NO_VALUE}"
    return f"{column}=" + re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", str(value))


def write_text_files(df: DataFrame, keys: Sequence[str], text: str, root: str, place: Callable[..., str], order: Sequence[str] = ()) -> None:
    """Write the lines in `text` of each combination of `keys` to the file `<root>/<place(*keys)>`.

    `root` is a full URI. Lines are sorted by `order`; a null is an empty line.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pa_fs.FileSystem.from_uri(root)
        fs.create_dir(f"{base}/{PARTS}")
        current, part, out = None, None, None
        folders: set[str] = set()

        def finish() -> None:
            # A file gets its name when it is whole, so a repeated task only replaces it.
            out.close()
            target = f"{base}/{place(*current)}"
            folder = target.rpartition("/")[0]
            if folder not in folders:
                fs.create_dir(folder)
                folders.add(folder)
            fs.move(part, target)

        for batch in batches:
            for key, lines in _runs(batch, len(keys)):
                if key != current:
                    if out is not None:
                        finish()
                    current, part = key, f"{base}/{PARTS}/{uuid.uuid4().hex}"
                    out = fs.open_output_stream(part)
                out.write(lines)
        if out is not None:
            finish()
        yield from ()

    line = F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n"))
    rows = df.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, line.alias("line"))
    rows.mapInArrow(write, "done boolean").count()


def _runs(batch: pa.RecordBatch, n_keys: int) -> Iterator[tuple[tuple, pa.Buffer]]:
    """Each stretch of rows with equal keys, which stand in the first columns, with the bytes of its lines."""
    if not batch.num_rows:
        return
    starts = [0]
    if batch.num_rows > 1:
        # Equal keys are adjacent, so run lengths of each column give every change.
        ends = {int(e) for c in batch.columns[:n_keys] for e in pc.run_end_encode(c).run_ends.to_numpy()[:-1]}
        starts += sorted(ends)
    lines = batch.column(n_keys).cast(pa.large_binary())
    # Arrow keeps the texts of a column one behind the other, as they stand in the file.
    _, offsets, data = lines.buffers()
    at = np.frombuffer(offsets, np.int64)[lines.offset :]
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(c[start].as_py() for c in batch.columns[:n_keys]), data.slice(int(at[start]), int(at[end] - at[start]))
