"""Fill-in-middle texts: a document cut in two places and put together in another order.

Each document is cut into prefix, middle and suffix at places that a hash of
its id draws, and its parts are written with markers in front of them, the
middle last. A model that learns from such texts can fill gaps.

A cut is given in units (characters or words) and needed in bytes. A text is
divided into blocks of equal size, and a Fenwick tree holds how many units and
characters begin in each. Going down the tree finds the block of a cut in as
many steps as its number of blocks has binary digits; only that block is
searched for the exact place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick
from sluice.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
CHARACTERS, WORDS = "characters", "words"
BLOCK_BYTES = 1024
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


class BlockTree:
    """Finds where a unit of a text begins, through counts of its blocks."""

    def __init__(self, text: bytes, unit: str):
        data = np.frombuffer(text, np.uint8)
        self.size = len(data)
        self.chars = (data & 0xC0) != 0x80
        self.units = self.chars if unit == CHARACTERS else _word_starts(data)
        blocks = np.arange(0, self.size, BLOCK_BYTES)
        tree = np.stack([np.add.reduceat(x, blocks, dtype=np.int64) for x in (self.units, self.chars)], axis=1)
        # Each node takes in the one that ends half its span earlier.
        step = 1
        while 2 * step <= len(tree):
            tree[2 * step - 1 :: 2 * step] += tree[step - 1 :: 2 * step][: len(tree) // (2 * step)]
            step *= 2
        self.tree = tree.tolist()

    def place(self, unit: int) -> tuple[int, int]:
        """Bytes and characters in front of a unit, counted from 0; all of them from the last unit's end on."""
        block = units = chars = 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if block + step <= len(self.tree) and units + self.tree[block + step - 1][0] <= unit:
                more_units, more_chars = self.tree[block + step - 1]
                block, units, chars = block + step, units + more_units, chars + more_chars
            step >>= 1
        start = block * BLOCK_BYTES
        if start >= self.size:
            return self.size, chars
        within = int(np.flatnonzero(self.units[start : start + BLOCK_BYTES])[unit - units])
        return start + within, chars + int(np.count_nonzero(self.chars[start : start + within]))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of each word; white space belongs to the word before it, or to the first one."""
    space = SPACES[data]
    starts = ~space & np.concatenate([[True], space[:-1]])
    first = np.flatnonzero(starts)[:1]
    starts[first] = False
    starts[:1] = len(first) > 0
    return starts


def _arranged(text: bytes, unit: str, draws: tuple[int, ...], plain_percent: int, suffix_first_percent: int) -> tuple:
    """Units, form, characters of prefix and middle, and the output of one text."""
    tree = BlockTree(text, unit) if text else None
    n = int(np.count_nonzero(tree.units)) if tree else 0
    if not text or draws[2] % 100 >= 100 - plain_percent or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    (first, before), (second, both) = (tree.place(k) for k in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = PREFIX.encode() + text[:first], MIDDLE.encode() + text[first:second], SUFFIX.encode() + text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, SUFFIX_FIRST, before, both - before, suffix + prefix + middle
    return n, PREFIX_FIRST, before, both - before, prefix + suffix + middle


def fill_in_middle(
    docs: DataFrame,
    unit: str = CHARACTERS,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    seed: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """`<id_col>, n, form, prefix_chars, middle_chars, output` of each document's whole text.

    `n` counts the text's units. The form is `psm` (prefix, suffix, middle),
    `spm` (suffix first) or `plain`, the text as it is. Plain are
    `plain_percent` of the documents, empty and null texts, and those that
    hold a marker already; their two lengths are null. The id and the seed
    alone decide, so reruns and repeated rows agree. A null id counts as ''.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(key, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = pick(docs, id_col, text_col).toDF("id", "text").select("id", F.coalesce("text", F.lit("")).alias("text"), *draws)

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                drawn = zip(*[part.column(f"draw{i}").to_pylist() for i in range(4)])
                texts = part.column("text").cast(pa.binary()).to_pylist()
                n, form, before, middle, output = zip(*[_arranged(t, unit, d, plain_percent, suffix_first_percent) for t, d in zip(texts, drawn)])
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.record_batch([part.column("id"), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = f"id {rows.schema['id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(arranged, kind).withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from.

    No part holds a marker, so each marker's first occurrence ends a part.
    """
    def after(text: Column, marker: str) -> Column:
        return F.substr(text, F.char_length(F.substring_index(text, marker, 1)) + len(marker) + 1)

    body, middle = F.substring_index(output, MIDDLE, 1), after(output, MIDDLE)
    prefix_first = F.concat(F.substring_index(after(body, PREFIX), SUFFIX, 1), middle, after(body, SUFFIX))
    suffix_first = F.concat(after(body, PREFIX), middle, F.substring_index(after(body, SUFFIX), PREFIX, 1))
    return F.when(form == PREFIX_FIRST, prefix_first).when(form == SUFFIX_FIRST, suffix_first).otherwise(output)


def document_gaps(spark, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-middle training, with digests of its output and of the text rebuilt from it."""
    made = fill_in_middle(load(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
