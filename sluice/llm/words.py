"""Whole texts as arrays of word hashes, a few megabytes of text at a time.

A word is a run of anything but ASCII white space; A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about `limit` bytes; a longer text comes alone.

    Memory of earlier batches goes back to the system first.
    """
    pa.default_memory_pool().release_unused()
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words as they are written, and the offsets at which each text's words begin (one more than texts).

    A null text has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    words = split.flatten()
    # An empty text is split into one empty word.
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        words = words.filter(pa.array(~np.repeat(empty, counts)))
        counts[empty] = 0
    return words, np.concatenate([[0], np.cumsum(counts)])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the offsets at which each text's words begin (one more than texts).

    A null text has no words.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    split = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
    words = split.flatten().dictionary_encode()
    known = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = known[words.indices.to_numpy(zero_copy_only=False)]
    if empty.any():
        hashes = hashes[~np.repeat(empty, counts)]
        counts[empty] = 0
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of a multiply-xorshift hash)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def joined(first: np.ndarray, *rest: np.ndarray) -> np.ndarray:
    """One hash for each row of equally long columns of hashes; order counts."""
    out = mix(first + np.uint64(1 + len(rest)))
    for column in rest:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of `size` words, as a sorted array of hashes.

    A text with fewer words has its whole sequence as the only element; a text
    without words has none.
    """
    words, at = word_hashes(texts)
    runs = joined(*[words[i : len(words) - size + 1 + i] for i in range(size)]) if len(words) >= size else words[:0]
    sets = []
    for start, end in zip(at[:-1], at[1:]):
        if end - start >= size:
            sets.append(np.unique(runs[start : end - size + 1]))
        elif end > start:
            sets.append(joined(*words[start:end].reshape(-1, 1)))
        else:
            sets.append(words[:0])
    return sets
