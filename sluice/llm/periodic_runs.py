"""Periodic runs: stretches of a text in which the same words come again and again.

A run of period q is a stretch whose words equal those q places on. If it is
at least 12 words and 2q long, its first part, without the last q words, has
a least length that q alone decides: 6 words, and q from there on. So:

1. Runs of k words are numbered, equal ones alike, for k = 6, 12, 24 and so
   on, until none occurs twice. Longer ones are made of two shorter ones.
2. Places of the same text with equal runs of k words are seeds. Their
   distance is the period; each k serves the periods from k to 2k - 1.
3. A seed grows in both directions as far as the words agree. For each
   distance, the furthest place reached so far is kept, and seeds before it
   are left out, since they lie in a stretch that is known.

A place whose run of k words comes again within k/2 words starts no seeds:
that text repeats with a smaller period, and a run of period q has another
place to start from. This keeps the number of seeds near the number of words
also where one word fills a page.

All texts of a slice are searched at once, as one sequence in which words of
different texts differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import pick
from sluice.llm.words import slices, split_words

SHORTEST_RUN = 12
SEED_WORDS = SHORTEST_RUN // 2
SLICE_BYTES = 1 << 20


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A number for each distinct key that occurs more than once, -1 for the others."""
    codes = pd.factorize(keys)[0]
    return np.where(np.bincount(codes)[codes] > 1, codes, -1) if len(codes) else codes


def _grams(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Numbers of the runs of 1, 2, 3, 6, 12, ... words that begin at each place, as far as any occurs twice."""
    levels = [(1, _numbered(words))]
    while (levels[-1][1] >= 0).any():
        length, last = levels[-1]
        # Three words are two and one more; all others are two equal halves.
        more, tail = levels[0] if length == 2 else levels[-1]
        alive = np.flatnonzero((last[:-length] >= 0) & (tail[length:] >= 0))
        longer = np.full(len(words), -1)
        longer[alive] = _numbered(last[alive] * len(words) + tail[alive + length])
        levels.append((length + more, longer))
    return levels[:-1]


def _agreeing(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words agree from places a < b on, or in front of them with `back`."""
    found = np.zeros(len(a), np.int64)
    for length, grams in reversed(levels):
        x, y = (a - found - length, b - found - length) if back else (a + found, b + found)
        inside = (x >= 0) & (y < len(grams))
        left, right = grams[np.where(inside, x, 0)], grams[np.where(inside, y, 0)]
        found += length * (inside & (left >= 0) & (left == right))
    return found


def _seeds(length: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Periods and places of seeds with runs of `length` words, by period and place."""
    size = len(grams)
    alive = np.flatnonzero(grams >= 0)
    at = alive[np.argsort(grams[alive], kind="stable")]
    # Equal runs lie together, by place; different ones are further apart than any period.
    line = grams[at] * 2 * size + at
    start = np.searchsorted(line, line + (1 if length == SEED_WORDS else length))
    stop = np.searchsorted(line, line + 2 * length)
    if length > SEED_WORDS:
        stop = np.where(np.diff(line, append=line[-1:] + 2 * size) <= length // 2, start, stop)
    many = np.maximum(stop - start, 0)
    first = np.repeat(at, many)
    second = at[np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())]
    order = np.lexsort((first, second - first))
    return (second - first)[order], first[order]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, by start and period.

    `words` are numbers, equal for equal words. The period is the smallest
    one, and no neighbouring word can extend a run.
    """
    levels, found = _grams(words), [np.empty((0, 3), np.int64)]
    for length, grams in levels:
        if length < SEED_WORDS or 2 * length > len(words):
            continue
        period, at = _seeds(length, grams)
        # Of seeds in neighbouring places the first one is enough.
        heads = np.ones(len(at), bool)
        heads[1:] = (np.diff(period) != 0) | (np.diff(at) != 1)
        period, at = period[heads], at[heads]
        reached = at + _agreeing(levels, at, at + period, back=False)
        lane = period * 2 * len(words)
        furthest = np.maximum.accumulate(lane + reached)
        new = np.ones(len(at), bool)
        new[1:] = (lane + at)[1:] > furthest[:-1]
        period, at, reached = period[new], at[new], reached[new]
        start = at - _agreeing(levels, at, at + period, back=True)
        span = reached + period - start
        long = span >= np.maximum(SHORTEST_RUN, 2 * period)
        found.append(np.stack([start, span, period], axis=1)[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch at a multiple of its period is no run of its own.
    other = np.ones(len(runs), bool)
    other[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[other]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`id, n_words, runs, collapsed` of each text."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words, at = split_words(part.column("text"))
            coded = words.dictionary_encode()
            own = np.repeat(np.arange(len(at) - 1), np.diff(at)) * (len(coded.dictionary) + 1)
            runs = find_runs(own + coded.indices.to_numpy(zero_copy_only=False))
            start, span, period = runs.T
            # Words from a run's first repetition to its end go.
            marks = np.zeros(len(words) + 1, np.int64)
            np.add.at(marks, start + period, 1)
            np.add.at(marks, start + span, -1)
            kept = np.cumsum(marks)[:-1] == 0
            kept_at = np.concatenate([[0], np.cumsum(kept)])[at]
            left = pa.ListArray.from_arrays(pa.array(kept_at, pa.int32()), words.filter(pa.array(kept)))
            run_at = np.searchsorted(start, at)
            of = np.searchsorted(at, start, side="right") - 1
            fields = [pa.array(start - at[of]), pa.array(span), pa.array(period)]
            lists = pa.ListArray.from_arrays(pa.array(run_at, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.record_batch([part.column("id"), pa.array(np.diff(at)), lists, pc.binary_join(left, " ")], ["id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>, n_words, runs, collapsed` of each document's whole text.

    `runs` lists `start, length, period` in words, by start and period.
    `collapsed` is the text without what runs repeat: each run's first period
    stays, and one space stands between words. Words are parted by ASCII
    white space and compared as they are. A null or empty text has no runs
    and collapses to ''.
    """
    rows = pick(docs, id_col, text_col).toDF("id", "text")
    kind = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(_searched, kind).withColumnRenamed("id", id_col)


def run_summary(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Of each result of `periodic_runs`: how many runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller
    period. Without runs its fields are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = best["length"], -best["col2"], -best["col3"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
