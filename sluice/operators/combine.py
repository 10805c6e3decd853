"""Combine frames: concurrent per-frame planning and one balanced union.

Frames typed per file (schema scope FILE) come in dozens. Building each
frame's projections and chaining dozens of unions are driver-side planning
work, so the projections are built concurrently (Spark's session is
thread-safe) and the union is a balanced tree instead of a long chain.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame

PLAN_THREADS = 8

A = TypeVar("A")


def map_frames(fn: Callable[[A], DataFrame], items: Sequence[A]) -> list[DataFrame]:
    """`[fn(x) for x in items]`, planned on up to PLAN_THREADS driver threads."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(PLAN_THREADS, len(items))) as pool:
        return list(pool.map(fn, items))


def union_all(frames: Sequence[DataFrame], allow_missing_columns: bool = False) -> DataFrame | None:
    """UNION ALL by column name of any number of frames; None for no frames."""
    level = list(frames)
    if not level:
        return None
    while len(level) > 1:
        pairs = [(level[i], level[i + 1]) for i in range(0, len(level) - 1, 2)]
        merged = map_frames(lambda p: p[0].unionByName(p[1], allowMissingColumns=allow_missing_columns), pairs)
        level = merged + ([level[-1]] if len(level) % 2 else [])
    return level[0]
