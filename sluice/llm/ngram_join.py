"""Near duplicates: documents whose word shingles have a Jaccard similarity of at least 0.75.

1. Every text becomes its set of distinct 5-word shingles, hashed to 64 bits.
   Documents with equal sets form one class, compared once.
2. Classes meet in tiles: one tile for each shared shingle among their 16
   smallest hashes and each size band. Similar sets differ in size by a
   factor of 4/3 at most, so they lie in the same band or the next. If two
   sets are similar, each further element of their ordered union is shared
   with a chance of 3/4, so a link is missed with a chance below 4^-16.
3. In a tile, a bitmap signature per class bounds the overlap from above: a
   bit that differs stands for at least one element that only one set has.
   Pairs that pass form blocks, which hold every true link.
4. The sets of a block's classes are compared exactly, by intersecting sorted
   arrays.

Tiles have a bounded number of members: a larger one is cut into parts, and
every two parts meet. Only links that connect something new leave a tile, so
a group of near copies gives as many rows as members, not as many as pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.components import components
from sluice.llm.tables import pick, saved
from sluice.llm.words import joined, shingle_sets, slices

SHINGLE_WORDS = 5
PERCENT = 75
KEYS = 16
TILE_MEMBERS = 1024
#: Content of the members of one part of a tile; a single larger member is a part by itself.
PART_BYTES = 16 << 20
SLICE_BYTES = 1 << 20


def signature(shingles: np.ndarray) -> bytes:
    """A bitmap with two to four bits per element; each element flips one bit.

    The exclusive or of two signatures has at most one bit for each element
    that only one of the sets has. A larger signature folds onto a smaller one.
    """
    width = 64 << max(0, int(2 * len(shingles) - 1).bit_length() - 6)
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _folded(signatures: list[bytes]) -> np.ndarray:
    """Signatures as rows of one matrix, folded to the width of the smallest."""
    width = min(map(len, signatures)) // 8
    return np.array([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width), axis=0) for s in signatures])


def new_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (member, earlier member) that connect all similar members of a tile.

    `similar(i, others)` tells which of the others are similar to i. Members
    already reached are not compared again, so a group in which all resemble
    the first takes one comparison each.
    """
    links, left, reached = [], np.arange(count), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        if len(left):
            near = similar(at, left)
            links += [(int(x), int(at)) for x in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _close(sizes: np.ndarray, i: int, others: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Whether 100 * shared >= PERCENT * union, where `apart` elements lie in one of the two sets only."""
    both = sizes[i] + sizes[others]
    return 100 * (both - apart) >= PERCENT * (both + apart)


def _bitmap_links(sizes: np.ndarray, signatures: list[bytes]) -> list[tuple[int, int]]:
    bits = _folded(signatures)
    return new_links(len(sizes), lambda i, others: _close(sizes, i, others, np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)))


def _exact_links(sizes: np.ndarray, sets: list[bytes]) -> list[tuple[int, int]]:
    arrays = [np.frombuffer(s, np.uint64) for s in sets]

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        out = _close(sizes, i, others, np.abs(sizes[i] - sizes[others]))
        for k in np.flatnonzero(out):
            other = arrays[others[k]]
            small, large = (arrays[i], other) if len(arrays[i]) < len(other) else (other, arrays[i])
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared = int((large[at] == small).sum())
            out[k] = 100 * shared >= PERCENT * (len(small) + len(large) - shared)
        return out

    return new_links(len(sizes), similar)


def _tile_links(find: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of tiles that come as rows with a list `members` of `node, size, content`."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, a, b = batch.column("members"), [], []
            at, held = members.offsets.to_numpy(), members.flatten()
            nodes, sizes, content = held.field("node").to_numpy(), held.field("size").to_numpy(), held.field("content")
            base = at[0]
            for start, end in zip(at[:-1] - base, at[1:] - base):
                own = nodes[start:end]
                for x, y in find(sizes[start:end], content.slice(start, end - start).to_pylist()):
                    a.append(own[x])
                    b.append(own[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def tile_links(rows: DataFrame, key: list[str], find: Callable, label: str) -> DataFrame:
    """Links `a, b` within groups of equal `key` columns among rows of `node, size, content`.

    `find(sizes, contents)` gives the links within one tile. A group of more
    than TILE_MEMBERS rows, or of more than PART_BYTES, is cut into parts by a
    hash of the node, and each two parts form a tile.
    """
    parts = F.ceil(F.greatest(F.col("count") / TILE_MEMBERS, F.col("bytes") / PART_BYTES)).cast("int")
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("count"), F.sum(F.octet_length("content")).alias("bytes")).filter("count > 1").withColumn("parts", parts).drop("bytes")
    own = F.pmod(F.xxhash64("node", "size"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("own"))))
    placed = rows.join(counts, key).withColumn("own", own).withColumn("other", other)
    tiles = placed.groupBy(*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    members = tiles.agg(F.collect_list(F.struct("node", "size", "content")).alias("members")).filter("size(members) > 1").select("members")
    return saved(members.mapInArrow(_tile_links(find), "a long, b long").filter("a <> b").distinct(), label)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`id, size, digest, keys, content` of each text: its set's size, identity, smallest hashes and signature."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            sets = shingle_sets(part.column("text"), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([s[:KEYS].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([signature(s) if len(s) else b"" for s in sets], pa.binary()),
                ],
                ["id", "size", "digest", "keys", "content"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            sets = shingle_sets(part.column("text"), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), part.column("block"), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "block", "size", "content"],
            )


def _band(size: Column) -> Column:
    return F.floor(F.log(100 / PERCENT, size)).cast("int")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>, n_shingles, component_id` of each document.

    The component is the smallest id reachable by links, the document's own
    included. A document without words links with nothing, nor does one
    without an id, whose component is null unless its set equals that of a
    document with an id. Documents that share an id are one node.
    """
    texts = pick(docs, id_col, text_col).toDF("id", "text")
    described = saved(texts.mapInArrow(_described, "id long, size long, digest binary, keys array<long>, content binary"), "shingles")
    worded = described.filter("size > 0")
    classes = saved(worded.groupBy("digest").agg(F.min("id").alias("node"), F.min(F.struct("size", "keys", "content")).alias("held")).select("digest", "node", "held.*"), "shingle-classes")

    named = classes.filter("node is not null")
    keyed = named.select("node", "size", F.explode("keys").alias("shingle"))
    bands = F.explode(F.array(_band(F.col("size")), _band(F.col("size")) + 1))
    keyed = keyed.withColumn("band", bands)
    shared = keyed.groupBy("shingle", "band").count().filter("count > 1").select("shingle", "band")
    meeting = keyed.join(shared, ["shingle", "band"]).join(named.select("node", "size", "content"), ["node", "size"])
    maybe = tile_links(meeting, ["shingle", "band"], _bitmap_links, "shingle-maybe")

    blocks = saved(components(maybe).select("node", F.col("component").alias("block")), "shingle-blocks")
    members = texts.join(blocks, F.col("id") == F.col("node")).select("node", "block", "text")
    sets = members.mapInArrow(_full_sets, "node long, block long, size long, content binary").filter("size > 0")
    links = tile_links(saved(sets, "shingle-sets"), ["block"], _exact_links, "shingle-links")

    found = saved(components(links), "shingle-components")
    roots = saved(classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("root")), "shingle-roots")
    linked = worded.join(roots, "digest").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("root").alias("component_id"))
    alone = described.filter("size = 0").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.col("id").alias("component_id"))
    return linked.unionByName(alone)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without those whose group has a smaller id. Documents without an id stay."""
    names = docs.columns
    gone = near_duplicates(docs, id_col, text_col).filter(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("gone")).distinct()
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    kept = rows.join(saved(gone, "shingle-gone"), F.col(f"c{names.index(id_col)}") == F.col("gone"), "left_anti")
    return kept.toDF(*names)


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """Each document's number of distinct 5-word shingles and its group of near duplicates."""
    return near_duplicates(load(spark, tables_dir, "documents"))
