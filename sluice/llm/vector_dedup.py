"""Near-duplicate vectors by cosine, through an inverted multi-index.

Vectors are cut in two halves, and each half has its own codebook. A pair of
codes is a cell of a grid, so two small codebooks make many cells. A vector
lies in the cell of its nearest codes and visits the nearest other cells, in
the order of its summed distances to both codes, going through the two sorted
lists at once. How many cells it visits is measured: sample vectors are
compared with all others and with made-up neighbours at the least cosine, and
the visits go on until they reach the target share of both. The neighbours
make the measure hold where links are rare. Every pair that meets in a cell is
then checked exactly, in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.components import components
from sluice.llm.tables import pick, saved

LEAST_COSINE = 0.9
TARGET_RECALL = 0.99
#: Rows on which the codebooks are fitted, and rows compared with all others to set the number of visits, at most.
FIT_ROWS = 10_000
QUERY_ROWS = 500
CELL_ROWS = 200
MOST_CODES = 512
TILE_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves."""

    first: np.ndarray
    second: np.ndarray

    @property
    def codes(self) -> int:
        return len(self.second)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves to their codes."""
        cut = self.first.shape[1]
        return tuple(
            (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1) for half, book in ((vectors[:, :cut], self.first), (vectors[:, cut:], self.second))
        )

    def visits(self, vectors: np.ndarray, cells: int) -> np.ndarray:
        """The nearest cells of each vector, nearest first."""
        out = np.empty((len(vectors), min(cells, len(self.first) * self.codes)), np.int32)
        for row, near, far in zip(out, *self.distances(vectors)):
            rows, columns = np.argsort(near, kind="stable").tolist(), np.argsort(far, kind="stable").tolist()
            near, far = near.tolist(), far.tolist()
            front = [(near[rows[0]] + far[columns[0]], 0, 0)]
            for k in range(len(row)):
                _, i, j = heapq.heappop(front)
                row[k] = rows[i] * self.codes + columns[j]
                if j + 1 < len(columns):
                    heapq.heappush(front, (near[rows[i]] + far[columns[j + 1]], i, j + 1))
                if j == 0 and i + 1 < len(rows):
                    heapq.heappush(front, (near[rows[i + 1]] + far[columns[0]], i + 1, 0))
        return out


def codebook(rows: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of k-means, started on rows spread over the sample."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def _unit_rows(df: DataFrame) -> DataFrame:
    """`id, unit` of the vectors that can link, in double precision and at length one."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    good = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Scaling by the largest component first keeps the squares in range.
    top = F.array_max(F.transform("wide", F.abs))
    scaled = F.transform("wide", lambda x: x / F.col("top"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    rows = df.filter(F.col("embedding").isNotNull() & good).select("id", wide.alias("wide")).withColumn("top", top).filter("top > 0")
    return rows.withColumn("scaled", scaled).select("id", F.transform("scaled", lambda x: x / norm).alias("unit"))


def _turned(queries: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The queries, each turned towards its direction until their cosine is LEAST_COSINE."""
    aside = directions - (directions * queries).sum(1)[:, None] * queries
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-9)[:, None]
    return LEAST_COSINE * queries + np.sqrt(1 - LEAST_COSINE**2) * aside


def _visits_needed(rows: DataFrame, index: MultiIndex, sample: np.ndarray) -> int:
    """Cells to visit until sample vectors reach TARGET_RECALL of their links, averaged over vectors, and of turned copies.

    The copies are turned in directions that are random in all of space, and
    in ones that are spread like the sample, which may fill a part of it only.
    """
    queries = sample[:QUERY_ROWS]
    order = index.visits(queries, len(index.first) * index.codes)
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(order.shape[1], dtype=np.int32)[None, :], axis=1)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("unit").to_pylist())
            cosine = queries @ vectors.T
            query, row = np.nonzero((cosine >= LEAST_COSINE) & (cosine < 1 - 1e-9))
            cell = index.visits(vectors, 1)[:, 0]
            yield pa.record_batch([pa.array(query, pa.int32()), pa.array(rank[query, cell[row]], pa.int32())], ["query", "rank"])

    draw = np.random.default_rng(0)
    spread = draw.normal(size=(len(queries), len(sample))) @ (sample - sample.mean(axis=0))
    least = 1
    for directions in (draw.normal(size=queries.shape), spread):
        home = index.visits(_turned(queries, directions), 1)
        ranks = np.take_along_axis(rank, home, axis=1)
        least = max(least, int(np.quantile(ranks, TARGET_RECALL, method="higher")) + 1)

    hits = rows.select("unit").mapInArrow(found, "query int, rank int").groupBy("query", "rank").count().toPandas()
    if hits.empty:
        return least
    shares = hits["count"] / hits.groupby("query")["count"].transform("sum")
    reached = shares.groupby(hits["rank"]).sum().sort_index().cumsum() / hits["query"].nunique()
    return max(least, int(reached.index[np.searchsorted(reached.to_numpy(), TARGET_RECALL)]) + 1)


def _tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links and local components of one tile: pairs within a part of a cell's residents, or between it and another part.

    A pair counts in one cell only. Two vectors may visit each other's cells;
    then it counts in the lower one.
    """
    cell, low, high = key
    part = rows["part"].to_numpy()
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    ids, weights, home, units = rows["node"].to_numpy(), rows["copies"].to_numpy(), rows["home"].to_numpy(), _matrix(rows["unit"])
    a, b = np.nonzero(units[left] @ units[right].T >= LEAST_COSINE)
    a, b = left[a], right[b]
    if low == high:
        a, b = a[a < b], b[a < b]
    elif len(a) and home[right[0]] != cell:
        visited = np.zeros((len(rows), len(rows["visited"].iloc[left[0]])), np.int32)
        visited[left] = np.stack(rows["visited"].iloc[left])
        counts = (home[b] > cell) | ~(visited[a] == home[b][:, None]).any(axis=1)
        a, b = a[counts], b[counts]
    links = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            break
    own = links > 0
    return pd.DataFrame({"id": ids[own], "links": links[own].astype(np.int64), "low": least[own]})


def vector_links(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """`<id_col>, n_links, component_id, kept` of each vector.

    Vectors link if their cosine is at least LEAST_COSINE. Null and zero
    vectors, and those with null or non-finite components, link with nothing.
    The component is the smallest id that links reach, and `kept` marks the
    vector with that id. Equal vectors are compared once and counted as often
    as they occur. A vector without an id has no component of its own.
    """
    rows = pick(vectors, id_col, vector_col).toDF("id", "embedding")
    units = saved(_unit_rows(rows), "vector-units")
    size = F.size("unit")
    classes = saved(units.groupBy("unit").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).filter("node is not null"), "vector-classes")
    links, edges = [], []
    for (width,) in sorted(classes.select(size).distinct().collect()):  # vectors of different lengths can't be compared
        found = _class_links(classes.filter(size == width))
        links.append(found.groupBy("id").agg(F.sum("links").alias("links")))
        edges.append(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    if not links:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    for more, edge in zip(links[1:], edges[1:]):
        links[0], edges[0] = links[0].unionByName(more), edges[0].unionByName(edge)
    joined = classes.join(links[0].withColumnRenamed("id", "node"), "node", "left").join(components(edges[0]), "node", "left")
    told = saved(joined.select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root")), "vector-told")
    linked = units.join(told, "unit").select("id", "n_links", "root")
    alone = rows.join(units.select(F.col("id").alias("linked")).distinct(), F.col("id").eqNullSafe(F.col("linked")), "left_anti")
    every = linked.unionByName(alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("root")))
    return every.select(F.col("id").alias(id_col), "n_links", F.col("root").alias("component_id"), F.col("id").eqNullSafe(F.col("root")).alias("kept"))


def _class_links(classes: DataFrame) -> DataFrame:
    """`id, links, low` of distinct vectors of one length, several rows for those found in several tiles."""
    count = classes.count()
    sample = _matrix([row.unit for row in classes.select("unit", F.xxhash64("node").alias("at")).orderBy("at").limit(FIT_ROWS).collect()])
    cut = max(1, sample.shape[1] // 2)
    codes = int(min(MOST_CODES, max(2, np.sqrt(count / CELL_ROWS))))
    index = MultiIndex(codebook(sample[:, :cut], codes), codebook(sample[:, cut:], codes) if sample.shape[1] > cut else np.zeros((1, 0)))
    cells = _visits_needed(classes, index, sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visited = index.visits(_matrix(batch.column("unit").to_pylist()), cells)
            yield pa.record_batch([*batch.columns, pa.array(list(visited), pa.list_(pa.int32()))], [*batch.schema.names, "visited"])

    placed = saved(classes.select("node", "copies", "unit").mapInArrow(place, "node long, copies long, unit array<double>, visited array<int>"), "vector-cells")
    # Only pairs with a resident count, so visitors of a cell meet its residents and not each other.
    resident = F.col("at") == 0
    met = F.posexplode("visited").alias("at", "cell")
    sizes = placed.select(met).groupBy("cell").agg(F.count_if(resident).alias("residents"), F.count_if(~resident).alias("visitors")).filter("residents > 0")
    parts = sizes.select("cell", *[F.ceil(F.col(c) / TILE_ROWS).cast("int").alias(c) for c in ("residents", "visitors")])
    meeting = placed.select("*", met).withColumns({"home": F.col("visited")[0], "visited": F.when(resident, F.col("visited"))}).join(F.broadcast(parts), "cell")
    own = lambda count: F.pmod(F.xxhash64("node"), F.greatest(count, F.lit(1))).cast("int")
    meeting = meeting.withColumn("part", F.when(resident, own("residents")).otherwise(F.col("residents") + own("visitors")))
    meeting = meeting.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("residents") + F.when(resident, F.col("visitors")).otherwise(0) - 1)))
    meeting = meeting.select("node", "copies", "unit", "visited", "home", "cell", "part", "other")
    tiles = meeting.groupBy("cell", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    return saved(tiles.applyInPandas(_tile, "id long, links long, low long"), "vector-links")


def near_duplicate_vectors(spark, tables_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates and their group."""
    return vector_links(load(spark, tables_dir, "embeddings"))
