"""Mix sources to target weights by repeating documents.

Words are summed per source, each source's repetition rate follows from its
target, and a document is emitted floor(rate) times, plus once more with the
rate's fraction as probability. That draw comes from a hash of the document
and a seed, so reruns agree. Each source uses the seed, of a few, whose draws
bring it nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick, saved

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SEEDS = 16


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """`source, source_size, target` from rows of `source, size`.

    Sources in code point order (null last) take the weights in turn and share
    all words by weight. A target stops at `most` times its source's words;
    what it can't take is shared by weight among the others, until none is
    above. That is target = min(most * size, level * weight) with one level
    for all, found by going through the sources in the order in which they
    fill up. One row per source goes through these windows.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    sources = sources.withColumn("top", F.lit(float(most)) * F.col("source_size"))
    full_at = F.col("top") / F.col("weight")
    before = Window.orderBy(full_at, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("top").over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    first = F.min(F.when(F.col("level") <= full_at, F.struct(full_at.alias("at"), "level"))).over(whole)
    levels = sources.withColumn("level", level).withColumn("level", first["level"])
    target = F.least(F.col("top"), F.coalesce(F.col("level") * F.col("weight"), F.col("top")))
    return levels.select("source", "source_size", target.alias("target"))


def _extra(rate: Column, seed) -> Column:
    """1 if the hash-seeded draw adds a copy, else 0."""
    draw = F.pmod(F.xxhash64(F.lit(seed) if isinstance(seed, int) else seed, "id", "size"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (draw < rate - F.floor(rate)).cast("long")


def plan_mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seeds: int = SEEDS) -> DataFrame:
    """`source, source_size, target, rate, seed` per source, from rows of `id, source, size`."""
    targets = saved(source_targets(sizes, weights, most).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)), "mix-targets")
    rated = sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    taken = [F.sum(F.col("size") * (F.floor("rate") + _extra(F.col("rate"), s))) for s in range(seeds)]
    misses = rated.groupBy("of").agg(F.array(*[F.abs(t - F.first("target")) for t in taken]).alias("misses"))
    best = misses.select("of", (F.array_position("misses", F.array_min("misses")) - 1).cast("int").alias("seed"))
    return saved(targets.join(best, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-plan")


def repeats(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of `id, source, size, ...` with their source's plan and `copies`, the times the mix takes them."""
    joined = rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return joined.withColumn("copies", (F.floor("rate") + _extra(F.col("rate"), F.col("seed"))).cast("int"))


def sized(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`id, source, size` of each document."""
    rows = pick(docs, id_col, source_col, text_col).toDF("id", "source", "text")
    return rows.select("id", "source", word_count(F.col("text")).alias("size"))


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mixed documents: all columns, each row as often as the mix takes it.

    Null texts and sources are allowed (no words; a source of its own). A
    document without words is never emitted by a source that has none.
    """
    names = docs.columns
    plan = plan_mix(saved(sized(docs, id_col, source_col, text_col), "mix-sizes"), weights)
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    at = {c: F.col(f"c{names.index(n)}") for c, n in (("id", id_col), ("source", source_col), ("text", text_col))}
    rows = rows.withColumns({"id": at["id"], "source": at["source"], "size": word_count(at["text"])})
    taken = repeats(rows, plan).filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select(*[F.col(f"c{i}") for i in range(len(names))]).toDF(*names)


def source_mix(spark, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    sizes = saved(sized(load(spark, tables_dir, "documents")), "mix-sizes")
    rows = repeats(sizes, plan_mix(sizes))
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
