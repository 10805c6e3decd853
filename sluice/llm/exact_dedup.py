"""Exact duplicates of whole texts by progressive refinement.

Texts are grouped by length. Those that share theirs are grouped by length and
a hash of their first characters, and only texts that share both are compared
by the SHA-256 of the whole. Each step drops the texts that it tells apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick, saved

PREFIX_CHARS = 256


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digests: bool = False, marks: bool = False) -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns `<id_col>, keep_id, group_size, kept, digest`. Of equal texts, the
    row with the largest id stays; of rows that share that id too, exactly one
    has `kept`. A null text counts as empty; a null id is smaller than any
    other. `digest` is null for texts that were told apart without reading
    them in full, unless `digests` asks for it everywhere. With `marks`, a
    column `mark` holds a 64-bit hash of each text that was read in full.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = pick(docs, id_col, text_col).toDF("id", "text").select("id", F.octet_length(text).alias("length"), text.alias("text"))
    start = F.substring("text", 1, PREFIX_CHARS).alias("start")
    lengths = _shared(rows, ["length"], "copy-lengths")
    heads = rows.select("length", start).join(lengths, "length", "left_semi").select("length", F.xxhash64("start").alias("head"))
    heads = _shared(heads, ["length", "head"], "copy-heads")

    rows = rows.withColumn("head", F.xxhash64(start))
    digest = F.sha2(F.col("text"), 256).alias("digest")
    mark = [F.xxhash64("text").alias("mark")] if marks else []
    hashed = saved(rows.join(heads, ["length", "head"], "left_semi").select("id", F.monotonically_increasing_id().alias("row"), digest, *mark), "copy-digests")
    groups = hashed.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    copies = hashed.join(groups, "digest").select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "digest",
        *(["mark"] if marks else []),
    )
    # Digests come before the join, so that it moves no text.
    rest = rows.select("id", "length", "head", digest if digests else F.lit(None).cast("string").alias("digest"))
    single = rest.join(heads, ["length", "head"], "left_anti").select(
        F.col("id").alias(id_col),
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "digest",
        *([F.lit(None).cast("long").alias("mark")] if marks else []),
    )
    return copies.unionByName(single)


def _shared(rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    """The keys that several rows have."""
    return saved(rows.groupBy(*keys).count().filter("count > 1").select(*keys), label)


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; of wholly equal rows one stays.

    Rows that go are known by id and a hash of their text. Only where an id
    repeats with the same text are rows compared with each other.
    """
    names = docs.columns
    mark = F.xxhash64(F.coalesce(F.col(f"c{names.index(text_col)}"), F.lit("")))
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumns({"id": F.col(f"c{names.index(id_col)}"), "mark": mark})
    found = find_copies(docs, id_col, text_col, marks=True).filter("not kept").toDF("gone_id", "keep_id", "group_size", "kept", "digest", "gone_mark")
    gone = saved(found.groupBy("gone_id", "gone_mark").agg(F.max(F.col("keep_id").eqNullSafe(F.col("gone_id"))).alias("repeated")), "copies-gone")
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("mark") == F.col("gone_mark"))
    stay = rows.join(gone, same, "left_anti")
    if not gone.filter("repeated").isEmpty():
        stay = stay.unionByName(rows.join(gone.filter("repeated"), same, "left_semi").dropDuplicates(["id", "mark"]))
    return stay.select(*[F.col(f"c{i}") for i in range(len(names))]).toDF(*names)


def document_copies(spark, tables_dir: str) -> DataFrame:
    """Which documents repeat another's whole text, and the SHA-256 of every text."""
    found = find_copies(load(spark, tables_dir, "documents"), digests=True)
    return found.withColumnRenamed("digest", "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
