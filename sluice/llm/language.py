"""Language identification by fusing evidence with Bayes' rule.

For every row the posterior of a language is proportional to

* the likelihood of its text: byte trigrams, trained on labelled documents;
* the likelihood of the language that the markup declares, given how often
  declarations agree with texts;
* the likelihood of the address suffix in that language;
* the prior of the host, smoothed towards its domain, which is smoothed
  towards all rows.

The last three come from grouped sums of the texts' own posteriors, so no
label is needed where the evidence is fused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick, saved
from sluice.llm.words import slices

UNKNOWN = "und"
TRIGRAMS = 1 << 15
#: Trigrams of one text overlap and repeat, so together they count as this many at most.
MOST_EVIDENCE = 50.0
SLICE_BYTES = 1 << 20
#: Rows that a parent level counts for in its child's prior.
PRIOR_ROWS = 10.0
#: Lower-case letters stay, upper-case ones become lower-case, and other ASCII characters become spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class TextModel:
    """Languages and the log-probability of each trigram in them; the last language is UNKNOWN, with all trigrams alike."""

    languages: list[str]
    weights: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the byte trigrams of each text's words, and the texts' offsets.

    Digits and signs count as spaces, since numbers and addresses tell no language.
    """
    values = [b"  " + t.encode().translate(LETTERS) + b" " for t in texts.fill_null("").to_pylist()]
    data = np.frombuffer(b"".join(values), np.uint8).astype(np.uint32)
    runs = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (runs * np.uint32(2654435761)) >> np.uint32(17), np.cumsum([0] + [len(v) for v in values])


def train_text_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> TextModel:
    """Trigram statistics of all labelled documents.

    Of a label such as `pt-BR` or `EN` the lower-cased first part counts. It
    has two or three letters, which bounds what reaches the driver: one row of
    counts per language. Other labels and nulls are ignored. Without any label
    the model knows no language but UNKNOWN.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                grams, at = _trigrams(part.column("text"))
                labels, code = np.unique(part.column("label").to_pylist(), return_inverse=True)
                of = np.repeat(code, np.diff(at))[: len(grams)]
                counts = np.bincount(of * TRIGRAMS + grams, minlength=len(labels) * TRIGRAMS).reshape(-1, TRIGRAMS)
                for label, own in zip(labels.tolist(), counts):
                    sums[label] = sums.get(label, 0) + own
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.int64()))], ["label", "counts"])

    def total(table: pa.Table) -> pa.Table:
        counts = np.sum([np.asarray(c) for c in table.column("counts").to_pylist()], axis=0)
        return pa.table({"label": [table.column("label")[0].as_py()], "counts": pa.array([counts], pa.list_(pa.int64()))})

    code = F.lower(F.regexp_extract(F.coalesce(F.col("label"), F.lit("")), r"^([A-Za-z]{2,3})(?:[-_].*)?$", 1))
    rows = pick(docs, text_col, label_col).toDF("text", "label").select("text", code.alias("label")).filter("label <> '' and length(text) > 0")
    kind = "label string, counts array<long>"
    found = sorted(rows.mapInArrow(count, kind).groupBy("label").applyInArrow(total, kind).collect())
    counts = np.array([row.counts for row in found], float).reshape(-1, TRIGRAMS) + 0.5
    flat = np.full((1, TRIGRAMS), 1 / TRIGRAMS)
    weights = np.log(np.concatenate([counts / counts.sum(axis=1, keepdims=True), flat]))
    return TextModel([row.label for row in found] + [UNKNOWN], weights.astype(np.float32))


def text_evidence(text: Column, model: TextModel) -> Column:
    """Log-likelihood of a text in each language of the model, least evidence for an empty or null text."""

    @F.arrow_udf("array<float>")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES):
            grams, at = _trigrams(part.column("text"))
            lengths = np.diff(at)
            lengths[-1] -= 2
            sums = np.stack([np.add.reduceat(own[grams], at[:-1], dtype=np.float64) for own in model.weights], axis=1)
            found.append((sums * np.minimum(1, MOST_EVIDENCE / lengths)[:, None]).astype(np.float32))
        flat = np.concatenate([*found, np.empty((0, len(model.languages)), np.float32)])
        return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * len(model.languages), flat.ravel())

    return score(text)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _posterior(*evidence: Column) -> Column:
    """Probabilities from arrays of log-likelihoods."""
    total = evidence[0]
    for more in evidence[1:]:
        total = F.zip_with(total, more, lambda a, b: a + b)
    odds = _named(total, lambda t: F.transform(t, lambda x: F.exp(x - F.array_max(t))))
    return _named(odds, lambda o: F.transform(o, lambda x: x / F.aggregate(o, F.lit(0.0), lambda s, y: s + y)))


def _sums(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Expected rows per language for each value of a key."""
    return rows.groupBy(key).agg(F.array(*[F.sum(F.col("by_text")[i]) for i in range(size)]).alias(f"of_{key}"))


def _others(sums: str) -> Column:
    """A group's sums without the row itself, whose text counts once only."""
    return F.zip_with(sums, "by_text", lambda all_rows, own: F.greatest(all_rows - own, F.lit(0.0)))


def _smoothed(own: Column, parent: Column) -> Column:
    """Shares of `own` counts, drawn towards the parent's shares."""
    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
        return F.zip_with(counts, parent, lambda x, p: (x + PRIOR_ROWS * p) / (total + PRIOR_ROWS))

    return _named(own, shares)


def _likelihood(own: Column, overall: Column) -> Column:
    """log P(value | language), up to a term that all languages share, from smoothed P(language | value)."""
    return F.zip_with(_smoothed(own, overall), overall, lambda x, p: F.ln(x / p))


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """`id, language, confidence, text_language` of rows of `id, text, declared, host`.

    `declared` is the language that the row's markup names and `host` its
    address's host, each possibly null, which is then a value of its own. The
    language is UNKNOWN where no language explains the row better than
    arbitrary bytes do; an empty text is judged by its other evidence. Of
    equal posteriors the first language in code order wins.
    """
    size = len(model.languages)
    host = F.coalesce(F.lower("host"), F.lit(""))
    told = rows.select(
        "id",
        F.lower(F.substring(F.coalesce("declared", F.lit("")), 1, 2)).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        text_evidence(F.col("text"), model).alias("seen"),
    )
    told = saved(told.withColumn("by_text", _posterior(F.col("seen"))), "language-evidence")

    whole = told.agg(*[F.sum(F.col("by_text")[i]) for i in range(size)]).first()
    shares = (np.array([x or 0.0 for x in whole]) + 1) / (sum(x or 0.0 for x in whole) + size)
    overall = F.array(*[F.lit(float(x)) for x in shares])

    hosts = told.select("host", "domain", "by_text")
    of_hosts = _sums(hosts, "host", size).withColumn("domain", F.substring_index("host", ".", -2)).join(_sums(hosts, "domain", size), "domain").drop("domain")
    declared, suffix = (saved(_sums(told, key, size), f"language-{key}") for key in ("declared", "suffix"))
    prior = F.transform(_smoothed(_others("of_host"), _smoothed(_others("of_domain"), overall)), F.ln)
    fused = _posterior(F.col("seen"), prior, _likelihood(_others("of_declared"), overall), _likelihood(_others("of_suffix"), overall))
    joined = told.join(saved(of_hosts, "language-hosts"), "host").join(declared, "declared").join(suffix, "suffix").select("id", "by_text", fused.alias("fused"))
    names = F.array(*[F.lit(x) for x in model.languages])

    def best(shares: str) -> Column:
        return F.element_at(names, F.array_position(shares, F.array_max(shares)).cast("int"))

    return joined.select("id", best("fused").alias("language"), F.array_max("fused").alias("confidence"), best("by_text").alias("text_language"))


def known_language(
    docs: DataFrame, model: TextModel, id_col: str = "doc_id", text_col: str = "text", declared_col: str = "lang", host_col: str = "source"
) -> DataFrame:
    """The documents in a language of the model, with all their columns.

    Those that are identified as UNKNOWN go, and so do empty and null texts. A
    model that knows no language can't tell, so every text stays.
    """
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text, *told = (F.col(f"c{names.index(n)}") for n in (text_col, declared_col, host_col))
    key = F.struct(F.col(f"c{names.index(id_col)}").alias("id"), F.xxhash64(text, *told).alias("row"))
    worded = rows.filter(F.length(F.trim(text)) > 0)
    if model.languages == [UNKNOWN]:
        return worded.toDF(*names)
    found = identify(worded.select(key.alias("id"), text.alias("text"), told[0].alias("declared"), told[1].alias("host")), model)
    gone = saved(found.filter(F.col("language") == UNKNOWN).select(F.col("id").alias("gone")).distinct(), "language-gone")
    return worded.join(gone, key.eqNullSafe(F.col("gone")), "left_anti").toDF(*names)


def page_rows(pages: DataFrame) -> DataFrame:
    """`id, text, declared, host` of web pages: visible text, the html element's language and the address's host."""
    html = F.coalesce("html", F.lit(""))
    visible = F.regexp_replace(html, r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return pick(pages, "page_id", "url", "html").select(
        F.col("page_id").alias("id"),
        visible.alias("text"),
        F.regexp_extract(html, r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1).alias("declared"),
        F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1).alias("host"),
    )


def page_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    model = train_text_model(load(spark, tables_dir, "documents"))
    return identify(page_rows(load(spark, tables_dir, "pages")), model).withColumnRenamed("id", "page_id")
