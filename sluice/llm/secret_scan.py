"""Secrets in texts: known patterns, and strings that nothing around them explains.

Three patterns find assignments to password-like names, access key ids and
long hexadecimal strings. Other secrets have no form of their own. For these,
every long string that closely follows a word such as `token` or `auth` is a
candidate. Zstandard compresses its surroundings with and without it, primed
with a dictionary of the corpus's most frequent identifiers. Words and names
take few further bytes. A random key takes about as many as it is long, and is
reported as `novel`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick, saved
from sluice.llm.words import slices

#: Kinds of patterns with the group that must have a least length, in the order in which spans that begin together are listed.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
NOVEL = "novel"
KINDS = [*PATTERNS, NOVEL]

#: Words that announce a secret.
SENSITIVE = ("passw", "passphrase", "secret", "token", "apikey", "api_key", "api-key", "auth", "bearer", "credential", "private_key", "access_key")
SENSITIVE_WORD = re.compile("|".join(SENSITIVE), re.I | re.A)
LEAST = 16
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=~-])[A-Za-z0-9+/_=~-]{{{LEAST},}}")
#: Most characters between a sensitive word and its candidate, and those around a candidate that are compressed with it.
REACH, AROUND = 32, 96
#: Further compressed bytes for each character from which a candidate is novel.
NOVEL_BYTES = 0.8
DICTIONARY_BYTES = 1 << 15


def identifier_dictionary(docs: DataFrame, text_col: str = "text", size: int = DICTIONARY_BYTES) -> bytes:
    """The identifiers that save the most bytes over all texts, up to `size` bytes, the best ones last.

    Identifiers are runs of 4 to 32 letters and underscores that occur at
    least twice. Digits part them, so that a key that many copies of a
    document hold does not count as known.
    """
    texts = pick(docs, text_col).toDF("text")
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z_])[A-Za-z_]{4,32}(?![A-Za-z_])"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().filter("count > 1")
    saving = F.col("count") * (F.length("word") - 3)
    # Each word takes 5 bytes at least with its space, which bounds what reaches the driver.
    best = [row.word for row in saved(counts.orderBy(saving.desc(), "word").limit(size // 5), "identifiers").orderBy(saving.desc(), "word").collect()]
    return " ".join(reversed(best)).encode()[-size:]


@cache
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)


def novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Compressed bytes that `text[start:end]` adds to its surroundings, for each of its characters."""
    before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
    sizes = [len(_compressor(dictionary).compress(t.encode())) for t in (before + text[start:end] + after, before + after)]
    return (sizes[0] - sizes[1]) / (end - start)


def spans(text: str, dictionary: bytes) -> list[tuple[str, int, int]]:
    """Kind, start and end (characters, end exclusive) of each secret in a text, by start and kind."""
    lower = text.lower()
    sensitive = any(word in lower for word in SENSITIVE)
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if sensitive or kind != "assign":
            found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    if sensitive:
        taken = sorted((start, end) for _, start, end in found)
        reached = next_taken = 0
        for word in SENSITIVE_WORD.finditer(text):
            at = max(reached, word.end())
            while (m := CANDIDATE.search(text, at, word.end() + REACH + LEAST)) is not None:
                start, end = m.start(), CANDIDATE.match(text, m.start()).end()
                reached = at = end
                while next_taken < len(taken) and taken[next_taken][1] <= start:
                    next_taken += 1
                free = next_taken == len(taken) or taken[next_taken][0] >= end
                if free and novelty(text, start, end, dictionary) >= NOVEL_BYTES:
                    found.append((NOVEL, start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, dictionary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>, secrets` of each document's whole text: a list of `kind, start, end`, by start and kind.

    Matches of one kind don't overlap, those of different kinds may. A novel
    string never overlaps a pattern's match. Null and empty texts have none.
    """
    rows = pick(docs, id_col, text_col).toDF("id", "text")
    kind = f"id {rows.schema['id'].dataType.simpleString()}, secrets array<struct<kind:string,start:long,end:long>>"
    listed = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[dict(zip(("kind", "start", "end"), s)) for s in spans(t or "", dictionary)] for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("id"), pa.array(found, listed)], ["id", "secrets"])

    return rows.mapInArrow(scanned, kind).withColumnRenamed("id", id_col)


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, a digest of their places, and all places as text."""
    docs = load(spark, tables_dir, "documents")
    found = find_secrets(docs, identifier_dictionary(docs))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != NOVEL)
    return found.select("doc_id", *[of(kind) for kind in PATTERNS], F.sha2(places(base), 256).alias("base_sha256"), places("secrets").alias("spans"))
