"""WARC archives of web pages, written and read as a table of chunks.

A payload that is too long for one record becomes several: a first segment and
continuations, each a row of record identifier and chunk number. Reading goes
through the chunks in order with a running digest, so no task ever holds a
whole oversized payload together. Of pages with equal payloads one is stored,
and the others are short records that refer to it.

Spark's text source writes and reads the archives, with the end of a record as
line separator. A payload that holds the same bytes is cut in the middle of
them, so records always part where they should.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.jobs.tables import load, scratch
from sluice.llm.tables import pick, saved

SEGMENT_CHARS = 1 << 20
#: Shorter payloads are stored each time; a reference would save nothing.
LEAST_SHARED_BYTES = 1000
BREAK = "\r\n"
END = BREAK * 2
VERSION = "WARC/1.0" + BREAK
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _segments(payload: Column, size: int) -> Column:
    """The payload in pieces of at most `size` characters, none of which holds the start of another record."""
    uncut = F.split(payload, r"(?<=WARC)(?=/1\.0\r\n)")
    cut = lambda text: F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.length(text) / size), F.lit(1)).cast("int") - 1), lambda i: text.substr(i * size + 1, F.lit(size)))
    return F.when((F.size(uncut) == 1) & (F.length(payload) <= size), uncut).otherwise(F.flatten(F.transform(uncut, cut)))


def _uri(page: Column, *more: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), *more, F.lit(">"))


def _line(name: str, value: Column | str) -> Column:
    """A header line, or nothing for a null value."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(BREAK)), F.lit(""))


def write_archives(pages: DataFrame, path: str, segment_chars: int = SEGMENT_CHARS) -> None:
    """Write pages of `page_id, url, html` as gzip-compressed WARC files into the new folder `path`.

    Of pages with equal payloads of at least LEAST_SHARED_BYTES, the one with
    the largest id is stored. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pick(pages, "page_id", "url", "html").select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest"))
    shared = rows.filter(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    placed = rows.join(saved(shared.drop("n"), "warc-shared"), "digest", "left")
    revisit = F.col("page_id") < F.col("stored")
    placed = placed.withColumns({"revisit": F.coalesce(revisit, F.lit(False)), "at": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")})
    chunks = placed.select(
        "page_id", "url", "bytes", "digest", "stored", "revisit", "at",
        F.when(F.col("revisit"), F.lit(1)).otherwise(F.size(_segments(F.col("payload"), segment_chars))).alias("of"),
        F.posexplode(F.when(F.col("revisit"), F.array(F.lit(""))).otherwise(_segments(F.col("payload"), segment_chars))).alias("n", "chunk"),
    )
    first, several = F.col("n") == 0, F.col("of") > 1
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.col("bytes").cast("string"), F.lit(END))
    block = F.when(first, F.concat(http, F.col("chunk"))).otherwise(F.col("chunk"))
    record = F.concat(
        F.lit(VERSION),
        _line("WARC-Type", F.when(~first, F.lit("continuation")).when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.when(first, _uri(F.col("page_id"))).otherwise(_uri(F.col("page_id"), F.lit(":"), (F.col("n") + 1).cast("string")))),
        _line("WARC-Date", F.col("at")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(F.col("revisit"), _uri(F.col("stored")))),
        _line("WARC-Profile", F.when(F.col("revisit"), F.lit(PROFILE))),
        _line("WARC-Segment-Number", F.when(several, (F.col("n") + 1).cast("string"))),
        _line("WARC-Segment-Origin-ID", F.when(~first, _uri(F.col("page_id")))),
        _line("WARC-Segment-Total-Length", F.when(several & (F.col("n") + 1 == F.col("of")), (F.octet_length(http) + F.col("bytes")).cast("string"))),
        _line("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(BREAK),
        block,
    )
    chunks.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`page_id, payload_bytes, payload_digest` of chunks that come in order, with one running digest.

    Repeated rows of a page have the same chunks, which then come several
    times in a row: each is read once, and the page is told as often as its
    first chunk came.
    """
    kind = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    size, digest, current, last, copies = 0, hashlib.sha1(), None, 0, 0
    for batch in batches:
        done = []
        for page, told, n, chunk in zip(*(batch.column(c) for c in ("page_id", "told_digest", "n", "chunk"))):
            record, n = (page.as_py(), told.as_py()), n.as_py()
            if copies and record != current:
                done += [(current[0], size, digest.hexdigest())] * copies
                size, digest, last, copies = 0, hashlib.sha1(), 0, 0
            current = record
            copies += n == 1
            if n != last:
                data = chunk.as_buffer()
                size += data.size if data else 0
                digest.update(data or b"")
            last = n
        yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in done], kind)
    yield pa.RecordBatch.from_pylist([dict(zip(kind.names, (current[0], size, digest.hexdigest())))] * copies if copies else [], kind)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page of the archives: `page_id, payload_bytes, payload_digest, record_type, refers_to`.

    Size and digest are those of the payload as read. A revisit has none of its
    own, so its headers tell those of the payload that it refers to.
    """
    value = F.regexp_replace("value", "^WARC/1\\.0\r\n", "")
    head = F.substring_index("value", END, 1)
    records = spark.read.option("lineSep", END + VERSION).text(path).select(value.alias("value")).select(head.alias("head"), F.expr(f"substring(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + {len(END) + 1})").alias("block"))

    def told(name: str, pattern: str, source: str = "head") -> Column:
        found = F.regexp_extract(source, rf"(?m)^{name}: {pattern}\r?$", 1)
        return F.when(found != "", found)

    page = told("WARC-Record-ID", r"<urn:page:(-?\d+)(?::\d+)?>").cast("long")
    length = told("Content-Length", r"(\d+)").cast("long")
    kind = told("WARC-Type", r"(\w+)")
    # The last record of a file keeps the end that other records lose to the separator.
    block = F.when(F.octet_length("block") > length, F.expr(f"left(block, length(block) - {len(END)})")).otherwise(F.col("block"))
    records = records.select(
        page.alias("page_id"), kind.alias("record_type"), told("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        told("WARC-Payload-Digest", r"sha1:(\w+)").alias("told_digest"), told("WARC-Segment-Number", r"(\d+)").cast("int").alias("n"), block.alias("block"),
    )
    http = F.substring_index("block", END, 1)
    records = records.withColumn("http", F.when(F.col("record_type") != "continuation", http))
    chunk = F.when(F.col("http").isNull(), F.col("block")).otherwise(F.expr(f"substring(block, length(http) + {len(END) + 1})"))
    records = records.withColumn("chunk", chunk)

    single = records.filter("n is null")
    revisit = F.col("record_type") == "revisit"
    whole = single.select(
        "page_id",
        F.when(revisit, told("Content-Length", r"(\d+)", "http").cast("long")).otherwise(F.octet_length("chunk").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.col("told_digest")).otherwise(F.sha1("chunk")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    ordered = records.filter("n is not null").select("page_id", "told_digest", "n", "chunk").repartition("page_id", "told_digest").sortWithinPartitions("page_id", "told_digest", "n")
    joined = ordered.mapInArrow(_digests, "page_id long, payload_bytes long, payload_digest string")
    return whole.unionByName(joined.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")}))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages and report what the archives hold of each."""
    path = scratch(spark, "warc") + "/archives"
    write_archives(load(spark, tables_dir, "pages"), path)
    return read_archives(spark, path)
