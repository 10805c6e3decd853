"""Text jobs against brute force on small made-up rows and on the odd table's kind of rows: nulls, repeats, empty and long texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import duckdb
import pytest

from sluice.llm import exact_dedup, lm_scoring, mixing, ngram_join

LONG = " ".join(f"w{i}" for i in range(3000))
BASE = [f"b{i}" for i in range(60)]
NEAR = " ".join(BASE[:57] + ["x", "y", "z"])
FAR = " ".join(BASE[:30] + [f"c{i}" for i in range(30)])
ROWS = [
    (1, "Same text here", "a"), (2, "Same text here", "b"), (2, "Same text here", "b"), (3, None, None), (4, "", "a"), (5, " \t", "a"),
    (6, " ".join(BASE), "b"), (7, NEAR, "b"), (8, FAR, "c"), (9, LONG, "c"), (10, LONG + " more", "c"), (11, "one", None), (12, "ONE", None), (13, "one two", "ä"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with an extra column whose name differs from `text` by case only."""
    return spark.createDataFrame([(*row, "other") for row in ROWS], "doc_id long, text string, source string, TEXT string")


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_copies_equal_sql(spark, tables):
    documents = duckdb.sql(f"SELECT * FROM '{tables}/documents.parquet'")
    want = duckdb.sql(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert documents is not None
    assert sorted(map(tuple, exact_dedup.document_copies(spark, tables).collect())) == sorted(want)


def test_one_row_of_each_text_stays(docs):
    rows = exact_dedup.find_copies(docs).collect()
    assert len(rows) == len(ROWS)
    kept = [r.doc_id for r in rows if r.kept]
    assert sorted(kept) == [2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13]
    assert {r.group_size for r in rows if r.keep_id == 2} == {3}
    stay = exact_dedup.without_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r[0] for r in stay.collect()) == sorted(kept)


def test_copies_without_broadcast(spark, docs):
    few = sorted((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.find_copies(docs).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted((r.doc_id, r.keep_id, r.kept) for r in exact_dedup.find_copies(docs).collect()) == few
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_texts_told_apart_early_are_not_hashed(spark):
    """Made-up texts: one of its own length, two that differ at the start, two that differ behind it, and two equal ones."""
    tail = "x" * 300
    texts = ["short", "a" + tail, "b" + tail, tail + "yyya", tail + "yyyb", tail + "zz", tail + "zz"]
    found = exact_dedup.find_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.digest} == {3, 4, 5, 6}
    assert {r.doc_id: r.keep_id for r in found} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6}


def shares(sizes, weights, most):
    """Targets by repeated sharing: full sources drop out and the rest is shared again."""
    left, open_, targets = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else level * weights[i]
            left -= targets[i]
        open_ -= full or open_
    return targets


def test_source_targets(spark):
    sizes = {"a": 500, "b": 10, "c": 3, "d": 700, "é": 40, None: 0}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    want = shares(list(sizes.values()), [1, 2, 3, 1, 2, 3], 3)
    assert got == pytest.approx(dict(zip(sizes, want)))


def test_mix_comes_near_its_targets(spark, tables):
    rows = mixing.source_mix(spark, tables).collect()
    taken = Counter()
    for r in rows:
        assert r.taken <= 3 * r["size"]
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 0.05 * target for (_, target), n in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.source_mix(spark, tables).collect()))


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert {r[0] for r in mixed.collect()} <= {row[0] for row in ROWS}


def near_groups(rows):
    """Components by comparing all pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}
    while True:
        before = dict(low)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    low[a] = min(low[a], low[b])
        if low == before:
            return {i: (len(s), low[i]) for i, s in sets.items()}


@pytest.mark.parametrize("members", [1024, 2])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, members):
    monkeypatch.setattr(ngram_join, "TILE_MEMBERS", members)
    want = near_groups([row[:2] for row in ROWS])
    rows = ngram_join.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    assert all((r.n_shingles, r.component_id) == want[r.doc_id] for r in rows)
    assert want[7][1] == 6 and want[8][1] == 8 and want[10][1] == 9


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    assert exact_dedup.find_copies(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert ngram_join.near_duplicates(none).count() == 0
    assert lm_scoring.score_texts(none).count() == 0


@pytest.mark.parametrize("bucket", [8 << 20, 200])
def test_scores_equal_brute_force(docs, monkeypatch, bucket):
    monkeypatch.setattr(lm_scoring, "BUCKET_BYTES", bucket)
    out = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    seen, pairs, triples = Counter(), Counter(), Counter()
    for i, text, _ in ROWS:
        if not out(i):
            tokens = [*words(text), None]
            seen.update([("start",), *tokens])
            pairs.update(zip([("start",), *tokens], tokens))
            triples.update(zip([("start",), *tokens], tokens, tokens[1:]))
    total, distinct = sum(seen.values()) - seen[("start",)], len(seen) - 1

    def read(before, token):
        """Probability of a token after the words before it: from a pair seen twice or more, else from one word."""
        (u, v), single = before, (seen[token] + 1) / (total + distinct + 1)
        after_word = (pairs[v, token] + lm_scoring.PRIOR_WORDS * single) / (seen[v] + lm_scoring.PRIOR_WORDS)
        if u is None or pairs[u, v] < 2:
            return after_word
        return (triples[u, v, token] + lm_scoring.PRIOR_PAIRS * after_word) / (pairs[u, v] + lm_scoring.PRIOR_PAIRS)

    def expected(text):
        tokens = [*words(text), None]
        single = [(seen[t] + 1) / (total + distinct + 1) for t in tokens]
        walked = [read(before, t) for before, t in zip(zip([None, ("start",), *tokens], [("start",), *tokens]), tokens)]
        return len(tokens), sum(seen[t] > 0 for t in tokens), total, sum(map(math.log10, single)), sum(map(math.log10, walked))

    texts = {row[0]: row[1] for row in ROWS}
    for r in lm_scoring.score_texts(docs).collect():
        assert r.held_out == out(r.doc_id)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(expected(texts[r.doc_id]))


def test_model_beats_single_words_on_held_out_texts(spark, tables):
    held = lm_scoring.document_scores(spark, tables).filter("held_out").groupBy().sum("score", "base_score").first()
    assert held[0] > held[1]


def test_digest_is_that_of_the_whole_text(docs):
    rows = exact_dedup.find_copies(docs, digests=True).filter("doc_id = 9").collect()
    assert rows[0].digest == hashlib.sha256(LONG.encode()).hexdigest()
