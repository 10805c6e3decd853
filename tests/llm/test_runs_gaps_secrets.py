"""Periodic runs, fill-in-middle texts and secrets against brute force, on made-up rows with nulls, repeats, empty and long texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import fill_in_middle, periodic_runs, secret_scan

# Invented credentials: no such accounts exist.
KEY = "q7Zp2LxW9vTb4KdR8sNf3HgY6mJc1UeA"
HEX = "0123456789abcdef0123456789abcdef01"
ROWS = [
    (1, "la " * 40 + "end"),
    (2, "a b c d e f g " * 3 + "a b\tc\nd x y"),
    (2, "a b c d e f g " * 3 + "a b\tc\nd x y"),
    (3, None),
    (4, ""),
    (5, " \n "),
    (6, "é ü 😀 " * 9 + "déjà vu"),
    (7, "text with <S> inside " * 3),
    (8, " ".join(f"w{i}" for i in range(30_000))),
    (9, " ".join(f"w{i % 700}" for i in range(3000))),
    (10, f'ünïcode passwd: "{KEY}" and TOKEN={KEY[:7]} password=short AKIA{KEY.upper()} {HEX}'),
    (11, f"header auth {KEY} then secretly thanonontioniner and authentication_of_the_session"),
    (None, f"api_key='{HEX}'"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with an extra column whose name differs from `text` by case only."""
    return spark.createDataFrame([(*row, "other") for row in ROWS], "doc_id long, text string, TEXT string")


def runs_of(words):
    """Every stretch that stays equal when moved by a period, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_brute_force_on_random_sequences():
    rng = random.Random(5)
    for _ in range(1500):
        words = []
        for _ in range(rng.randrange(8)):
            words += [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 25))] * rng.randint(1, 4)
        assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.int64)).tolist()] == runs_of(words)


def test_runs_of_documents(docs):
    rows = periodic_runs.periodic_runs(docs).collect()
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in ROWS if i != 8}
    assert len(rows) == len(ROWS)
    for row in rows:
        if row.doc_id != 8:
            words = texts[row.doc_id]
            assert (row.n_words, [tuple(r) for r in row.runs]) == (len(words), runs_of(words))
            assert row.collapsed == collapsed(words, runs_of(words))
    assert {r.doc_id: len(r.runs) for r in rows if r.doc_id in (1, 8, 9)} == {1: 1, 8: 0, 9: 1}


def test_run_summary_names_the_longest_run(spark):
    text = "a b " * 6 + "x " + "c " * 12 + "d e f " * 4
    row = periodic_runs.run_summary(periodic_runs.periodic_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert row[0][1:6] == (3, 0, 12, 2, 6000)
    assert row[0].runs_sha256 == hashlib.sha256(b"0,12,2\n13,12,1\n25,12,3\n").hexdigest()
    assert row[1][1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == row[1].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_gaps_follow_the_draws(docs):
    rows = fill_in_middle.fill_in_middle(docs, plain_percent=10).withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(ROWS)
    texts = {i: t or "" for i, t in ROWS}
    for row in rows:
        text = texts[row.doc_id]
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        first, second = sorted(d % (len(text) + 1) for d in draws[:2])
        parts = {"p": "<P>" + text[:first], "s": "<S>" + text[second:], "m": "<M>" + text[first:second]}
        form = "plain" if not text or "<S>" in text or draws[2] % 100 >= 90 else "spm" if draws[3] % 100 < 20 else "psm"
        assert (row.n, row.form) == (len(text), form)
        assert row.output == (text if form == "plain" else "".join(parts[p] for p in form))
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (first, second - first))
        assert row.again == text


@pytest.mark.parametrize("unit", [fill_in_middle.CHARACTERS, fill_in_middle.WORDS])
def test_places_of_units(unit):
    rng = random.Random(2)
    for size in [*range(1, 9), 700, 3000, 9000]:
        text = "".join(rng.choice("ab é😀\n") for _ in range(size))
        tree = fill_in_middle.BlockTree(text.encode(), unit)
        starts = [m.start() for m in re.finditer(r"(?s)." if unit == "characters" else r"[^ \n]+", text)]
        if starts:
            starts[0] = 0
        starts.append(len(text))
        for k in {0, len(starts) // 2, len(starts) - 1, rng.randrange(len(starts))}:
            assert tree.place(k) == (len(text[: starts[k]].encode()), starts[k])


def test_secrets_of_documents(docs):
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs, secret_scan.identifier_dictionary(docs)).collect()}
    text = dict(ROWS)
    told = {i: [(kind, text[i][start:end]) for kind, start, end in spans] for i, spans in found.items() if spans}
    assert told == {
        10: [("assign", f'passwd: "{KEY}'), ("access", f"AKIA{KEY.upper()}"), ("hex", HEX)],
        11: [("novel", KEY)],
        None: [("assign", f"api_key='{HEX}"), ("hex", HEX)],
    }


def test_failing_matches_use_up_their_text():
    assert secret_scan.spans("secret=token: abcdefgh", b"") == []
    assert secret_scan.spans("token: abcdefgh", b"") == [("assign", 0, 15)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert secret_scan.identifier_dictionary(none) == b""
    for found in (periodic_runs.periodic_runs(none), fill_in_middle.fill_in_middle(none), secret_scan.find_secrets(none, b"")):
        assert found.collect() == []
