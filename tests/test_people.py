"""Office histories, name matches and repeated appends on small made-up rows."""

import datetime as dt
import itertools
import json

from sluice.jobs import people


def lines(spark, *files):
    """Landing lines of made-up people; each record arrives an hour after the one before it."""
    rows, ids = [], itertools.count(1)
    for name, records in files:
        for no, record in enumerate(records, 1):
            i = next(ids)
            text = record if isinstance(record, str) else json.dumps(record)
            rows.append((i, "landing/people", name, no, text, dt.datetime(2026, 2, 1) + dt.timedelta(minutes=20 * i)))
    return spark.createDataFrame(rows, "line_id long, dir_path string, file_name string, line_no long, text string, arrived_at timestamp")


def at(name, office, age=30):
    return {"name": name, "office": office, "age": age}


def test_office_periods(spark):
    rows = lines(
        spark,
        ("a.json", [at("Zoé ", "North"), at("ZOÉ", " north"), "", "{bad", at("zoé", "South", "x"), at("Zoé", "South"), [at("Zoé", "North"), at("Zoé", "East")]]),
        ("b.json", [at("Li", None), at(None, "X"), at(" ", "X"), at("Li", "X")]),
        ("b copy.json", [at("Li", None), at(None, "X"), at(" ", "X"), at("Li", "X")]),
        ("empty.json", []),
    )
    found = people.office_periods(rows).orderBy("person", "period").collect()
    assert [(r.person, r.period, r.office, r.records) for r in found] == [
        ("li", 1, "X", 1), ("zoé", 1, "NORTH", 2), ("zoé", 2, "SOUTH", 1), ("zoé", 3, "NORTH", 1), ("zoé", 4, "EAST", 1),
    ]
    assert [r.valid_to for r in found] == [None, *[r.valid_from for r in found[2:]], None]
    assert people.office_periods(rows.limit(0)).collect() == []


def test_match_names(spark):
    left = ["anna", "bob", "bob", "xy", "é", "long" * 900, ""]
    right = ["anna", "annas", "bobs", "ob", "bbb", "boob", "b", "xyzz", "e", "long" * 899 + "lon", "q"]
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    got = {(r.name[:8], (r.match or "")[:8], r.edits) for r in people.match_names(frame(left), frame(right)).collect()}
    assert got == {
        ("anna", "anna", 0), ("bob", "bobs", 1), ("bob", "ob", 1), ("bob", "bbb", 1), ("bob", "boob", 1),
        ("xy", "", None), ("é", "e", 1), ("é", "b", 1), ("é", "q", 1), ("longlong", "longlong", 1), ("", "b", 1), ("", "e", 1), ("", "q", 1),
    }
