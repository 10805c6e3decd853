import datetime as dt
import os

from sluice.plans.incremental import due_files, read_with_text
from sluice.plans.reports import check_impact, route_counts
from sluice.sinks.writer import KO, OK, OVERWRITE, Target, write_targets


def day(n):
    return dt.datetime(2026, 2, n)


def test_due_files_are_new_or_changed_and_keep_their_stem_together(spark):
    files = spark.createDataFrame(
        [("a", "a.json", day(1)), ("a", "a.txt", day(5)), ("b", "b.json", day(2)), ("c", "c.json", day(1)), ("d", "d.json", day(3))],
        "stem string, name string, modified_at timestamp",
    )
    written = spark.createDataFrame([("a", day(4)), ("b", day(1)), ("b", day(3)), ("d", day(3)), ("gone", day(1))], "stem string, written_at timestamp")
    assert {r.name for r in due_files(files, written).collect()} == {"a.json", "a.txt", "c.json"}
    assert due_files(files, written.limit(0)).count() == 5
    assert due_files(files.limit(0), written).count() == 0


def test_checked_fields_are_text_whatever_the_due_files_hold(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "a.json"), "w") as f:
        f.write('{"age": 12.50, "tags": ["x"]}\n{"age": 7}\n')
    df = read_with_text(spark, [os.path.join(tmp_dir, "a.json")], ["age", "office"])
    assert [(r.age, r.office, r.tags) for r in df.collect()] == [("12.50", None, ["x"]), ("7", None, None)]


def test_check_impact_counts_each_column(spark):
    df = spark.createDataFrame(
        [("1", 1, ["x"], "a"), ("x", None, None, "a"), (None, 3, [], "b")], "`a.b` string, n bigint, tags array<string>, source_file string"
    )
    assert {tuple(r) for r in check_impact(df).collect()} == {("a.b", 3, 1, 2), ("n", 3, 1, 1), ("tags", 3, 1, None)}


def test_route_counts_tell_accepted_from_rejected_rows_of_one_folder(spark, tmp_dir):
    rows = [("s", "p", []), ("s", "q", ["age: es nula"]), ("t", "r", [])]
    df = spark.createDataFrame(rows, "source_file string, name string, arraycoderrorbyfield array<string>")
    path = os.path.join(tmp_dir, "all")
    write_targets(spark, [df], [Target(path, OK, mode=OVERWRITE), Target(path, KO)])
    assert {tuple(r) for r in route_counts(spark, path).collect()} == {("s", 1, 1), ("t", 1, 0)}
    assert route_counts(spark, os.path.join(tmp_dir, "none")) is None
