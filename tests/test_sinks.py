import os

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from sluice.functions.checks import ERRORS
from sluice.operators.validate import validate_fields
from sluice.sinks.outputs import folder_summary, read_output_lines, stem_folders
from sluice.sinks.text_files import _runs
from sluice.sinks.writer import Target, write_targets

RULES = [("office", ["NOT_NULL"]), ("age", ["NOT_NULL", "IS_INT"])]


def frame(spark, rows):
    # Made-up people rows with the stem of the file they came from.
    df = spark.createDataFrame(rows, "source_file string, name string, age string, office string")
    return validate_fields(df, RULES)


ROWS = [("a", "Ana", "31", "X"), ("a", "Bo", None, "Y"), ("b", "Cy", "5", None), ("g[1]", "Di", "7", "Z"), ("b c", "Eli", "8", " pad ")]


def test_routes_per_stem_one_file_each(spark, tmp_dir):
    df = frame(spark, ROWS)
    ok, ko = f"{tmp_dir}/ok", f"{tmp_dir}/ko"
    write_targets(spark, [df], [Target(ok, "OK", "JSON", "OVERWRITE"), Target(ko, "KO", "JSON", "OVERWRITE")])
    assert [s for s, _ in stem_folders(spark, ok)] == ["a", "b c", "g[1]"]
    assert [s for s, _ in stem_folders(spark, ko)] == ["a", "b"]
    summary = {r.source_file: (r.rows, r.part_files) for r in folder_summary(spark, ok).collect()}
    assert summary == {"a": (1, 1), "b c": (1, 1), "g[1]": (1, 1)}
    ok_lines = [r.line for r in read_output_lines(spark, ok).collect()]
    assert all(ERRORS not in line for line in ok_lines)
    ko_lines = {r.source_file: r.line for r in read_output_lines(spark, ko).collect()}
    assert ko_lines["b"] == '{"name":"Cy","age":"5","arraycoderrorbyfield":["office: es nula"]}'


def test_overwrite_keeps_other_stems_and_clear_stale(spark, tmp_dir):
    path = f"{tmp_dir}/ok"
    write_targets(spark, [frame(spark, ROWS)], [Target(path, "OK", "JSON", "OVERWRITE")])
    second = frame(spark, [("a", "New", "1", "Q"), ("g[1]", "Bad", None, "Q")])
    write_targets(spark, [second], [Target(path, "OK", "JSON", "OVERWRITE")], stems_read=["a", "g[1]"])
    rows = {r.source_file: r.rows for r in folder_summary(spark, path).collect()}
    assert rows == {"a": 1, "b c": 1, "g[1]": 1}
    assert "New" in read_output_lines(spark, path).filter(F.col("source_file") == "a").first().line
    write_targets(spark, [second], [Target(path, "OK", "JSON", "OVERWRITE", clear_stale=True)], stems_read=["a", "g[1]"])
    assert [s for s, _ in stem_folders(spark, path)] == ["a", "b c"]


def test_append_adds_one_part_per_run_and_tagged_retry_replaces(spark, tmp_dir):
    path = f"{tmp_dir}/ok"
    df = frame(spark, ROWS)
    for _ in range(2):
        write_targets(spark, [df], [Target(path, "OK", "JSON", "APPEND")])
    assert {r.source_file: (r.rows, r.part_files) for r in folder_summary(spark, path).collect()}["a"] == (2, 2)
    for _ in range(2):
        write_targets(spark, [df], [Target(f"{tmp_dir}/tagged", "OK", "JSON", "APPEND")], tag="batch7")
    assert {r.source_file: r.rows for r in folder_summary(spark, f"{tmp_dir}/tagged").collect()}["a"] == 1


def test_csv_sink_writes_header_and_json_text(spark, tmp_dir):
    path = f"{tmp_dir}/ko"
    df = frame(spark, [("s", "Ann, \"Q\"", None, None), ("s", "  padded  ", "", "o")])
    write_targets(spark, [df.select("source_file", "name", "age", "office", ERRORS)], [Target(path, "KO", "CSV", "OVERWRITE")])
    (folder,) = [f for _, f in stem_folders(spark, path)]
    local = folder.replace("file:", "")
    text = open(os.path.join(local, [n for n in os.listdir(local) if n.endswith(".csv")][0]), encoding="utf-8").read()
    lines = text.splitlines()
    assert lines[0] == f"name,age,office,{ERRORS}"
    assert '"Ann, \\"Q\\""' in lines[1]
    assert '"[\\"office: es nula\\",\\"age: es nula\\",\\"age: no es int\\"]"' in lines[1]
    assert lines[2].startswith('padded,"",o,')


def test_fan_out_gives_identical_content(spark, tmp_dir):
    df = frame(spark, ROWS)
    targets = [Target(f"{tmp_dir}/{n}", "OK", "JSON", "OVERWRITE") for n in ("p1", "p2", "p3")]
    write_targets(spark, [df], targets)
    contents = [sorted((r.source_file, r.line) for r in read_output_lines(spark, t.path).collect()) for t in targets]
    assert contents[0] == contents[1] == contents[2] and len(contents[0]) == 3


def test_overwrite_twice_with_odd_stem_names(spark, tmp_dir):
    path = f"{tmp_dir}/ok"
    stems = ["a b", "50%", "x%20y", "p+q", "g[1]", "{c}", "é"]
    for run in range(2):
        df = frame(spark, [(s, f"run{run}", "1", "X") for s in stems])
        write_targets(spark, [df], [Target(path, "OK", "JSON", "OVERWRITE")])
        # Each run replaces every stem folder: one row, one part file, no folder nested inside.
        summary = {r.source_file: (r.rows, r.part_files) for r in folder_summary(spark, path).collect()}
        assert summary == {s: (1, 1) for s in stems}
        for s in stems:
            local = os.path.join(path.replace("file:", ""), s)
            assert not [n for n in os.listdir(local) if os.path.isdir(os.path.join(local, n))], s
        lines = [r.line for r in read_output_lines(spark, path).collect()]
        assert all(f'"run{run}"' in line for line in lines)


@pytest.mark.parametrize("mode", ["OVERWRITE", "APPEND"])
def test_sinks_sharing_a_path_apply_in_order(spark, tmp_dir, mode):
    rows = [("f", "a", []), ("f", "b", ["x: es nula"]), ("g", "c", [])]
    df = spark.createDataFrame(rows, "source_file string, name string, arraycoderrorbyfield array<string>")
    path = f"{tmp_dir}/shared"
    write_targets(spark, [df], [Target(path, "OK", mode=mode), Target(path, "KO", mode=mode)])
    names = {stem: sorted(r.name for r in spark.read.json(f"{path}/{stem}").collect()) for stem in ("f", "g")}
    assert names == {"f": ["b"] if mode == "OVERWRITE" else ["a", "b"], "g": ["c"]}


def test_rows_of_an_unvalidated_source_are_all_accepted(spark, tmp_dir):
    df = spark.createDataFrame([("f", "a", ["x: es nula"])], "source_file string, name string, arraycoderrorbyfield array<string>")
    written = write_targets(spark, [df], [Target(f"{tmp_dir}/ok", "OK"), Target(f"{tmp_dir}/ko", "KO")], validated=False)
    assert [(w.stem, w.status) for w in written] == [("f", "OK")]


def test_files_of_a_stem_have_no_checksum_files(spark, tmp_dir):
    # Spark's writers add a checksum file to each, and start processes to set permissions of both.
    write_targets(spark, [frame(spark, [*ROWS, ("50% é", "Flo", "9", "X")])], [Target(f"{tmp_dir}/ok", "OK", "JSON", "OVERWRITE")])
    found = {stem: os.listdir(folder.removeprefix("file:")) for stem, folder in stem_folders(spark, f"{tmp_dir}/ok")}
    assert {stem: len(names) for stem, names in found.items()} == {"50% é": 1, "a": 1, "b c": 1, "g[1]": 1}


def test_stretches_of_a_sliced_batch_have_their_own_bytes():
    batch = pa.RecordBatch.from_pydict({"key": ["a", "b", "b", "c"], "line": ["1\n", "é\n", "\n", "4\n"]}).slice(1)
    assert [(key, lines.to_pybytes().decode()) for key, lines in _runs(batch, 1)] == [(("b",), "é\n\n"), (("c",), "4\n")]
