import os

import pytest
from pyspark.sql import functions as F

from sluice.sources.files import CORRUPT, SOURCE_FILE, declared_text_schema, read_source
from sluice.sources.lines import corrupt_lines, parse_json_lines, scan_lines
from sluice.sources.paths import FileSystem, list_data_files, stem_of

# Made-up landing lines covering every kind of line a file may hold.
LINES = [
    '{"name": "Ana", "age": 31, "office": "MADRID"}',
    "",
    "   ",
    "\t",
    "42",
    "{bad",
    '{"name": "Trunc',
    '[{"name": "Bo", "age": 40}, {"name": "Bo", "age_alt": 40}]',
    '{"name": "Cy", "age": "12.50", "office": null, "tags": ["a", null], "a.b": 5}',
    '{"name": "Di", "age": 12.5, "addr": {"zip": "1", "city": "c"}}',
    "[1, 2]",
    '"text"',
    "null",
    "[]",
    "{}",
    '{"name": "Ana", "age": 31, "office": "MADRID"}',
]


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_stems():
    assert stem_of("batch 0.v2.json") == "batch 0.v2"
    assert stem_of("noext") == "noext"
    assert stem_of("g[1].json") == "g[1]"


def test_listing_skips_side_files_and_subfolders(spark, tmp_dir):
    for name in ["a.json", "b c.v2.json", "c+d.json", "g[1].json", "noext", "_SUCCESS", ".a.json.crc"]:
        write(tmp_dir, name, ['{"name": "x"}'])
    write(os.path.join(tmp_dir, "k=1"), "c.json", ['{"name": "y"}'])
    names = sorted(f.rsplit("/", 1)[-1] for f in list_data_files(spark, tmp_dir))
    assert names == ["a.json", "b c.v2.json", "c+d.json", "g[1].json", "noext"]
    df = read_source(spark, tmp_dir)[0]
    assert sorted(r[0] for r in df.select(SOURCE_FILE).collect()) == ["a", "b c.v2", "c+d", "g[1]", "noext"]


def test_line_parser_matches_the_file_reader(spark, tmp_dir):
    write(tmp_dir, "people.json", LINES)
    schema = declared_text_schema(["name", "age", "office"])
    from_files = read_source(spark, tmp_dir, schema=schema)[0].drop(SOURCE_FILE)
    lines = spark.createDataFrame([(t,) for t in LINES], "text string")
    from_lines = parse_json_lines(lines, schema)
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)
    scanned = parse_json_lines(scan_lines(spark, list_data_files(spark, tmp_dir)), schema)
    assert scanned.count() == from_files.count()


def test_nested_values_become_json_text(spark):
    lines = spark.createDataFrame([('{"tags": ["a", null], "addr": {"zip": "1"}}',)], "text string")
    row = parse_json_lines(lines, declared_text_schema(["tags", "addr"])).first()
    assert row.tags == '["a",null]' and row.addr == '{"zip":"1"}'


def test_corrupt_lines(spark):
    lines = spark.createDataFrame([(t,) for t in LINES], "text string")
    assert sorted(r[0] for r in corrupt_lines(lines).collect()) == sorted(['"text"', "42", "[1, 2]", "null", '{"name": "Trunc', "{bad"])


def test_positions_count_every_line(spark):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(LINES)], "line_id long, text string")
    recs = parse_json_lines(lines, declared_text_schema(["name"]), keep=["line_id"], position="pos")
    assert recs.filter(F.col("pos").isNull() | (F.col("pos") == 0)).count() == len(LINES)
    assert recs.filter(F.col("pos").isNotNull()).count() == parse_json_lines(lines, declared_text_schema(["name"])).count()


def test_inferred_types_keep_number_text(spark, tmp_dir):
    write(tmp_dir, "a.json", ['{"age": 42}', '{"age": "x"}', '{"age": 12.50}'])
    df = read_source(spark, tmp_dir)[0]
    assert dict(df.dtypes)["age"] == "string"
    assert sorted(r.age for r in df.collect()) == ["12.50", "42", "x"]


def test_schema_scope_file_types_each_file_alone(spark, tmp_dir):
    write(tmp_dir, "a.json", ['{"age": 3000000000}'])
    write(tmp_dir, "b.json", ['{"age": "x"}'])
    merged = read_source(spark, tmp_dir)
    per_file = read_source(spark, tmp_dir, scope="FILE")
    assert len(merged) == 1 and dict(merged[0].dtypes)["age"] == "string"
    assert sorted(dict(f.dtypes)["age"] for f in per_file) == ["bigint", "string"]


def test_corrupt_column_is_kept(spark, tmp_dir):
    write(tmp_dir, "a.json", ['{"age": 1}', "{bad"])
    df = read_source(spark, tmp_dir)[0]
    assert CORRUPT in df.columns


def test_per_file_schemas_equal_one_inference_per_file(spark, tmp_dir):
    from sluice.sources.files import infer_schema
    from sluice.sources.shapes import file_schemas

    # Made-up files whose types drift: ints with "", ints with text, nested
    # empty strings, mixed arrays, corrupt lines, empty files.
    contents = {
        "ints.json": ['{"age": 1}', '{"age": 2, "tags": ["a"]}'],
        "ints_empty.json": ['{"age": 1}', '{"age": ""}'],
        "ints_text.json": ['{"age": 1}', '{"age": "x"}'],
        "fraction.json": ['{"age": 1}', '{"age": 2.5}'],
        "nested_empty.json": ['{"addr": {"zip": 5}}', '{"addr": {"zip": ""}}'],
        "nested_empty_only.json": ['{"addr": {"zip": "", "": ""}, "tags": [""]}', '{"tags": ["", 3]}'],
        "nested_empty_text.json": ['{"addr": {"zip": ""}, "tags": ["", "a,\\"\\""]}', '{"addr": {"zip": "x"}}'],
        "nested_text.json": ['{"addr": {"zip": 5}}', '{"addr": {"zip": "x"}}'],
        "mixed_array.json": ['{"tags": [1, "a"]}'],
        "mixed_array2.json": ['{"tags": [1, 2.5]}'],
        "corrupt.json": ['{"age": 1}', "{bad"],
        "arrays.json": ['[{"a": 1}, {"b": "x"}]', "[]", "{}"],
        "empty.json": [],
        "only_null.json": ['{"age": null}'],
    }
    files = []
    for name, lines in contents.items():
        write(tmp_dir, name, lines)
        files.append(f"file:{tmp_dir}/{name}")
    got = file_schemas(spark, files)
    for f in files:
        assert got[f] == infer_schema(spark, [f]), f
    clear = [f for f in files if "mixed_array" not in f]
    from sluice.sources.shapes import infer_types

    assert infer_types(spark, clear)[1] == infer_schema(spark, clear)
    more = {
        "deep.json": ['{"a": {"b": [{"c": 1}, {"d": "x"}]}, "e": []}', '{"a": {"b": [{"c": 2.5}]}, "e": [null], "f": {}}'],
        "bools.json": ['{"t": true}', '{"t": 1}', '{"u": [true]}', '{"u": ["x"]}'],
        "big.json": ['{"n": 9223372036854775807}', '{"n": 1.5}', '{"m": 1.0}'],
        "keys.json": ['{"a.b": 1, "x y": "s", "c:d": [1], "`q": true, "a": 2}'],
    }
    for name, lines in more.items():
        write(tmp_dir, name, lines)
    extra = [f"file:{tmp_dir}/{n}" for n in more]
    got = file_schemas(spark, extra)
    for f in extra:
        assert got[f] == infer_schema(spark, [f]), f


def test_a_line_is_one_object_or_one_array(spark):
    # Deliberately malformed lines, made up for this test.
    lines = ['{"age":1} {"age":2}', '{"age":1},{"age":2}', '{"age":3}xyz', "{'age':1}", '[{"age":1}] z', "[null]", "null", "7"]
    df = spark.createDataFrame([(x,) for x in lines], "text string")
    got = parse_json_lines(df, declared_text_schema(["age"])).collect()
    assert sorted(r._corrupt_record for r in got) == sorted(lines)
    assert all(r.age is None for r in got)
    assert corrupt_lines(df).count() == len(lines)


def test_numbers_keep_their_form_in_both_readers(spark, tmp_dir):
    lines = ['{"age":1e3}', '{"age": 12.50 }', '{"age":"12.5"}', '{"age":-0.0,"n":1}', '{"age":42}', '[{"age":1E-7},{"age":2}]']
    with open(os.path.join(tmp_dir, "a.json"), "w") as f:
        f.write("\n".join(lines))
    schema = declared_text_schema(["age"])
    from_files = [r.age for r in read_source(spark, tmp_dir, schema=schema)[0].collect()]
    from_lines = [r.age for r in parse_json_lines(spark.createDataFrame([(x,) for x in lines], "text string"), schema).collect()]
    assert from_files == ["1e3", "12.50", "12.5", "-0.0", "42", "1E-7", "2"]
    assert sorted(from_lines) == sorted(from_files)


def test_strict_reads_keep_all_of_a_line(spark, tmp_dir):
    # Deliberately malformed lines, made up for this test.
    lines = ['{"age":1} {"age":2}', '{"age":3,"b":[1.50]}', "", '{"age":4}xyz']
    write(tmp_dir, "a.json", lines)
    (df,) = read_source(spark, tmp_dir, strict=True)
    assert df.columns == ["_corrupt_record", "age", "b", "source_file"]
    assert sorted(map(tuple, df.select("age", "_corrupt_record").collect()), key=repr) == sorted([(None, lines[0]), (3, None), (None, lines[3])], key=repr)
    (df,) = read_source(spark, tmp_dir, schema=declared_text_schema(["age"]), strict=True, keep_file_name=True)
    assert df.columns == ["age", "_corrupt_record", "source_file", "file_name"] and df.count() == 3


def test_keys_that_differ_by_case_are_two_columns(spark, tmp_dir):
    from sluice.sources.shapes import infer_types

    write(tmp_dir, "a.json", ['{"office": "x", "Office": 1}', '{"OFFICE": true}'])
    assert infer_types(spark, [f"file:{tmp_dir}/a.json"])[1].simpleString() == "struct<OFFICE:boolean,Office:bigint,office:string>"


def test_local_files_are_moved_without_calls_into_the_jvm(spark, tmp_dir):
    spark.range(3).selectExpr("cast(id as string) as value").coalesce(1).write.text(f"{tmp_dir}/made")
    fs = FileSystem(spark, tmp_dir)
    fs._fs = None
    fs.mkdirs(f"{tmp_dir}/kept/a b")
    part = next(e for e in fs.list(f"file://{tmp_dir}/made") if e.name.startswith("part-"))
    fs.rename(part.path, f"{tmp_dir}/kept/a b/g[1].txt")
    assert [(e.name, e.is_dir) for e in fs.list(f"{tmp_dir}/kept/a b")] == [("g[1].txt", False)]
    assert os.path.exists(f"{tmp_dir}/kept/a b/.g[1].txt.crc")
    fs.create_empty(f"{tmp_dir}/kept/none.json")
    assert os.path.getsize(f"{tmp_dir}/kept/none.json") == 0
    with pytest.raises(OSError):
        fs.rename(f"{tmp_dir}/made", f"{tmp_dir}/kept")
    assert sorted(r.value for r in spark.read.text(f"{tmp_dir}/kept/a b").collect()) == ["0", "1", "2"]


def test_files_of_a_scan_are_listed_by_a_few_tasks_per_core(spark, tmp_dir):
    for n in range(3):
        with open(f"{tmp_dir}/{n}.json", "w") as out:
            out.write('{"name":"Ana"}\n')
    assert read_source(spark, tmp_dir)[0].count() == 3
    tasks = int(spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism"))
    assert tasks <= max(32, 4 * spark.sparkContext.defaultParallelism)


def test_a_folder_is_scanned_by_one_path(spark, tmp_dir):
    for name in ["a.json", "b c.json", "_a=b.json"]:
        write(os.path.join(tmp_dir, "in é[1]"), name, ['{"name": "x"}'])
    write(os.path.join(tmp_dir, "in é[1]", "k=1"), "c.json", ['{"name": "y", "other": 1}'])
    df = read_source(spark, os.path.join(tmp_dir, "in é[1]"))[0]
    assert df.columns == ["name", SOURCE_FILE]
    assert sorted(map(tuple, df.collect())) == [("x", "a"), ("x", "b c")]
    assert "(1 paths)" in df._jdf.queryExecution().executedPlan().toString()
