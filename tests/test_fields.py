import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.checks import CheckError
from sluice.functions.concat import concat_fields
from sluice.operators.fields import add_fields


def test_concat_mixed_values(spark):
    df = spark.sql("SELECT 'x' AS s, CAST(NULL AS STRING) AS n, 1L AS i, 1.5D AS d, true AS b, array('p', NULL, 'q') AS a, array(1, 2) AS ai")
    row = df.select(
        concat_fields(df.schema, ["s", "n", "i", "d", "b"], "-").alias("one"),
        concat_fields(df.schema, ["s", "a"], "-").alias("two"),
        concat_fields(df.schema, ["s", "ai"], "-").alias("three"),
        concat_fields(df.schema, ["n", "n"], "-").alias("none"),
    ).first()
    assert row.one == "x-1-1.5-true"
    assert row.two == "x-p-q"
    assert row.three == "x-1-2"
    assert row.none == ""


def test_concat_keeps_empty_strings(spark):
    df = spark.sql("SELECT 'x' AS a, '' AS b, 'y' AS c")
    assert df.select(concat_fields(df.schema, ["a", "b", "c"], "-")).first()[0] == "x--y"


def test_concat_refuses_structs(spark):
    df = spark.sql("SELECT named_struct('city', 'c') AS addr")
    with pytest.raises(CheckError):
        concat_fields(df.schema, ["addr"], "-")


def test_add_fields_in_order_and_in_place(spark):
    df = spark.createDataFrame([("Ana", None, "31")], "name string, office string, age string")
    fields = [
        {"name": "name_office", "function": "CONCAT", "fields": ["name", "office"], "separator": "|"},
        {"name": "label", "function": "CONCAT", "fields": ["name_office", "age"], "separator": "-"},
        {"name": "office", "function": "CONCAT", "fields": ["office"], "separator": ""},
    ]
    out = add_fields(df, fields)
    assert out.columns == ["name", "office", "age", "name_office", "label"]
    assert tuple(out.first()) == ("Ana", "", "31", "Ana", "Ana-31")


def test_one_timestamp_per_run(spark):
    stamp = dt.datetime(2026, 2, 3, 4, 5, 6, 789000, tzinfo=dt.timezone.utc)
    df = add_fields(spark.range(50).repartition(5), [{"name": "dt", "function": "CURRENT_TIMESTAMP"}], stamp)
    values = {r.dt for r in df.select("dt").collect()}
    assert len(values) == 1
    assert df.select(F.unix_micros("dt")).first()[0] == int(stamp.timestamp() * 1_000_000)


def test_unknown_function_raises(spark):
    with pytest.raises(CheckError):
        add_fields(spark.range(1), [{"name": "x", "function": "NOW"}])
