import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.checks import CheckError, failure, int_text_passes, int_text_value, is_int_passes, message

PASSING_TEXT = ["12", " 12 ", "\t12\n", "+7", "-7", "007", "12.9", "12.", ".5", ".", "-.", "2147483647", "-2147483648", "2147483647.9"]
FAILING_TEXT = [None, "", " ", "+", "abc", "1 2", "1,000", "12L", "0x1F", "1e3", "1.2.3", "NaN", "true", "2147483648", "-2147483649", "٣٤"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_is_int_text_truth_table(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [(v, True) for v in PASSING_TEXT] + [(v, False) for v in FAILING_TEXT]
        df = spark.createDataFrame(rows, "v string, expected boolean")
        got = df.select("v", "expected", int_text_passes(F.col("v")).alias("passes")).collect()
        assert [(r.v, r.passes) for r in got] == [(r.v, r.expected) for r in got]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_is_int_text_agrees_with_lenient_cast(spark):
    """Seeded random strings: the predicate equals Spark's non-ANSI cast to int."""
    rng = random.Random(7)
    alphabet = "0123456789+-.eEx, \t\n\r\x00\x1f\x7f9"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(20000)]
    values += [str(rng.randint(-(2**33), 2**33)) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        diff = df.filter(int_text_passes(F.col("v")) != F.col("v").cast("int").isNotNull()).count()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert diff == 0


def test_int_text_value(spark):
    df = spark.createDataFrame([("12.9",), (" 42 ",), ("+7",), (".5",), (".",), ("-0",)], "v string")
    assert [r[0] for r in df.select(int_text_value(F.col("v"))).collect()] == [12, 42, 7, 0, 0, 0]


def test_is_int_typed_columns(spark):
    schema = "a bigint, d double, m decimal(24,0), b boolean"
    from decimal import Decimal

    df = spark.createDataFrame([(3000000000, float("nan"), Decimal("123456789012345678901234"), True), (None, None, None, None)], schema)
    checks = [is_int_passes(F.col(f.name), f.dataType, f.name).alias(f.name) for f in df.schema.fields]
    rows = df.select(*checks).collect()
    assert list(rows[0]) == [True, True, True, True]
    assert list(rows[1]) == [False, False, False, False]


def test_nested_columns_are_refused(spark):
    df = spark.createDataFrame([(["x"], ("c", "z"))], "tags array<string>, addr struct<city:string,zip:string>")
    for name in ("tags", "addr"):
        with pytest.raises(CheckError, match=name):
            failure(df.schema, name, "IS_INT")


def test_absent_and_case_mismatched_fields_raise(spark):
    df = spark.createDataFrame([("x",)], "office string")
    with pytest.raises(CheckError):
        failure(df.schema, "Office", "NOT_NULL")


def test_messages():
    assert message("age", "NOT_NULL") == "age: es nula"
    assert message("age", "IS_INT") == "age: no es int"
