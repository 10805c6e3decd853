import pytest

from sluice.functions.checks import ERRORS, CheckError
from sluice.operators.routing import accepted, rejected, status
from sluice.operators.validate import validate_fields, validate_steps

SAMPLE = [("office", ["NOT_NULL"]), ("age", ["NOT_NULL", "IS_INT"])]

# Made-up people rows in the shape of the sample source.
PEOPLE = [
    ("Ana", "31", "MADRID"),
    ("Bo", "40", None),
    ("Cy", None, "LIMA"),
    ("Di", "abc", "QUITO"),
    ("Eli", "12.9", ""),
    (None, "22", "RIO"),
    ("Gus", None, None),
]


def people(spark):
    return spark.createDataFrame(PEOPLE, "name string, age string, office string")


def test_messages_in_rule_order_without_short_circuit(spark):
    out = validate_fields(people(spark), SAMPLE).select("name", ERRORS).collect()
    got = {r.name: r[ERRORS] for r in out}
    assert got["Ana"] == []
    assert got["Bo"] == ["office: es nula"]
    assert got["Cy"] == ["age: es nula", "age: no es int"]
    assert got["Di"] == ["age: no es int"]
    assert got["Eli"] == []
    assert got[None] == []
    assert got["Gus"] == ["office: es nula", "age: es nula", "age: no es int"]


def test_no_rules_no_error_column(spark):
    assert ERRORS not in validate_fields(people(spark), []).columns


def test_existing_messages_kept_first_and_null_lists_empty(spark):
    df = spark.createDataFrame(
        [("x", None, ["age: no es int", "old"]), ("y", "5", None), ("z", "5", ["old", "old"])],
        f"name string, age string, {ERRORS} array<string>",
    )
    out = {r.name: r[ERRORS] for r in validate_steps(df, [[("age", ["NOT_NULL", "IS_INT"])], [("name", ["NOT_NULL"])]]).collect()}
    assert out["x"] == ["age: no es int", "old", "age: es nula"]
    assert out["y"] == []
    assert out["z"] == ["old"]


def test_validating_twice_changes_nothing(spark):
    once = validate_fields(people(spark), SAMPLE)
    twice = validate_fields(once, SAMPLE)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_routes_partition_the_rows(spark):
    df = validate_fields(people(spark), SAMPLE)
    ok, ko = accepted(df), rejected(df)
    assert ERRORS not in ok.columns and ERRORS in ko.columns
    assert ok.count() + ko.count() == len(PEOPLE)
    assert {r.name for r in ok.collect()} == {"Ana", "Eli", None}
    assert df.select(status(df).alias("s")).groupBy("s").count().count() == 2


def test_unvalidated_source_routes_everything_ok(spark):
    df = people(spark)
    assert accepted(df).count() == len(PEOPLE)
    assert rejected(df).count() == 0


def test_dotted_field_name_is_one_column(spark):
    df = spark.sql("SELECT 1 AS `a.b`, named_struct('b', 2) AS a UNION ALL SELECT NULL, named_struct('b', 2)")
    out = validate_fields(df, [("a.b", ["NOT_NULL"])]).select(ERRORS).collect()
    assert [r[0] for r in out] == [[], ["a.b: es nula"]]


def test_unknown_check_raises(spark):
    with pytest.raises(CheckError):
        validate_fields(people(spark), [("age", ["IS_DATE"])])


def _plan_text(df, physical=False):
    qe = df._jdf.queryExecution()
    return (qe.executedPlan() if physical else qe.optimizedPlan()).toString()


def test_plan_size_is_linear_in_checks(spark):
    columns = [f"c{i}" for i in range(8)]
    df = spark.createDataFrame([tuple(str(i) for i in range(8))], ", ".join(f"{c} string" for c in columns))

    def branches(k):
        rules = [(c, ["NOT_NULL"]) for c in columns[:k]]
        return _plan_text(rejected(validate_fields(df, rules))).count("CASE WHEN")

    counts = {k: branches(k) for k in (2, 4, 8)}
    # One branch per check: chaining each check on the previous list would double the plan per check.
    assert counts[8] <= 4 * counts[2] and counts[4] <= 2 * counts[2], counts


def test_checks_and_routing_stay_in_generated_code(spark):
    plan = _plan_text(rejected(validate_fields(people(spark), SAMPLE)), physical=True)
    operators = [line.lstrip(" +-:") for line in plan.splitlines() if "Project [" in line or "Filter " in line]
    # '*(n)' marks an operator compiled inside whole-stage code generation.
    assert operators and all(op.startswith("*(") for op in operators), plan
    assert "Python" not in plan
