"""Jobs over the given tables, compared with their DuckDB SQL or a brute-force version."""

import collections
import datetime as dt
import glob
import json
import math
import os
import re

import duckdb
import pytest

from sluice.jobs import records

SQL_JOBS = {
    records.check_is_int_text: records.CHECK_IS_INT_TEXT_SQL,
    records.check_is_int_typed: records.CHECK_IS_INT_TYPED_SQL,
    records.check_not_null: records.CHECK_NOT_NULL_SQL,
    records.validate_fields_job: records.VALIDATE_FIELDS_SQL,
    records.error_accumulation: records.ERROR_ACCUMULATION_SQL,
    records.validate_idempotent: records.VALIDATE_IDEMPOTENT_SQL,
    records.add_fields_chain: records.ADD_FIELDS_CHAIN_SQL,
    records.concat_fields_job: records.CONCAT_FIELDS_SQL,
    records.route_ok: records.ROUTE_OK_SQL,
    records.route_ko: records.ROUTE_KO_SQL,
    records.people_from_table: records.PEOPLE_FROM_TABLE_SQL,
    records.rejection_rate_by_office: records.REJECTION_RATE_BY_OFFICE_SQL,
    records.valid_age_histogram: records.VALID_AGE_HISTOGRAM_SQL,
    records.record_duplicates: records.RECORD_DUPLICATES_SQL,
    records.customer_rejections: records.CUSTOMER_REJECTIONS_SQL,
    records.age_rejection_kinds: records.AGE_REJECTION_KINDS_SQL,
    records.customer_rejections_by_nation: records.CUSTOMER_REJECTIONS_BY_NATION_SQL,
}


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for f in glob.glob(f"{tables}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return con


@pytest.mark.parametrize("job", list(SQL_JOBS), ids=lambda j: j.__name__)
def test_job_matches_sql(spark, tables, duck, job):
    df = job(spark, tables)
    expected = duck.execute(SQL_JOBS[job]).fetchall()
    assert [c[0] for c in duck.description] == df.columns
    assert rows(df.collect()) == rows(expected)


def test_customer_rejections_counts(spark, tables_root):
    assert records.customer_rejections(spark, f"{tables_root}/sf0.001").count() == 60
    assert records.customer_rejections(spark, f"{tables_root}/sf0.01").count() == 600


def test_check_is_int_typed_refuses_nested(spark, tables):
    from sluice.functions.checks import CheckError

    with pytest.raises(CheckError):
        records.typed_is_int_errors(records.records(spark, tables), ["age_years", "tags"])


def test_concat_arrays_refuses_struct(spark, tables):
    from sluice.functions.checks import CheckError
    from sluice.functions.concat import concat_fields

    df = records.records(spark, tables)
    with pytest.raises(CheckError):
        concat_fields(df.schema, ["name", "addr"], "-")


def test_office_spelling_variants(spark, tables, duck):
    got = {r.office_norm: (r.records, list(r.variants)) for r in records.office_spelling_variants(spark, tables).collect()}
    expected = collections.defaultdict(lambda: [0, set()])
    for (office,) in duck.execute("SELECT office FROM person_records WHERE office IS NOT NULL").fetchall():
        key = re.sub(r"^[\s\u0085   -     　]+|[\s\u0085   -     　]+$", "", office).upper()
        if key:
            expected[key][0] += 1
            expected[key][1].add(office)
    assert got == {k: (n, sorted(v)) for k, (n, v) in expected.items()}


def test_approx_distinct_names_within_bounds(spark, tables, duck):
    exact = dict(duck.execute("SELECT office, count(DISTINCT name) FROM person_records WHERE office IS NOT NULL GROUP BY office").fetchall())
    got = {r.office: r.names_est for r in records.approx_distinct_names_by_office(spark, tables).collect()}
    assert set(got) == set(exact)
    for office, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(got[office] - n) <= bound
        assert n == 0 or got[office] >= 1


def test_approx_quantiles_rank_error(spark, tables):
    ages = sorted(r[0] for r in records.accepted_ages(spark, tables).collect())
    n = len(ages)
    for r in records.approx_valid_age_quantiles(spark, tables).collect():
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, a in enumerate(ages) if a == r.age_est]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_sink_csv_round_trip(spark, tables, duck):
    ko = duck.execute(
        "SELECT regexp_replace(source_file, '\\.[^.]*$', ''), name, age, office FROM person_records "
        f"WHERE len({records._SAMPLE_ERRORS}) > 0"
    ).fetchall()
    expected = collections.defaultdict(lambda: [0, 0])
    for stem, *values in ko:
        counts = expected[stem]
        counts[0] += 1
        # The CSV writer trims characters up to U+0020 from both ends of text.
        if not any(isinstance(v, str) and v and (ord(v[0]) <= 32 or ord(v[-1]) <= 32) for v in values):
            counts[1] += 1
    got = {
        r.source_file: (r.routed_rows, r.read_rows, r.exact_rows, r.equal_after_trim_rows)
        for r in records.sink_csv_round_trip(spark, tables).collect()
    }
    assert got == {s: (n, n, x, n) for s, (n, x) in expected.items()}
    assert any(x < n for n, x in expected.values())
