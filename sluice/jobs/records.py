"""Jobs over typed people records (the `person_records` table).

These run the sample checks and additions on a table source instead of
files: the checks, the error list, routing and CONCAT behave exactly as in a
file dataflow. Each job takes (spark, tables_dir) and returns a DataFrame.
Constants ending in _SQL state the same result in DuckDB SQL over the tables
registered as views; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.checks import ERRORS, INT_TEXT_SHAPE, INT_TEXT_WHOLE_PART, IS_INT, NOT_NULL, failure, int_text_passes, int_text_value, message
from sluice.functions.concat import concat_fields
from sluice.operators.fields import add_fields, run_time
from sluice.operators.routing import KO, OK, accepted, rejected, status
from sluice.operators.validate import new_errors, validate_fields, validate_steps
from sluice.jobs.tables import load, scratch
from sluice.sinks.outputs import read_output, read_output_lines
from sluice.sinks.writer import CSV, JSON, OVERWRITE, Target, csv_ready, write_targets
from sluice.sources.files import SOURCE_FILE
from sluice.sources.paths import stem_column

# The checks of the sample dataflow, as (field, [checks]) rules.
SAMPLE_RULES = [("office", [NOT_NULL]), ("age", [NOT_NULL, IS_INT])]
# The sample's derived name: name and office joined by a vertical bar.
NAME_OFFICE = {"name": "name_office", "function": "CONCAT", "fields": ["name", "office"], "separator": "|"}


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed people records table."""
    return load(spark, tables_dir, "person_records")


def sample_validated(df: DataFrame) -> DataFrame:
    """The sample checks, keeping messages the records already carry."""
    return validate_fields(df, SAMPLE_RULES)


# DuckDB form of IS_INT on text (same patterns as the Spark predicate).
def _duck_is_int(c: str) -> str:
    whole = f"regexp_extract({c}, '{INT_TEXT_WHOLE_PART}', 1)"
    return f"coalesce(regexp_matches({c}, '{INT_TEXT_SHAPE}') AND ({whole} = '' OR TRY_CAST({whole} AS INTEGER) IS NOT NULL), false)"


def _duck_messages(*cases: str) -> str:
    return "list_filter([" + ", ".join(cases) + "], lambda x: x IS NOT NULL)"


# Order-preserving distinct of a DuckDB list.
def _duck_distinct(l: str) -> str:
    return f"list_filter({l}, lambda x, i: list_position({l}, x) = i)"


_SAMPLE_NEW = _duck_messages(
    "CASE WHEN office IS NULL THEN 'office: es nula' END",
    "CASE WHEN age IS NULL THEN 'age: es nula' END",
    f"CASE WHEN NOT {_duck_is_int('age')} THEN 'age: no es int' END",
)
_SAMPLE_ERRORS = _duck_distinct(f"list_concat(coalesce(arraycoderrorbyfield, []::VARCHAR[]), {_SAMPLE_NEW})")


# --- IS_INT -----------------------------------------------------------------


def check_is_int_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IS_INT on the text age of every record, with the message a failure adds."""
    df = records(spark, tables_dir)
    passes = int_text_passes(F.col("age"))
    return df.select(
        "record_id",
        "age",
        passes.alias("passes"),
        F.when(passes, F.lit(None).cast("string")).otherwise(F.lit(message("age", IS_INT))).alias("message"),
    )


CHECK_IS_INT_TEXT_SQL = f"""
SELECT record_id, age, {_duck_is_int('age')} AS passes,
       CASE WHEN {_duck_is_int('age')} THEN NULL ELSE 'age: no es int' END AS message
FROM person_records
"""

TYPED_INT_FIELDS = ["age_years", "score", "badge", "active"]


def typed_is_int_errors(df: DataFrame, fields: list[str]) -> DataFrame:
    """Messages of IS_INT on typed columns; nested columns raise before any output."""
    return df.select("record_id", new_errors(df, [(f, IS_INT) for f in fields]).alias("errors"))


def check_is_int_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IS_INT on bigint, double, decimal and boolean columns: non-null passes."""
    return typed_is_int_errors(records(spark, tables_dir), TYPED_INT_FIELDS)


CHECK_IS_INT_TYPED_SQL = f"""
SELECT record_id, {_duck_messages(*[f"CASE WHEN {c} IS NULL THEN '{c}: no es int' END" for c in TYPED_INT_FIELDS])} AS errors
FROM person_records
"""

# --- NOT_NULL and VALIDATE_FIELDS ---------------------------------------------

NOT_NULL_FIELDS = ["name", "office", "tags", "addr"]


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT_NULL on text, array and struct columns: only a null value fails."""
    df = records(spark, tables_dir)
    return df.select("record_id", new_errors(df, [(f, NOT_NULL) for f in NOT_NULL_FIELDS]).alias("errors"))


CHECK_NOT_NULL_SQL = f"""
SELECT record_id, {_duck_messages(*[f"CASE WHEN {c} IS NULL THEN '{c}: es nula' END" for c in NOT_NULL_FIELDS])} AS errors
FROM person_records
"""

VALIDATE_FIELDS_RULES = [("name", [NOT_NULL]), ("age", [NOT_NULL, IS_INT]), ("office", [NOT_NULL]), ("score", [IS_INT])]


def validate_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One VALIDATE_FIELDS step with several fields, every failure collected."""
    df = records(spark, tables_dir).drop(ERRORS)
    return validate_fields(df, VALIDATE_FIELDS_RULES).select("record_id", ERRORS)


VALIDATE_FIELDS_SQL = f"""
SELECT record_id, {_duck_messages(
    "CASE WHEN name IS NULL THEN 'name: es nula' END",
    "CASE WHEN age IS NULL THEN 'age: es nula' END",
    f"CASE WHEN NOT {_duck_is_int('age')} THEN 'age: no es int' END",
    "CASE WHEN office IS NULL THEN 'office: es nula' END",
    "CASE WHEN score IS NULL THEN 'score: no es int' END",
)} AS arraycoderrorbyfield
FROM person_records
"""

ACCUMULATION_STEPS = [
    [("office", [NOT_NULL]), ("age", [NOT_NULL, IS_INT])],
    [("age", [NOT_NULL, IS_INT]), ("name", [NOT_NULL])],
]


def error_accumulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two steps on records that already carry messages: old first, each text once."""
    df = validate_steps(records(spark, tables_dir), ACCUMULATION_STEPS)
    return df.select("record_id", ERRORS, status(df).alias("status"))


_ACCUM_NEW = _duck_messages(
    "CASE WHEN office IS NULL THEN 'office: es nula' END",
    "CASE WHEN age IS NULL THEN 'age: es nula' END",
    f"CASE WHEN NOT {_duck_is_int('age')} THEN 'age: no es int' END",
    "CASE WHEN name IS NULL THEN 'name: es nula' END",
)

ERROR_ACCUMULATION_SQL = f"""
WITH v AS (
  SELECT record_id, {_duck_distinct(f"list_concat(coalesce(arraycoderrorbyfield, []::VARCHAR[]), {_ACCUM_NEW})")} AS arraycoderrorbyfield
  FROM person_records)
SELECT record_id, arraycoderrorbyfield, CASE WHEN len(arraycoderrorbyfield) > 0 THEN 'KO' ELSE 'OK' END AS status
FROM v
"""


def validate_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validating validated records again changes no message list and no route."""
    first = sample_validated(records(spark, tables_dir))
    second = sample_validated(first.withColumnRenamed(ERRORS, "_first").withColumn(ERRORS, F.col("_first")))
    return second.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("_first") == F.col(ERRORS), 0).otherwise(1)).cast("bigint").alias("changed"),
        F.sum(F.when(F.size(ERRORS) > 0, 1).otherwise(0)).cast("bigint").alias("ko_rows"),
    )


VALIDATE_IDEMPOTENT_SQL = f"""
SELECT count(*) AS rows, 0::BIGINT AS changed,
       sum(CASE WHEN len({_SAMPLE_ERRORS}) > 0 THEN 1 ELSE 0 END)::BIGINT AS ko_rows
FROM person_records
"""

# --- ADD_FIELDS -------------------------------------------------------------

CHAIN_FIELDS = [
    NAME_OFFICE,
    {"name": "label", "function": "CONCAT", "fields": ["name_office", "age"], "separator": "-"},
    {"name": "office", "function": "CONCAT", "fields": ["office"], "separator": ""},
]


def add_fields_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived columns in order, later ones using earlier ones, office replaced in place."""
    df = add_fields(records(spark, tables_dir), CHAIN_FIELDS)
    return df.select("record_id", "office", "name_office", "label")


ADD_FIELDS_CHAIN_SQL = """
SELECT record_id, concat_ws('', office) AS office, concat_ws('|', name, office) AS name_office,
       concat_ws('-', concat_ws('|', name, office), age) AS label
FROM person_records
"""


def add_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of a run stamped with the same processing time."""
    df = add_fields(records(spark, tables_dir), [{"name": "dt", "function": "CURRENT_TIMESTAMP"}], run_time())
    return df.select("record_id", "dt")


def concat_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text columns joined with and without a separator, nulls skipped, '' kept."""
    df = records(spark, tables_dir)
    fields = ["name", "age", "office"]
    return df.select(
        "record_id",
        concat_fields(df.schema, fields, "|").alias("by_pipe"),
        concat_fields(df.schema, fields, "").alias("no_sep"),
    )


CONCAT_FIELDS_SQL = """
SELECT record_id, concat_ws('|', name, age, office) AS by_pipe, concat_ws('', name, age, office) AS no_sep
FROM person_records
"""

CONCAT_ARRAY_FIELDS = ["name", "tags", "age_years", "score", "badge", "active"]


def concat_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed-type columns and arrays joined into one text; structs are refused."""
    df = records(spark, tables_dir)
    return df.select("record_id", concat_fields(df.schema, CONCAT_ARRAY_FIELDS, "-").alias("joined"))


# --- routing ----------------------------------------------------------------


def route_ok(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with no message, without the message column."""
    return accepted(sample_validated(records(spark, tables_dir))).select("record_id", "name", "age", "office")


def route_ko(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with at least one message, with their messages."""
    return rejected(sample_validated(records(spark, tables_dir))).select("record_id", "name", "age", "office", ERRORS)


ROUTE_OK_SQL = f"""
SELECT record_id, name, age, office FROM person_records WHERE len({_SAMPLE_ERRORS}) = 0
"""

ROUTE_KO_SQL = f"""
SELECT record_id, name, age, office, {_SAMPLE_ERRORS} AS arraycoderrorbyfield
FROM person_records WHERE len({_SAMPLE_ERRORS}) > 0
"""


def people_table_run(df: DataFrame, run_ts=None) -> DataFrame:
    """The sample checks and additions on a table source, with stem and status."""
    df = df.withColumn(SOURCE_FILE, stem_column(F.col(SOURCE_FILE)))
    df = add_fields(sample_validated(df), [NAME_OFFICE], run_ts)
    return df.withColumn("status", status(df))


def people_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample job on a table source; OK and KO rows are written per stem as JSON."""
    df = people_table_run(records(spark, tables_dir))
    out = scratch(spark, "people-from-table")
    targets = [Target(f"{out}/ok", OK, JSON, OVERWRITE), Target(f"{out}/ko", KO, JSON, OVERWRITE)]
    write_targets(spark, [df.drop("status")], targets)
    return df.select("record_id", SOURCE_FILE, "status", ERRORS, "name_office")


PEOPLE_FROM_TABLE_SQL = f"""
SELECT record_id, regexp_replace(source_file, '\\.[^.]*$', '') AS source_file,
       CASE WHEN len({_SAMPLE_ERRORS}) > 0 THEN 'KO' ELSE 'OK' END AS status,
       {_SAMPLE_ERRORS} AS arraycoderrorbyfield, concat_ws('|', name, office) AS name_office
FROM person_records
"""

# --- sinks ------------------------------------------------------------------

SINK_COLUMNS = ["record_id", "name", "age", "office", ERRORS]


def _written_ko(spark: SparkSession, tables_dir: str, fmt: str, columns: list[str]):
    df = sample_validated(records(spark, tables_dir))
    df = df.withColumn(SOURCE_FILE, stem_column(F.col(SOURCE_FILE))).select(*columns, SOURCE_FILE)
    out = scratch(spark, f"sink-{fmt.lower()}") + "/ko"
    write_targets(spark, [df], [Target(out, KO, fmt, OVERWRITE)])
    return out


def sink_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records written as JSON Lines per stem; the exact lines written."""
    out = _written_ko(spark, tables_dir, JSON, SINK_COLUMNS + ["loaded_at"])
    lines = read_output_lines(spark, out)
    if lines is None:
        return spark.createDataFrame([], "source_file string, line string")
    return lines.select(SOURCE_FILE, "line")


def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records written as CSV with a header per stem; the data lines written."""
    out = _written_ko(spark, tables_dir, CSV, SINK_COLUMNS)
    lines = read_output_lines(spark, out)
    if lines is None:
        return spark.createDataFrame([], "source_file string, line string")
    return lines.filter(F.col("line") != F.lit(",".join(SINK_COLUMNS))).select(SOURCE_FILE, "line")


# Characters Spark's CSV writer drops from both ends of a text value.
_CSV_OUTER_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def sink_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records written as CSV, read back with the header, compared per stem with what was routed.

    CSV keeps neither types nor nesting, so routed rows are compared as the
    text a CSV sink writes (numbers as text, the message list as JSON text).
    Rows are compared as multisets by their JSON rendering, which tells null
    from the empty string. The writer also drops outer white space of text
    values, so a second comparison trims both sides first.
    """
    df = sample_validated(records(spark, tables_dir))
    df = df.withColumn(SOURCE_FILE, stem_column(F.col(SOURCE_FILE))).select(*SINK_COLUMNS, SOURCE_FILE)
    routed = csv_ready(rejected(df))
    routed = routed.select(SOURCE_FILE, *[F.col(c).cast("string").alias(c) for c in SINK_COLUMNS])
    out = _written_ko(spark, tables_dir, CSV, SINK_COLUMNS)
    back = read_output(spark, out, CSV, T.StructType([T.StructField(c, T.StringType()) for c in SINK_COLUMNS]))
    if back is None:
        back = spark.createDataFrame([], routed.schema)
    back = back.select(SOURCE_FILE, *SINK_COLUMNS)

    def keyed(frame: DataFrame, side: str) -> DataFrame:
        exact = F.to_json(F.struct(*SINK_COLUMNS))
        trimmed = F.to_json(F.struct(*[F.regexp_replace(c, _CSV_OUTER_SPACE, "").alias(c) for c in SINK_COLUMNS]))
        return frame.select(SOURCE_FILE, exact.alias("row"), trimmed.alias("trimmed"), F.lit(side).alias("side"))

    both = keyed(routed, "routed").unionByName(keyed(back, "read"))

    def matched(key: str) -> DataFrame:
        counts = both.groupBy(SOURCE_FILE, key).agg(
            F.sum((F.col("side") == "routed").cast("bigint")).alias("r"),
            F.sum((F.col("side") == "read").cast("bigint")).alias("b"),
        )
        return counts.groupBy(SOURCE_FILE).agg(
            F.sum("r").alias("routed_rows"), F.sum("b").alias("read_rows"), F.sum(F.least("r", "b")).alias(key)
        )

    exact = matched("row").withColumnRenamed("row", "exact_rows")
    trimmed = matched("trimmed").select(SOURCE_FILE, F.col("trimmed").alias("equal_after_trim_rows"))
    return exact.join(trimmed, SOURCE_FILE).select(SOURCE_FILE, "routed_rows", "read_rows", "exact_rows", "equal_after_trim_rows")


# --- reports ----------------------------------------------------------------


def rejection_rate_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejection share per office value exactly as written (null is its own group)."""
    df = sample_validated(records(spark, tables_dir))
    ko = (F.size(ERRORS) > 0).cast("int")
    return (
        df.groupBy("office")
        .agg(F.count(F.lit(1)).alias("records"), F.sum(ko).cast("bigint").alias("ko_rows"))
        .withColumn("ko_share", F.col("ko_rows") / F.col("records"))
    )


REJECTION_RATE_BY_OFFICE_SQL = f"""
SELECT office, count(*) AS records, sum(CASE WHEN len({_SAMPLE_ERRORS}) > 0 THEN 1 ELSE 0 END)::BIGINT AS ko_rows,
       sum(CASE WHEN len({_SAMPLE_ERRORS}) > 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS ko_share
FROM person_records GROUP BY office
"""


def accepted_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-number value of every accepted record's age."""
    return route_ok(spark, tables_dir).select(int_text_value(F.col("age")).alias("age_value"))


def valid_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records per whole-number age."""
    return accepted_ages(spark, tables_dir).groupBy("age_value").agg(F.count(F.lit(1)).alias("records"))


_DUCK_WHOLE = f"regexp_extract(age, '{INT_TEXT_WHOLE_PART}', 1)"
VALID_AGE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN {_DUCK_WHOLE} = '' THEN 0 ELSE CAST({_DUCK_WHOLE} AS INTEGER) END AS age_value, count(*) AS records
FROM person_records WHERE len({_SAMPLE_ERRORS}) = 0 GROUP BY 1
"""

# White space trimmed from office values before case folding: ASCII space and
# control characters plus the Unicode space separators.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def office_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Office values grouped by their trimmed, upper-cased form, with every raw spelling."""
    df = records(spark, tables_dir).filter(F.col("office").isNotNull())
    norm = F.upper(F.regexp_replace("office", _OUTER_SPACE, ""))
    return (
        df.withColumn("office_norm", norm)
        .filter(F.col("office_norm") != "")
        .groupBy("office_norm")
        .agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_set("office")).alias("variants"))
    )


def record_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id values delivered more than once, with their number of rows."""
    return (
        records(spark, tables_dir)
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


RECORD_DUPLICATES_SQL = """
SELECT record_id, count(*) AS copies FROM person_records GROUP BY record_id HAVING count(*) > 1
"""


def approx_distinct_names_by_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per office (1% relative error)."""
    return (
        records(spark, tables_dir)
        .filter(F.col("office").isNotNull())
        .groupBy("office")
        .agg(F.approx_count_distinct("name", 0.01).cast("bigint").alias("names_est"))
    )


QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_valid_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of accepted ages, rank error at most n/10000."""
    ages = accepted_ages(spark, tables_dir)
    est = ages.agg(F.percentile_approx("age_value", QUANTILES, 10000).alias("est"))
    return est.select(
        F.posexplode("est").alias("i", "age_est")
    ).select(F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"), F.col("age_est").cast("int"))


# --- customer-derived people -----------------------------------------------


def customer_people(customer: DataFrame) -> DataFrame:
    """Dirty people records derived from customers, for data-quality checks."""
    k = F.col("c_custkey")
    return customer.select(
        k.alias("id"),
        F.when(k % 13 == 0, F.lit(None)).otherwise(F.col("c_name")).alias("name"),
        F.when(k % 7 == 0, F.lit(None)).when(k % 7 == 1, F.lit("")).otherwise(F.col("c_mktsegment")).alias("office"),
        F.when(k % 10 == 0, F.lit(None))
        .when(k % 10 == 1, F.lit("abc"))
        .when(k % 10 == 2, F.lit("12.9"))
        .when(k % 10 == 3, F.lit("2147483648"))
        .when(k % 10 == 4, F.lit(" 42 "))
        .otherwise((F.lit(18) + F.col("c_nationkey")).cast("string"))
        .alias("age"),
        F.concat(F.lit("f"), (k % 3).cast("string")).alias("file_stem"),
        F.col("c_nationkey"),
    )


def customer_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People derived from customer with the sample checks and name_office applied."""
    df = customer_people(load(spark, tables_dir, "customer"))
    return add_fields(validate_fields(df, SAMPLE_RULES), [NAME_OFFICE])


def customer_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected customer-derived people with their reasons joined by ';'."""
    df = rejected(customer_checked(spark, tables_dir))
    return df.select("id", "name", "office", "age", "file_stem", F.array_join(ERRORS, ";").alias("errors"), "name_office")


_CUSTOMER_PEOPLE_SQL = """
  SELECT c_custkey AS id,
         CASE WHEN c_custkey % 13 = 0 THEN NULL ELSE c_name END AS name,
         CASE c_custkey % 7 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE c_mktsegment END AS office,
         CASE c_custkey % 10 WHEN 0 THEN NULL WHEN 1 THEN 'abc' WHEN 2 THEN '12.9'
              WHEN 3 THEN '2147483648' WHEN 4 THEN ' 42 '
              ELSE CAST(18 + c_nationkey AS VARCHAR) END AS age,
         'f' || CAST(c_custkey % 3 AS VARCHAR) AS file_stem,
         c_nationkey
  FROM customer"""

_CUSTOMER_ERRORS = _duck_messages(
    "CASE WHEN office IS NULL THEN 'office: es nula' END",
    "CASE WHEN age IS NULL THEN 'age: es nula' END",
    f"CASE WHEN NOT {_duck_is_int('age')} THEN 'age: no es int' END",
)

CUSTOMER_REJECTIONS_SQL = f"""
WITH p AS ({_CUSTOMER_PEOPLE_SQL}),
v AS (SELECT *, {_CUSTOMER_ERRORS} AS e FROM p)
SELECT id, name, office, age, file_stem, array_to_string(e, ';') AS errors, concat_ws('|', name, office) AS name_office
FROM v WHERE len(e) > 0
"""


def customer_rejections_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected customer-derived people per nation and per message."""
    df = customer_checked(spark, tables_dir)

    def carrying(text: str):
        return F.sum(F.array_contains(ERRORS, text).cast("int")).cast("bigint")

    per_nation = df.groupBy("c_nationkey").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.size(ERRORS) == 0).cast("int")).cast("bigint").alias("ok_rows"),
        F.sum((F.size(ERRORS) > 0).cast("int")).cast("bigint").alias("ko_rows"),
        carrying(message("office", NOT_NULL)).alias("office_null"),
        carrying(message("age", NOT_NULL)).alias("age_null"),
        carrying(message("age", IS_INT)).alias("age_not_int"),
    )
    nation = load(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    # Customers are aggregated before the join, so only one row per nation
    # key meets the nation table; the planner picks the join strategy by size.
    joined = nation.join(per_nation, nation.n_nationkey == per_nation.c_nationkey, "left")
    counts = ["rows", "ok_rows", "ko_rows", "office_null", "age_null", "age_not_int"]
    return joined.select(
        F.col("n_nationkey").cast("int"), "n_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


CUSTOMER_REJECTIONS_BY_NATION_SQL = f"""
WITH p AS ({_CUSTOMER_PEOPLE_SQL}),
v AS (SELECT *, {_CUSTOMER_ERRORS} AS e FROM p),
g AS (SELECT c_nationkey, count(*) AS rows,
             sum(CASE WHEN len(e) = 0 THEN 1 ELSE 0 END) AS ok_rows,
             sum(CASE WHEN len(e) > 0 THEN 1 ELSE 0 END) AS ko_rows,
             sum(CASE WHEN list_contains(e, 'office: es nula') THEN 1 ELSE 0 END) AS office_null,
             sum(CASE WHEN list_contains(e, 'age: es nula') THEN 1 ELSE 0 END) AS age_null,
             sum(CASE WHEN list_contains(e, 'age: no es int') THEN 1 ELSE 0 END) AS age_not_int
      FROM v GROUP BY c_nationkey)
SELECT CAST(n_nationkey AS INTEGER) AS n_nationkey, n_name,
       coalesce(rows, 0)::BIGINT AS rows, coalesce(ok_rows, 0)::BIGINT AS ok_rows, coalesce(ko_rows, 0)::BIGINT AS ko_rows,
       coalesce(office_null, 0)::BIGINT AS office_null, coalesce(age_null, 0)::BIGINT AS age_null,
       coalesce(age_not_int, 0)::BIGINT AS age_not_int
FROM nation LEFT JOIN g ON n_nationkey = c_nationkey
"""


# --- why ages fail IS_INT ----------------------------------------------------

# Failure kinds of a text age, tried in this order; the first that matches names it.
_OUTER = r"[\x00-\x20\x7F]*"
AGE_FAILURE_KINDS = [
    ("blank", rf"\A{_OUTER}\z"),
    ("exponent", rf"\A{_OUTER}[+-]?[0-9]*\.?[0-9]+[eE][+-]?[0-9]+{_OUTER}\z"),
    ("hex", rf"\A{_OUTER}[+-]?0[xX][0-9a-fA-F]+{_OUTER}\z"),
    ("non_ascii_digits", r"[^\x00-\x7F]"),
    ("out_of_range", INT_TEXT_SHAPE),
    ("word", r"[A-Za-z]"),
]


def age_rejection_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why text ages fail IS_INT: records per failure kind, with the smallest example."""
    df = records(spark, tables_dir).filter(~int_text_passes(F.col("age")))
    kind = F.when(F.col("age").isNull(), F.lit("null")).when(F.col("age") == "", F.lit("empty"))
    for name, pattern in AGE_FAILURE_KINDS:
        kind = kind.when(F.col("age").rlike(pattern), F.lit(name))
    kind = kind.otherwise(F.lit("other"))
    return df.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("records"), F.min("age").alias("example"))


_DUCK_KIND = (
    "CASE WHEN age IS NULL THEN 'null' WHEN age = '' THEN 'empty' "
    + " ".join(f"WHEN regexp_matches(age, '{p}') THEN '{n}'" for n, p in AGE_FAILURE_KINDS)
    + " ELSE 'other' END"
)

AGE_REJECTION_KINDS_SQL = f"""
SELECT {_DUCK_KIND} AS kind, count(*) AS records, min(age) AS example
FROM person_records WHERE NOT {_duck_is_int('age')} GROUP BY 1
"""
