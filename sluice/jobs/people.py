"""Jobs that follow people across records: where each one works, and who is who in two sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.names import office_key, person_key
from sluice.jobs.landing import PEOPLE_FOLDER, copied_files, data_file, people_line_records
from sluice.jobs.tables import load
from sluice.operators.routing import accepted
from sluice.plans.reports import hourly

STAFF_FOLDER = "landing/staff"


def _unbroken(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows of `office, first, records` that have the same office, within `keys` in order of `first`."""
    order = Window.partitionBy(*keys).orderBy("first")
    change = F.coalesce((F.lag("office").over(order) != F.col("office")).cast("int"), F.lit(1))
    numbered = runs.withColumn("run", F.sum(change).over(order))
    return numbered.groupBy(*keys, "run", "office").agg(F.min("first").alias("first"), F.sum("records").alias("records")).drop("run")


def office_periods(lines: DataFrame) -> DataFrame:
    """Each person's office history from the accepted records of landing lines.

    One row per person and unbroken run of records with the same office, in
    order of arrival. Files that repeat another file's content don't count.
    Runs are first formed within each hour, so that a person with very many
    records is spread over tasks, then joined over all hours.
    """
    copies = copied_files(lines).filter(F.concat_ws("/", "dir_path", "file_name") != F.col("original"))
    once = lines.join(copies, ["dir_path", "file_name"], "left_anti")
    numbered = once.select("text", F.struct("arrived_at", "line_id").alias("line"))
    records = accepted(people_line_records(numbered, keep=["line"], position="at"))
    named = records.select(
        person_key(F.col("name")).alias("person"),
        office_key(F.col("office")).alias("office"),
        F.struct("line.arrived_at", "line.line_id", "at").alias("first"),
        F.lit(1).alias("records"),
    ).filter("person is not null and office is not null")
    by_hour = _unbroken(named.withColumn("hour", hourly(F.col("first.arrived_at"))), ["person", "hour"]).drop("hour")
    own = Window.partitionBy("person").orderBy("first")
    return _unbroken(by_hour, ["person"]).select(
        "person",
        F.row_number().over(own).cast("long").alias("period"),
        "office",
        F.col("first.arrived_at").alias("valid_from"),
        F.lead("first.arrived_at").over(own).alias("valid_to"),
        "records",
    )


def _folder_lines(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    return load(spark, tables_dir, "person_lines").filter((F.col("dir_path") == folder) & data_file(F.col("file_name")))


def people_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which office each person had from when until when, and which one now."""
    return office_periods(_folder_lines(spark, tables_dir, PEOPLE_FOLDER))


def _halves(name: Column) -> Column:
    """Keys of which two names share one at least if a single edit makes them equal.

    An edit leaves the first or the second half of the shorter name in place.
    A name is the shorter one, of its own length, or the longer one by one.
    """
    size = F.char_length(name)

    def keys(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.xxhash64(F.lit("start"), shorter, F.left(name, half)), F.xxhash64(F.lit("end"), shorter, F.right(name, shorter - half))]

    return F.array(*keys(size), *keys(size - 1))


def match_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """`name, match, edits` for each distinct `name` of `left`: its equal in `right`, else all names there that one edit makes equal.

    An edit inserts, deletes or replaces one character. Names without a match
    have one row of nulls.
    """
    wanted, given = left.select("name").distinct(), right.select(F.col("name").alias("match")).distinct()
    equal = wanted.join(given, F.col("name") == F.col("match"), "left")
    same = equal.filter("match is not null").select("name", "match", F.lit(0).alias("edits"))
    others = equal.filter("match is null").select("name")
    keyed = others.withColumn("key", F.explode(_halves(F.col("name")))).join(given.withColumn("key", F.explode(_halves(F.col("match")))), "key")
    close = keyed.filter(F.levenshtein("name", "match", 1) == 1).select("name", "match").distinct()
    return same.unionByName(others.join(close, "name", "left").withColumn("edits", F.when(F.col("match").isNotNull(), 1)))


def match_staff_to_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff members looked up in the people intake despite typing slips, with both of their present offices."""
    def present(folder: str) -> DataFrame:
        return office_periods(_folder_lines(spark, tables_dir, folder)).filter("valid_to is null").select(F.col("person").alias("name"), "office")

    staff, people = present(STAFF_FOLDER), present(PEOPLE_FOLDER)
    matches = match_names(staff, people)
    joined = staff.withColumnRenamed("office", "staff_office").join(matches, "name").join(people.select(F.col("name").alias("match"), "office"), "match", "left")
    return joined.select(
        F.col("name").alias("staff_person"), "staff_office", F.col("match").alias("person"), "office", "edits",
        (F.col("staff_office") == F.col("office")).alias("same_office"),
    )
