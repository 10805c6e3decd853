"""Per-file and merged schemas of JSON Lines files, from one pass over their lines.

Every line is parsed as a variant, and Spark's own `schema_of_variant_agg`
merges the schemas of each file's records, and of all files together. Before
that, two details are brought in line with how Spark types JSON files: an
empty string says nothing about a type, and a number written with a fraction
is a double. The driver receives one row per file.

Keys are told apart by case, so `office` and `Office` are two columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.files import CORRUPT, FILE_NAME
from sluice.sources.lines import is_blank, scan_lines

# A value stands behind '[', ':' or ',' and before ',', ']' or '}'.
EMPTY_TEXT = r'([\[:,]\s*)""(?=\s*[,\]}])'
FRACTION = r"([\[:,]\s*-?[0-9]+\.[0-9]+)(?=\s*[,\]}])"
# Values of no or of several kinds are text in a DataFrame.
NO_SINGLE_TYPE = re.compile(r"(?<=: )(?:VOID|VARIANT)(?=[,>])|(?<=ARRAY<)(?:VOID|VARIANT)(?=>)")


def line_variants(line: Column) -> Column:
    """The records of a line as variants; null when it is neither one object nor one array of objects."""
    typed = F.regexp_replace(F.regexp_replace(line, EMPTY_TEXT, "$1null"), FRACTION, "$1e0")
    # Inside brackets, anything behind the line's first value is an error or a second element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), typed, F.lit("]"))), "$", "array<variant>")

    def is_object(value: Column) -> Column:
        return F.schema_of_variant(value).startswith("OBJECT<")

    def records(found: Column) -> Column:
        elements = F.try_variant_get(found[0], "$", "array<variant>")
        return F.when(F.size(found) != 1, None).when(is_object(found[0]), found).when(F.forall(elements, is_object), elements)

    # The lambda names the parsed line, so that it is parsed once.
    return F.transform(F.array(values), records)[0]


def _with_fields(kind: T.DataType) -> T.DataType | None:
    """The type without structs that have no fields; None where nothing is left."""
    if isinstance(kind, T.ArrayType):
        element = _with_fields(kind.elementType)
        return element and T.ArrayType(element)
    if isinstance(kind, T.StructType):
        fields = [T.StructField(f.name, found) for f in kind.fields if f.name and (found := _with_fields(f.dataType))]
        return T.StructType(fields) if fields else None
    return kind


def record_type(variant_schema: str | None, corrupt: bool) -> T.StructType:
    """The columns of records with this merged variant schema, sorted by name."""
    found = None
    if variant_schema and variant_schema.startswith("OBJECT<"):
        found = _with_fields(T.DataType.fromDDL(NO_SINGLE_TYPE.sub("STRING", variant_schema).replace("OBJECT<", "STRUCT<")))
    fields = {f.name: f for f in (found.fields if found else [])}
    if corrupt:
        fields[CORRUPT] = T.StructField(CORRUPT, T.StringType())
    return T.StructType([fields[name] for name in sorted(fields)])


def schema_table(lines: DataFrame) -> DataFrame:
    """`file_name, variant_schema, corrupt` of each file's lines, and of all lines in the row without a file name."""
    records = line_variants(F.col("text"))
    parsed = lines.filter(~is_blank(F.col("text"))).select(FILE_NAME, records.alias("records"))
    each = parsed.select(FILE_NAME, F.col("records").isNull().alias("corrupt"), F.explode_outer("records").alias("record"))
    return each.rollup(FILE_NAME).agg(F.schema_of_variant_agg("record").alias("variant_schema"), F.bool_or("corrupt").alias("corrupt"))


def infer_types(spark: SparkSession, files: Sequence[str]) -> tuple[dict[str, T.StructType], T.StructType]:
    """(schema of each file alone, schema of all files merged) for JSON Lines files of one folder.

    A file without records has no columns.
    """
    found = {r[FILE_NAME]: record_type(r.variant_schema, r.corrupt) for r in schema_table(scan_lines(spark, files)).collect()}
    none = T.StructType()
    return {f: found.get(f.rsplit("/", 1)[-1], none) for f in files}, found.get(None, none)


def file_schemas(spark: SparkSession, files: Sequence[str], fmt: str = "JSON") -> dict[str, T.StructType]:
    """Each JSON file's own schema, from one pass over all files."""
    if fmt != "JSON":
        raise ValueError("per-file schemas are inferred for JSON sources")
    return infer_types(spark, files)[0]
