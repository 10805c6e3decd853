"""Parse JSON Lines held in a text column (a lines table or a stream of lines).

Each line yields records exactly as the file reader does in permissive mode:
a blank or white-space-only line yields nothing, one JSON object yields one
record, a one-line array of objects yields one record per element, and any
other line yields one record whose fields are null and whose text is kept in
`_corrupt_record`. Text after a line's object, a second object and single
quotes all make a line corrupt. Fields are typed by a declared schema, so no
inference pass is needed; a declared text field receives a number, boolean,
array or object as its JSON text. Numbers keep the form that the line has for
them (12.50, 1e3); nested values come in compact form, where the file reader
keeps the line's own spacing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.files import CORRUPT, with_lineage
from sluice.sources.paths import load_files, share_listing

BLANK = r"^[ \t\r\n]*$"
_RECORD = "_record"
_LINE = "_line"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def record_schema(schema: T.StructType) -> T.StructType:
    """The declared schema without `_corrupt_record`."""
    return T.StructType([f for f in schema.fields if f.name != CORRUPT])


def is_blank(text: Column) -> Column:
    return text.rlike(BLANK)


def _only_element(line: Column, element: T.DataType) -> Column:
    """An array holding the line's one JSON value, null when the line is not exactly one value of this type.

    A parser stops after the first value of a text. Inside brackets, whatever
    follows that value is an error or a further element.
    """
    values = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(element), _STRICT)
    # The lambda names the parsed value, so that each line is parsed once.
    return F.transform(F.array(values), lambda v: F.when((F.size(v) == 1) & v[0].isNotNull(), v))[0]


def json_object(line: Column, fields: T.StructType) -> Column:
    """The line's JSON object as a struct; null when the line is anything but one object."""
    return _only_element(line, fields)[0]


def json_records(line: Column, fields: T.StructType) -> Column:
    """The records of a line: its object, or the objects of its array; null when it is neither."""
    is_array = line.rlike(r"^[ \t\r\n]*\[")
    elements = F.transform(
        _only_element(line, T.ArrayType(fields)), lambda found: F.when(~F.exists(found, lambda r: r.isNull()), found)
    )[0]
    return F.when(is_array, elements).otherwise(_only_element(line, fields))


def as_written(value: Column, field: str, line: Column) -> Column:
    """`value`, with a fraction or exponent in the form that the line has for it.

    JSON parsing renders 12.50 as 12.5 and 1e3 as 1000.0. Where the line
    writes an equal number after the field's key, that text is taken.
    """
    number = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
    written = F.regexp_extract(line, f'"{re.escape(field)}"\\s*:\\s*{number}\\s*[,}}]', 1)
    rendered = value.rlike(r"^-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?$")
    return F.when(rendered & (written.try_cast("double") == value.try_cast("double")), written).otherwise(value)


def parse_json_lines(
    df: DataFrame,
    schema: T.StructType,
    text: str = "text",
    keep: list[str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """One row per record of each line, with the declared fields and `_corrupt_record`.

    `keep` names columns of `df` carried to every record of their line. With
    `position`, every line is kept: records get their 0-based position in the
    line in that column, and a line with no record (blank or `[]`) gives one
    row whose position is null, so lines can be counted next to records.
    """
    fields = record_schema(schema)
    keep = list(keep or [])
    line = F.col(text)
    # Parsed straight into the record type: `_corrupt_record` is never a key
    # of a good record, so it stays null there.
    parsed = json_records(line, good_rows_type(fields))
    corrupt_row = F.array(
        F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields.fields], line.alias(CORRUPT))
    )
    records = F.coalesce(parsed, corrupt_row)
    if position is None:
        out = df.filter(~is_blank(line)).select(*[F.col(k) for k in keep], line.alias(_LINE), F.explode(records).alias(_RECORD))
        pos = []
    else:
        records = F.when(is_blank(line), F.array().cast(T.ArrayType(good_rows_type(fields)))).otherwise(records)
        out = df.select(*[F.col(k) for k in keep], line.alias(_LINE), F.posexplode_outer(records).alias(position, _RECORD))
        pos = [F.col(position)]

    def value(f: T.StructField) -> Column:
        parsed_value = F.col(f"{_RECORD}.`{f.name}`")
        return as_written(parsed_value, f.name, F.col(_LINE)) if isinstance(f.dataType, T.StringType) else parsed_value

    return out.select(
        *[F.col(k) for k in keep],
        *pos,
        *[value(f).alias(f.name) for f in fields.fields],
        F.col(f"{_RECORD}.{CORRUPT}"),
    )


def good_rows_type(fields: T.StructType) -> T.StructType:
    """Element type of the per-line record array."""
    return T.StructType(list(fields.fields) + [T.StructField(CORRUPT, T.StringType())])


def scan_lines(spark: SparkSession, files: list[str]) -> DataFrame:
    """Physical lines of files, with `source_file` (stem) and `file_name`.

    Lines are split exactly as the JSON reader splits them, so parsing them
    with `parse_json_lines` yields the same records; unlike a raw JSON scan,
    this also allows queries about corrupt lines alone.
    """
    share_listing(spark)
    return with_lineage(load_files(spark.read, "text", files), keep_file_name=True).withColumnRenamed("value", "text")


def corrupt_lines(lines: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Lines that are not blank and are neither one JSON object nor an array of objects."""
    line = F.col(text)
    parsed = json_records(line, T.StructType([T.StructField("_any", T.StringType())]))
    return lines.filter(~is_blank(line) & parsed.isNull()).select(*[F.col(k) for k in (keep or [])], line.alias(CORRUPT))
