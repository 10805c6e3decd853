"""Field checks as Spark column expressions.

A check never drops a row or changes a value: it yields a boolean column that
is true where the row fails, and a message text that the validation step adds
to the row's error list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the column that carries each row's validation messages.
ERRORS = "arraycoderrorbyfield"

# The two checks a dataflow may name.
NOT_NULL = "NOT_NULL"
IS_INT = "IS_INT"
CHECKS = (NOT_NULL, IS_INT)

# Message texts, written into the output data; "<field>: " is put in front.
NULL_SUFFIX = "es nula"
NOT_INT_SUFFIX = "no es int"

# IS_INT on text means "castable to a 32-bit int" under Spark's lenient cast:
# outer ASCII control characters and spaces are ignored, an optional sign is
# followed by digits with an optional fraction (or a bare fraction), and the
# whole part must fit in 32 bits.
INT_TEXT_SHAPE = r"\A[\x00-\x20\x7F]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]*)[\x00-\x20\x7F]*\z"
INT_TEXT_WHOLE_PART = r"\A[\x00-\x20\x7F]*([+-]?[0-9]+)"

_NUMERIC_OR_BOOL = (T.NumericType, T.BooleanType)


class CheckError(ValueError):
    """A check or function was asked of a column it cannot apply to."""


def column(name: str) -> Column:
    """A top-level column by its literal name, even when the name holds a dot."""
    return F.col("`" + name.replace("`", "``") + "`")


def message(field: str, check: str) -> str:
    """The message a failing (field, check) pair adds to the error list."""
    if check == NOT_NULL:
        return f"{field}: {NULL_SUFFIX}"
    if check == IS_INT:
        return f"{field}: {NOT_INT_SUFFIX}"
    raise CheckError(f"unknown check {check!r}")


def int_text_whole_part(value: Column) -> Column:
    """Signed whole part of a text that passes IS_INT, as a string ('' if none)."""
    return F.regexp_extract(value, INT_TEXT_WHOLE_PART, 1)


def int_text_passes(value: Column) -> Column:
    """True where a text value passes IS_INT; null input fails."""
    whole = int_text_whole_part(value)
    fits = (whole == F.lit("")) | whole.try_cast("int").isNotNull()
    return F.coalesce(value.rlike(INT_TEXT_SHAPE) & fits, F.lit(False))


def int_text_value(value: Column) -> Column:
    """The int a passing text stands for: its whole part, 0 when it has none."""
    whole = int_text_whole_part(value)
    return F.when(whole == F.lit(""), F.lit(0)).otherwise(whole.try_cast("int"))


def is_int_passes(value: Column, data_type: T.DataType, field: str) -> Column:
    """IS_INT for a column of the given type.

    Text follows the cast rule above; every non-null number or boolean passes;
    nested columns cannot be cast and are refused.
    """
    if isinstance(data_type, T.StringType):
        return int_text_passes(value)
    if isinstance(data_type, _NUMERIC_OR_BOOL) or isinstance(data_type, T.NullType):
        return value.isNotNull()
    if isinstance(data_type, T.TimestampType):
        return value.isNotNull()
    raise CheckError(f"IS_INT cannot be applied to field {field!r} of type {data_type.simpleString()}")


def failure(df_schema: T.StructType, field: str, check: str) -> Column:
    """Boolean column, true where `field` fails `check`."""
    names = df_schema.fieldNames()
    if field not in names:
        raise CheckError(f"field {field!r} does not exist; columns are {names}")
    data_type = df_schema[field].dataType
    value = column(field)
    if check == NOT_NULL:
        return value.isNull()
    if check == IS_INT:
        return ~is_int_passes(value, data_type, field)
    raise CheckError(f"unknown check {check!r}")
