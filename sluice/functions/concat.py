"""The CONCAT field function.

Values are joined with a separator; nulls are skipped together with their
separator, empty strings are kept, arrays contribute their non-null elements
in order, and a row whose values are all null gets ''. Numbers and booleans
are written the way Spark casts them to text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.checks import CheckError, column


def concat_part(name: str, data_type: T.DataType) -> Column:
    """One CONCAT argument as text or an array of text."""
    value = column(name)
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, T.ArrayType):
        element = data_type.elementType
        if isinstance(element, (T.StructType, T.MapType, T.ArrayType)):
            raise CheckError(f"CONCAT cannot join nested elements of field {name!r}")
        return value.cast(T.ArrayType(T.StringType()))
    if isinstance(data_type, (T.StructType, T.MapType)):
        raise CheckError(f"CONCAT cannot join field {name!r} of type {data_type.simpleString()}")
    return value.cast(T.StringType())


def concat_fields(schema: T.StructType, fields: Sequence[str], separator: str) -> Column:
    """Join `fields` of a frame with `schema` using `separator`."""
    if not fields:
        raise CheckError("CONCAT needs at least one field")
    if separator is None:
        raise CheckError("CONCAT needs a separator")
    names = schema.fieldNames()
    parts = []
    for name in fields:
        if name not in names:
            raise CheckError(f"CONCAT field {name!r} does not exist; columns are {names}")
        parts.append(concat_part(name, schema[name].dataType))
    return F.concat_ws(separator, *parts)
