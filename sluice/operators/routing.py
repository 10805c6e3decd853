"""Routing: split a validated frame into accepted (OK) and rejected (KO) rows.

A frame without an error column is accepted as a whole. So are the rows of a
source that was never validated, even if they carry messages from elsewhere
(`validated=False`). A null error list counts as empty, so every row lands in
exactly one route.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.checks import ERRORS, column

OK = "OK"
KO = "KO"
STATUSES = (OK, KO)


def error_count(df: DataFrame) -> Column:
    """Number of messages on each row; 0 for a frame with no error column."""
    if ERRORS not in df.columns:
        return F.lit(0)
    return F.coalesce(F.size(column(ERRORS)), F.lit(0)).cast("int")


def status(df: DataFrame, validated: bool = True) -> Column:
    """'OK' or 'KO' per row; always 'OK' for rows of a source that was never validated."""
    if not validated:
        return F.lit(OK)
    return F.when(error_count(df) > 0, F.lit(KO)).otherwise(F.lit(OK))


def accepted(df: DataFrame) -> DataFrame:
    """Rows without messages, without the error column."""
    if ERRORS not in df.columns:
        return df
    return df.filter(error_count(df) == 0).drop(ERRORS)


def rejected(df: DataFrame) -> DataFrame:
    """Rows with at least one message, with their messages."""
    if ERRORS not in df.columns:
        return df.filter(F.lit(False))
    return df.filter(error_count(df) > 0)


def route(df: DataFrame, wanted: str) -> DataFrame:
    """The rows of one route."""
    if wanted == OK:
        return accepted(df)
    if wanted == KO:
        return rejected(df)
    raise ValueError(f"unknown status {wanted!r}")
