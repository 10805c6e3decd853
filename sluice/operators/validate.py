"""VALIDATE_FIELDS: tag each row with the checks it fails.

All (field, check) pairs of a step are evaluated in one projection, with no
short-circuit. New messages are appended to the row's existing error list
(a null list counts as empty) and every text is kept once, in first-seen
order. Rows are never dropped, and no other column changes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.checks import CHECKS, ERRORS, CheckError, column, failure, message

Rule = tuple[str, Sequence[str]]


def flatten_rules(rules: Iterable[Rule]) -> list[tuple[str, str]]:
    """(field, check) pairs in declared order, each pair once."""
    pairs: list[tuple[str, str]] = []
    for field, checks in rules:
        if isinstance(checks, str):
            raise CheckError(f"checks of field {field!r} must be a list")
        for check in checks:
            if check not in CHECKS:
                raise CheckError(f"unknown check {check!r} on field {field!r}")
            if (field, check) not in pairs:
                pairs.append((field, check))
    return pairs


def existing_errors(df: DataFrame) -> Column:
    """The row's current error list as array<string>, null read as empty."""
    empty = F.array().cast(T.ArrayType(T.StringType()))
    if ERRORS not in df.columns:
        return empty
    data_type = df.schema[ERRORS].dataType
    current = column(ERRORS)
    if isinstance(data_type, T.ArrayType):
        if not isinstance(data_type.elementType, T.StringType):
            current = current.cast(T.ArrayType(T.StringType()))
        return F.coalesce(current, empty)
    if isinstance(data_type, (T.StringType, T.NullType)):
        # A file whose lists were always null is typed as text by inference.
        return F.when(current.isNull(), empty).otherwise(F.array(current.cast("string")))
    raise CheckError(f"column {ERRORS!r} has type {data_type.simpleString()}, not a list of messages")


def new_errors(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Array of the messages of failing pairs, in pair order.

    Passing pairs give '' and are removed (a message is never empty); unlike a
    lambda filter, this keeps the projection inside whole-stage code generation.
    """
    checks = [F.when(failure(df.schema, field, check), F.lit(message(field, check))).otherwise(F.lit("")) for field, check in pairs]
    return F.array_remove(F.array(*checks), "")


def validate_fields(df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Apply one VALIDATE_FIELDS step.

    `rules` is a list of (field, [check, ...]). With no pairs the frame is
    returned unchanged and no error column is created.
    """
    return validate_steps(df, [rules])


def validate_steps(df: DataFrame, steps: Iterable[Iterable[Rule]]) -> DataFrame:
    """Several VALIDATE_FIELDS steps on one frame, in order.

    Every step sees the source columns only: checks are resolved against the
    frame as it was before any step, so the outcome equals one step holding
    all pairs, steps in order.
    """
    pairs: list[tuple[str, str]] = []
    for rules in steps:
        for pair in flatten_rules(rules):
            pairs.append(pair)
    if not pairs:
        return df
    merged = F.array_distinct(F.concat(existing_errors(df), new_errors(df, pairs)))
    return df.withColumn(ERRORS, merged)
