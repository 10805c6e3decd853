"""ADD_FIELDS: derive columns, in order.

Each field sees the columns added before it. A name that already exists is
replaced in its position. CURRENT_TIMESTAMP is one time per run, so every
row and every sink of a run carries the same value, even when Spark
recomputes a plan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.checks import CheckError
from sluice.functions.concat import concat_fields

CURRENT_TIMESTAMP = "CURRENT_TIMESTAMP"
CONCAT = "CONCAT"
FUNCTIONS = (CURRENT_TIMESTAMP, CONCAT)


def run_time() -> _dt.datetime:
    """The processing time of a run, taken once on the driver, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc)


def add_field(df: DataFrame, spec: Mapping, run_ts: _dt.datetime) -> DataFrame:
    """Add one field described by {name, function, [fields, separator]}."""
    name = spec.get("name")
    function = spec.get("function")
    if not isinstance(name, str) or not name:
        raise CheckError(f"added field without a name: {dict(spec)}")
    if function == CURRENT_TIMESTAMP:
        return df.withColumn(name, F.lit(run_ts).cast("timestamp"))
    if function == CONCAT:
        if "separator" not in spec or not isinstance(spec["separator"], str):
            raise CheckError(f"CONCAT field {name!r} needs a text separator")
        fields = spec.get("fields")
        if not isinstance(fields, list) or not fields:
            raise CheckError(f"CONCAT field {name!r} needs a non-empty list of fields")
        return df.withColumn(name, concat_fields(df.schema, fields, spec["separator"]))
    raise CheckError(f"unknown function {function!r} for field {name!r}")


def add_fields(df: DataFrame, fields: Iterable[Mapping], run_ts: _dt.datetime | None = None) -> DataFrame:
    """Apply one ADD_FIELDS step: each field in order, later ones seeing earlier ones."""
    stamp = run_ts if run_ts is not None else run_time()
    for spec in fields:
        df = add_field(df, spec, stamp)
    return df
