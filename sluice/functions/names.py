"""Forms in which names and offices are compared."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: ASCII white space and control characters, and the Unicode space separators.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def trimmed(text: Column) -> Column:
    """Text without outer white space."""
    return F.regexp_replace(text, OUTER_SPACE, "")


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Text with letters and their accents as single characters (Unicode NFC), which Spark has no function for."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def person_key(name: Column) -> Column:
    """Name without outer white space, in lower case, with composed accents; null where nothing is left."""
    return F.nullif(composed(F.lower(trimmed(name))), F.lit(""))


def office_key(office: Column) -> Column:
    """Office without outer white space, in upper case; null where nothing is left."""
    return F.nullif(F.upper(trimmed(office)), F.lit(""))
