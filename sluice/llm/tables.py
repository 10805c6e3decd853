"""Shared steps of the text jobs: picking columns by exact name and saving intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import scratch


def pick(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone.

    Names are matched exactly, so other columns may be called anything, also
    the same name in another case.
    """
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return numbered.select(*[F.col(f"c{df.columns.index(name)}").alias(name) for name in names])


def saved(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet to the shared checkpoint folder and read back.

    Later steps start from the files, so nothing before them is computed
    again, also when executors are lost. Spark knows the table's size on disk
    and broadcasts it in joins only when it is small.
    """
    spark = df.sparkSession
    path = scratch(spark, label) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
