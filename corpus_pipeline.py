"""Prepare a text corpus: keep known languages, drop copies and near copies, mix sources, encode.

Each stage is a function of (spark, docs, tables_dir). Its result is written
as Parquet to the shared checkpoint folder, and the next stage reads it from
there. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.jobs.tables import load
from sluice.llm import exact_dedup, language, mixing, ngram_join, subwords
from sluice.llm.tables import saved


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    return language.known_language(docs, language.train_text_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return subwords.encode_texts(docs)


STAGES = [
    ("language identification", known_languages),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of `tables_dir`."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
