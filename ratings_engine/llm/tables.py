"""Readers and keys shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One of the corpus tables (``documents``, ``embeddings``, ``labels``) as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def whole_text(text: str | Column) -> Column:
    """The text itself; a missing text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
