"""Materialising intermediate tables in the shared checkpoint folder.

A table that feeds many branches (the split feeds every model) is written
once as Parquet under ``spark.checkpoint.dir`` and read back.  That cuts the
lineage, so a lost executor re-reads files instead of recomputing the
de-duplication and the split, and it gives the planner true sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ratings_engine.session import scratch_path


def write_intermediate(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
