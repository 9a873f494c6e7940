"""Parquet table readers with fixed schemas (no inference, no surprises)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratings_engine.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one of ``movie_ratings``, ``movies``, ``rating_lines``, ``movie_lines``.

    The schema is fixed, so a changed upstream type fails at the scan instead
    of silently changing results downstream.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in TABLE_SCHEMAS}


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer tasks.

    Parsing raw text and the map side of the de-duplication are CPU-bound; a
    table that arrives as a few large files would otherwise be processed by a
    few tasks.  Inputs that already scan as many partitions are returned
    unchanged, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def _file_system(spark: SparkSession, path: str):
    """The store that holds ``path``, with the path in its terms; any store that Spark reads will do."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists (as a folder, if asked)."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and (not folder or fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()] if fs.exists(hpath) else []


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter from which a stream reads table ``name``.

    A table stored as one Parquet file is streamed from its folder with a
    name filter; a table stored as a folder of part files is streamed from
    that folder.  Checked through the Hadoop file system, so any store works.
    """
    path = table_path(tables_dir, name)
    if path_exists(spark, path, folder=True):
        return path, None
    return tables_dir, f"{name}.parquet"
