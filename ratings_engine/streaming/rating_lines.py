"""Continuous ingest of arriving raw rating files.

Files land in a folder (as Parquet tables of ``batch, line_no, line``); the
file source records which files each micro-batch consumed in the query
checkpoint, and each micro-batch writes its typed ratings and its rejects to
its own epoch folder.  After any number of stops and restarts every line is
in exactly one of the two outputs, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ratings_engine.operators import ingest
from ratings_engine.schemas import RAW_LINES
from ratings_engine.streaming.changelog import arriving_files, epoch_writer, read_epochs, run

RATINGS_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


def line_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                files_per_trigger: int | None = 1) -> DataFrame:
    reader = arriving_files(spark, RAW_LINES, files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def ingest_rating_line_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                              file_glob: str | None = None, available_now: bool = True, files_per_trigger: int | None = 1):
    """Runs the ingest stream; typed rows go to ``out_dir/ratings``, rejects to ``out_dir/rejects``."""
    write_ratings = epoch_writer(f"{out_dir}/ratings")
    write_rejects = epoch_writer(f"{out_dir}/rejects")

    def per_batch(lines: DataFrame, epoch_id: int) -> None:
        # Each output reads the files itself: a batch can be a large backlog, too much to keep in memory.
        write_ratings(ingest.ingest_rating_lines(lines), epoch_id)
        write_rejects(ingest.rating_line_rejects(lines), epoch_id)

    stream = line_stream(spark, source_dir, file_glob, files_per_trigger)
    return run(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, f"{out_dir}/ratings", RATINGS_SCHEMA)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, f"{out_dir}/rejects", REJECTS_SCHEMA)
