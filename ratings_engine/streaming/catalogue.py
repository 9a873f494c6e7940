"""Applying arriving catalogue update files to the movie catalogue.

Each arriving line is parsed like the batch catalogue ingest and merged into a
kept catalogue that starts from the given one.  Rows remember the file and line
they came from, so a file that arrives late never overrides a later file's line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.operators import ingest
from ratings_engine.operators.cleaning import latest_per_key
from ratings_engine.streaming.changelog import run
from ratings_engine.streaming.kept_table import KeptTable
from ratings_engine.streaming.rating_lines import line_stream

COLUMNS = ["movie_id", "title", "genres", "batch", "line_no"]


def _catalogue(spark: SparkSession, out_dir: str) -> KeptTable:
    return KeptTable(spark, f"{out_dir}/catalogue", "movie_id long, title string, genres string, batch string, line_no long",
                     lambda rows: latest_per_key(rows, ("movie_id",), ["batch", "line_no"], ["title", "genres"]).select(*COLUMNS))


def catalogue_update_stream(spark: SparkSession, movies: DataFrame, source_dir: str, out_dir: str, checkpoint: str,
                            file_glob: str | None = None, available_now: bool = True, files_per_trigger: int | None = 1):
    """Merges arriving lines into the catalogue at ``out_dir``; ``movies`` matters only when it is first made."""
    from_no_file = {"batch": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long")}
    _catalogue(spark, out_dir).start_from(movies.withColumns(from_no_file).select(*COLUMNS))

    def merge(batch: DataFrame, epoch: int) -> None:
        _catalogue(batch.sparkSession, out_dir).append(batch, epoch)

    parsed = ingest.parse_movie_lines(line_stream(spark, source_dir, file_glob, files_per_trigger))
    return run(parsed.filter(F.col("movie_id").isNotNull()).writeStream.foreachBatch(merge), checkpoint, available_now)


def read_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    return _catalogue(spark, out_dir).read().select("movie_id", "title", "genres")
