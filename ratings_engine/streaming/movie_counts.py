"""Running per-movie count and mean of the current ratings.

A re-rating replaces the earlier rating, so a movie's totals change by the
difference between a user's new and old current rating.  Each micro-batch is
joined to the kept table of current ratings, and what it changes is added to a
kept table of totals: ``(+1, r)`` for a first rating, ``(0, r_new - r_old)`` for
a replacement.  Duplicates, re-sent rows and older late rows change nothing.
The join reads the current ratings once a batch, so batches should be large
beside the time between them (``files_per_trigger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.functions.scale import is_half_star
from ratings_engine.streaming import latest_ratings
from ratings_engine.streaming.changelog import run
from ratings_engine.streaming.kept_table import KeptTable
from ratings_engine.streaming.latest_ratings import ORDER, current_ratings, rating_stream


def _totals(spark: SparkSession, out_dir: str) -> KeptTable:
    return KeptTable(spark, f"{out_dir}/totals", "movie_id long, n long, total double",
                     lambda rows: rows.groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def rating_changes(new: DataFrame, current: DataFrame) -> DataFrame:
    """``movie_id, n, total``: what ``new`` rows, one per user and movie, add to the totals of ``current`` ones."""
    old = current.select("user_id", "movie_id", F.struct(*ORDER).alias("old"))
    rows = new.select("user_id", "movie_id", F.struct(*ORDER).alias("new")).join(old, ["user_id", "movie_id"], "left")
    first = F.col("old").isNull()
    return rows.where(first | (F.col("new") > F.col("old"))).select(
        "movie_id", first.cast("long").alias("n"), (F.col("new.rating") - F.coalesce("old.rating", F.lit(0.0))).alias("total"))


def movie_count_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       file_glob: str | None = None, available_now: bool = True, files_per_trigger: int | None = 1):
    """Keeps the current ratings in ``out_dir/current`` and the totals per movie in ``out_dir/totals``."""
    def add(batch: DataFrame, epoch: int) -> None:
        current = current_ratings(batch.sparkSession, out_dir)
        current.append(batch, epoch)
        _totals(batch.sparkSession, out_dir).append(rating_changes(current.changes(epoch), current.read(before=epoch)), epoch)

    rows = rating_stream(spark, source_dir, file_glob, files_per_trigger).filter(is_half_star(F.col("rating")))
    return run(rows.writeStream.foreachBatch(add), checkpoint, available_now)


def read_movie_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _totals(spark, out_dir).read().select("movie_id", F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("mean_rating"))


def movie_counts_from_latest(spark: SparkSession, latest_out_dir: str) -> DataFrame:
    """The same totals, aggregated on read from the ratings that the latest-ratings stream keeps."""
    current = latest_ratings.read_latest(spark, latest_out_dir)
    return current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                           F.avg("rating").alias("mean_rating"))
