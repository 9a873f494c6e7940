"""Current rating per user and movie, maintained as rating rows arrive.

The rule of the batch cleaning (latest ``rated_at``, then ``loaded_at``, then
the higher rating) is a maximum, so micro-batches fold into a kept table in any
order.  A late row is compared with the stored one however late it comes, and
no state has to stay in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.functions.scale import is_half_star, is_off_scale
from ratings_engine.operators.cleaning import latest_per_key
from ratings_engine.schemas import MOVIE_RATINGS
from ratings_engine.streaming.changelog import arriving_files, epoch_writer, read_epochs, run
from ratings_engine.streaming.kept_table import KeptTable

ORDER = ["rated_at", "loaded_at", "rating"]
COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "loaded_at"]


def current_ratings(spark: SparkSession, out_dir: str) -> KeptTable:
    """The kept table of current ratings under ``out_dir``."""
    return KeptTable(spark, f"{out_dir}/current", MOVIE_RATINGS,
                     lambda rows: latest_per_key(rows, ("user_id", "movie_id"), ORDER, []).select(*COLUMNS))


def rating_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                  files_per_trigger: int | None = 1) -> DataFrame:
    reader = arriving_files(spark, MOVIE_RATINGS, files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def latest_rating_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         file_glob: str | None = None, available_now: bool = True, files_per_trigger: int | None = 1):
    """Runs the upsert stream; ratings are kept in ``out_dir/current``, invalid rows go to ``out_dir/invalid``."""
    rows = rating_stream(spark, source_dir, file_glob, files_per_trigger)

    def upsert(batch: DataFrame, epoch: int) -> None:
        current_ratings(batch.sparkSession, out_dir).append(batch, epoch)

    current = run(rows.filter(is_half_star(F.col("rating"))).writeStream.foreachBatch(upsert), f"{checkpoint}/current", available_now)
    invalid = rows.filter(is_off_scale(F.col("rating")))
    quarantine = run(invalid.writeStream.foreachBatch(epoch_writer(f"{out_dir}/invalid")),
                     f"{checkpoint}/invalid", available_now)
    return current, quarantine


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_ratings(spark, out_dir).read()


def read_invalid(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, f"{out_dir}/invalid", MOVIE_RATINGS)
