"""Root mean squared error that refuses to skip unscored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(df: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``rmse, n, n_unscored``.

    ``rmse = sqrt(mean((label - prediction)^2))`` over all rows; it is null
    when any row has a null prediction (never computed over the rest) and
    for empty input.  Symmetric in its two columns.
    """
    err = F.col(label) - F.col(prediction)
    stats = df.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col(prediction).isNull() | F.col(label).isNull()).alias("n_unscored"),
                   F.sum(err * err).alias("_sse"))
    value = F.when((F.col("n") > 0) & (F.col("n_unscored") == 0),
                   F.sqrt(F.col("_sse") / F.col("n")))
    return stats.select(value.alias("rmse"), "n", "n_unscored")


def batch_errors(scored: DataFrame, batches: DataFrame, mu: float | None) -> DataFrame:
    """Per ``batch`` of ``batches``: its ratings, those with a prediction, and their RMSE beside that of ``mu``.

    Both errors cover the same rows, those with a prediction, and are null without any.
    """
    known = F.col("prediction").isNotNull()
    err, plain = F.col("rating") - F.col("prediction"), F.when(known, F.col("rating") - F.lit(mu).cast("double"))
    stats = scored.groupBy("batch").agg(F.count(F.lit(1)).alias("n_ratings"), F.count_if(known).alias("n_scored"),
                                        F.sqrt(F.avg(err * err)).alias("rmse"), F.sqrt(F.avg(plain * plain)).alias("mean_rmse"))
    return (batches.select("batch").distinct().join(stats, "batch", "left")
            .select("batch", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_ratings", "n_scored")], "rmse", "mean_rmse"))
