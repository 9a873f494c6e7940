"""Latent tastes on top of an additive model: vectors fitted to its residuals.

``prediction = b + u . m`` with ``b`` the additive prediction and one short
vector per user and per movie, learned by alternating least squares.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.session import checkpoint_root
from ratings_engine.storage import write_intermediate

RANK, PENALTY, ITERATIONS = 8, 0.25, 10
#: Ratings in one block of the solver at most, some 500 MB of a task's memory.
RATINGS_PER_BLOCK = 20_000_000
_ROW_BITS = 33  # of monotonically_increasing_id, below the partition number


def numbered(keys: DataFrame, key: str) -> DataFrame:
    """The distinct ``key`` values with numbers from 0 without gaps, as the solver takes only small integers."""
    rows = write_intermediate(keys.select(key).distinct().withColumn("_id", F.monotonically_increasing_id()), "numbered")
    sizes = rows.groupBy(F.shiftright("_id", _ROW_BITS).alias("_part")).count().orderBy("_part").collect()
    starts, start = [], 0
    for part in sizes:
        starts.append((part["_part"], start))
        start += part["count"]
    starts = keys.sparkSession.createDataFrame(starts, "_part long, _start long")
    row = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return (rows.withColumn("_part", F.shiftright("_id", _ROW_BITS)).join(F.broadcast(starts), "_part")
            .select(key, (F.col("_start") + row).cast("int").alias(f"{key}_number")))


def latent_factors(residuals: DataFrame, rank: int = RANK, penalty: float = PENALTY, iterations: int = ITERATIONS,
                   seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """``(user_id, vector)`` and ``(movie_id, vector)`` fitted to ``user_id, movie_id, residual``.

    Both tables are written.  Without residuals they are empty.
    """
    spark = residuals.sparkSession
    if residuals.isEmpty():
        return tuple(spark.createDataFrame([], f"{key} long, vector array<float>") for key in ("user_id", "movie_id"))
    checkpoint_root(spark)  # the solver cuts its lineage there
    users, movies = numbered(residuals, "user_id"), numbered(residuals, "movie_id")
    rows = (residuals.join(users, "user_id").join(bounded_broadcast(movies), "movie_id")
            .select("user_id_number", "movie_id_number", F.col("residual").cast("float").alias("residual")))
    rows = write_intermediate(rows, "residuals")
    # In every iteration each vector is sent to all blocks with a rating of its user or movie: no more blocks than keep the cores busy.
    blocks = max(spark.sparkContext.defaultParallelism, 1 + rows.count() // RATINGS_PER_BLOCK)
    solver = ALS(rank=rank, regParam=penalty, maxIter=iterations, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks,
                 userCol="user_id_number", itemCol="movie_id_number", ratingCol="residual")
    model = solver.fit(rows)
    return tuple(
        write_intermediate(found.withColumnRenamed("id", f"{key}_number").join(keys, f"{key}_number")
                           .select(key, F.col("features").alias("vector")), f"{key}-vectors")
        for key, keys, found in (("user_id", users, model.userFactors), ("movie_id", movies, model.itemFactors)))


def add_tastes(predicted: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame, rank: int = RANK) -> DataFrame:
    """``predicted`` with the inner product of both vectors added to ``prediction``; unknown keys add nothing."""
    rows = (predicted.join(bounded_broadcast(movie_vectors.withColumnRenamed("vector", "_m")), "movie_id", "left")
            .join(user_vectors.withColumnRenamed("vector", "_u"), "user_id", "left"))
    product = sum((F.get("_u", F.lit(i)).cast("double") * F.get("_m", F.lit(i)).cast("double") for i in range(rank)), F.lit(0.0))
    return rows.withColumn("prediction", F.col("prediction") + F.coalesce(product, F.lit(0.0))).select(*predicted.columns)
