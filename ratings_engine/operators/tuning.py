"""Shrinkage-penalty sweeps that evaluate the whole grid in one plan.

Fitting and scoring once per penalty would scan train and test once per
grid value.  Instead each sweep computes every penalty's loss as separate
aggregate columns of a single aggregation, then unpivots to ``(lam, rmse)``.

Movie-only sweep.  With per-movie test moments ``m``, ``T = sum(r - mu)`` and
``Q = sum((r - mu)^2)``, the squared error of movie ``i`` at ``lam`` is
``Q - 2 b T + m b^2`` with ``b = S / (n + lam)``; only one row per movie is
expanded, never the test rows.

Joint sweep.  ``b_u(lam)`` depends on every ``b_i(lam)`` the user rated, so
each user needs one sum of ``S_i / (n_i + lam)`` per grid value: train is
joined to the movie statistics once and aggregated by user with one sum per
penalty.  Test is joined to both tables once and aggregated into one squared
error per penalty.  Grids longer than ``BATCH`` are done in batches to keep
each aggregation within generated-code limits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.grid import lambda_values
from ratings_engine.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

BATCH = 48


def _unpivot(stats: DataFrame, lams: Sequence[float]) -> DataFrame:
    """``(n, n_unscored, sse_0..sse_k)`` one-row table to ``(lam, rmse)`` rows."""
    pairs = [F.struct(F.lit(float(lam)).alias("lam"), F.col(f"sse_{k}").alias("sse"))
             for k, lam in enumerate(lams)]
    long = stats.select("n", "n_unscored", F.explode(F.array(*pairs)).alias("p"))
    ok = (F.col("n") > 0) & (F.col("n_unscored") == 0)
    value = F.when(ok, F.sqrt(F.greatest(F.col("p.sse"), F.lit(0.0)) / F.col("n")))
    return long.select(F.col("p.lam").alias("lam"), value.alias("rmse"))


def sweep_item_lambda(stats: DataFrame, test: DataFrame, mu: float,
                      lams: Sequence[float] | None = None,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Test RMSE of ``mu + b_i(lam)`` for each penalty; null if a test movie has no effect."""
    lams = list(lambda_values() if lams is None else lams)
    resid = F.col("rating") - F.lit(mu)
    moments = test.groupBy("movie_id").agg(F.count(F.lit(1)).alias("m"),
                                           F.sum(resid).alias("t"),
                                           F.sum(resid * resid).alias("q"))
    joined = moments.join(bounded_broadcast(stats, max_broadcast_rows), "movie_id", "left")
    parts = []
    for start in range(0, len(lams), BATCH):
        chunk = lams[start:start + BATCH]
        aggs = [F.sum("m").alias("n"), F.sum(F.when(F.col("residual_sum").isNull(), F.col("m"))
                                              .otherwise(F.lit(0))).alias("n_unscored")]
        for k, lam in enumerate(chunk):
            b = F.col("residual_sum") / (F.col("n_ratings") + F.lit(float(lam)))
            aggs.append(F.sum(F.col("q") - F.lit(2.0) * b * F.col("t") + F.col("m") * b * b).alias(f"sse_{k}"))
        stats_row = joined.agg(*aggs).select(
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.coalesce("n_unscored", F.lit(0)).cast("long").alias("n_unscored"),
            *[f"sse_{k}" for k in range(len(chunk))])
        parts.append(_unpivot(stats_row, chunk))
    return _union_all(parts)


def user_penalty_sums(train: DataFrame, stats: DataFrame, mu: float, lams: Sequence[float],
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per user: ``n_u``, ``r_u = sum(r - mu)`` and ``s_k = sum(S_i / (n_i + lam_k))``."""
    # A user's rows are spread out, so sums made before the shuffle would combine little and carry
    # one number per penalty; the narrow rows are dealt out by user first.
    rows = (train.join(bounded_broadcast(stats, max_broadcast_rows), "movie_id", "left")
            .select("user_id", "rating", "residual_sum", "n_ratings").repartition("user_id"))
    aggs = [F.count(F.lit(1)).alias("n_u"), F.sum(F.col("rating") - F.lit(mu)).alias("r_u")]
    for k, lam in enumerate(lams):
        aggs.append(F.sum(F.col("residual_sum") / (F.col("n_ratings") + F.lit(float(lam)))).alias(f"s_{k}"))
    return rows.groupBy("user_id").agg(*aggs)


def sweep_joint_lambda(train: DataFrame, stats: DataFrame, test: DataFrame, mu: float,
                       lams: Sequence[float] | None = None,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Test RMSE of ``mu + b_i(lam) + b_u(lam)``, both refitted at each penalty."""
    lams = list(lambda_values() if lams is None else lams)
    stats_b = bounded_broadcast(stats, max_broadcast_rows)
    parts = []
    for start in range(0, len(lams), BATCH):
        chunk = lams[start:start + BATCH]
        users = user_penalty_sums(train, stats, mu, chunk, max_broadcast_rows)
        rows = test.select("user_id", "movie_id", "rating") \
            .join(stats_b, "movie_id", "left").join(users, "user_id", "left")
        unscored = F.col("residual_sum").isNull() | F.col("n_u").isNull()
        aggs = [F.count(F.lit(1)).alias("n"), F.count_if(unscored).alias("n_unscored")]
        for k, lam in enumerate(chunk):
            lam_c = F.lit(float(lam))
            b_i = F.col("residual_sum") / (F.col("n_ratings") + lam_c)
            b_u = (F.col("r_u") - F.col(f"s_{k}")) / (F.col("n_u") + lam_c)
            err = F.col("rating") - F.lit(mu) - b_i - b_u
            aggs.append(F.sum(err * err).alias(f"sse_{k}"))
        parts.append(_unpivot(rows.agg(*aggs), chunk))
    return _union_all(parts)


def best_lambda(curve: DataFrame, rel_tol: float = 1e-12) -> tuple[float | None, float | None]:
    """The smallest penalty whose RMSE is within ``rel_tol`` of the least non-null RMSE.

    The curve has one row per grid value, so it is read on the driver.
    """
    return best_lambda_of([(r["lam"], r["rmse"]) for r in curve.collect()], rel_tol)


def best_lambda_of(points: Sequence[tuple[float, float | None]], rel_tol: float = 1e-12) -> tuple[float | None, float | None]:
    """``best_lambda`` of a curve given as ``(lam, rmse)`` pairs."""
    points = [(lam, value) for lam, value in points if value is not None]
    if not points:
        return None, None
    least = min(v for _, v in points)
    lam = min(l for l, v in points if v <= least + abs(least) * rel_tol)
    return lam, least


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
