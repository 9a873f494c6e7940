"""Errors of the additive model on ratings it was not fitted on, for every penalty at once.

Ratings are dealt into folds, and each fold is predicted by a model fitted on
others: all others in a cross-validation, the earlier ones in a backtest over
time.  A movie's sums over the fitting rows are sums of its sums per fold, so
one table with a row per movie serves all folds.  User effects and errors then
come from one pass over the ratings in order of users: with ``e = r - mu - b_i``
for every row, the user effect is ``b_u = sum(e) / (n + lam)`` over the fitting
rows, and the squared error of the fold's ``m`` rows is
``sum(e^2) - 2 b_u sum(e) + m b_u^2``.  A user's sums for all folds and penalties
exist only while that user's rows are read, so what is shuffled is each rating
once with its movie's sums per fold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratings_engine.functions.hashing import draw_key
from ratings_engine.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from ratings_engine.operators.tuning import best_lambda_of
from ratings_engine.storage import write_intermediate

#: Ratings whose errors are computed at once, for all folds and penalties.
SLICE = 1000


def hashed_fold(seed: int, folds: int) -> Column:
    """The fold of a (user, movie) pair: the last 8 hex digits of its draw key, modulo ``folds``."""
    return F.conv(F.substring(draw_key(seed, "user_id", "movie_id"), 25, 8), 16, 10).cast("long") % folds


def _fold_sums(rows: DataFrame, folds: Sequence[int]) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Per movie the array ``sums``: its rating sum for each fold, then its rating count for each; and the totals of both."""
    names = [f"r_{k}" for k in range(len(folds))] + [f"n_{k}" for k in range(len(folds))]
    inside = [F.col("fold") == fold for fold in folds]
    sums = [F.sum(F.when(i, F.col("rating")).otherwise(0.0)) for i in inside] + [F.count_if(i).cast("double") for i in inside]
    movies = write_intermediate(rows.groupBy("movie_id").agg(*[s.alias(n) for s, n in zip(sums, names)]), "fold-sums")
    total = np.array([x or 0.0 for x in movies.agg(*[F.sum(n) for n in names]).first()])
    table = bounded_broadcast(movies.select("movie_id", F.array(*names).alias("sums")), DEFAULT_BROADCAST_ROWS // len(folds))
    return table, total[:len(folds)], total[len(folds):]


def _error_sums(held: np.ndarray, uses: np.ndarray, mu: np.ndarray, lams: np.ndarray) -> Callable[[Iterator], Iterator]:
    """A pass over ratings in order of users that sums the errors per predicted fold and penalty.

    ``held`` and ``uses`` tell per predicted fold and fold whether its ratings are predicted and whether they are fitted on.
    """
    n_held, n_folds = uses.shape

    def errors(sums: np.ndarray, place: np.ndarray) -> np.ndarray:
        """``n_scored, mean_sse`` and the squared error for each penalty, per predicted fold, from sums of users in these folds."""
        n, m = sums[:, :1], sums[:, 1:2]
        fit, inside, squares = np.split(sums[:, 3:], 3, axis=1)
        b = fit / (np.maximum(n, 1.0) + lams)
        found = np.hstack([sums[:, 1:3], squares - 2 * b * inside + m * b * b]) * ((n > 0) & (m > 0))
        return (place == np.arange(n_held)[:, None]).astype(float) @ found

    def user_sums(user: np.ndarray, starts: np.ndarray, fold: np.ndarray, rating: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """User, predicted fold and the sums n, m, mean_sse, then for each penalty sum(e) fitted, sum(e) and sum(e^2) predicted."""
        n_fit = sums[:, n_folds:] @ uses.T
        s_fit = sums[:, :n_folds] @ uses.T - n_fit * mu
        fitted, predicted = uses.T[fold] * (n_fit > 0), held.T[fold] * (n_fit > 0)
        # Users with nothing to fit on or to predict are left out, but for the first and the last, who may have more rows elsewhere.
        scored = (np.add.reduceat(fitted, starts) > 0) & (np.add.reduceat(predicted, starts) > 0)
        scored[[0, -1]] = True
        row, place = np.nonzero((fitted + predicted > 0) & scored[user])
        order = np.lexsort((place, user[row]))
        row, place = row[order], place[order]
        inside, plain = predicted[row, place][:, None], (rating[row] - mu[place])[:, None]
        e = plain - s_fit[row, place][:, None] / (n_fit[row, place][:, None] + lams)
        parts = np.hstack([1 - inside, inside, plain * plain * inside, e * (1 - inside), e * inside, e * e * inside])
        first = np.flatnonzero(np.diff(user[row] * n_held + place, prepend=-1))
        return user[row[first]], place[first], np.add.reduceat(parts, first) if len(first) else parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, every = np.zeros((n_held, 2 + len(lams))), np.arange(n_held)
        last, last_sums = None, np.zeros((n_held, 3 + 3 * len(lams)))
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, whole.num_rows, SLICE)):
            ids, fold, rating, sums = batch.columns
            keys = np.column_stack([ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()])
            new = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
            number = np.cumsum(new) - 1
            user, place, found = user_sums(number, np.flatnonzero(new), fold.to_numpy(), rating.to_numpy(),
                                           sums.flatten().to_numpy().reshape(len(keys), -1))
            if last is not None and (keys[0] != last).any():
                total += errors(last_sums, every)
                last_sums = np.zeros_like(last_sums)
            last_sums[place[user == 0]] += found[user == 0]
            if number[-1]:
                between = (user > 0) & (user < number[-1])
                total += errors(last_sums, every) + errors(found[between], place[between])
                last_sums = np.zeros_like(last_sums)
                last_sums[place[user == number[-1]]] = found[user == number[-1]]
            last = keys[-1]  # this user's other rows may follow
        total += errors(last_sums, every)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(every, len(lams))), pa.array(np.tile(lams, n_held)),
             *(pa.array(np.repeat(total[:, k], len(lams))) for k in (0, 1)), pa.array(total[:, 2:].ravel())],
            names=["place", "lam", "n_scored", "mean_sse", "sse"])

    return run


def fold_errors(rows: DataFrame, fitting: dict[int, list[int]], lams: Sequence[float]) -> DataFrame:
    """``held_fold, lam, n_scored, sse, mean_sse`` for every key of ``fitting``, predicted from the folds it lists.

    ``rows`` has ``user_id, movie_id, rating, fold``.  A row is scored if its
    user and its movie both occur in the fitting rows.  ``mean_sse`` is the
    squared error of the fitting rows' mean.  Folds without scored rows are left out.
    """
    folds = sorted({f for f in fitting} | {g for others in fitting.values() for g in others})
    movies, ratings, counts = _fold_sums(rows, folds)
    held = np.array([[f == g for g in folds] for f in fitting], float)
    uses = np.array([[g in others for g in folds] for others in fitting.values()], float)
    mu = uses @ ratings / np.maximum(uses @ counts, 1.0)
    place = F.array_position(F.array(*[F.lit(f).cast("long") for f in folds]), F.col("fold").cast("long")) - 1
    by_user = (rows.select("user_id", "movie_id", "rating", place.alias("place")).where("place >= 0").join(movies, "movie_id")
               .select("user_id", "place", "rating", "sums").repartition("user_id").sortWithinPartitions("user_id"))
    parts = by_user.mapInArrow(_error_sums(held, uses, mu, np.array(lams, float)),
                               "place long, lam double, n_scored double, mean_sse double, sse double")
    return (parts.groupBy("place", "lam").agg(*[F.sum(c).alias(c) for c in ("n_scored", "sse", "mean_sse")]).where("n_scored > 0")
            .select(F.get(F.array(*[F.lit(f).cast("long") for f in fitting]), F.col("place").cast("int")).alias("held_fold"), "lam",
                    F.col("n_scored").cast("long").alias("n_scored"), F.greatest("sse", F.lit(0.0)).alias("sse"), "mean_sse"))


def cross_validate(train: DataFrame, lams: Sequence[float], folds: int = 10, seed: int = 1) -> DataFrame:
    """``lam, rmse`` over the rows of all folds, each predicted without its fold; null if none can be."""
    rows = train.select("user_id", "movie_id", "rating", hashed_fold(seed, folds).alias("fold"))
    errors = fold_errors(rows, {f: [g for g in range(folds) if g != f] for f in range(folds)}, lams)
    grid = train.sparkSession.createDataFrame([(float(lam),) for lam in lams], "lam double")
    pooled = errors.groupBy("lam").agg(F.sqrt(F.sum("sse") / F.sum("n_scored")).alias("rmse"))
    return grid.join(pooled, "lam", "left")


def backtest(ratings: DataFrame, lams: Sequence[float]) -> DataFrame:
    """Per year but the first: its ratings foretold by the model of all earlier years.

    ``year, n_ratings, n_scored, lam, rmse, mean_rmse``.  The penalty of a year
    has the least error over the scored rows of the years before it, and is 0
    while there are none.
    """
    spark = ratings.sparkSession
    rows = write_intermediate(ratings.select("user_id", "movie_id", "rating", F.year("rated_at").cast("long").alias("fold")), "dated-ratings")
    counts = {r.fold: r["count"] for r in rows.groupBy("fold").count().orderBy("fold").collect()}
    years = list(counts)
    schema = "year int, n_ratings long, n_scored long, lam double, rmse double, mean_rmse double"
    if len(years) < 2:
        return spark.createDataFrame([], schema)
    errors = write_intermediate(fold_errors(rows, {y: years[:i] for i, y in enumerate(years) if i}, lams), "year-errors")
    found = {(r.held_fold, r.lam): r for r in errors.collect()}  # one row per year and penalty
    out, pooled = [], dict.fromkeys(map(float, lams), 0.0)
    n_pooled = 0
    for year in years[1:]:
        lam = best_lambda_of([(lam, (sse / n_pooled) ** 0.5) for lam, sse in pooled.items()])[0] if n_pooled else 0.0
        own = found.get((year, lam))
        n = own.n_scored if own else 0
        out.append((year, counts[year], n, lam, (own.sse / n) ** 0.5 if n else None, (own.mean_sse / n) ** 0.5 if n else None))
        if n:
            n_pooled += n
            for other in pooled:
                pooled[other] += found[year, other].sse
    return spark.createDataFrame(out, schema)
