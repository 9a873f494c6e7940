"""Repeatable stratified holdout and the warm-start repair.

Strata.  The breaks are the distinct 0, 25, 50, 75 and 100% quantiles of the
ratings (linear interpolation at ``h = 1 + (n - 1) p``).  A rating ``r`` is in
stratum ``max(1, #breaks < r)``; stratum 1 is ``[b1, b2]`` and stratum ``j``
is ``(bj, bj+1]``.  Each stratum holds out ``ceil(p * n)`` rows, exactly.

Draw.  Within a stratum rows are ordered by ``md5("seed:user:movie")`` and the
first ``ceil(p * n)`` are held out, so the split never depends on
partitioning.  Instead of a window over a whole stratum (one task for a
third of the data), the cut-off row is found by a radix select on the hex
digest: count rows per 3-hex-digit prefix, find the prefix holding the
cut-off, and refine inside it until it is small enough for one task.  Only
these small count tables and the final cut-off keys reach the driver, and
the holdout flag is then a map-only comparison against them.

Warm start.  A held-out row stays a test row only if its user and its movie
both occur among the non-held-out rows (as drawn, checked once); other
held-out rows go back to train.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratings_engine.functions.hashing import draw_key
from ratings_engine.operators.joins import bounded_broadcast
from ratings_engine.storage import write_intermediate

STRATA_PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)
HEX_DIGITS_PER_LEVEL = 3
MAX_ROWS_PER_TASK = 1_000_000
SLICES = 1000  # of a value range, counted at once in the search for quantiles


def _values_at(ratings: DataFrame, ranks: set[int], low: float, high: float) -> dict[int, float]:
    """The ratings at the given places (from 0) of their sorted order.

    Counts per slice of the value range show which slice holds a place; that
    slice is cut again until all its ratings are equal.  Each round reads the
    ratings once and returns at most ``SLICES`` rows per range still open.
    """
    found: dict[int, float] = {}
    open_ranges = {(low, high): {rank: rank for rank in ranks}}  # place overall -> place inside the range
    while open_ranges:
        ranges = list(open_ranges.items())
        value, number, cut = F.col("rating"), F.lit(None).cast("int"), F.lit(None).cast("int")
        for i, ((lo, hi), _) in enumerate(ranges):
            inside = value.between(lo, hi)
            number = F.when(inside, F.lit(i)).otherwise(number)
            # Halves keep the width finite.  The largest rating is always cut off from the smallest, so every round helps.
            share = (value / 2 - lo / 2) / F.lit((hi / 2 - lo / 2) or 1.0)
            last = F.lit(SLICES - 1)
            cut = F.when(value == hi, last).when(inside, F.least(F.floor(share * SLICES), last).cast("int")).otherwise(cut)
        slices = (ratings.select(value, number.alias("number"), cut.alias("cut")).where("number IS NOT NULL")
                  .groupBy("number", "cut").agg(F.count(F.lit(1)).alias("n"), F.min("rating").alias("lo"), F.max("rating").alias("hi"))
                  .orderBy("number", "lo").collect())
        open_ranges = {}
        for i, (_, wanted) in enumerate(ranges):
            before = 0
            for part in (r for r in slices if r.number == i):
                here = {rank: place - before for rank, place in wanted.items() if before <= place < before + part.n}
                if part.lo == part.hi:
                    found.update(dict.fromkeys(here, part.lo))
                elif here:
                    open_ranges[part.lo, part.hi] = here
                before += part.n
    return found


def rating_breaks(ratings: DataFrame, probs: Sequence[float] = STRATA_PROBS,
                  approx_accuracy: int | None = None) -> list[float]:
    """Distinct quantiles of ``rating`` at position ``1 + (n - 1) p``, ascending; empty for empty input.

    Exact on any scale; ``approx_accuracy`` takes a bounded sketch instead.
    """
    if approx_accuracy is not None:
        values = ratings.agg(F.percentile_approx("rating", list(probs), approx_accuracy).alias("q")).first()["q"]
        return sorted({float(v) for v in values}) if values else []
    span = ratings.agg(F.count("rating").alias("n"), F.min("rating").alias("lo"), F.max("rating").alias("hi")).first()
    if not span.n:
        return []
    places = [(span.n - 1) * Fraction(str(p)) for p in probs]
    at = _values_at(ratings, {int(h) + i for h in places for i in (0, 1) if int(h) + i < span.n}, span.lo, span.hi)
    breaks = set()
    for h in places:
        below, part = at[int(h)], float(h - int(h))
        breaks.add(below + part * (at[int(h) + 1] - below) if part else below)
    return sorted(breaks)


def stratum_of(rating: Column, breaks: Sequence[float]) -> Column:
    below = sum((rating > F.lit(b)).cast("long") for b in breaks) if breaks else F.lit(0)
    return F.greatest(F.lit(1).cast("long"), below)


def stratum_bounds(breaks: Sequence[float]) -> dict[int, tuple[float, float]]:
    if len(breaks) == 1:
        return {1: (breaks[0], breaks[0])}
    return {j + 1: (breaks[j], breaks[j + 1]) for j in range(len(breaks) - 1)}


def _quota(n_rows: int, p: float) -> int:
    frac = Fraction(str(p))
    return -((-n_rows * frac.numerator) // frac.denominator)


def _strata_rows(breaks: Sequence[float], counts: dict[int, int], p: float) -> list[tuple]:
    bounds = stratum_bounds(breaks)
    return [(s, bounds[s][0], bounds[s][1], n, _quota(n, p)) for s, n in sorted(counts.items()) if n > 0]


STRATA_SCHEMA = "stratum bigint, lo double, hi double, n_rows bigint, n_holdout bigint"


def rating_strata(ratings: DataFrame, p: float = 0.1, approx_accuracy: int | None = None) -> DataFrame:
    """One row per non-empty stratum: ``stratum, lo, hi, n_rows, n_holdout``."""
    breaks = rating_breaks(ratings, approx_accuracy=approx_accuracy)
    counts = ratings.groupBy(stratum_of(F.col("rating"), breaks).alias("stratum")).count().collect() if breaks else []
    return ratings.sparkSession.createDataFrame(
        _strata_rows(breaks, {r["stratum"]: r["count"] for r in counts}, p), STRATA_SCHEMA)


def _hex_prefix(width: int) -> Column:
    """The first ``width`` hex digits of the stored digest (upper case, same order)."""
    return F.substring(F.hex(F.col("draw")), 1, width)


def _key_le(h: bytes, u: int, m: int) -> Column:
    """``(draw, user_id, movie_id) <= (h, u, m)`` in draw order."""
    hc, uc, mc = F.col("draw"), F.col("user_id"), F.col("movie_id")
    return (hc < F.lit(h)) | ((hc == F.lit(h)) & ((uc < F.lit(u)) | ((uc == F.lit(u)) & (mc <= F.lit(m)))))


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def _locate(buckets: list[tuple[str, int]], remaining: int) -> tuple[str, int, int]:
    """The bucket (in draw order) holding the ``remaining``-th row: (bucket, its size, rank inside)."""
    before = 0
    for bucket, n in sorted(buckets):
        if before + n >= remaining:
            return bucket, n, remaining - before
        before += n
    raise ValueError("quota exceeds the rows of the stratum")


def _cutoff_keys(keyed: DataFrame, stratum: Column, quotas: dict[int, tuple[int, int]],
                 level_one: dict[int, list[tuple[str, int]]] | None,
                 max_rows_per_task: int) -> dict[int, tuple[bytes, int, int] | None]:
    """Per stratum, the key of its last held-out row (None: every row is held out).

    A radix select over the hex digest: counts per prefix locate the prefix
    holding the cut-off row, and the search narrows into it three hex digits
    at a time until it holds at most ``max_rows_per_task`` rows, which one
    task then ranks.
    """
    cutoffs: dict[int, tuple[bytes, int, int] | None] = {}
    pending: dict[int, tuple[str, int]] = {}
    for s, (n_rows, quota) in quotas.items():
        if quota >= n_rows:
            cutoffs[s] = None
        elif quota > 0:
            pending[s] = ("", quota)
    width = 0
    final: dict[int, tuple[str, int]] = {}
    while pending:
        width += HEX_DIGITS_PER_LEVEL
        if width == HEX_DIGITS_PER_LEVEL and level_one is not None:
            by_stratum = level_one
        else:
            scope = _any([(stratum == s) & _hex_prefix(len(prefix)).startswith(prefix)
                          for s, (prefix, _) in pending.items()])
            rows = (keyed.filter(scope)
                    .groupBy(stratum.alias("stratum"), _hex_prefix(width).alias("bucket"))
                    .agg(F.count(F.lit(1)).alias("n")).collect())
            by_stratum = {}
            for row in rows:
                by_stratum.setdefault(row["stratum"], []).append((row["bucket"], row["n"]))
        for s, (_, remaining) in list(pending.items()):
            bucket, size, rank = _locate(by_stratum[s], remaining)
            del pending[s]
            if size <= max_rows_per_task or width >= 32:
                final[s] = (bucket, rank)
            else:
                pending[s] = (bucket, rank)
    if final:
        scope = _any([(stratum == s) & _hex_prefix(len(bucket)).startswith(bucket)
                      for s, (bucket, _) in final.items()])
        order = Window.partitionBy("stratum").orderBy("draw", "user_id", "movie_id")
        ranked = keyed.filter(scope).select(stratum.alias("stratum"), "draw", "user_id", "movie_id") \
            .withColumn("_rank", F.row_number().over(order))
        pick = _any([(F.col("stratum") == s) & (F.col("_rank") == rank) for s, (_, rank) in final.items()])
        for row in ranked.filter(pick).collect():
            cutoffs[row["stratum"]] = (bytes(row["draw"]), row["user_id"], row["movie_id"])
    return cutoffs


def stratified_split(ratings: DataFrame, p: float = 0.1, seed: int = 1,
                     approx_accuracy: int | None = None,
                     max_rows_per_task: int = MAX_ROWS_PER_TASK,
                     materialize: bool = True) -> DataFrame:
    """Every rating once, plus ``stratum`` and ``is_holdout``.

    Keeps all input columns.  The ratings with their draw keys are written
    once to the checkpoint folder (``materialize``) because the draw reads
    them several times.
    """
    # The digest is stored as its 16 raw bytes: binary compares byte-wise
    # unsigned, which is the order of the hex digest, at half the size.
    keyed = ratings.withColumn("draw", F.unhex(draw_key(seed, "user_id", "movie_id")))
    if materialize:
        keyed = write_intermediate(keyed, "drawn-ratings")
    breaks = rating_breaks(keyed, approx_accuracy=approx_accuracy)
    stratum = stratum_of(F.col("rating"), breaks)
    if not breaks:
        return keyed.select(*ratings.columns, stratum.alias("stratum"), F.lit(False).alias("is_holdout"))
    # One job counts rows per stratum and first hex digits: the stratum sizes and the first level of the select.
    level_one: dict[int, list[tuple[str, int]]] = {}
    for r in keyed.groupBy(stratum.alias("stratum"), _hex_prefix(HEX_DIGITS_PER_LEVEL).alias("bucket")).count().collect():
        level_one.setdefault(r["stratum"], []).append((r["bucket"], r["count"]))
    quotas = {s: (n, _quota(n, p)) for s, n in ((s, sum(n for _, n in buckets)) for s, buckets in level_one.items())}
    cutoffs = _cutoff_keys(keyed, stratum, quotas, level_one, max_rows_per_task)
    flag = None
    for s, key in cutoffs.items():
        held = F.lit(True) if key is None else _key_le(*key)
        flag = F.when(F.col("stratum") == s, held) if flag is None \
            else flag.when(F.col("stratum") == s, held)
    flag = F.lit(False) if flag is None else flag.otherwise(F.lit(False))
    with_stratum = keyed.select(*ratings.columns, "draw", stratum.alias("stratum"))
    return with_stratum.select(*ratings.columns, "stratum", flag.alias("is_holdout"))


def _seen_flags(split: DataFrame) -> DataFrame:
    """Held-out rows with ``user_seen`` / ``movie_seen``: key occurs in a non-held-out row."""
    train = split.filter(~F.col("is_holdout"))
    movies = bounded_broadcast(train.select("movie_id").distinct().withColumn("movie_seen", F.lit(True)))
    # Users grow with the data: a shuffle join of the held-out rows only, which
    # adaptive execution turns into a broadcast when the measured side is small.
    users = train.select("user_id").distinct().withColumn("user_seen", F.lit(True))
    held = split.filter(F.col("is_holdout"))
    flagged = held.join(movies, "movie_id", "left").join(users, "user_id", "left")
    return flagged.select(*split.columns,
                          F.coalesce("user_seen", F.lit(False)).alias("user_seen"),
                          F.coalesce("movie_seen", F.lit(False)).alias("movie_seen"))


def warm_holdout_rows(split: DataFrame) -> DataFrame:
    """Held-out rows whose user and movie both occur among the non-held-out rows."""
    flagged = _seen_flags(split)
    return flagged.filter(F.col("user_seen") & F.col("movie_seen")) \
        .select("user_id", "movie_id", "rating")


def cold_holdout_rows(split: DataFrame) -> DataFrame:
    """Held-out rows sent back to train, flagged by which key was unseen."""
    flagged = _seen_flags(split)
    return flagged.filter(~(F.col("user_seen") & F.col("movie_seen"))).select(
        "user_id", "movie_id", "rating",
        (~F.col("user_seen")).alias("cold_user"), (~F.col("movie_seen")).alias("cold_movie"))


def warm_start_split(split: DataFrame) -> DataFrame:
    """Every row once with ``is_test``: held out and both keys seen in the non-held-out rows."""
    train = split.filter(~F.col("is_holdout")).withColumn("is_test", F.lit(False))
    flagged = _seen_flags(split)
    held = flagged.withColumn("is_test", F.col("user_seen") & F.col("movie_seen")) \
        .drop("user_seen", "movie_seen")
    return train.unionByName(held)


def split_summary(split: DataFrame) -> DataFrame:
    """One row of split counts; ``split`` holds every usable rating with ``is_holdout``, ``is_test``."""
    return split.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_if(F.col("is_holdout")).alias("n_holdout"),
        F.count_if(F.col("is_test")).alias("n_test"),
        F.count_if(~F.col("is_test")).alias("n_train"),
    ).withColumn("n_moved", F.col("n_holdout") - F.col("n_test"))


def holdout_coverage(split: DataFrame) -> DataFrame:
    """Per stratum, what the warm-start repair leaves of the holdout: row counts, and shares before and after."""
    counts = split.groupBy("stratum").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_holdout").alias("n_holdout"),
                                          F.count_if("is_test").alias("n_test"))
    return counts.select("stratum", "n_rows", "n_holdout", "n_test", (F.col("n_holdout") - F.col("n_test")).alias("n_moved"),
                         (F.col("n_holdout") / F.col("n_rows")).alias("holdout_share"),
                         (F.col("n_test") / F.col("n_rows")).alias("test_share"))
