"""Distribution summaries behind the analysis's plots: box statistics and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

QUARTILES = [0.25, 0.5, 0.75]
BOX_COLUMNS = ["n", "whisker_lo", "q1", "median", "q3", "whisker_hi", "n_outliers"]


def _whiskers(values: DataFrame, quartiles: DataFrame, by: str, value: str, weight: str | None) -> DataFrame:
    """Whiskers at the last values within 1.5 IQR of the quartiles, and outliers beyond them.

    A value lies outside the whiskers exactly when it lies outside the
    fences, so one aggregation gives both whiskers and the outlier count.
    """
    w = F.col(weight) if weight else F.lit(1)
    joined = values.join(quartiles, values[by].eqNullSafe(quartiles["_g"]), "inner")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    v = F.col(value)
    out = joined.groupBy("_g", "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_lo"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_hi"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), w).otherwise(F.lit(0))).cast("long").alias("n_outliers"))
    return out.withColumnRenamed("_g", by).select(by, *BOX_COLUMNS)


def box_stats(df: DataFrame, by: str = "title", value: str = "rating", weight: str | None = None) -> DataFrame:
    """Per group: ``n``, interpolated quartiles, whiskers and the number of outliers.

    Rows are first reduced to a (group, value) histogram, which is small for
    rating scales, so a group holding a third of the data costs no more than
    any other; exact quartiles then come from ``percentile`` with frequencies.
    ``weight`` names a count column when ``df`` already is such a histogram.
    Null groups form one group.
    """
    w = F.col(weight) if weight else F.lit(1)
    hist = df.groupBy(by, value).agg(F.sum(w).cast("long").alias("_w"))
    quart = hist.groupBy(F.col(by).alias("_g")).agg(
        F.sum("_w").alias("n"), F.percentile(value, QUARTILES, F.col("_w")).alias("_q"))
    quart = quart.select("_g", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    return _whiskers(hist, quart, by, value, "_w")


def approx_box_stats(df: DataFrame, by: str = "title", value: str = "rating",
                     accuracy: int = 10_000,
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """As ``box_stats`` with sketch quartiles (rank error at most ``n / accuracy``).

    For continuous values where a histogram does not shrink the data; each
    quartile is an actual value of its group.
    """
    quart = df.groupBy(F.col(by).alias("_g")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, QUARTILES, accuracy).alias("_q"))
    quart = quart.select("_g", "n", F.col("_q")[0].cast("double").alias("q1"),
                         F.col("_q")[1].cast("double").alias("median"),
                         F.col("_q")[2].cast("double").alias("q3"))
    return _whiskers(df.select(by, value), bounded_broadcast(quart, max_broadcast_rows), by, value, None)


def value_range(df: DataFrame, value: str = "movie_effect") -> DataFrame:
    """``min_effect, max_effect, n_movies`` of a per-movie effect table."""
    return df.agg(F.min(value).alias("min_effect"), F.max(value).alias("max_effect"),
                  F.count(F.lit(1)).alias("n_movies"))


def histogram(df: DataFrame, value: str = "movie_effect", bins: int = 10, count: str = "n_movies") -> DataFrame:
    """Equal-width histogram: ``bin, lo, hi`` and the ``count`` column, with empty bins kept.

    ``w = (max - min) / (bins - 1)``; a value ``x`` falls in bin
    ``ceil(x / w - 0.5)``, covering ``((b - 0.5) w, (b + 0.5) w]``.  Constant
    input gives one bin 0 with ``lo = hi`` = that value.
    """
    spark = df.sparkSession
    schema = f"bin bigint, lo double, hi double, {count} bigint"
    if bins < 2:
        raise ValueError("bins must be at least 2")
    stats = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"),
                   F.count(value).alias("n")).first()
    if stats["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi = stats["lo"], stats["hi"]
    if lo == hi:
        return spark.createDataFrame([(0, lo, hi, stats["n"])], schema)
    width = (hi - lo) / (bins - 1)
    bin_of = F.ceil(F.col(value) / F.lit(width) - F.lit(0.5)).cast("long")
    counts = df.filter(F.col(value).isNotNull()).groupBy(bin_of.alias("bin")) \
        .agg(F.count(F.lit(1)).alias(count))
    ends = counts.agg(F.min("bin").alias("a"), F.max("bin").alias("b")).first()
    every_bin = spark.range(ends["a"], ends["b"] + 1).withColumnRenamed("id", "bin")
    w = F.lit(width)
    return every_bin.join(counts, "bin", "left").select(
        "bin", ((F.col("bin") - F.lit(0.5)) * w).alias("lo"), ((F.col("bin") + F.lit(0.5)) * w).alias("hi"),
        F.coalesce(count, F.lit(0)).cast("long").alias(count)).orderBy("bin")
