"""Scheduled jobs: read the input tables, write every output table to a folder.

Each output is written with ``overwrite`` and is a deterministic function of
the inputs (seeded hash draw, order-independent aggregates), so a job that
stops part-way is simply run again and yields the same outputs.  Scratch
tables go to fresh folders under ``spark.checkpoint.dir``.

Run from the command line::

    spark-submit --py-files ratings_engine.zip ratings_engine/plans/jobs.py end-to-end --tables IN --out OUT
    python -m ratings_engine.plans.jobs report --tables IN --out OUT --local 8
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratings_engine.operators import cleaning, ingest, joins, profile, ranking, sampling, split, upsert
from ratings_engine.plans.analysis import RatingAnalysis
from ratings_engine.plans.queries import HOLDOUT_FRACTION, SAMPLE_SIZE, SEED
from ratings_engine.plans.rating_store import run_refresh
from ratings_engine.session import local_session
from ratings_engine.sources.tables import read_table, spread_for_cpu


def write_table(df: DataFrame, out_dir: str, name: str) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def _write_profile(usable: DataFrame, out_dir: str) -> None:
    write_table(profile.entity_counts(usable), out_dir, "entity_counts")
    write_table(sampling.sparsity_sample(usable, SAMPLE_SIZE, SAMPLE_SIZE, SEED), out_dir, "sparsity_sample")


def _write_sets(analysis: RatingAnalysis, out_dir: str) -> None:
    sets = analysis.sets.select("user_id", "movie_id", "rating", "rated_at", "is_test")
    write_table(sets.filter("NOT is_test").drop("is_test"), out_dir, "train")
    write_table(sets.filter("is_test").drop("is_test"), out_dir, "test")
    write_table(split.split_summary(analysis.sets), out_dir, "split_summary")


def _write_models(analysis: RatingAnalysis, out_dir: str) -> DataFrame:
    spark = analysis.usable.sparkSession
    write_table(analysis.movie_effects, out_dir, "movie_effects")
    write_table(analysis.user_effects, out_dir, "user_effects")
    write_table(analysis.baseline_leaderboard(), out_dir, "baseline_leaderboard")
    write_table(analysis.movie_curve, out_dir, "loss_curve_movie")
    write_table(analysis.joint_curve, out_dir, "loss_curve_movie_user")
    write_table(analysis.best_lambdas(), out_dir, "best_lambdas")
    shrunk = analysis.regularized_movie_effects()
    write_table(shrunk, out_dir, "regularized_movie_effects")
    write_table(analysis.regularized_user_effects(), out_dir, "regularized_user_effects")
    if analysis.movies is not None:
        for name, effects, ascending in (("best_movies", analysis.movie_effects, False),
                                         ("worst_movies", analysis.movie_effects, True),
                                         ("best_movies_regularized", shrunk.drop("lam"), False),
                                         ("worst_movies_regularized", shrunk.drop("lam"), True)):
            write_table(ranking.rank_items(effects, analysis.movies, 5, ascending), out_dir, name)
    write_table(analysis.model_leaderboard(), out_dir, "leaderboard")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/leaderboard").orderBy("step")


def run_rating_report(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """From the rating facts: quarantine, usable ratings, split, models, sweeps and leaderboard."""
    facts = spread_for_cpu(read_table(spark, tables_dir, "movie_ratings"))
    write_table(cleaning.invalid_ratings(facts), out_dir, "invalid_ratings")
    write_table(cleaning.clean_ratings(facts), out_dir, "usable_ratings")
    usable = spark.read.parquet(f"{out_dir.rstrip('/')}/usable_ratings")
    analysis = RatingAnalysis(usable, read_table(spark, tables_dir, "movies"), HOLDOUT_FRACTION, SEED)
    _write_sets(analysis, out_dir)
    return _write_models(analysis, out_dir)


def _line_inputs(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parses both raw feeds, writes the quarantine, returns (ratings, catalogue)."""
    lines = spread_for_cpu(read_table(spark, tables_dir, "rating_lines"))
    write_table(ingest.rating_line_rejects(lines), out_dir, "rating_line_rejects")
    ratings = upsert.latest_line_ratings(ingest.ingest_rating_lines(lines))
    catalogue = upsert.latest_catalogue_lines(ingest.parse_movie_lines(read_table(spark, tables_dir, "movie_lines")))
    write_table(catalogue, out_dir, "catalogue")
    return ratings, spark.read.parquet(f"{out_dir.rstrip('/')}/catalogue")


def run_prepare_rating_sets(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Raw files to enriched ratings, profile outputs and written train and test sets."""
    ratings, catalogue = _line_inputs(spark, tables_dir, out_dir)
    analysis = RatingAnalysis(ratings, catalogue, HOLDOUT_FRACTION, SEED)
    enriched = joins.enrich_ratings(analysis.sets.select("user_id", "movie_id", "rating", "rated_at", "is_test"),
                                    catalogue)
    write_table(enriched.select("user_id", "movie_id", "rating", "rated_at", "title", "genres", "is_test"),
                out_dir, "enriched_ratings")
    _write_profile(analysis.sets, out_dir)
    _write_sets(analysis, out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/enriched_ratings")


def run_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The whole analysis from the raw rating and catalogue feeds to the final leaderboard."""
    ratings, catalogue = _line_inputs(spark, tables_dir, out_dir)
    analysis = RatingAnalysis(ratings, catalogue, HOLDOUT_FRACTION, SEED)
    _write_profile(analysis.sets, out_dir)
    _write_sets(analysis, out_dir)
    return _write_models(analysis, out_dir)


JOBS = {"refresh": run_refresh, "report": run_rating_report, "prepare": run_prepare_rating_sets, "end-to-end": run_end_to_end}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a rating analysis job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder with the input Parquet tables")
    parser.add_argument("--out", required=True, help="folder for the output tables")
    parser.add_argument("--local", type=int, default=0, help="run on a local session with this many cores")
    args = parser.parse_args(argv)
    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    JOBS[args.job](spark, args.tables, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
