"""Command-line runner for the streams.

``--once`` processes the files present and stops; otherwise the stream runs
until stopped and resumes from its checkpoint when started again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ratings_engine.session import local_session
from ratings_engine.sources.tables import read_table
from ratings_engine.streaming import catalogue, latest_ratings, movie_counts
from ratings_engine.streaming import rating_lines as line_stream


def main(argv: list[str] | None = None):
    parser = argparse.ArgumentParser(description="Run a rating stream.")
    parser.add_argument("stream", choices=["ingest-lines", "latest-ratings", "movie-counts", "catalogue"])
    parser.add_argument("--source", required=True, help="folder where input files arrive")
    parser.add_argument("--out", required=True, help="folder for the stream's output tables")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this stream")
    parser.add_argument("--movies", help="folder holding the movies table (catalogue stream)")
    parser.add_argument("--once", action="store_true", help="process the present files, then stop")
    parser.add_argument("--local", type=int, default=0, help="run on a local session with this many cores")
    parser.add_argument("--files-per-batch", type=int, help="arrived files that one micro-batch takes at most (default: all)")
    args = parser.parse_args(argv)
    if args.stream == "catalogue" and not args.movies:
        parser.error("the catalogue stream needs --movies")
    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    once = args.once
    places = args.source, args.out, args.checkpoint
    options = {"available_now": once, "files_per_trigger": args.files_per_batch}
    if args.stream == "catalogue":
        started = catalogue.catalogue_update_stream(spark, read_table(spark, args.movies, "movies"), *places, **options)
    else:
        start = {"ingest-lines": line_stream.ingest_rating_line_stream, "latest-ratings": latest_ratings.latest_rating_stream,
                 "movie-counts": movie_counts.movie_count_stream}[args.stream]
        started = start(spark, *places, **options)
    if not once:
        spark.streams.awaitAnyTermination()
    return started


if __name__ == "__main__":
    main()
