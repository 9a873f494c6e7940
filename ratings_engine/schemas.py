"""Fixed schemas of the input tables and of the main intermediate tables."""

from pyspark.sql import types as T

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RAW_LINES = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS,
    "movies": MOVIES,
    "rating_lines": RAW_LINES,
    "movie_lines": RAW_LINES,
}
