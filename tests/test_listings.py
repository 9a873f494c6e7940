"""Titles that name the same movie, however they are written."""

from ratings_engine.operators.listings import double_listings
from ratings_engine.schemas import MOVIES


def test_equal_titles_share_the_lowest_id(spark):
    titles = ["\u00c9t\u00e9 (2001)", " e\u0301te\u0301\u00a0 (2001)\t", "Ete (2001)", None, None, "", " ", "\u00c9t\u00e9 (2002)", "\u00c9T\u00c9 (2001)"]
    movies = spark.createDataFrame([(9 - i, t, None) for i, t in enumerate(titles)], MOVIES)
    assert sorted(map(tuple, double_listings(movies).collect())) == [(8, 1), (9, 1)]
    assert double_listings(movies.limit(0)).count() == 0
