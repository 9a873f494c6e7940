"""The kept tables after refreshes: reruns, stops midway, and files in any order.

All rating and catalogue lines here are made up for the tests.
"""

import datetime as dt

import pytest

from ratings_engine.plans.rating_store import TABLES, RatingStore
from ratings_engine.schemas import MOVIE_RATINGS, MOVIES, RAW_LINES

AT = dt.datetime(2001, 1, 1)
FACTS = [(1, 7, 4.0, AT, AT), (1, 7, 3.0, AT - dt.timedelta(1), AT), (2, 7, 9.0, AT, AT), (2, 8, 2.0, AT, AT)]
SECONDS = 978307200  # AT
FILES = {"a.dat": [f"1::7::5::{SECONDS}", "broken", "3::9::0.5::5"], "b.dat": [f"1::7::1.5::{SECONDS}", f"2::8::3::{SECONDS - 9}"]}
UPDATES = {"c1": ["7::New::Drama", "x::y"], "c2": ["7::Newest::", "9::Nine::War"]}


def lines(spark, files, names):
    return spark.createDataFrame([(b, i + 1, text) for b in names for i, text in enumerate(files[b])], RAW_LINES)


def start(spark):
    return spark.createDataFrame(FACTS, MOVIE_RATINGS), spark.createDataFrame([(7, "Old", "War"), (8, "Eight", None)], MOVIES)


def tables(store):
    return {name: sorted(map(str, store.read(name).collect())) for name in TABLES}


def test_refresh_merges_and_reruns_to_the_same_tables(spark, tmp_path):
    store = RatingStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        store.read("ratings")
    new = lines(spark, FILES, FILES), lines(spark, UPDATES, UPDATES)
    got = sorted((r.user_id, r.movie_id, r.rating, r.title, r.genres) for r in store.refresh(*new, *start(spark)).collect())
    assert got == [(1, 7, 1.5, "Newest", ""), (2, 8, 2.0, "Eight", None), (3, 9, 0.5, "Nine", "War")]
    first = tables(store)
    store.refresh(*new)
    assert store.version() == 2 and tables(store) == first


def test_a_stop_midway_publishes_nothing(spark, tmp_path, monkeypatch):
    store = RatingStore(spark, str(tmp_path / "store"))
    store.refresh(lines(spark, FILES, ["a.dat"]), lines(spark, UPDATES, ["c1"]), *start(spark))
    before = tables(store)
    with monkeypatch.context() as patch:
        patch.setattr("ratings_engine.plans.rating_store.joins.enrich_ratings", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh(lines(spark, FILES, ["b.dat"]), lines(spark, UPDATES, ["c2"]))
    assert store.version() == 1 and tables(store) == before


def test_files_merge_to_the_same_tables_in_any_order(spark, tmp_path):
    kept = []
    for order in (["a.dat", "b.dat"], ["b.dat", "a.dat"]):
        store = RatingStore(spark, str(tmp_path / order[0]))
        for rating_file, catalogue_file in zip(order, ["c1", "c2"] if order[0] == "a.dat" else ["c2", "c1"]):
            store.refresh(lines(spark, FILES, [rating_file]), lines(spark, UPDATES, [catalogue_file]), *start(spark))
        kept.append([tables(store)[name] for name in ("ratings", "movies", "enriched_ratings")])
    assert kept[0] == kept[1]
