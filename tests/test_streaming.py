"""Streams end in the same state as their batch counterparts, across restarts and replays."""

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratings_engine.operators import cleaning, profile
from ratings_engine.plans import queries
from ratings_engine.streaming import kept_table, latest_ratings, movie_counts

UTC = dt.timezone.utc
LINES = pa.schema([("batch", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
RATINGS = pa.schema([("user_id", pa.int64()), ("movie_id", pa.int64()), ("rating", pa.float64()),
                     ("rated_at", pa.timestamp("us", tz="UTC")), ("loaded_at", pa.timestamp("us", tz="UTC"))])


def _write(path: Path, rows: list[tuple], schema: pa.Schema, order: int) -> None:
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


def _t(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2010, 1, day, 0, minute, tzinfo=UTC)


def _drop_last_commit(checkpoint: Path) -> None:
    """Simulates a crash after a micro-batch wrote its output but before it was committed."""
    commits = sorted((checkpoint / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    crc = checkpoint / "commits" / f".{last.name}.crc"
    if crc.exists():
        crc.unlink()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


# Made-up rating rows: a late re-sent older rating, a re-rating, duplicates, nulls and off-scale values.
FIRST = [
    (1, 10, 3.0, _t(2), _t(2, 5)),
    (1, 10, 3.0, _t(2), _t(2, 5)),
    (2, 10, 4.0, _t(3), _t(3, 1)),
    (3, 20, None, _t(3), _t(3, 2)),
    (3, 20, 3.3, _t(3), _t(3, 3)),
    (4, 20, 2.5, _t(4), _t(4, 1)),
]
SECOND = [
    (1, 10, 5.0, _t(1), _t(9)),
    (2, 10, 1.5, _t(5), _t(9, 1)),
    (4, 20, 2.5, _t(4), _t(9, 2)),
    (5, 30, 0.5, _t(6), _t(9, 3)),
    (5, 30, 6.0, _t(7), _t(9, 4)),
]


def _rating_files(tmp_path: Path) -> Path:
    src = tmp_path / "ratings"
    src.mkdir()
    return src


def test_latest_ratings_stream_matches_batch_cleaning(spark, tmp_path):
    src, out, ck = _rating_files(tmp_path), tmp_path / "out", tmp_path / "ck"
    _write(src / "r-000.parquet", FIRST, RATINGS, 0)
    latest_ratings.latest_rating_stream(spark, str(src), str(out), str(ck))
    _write(src / "r-001.parquet", SECOND, RATINGS, 1)
    latest_ratings.latest_rating_stream(spark, str(src), str(out), str(ck))
    got = latest_ratings.read_latest(spark, str(out))
    want = cleaning.clean_ratings(spark.read.parquet(str(src)))
    assert _rows(got) == _rows(want)
    current = {(r.user_id, r.movie_id): r.rating for r in got.collect()}
    assert current == {(1, 10): 3.0, (2, 10): 1.5, (4, 20): 2.5, (5, 30): 0.5}
    assert len(latest_ratings.read_invalid(spark, str(out)).collect()) == 3


def test_movie_count_stream_matches_batch_stats_after_replay(spark, tmp_path):
    src, out, ck = _rating_files(tmp_path), tmp_path / "out", tmp_path / "ck"
    _write(src / "r-000.parquet", FIRST, RATINGS, 0)
    movie_counts.movie_count_stream(spark, str(src), str(out), str(ck))
    _write(src / "r-001.parquet", SECOND, RATINGS, 1)
    movie_counts.movie_count_stream(spark, str(src), str(out), str(ck))
    _drop_last_commit(ck)
    movie_counts.movie_count_stream(spark, str(src), str(out), str(ck))
    got = {r.movie_id: (r.n_ratings, r.mean_rating) for r in movie_counts.read_movie_counts(spark, str(out)).collect()}
    want = profile.movie_rating_stats(cleaning.clean_ratings(spark.read.parquet(str(src))))
    assert got == {r.movie_id: (r.n_ratings, r.mean_rating) for r in want.collect()}
    assert got[10] == (2, 2.25)
    latest_ratings.latest_rating_stream(spark, str(src), str(tmp_path / "latest"), str(tmp_path / "ck2"))
    folded = movie_counts.movie_counts_from_latest(spark, str(tmp_path / "latest"))
    assert {r.movie_id: (r.n_ratings, r.mean_rating) for r in folded.collect()} == got


def test_snapshots_and_replays_leave_the_counts_right(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kept_table.KeptTable.__init__, "__defaults__", (2,))  # a snapshot every second batch
    src, out, ck = _rating_files(tmp_path), tmp_path / "out", tmp_path / "ck"
    for i, row in enumerate([*FIRST, *SECOND, *FIRST[:2]]):
        _write(src / f"r-{i:03d}.parquet", [row], RATINGS, i)
        if i in (3, 4, 9):
            movie_counts.movie_count_stream(spark, str(src), str(out), str(ck))
            _drop_last_commit(ck)
    movie_counts.movie_count_stream(spark, str(src), str(out), str(ck))
    assert len(list((out / "current" / "snapshots").iterdir())) == 6
    want = profile.movie_rating_stats(cleaning.clean_ratings(spark.read.parquet(str(src))))
    assert _rows(movie_counts.read_movie_counts(spark, str(out))) == _rows(want)
    assert _rows(latest_ratings.read_latest(spark, str(out))) == _rows(cleaning.clean_ratings(spark.read.parquet(str(src))))


def test_a_backlog_is_caught_up_with_in_one_batch(spark, tmp_path):
    source, lines = tmp_path / "tables", tmp_path / "tables" / "rating_lines.parquet"
    ratings = source / "movie_ratings.parquet"
    lines.mkdir(parents=True)
    ratings.mkdir()
    for i, row in enumerate([*FIRST, *SECOND]):
        _write(ratings / f"r-{i:03d}.parquet", [row], RATINGS, i)
        _write(lines / f"l-{i:03d}.parquet", [("a", i, f"{i + 1}::2::3.5::1000000000")], LINES, i)
    before = {p.name for p in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir()}
    want = cleaning.clean_ratings(spark.read.parquet(str(ratings)))
    assert _rows(queries.stream_latest_ratings(spark, str(source))) == _rows(want)
    assert _rows(queries.stream_movie_rating_counts(spark, str(source))) == _rows(profile.movie_rating_stats(want))
    assert queries.stream_ingest_rating_lines(spark, str(source)).count() == len(FIRST) + len(SECOND)
    made = [p for p in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).iterdir() if p.name not in before]
    commits = [c.name for p in made for c in p.rglob("commits/*") if c.name.isdigit()]
    assert commits == ["0"] * 4  # ratings, invalid ratings, counts and lines
