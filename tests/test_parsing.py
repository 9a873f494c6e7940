"""Raw line parsing: the well-formed rule, quarantine reasons, strict loads and text files."""

import datetime as dt

import pytest
from ratings_engine.sources import text_files

# Made-up raw lines covering the dirty shapes the feeds are known to carry.
RATING_LINES = [
    ("1::10::5::946684800", (1, 10, 5.0, dt.datetime(2000, 1, 1, 0, 0))),
    ("3::40::0.5::946684860", (3, 40, 0.5, dt.datetime(2000, 1, 1, 0, 1))),
    ("﻿7::8::4.0::946684800\r", (7, 8, 4.0, dt.datetime(2000, 1, 1))),
    (" 7 :: 9 ::3.5:: 946684800 \r", (7, 9, 3.5, dt.datetime(2000, 1, 1))),
    ("\t7\t::09::04.50::0", (7, 9, 4.5, dt.datetime(1970, 1, 1))),
    ("x::10::5::946684800", "bad user_id"),
    ("userId::movieId::rating::timestamp", "header line"),
    ("", "blank line"),
    ("   ", "blank line"),
    ("1::10::5", "expected 4 fields, found 3"),
    ("1::10::5::946684800::946684800", "expected 4 fields, found 5"),
    ("1,10,5,946684800", "expected 4 fields, found 1"),
    ("1::10::4,5::946684800", "bad rating"),
    ("1::10::NA::946684800", "bad rating"),
    ("1::10::4.3::946684800", "bad rating"),
    ("1::10::5.5::946684800", "bad rating"),
    ("1::10::0::946684800", "bad rating"),
    ("1::10::-1::946684800", "bad rating"),
    ("1::10::4.::946684800", "bad rating"),
    ("1::10::4::", "bad rated_at"),
    ("u1::10::4::946684800", "bad user_id"),
    ("１::10::4::946684800", "bad user_id"),
    ("0::10::4::946684800", "bad user_id"),
    ("99999999999999999999::10::4::946684800", "bad user_id"),
    ("1::0::4::946684800", "bad movie_id"),
    ("1::10::4::99999999999999", "bad rated_at"),
    ("1::10::4::946684800\n", "bad rated_at"),
    ("1::10::4::946684800\r\r", "bad rated_at"),
    ("quo" * 500, "expected 4 fields, found 1"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("feed-01.dat", i + 1, text) for i, (text, _) in enumerate(RATING_LINES)]
    return spark.createDataFrame(rows, "batch string, line_no bigint, line string")


def test_text_files_round_trip(spark, tmp_path):
    (tmp_path / "ratings-01.dat").write_bytes("1::10::5::946684800\r\n\r\nuserId::movieId::rating::timestamp\r\n"
                                              "3::40::0.5::946684860\r\n".encode())
    (tmp_path / "ratings-02.dat").write_bytes("﻿2::20::3::946684800".encode())
    (tmp_path / "empty.dat").write_bytes(b"")
    lines = text_files.read_line_files(spark, str(tmp_path))
    assert sorted((r.batch, r.line_no) for r in lines.collect()) == [
        ("ratings-01.dat", 1), ("ratings-01.dat", 2), ("ratings-01.dat", 3), ("ratings-01.dat", 4),
        ("ratings-02.dat", 1)]
    typed = sorted((r.batch, r.line_no, r.user_id, r.movie_id, r.rating)
                   for r in text_files.read_ratings_text(spark, str(tmp_path)).collect())
    assert typed == [("ratings-01.dat", 1, 1, 10, 5.0), ("ratings-01.dat", 4, 3, 40, 0.5),
                     ("ratings-02.dat", 1, 2, 20, 3.0)]
    with pytest.raises(Exception, match="malformed rating line"):
        text_files.read_ratings_text_strict(spark, str(tmp_path)).collect()


def test_a_large_file_is_read_in_parallel_with_exact_line_numbers(spark, tmp_path):
    (tmp_path / "big.dat").write_text("".join(f"{i}::x\n" for i in range(1, 60_001)))
    (tmp_path / "small.dat").write_text("1::y\n\n3::z")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        lines = text_files.read_line_files(spark, str(tmp_path))
        assert lines.count() == 60_003 and lines.where("line <> '' AND split(line, '::')[0] <> line_no").count() == 0
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
