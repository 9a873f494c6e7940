"""The corpus pipeline on a small folder of tables; all texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LANGUAGES = {"en": "the of and that with from this have which their was were been would there could about other",
             "de": "der die und nicht mit einer auch nach werden über sich haben wurde einem zwischen durch gegen"}
SCHEMA = "doc_id long, text string, lang string, score string, ids string, place long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(1)

    def text(lang):
        return " ".join(w + draw.choice(["", "", "s", "t", "n"]) for w in draw.choices(LANGUAGES[lang].split(), k=90))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100 + i, rows[i][1] + " again", rows[i][2]) for i in range(10)]
    rows += [(200, None, "en"), (201, "", None), (202, "12 34", "de")]
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(*r, "x", "y", None if r[0] % 2 else 2 ** 60 + 1) for r in rows], SCHEMA)
    docs.write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, 0, 1) for i in range(80)], "doc_id long, toxic int, quality int") \
        .write.parquet(str(path / "labels.parquet"))
    docs.limit(0).write.parquet(str(path / "none" / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(str(path / "none" / "labels.parquet"))
    return path


def test_clean_documents_stay_once_with_all_columns(spark, folder):
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(folder))
        assert docs.columns == ["doc_id", "text", "lang", "score", "ids", "place"]
    assert {(r.doc_id, r.score, r.place) for r in docs.collect()} == {
        (i, "x", None if i % 2 else 2 ** 60 + 1) for i in range(80)}
    encoded = corpus_pipeline.encode_pieces(spark, docs, str(folder))
    assert encoded.columns == ["doc_id", "lang", "score", "place", "ids"]
    assert encoded.where(F.size("ids") > 90).count() == 80


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, str(folder / "none")).count() == 0
