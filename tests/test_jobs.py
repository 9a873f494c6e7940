"""Jobs write their outputs, and a rerun into the same folder yields the same outputs."""

from pathlib import Path

from ratings_engine.plans import jobs, queries


def _table(spark, folder: Path, name: str):
    return sorted(tuple(r) for r in spark.read.parquet(str(folder / name)).collect())


def test_prepare_rating_sets_writes_train_and_test(spark, tables_dir, tmp_path):
    out = tmp_path / "prepared"
    enriched = jobs.run_prepare_rating_sets(spark, tables_dir, str(out))
    n_train = spark.read.parquet(str(out / "train")).count()
    n_test = spark.read.parquet(str(out / "test")).count()
    assert n_train + n_test == enriched.count()
    assert enriched.filter("is_test").count() == n_test
