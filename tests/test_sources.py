"""Table readers: fixed schemas, and stream locations for file- and folder-stored tables."""

from ratings_engine.schemas import TABLE_SCHEMAS
from ratings_engine.sources.tables import read_tables, spread_for_cpu, stream_location


def test_tables_read_with_fixed_schemas(spark, tables_dir):
    tables = read_tables(spark, tables_dir)
    for name, df in tables.items():
        assert [f.name for f in df.schema] == [f.name for f in TABLE_SCHEMAS[name]]
        assert [f.dataType for f in df.schema] == [f.dataType for f in TABLE_SCHEMAS[name]]


def test_stream_location_for_files_and_folders(spark, tables_dir, tmp_path):
    assert stream_location(spark, tables_dir, "rating_lines") == (tables_dir, "rating_lines.parquet")
    folder = tmp_path / "tables"
    spark.read.parquet(f"{tables_dir}/movies.parquet").repartition(2).write.parquet(str(folder / "movies.parquet"))
    assert stream_location(spark, str(folder), "movies") == (str(folder / "movies.parquet"), None)


def test_spread_only_when_under_partitioned(spark, tables_dir):
    df = read_tables(spark, tables_dir)["movie_ratings"]
    cores = spark.sparkContext.defaultParallelism
    assert spread_for_cpu(df).rdd.getNumPartitions() >= min(cores, df.rdd.getNumPartitions() * cores)
    many = df.repartition(cores * 2)
    assert spread_for_cpu(many) is many
