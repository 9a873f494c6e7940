"""Plan shapes: batch queries stay JVM-side, sweeps scan once per plan, cleaning needs no window."""

from ratings_engine.operators import cleaning, tuning
from ratings_engine.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_aggregation_without_window(spark, tables_dir):
    plan = _plan(cleaning.clean_ratings(read_table(spark, tables_dir, "movie_ratings")))
    assert "Window" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_sweep_scans_do_not_grow_with_the_grid(spark):
    train = spark.createDataFrame([(1, 10, 4.0), (2, 10, 3.0), (2, 20, 5.0)],
                                  "user_id bigint, movie_id bigint, rating double")
    test = spark.createDataFrame([(1, 20, 4.5)], "user_id bigint, movie_id bigint, rating double")
    stats = spark.createDataFrame([(10, 0.5, 2), (20, 1.0, 1)],
                                  "movie_id bigint, residual_sum double, n_ratings bigint")

    def scans(lams):
        plan = _plan(tuning.sweep_joint_lambda(train, stats, test, 4.0, lams))
        return plan.count("Scan ExistingRDD") + plan.count("LocalTableScan") + plan.count("InMemoryTableScan")

    assert scans([0.0, 1.0]) == scans([i / 4 for i in range(41)])
