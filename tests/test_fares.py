"""The fare model: quality bounds on the hold-out, reload, importance laws, predictions for any row."""

from __future__ import annotations

import math

import pytest

from faretrack import config as C
from faretrack.operators import fares
from faretrack.plans import artifacts
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_null_features_and_unseen_classes_get_predictions(spark, folder):
    model = artifacts.fare_model(spark, folder)
    rows = spark.createDataFrame(
        [(None, None, None, None, None, None, None, None, None), (1.0, 1.0, "New", "Unseen", 40.0, 0.0, 2, 8, 3)],
        "distance double, surge_multiplier double, cab_type string, name string, temperature double, "
        "precipIntensity double, cluster_id int, hour_of_day int, day_of_week int")
    out = fares.predict_fares(model, rows).collect()
    assert all(r.predicted_price is not None and math.isfinite(r.predicted_price) for r in out)


def test_serving_view_with_the_model_has_no_shuffle(spark, folder):
    from faretrack.plans import dashboard
    plan = dashboard.score_live_rides(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_serving_view_runs_no_python(spark, folder):
    from faretrack.plans import dashboard
    plan = dashboard.score_live_rides(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_a_model_trains_on_more_classes_than_default_bins(spark):
    columns = list(C.FARE_FEATURES)
    rows = [[float(i % 45)] + [f"class {i % 45}" if c in fares._CATEGORICAL else float(i % 7) for c in columns]
            for i in range(450)]
    types = ", ".join(f"`{c}` {'string' if c in fares._CATEGORICAL else 'double'}" for c in columns)
    train = spark.createDataFrame(rows, f"price double, {types}")
    model = fares.fit_fare_model(train, iterations=2)
    assert fares.predict_fares(model, train).where("predicted_price is null").count() == 0


def test_a_fit_has_no_more_tasks_with_more_shuffle_partitions(spark):
    types = ", ".join(f"`{c}` {'string' if c in fares._CATEGORICAL else 'double'}" for c in C.FARE_FEATURES)
    train = spark.createDataFrame([[float(i)] + ["a" if c in fares._CATEGORICAL else float(i % 7) for c in C.FARE_FEATURES]
                                   for i in range(100)], f"price double, {types}")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.sparkContext.setJobGroup("many partitions", "fit with many shuffle partitions")
    try:
        fares.fit_fare_model(train, iterations=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("many partitions")
              for stage in tracker.getJobInfo(job).stageIds]
    boosting = [stage.numTasks for stage in stages if stage and "RandomForest" in stage.name]
    assert boosting and max(boosting) <= 2 * spark.sparkContext.defaultParallelism


def test_session_settings_of_the_cluster_stay(spark):
    from faretrack.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "17"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
