"""The serving view on hand-worked rides: rule fare, quality grades, error and accuracy grade."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from faretrack import config as C
from faretrack import schemas
from faretrack.operators import serving
from faretrack.operators.quality import dq_status_extended_expr

TS = dt.datetime(2026, 3, 3, 8, 30, 0)

# (ride_id, distance, surge, tag, given prediction, rule fare, dq, extended dq, accuracy)
CASES = [
    ("r1", 2.0, 1.5, None, 12.60, 12.00, C.DQ_PASS, C.DQ_PASS, C.ACCURACY_NORMAL),
    ("r2", 1.0, 1.0, None, 10.00, 13.17, C.DQ_PASS, C.DQ_PASS, C.ACCURACY_WARNING),
    ("r3", None, None, C.TAG_MISSING_DATA, 10.00, None, C.DQ_MISSING, C.DQ_MISSING, C.ACCURACY_NORMAL),
    ("r4", 0.0, 1.0, C.TAG_SHORT, 6.00, None, C.DQ_WARNING, C.DQ_ZERO_DISTANCE, C.ACCURACY_NORMAL),
    ("r5", 0.2, 1.0, C.TAG_SHORT, 10.00, 6.40, C.DQ_WARNING, C.DQ_WARNING, C.ACCURACY_CRITICAL),
    ("r6", 7.0, 3.0, C.TAG_LONG, 24.00, 48.00, C.DQ_PASS, C.DQ_MAX_SURGE, C.ACCURACY_WARNING),
    ("r7", 2.0, 1.0, None, 12.00, 10.00, C.DQ_PASS, C.DQ_PASS, C.ACCURACY_NORMAL),
    ("r8", -1.0, 1.0, None, 4.00, 4.00, C.DQ_PASS, C.DQ_ZERO_DISTANCE, C.ACCURACY_NORMAL),
]


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    rides = [(rid, TS, "Harbor Gate", "Mill Cross", "Velo", "Rule" if rid != "r2" else "Unruled", d, s, 40.0,
              0.0, tag) for rid, d, s, tag, *_ in CASES]
    rides += [("unknown", TS, "Nowhere", "Mill Cross", "Velo", "Rule", 1.0, 1.0, 40.0, 0.0, None),
              ("untimed", None, "Harbor Gate", "Mill Cross", "Velo", "Rule", 1.0, 1.0, 40.0, 0.0, None)]
    live = spark.createDataFrame(rides, schemas.LIVE_RIDES)
    zones = spark.createDataFrame([("Harbor Gate", 51.021, 4.471, 3)],
                                  "location_name string, lat double, lon double, cluster_id int")
    rules = spark.createDataFrame([("Rule", 2.0, 6.0)], "name string, rate_per_mile double, base_fare double")
    folder = tmp_path_factory.mktemp("lookups")  # the jobs read both from stored tables too
    zones.write.parquet(f"{folder}/zones")
    rules.write.parquet(f"{folder}/rules")
    zones, rules = spark.read.parquet(f"{folder}/zones"), spark.read.parquet(f"{folder}/rules")
    given = " ".join(f"WHEN ride_id = '{c[0]}' THEN {c[4]}" for c in CASES)
    stand_in = PipelineModel(stages=[SQLTransformer(
        statement=f"SELECT *, CASE {given} END AS predicted_price FROM __THIS__")])
    view = serving.score_live_rides(live, zones, rules, stand_in)
    return view.withColumn("dq_ext", dq_status_extended_expr())


def test_view_rows_and_columns(scored):
    assert tuple(scored.drop("dq_ext").columns) == serving.SCORED_COLUMNS
    assert sorted(r.ride_id for r in scored.collect()) == sorted(c[0] for c in CASES)


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_hand_worked(scored, case):
    rid, _, _, _, predicted, actual, dq, dq_ext, accuracy = case
    row = scored.where(f"ride_id = '{rid}'").first()
    assert row.predicted_price == pytest.approx(predicted)
    assert (row.actual_price is None) if actual is None else row.actual_price == pytest.approx(actual)
    assert row.dq_status == dq and row.dq_ext == dq_ext and row.accuracy_status == accuracy
    assert row.Coordinates == "51.021,4.471" and row.hour_of_day == 8 and row.day_of_week == 3
    if actual is None:
        assert row.abs_error is None and row.mape is None
    else:
        assert row.abs_error == pytest.approx(abs(actual - predicted))


def test_serving_plan_has_no_shuffle(scored):
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
