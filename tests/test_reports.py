"""Dashboard and archive reports on small hand-worked rows."""

from __future__ import annotations

import base64
import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from faretrack import schemas
from faretrack.operators import reports
from faretrack.plans import artifacts, history, messages, streams
from faretrack.streaming import monitors
from tests.conftest import assert_rows_equal, data_dir

EIGHT, NINE = dt.datetime(2026, 3, 3, 8), dt.datetime(2026, 3, 3, 9)


@pytest.fixture(scope="module")
def scored(spark):
    """Rides of two zones; rule fare, model fare, their difference and its share are written out."""
    rows = [
        (1, "51.0,4.0", EIGHT.replace(minute=5), 8, "Basic", 10.0, 12.5, 2.5, 0.25),
        (1, "51.0,4.0", EIGHT.replace(minute=59), 8, "Basic", 20.0, 19.0, 1.0, 0.05),
        (1, "51.0,4.0", EIGHT.replace(minute=59), 8, "Basic", 20.0, 19.0, 1.0, 0.05),
        (1, "51.5,4.5", NINE, 9, "Grand", 30.1, 30.2, 0.1, 0.1 / 30.1),
        (2, "52.0,5.0", NINE.replace(minute=30), 9, "Odd", None, 7.0, None, None),
    ]
    return spark.createDataFrame(rows, "cluster_id int, Coordinates string, timestamp timestamp, hour_of_day int, "
                                       "name string, actual_price double, predicted_price double, abs_error double, "
                                       "mape double")


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_revenue_by_zone(scored):
    assert_rows_equal(_rows(reports.revenue_by_zone(scored)),
                      [(1, "51.0,4.0", 50.0, 3), (1, "51.5,4.5", 30.1, 1), (2, "52.0,5.0", 0.0, 1)])


def test_hourly_demand_by_zone(scored):
    assert_rows_equal(_rows(reports.hourly_demand_by_zone(scored)), [(1, 8, 3, 50.0), (1, 9, 1, 30.1), (2, 9, 1, 0.0)])


def test_live_accuracy(scored):
    assert_rows_equal(_rows(reports.live_accuracy(scored)), [(4, 4.6 / 4, 100 * (0.35 + 0.1 / 30.1) / 4)])


def test_price_trend(scored):
    assert_rows_equal(_rows(reports.price_trend(scored)), [(EIGHT, 50 / 3, 50.5 / 3, 3), (NINE, 30.1, 18.6, 2)])


def test_parity_by_tier(spark, scored):
    classes = spark.createDataFrame([("Basic", "Standard"), ("Odd", "Rare")], "name string, service_tier string")
    assert_rows_equal(_rows(reports.parity_by_tier(scored, classes).select(
        "service_tier", "rides", "avg_actual", "avg_predicted", "corr")),
        [("Standard", 3, 50 / 3, 50.5 / 3, 1.0), (None, 1, 30.1, 30.2, None)])


def test_residual_profile(scored):
    assert_rows_equal(_rows(reports.residual_profile(scored)), [(2.0, 1), (-1.0, 2), (0.0, 1)])


def test_approx_distinct_rides(spark):
    day = dt.date(2026, 3, 3)
    rides = [("a", EIGHT, "North"), ("a", NINE, "North"), ("b", NINE, "North"), (None, NINE, None), ("c", None, "North")]
    rides = spark.createDataFrame([(i, t, s) + (None,) * 8 for i, t, s in rides], schemas.LIVE_RIDES)
    assert_rows_equal(_rows(reports.approx_distinct_rides(rides)), [(day, "North", 3, 2), (day, None, 1, 0)])


def test_approx_fare_quantiles_are_near_their_ranks(spark):
    folder = data_dir("sf0.001")
    prices = {}
    for row in history.clean_ride_history(spark, folder).select("name", "price").collect():
        prices.setdefault(row.name, []).append(row.price)
    found = history.approx_fare_quantiles(spark, folder).collect()
    assert {row.name for row in found} == set(prices)
    for row in found:
        ordered = np.sort(prices[row.name])
        assert row.rides == len(ordered)
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = np.searchsorted(ordered, value, "left"), np.searchsorted(ordered, value, "right")
            assert first < last and first - 1 <= (share + 0.01) * len(ordered) and last + 1 >= (share - 0.01) * len(ordered)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Deliveries made up for the test: ride time, publish time, surge and tag."""
    deliveries = [
        ("a", "2026-03-03 08:00:00", EIGHT.replace(minute=10), 1.0, None),
        ("b", "2026-03-03 07:00:00", EIGHT.replace(minute=20), 3.0, "🔥 HOT ZONE"),
        ("b", "2026-03-03 07:00:00", EIGHT.replace(minute=30), 3.0, "🔥 HOT ZONE"),
        ("c", "2026-03-03 08:00:00", NINE, 2.0, None),
        ("d", None, NINE, 1.0, None),
    ]
    rows = []
    for seq, (ride, time, published, surge, tag) in enumerate(deliveries):
        body = json.dumps({"ride_id": ride, "timestamp": time, "surge_multiplier": surge, "distance": 1.0,
                           "alert_trigger": tag}).encode()
        rows.append((seq, "rides", 1, (base64.b64encode(body).decode(), f"m{seq}", published)))
    folder = tmp_path_factory.mktemp("archive")
    spark.createDataFrame(rows, schemas.RIDE_MESSAGES).write.parquet(f"{folder}/ride_messages.parquet")
    return str(folder)


def test_late_ride_report(spark, archive):
    assert_rows_equal(_rows(messages.late_ride_report(spark, archive)), [(EIGHT, 3, 2, 5400), (NINE, 1, 0, 3600)])


def test_stream_monitors_count_by_hour_and_window(spark, archive):
    rides = monitors.accepted_stream(spark.read.parquet(f"{archive}/ride_messages.parquet"))
    counts = monitors.alert_counts(rides).groupBy("publish_hour").agg(F.sum("alerts"))
    assert_rows_equal(_rows(counts), [(EIGHT, 2), (NINE, 1)])
    quarter = dt.timedelta(minutes=15)
    seven = dt.datetime(2026, 3, 3, 7)
    assert_rows_equal(_rows(monitors.windowed_surge(rides)),
                      [(seven, seven + quarter, 2, 3.0, 3.0), (EIGHT, EIGHT + quarter, 2, 1.5, 2.0)])


def test_stream_job_resumes_and_takes_new_files_in_bounded_batches(spark, archive, tmp_path):
    table = spark.read.schema(schemas.RIDE_MESSAGES).parquet(f"{archive}/ride_messages.parquet")
    table.repartition(3, "arrival_seq").write.parquet(f"{tmp_path}/ride_messages.parquet")
    spark.conf.set(streams.BATCH_SETTING, "1")
    try:
        assert streams.ingest_ride_messages(spark, str(tmp_path)).count() == 5
        assert streams.ingest_ride_messages(spark, str(tmp_path)).count() == 5
        later = table.where("arrival_seq = 0").withColumn("arrival_seq", F.lit(9).cast("long"))
        later.write.mode("append").parquet(f"{tmp_path}/ride_messages.parquet")
        assert streams.ingest_ride_messages(spark, str(tmp_path)).count() == 6
    finally:
        spark.conf.unset(streams.BATCH_SETTING)
    live = streams.feed_tables(spark, str(tmp_path)).rides
    assert live.read().count() == 6 and len(live.commits()) > 2
