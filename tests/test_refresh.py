"""The batch release, the live dashboard built on it, and the gate for required fields."""

from __future__ import annotations

import os
import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F
from faretrack.operators import fares
from faretrack.plans import dashboard, messages, streams
from faretrack.sources import tables
from tests.conftest import assert_rows_equal, data_dir


@pytest.fixture
def quick_fits(monkeypatch):
    """Two boosting rounds: these tests are about tables and models being kept, not about error."""
    monkeypatch.setattr(fares, "fit_fare_model", partial(fares.fit_fare_model, iterations=2))


@pytest.fixture
def folder(scratch_dir):
    """A copy of the smallest data folder that a test may change."""
    path = os.path.join(scratch_dir, "data")
    os.makedirs(path)
    for name in ("pickup_points", "car_classes", "ride_history_raw", "live_rides", "ride_messages"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{path}/{name}.parquet")
    return path


def _counts(frame):
    return {row.table_name: row.rows for row in frame.collect()}


def test_dashboard_takes_in_each_message_once(spark, folder, quick_fits):
    view = streams.refresh_live_dashboard(spark, folder)
    rows = [tuple(row) for row in view.collect()]
    assert len(rows) == (dashboard.enrich_live_rides(spark, folder).count() + streams.score_ride_stream(spark, folder).count())
    assert view.columns == dashboard.score_live_rides(spark, folder).columns
    assert_rows_equal([tuple(row) for row in streams.refresh_live_dashboard(spark, folder).collect()], rows)

    archive = tables.ride_messages(spark, folder)
    known = archive.join(streams.feed_tables(spark, folder).streamed_rides().where(
        F.col("timestamp").isNotNull() & F.col("source").isin("Old Exchange", "Glassworks")).select("arrival_seq"), "arrival_seq")
    later = known.limit(1).withColumn("arrival_seq", F.lit(10_000_000).cast("long")).select(archive.columns)
    archive.unionByName(later).coalesce(1).write.parquet(f"{folder}/longer")
    part = next(name for name in os.listdir(f"{folder}/longer") if name.endswith(".parquet"))
    os.replace(f"{folder}/longer/{part}", f"{folder}/ride_messages.parquet")
    spark.catalog.refreshByPath(folder)
    after = [tuple(row) for row in streams.refresh_live_dashboard(spark, folder).collect()]
    assert len(after) == len(rows) + 1 and set(map(str, rows)) <= set(map(str, after))


def test_every_delivery_is_stored_quarantined_or_gated(spark):
    folder = data_dir("sf0.01")
    gated = messages.gate_required_fields(spark, folder)
    missing = {row.arrival_seq: row.missing_fields for row in gated.collect()}
    passed = {row.arrival_seq for row in streams.feed_tables(spark, folder, messages.ESSENTIAL_FIELDS).rides.read().collect()}
    bad = {row.arrival_seq for row in messages.quarantine_bad_messages(spark, folder).collect()}
    everything = {row.arrival_seq for row in tables.ride_messages(spark, folder).select("arrival_seq").collect()}
    assert missing and passed | bad | set(missing) == everything
    assert len(passed) + len(bad) + len(missing) == len(everything)
    for row in messages.replay_message_archive(spark, folder).where(F.col("arrival_seq").isin(list(missing))).collect():
        assert missing[row.arrival_seq] == ", ".join(name for name in messages.ESSENTIAL_FIELDS if row[name] is None)
    assert messages.gate_required_fields(spark, folder, ()).count() == 0
    assert streams.ingest_ride_messages(spark, folder, messages.ESSENTIAL_FIELDS).count() == len(passed)
