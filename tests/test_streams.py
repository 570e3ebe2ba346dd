"""Streams equal their batch form, and a restart from the checkpoint adds nothing twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from faretrack import config as C
from faretrack.operators import ingest
from faretrack.sources import tables
from faretrack.streaming import monitors
from faretrack.streaming.ingest import RideTables, start_ingest, store_messages
from faretrack.streaming.sources import read_message_stream
from tests.conftest import assert_rows_equal, data_dir


@pytest.fixture(scope="module")
def archive(spark):
    return tables.ride_messages(spark, data_dir("sf0.01"))


def split_archive(archive, folder: str, parts: int = 4):
    """Writes the archive as numbered files in arrival order, one per part."""
    bounds = archive.agg(F.min("arrival_seq"), F.max("arrival_seq")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = archive.where((F.col("arrival_seq") >= lo + i * step) & (F.col("arrival_seq") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, src, upto):
    """Exposes the first ``upto`` part files in the watched folder, as an uploader would."""
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(src, os.path.basename(p) + "-" + f)
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_ingest_restart_equals_batch(spark, archive, scratch_dir):
    paths = split_archive(archive, os.path.join(scratch_dir, "parts"))
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    stored = RideTables(spark, os.path.join(scratch_dir, "ingest"))
    _stage(paths, src, 2)
    start_ingest(read_message_stream(spark, src, 1), stored).awaitTermination()
    first = stored.streamed_rides().count()
    _stage(paths, src, 4)
    start_ingest(read_message_stream(spark, src, 1), stored).awaitTermination()
    got = stored.streamed_rides().select("arrival_seq", *C.LIVE_COLUMNS).collect()
    expected = ingest.accepted_rides(ingest.parse_messages(archive)).collect()
    assert 0 < first < len(got)
    assert_rows_equal([tuple(r) for r in got], [tuple(r) for r in expected])
    assert stored.dead_letters.read().count() + len(got) == archive.count()
    stored_seq = {r.arrival_seq for r in got}
    assert {r.arrival_seq for r in stored.outbox.read().select("arrival_seq").collect()} <= stored_seq


def test_dedupe_stream_keeps_first_delivery(spark, archive, scratch_dir):
    paths = split_archive(archive, os.path.join(scratch_dir, "parts"))
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _stage(paths, src, 2)
    monitors.start_dedupe(read_message_stream(spark, src, 1), out, ck).awaitTermination()
    _stage(paths, src, 4)
    monitors.start_dedupe(read_message_stream(spark, src, 1), out, ck).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(out).select("arrival_seq", *C.LIVE_COLUMNS).collect()]
    rides = ingest.accepted_rides(ingest.parse_messages(archive)).collect()
    first = {}
    passed = []
    for r in rides:
        if r.ride_id is None or r.timestamp is None:
            passed.append(tuple(r))
        elif r.ride_id not in first or r.arrival_seq < first[r.ride_id].arrival_seq:
            first[r.ride_id] = r
    assert_rows_equal(got, passed + [tuple(r) for r in first.values()])


def test_windowed_surge_and_alert_counts_survive_restart(spark, archive, scratch_dir):
    paths = split_archive(archive, os.path.join(scratch_dir, "parts"))
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    w_out, w_ck = os.path.join(scratch_dir, "w"), os.path.join(scratch_dir, "wck")
    a_out, a_ck = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "ack")
    for upto in (2, 4):
        _stage(paths, src, upto)
        monitors.start_windowed_surge(read_message_stream(spark, src, 1), w_out, w_ck).awaitTermination()
        monitors.start_alert_counts(read_message_stream(spark, src, 1), a_out, a_ck).awaitTermination()
    rides = monitors.accepted_stream(archive)
    assert_rows_equal([tuple(r) for r in monitors.latest_result(spark, w_out).collect()],
                      [tuple(r) for r in monitors.windowed_surge(rides).collect()])
    assert_rows_equal([tuple(r) for r in monitors.latest_result(spark, a_out).collect()],
                      [tuple(r) for r in monitors.alert_counts(rides).collect()])


def test_scored_stream_equals_serving_view_over_stored_rides(spark):
    from faretrack.operators import reports, serving
    from faretrack.plans import artifacts, messages, streams
    folder = data_dir("sf0.01")
    scored = streams.score_ride_stream(spark, folder)
    stored = messages.replay_message_archive(spark, folder)
    view = serving.score_live_rides(stored, artifacts.zoned_locations(spark, folder), artifacts.rules(spark, folder),
                                    artifacts.fare_model(spark, folder), keep=("arrival_seq",))
    assert scored.columns == view.columns
    assert_rows_equal([tuple(r) for r in scored.collect()], [tuple(r) for r in view.collect()])
    kpis = streams.stream_kpis(spark, folder).first()
    batch = reports.kpis(view).first()
    assert kpis.rides == batch.rides and kpis.revenue == batch.revenue
    assert kpis.avg_surge == pytest.approx(batch.avg_surge)


def test_reconciliation_laws(spark):
    from faretrack.plans import messages
    folder = data_dir("sf0.01")
    rec = messages.ingest_reconciliation(spark, folder).first()
    assert rec.messages == rec.stored + rec.dead_letters
    assert rec.alerts <= rec.stored
    assert rec.stored == messages.replay_message_archive(spark, folder).count()
    assert rec.dead_letters == messages.quarantine_bad_messages(spark, folder).count()
    assert rec.alerts == messages.build_alert_outbox(spark, folder).count()
    ids = [r.message.message_id for r in spark.read.parquet(f"{folder}/ride_messages.parquet")
           .orderBy("arrival_seq").select("message").collect()]
    seen, repeats = set(), 0
    for i in ids:
        if i is not None and i in seen:
            repeats += 1
        seen.add(i)
    assert rec.redeliveries == repeats


def test_backfill_twice_stores_nothing_twice(spark):
    from faretrack.plans import messages
    folder = data_dir("sf0.001")
    first = [tuple(r) for r in messages.replay_message_archive(spark, folder).collect()]
    second = [tuple(r) for r in messages.replay_message_archive(spark, folder).collect()]
    assert len(first) > 0
    assert_rows_equal(second, first)
    assert len({r[0] for r in second}) == len(second)


def test_batch_replay_of_the_stream_logic_gives_the_same_tables(spark, archive, scratch_dir):
    streamed = RideTables(spark, os.path.join(scratch_dir, "streamed"))
    replayed = RideTables(spark, os.path.join(scratch_dir, "replayed"))
    src = os.path.join(scratch_dir, "incoming")
    split_archive(archive, src, parts=3)
    start_ingest(read_message_stream(spark, src + "/*"), streamed).awaitTermination()
    store_messages(archive, replayed)
    for name in ("rides", "dead_letters", "outbox"):
        rows = [tuple(r) for r in getattr(streamed, name).read().collect()]
        assert rows
        assert_rows_equal(rows, [tuple(r) for r in getattr(replayed, name).read().collect()])
    assert store_messages(archive, streamed) == 0  # the replay of what the stream stored adds nothing
    assert streamed.rides.read().count() == replayed.rides.read().count()


def test_dead_letter_breakdown_adds_up_to_the_quarantine(spark):
    from faretrack.plans import messages
    folder = data_dir("sf0.01")
    rows = messages.dead_letter_breakdown(spark, folder).collect()
    dead = messages.quarantine_bad_messages(spark, folder).collect()
    assert sum(r.deliveries for r in rows) == len(dead)
    by_reason = {}
    for r in dead:
        by_reason[r.reject_reason] = by_reason.get(r.reject_reason, 0) + 1
    got = {}
    for r in rows:
        got[r.reject_reason] = got.get(r.reject_reason, 0) + r.deliveries
    assert got == by_reason
