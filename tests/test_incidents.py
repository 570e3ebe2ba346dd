"""Alert incidents and the profile of message fields, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from faretrack import schemas
from faretrack.operators import alerts, ingest
from faretrack.streaming import monitors
from faretrack.streaming.sources import read_message_stream
from tests.test_ingest import b64, enc, ride

START = dt.datetime(2026, 3, 9, 12, 0, 0)
GAP = dt.timedelta(minutes=30)


def plain_incidents(rows):
    groups = defaultdict(list)
    for _, at, title, source, ride_id, surge in rows:
        groups[title, source].append((at, ride_id, surge))
    found = []
    for (title, source), group in groups.items():
        runs = []
        for row in sorted(group, key=lambda row: row[0]):
            if not runs or row[0] - runs[-1][-1][0] >= GAP:
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            surges = [surge for _, _, surge in run if surge is not None]
            found.append((title, source, run[0][0], run[-1][0], len(run), len({r for _, r, _ in run if r is not None}),
                          max(surges, default=None)))
    return found


def test_incidents_are_runs_of_alerts_without_a_pause(spark):
    draw = random.Random(2)
    rows = [(i, START + dt.timedelta(seconds=draw.choice([0, 1799, 1800, draw.randrange(60)]) + 1800 * draw.randrange(60)),
             draw.choice(["Storm", "Surge"]), draw.choice(["A", "a", None]), draw.choice(["r1", "r2", None]),
             draw.choice([None, 2.0, 2.5])) for i in range(150)]
    rows += [(200, START, "Exact pause", "A", "r1", None), (201, START + GAP, "Exact pause", "A", "r1", None)]
    frame = spark.createDataFrame(rows, "arrival_seq long, publish_time timestamp, title string, source string, "
                                        "ride_id string, surge_multiplier double")
    got = [tuple(row) for row in alerts.group_incidents(frame).collect()]
    assert sorted(got, key=repr) == sorted(plain_incidents(rows), key=repr)
    assert sum(row[0] == "Exact pause" for row in got) == 2


def deliveries(spark, bodies, first=0, minutes=0):
    """Deliveries of made-up ride messages."""
    at = START + dt.timedelta(minutes=minutes)
    rows = [(first + i, "rides", 1, (body, f"m{first + i}", at)) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.RIDE_MESSAGES)


def test_a_late_alert_joins_two_incidents_after_a_restart(spark, scratch_dir):
    incoming = os.path.join(scratch_dir, "incoming")
    body = [enc(ride(surge_multiplier=2.5))]

    def run():
        monitors.start_alert_log(read_message_stream(spark, incoming, 1), f"{scratch_dir}/out",
                                 f"{scratch_dir}/checkpoint").awaitTermination()
        return sorted(row.alerts for row in alerts.group_incidents(spark.read.parquet(f"{scratch_dir}/out")).collect())

    deliveries(spark, body, 1, 0).union(deliveries(spark, body, 2, 50)).coalesce(1).write.parquet(incoming)
    assert run() == [1, 1]
    deliveries(spark, body, 3, 25).coalesce(1).write.mode("append").parquet(incoming)
    assert run() == [3]


def test_fields_of_message_bodies_are_profiled_by_kind(spark):
    bodies = [enc({"ride_id": "a", "distance": 1.5, "new field": [1]}), enc({"ride_id": None, "distance": "1.5"}),
              enc({"distance": 2, "extra": {"a": 1}, "Extra": True}), b64('{"dist\\u0061nce": 1e3}'), enc({}),
              enc([1]), b64('{"ride_id": "x"} tail'), b64('{"ride_id": "x"},"more":1'), b64("no ride"), "?", None]
    got = {(row.field, row.kind): (row.deliveries, row.rejected)
           for row in ingest.field_profile(deliveries(spark, bodies)).collect()}
    assert got == {("ride_id", "text"): (1, 1), ("ride_id", "null"): (1, 0), ("distance", "number"): (3, 2),
                   ("distance", "text"): (1, 0), ("new field", "list"): (1, 1), ("extra", "object"): (1, 1),
                   ("Extra", "boolean"): (1, 1)}
