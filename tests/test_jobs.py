"""Job outputs beyond the returned frame: the cleaning export and webhook delivery records."""

from __future__ import annotations

import csv
import glob
import os

from faretrack.plans import history
from faretrack.streaming.delivery import deliver
from tests.conftest import data_dir


def test_cleaning_job_writes_sorted_csv_and_reports_counts(spark):
    out = history.run_cleaning(spark, data_dir("sf0.001"))
    assert out["rows_loaded"] == out["rows_dropped"] + out["rows_kept"]
    lines = []
    for part in sorted(glob.glob(os.path.join(out["csv"].replace("file:", ""), "part-*.csv"))):
        with open(part, newline="") as fh:
            rows = list(csv.reader(fh))
        assert rows[0][:3] == ["id", "timestamp", "cab_type"]
        lines.extend(rows[1:])
    assert len(lines) == out["rows_kept"]
    times = [r[1] for r in lines]
    timed = [t for t in times if t]
    assert timed == sorted(timed) and times[: len(timed)] == timed
    assert all(len(t) == 19 and t[10] == " " for t in timed)


def test_delivery_records_sent_failed_and_skipped(spark):
    outbox = spark.createDataFrame(
        [(1, "ride-1", '{"embeds": []}'), (2, "ride-2", '{"embeds": []}'), (3, None, '{"embeds": []}')],
        "arrival_seq long, ride_id string, payload string")

    def sender(url, payload, key):
        if key == "ride-2":
            raise RuntimeError("receiver down")

    # The address below is made up for the test; the injected sender never opens a connection.
    sent = {r.arrival_seq: r for r in deliver(outbox, "https://alerts.example.invalid/hook", sender).collect()}
    assert sent[1].status == "sent" and sent[2].status == "failed" and "receiver down" in sent[2].detail
    assert sent[3].status == "sent"
    for address in (None, "", "https://hooks.example.invalid/YOUR_WEBHOOK", "https://<host>/hook"):
        assert {r.status for r in deliver(outbox, address, sender).collect()} == {"skipped"}
