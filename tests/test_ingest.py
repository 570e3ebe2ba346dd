"""Message validation, dead letters and the alert outbox on hand-made deliveries.

The ride messages below are made up for the test; some are deliberately broken.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest

from faretrack import config as C
from faretrack import schemas
from faretrack.operators import alerts, ingest

T0 = dt.datetime(2026, 3, 9, 12, 0, 0)


def ride(**over):
    body = {"ride_id": "ride-0001-abcdef", "timestamp": "2026-03-09 10:00:00", "source": "Harbor Gate",
            "destination": "Mill Cross", "cab_type": "Velo", "name": "VeloX", "distance": 2.0,
            "surge_multiplier": 1.0, "temperature": 40.0, "precipIntensity": 0.0, "alert_trigger": None}
    body.update(over)
    return body


def b64(text: str | bytes) -> str:
    raw = text.encode("utf-8") if isinstance(text, str) else text
    return base64.b64encode(raw).decode("ascii")


def enc(obj) -> str:
    return b64(json.dumps(obj))


CASES = [
    ("text after the object", b64('{"ride_id":"x"},"foo":1'), False),
    ("base64 with a line end", enc(ride()) + "\n", False),
    ("number text with a line separator", enc(ride(distance="1\u2028")), False),
    ("number text with a next-line sign", enc(ride(surge_multiplier="1\u0085")), False),
    ("surge 1.99", enc(ride(surge_multiplier=1.99)), True),
    ("surge 2.0", enc(ride(surge_multiplier=2.0)), True),
    ("short tag", enc(ride(surge_multiplier=2.4, alert_trigger=C.TAG_SHORT)), True),
    ("missing and storm", enc(ride(surge_multiplier=None, distance=None,
                                   alert_trigger=f"{C.TAG_MISSING_DATA}, {C.TAG_STORM_STARTED}")), True),
    ("tag list", enc(ride(alert_trigger=[C.TAG_SHORT, C.TAG_FREEZE_STARTED])), True),
    ("weather and long", enc(ride(surge_multiplier=1.3, alert_trigger=f"{C.TAG_WEATHER}, {C.TAG_LONG}")), True),
    ("surge as text", enc(ride(surge_multiplier="2.1")), True),
    ("empty object", enc({}), True),
    ("empty list", enc(ride(alert_trigger=[])), True),
    ("no ride id", enc(ride(ride_id=None, surge_multiplier=2.5)), True),
    ("surge abc", enc(ride(surge_multiplier="abc")), False),
    ("not json", b64("NOT A RIDE"), False),
    ("json array", b64("[1, 2, 3]"), False),
    ("json null", b64("null"), False),
    ("json number", b64("42"), False),
    ("invalid utf-8", b64(b'\xff\xfe{"ride_id": "x"}'), False),
    ("trailing junk", b64(json.dumps(ride()) + " trailing"), False),
    ("single quotes", b64("{'ride_id': 'x'}"), False),
    ("duplicate key", b64('{"ride_id": "a", "ride_id": "b"}'), False),
    ("unknown key", enc(ride(driver_note="hi")), False),
    ("bad timestamp", enc(ride(timestamp="09/03/2026 10:00")), False),
    ("not base64", "%%not-base64%%", False),
    ("no body", None, False),
    ("bare NaN", b64('{"distance": NaN}'), False),
    ("boolean distance", enc(ride(distance=True)), False),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "rides", 1, (data, f"m{i}", T0)) for i, (_, data, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, schemas.RIDE_MESSAGES)
    return {r.arrival_seq: r for r in ingest.parse_messages(df).collect()}


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_accept_or_reject(parsed, idx):
    name, _, accepted = CASES[idx]
    row = parsed[idx]
    assert (row.reject_reason is None) == accepted, (name, row.reject_reason)


def _by_name(parsed, name):
    return parsed[[c[0] for c in CASES].index(name)]


def test_values_are_typed(parsed):
    row = _by_name(parsed, "surge as text")
    assert row.surge_multiplier == 2.1 and row.timestamp == dt.datetime(2026, 3, 9, 10, 0, 0)
    assert _by_name(parsed, "tag list").alert_trigger == f"{C.TAG_SHORT}, {C.TAG_FREEZE_STARTED}"
    assert _by_name(parsed, "empty list").alert_trigger == ""
    empty = _by_name(parsed, "empty object")
    assert all(getattr(empty, c) is None for c in C.LIVE_COLUMNS)


def test_outbox(spark, parsed):
    rows = [r for r in parsed.values() if r.reject_reason is None]
    df = spark.createDataFrame([tuple([r.arrival_seq] + [getattr(r, c) for c in C.LIVE_COLUMNS]) for r in rows],
                               "arrival_seq long, " + ", ".join(
                                   f"{f.name} {f.dataType.simpleString()}" for f in schemas.LIVE_RIDES.fields))
    out = {r.arrival_seq: r for r in alerts.alert_outbox(df).collect()}
    names = [c[0] for c in CASES]
    def get(n):
        return out.get(names.index(n))
    assert get("surge 1.99") is None and get("weather and long") is None and get("empty object") is None
    high = get("surge 2.0")
    assert high.title == C.ALERT_SURGE_TITLE and high.color == C.ALERT_SURGE_COLOR
    assert high.trigger_text == "None" and high.surge_text == "x2.0" and high.ride_ref == "ride-000"
    assert get("short tag").title == "🚫 DATA QUALITY ISSUE"
    storm = get("missing and storm")
    assert storm.title == "⛈️ WEATHER ALERT: STORM" and storm.surge_text == "Unknown"
    assert get("tag list").title == "❄️ WEATHER ALERT: FREEZING" and get("tag list").color == 3447003
    assert get("surge as text").surge_text == "x2.1"
    assert get("no ride id").ride_ref == "N/A"
    payload = json.loads(alerts.alert_payload(alerts.alert_outbox(df)).first().payload)
    assert payload["embeds"][0]["fields"][0]["name"] == "Pickup"


def test_dead_letters_keep_the_raw_body(spark, parsed):
    rows = [(i, "rides", 1, (data, f"m{i}", T0)) for i, (_, data, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, schemas.RIDE_MESSAGES)
    dead = {r.arrival_seq: r for r in ingest.dead_letters(ingest.parse_messages(df)).collect()}
    assert set(dead) == {i for i, c in enumerate(CASES) if not c[2]}
    for i, r in dead.items():
        assert r.raw == CASES[i][1] and r.reject_reason and r.message_id == f"m{i}"


def test_required_fields_are_opt_in(spark):
    rows = [(0, "rides", 1, (enc(ride(ride_id=None)), "m0", T0)), (1, "rides", 1, (enc(ride()), "m1", T0))]
    df = spark.createDataFrame(rows, schemas.RIDE_MESSAGES)
    relaxed = {r.arrival_seq: r.reject_reason for r in ingest.parse_messages(df).collect()}
    strict = {r.arrival_seq: r.reject_reason for r in ingest.parse_messages(df, required=("ride_id",)).collect()}
    assert relaxed == {0: None, 1: None}
    assert strict[0] == "missing ride_id" and strict[1] is None


def test_surge_text_is_a_plain_decimal(spark):
    df = spark.createDataFrame([(2.0,), (2.15,), (0.00001,), (12345678.5,), (3.0,), (None,),
                                (1e20,), (1.25e-30,), (1.2345678e7,), (-2.5e10,)], "surge_multiplier double")
    got = [r.t for r in df.select(alerts.surge_text_expr().alias("t")).collect()]
    assert got == ["x2.0", "x2.15", "x0.00001", "x12345678.5", "x3.0", "Unknown",
                   "x1" + "0" * 20 + ".0", "x0." + "0" * 29 + "125", "x12345678.0", "x-25000000000.0"]
