"""Message acceptance on generated bodies, against a plain-Python statement of the rules.

The bodies are made up for the test, many of them deliberately malformed.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faretrack import config as C
from faretrack import schemas
from faretrack.operators import ingest

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def accepted(data) -> bool:
    """The acceptance rules, written directly in Python."""
    if data is None or not re.fullmatch(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", data):
        return False
    try:
        text = base64.b64decode(data, validate=True).decode("utf-8")
        body = json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return False
    if not isinstance(body, dict) or not set(body) <= set(C.LIVE_COLUMNS):
        return False
    for name in C.MESSAGE_NUMERIC_FIELDS:
        v = body.get(name)
        if v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)):
            continue
        if isinstance(v, str) and NUMBER.fullmatch(v.strip(" \t\r\n\f\v")):
            continue
        return False
    ts = body.get("timestamp")
    if ts is not None:
        if not isinstance(ts, str) or not TIME.fullmatch(ts):
            return False
        try:
            dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False
    return True


numbers = st.one_of(st.integers(-10**6, 10**6), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False))
values = st.one_of(st.none(), numbers, st.booleans(), st.sampled_from(["2.1", " 3 ", "1e3", "abc", "", "NaN", "-0.5"]),
                   st.lists(st.sampled_from([C.TAG_SHORT, C.TAG_LONG]), max_size=2))
times = st.one_of(st.none(), st.sampled_from(["2026-03-09 10:00:00", "2026-02-30 10:00:00", "09/03/2026", "", 5]))
bodies = st.fixed_dictionaries({}, optional={
    "ride_id": st.one_of(st.none(), st.text(max_size=5)), "timestamp": times, "distance": values,
    "surge_multiplier": values, "temperature": values, "precipIntensity": values,
    "alert_trigger": st.one_of(st.none(), st.text(max_size=6), st.lists(st.text(max_size=4), max_size=2)),
    "driver_note": st.just("x")})


def encode(body, mangle):
    text = json.dumps(body)
    if mangle == "trailing":
        text += " x"
    elif mangle == "single":
        text = text.replace('"', "'")
    elif mangle == "array":
        text = f"[{text}]"
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(batch=st.lists(st.tuples(bodies, st.sampled_from(["none", "none", "none", "trailing", "single", "array"])),
                      min_size=1, max_size=25))
def test_acceptance_matches_the_rules(spark, batch):
    now = dt.datetime(2026, 3, 9, 12, 0, 0)
    rows = [(i, "rides", 1, (encode(b, m), f"m{i}", now)) for i, (b, m) in enumerate(batch)]
    df = spark.createDataFrame(rows, schemas.RIDE_MESSAGES)
    got = {r.arrival_seq: r.reject_reason is None for r in ingest.parse_messages(df).collect()}
    want = {i: accepted(r[3][0]) for i, r in enumerate(rows)}
    assert got == want
