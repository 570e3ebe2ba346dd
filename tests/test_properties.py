"""Property tests: operators against brute-force Python on generated rows with nulls and repeats."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from faretrack import config as C
from faretrack import schemas
from faretrack.operators import dedupe, reports
from tests.conftest import assert_rows_equal

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)

ride_rows = st.lists(st.tuples(
    st.sampled_from(["a", "b", "c", None]),
    st.one_of(st.none(), st.integers(0, 400).map(lambda m: BASE + dt.timedelta(minutes=m))),
    st.sampled_from(["Harbor Gate", "Mill Cross", None]),
    st.sampled_from(["Kiln Street", None]),
    st.sampled_from(["Velo"]),
    st.sampled_from(["VeloX", "Taxi", None]),
    st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.2, 1.5, 6.0])),
    st.one_of(st.none(), st.sampled_from([1.0, 1.2, 2.0, 3.0])),
    st.one_of(st.none(), st.sampled_from([20.0, 32.0, 45.0])),
    st.one_of(st.none(), st.sampled_from([0.0, 0.3])),
    st.one_of(st.none(), st.sampled_from(["", C.TAG_SHORT, f"{C.TAG_WEATHER}, {C.TAG_HOT_ZONE}"])),
), min_size=0, max_size=30).map(lambda rows: rows + rows[: len(rows) // 3])

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _key_nulls_last(v):
    return (v is None, v if v is not None else 0)


@SETTINGS
@given(rows=ride_rows)
def test_dedupe_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, schemas.LIVE_RIDES)
    got = [tuple(r) for r in dedupe.dedupe_rides(df).collect()]
    best = {}
    passed = []
    for r in rows:
        if r[0] is None or r[1] is None:
            passed.append(r)
            continue
        key = (r[1],) + tuple(_key_nulls_last(v) for v in r[2:])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    assert_rows_equal(got, passed + [v[1] for v in best.values()])


def _state(precip, temp):
    if precip is None:
        return None
    if precip <= 0:
        return C.CLEAR
    if temp is None:
        return None
    return C.FREEZING if temp <= C.FREEZING_POINT_F else C.RAINING


@SETTINGS
@given(rows=ride_rows)
def test_tag_breakdown_counts_each_tag_once_per_ride(spark, rows):
    df = spark.createDataFrame(rows, schemas.LIVE_RIDES)
    got = {r.tag: r.rides for r in reports.tag_breakdown(df).collect()}
    want = {}
    for r in rows:
        tags = {t for t in (r[10] or "").split(", ") if t} or {"Normal"}
        for t in tags:
            want[t] = want.get(t, 0) + 1
    assert got == want
