"""Feature drift, revenue forecasts, zone balance and backtests, against plain Python where it can tell."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from faretrack import config as C
from faretrack.operators import drift, forecasting
from faretrack.plans import artifacts
from tests.conftest import assert_rows_equal, data_dir

SIDE = "distance double, name string"


def plain_drift(a, b):
    """(largest gap of the two distributions of distance, half the difference of the shares of names)."""
    first, second = ([x for x, _ in side if x is not None and x == x] for side in (a, b))
    points = np.array(sorted(set(first + second)))
    gaps = np.abs(np.searchsorted(np.sort(first), points, "right") / len(first)
                  - np.searchsorted(np.sort(second), points, "right") / len(second))
    names = [Counter(n for _, n in side if n is not None) for side in (a, b)]
    sizes = [sum(count.values()) for count in names]
    return gaps.max(), sum(abs(names[0][n] / sizes[0] - names[1][n] / sizes[1]) for n in names[0] | names[1]) / 2


def test_drift_equals_plain_python_and_is_symmetric(spark):
    artifacts.prepare_checkpoints(spark)
    pick = random.Random(5)
    training = [(pick.choice([None, float("nan"), -0.0, 0.0, round(pick.gauss(2, 1), 1)]), pick.choice(["a", "A", "", None]))
                for _ in range(400)]
    live = [(round(pick.gauss(2.5, 1), 1), pick.choice(["a", "b", "a "])) for _ in range(150)]
    frames = [spark.createDataFrame(rows, SIDE) for rows in (training, live)]
    found = {row.feature: row for row in drift.feature_drift(*frames, features=("distance", "name")).collect()}
    gap, difference = plain_drift(training, live)
    assert found["distance"].drift == pytest.approx(gap) and found["name"].drift == pytest.approx(difference)
    missing = sum(x is None or x != x for x, _ in training) / len(training)
    assert found["distance"].null_share_training == pytest.approx(missing) and found["distance"].null_share_live == 0
    swapped = drift.feature_drift(frames[1], frames[0].union(frames[0]), features=("distance", "name"))
    assert {row.feature: pytest.approx(row.drift) for row in swapped.collect()} == {
        name: row.drift for name, row in found.items()}
    nothing = drift.feature_drift(frames[0], frames[1].limit(0), features=("distance", "name")).collect()
    assert len(nothing) == 2 and all(row.drift is None and row.null_share_live is None for row in nothing)


def test_zone_balance_against_plain_sums(spark):
    pick = random.Random(3)
    zones = {"A": 1, "B": 1, "C": 2}
    hour = dt.datetime(2026, 3, 1, 10)
    rides = [(pick.choice([None, hour + dt.timedelta(minutes=pick.randrange(300))]), pick.choice(["A", "B", "C", "a", None]),
              pick.choice(["A", "B", "C", "nowhere", None])) for _ in range(200)]
    expected, running = [], Counter()
    for step in range(5):
        at = hour + dt.timedelta(hours=step)
        now = [(s, d) for t, s, d in rides if t and at <= t < at + dt.timedelta(hours=1)]
        for zone in (1, 2):
            left, came = (sum(zones.get(end[i]) == zone for end in now) for i in (0, 1))
            running[zone] += came - left
            if left or came:
                expected.append((at, zone, left, came, running[zone]))
    table = forecasting.zone_balance(spark.createDataFrame(rides, "timestamp timestamp, source string, destination string"),
                                     spark.createDataFrame(list(zones.items()), "location_name string, cluster_id int"))
    assert_rows_equal([tuple(row) for row in table.select(
        "hour_start", "cluster_id", "departures", "arrivals", "balance").collect()], expected)
