"""Zone fitting: the search against brute force, assignment, scores, Lloyd fixed point."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from faretrack.operators import zones


def brute_force(x, y, w, k):
    best = None
    for labels in itertools.product(range(k), repeat=len(x)):
        if len(set(labels)) < k:
            continue
        cost = 0.0
        for c in range(k):
            idx = [i for i, lab in enumerate(labels) if lab == c]
            wsum = sum(w[i] for i in idx)
            if wsum == 0:
                continue
            mx = sum(w[i] * x[i] for i in idx) / wsum
            my = sum(w[i] * y[i] for i in idx) / wsum
            cost += sum(w[i] * ((x[i] - mx) ** 2 + (y[i] - my) ** 2) for i in idx)
        if best is None or cost < best - 1e-12:
            best = cost
    return best


def best_labels(spark, x, y, w, k, starts=zones.SEARCH_STARTS):
    points = spark.createDataFrame([tuple(map(float, row)) for row in zip(x, y, w)], "x double, y double, w double")
    centers = zones.search_centers(points, [k], starts)[k]
    return [min(range(k), key=lambda c: math.dist(centers[c], at)) for at in zip(x, y)]


def cost_of(x, y, w, labels, k):
    total = 0.0
    for c in range(k):
        idx = [i for i, lab in enumerate(labels) if lab == c]
        wsum = sum(w[i] for i in idx)
        if wsum == 0:
            continue
        mx = sum(w[i] * x[i] for i in idx) / wsum
        my = sum(w[i] * y[i] for i in idx) / wsum
        total += sum(w[i] * ((x[i] - mx) ** 2 + (y[i] - my) ** 2) for i in idx)
    return total


@pytest.mark.parametrize("k", [2, 3, 4])
def test_best_partition_matches_brute_force(spark, k):
    rng = random.Random(k)
    x = [rng.uniform(-1, 1) for _ in range(7)]
    y = [rng.uniform(-1, 1) for _ in range(7)]
    w = [1.0] * 7
    labels = best_labels(spark, x, y, w, k)
    assert len(set(labels)) == k
    assert math.isclose(cost_of(x, y, w, labels, k), brute_force(x, y, w, k), rel_tol=1e-9)


def test_ten_thousand_points_are_grouped(spark):
    draw = np.random.default_rng(4)
    middles = np.array([(i % 3 * 10.0, i // 3 * 10.0) for i in range(6)])
    wanted = draw.integers(0, 6, 10_000)
    x, y = (middles[wanted] + draw.normal(0, 1, (10_000, 2))).T
    labels = np.array(best_labels(spark, x, y, np.ones(10_000), 6, starts=20))
    assert all(len(set(labels[wanted == group])) == 1 for group in range(6)) and len(set(labels)) == 6


def test_weighted_partition_with_a_weightless_point(spark):
    rng = random.Random(7)
    x = [rng.uniform(-1, 1) for _ in range(7)]
    y = [rng.uniform(-1, 1) for _ in range(7)]
    w = [3.0, 0.0, 1.0, 5.0, 2.0, 1.0, 4.0]
    labels = best_labels(spark, x, y, w, 3)
    assert len(set(labels)) == 3
    assert math.isclose(cost_of(x, y, w, labels, 3), brute_force(x, y, w, 3), rel_tol=1e-9, abs_tol=1e-12)


def test_more_zones_than_places_are_an_error(spark):
    with pytest.raises(ValueError):
        best_labels(spark, [1, 1, 2], [0, 0, 0], [1, 1, 1], 3, starts=5)


def _points(spark):
    rows = [("a", 0.0, 0.0), ("b", 0.1, 0.0), ("c", 5.0, 5.0), ("d", 5.1, 5.0), ("e", 10.0, 0.0), ("f", 10.0, 0.2)]
    return spark.createDataFrame(rows, "location_name string, lat double, lon double")


def test_zone_ids_follow_mean_latitude(spark):
    zoned, model = zones.zoned_points(_points(spark), 3)
    ids = {r.location_name: r.cluster_id for r in zoned.collect()}
    assert ids["a"] == ids["b"] == 1 and ids["c"] == ids["d"] == 2 and ids["e"] == ids["f"] == 3
    lats = [lat for lat, _ in model.to_degrees()]
    assert lats == sorted(lats)


def test_assignment_ties_go_to_smaller_id_and_nulls_stay_null(spark):
    model = zones.ZoneModel((0.0, 0.0), (1.0, 1.0), ((0.0, 0.0), (2.0, 0.0)))
    rows = [(1.0, 0.0), (0.1, 0.0), (1.9, 0.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    got = [r.cluster_id for r in zones.assign_positions(df, model).collect()]
    assert got == [1, 1, 2, None]


def test_evaluation_on_positions_matches_numpy(spark):
    model = zones.ZoneModel((1.0, 2.0), (2.0, 0.5), ((-1.0, 0.0), (1.0, 0.5), (0.0, -1.0)))
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(200, 2)) * [2.0, 0.5] + [1.0, 2.0]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "latitude double, longitude double")
    row = zones.evaluate_positions(df, model).first()
    std = (pts - [1.0, 2.0]) / [2.0, 0.5]
    centers = np.array(model.centers)
    d2 = ((std[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    lab = d2.argmin(1)
    near = d2.min(1)
    assert row.rides == 200
    assert math.isclose(row.mean_squared_distance, near.mean(), rel_tol=1e-9)
    used = sorted(set(lab))
    spread = {c: np.sqrt(near[lab == c]).mean() for c in used}
    worst = [max((spread[i] + spread[j]) / np.linalg.norm(centers[i] - centers[j]) for j in used if j != i)
             for i in used]
    assert math.isclose(row.davies_bouldin_index, float(np.mean(worst)), rel_tol=1e-9)


def test_lloyd_fit_is_a_fixed_point_close_to_the_best_cost(spark):
    rng = np.random.default_rng(11)
    centers = rng.uniform(-5, 5, size=(8, 2))
    sizes = [400, 60, 60, 60, 60, 60, 60, 60]
    pts = np.vstack([rng.normal(c, 0.4, size=(n, 2)) for c, n in zip(centers, sizes)])
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "latitude double, longitude double")
    model = zones.fit_lloyd_zones(df, 4)
    std = (pts - np.array(model.mean)) / np.array(model.scale)
    cen = np.array(model.centers)
    lab = ((std[:, None, :] - cen[None]) ** 2).sum(-1).argmin(1)
    assert len(set(lab)) == 4
    for c in range(4):
        assert np.allclose(std[lab == c].mean(0), cen[c], atol=1e-6)
    cost = ((std - cen[lab]) ** 2).sum()
    best = math.inf
    for seed in range(30):
        r = np.random.default_rng(seed)
        c = std[r.choice(len(std), 4, replace=False)]
        for _ in range(100):
            lab2 = ((std[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            c = np.array([std[lab2 == j].mean(0) if (lab2 == j).any() else c[j] for j in range(4)])
        best = min(best, ((std - c[lab2]) ** 2).sum())
    assert cost <= best * 1.02
    summary = zones.zone_summary(df, model).orderBy("zone_id").collect()
    assert sum(r.rides for r in summary) == len(pts)
    assert [r.centroid_lat for r in summary] == sorted(r.centroid_lat for r in summary)


def test_sweep_scores_fall_as_k_grows(spark):
    rows = zones.sweep_zone_counts(_points(spark).union(spark.createDataFrame(
        [("g", 2.0, 8.0), ("h", 7.0, 9.0)], "location_name string, lat double, lon double")), (2, 3, 4)).collect()
    assert [r.model_name for r in rows] == ["k=2", "k=3", "k=4"]
    msd = [r.mean_squared_distance for r in rows]
    assert msd == sorted(msd, reverse=True)
    assert all(r.davies_bouldin_index > 0 for r in rows)


def test_seed_stability_reports_gaps_against_the_optimum(spark):
    rows = zones.seed_stability(_points(spark), 3, seeds=(1, 2, 3)).collect()
    assert [r.seed for r in rows] == [1, 2, 3]
    for r in rows:
        assert r.fit_cost >= r.optimum_cost * (1 - 1e-9)
        assert r.found_optimum == (r.gap_pct < 1e-6)
