"""Pickup zones: k-means style groupings of pickup positions.

Two fitting methods:

* ``fit_best_zones`` groups a table of points, such as the pickup points, into k
  non-empty groups with the lowest within-group sum of squared distances it can
  find. Many seeded starts are improved side by side, by aggregates over the points,
  until no reassignment and no move of a single point helps; the best one wins. That
  it is the optimum is tested on small tables, not proven. Each step computes the distances
  to the centroids of all starts, so for positions of rides use the other method.
* ``fit_lloyd_zones`` fits k-means on any number of ride positions with MLlib
  (k-means|| seeding, several restarts) and then runs Lloyd steps as DataFrame
  aggregates until every centroid is the mean of the points nearest to it.

Both work in a standardised space (mean 0, sample standard deviation 1 per
coordinate). A ``ZoneModel`` holds the standardisation and the centroids;
assigning a position to its zone is a pure column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrack.functions.partitioning import spread

# Starts of the search for the best grouping of a point table.
SEARCH_STARTS = 100


@dataclass(frozen=True)
class ZoneModel:
    """Standardisation parameters and centroids, numbered 1..k in tuple order."""

    mean: tuple[float, float]
    scale: tuple[float, float]
    centers: tuple[tuple[float, float], ...]

    @property
    def k(self) -> int:
        return len(self.centers)

    def to_degrees(self) -> list[tuple[float, float]]:
        return [(cx * self.scale[0] + self.mean[0], cy * self.scale[1] + self.mean[1])
                for cx, cy in self.centers]

    def standardized(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        return ((lat - F.lit(self.mean[0])) / F.lit(self.scale[0]),
                (lon - F.lit(self.mean[1])) / F.lit(self.scale[1]))

    def squared_distances(self, lat: Column, lon: Column) -> list[Column]:
        x, y = self.standardized(lat, lon)
        return [(x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy))
                for cx, cy in self.centers]

    def assign(self, lat: Column, lon: Column) -> Column:
        """Nearest centroid id (1..k); ties go to the smaller id; null without a position."""
        nearest = F.least(*[F.struct(d.alias("d"), F.lit(i + 1).alias("id"))
                            for i, d in enumerate(self.squared_distances(lat, lon))])
        return F.when(lat.isNotNull() & lon.isNotNull(), nearest["id"]).cast("int")

    def nearest_squared_distance(self, lat: Column, lon: Column) -> Column:
        return F.least(*self.squared_distances(lat, lon))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, cx, cy, lat, lon, self.mean[0], self.mean[1], self.scale[0], self.scale[1])
                for i, ((cx, cy), (lat, lon)) in enumerate(zip(self.centers, self.to_degrees()))]
        return spark.createDataFrame(rows, _MODEL_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model to a new folder (an existing one is an error)."""
        self.to_frame(spark).coalesce(1).write.mode("error").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ZoneModel":
        return ZoneModel.from_rows(spark.read.parquet(path).orderBy("cluster_id").collect())

    @staticmethod
    def from_rows(rows) -> "ZoneModel":
        first = rows[0]
        return ZoneModel((first.mean_lat, first.mean_lon), (first.scale_lat, first.scale_lon),
                         tuple((r.center_x, r.center_y) for r in rows))

_MODEL_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("center_x", T.DoubleType()),
    T.StructField("center_y", T.DoubleType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("mean_lat", T.DoubleType()),
    T.StructField("mean_lon", T.DoubleType()),
    T.StructField("scale_lat", T.DoubleType()),
    T.StructField("scale_lon", T.DoubleType()),
])


def standardization(points: DataFrame, lat: str = "lat", lon: str = "lon") -> tuple[tuple, tuple]:
    """Mean and sample standard deviation of both coordinates, in one aggregate."""
    row = points.agg(F.avg(lat), F.avg(lon), F.stddev_samp(lat), F.stddev_samp(lon)).first()
    scale = tuple(s if s and s > 0 else 1.0 for s in (row[2], row[3]))
    return (row[0], row[1]), scale


# --- best grouping of a point table ----------------------------------------------------

# What a step sums up for each start and zone: weight, weighted position, points, position.
_SUMS = ("w", "wx", "wy", "n", "nx", "ny")
_STEP_SCHEMA = ("k int, start int, zone int, w double, wx double, wy double, n double, nx double, ny double, "
                "cost double, far struct<away:double,x:double,y:double>, "
                "move struct<gain:double,x:double,y:double,w:double,source:int,target:int>")
# Distances that a task holds at once.
_BLOCK = 1 << 20


@dataclass
class _Starts:
    """Centroids of many searches for k zones (starts x k x 2), and the weight of each zone."""

    centers: np.ndarray
    weight: np.ndarray


def _block_sums(points: np.ndarray, starts: _Starts):
    """Sums per start and zone over some points (x, y, weight), and the best move of one of them per start.

    Moving a point from its zone to another also shifts both centroids. That can lower the cost even if
    the point is nearest to its own centroid now; it is nearest to the new one afterwards.
    """
    x, y, w = points.T
    count, k, _ = starts.centers.shape
    apart = ((x[None, :, None] - starts.centers[:, None, :, 0]) ** 2
             + (y[None, :, None] - starts.centers[:, None, :, 1]) ** 2)
    zone = apart.argmin(axis=2)
    near = np.take_along_axis(apart, zone[:, :, None], axis=2)[:, :, 0]
    place = (zone + np.arange(count)[:, None] * k).ravel()
    sums = np.stack([np.bincount(place, np.tile(values, count), count * k).reshape(count, k)
                     for values in (w, w * x, w * y, np.ones_like(w), x, y)], axis=2)
    own = np.take_along_axis(starts.weight, zone, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        leaving = np.where(own > w, own * w / (own - w) * near, 0.0)
        joined = starts.weight[:, None, :] * w[None, :, None]
        joining = np.where(joined > 0, joined / (starts.weight[:, None, :] + w[None, :, None]) * apart, 0.0)
    np.put_along_axis(joining, zone[:, :, None], np.inf, axis=2)
    gain = leaving - joining.min(axis=2)
    return sums, (near * w).sum(axis=1), near, gain, zone, joining


def _step(points: DataFrame, searches: dict[int, _Starts]) -> list:
    """One pass over the points for all starts of all k; returns a row per start and used zone."""

    def run(batches):
        import pandas as pd

        for batch in batches:
            values = batch.to_numpy(dtype=float)
            for k, starts in searches.items():
                size = max(1, _BLOCK // (len(starts.centers) * k))
                for at in range(0, len(values), size):
                    part = values[at:at + size]
                    sums, cost, near, gain, zone, joining = _block_sums(part, starts)
                    far, best = near.argmax(axis=1), gain.argmax(axis=1)
                    rows = []
                    for start in range(len(starts.centers)):
                        f, m = far[start], best[start]
                        stray = {"away": near[start, f], "x": part[f, 0], "y": part[f, 1]}
                        move = {"gain": gain[start, m], "x": part[m, 0], "y": part[m, 1], "w": part[m, 2],
                                "source": int(zone[start, m]), "target": int(joining[start, m].argmin())}
                        rows += [(k, start, j, *sums[start, j], cost[start] if i == 0 else 0.0, stray, move)
                                 for i, j in enumerate(np.flatnonzero(sums[start, :, 3]))]
                    yield pd.DataFrame(rows, columns=["k", "start", "zone", *_SUMS, "cost", "far", "move"])

    return (points.mapInPandas(run, _STEP_SCHEMA).groupBy("k", "start", "zone")
            .agg(*[F.sum(name).alias(name) for name in (*_SUMS, "cost")], F.max("far").alias("far"),
                 F.max("move").alias("move")).collect())


def _seeded(points: DataFrame, ks, count: int) -> dict[int, _Starts]:
    """First centroids: each start deals the points to k places by a hash and takes one point of each.

    An empty place starts far outside; the first step gives it a point that is far from all centroids.
    """
    found = {k: _Starts(np.full((count, k, 2), 1e6), np.zeros((count, k))) for k in ks}

    def run(batches):
        import pandas as pd

        for batch in batches:
            values = batch.to_numpy(dtype=float)
            keys = np.ascontiguousarray(values[:, :2] + 0.0).view(np.uint64)
            for k in ks:
                for start in range(count):
                    draw = (keys[:, 0] * np.uint64(0x9E3779B97F4A7C15) + keys[:, 1]) ^ np.uint64(start * k + 1)
                    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
                        draw = (draw ^ (draw >> np.uint64(29))) * np.uint64(factor)
                    draw >>= np.uint64(11)
                    rows = pd.DataFrame({"k": k, "start": start, "zone": (draw % np.uint64(k)).astype(int),
                                         "draw": draw.astype(np.int64), "x": values[:, 0], "y": values[:, 1]})
                    yield rows.sort_values("draw").drop_duplicates("zone")

    drawn = points.mapInPandas(run, "k int, start int, zone int, draw long, x double, y double")
    for row in drawn.groupBy("k", "start", "zone").agg(F.min(F.struct("draw", "x", "y")).alias("point")).collect():
        found[row.k].centers[row.start, row.zone] = row.point.x, row.point.y
    return found


def _improved(starts: _Starts, start: int, rows: list) -> bool:
    """Move the centroids of one start by what a pass over the points found; False once it is settled."""
    old = starts.centers[start].copy()
    centers, weight = starts.centers[start], starts.weight[start]
    weight[:] = 0
    stray = max(row.far for row in rows)
    used = {row.zone for row in rows}
    for row in rows:
        weight[row.zone] = row.w
        centers[row.zone] = (row.wx / row.w, row.wy / row.w) if row.w > 0 else (row.nx / row.n, row.ny / row.n)
    empty = [zone for zone in range(len(centers)) if zone not in used]
    if empty:
        if stray.away == 0:
            raise ValueError(f"{len(centers)} zones need points at as many different places")
        centers[empty[0]] = stray.x, stray.y
        return True
    if np.abs(centers - old).max() > 1e-9:
        return True
    move = max(row.move for row in rows)
    if not move.gain > 1e-10:
        return False
    for zone, sign in ((move.source, -1), (move.target, 1)):
        weight[zone] += sign * move.w
        centers[zone] += sign * move.w / weight[zone] * (np.array([move.x, move.y]) - centers[zone])
    return True


def search_centers(points: DataFrame, ks, starts: int = SEARCH_STARTS) -> dict[int, list[tuple[float, float]]]:
    """For each k, the centroids with the lowest cost found for the points (columns x, y and w).

    Many seeded starts are improved side by side. Each step is one pass over the points with partial
    sums per task: zones take the mean of the points nearest to them, and once that changes nothing,
    the single point moves whose change of zone helps most. The driver holds the centroids of all starts,
    never the points. Points at fewer than k different places are an error.
    """
    points = points.select("x", "y", "w").persist()
    try:
        active = _seeded(points, ks, starts)
        best: dict[int, tuple] = {}
        while active:
            found: dict[tuple[int, int], list] = {}
            for row in _step(points, active):
                found.setdefault((row.k, row.start), []).append(row)
            remaining = {}
            for k, group in active.items():
                going = []
                for start in range(len(group.centers)):
                    rows = found.get((k, start), [])
                    if rows and _improved(group, start, rows):
                        going.append(start)
                    elif rows:
                        settled = (round(sum(row.cost for row in rows), 9), sorted(map(tuple, group.centers[start].tolist())))
                        best[k] = min(best.get(k, settled), settled)
                if going:
                    remaining[k] = _Starts(group.centers[going], group.weight[going])
            active = remaining
        return {k: centers for k, (_, centers) in best.items()}
    finally:
        points.unpersist()


def davies_bouldin(spread, centers) -> float | None:
    """Mean over zones of the worst (S_i + S_j) / M_ij over the other zones."""
    k = len(centers)
    if k < 2:
        return None
    worst = []
    for i in range(k):
        worst.append(max((spread[i] + spread[j]) / math.dist(centers[i], centers[j])
                         for j in range(k) if j != i))
    return float(np.mean(worst))


def fit_best_zones(points: DataFrame, ks, weights: str | None = None, lat: str = "lat",
                   lon: str = "lon") -> dict[int, ZoneModel]:
    """For each k, the best zones found for a point table, numbered by mean latitude then longitude.

    Points are standardised by their unweighted mean and sample standard deviation. With
    ``weights``, the cost and the zone means are weighted; a zone whose points all weigh 0
    takes its unweighted mean. Points without a position take no part.
    """
    placed = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
    mean, scale = standardization(placed, lat, lon)
    weight = F.coalesce(F.col(weights).cast("double"), F.lit(0.0)) if weights else F.lit(1.0)
    scaled = placed.select(((F.col(lat) - mean[0]) / scale[0]).alias("x"), ((F.col(lon) - mean[1]) / scale[1]).alias("y"),
                           weight.alias("w"))
    return {k: ZoneModel(mean, scale, tuple(centers)) for k, centers in search_centers(scaled, ks).items()}


def zoned_points(points: DataFrame, k: int, weights: str | None = None) -> tuple[DataFrame, ZoneModel]:
    """Each point with the id of its zone, and the zones."""
    model = fit_best_zones(points, [k], weights)[k]
    return assign_positions(points, model, "lat", "lon"), model


def sweep_zone_counts(points: DataFrame, ks=(3, 4, 5, 6, 7)) -> DataFrame:
    """Best fit found and its scores for each k, one row per k ordered by k as a number."""
    scored = [evaluate_positions(points, model, "lat", "lon").select(
        F.lit(k).alias("k"), F.lit(f"k={k}").alias("model_name"), "davies_bouldin_index", "mean_squared_distance")
        for k, model in fit_best_zones(points, ks).items()]
    return reduce(DataFrame.unionByName, scored).orderBy("k").drop("k")


# --- scoring and assignment of ride positions -------------------------------------------


def assign_positions(rides: DataFrame, model: ZoneModel, lat: str = "latitude",
                     lon: str = "longitude") -> DataFrame:
    """Adds cluster_id, the nearest zone of each position; a narrow projection."""
    return rides.withColumn("cluster_id", model.assign(F.col(lat), F.col(lon)))


def evaluate_positions(rides: DataFrame, model: ZoneModel, lat: str = "latitude",
                       lon: str = "longitude") -> DataFrame:
    """Mean squared distance and Davies-Bouldin index of a fixed zone model on positions.

    One aggregate gives per-zone counts and distance sums (k rows); the index
    is computed from those and the fixed centroids.
    """
    spark = rides.sparkSession
    d2 = model.nearest_squared_distance(F.col(lat), F.col(lon))
    stats = (rides.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
             .select(model.assign(F.col(lat), F.col(lon)).alias("cid"), d2.alias("d2"))
             .groupBy("cid")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.sqrt("d2")).alias("sd"), F.sum("d2").alias("sd2"))
             .collect())
    total = sum(r.n for r in stats)
    msd = (sum(r.sd2 for r in stats) / total) if total else None
    used = sorted(stats, key=lambda r: r.cid)
    dbi = davies_bouldin([r.sd / r.n for r in used], [model.centers[r.cid - 1] for r in used]) if used else None
    return spark.createDataFrame([(total, msd, dbi)],
                                 "rides bigint, mean_squared_distance double, davies_bouldin_index double")


# --- Lloyd fit for large position tables -------------------------------------------------


def fit_lloyd_zones(positions: DataFrame, k: int, lat: str = "latitude", lon: str = "longitude",
                    seeds=(1, 2, 3, 4, 5), tol: float = 1e-7) -> ZoneModel:
    """k-means on positions: MLlib restarts, then Lloyd steps to a fixed point.

    The positions are standardised by their own mean and sample standard
    deviation and cached once. Each restart and each Lloyd step is one pass of
    distributed partial sums; only the k centroids reach the driver. Steps go on until no
    centroid moves by more than ``tol``. A zone left without positions takes the one that
    lies farthest from its centroid, which lowers the cost, so the steps always settle.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    clean = positions.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()
                            & ~F.isnan(lat) & ~F.isnan(lon)).select(lat, lon)
    mean, scale = standardization(clean, lat, lon)
    std = clean.select(((F.col(lat) - mean[0]) / scale[0]).alias("x"),
                       ((F.col(lon) - mean[1]) / scale[1]).alias("y"))
    vec = spread(VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(std)).persist()
    try:
        best = None
        for seed in seeds:
            km = KMeans(k=k, seed=seed, maxIter=40, tol=1e-6, initMode="k-means||")
            fitted = km.fit(vec)
            cost = fitted.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, [tuple(float(v) for v in c) for c in fitted.clusterCenters()])
        centers = best[1] + best[1][-1:] * (k - len(best[1]))
        while True:
            x, y = F.col("x"), F.col("y")
            unit = ZoneModel((0.0, 0.0), (1.0, 1.0), tuple(centers))
            sums = {r.cid: r for r in vec.select(unit.assign(x, y).alias("cid"), "x", "y")
                    .withColumn("away", unit.nearest_squared_distance(x, y))
                    .groupBy("cid").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                        F.max(F.struct("away", "x", "y")).alias("farthest")).collect()}
            strays = sorted((r.farthest for r in sums.values()), reverse=True)
            new = [(sums[i + 1].mx, sums[i + 1].my) if (i + 1) in sums
                   else (strays[0].x, strays.pop(0).y) if strays and strays[0].away > 0 else centers[i]
                   for i in range(k)]
            shift = max(math.dist(a, b) for a, b in zip(new, centers))
            centers = new
            if shift <= tol:
                break
        order = sorted(range(k), key=lambda c: (centers[c][0], centers[c][1]))
        return ZoneModel(mean, scale, tuple(tuple(centers[c]) for c in order))
    finally:
        vec.unpersist()


def zone_summary(positions: DataFrame, model: ZoneModel, lat: str = "latitude",
                 lon: str = "longitude") -> DataFrame:
    """One row per zone: id, centroid in degrees and number of positions assigned."""
    spark = positions.sparkSession
    counts = (positions.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()
                              & ~F.isnan(lat) & ~F.isnan(lon))
              .groupBy(model.assign(F.col(lat), F.col(lon)).alias("zone_id"))
              .agg(F.count(F.lit(1)).alias("rides")))
    centers = spark.createDataFrame([(i + 1, la, lo) for i, (la, lo) in enumerate(model.to_degrees())],
                                    "zone_id int, centroid_lat double, centroid_lon double")
    return (centers.join(F.broadcast(counts), "zone_id", "left")
            .select("zone_id", "centroid_lat", "centroid_lon",
                    F.coalesce("rides", F.lit(0)).cast("long").alias("rides")))


def seed_stability(points: DataFrame, k: int, seeds=tuple(range(1, 6)), lat: str = "lat",
                   lon: str = "lon") -> DataFrame:
    """How seeded MLlib k-means fits of a small point table compare with the best one found.

    One row per seed: the fit's within-zone sum of squares in standardised
    space, that of the best fit, the gap in percent and whether both group the points
    alike. Seeded fits can stop in a local optimum, which is why the zone dimension
    searches from many starts and moves single points too.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    spark = points.sparkSession
    best = fit_best_zones(points, [k], lat=lat, lon=lon)[k]
    std = points.select(*[value.alias(axis) for axis, value in zip("xy", best.standardized(F.col(lat), F.col(lon)))],
                        best.assign(F.col(lat), F.col(lon)).alias("zone"),
                        best.nearest_squared_distance(F.col(lat), F.col(lon)).alias("away"))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(std).persist()
    try:
        optimum = vec.agg(F.sum("away")).first()[0]
        rows = []
        for seed in seeds:
            model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-10).fit(vec)
            cost = float(model.summary.trainingCost)
            # The groupings are alike if every zone of one meets a single zone of the other.
            pairs = model.transform(vec).select("zone", "prediction").distinct().count()
            rows.append((seed, cost, optimum, 100.0 * (cost - optimum) / optimum if optimum else 0.0,
                         pairs == len(model.clusterCenters()) == k))
    finally:
        vec.unpersist()
    return spark.createDataFrame(rows, "seed int, fit_cost double, optimum_cost double, gap_pct double, "
                                       "found_optimum boolean")
