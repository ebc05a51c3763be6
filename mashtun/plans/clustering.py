"""k-means and bisecting k-means over recipe measures.

k-means starts from points drawn with k-means++: each next one with a chance in
proportion to its squared distance from those drawn before. The draws are hashes
of the points' row ids, so a fit is the same on any number of partitions. One
start may end in a poor optimum, so several are fitted, all in the same passes over
the points, and the one with the lowest cost is kept.

Assignment and cost are plain column arithmetic over the fitted centres (k
of them, a handful of literals), so they run in whole-stage code generation
and follow the stated rules exactly: nearest centre, ties to the smallest
cluster number, or for bisecting k-means the leaf the fitted tree assigns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mashtun.operators.partitioning import spread

DEFAULT_K = 5
DEFAULT_MAX_ITER = 100
DEFAULT_SEED = 42
DEFAULT_RESTARTS = 10
# A fit ends when no centre moves farther than this.
TOLERANCE = 1e-4
CLUSTER_COUNTS = tuple(range(2, 11))
PREVIEW_OFFSET = 151
PREVIEW_ROWS = 98

Centers = list[list[float]]


def _distances_to(columns: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of centres (rows) to points (columns)."""
    out = np.zeros((len(centers), columns.shape[1]))
    for i, values in enumerate(columns):
        out += (values - centers[:, i, None]) ** 2
    return out


def _chance(row_ids: np.ndarray, seed: int, draw: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on row_id, seed and draw alone."""
    salt = np.uint64((seed * 1_000_003 + draw) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (pd.util.hash_array(row_ids.astype(np.uint64) ^ salt) + 0.5) / 2.0**64


def fit_many(points: DataFrame, starts: Sequence[tuple[int, int]], max_iter: int = DEFAULT_MAX_ITER) -> list[tuple[float, Centers]]:
    """Fit k-means once for each (k, seed); returns costs and centres.

    All fits share their passes over the points, which stay in memory (spilling to
    disk if needed) meanwhile. A task returns sums per centre, never points but for
    those it would draw next. A k above the number of different points gives as
    many centres as there are such points.
    """
    width = points.select(F.max(F.size("features"))).first()[0] or 0
    names = [f"x{i}" for i in range(width)]
    columns = spread(points, "row_id").select("row_id", *[F.col("features")[i].alias(n) for i, n in enumerate(names)])

    # Points are kept in blocks, as reading them one by one takes longer than a pass's arithmetic.
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row_ids": [batch["row_id"].to_numpy(np.int64).tobytes()],
                                "columns": [batch[names].to_numpy(float).T.tobytes()]})

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for row_ids, block in zip(batch["row_ids"], batch["columns"]):
                row_ids = np.frombuffer(row_ids, np.int64)
                yield row_ids, np.frombuffer(block, float).reshape(width, len(row_ids))

    rows = columns.mapInPandas(pack, "row_ids binary, columns binary").persist(StorageLevel.MEMORY_AND_DISK)

    def draw(drawn: dict[int, np.ndarray], number: int) -> dict[int, np.ndarray]:
        def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row_ids, columns in unpack(batches):
                found = []
                for seed in (s for s, k in most.items() if k > number):
                    weight = _distances_to(columns, drawn[seed]).min(axis=0) if len(drawn[seed]) else np.ones(len(row_ids))
                    if (weight > 0).any():
                        # The least of exponential waiting times: a draw by weight.
                        wait = np.divide(-np.log(_chance(row_ids, seed, number)), weight, out=np.full(len(row_ids), np.inf), where=weight > 0)
                        least = np.flatnonzero(wait == wait.min())
                        first = least[row_ids[least].argmin()]
                        found.append((seed, float(wait[first]), int(row_ids[first]), columns[:, first].tolist()))
                yield pd.DataFrame(found, columns=["seed", "wait", "row_id", "point"])

        found = rows.mapInPandas(best, "seed long, wait double, row_id long, point array<double>")
        points = found.groupBy("seed").agg(F.min_by("point", F.struct("wait", "row_id"))).collect()
        return drawn | {seed: np.vstack([drawn[seed], point]) for seed, point in points}

    def move(centers: list[np.ndarray], active: set[int]) -> dict[int, tuple[float, np.ndarray]]:
        # |x - c|^2 = |x|^2 + (|c|^2 - 2xc), so one matrix product finds the nearest centre.
        # An origin amid the points keeps the products small and their differences exact.
        # It is whole, so that sums of whole numbers are exact in any order.
        origin = np.rint(np.vstack(centers).mean(axis=0))
        factors = {}
        for fit in active:
            c = centers[fit] - origin
            factors[fit] = np.column_stack([-2 * c, (c * c).sum(axis=1)])

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            cost, total = dict.fromkeys(factors, 0.0), {fit: np.zeros(f.shape) for fit, f in factors.items()}
            for row_ids, columns in unpack(batches):
                columns = np.vstack([columns - origin[:, None], np.ones(len(row_ids))])
                squares = float((columns[:-1] ** 2).sum())
                for fit, factor in factors.items():
                    distance = factor @ columns
                    least = distance.min(axis=0)
                    nearest = distance == least
                    if np.count_nonzero(nearest) != len(row_ids):  # a tie goes to the smallest number
                        nearest = np.arange(len(factor))[:, None] == distance.argmin(axis=0)
                    total[fit] += nearest.astype(float) @ columns.T
                    cost[fit] += squares + float(least.sum())
            yield pd.DataFrame(
                [(fit, c, cost[fit] if c == 0 else 0.0, t.tolist()) for fit, own in total.items() for c, t in enumerate(own)],
                columns=["fit", "center", "cost", "total"])

        found = rows.mapInPandas(sums, "fit int, center int, cost double, total array<double>")
        totals = [F.sum(F.col("total")[i]) for i in range(width + 1)]
        moved = {fit: (0.0, centers[fit].copy()) for fit in active}
        for fit, center, part, *total, n in found.groupBy("fit", "center").agg(F.sum("cost"), *totals).collect():
            cost, where = moved[fit]
            if n:
                where[center] = np.array(total) / n + origin
            moved[fit] = cost + part, where
        return moved

    try:
        # Fits with one seed draw the same points, up to the k of each.
        most = {seed: max(k for k, other in starts if other == seed) for _, seed in starts}
        drawn = {seed: np.zeros((0, width)) for seed in most}
        for number in range(max(most.values())):
            drawn = draw(drawn, number)
        centers = [drawn[seed][:k] for k, seed in starts]
        costs, active = [0.0] * len(starts), {fit for fit, c in enumerate(centers) if len(c)}
        for _ in range(max_iter):
            if not active:
                break
            for fit, (cost, where) in move(centers, active).items():
                # The cost is that of the centres before they move.
                costs[fit], step = cost, np.sqrt(((where - centers[fit]) ** 2).sum(axis=1)).max()
                centers[fit] = where
                if step <= TOLERANCE:
                    active = active - {fit}
    finally:
        rows.unpersist()
    return [(cost, where.tolist()) for cost, where in zip(costs, centers)]


def fit_kmeans(
    points: DataFrame,
    k: int = DEFAULT_K,
    max_iter: int = DEFAULT_MAX_ITER,
    seed: int = DEFAULT_SEED,
    restarts: int = DEFAULT_RESTARTS,
) -> Centers:
    """Fit k-means from ``restarts`` starts (seeds seed, seed + 1, ...) and return the
    centres with the lowest total squared distance (ties to the earlier seed)."""
    return min(fit_many(points, [(k, seed + i) for i in range(max(1, restarts))], max_iter), key=lambda fit: fit[0])[1]


def compare_cluster_counts(
    points: DataFrame, counts: Sequence[int] = CLUSTER_COUNTS, seed: int = DEFAULT_SEED, restarts: int = DEFAULT_RESTARTS
) -> DataFrame:
    """(k, cost, centers, sizes) of the best fit for each number of clusters, to
    choose one by. A k above the number of different points has no row."""
    starts = [(k, seed + i) for k in counts for i in range(restarts)]
    fits = fit_many(points, starts)
    best: dict[int, tuple[float, Centers]] = {}
    for (k, _), fit in zip(starts, fits):
        if len(fit[1]) == k and (k not in best or fit[0] < best[k][0]):
            best[k] = fit
    found = _costs_and_sizes(points, {k: np.array(centers) for k, (_, centers) in best.items()})
    rows = [(k, cost, best[k][1], sizes[:k]) for k, cost, sizes in found]
    return points.sparkSession.createDataFrame(rows, "k INT, cost DOUBLE, centers ARRAY<ARRAY<DOUBLE>>, sizes ARRAY<BIGINT>")


def _costs_and_sizes(points: DataFrame, fits: dict[int, np.ndarray]) -> list[tuple[int, float, list[int]]]:
    """(k, cost, points per cluster) of the centres for each k, from one pass; the
    sizes are filled up with zeros to the largest k."""
    if not fits:
        return []
    most = max(fits)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cost, sizes = dict.fromkeys(fits, 0.0), {k: np.zeros(most, int) for k in fits}
        for batch in batches:
            columns = np.ascontiguousarray(batch.to_numpy(float).T)
            for k, centers in fits.items():
                distance = _distances_to(columns, centers)
                cost[k] += float(distance.min(axis=0).sum())
                sizes[k] += np.bincount(distance.argmin(axis=0), minlength=most)
        yield pd.DataFrame([(k, cost[k], sizes[k].tolist()) for k in fits], columns=["k", "cost", "sizes"])

    columns = [F.col("features")[i].alias(f"x{i}") for i in range(fits[most].shape[1])]
    found = points.select(*columns).mapInPandas(measure, "k int, cost double, sizes array<long>")
    sizes = F.array(*[F.sum(F.col("sizes")[i]) for i in range(most)])
    return [tuple(row) for row in found.groupBy("k").agg(F.sum("cost"), sizes).collect()]


def fit_bisecting(points: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> BisectingKMeansModel:
    """Fit bisecting k-means with k leaves; other settings at their defaults."""
    vectors = spread(points, "row_id").select(array_to_vector("features").alias("vector")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return BisectingKMeans(k=k, seed=seed, featuresCol="vector").fit(vectors)
    finally:
        vectors.unpersist()


def squared_distance(features: Column, center: Sequence[float]) -> Column:
    """Squared Euclidean distance from an array column to a fixed point."""
    total = None
    for i, c in enumerate(center):
        d = features[i] - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def _distances(centers: Centers) -> Column:
    return F.array(*[squared_distance(F.col("features"), c) for c in centers])


def nearest_cluster(centers: Centers) -> Column:
    """Number of the nearest centre; a tie goes to the smallest number."""
    d = _distances(centers)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans_assignments(points: DataFrame, centers: Centers) -> DataFrame:
    """(row_id, cluster) of every point."""
    return points.select("row_id", nearest_cluster(centers).alias("cluster"))


def kmeans_cost(points: DataFrame, centers: Centers) -> DataFrame:
    """Sum over the points of the squared distance to the nearest centre."""
    return points.agg(F.sum(F.array_min(_distances(centers))).alias("cost"))


def centers_frame(spark, centers: Centers) -> DataFrame:
    """(cluster, center) rows; k rows."""
    return spark.createDataFrame(list(enumerate(centers)), "cluster INT, center ARRAY<DOUBLE>")


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Points per cluster, for clusters with at least one point."""
    return assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points"))


def preview(assigned: DataFrame, offset: int = PREVIEW_OFFSET, n: int = PREVIEW_ROWS) -> DataFrame:
    """Points ``offset`` .. ``offset + n - 1`` in row_id order (numbered from 0).

    A top-(offset + n) per task and one small merge; nothing else moves.
    """
    return assigned.orderBy("row_id").offset(offset).limit(n)


def bisecting_scored(points: DataFrame, model: BisectingKMeansModel) -> DataFrame:
    """(row_id, features, cluster): the leaf the fitted tree assigns, which
    need not be the nearest centre."""
    vectors = points.select("row_id", "features", array_to_vector("features").alias("vector"))
    scored = model.copy().setFeaturesCol("vector").setPredictionCol("cluster").transform(vectors)
    return scored.select("row_id", "features", F.col("cluster").cast("int").alias("cluster"))


def bisecting_assignments(points: DataFrame, model: BisectingKMeansModel) -> DataFrame:
    """(row_id, cluster) of every point."""
    return bisecting_scored(points, model).select("row_id", "cluster")


def bisecting_cost(points: DataFrame, model: BisectingKMeansModel) -> DataFrame:
    """Sum over the points of the squared distance to their assigned centre."""
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    own = F.element_at(_distances(centers), F.col("cluster") + 1)
    return bisecting_scored(points, model).agg(F.sum(own).alias("cost"))
