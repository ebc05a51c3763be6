import os
import random

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from helpers import write_tables
from mashtun import jobs
from mashtun.plans import clustering
from mashtun.sources.points import parse_points


def _points_table(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "row_id BIGINT, line STRING")


def test_parse_points_quarantines_bad_lines(spark):
    lines = [
        ",".join(["1"] * 10),
        ", ".join(["2.5"] * 10),
        ",".join(["1"] * 10) + ",N/A",
        "",
        ",".join(["1"] * 9),
        ",".join(["1"] * 9 + ["x"]),
        ",".join(["1"] * 10),
    ]
    good, bad = parse_points(_points_table(spark, lines))
    assert sorted(r.row_id for r in good.collect()) == [0, 1, 6]
    assert sorted(r.row_id for r in bad.collect()) == [2, 3, 4, 5]
    assert good.filter("row_id = 1").first().features == [2.5] * 10


def _blobs(seed=3, n=60):
    rng = random.Random(seed)
    centres = [[0.0] * 10, [100.0] * 10, [0.0] * 5 + [100.0] * 5, [100.0] * 5 + [0.0] * 5, [50.0] * 10]
    lines = []
    for i in range(n * len(centres)):
        c = centres[i % len(centres)]
        lines.append(",".join(f"{x + rng.uniform(-1, 1):.4f}" for x in c))
    return lines, centres


def test_kmeans_recovers_separated_blobs_and_outputs_agree(spark, scratch_dir):
    lines, centres = _blobs()
    data_dir = write_tables(scratch_dir, point_lines=_points_table(spark, lines))
    got = sorted(tuple(round(x) for x in r.center) for r in jobs.kmeans_centers(spark, data_dir).collect())
    assert got == sorted(tuple(int(x) for x in c) for c in centres)
    sizes = {r.cluster: r.n_points for r in jobs.kmeans_sizes(spark, data_dir).collect()}
    assert sorted(sizes.values()) == [60] * 5
    assigned = {r.row_id: r.cluster for r in jobs.kmeans_assignments(spark, data_dir, out_dir=scratch_dir).collect()}
    assert len(assigned) == 300
    preview = jobs.kmeans_preview(spark, data_dir).orderBy("row_id").collect()
    assert [r.row_id for r in preview] == list(range(151, 249))
    assert all(assigned[r.row_id] == r.cluster for r in preview)


def test_kmeans_centres_and_cost_against_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    pts = np.array([r.features for r in jobs._points(spark, data_dir).orderBy("row_id").collect()])
    centers = np.array([r.center for r in jobs.kmeans_centers(spark, data_dir).orderBy("cluster").collect()])
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(-1)
    nearest = d.argmin(1)
    for j, c in enumerate(centers):
        members = pts[nearest == j]
        if len(members):
            assert np.allclose(members.mean(0), c, rtol=1e-3, atol=1e-9)
    cost = jobs.kmeans_cost(spark, data_dir).first().cost
    assert cost == pytest.approx(d.min(1).sum(), rel=1e-9)
    assigned = dict((r.row_id, r.cluster) for r in jobs.kmeans_assignments(spark, data_dir).collect())
    ids = [r.row_id for r in jobs._points(spark, data_dir).orderBy("row_id").collect()]
    assert [assigned[i] for i in ids] == list(nearest)
    sizes = {r.cluster: r.n_points for r in jobs.kmeans_sizes(spark, data_dir).collect()}
    assert sum(sizes.values()) == len(pts)


def test_kmeans_cost_close_to_best_of_other_seeds(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    points = jobs._points(spark, data_dir)
    ours = jobs.kmeans_cost(spark, data_dir).first().cost
    others = [clustering.kmeans_cost(points, clustering.fit_kmeans(points, seed=s, restarts=1)).first().cost for s in range(1, 11)]
    assert ours <= 1.05 * min(others)


def test_bisecting_outputs_are_consistent(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    pts = {r.row_id: np.array(r.features) for r in jobs._points(spark, data_dir).collect()}
    centers = np.array([r.center for r in jobs.bisect_centers(spark, data_dir).orderBy("cluster").collect()])
    assert len(centers) <= 5
    assigned = {r.row_id: r.cluster for r in jobs.bisect_assignments(spark, data_dir).collect()}
    assert set(assigned) == set(pts)
    own = sum(((pts[i] - centers[c]) ** 2).sum() for i, c in assigned.items())
    nearest = sum(((centers - p) ** 2).sum(1).min() for p in pts.values())
    cost = jobs.bisect_cost(spark, data_dir).first().cost
    assert cost == pytest.approx(own, rel=1e-9) and cost >= nearest * (1 - 1e-12)
    sizes = {r.cluster: r.n_points for r in jobs.bisect_sizes(spark, data_dir).collect()}
    assert sum(sizes.values()) == len(pts) and len(sizes) <= 5
    preview = jobs.bisect_preview(spark, data_dir).collect()
    ordered = sorted(pts)[151:249]
    assert [r.row_id for r in preview] == ordered


def test_fits_are_the_same_on_any_number_of_partitions(spark, data_root):
    points = jobs._points(spark, f"{data_root}/sf0.001")
    few, many = (np.array(clustering.fit_kmeans(points.repartition(n), restarts=3)) for n in (8, 80))
    assert np.allclose(few, many, rtol=1e-3)
    few, many = (np.array(sorted(map(list, clustering.fit_bisecting(points.repartition(n)).clusterCenters()))) for n in (8, 80))
    assert np.allclose(few, many, rtol=1e-3)


def test_cluster_counts(spark, data_root):
    points = jobs._points(spark, f"{data_root}/sf0.001")
    x = np.array([r.features for r in points.collect()])
    rows = jobs.choose_cluster_count(spark, f"{data_root}/sf0.001").collect()
    assert sorted(r.k for r in rows) == list(range(2, 11))
    for r in rows:
        distance = ((x[:, None] - np.array(r.centers)) ** 2).sum(axis=2)
        assert r.cost == pytest.approx(distance.min(axis=1).sum())
        assert r.sizes == np.bincount(distance.argmin(axis=1), minlength=r.k).tolist()
    costs = [r.cost for r in sorted(rows, key=lambda r: r.k)]
    assert costs == sorted(costs, reverse=True)
    other = KMeans(k=7, maxIter=100, seed=5).fit(points.select(array_to_vector("features").alias("features")))
    assert costs[5] <= 1.1 * other.summary.trainingCost


def test_fewer_points_than_clusters(spark):
    points = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(9)], "row_id BIGINT, features ARRAY<DOUBLE>")
    assert sorted(clustering.fit_kmeans(points)) == [[0.0, 1.0], [1.0, 1.0], [2.0, 1.0]]
    assert sorted(r.k for r in clustering.compare_cluster_counts(points).collect()) == [2, 3]
    assert clustering.fit_kmeans(points.limit(0)) == []


def test_point_file_from_end_to_end(spark, scratch_dir):
    lines, _ = _blobs(n=40)
    lines[3:3] = ["", "x,y"]
    with open(f"{scratch_dir}/points.txt", "w") as file:
        file.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        for _ in range(2):  # a second run replaces the first
            found = jobs.cluster_points(spark, f"{scratch_dir}/points.txt", f"{scratch_dir}/out").orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.position for r in found] == [i for i in range(202) if i not in (3, 4)]
    assert len({(i % 5, r.cluster) for i, r in enumerate(found)}) == 5
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    assert sorted(map(tuple, bad)) == [(3, ""), (4, "x,y")]
    files = sorted(f for f in os.listdir(f"{scratch_dir}/out/clusters") if f.endswith(".csv"))
    written = [int(line) for f in files for line in open(f"{scratch_dir}/out/clusters/{f}")]
    assert written == [r.cluster for r in found]


def test_points_are_read_once_to_compare_all_cluster_counts(spark, data_root):
    points = jobs._points(spark, f"{data_root}/sf0.001").limit(300).localCheckpoint()
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    x = np.array([r.features for r in points.collect()])
    fits = {k: x[:k] for k in (2, 5, 9)}
    found = clustering._costs_and_sizes(points.mapInPandas(count, points.schema), fits)
    assert read.value == len(x)
    for k, cost, sizes in found:
        distance = ((x[:, None] - x[None, :k]) ** 2).sum(axis=2)
        assert cost == pytest.approx(distance.min(axis=1).sum()) and sum(sizes) == len(x)
        assert sizes[:k] == np.bincount(distance.argmin(axis=1), minlength=k).tolist()


def test_centres_of_whole_numbers_are_the_same_in_any_layout(spark):
    # Points made up for the test; their mean is no whole number.
    draw = np.random.default_rng(5)
    rows = [(i, [float(v) for v in p]) for i, p in enumerate(draw.integers(0, 50, (300, 3)))]
    points = spark.createDataFrame(rows, "row_id long, features array<double>")
    starts = [(4, 1), (4, 2), (7, 1)]
    found = [[centers for _, centers in clustering.fit_many(points.repartition(n), starts, 5)] for n in (1, 3, 11)]
    assert found[0] == found[1] == found[2]
