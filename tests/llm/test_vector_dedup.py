import numpy as np

from mashtun.llm import vector_dedup


def made_up_vectors(seed, families=150, dims=16):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(families):
        base = rng.normal(size=dims)
        for _ in range(rng.integers(1, 8)):
            rows.append(base * rng.uniform(0.5, 2) + rng.normal(size=dims) * rng.choice([0, 0.02, 0.15, 0.3]))
    return [r.astype(np.float32).tolist() for r in rows]


def brute_force(vectors, threshold):
    x = np.array(vectors, np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= threshold
    np.fill_diagonal(near, False)
    label = np.arange(len(x))
    while True:
        new = np.minimum(label, np.where(near, label[None, :], len(x)).min(axis=1))
        if (new == label).all():
            return near.sum(axis=1), label
        label = new


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_CELL", 8)
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 20)
    vectors = made_up_vectors(1)
    vectors += [vectors[0]] * 30
    links, label = brute_force(vectors, 0.95)
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [], None, [0.0] * 16]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    rows = sorted(vector_dedup.near_duplicate_vectors(table.selectExpr("*", "'clash' AS key", "1 AS copies")).collect())
    found = np.array([r.n_links for r in rows[:len(vectors)]])
    assert (found <= links).all()
    assert found.sum() >= 0.99 * links.sum()
    assert np.mean([r.component_id == c for r, c in zip(rows, label)]) >= 0.99
    for r in rows[len(vectors):]:
        assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert len(rows) == len(vectors) + len(odd)


def test_both_ends_count_a_link(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "VECTORS_PER_CELL", 8)
    rng = np.random.default_rng(7)
    first = rng.normal(size=(600, 16))
    pairs = np.stack([first, first + rng.normal(size=first.shape) * 0.2], axis=1).reshape(-1, 16).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(pairs.tolist())), "vec_id long, embedding array<float>")
    rows = sorted(vector_dedup.near_duplicate_vectors(table, recall=0.3).collect())
    found = np.array([r.n_links for r in rows]).reshape(-1, 2)
    assert found.sum() > 600
    assert (found[:, 0] == found[:, 1]).all()


def test_vectors_of_each_length_are_linked(spark):
    vectors = [[1.0, 2.0, 3.0]] * 3 + [[1.0, 2.0], [1.0, 2.0], [1.0, 2.01], [2.0, -1.0], [5.0], [7.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = sorted(vector_dedup.near_duplicate_vectors(table).collect())
    assert [(r.n_links, r.component_id) for r in rows] == [(2, 0)] * 3 + [(2, 3)] * 3 + [(0, 6), (1, 7), (1, 7)]


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(vector_dedup.near_duplicate_vectors(table).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_searches_reach_partners_at_the_threshold():
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    sample, new = unit(rng.normal(size=(6000, 16))), unit(rng.normal(size=(3000, 16)))
    aside = rng.normal(size=new.shape)
    aside = unit(aside - (aside * new).sum(1, keepdims=True) * new)
    partners = 0.95 * new + np.sqrt(1 - 0.95**2) * aside
    index = vector_dedup.MultiIndex.fit(sample, 8)
    cells = lambda vectors: [index.cells(a, b) for a, b in zip(*index.distances(vectors))]
    found = [other[0] in visited for visited, other in zip(cells(new), cells(partners))]
    assert np.mean(found) >= 0.994


def test_cells_are_visited_from_the_nearest_on():
    rng = np.random.default_rng(4)
    sample = rng.normal(size=(300, 8))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    index = vector_dedup.MultiIndex.fit(sample, 6)
    for first, second in zip(*index.distances(sample[:20])):
        grid = (first[:, None] + second[None, :]).ravel()
        visited = index.cells(first, second)
        assert visited == [c for c in np.argsort(grid, kind="stable") if grid[c] <= grid.min() + index.reach]
