"""Near-duplicate vectors by cosine, found with an inverted multi-index.

Vectors are scaled to length one and cut into halves, each with a codebook of
its own. The pairs of codewords form a grid of cells, far more than either
codebook alone could give, and every vector lies in the cell of its nearest
codewords. A search visits cells from the nearest on (the multi-sequence
algorithm of Babenko and Lempitsky) until the target recall is reached: how far
that is was measured on sampled vectors and partners right at the threshold.
All vectors in the visited cells are then compared exactly.

Equal vectors are joined first and searched once. Cells are compared in blocks of bounded
size, which report counts and a spanning forest of the links, never all pairs.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mashtun.llm.common import each_group, in_slices, join_groups, settled, some_rows
from mashtun.llm.components import connected_components

THRESHOLD = 0.95
TARGET_RECALL = 0.998
VECTORS_PER_CELL = 256
MAX_CODEWORDS = 1024
# The codebooks are fitted on this many vectors per codeword; all are indexed.
SAMPLE_PER_CODEWORD = 64
KMEANS_STEPS = 12
BLOCK_VECTORS = 4096


def _unit(rows) -> np.ndarray:
    vectors = np.stack([np.asarray(r, np.float64) for r in rows])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ codewords.T + (codewords**2).sum(1))


def _codebook(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    codewords = points[rng.choice(len(points), k, replace=False)]
    for _ in range(KMEANS_STEPS):
        nearest = _squared_distances(points, codewords).argmin(1)
        sums = np.zeros_like(codewords)
        np.add.at(sums, nearest, points)
        count = np.bincount(nearest, minlength=k)[:, None]
        codewords = np.where(count > 0, sums / np.maximum(count, 1), codewords)
    return codewords


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, and how much farther than its own cell a
    vector has to look."""

    codebooks: tuple[np.ndarray, np.ndarray]
    reach: float

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, threshold: float = THRESHOLD,
            recall: float = TARGET_RECALL, seed: int = 0) -> MultiIndex:
        rng = np.random.default_rng(seed)
        k, half = min(codewords, len(sample)), sample.shape[1] // 2
        index = cls((_codebook(sample[:, :half], k, rng), _codebook(sample[:, half:], k, rng)), 0.0)
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners = threshold * sample + np.sqrt(1 - threshold**2) * aside
        farther = np.zeros(len(sample))
        for own, other in zip(index.distances(sample), index.distances(partners)):
            farther += own[np.arange(len(sample)), other.argmin(1)] - own.min(1)
        return cls(index.codebooks, float(np.quantile(farther, recall)))

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = len(self.codebooks[0][0])
        return _squared_distances(vectors[:, :half], self.codebooks[0]), _squared_distances(vectors[:, half:], self.codebooks[1])

    def cells(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells to visit for a vector at these distances from the codewords,
        nearest first; the first is the cell it is stored in."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        da, db = first[a].tolist(), second[b].tolist()
        limit, k = da[0] + db[0] + self.reach, len(da)
        visited, waiting = [], [(da[0] + db[0], 0, 0)]
        while waiting:
            distance, i, j = heapq.heappop(waiting)
            if visited and distance > limit:
                break
            visited.append(int(a[i]) * k + int(b[j]))
            if j + 1 < k:
                heapq.heappush(waiting, (da[i] + db[j + 1], i, j + 1))
            if j == 0 and i + 1 < k:
                heapq.heappush(waiting, (da[i + 1] + db[0], i + 1, 0))
        return visited


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> DataFrame:
    """Links between vectors (``vec_id``, ``embedding``) of cosine >= ``threshold``.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (it is that one). Null and
    zero vectors and those with a null, infinite or NaN component are linked with
    nothing, and vectors only with others of their length. Rows without a vec_id
    are left out.
    """
    e = F.col("embedding")
    key = F.struct(F.xxhash64(e), F.xxhash64(F.lit(1), e)).alias("key")
    rows = settled(vectors.filter("vec_id is not null").select("vec_id", "embedding", key))
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(e, lambda x: x != 0), F.lit(False))
    distinct = settled(rows.filter(usable).groupBy("key").agg(F.min_by("embedding", "vec_id").alias("embedding"),
                                                 F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    lengths = distinct.groupBy(F.size(e).alias("length")).count().collect()
    if not lengths:
        nothing = F.col("vec_id")
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), nothing.alias("component_id"), F.lit(True).alias("kept"))

    indexes = {}
    for length, total in lengths:
        codewords = min(MAX_CODEWORDS, int(np.ceil(np.sqrt(total / VECTORS_PER_CELL))))
        sample = some_rows(distinct.filter(F.size(e) == length), ["vec_id"], codewords * SAMPLE_PER_CODEWORD).select("embedding").collect()
        indexes[length] = MultiIndex.fit(_unit(r[0] for r in sample), codewords, threshold, recall)

    found = settled(_compare(_blocks(_visits(distinct, indexes)), threshold))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("found"))
    roots = connected_components(found.filter("root IS NOT NULL").select("vec_id", "root")).withColumnRenamed("id", "vec_id")
    groups = distinct.select("key", "vec_id", "copies").join(links, "vec_id", "left").join(roots, "vec_id", "left")
    groups = settled(groups.filter("copies > 1 OR found > 0 OR component IS NOT NULL").select(
        "key", "copies", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")))
    # Unusable vectors keep no key, so that none of them counts as a copy.
    ids = rows.select("vec_id", F.when(usable, F.col("key")).alias("key"))
    component = F.coalesce("component_id", "vec_id")
    return join_groups(ids, groups, "key", "copies", rows.count()).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _visits(distinct: DataFrame, indexes: dict[int, MultiIndex]) -> DataFrame:
    """A row for each cell that a vector visits; ``stored`` in the first, its
    ``home``. The stored row lists all cells that the vector visits. Each length
    of vectors has an index and cells of its own."""
    shared = distinct.sparkSession.sparkContext.broadcast(indexes)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for length, rows in (part for s in in_slices(batches) for part in s.groupby(s["embedding"].map(len))):
            index, first = shared.value[length], length * MAX_CODEWORDS**2
            cells = [[first + c for c in index.cells(a, b)] for a, b in zip(*index.distances(_unit(rows["embedding"])))]
            repeated = rows.loc[rows.index.repeat([len(c) for c in cells])]
            yield repeated.assign(cell=np.concatenate(cells), stored=np.concatenate([np.arange(len(c)) == 0 for c in cells]),
                                  home=np.repeat([c[0] for c in cells], [len(c) for c in cells]),
                                  visited=[x for c in cells for x in [c, *[None] * (len(c) - 1)]])

    schema = "vec_id long, copies long, embedding array<float>, cell long, stored boolean, home long, visited array<long>"
    return settled(distinct.select("vec_id", "copies", "embedding").mapInPandas(visit, schema))


def _blocks(visits: DataFrame) -> DataFrame:
    """Deal the stored vectors and the visitors of each cell to blocks, so that
    each stored vector meets each visitor in exactly one ``unit``."""
    parts = lambda n: F.ceil(n / BLOCK_VECTORS).cast("int")
    cells = visits.groupBy("cell").agg(parts(F.count_if("stored")).alias("s"), parts(F.count("*")).alias("v")).filter("s > 0")
    rows = visits.join(cells, "cell")
    own = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(3)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["vec_id", "copies", "embedding", "cell", "home"]
    stored = rows.filter("stored").select(*columns, F.lit(True).alias("stored"), "visited", own("s").alias("i"), every("v").alias("j"))
    nothing = F.lit(None).cast("array<long>").alias("visited")
    visitors = rows.select(*columns, F.lit(False).alias("stored"), nothing, every("s").alias("i"), own("v").alias("j"))
    return stored.union(visitors).withColumn("unit", F.xxhash64("cell", "i", "j")).drop("cell", "i", "j")


def _sees(visited: list, homes: np.ndarray) -> np.ndarray:
    """Whether each vector, given the cells that it visits, visits each of the sorted ``homes``."""
    owner, cells = np.repeat(np.arange(len(visited)), [len(c) for c in visited]), np.concatenate(visited)
    at = np.minimum(np.searchsorted(homes, cells), len(homes) - 1)
    sees, hit = np.zeros((len(visited), len(homes)), bool), homes[at] == cells
    sees[owner[hit], at[hit]] = True
    return sees


def _compare(blocks: DataFrame, threshold: float) -> DataFrame:
    """For every visitor its links in the unit, and for every linked vector a
    ``root`` that those connected within the unit have in common. A stored
    vector counts the visitors whose home it does not visit itself, so that each
    link counts once for both its ends."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in each_group(batches, "unit"):
            here = unit["stored"].to_numpy(bool)
            if here.all() or not here.any():
                continue
            ids, copies, vectors = unit["vec_id"].to_numpy(), unit["copies"].to_numpy(), _unit(unit["embedding"])
            stored, weights, grid = ids[here], copies[here].astype(float), vectors[here]
            group = np.arange(len(stored))
            askers, links, member = [], [], []
            asking, asked, asking_copies = ids[~here], vectors[~here], copies[~here]
            homes, home = np.unique(unit["home"].to_numpy()[~here], return_inverse=True)
            sees, unseen = _sees(unit["visited"][here].tolist(), homes), np.zeros(len(stored), np.int64)
            for start in range(0, len(asking), 512):
                near = asked[start:start + 512] @ grid.T >= threshold
                near &= asking[start:start + 512, None] != stored[None, :]
                for i in np.flatnonzero(near.any(axis=1)):
                    linked = np.flatnonzero(near[i])
                    groups = np.unique(group[linked])
                    if len(groups) > 1:
                        group[np.isin(group, groups)] = groups[0]
                    askers.append(asking[start + i])
                    links.append(int(weights[linked].sum()))
                    member.append(linked[0])
                    unseen[linked[~sees[linked, home[start + i]]]] += asking_copies[start + i]
            if not askers:
                continue
            roots = pd.Series(stored).groupby(group).transform("min").to_numpy()
            joined = (roots != stored) | (unseen > 0)
            yield pd.DataFrame({
                "vec_id": np.r_[np.array(askers), stored[joined]],
                "n_links": np.r_[np.array(links), unseen[joined]],
                "root": np.r_[roots[np.array(member)], roots[joined]],
            })

    rows = blocks.repartition("unit").sortWithinPartitions("unit")
    return rows.mapInPandas(compare, "vec_id long, n_links long, root long")
