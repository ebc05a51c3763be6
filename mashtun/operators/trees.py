"""Decision trees over many rows, several fitted in the same passes.

The measures are first replaced by the numbers of their bins. While a node holds more
rows than a task should take, every task counts its rows per class and bin, and the
counts of a node are added up to choose its split. The rows of each smaller node
then move together, and one task grows all that is below it. So each row moves once
per tree, however deep the tree is.

All splits come from whole counts: a tree depends neither on the partitions nor on
how large a node may be for one task. Nodes have numbers: the root is 1, and node n
has the children 2n (rows up to the split's bin) and 2n + 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Rows of a node that one task may grow alone; about 12 bytes each.
TASK_ROWS = 1 << 21
# Nodes whose counts a task holds at once, each a few MB at most.
NODES_PER_PASS = 64

SPLIT_SCHEMA = "fit int, node long, feature int, bin int, gain double, prediction int, n_left long, n_right long"
NODE_SCHEMA = "fit int, node long, feature int, bin int, prediction int"

Nodes = dict[int, tuple[int, int, int]]


@dataclass(frozen=True)
class TreeSetting:
    """``edges`` holds, for each feature, the upper limits of all bins but the last."""

    impurity: str
    max_depth: int
    edges: Sequence[Sequence[float]]

    @property
    def width(self) -> int:
        return max(2, *(len(own) + 1 for own in self.edges))


def _impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Gini impurity or entropy of counts with one row per class."""
    share = counts / np.maximum(counts.sum(axis=0), 1)
    if kind == "gini":
        return np.subtract.reduce(share * share, axis=0, initial=1.0)
    log = np.log(share, out=np.zeros_like(share), where=share > 0) / np.log(2.0)
    return np.subtract.reduce(share * log, axis=0, initial=0.0)


def best_split(counts: np.ndarray, kind: str) -> tuple[float, int, int, int]:
    """(gain, feature, bin, rows up to it) of the best split of a node, given its rows
    by class, feature and bin. Ties go to the first feature, then the first bin."""
    total = counts[:, 0].sum(axis=1)
    left = counts.cumsum(axis=2)[:, :, :-1]
    n, n_left = total.sum(), left.sum(axis=0)
    gain = _impurity(total, kind) - n_left / n * _impurity(left, kind)
    gain -= (n - n_left) / n * _impurity(total[:, None, None] - left, kind)
    gain[(n_left == 0) | (n_left == n)] = -np.inf
    feature, upto = np.unravel_index(gain.argmax(), gain.shape)
    return float(gain[feature, upto]), int(feature), int(upto), int(n_left[feature, upto])


def _grow(labels: np.ndarray, bins: np.ndarray, setting: TreeSetting, top: int) -> Iterator[tuple[int, int, int, int]]:
    """(node, feature, bin, prediction) of node ``top`` and all below it; a leaf has
    feature -1. ``bins`` has one row per feature."""
    width, waiting = setting.width, [(top, labels, bins)]
    while waiting:
        node, y, x = waiting.pop()
        sizes = np.bincount(y)
        present = np.flatnonzero(sizes)
        gain, feature, upto = 0.0, -1, -1
        if len(present) > 1 and node < 1 << setting.max_depth:
            place = np.zeros(len(sizes), np.int64)
            place[present] = np.arange(len(present)) * width
            start = place[y]
            counts = [np.bincount(start + own, minlength=len(present) * width).reshape(-1, width) for own in x]
            gain, feature, upto, _ = best_split(np.stack(counts, axis=1), setting.impurity)
        if gain <= 0:
            yield node, -1, -1, int(sizes.argmax())
            continue
        yield node, feature, upto, int(sizes.argmax())
        below = x[feature] <= upto
        for child, rows in ((2 * node, np.flatnonzero(below)), (2 * node + 1, np.flatnonzero(~below))):
            waiting.append((child, y[rows], x[:, rows]))


def _nodes_of(bins: np.ndarray, nodes: Nodes) -> np.ndarray:
    """The node that each row has reached in an unfinished tree."""
    at = np.ones(bins.shape[1], np.int64)
    for node in sorted(nodes):  # parents come before their children
        feature, upto, _ = nodes[node]
        if feature >= 0:
            rows = np.flatnonzero(at == node)
            at[rows] = 2 * node + (bins[feature, rows] > upto)
    return at


def fit_trees(rows: DataFrame, features: Sequence[str], settings: Sequence[TreeSetting], n_classes: int,
              task_rows: int = TASK_ROWS) -> list[Nodes]:
    """One tree per setting: its nodes as {number: (feature, bin, prediction)}, where a
    leaf has feature -1.

    ``rows`` has the ``features`` and a ``label`` from 0 to ``n_classes`` - 1.
    """
    binnings = list({id(s.edges): s.edges for s in settings}.values())
    binning = [next(i for i, edges in enumerate(binnings) if edges is s.edges) for s in settings]
    kinds = [np.min_scalar_type(max(2, *(len(own) for own in edges))) for edges in binnings]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[list(features)].to_numpy(float).T
            packed = [np.stack([np.searchsorted(own, values) for own, values in zip(edges, x)]).astype(kind).tobytes()
                      for edges, kind in zip(binnings, kinds)]
            yield pd.DataFrame({"n": [len(batch)], "labels": [batch["label"].to_numpy(np.int32).tobytes()], "bins": [packed]})

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        for batch in batches:
            for labels, packed in zip(batch["labels"], batch["bins"]):
                yield np.frombuffer(labels, np.int32), [
                    np.frombuffer(b, kind).reshape(len(features), -1) for b, kind in zip(packed, kinds)]

    def split(trees: list[Nodes], wanted: list[tuple[int, int]]) -> list:
        """The best split on each feature of the wanted (fit, node)."""
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = {(fit, node): np.zeros((len(features), n_classes * settings[fit].width), np.int64) for fit, node in wanted}
            for labels, bins in unpack(batches):
                for fit in {fit for fit, _ in wanted}:
                    x, width = bins[binning[fit]], settings[fit].width
                    at = _nodes_of(x, trees[fit])
                    for node in (node for other, node in wanted if other == fit):
                        here = np.flatnonzero(at == node)
                        start = labels[here].astype(np.int64) * width
                        for own, values in zip(counts[fit, node], x):
                            own += np.bincount(start + values[here], minlength=len(own))
            for (fit, node), own in counts.items():
                yield pd.DataFrame({"fit": fit, "node": node, "feature": range(len(own)), "counts": [c.tobytes() for c in own]})

        def choose(parts: pd.DataFrame) -> pd.DataFrame:
            fit, node, feature = (int(parts[c].iloc[0]) for c in ("fit", "node", "feature"))
            counts = sum(np.frombuffer(c, np.int64) for c in parts["counts"]).reshape(n_classes, 1, -1)
            sizes = counts.sum(axis=(1, 2))
            gain, _, upto, n_left = best_split(counts[sizes > 0], settings[fit].impurity)
            return pd.DataFrame([(fit, node, feature, upto, gain, int(sizes.argmax()), n_left, int(sizes.sum()) - n_left)],
                                columns=["fit", "node", "feature", "bin", "gain", "prediction", "n_left", "n_right"])

        counted = blocks.mapInPandas(count, "fit int, node long, feature int, counts binary")
        return counted.groupBy("fit", "node", "feature").applyInPandas(choose, SPLIT_SCHEMA).collect()

    def grow(trees: list[Nodes], wanted: set[tuple[int, int]]) -> list:
        """All nodes from the wanted (fit, node) down."""
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for labels, bins in unpack(batches):
                found = []
                for fit in {fit for fit, _ in wanted}:
                    x = bins[binning[fit]]
                    at = _nodes_of(x, trees[fit])
                    for node in np.unique(at).tolist():
                        if (fit, node) in wanted:
                            here = np.flatnonzero(at == node)
                            found.append((fit, node, labels[here].tobytes(), x[:, here].tobytes()))
                yield pd.DataFrame(found, columns=["fit", "node", "labels", "bins"])

        def finish(parts: pd.DataFrame) -> pd.DataFrame:
            fit, node = int(parts["fit"].iloc[0]), int(parts["node"].iloc[0])
            labels = np.frombuffer(b"".join(parts["labels"]), np.int32)
            bins = [np.frombuffer(b, kinds[binning[fit]]).reshape(len(features), -1) for b in parts["bins"]]
            found = _grow(labels, np.concatenate(bins, axis=1), settings[fit], node)
            return pd.DataFrame([(fit, *row) for row in found], columns=["fit", "node", "feature", "bin", "prediction"])

        dealt = blocks.mapInPandas(deal, "fit int, node long, labels binary, bins binary")
        # A number of partitions of its own, as little data can be much work here.
        dealt = dealt.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, "fit", "node")
        return dealt.groupBy("fit", "node").applyInPandas(finish, NODE_SCHEMA).collect()

    blocks = rows.select(*features, "label").mapInPandas(pack, "n long, labels binary, bins array<binary>")
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = blocks.groupBy().sum("n").first()[0]
        if not n:
            raise ValueError("no rows to fit a tree to")
        trees: list[Nodes] = [{} for _ in settings]
        waiting, small = [(fit, 1, n) for fit in range(len(settings))], set()
        while waiting:
            small |= {(fit, node) for fit, node, size in waiting if size <= task_rows}
            large = [(fit, node) for fit, node, size in waiting if size > task_rows]
            best: dict[tuple[int, int], tuple] = {}
            for i in range(0, len(large), NODES_PER_PASS):
                for s in sorted(split(trees, large[i:i + NODES_PER_PASS]), key=lambda s: s.feature):
                    if (s.fit, s.node) not in best or s.gain > best[s.fit, s.node].gain:
                        best[s.fit, s.node] = s
            waiting = []
            for (fit, node), s in best.items():
                if s.gain > 0 and node < 1 << settings[fit].max_depth:
                    trees[fit][node] = (s.feature, s.bin, s.prediction)
                    waiting += [(fit, 2 * node, s.n_left), (fit, 2 * node + 1, s.n_right)]
                else:
                    trees[fit][node] = (-1, -1, s.prediction)
        if small:
            for fit, node, *rest in grow([dict(t) for t in trees], small):
                trees[fit][node] = tuple(rest)
        return trees
    finally:
        blocks.unpersist()
