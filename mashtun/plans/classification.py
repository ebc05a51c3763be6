"""Style prediction with a decision tree, tuned over a grid on one holdout.

Rows are the labelled recipes (``cleaning.ml_dataset``). The split is a
hash of each row's id, so it is the same on every run and cluster size:
about 65% of each style trains. Test rows are the other rows whose label and
features match no training row (an anti join), so an unsampled copy of a
training row is in neither set.

A node's split depends only on the
rows reaching it, the impurity and the bins, never on the depth limit. A
tree limited to depth d is therefore the deepest tree of the same impurity
and bins cut at depth d, each cut node predicting its own majority class.
So only one tree per (impurity, bins) is fitted, at the largest depth; the
shallower settings are scored by cutting it, all fifty in one pass over the
test rows. The best setting is chosen on that same holdout, so its accuracy is
a validation accuracy.

The values at which a tree may split are chosen first, from a sample by row-id
hash, and the tree is fitted on the numbers of the bins between them
(``mashtun.operators.trees``). All else in a fit is counting, so the tree is the same
on any number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mashtun.operators import trees
from mashtun.operators.ordinal import number_in_order
from mashtun.operators.sampling import DEFAULT_SEED, DEFAULT_THRESHOLD, hash_sample_flag, subtract_by_value
from mashtun.schema import MEASURES
from mashtun.sources.storage import write_table

IMPURITIES = ("gini", "entropy")
MAX_DEPTHS = (3, 5, 7, 10, 12)
MAX_BINS = (16, 32, 64, 128, 256)
DEFAULT_PARALLELISM = 4
# Training rows from which the bins are made, about.
BIN_SAMPLE_ROWS = 1 << 16
ROWS_PER_TASK = 1 << 15
DEFAULT_FOLDS = 5

SPLIT_TRAIN = "train"
SPLIT_TEST = "test"


@dataclass(frozen=True)
class Trial:
    trial: int
    impurity: str
    max_depth: int
    max_bins: int


def trial_grid(
    impurities: Sequence[str] = IMPURITIES,
    max_depths: Sequence[int] = MAX_DEPTHS,
    max_bins: Sequence[int] = MAX_BINS,
) -> list[Trial]:
    """Settings nested impurity, then depth, then bins; numbered from 1."""
    grid = []
    for imp in impurities:
        for depth in max_depths:
            for bins in max_bins:
                grid.append(Trial(len(grid) + 1, imp, depth, bins))
    return grid


def split(
    labelled: DataFrame, seed: int = DEFAULT_SEED, threshold: str = DEFAULT_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a row-id hash; test excludes rows equal to a training row."""
    flag = hash_sample_flag("row_id", seed, threshold)
    train = labelled.filter(flag)
    test = subtract_by_value(labelled.filter(~flag), train, ["label", *MEASURES])
    return train, test


def split_assignments(labelled: DataFrame, seed: int = DEFAULT_SEED, threshold: str = DEFAULT_THRESHOLD) -> DataFrame:
    """(row_id, split) for every row of either set."""
    train, test = split(labelled, seed, threshold)
    return train.select("row_id", F.lit(SPLIT_TRAIN).alias("split")).unionByName(
        test.select("row_id", F.lit(SPLIT_TEST).alias("split"))
    )


def class_count(styles: DataFrame) -> int:
    """Number of classes: one past the largest style label."""
    top = styles.agg(F.max("label")).first()[0]
    return 0 if top is None else int(top) + 1


def as_training_rows(labelled: DataFrame, n_classes: int) -> DataFrame:
    """Mark the label as nominal with ``n_classes`` values, so the tree knows
    every class even when some are absent from the sample (and beyond the 100 it
    would otherwise infer)."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": "label"}}
    label = F.col("label").cast("double").alias("label", metadata=meta)
    return labelled.select("row_id", *MEASURES, label)


def in_tasks(train: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Training rows in partitions of about ``rows``, or more if there would be more
    partitions than task slots. Every task of a fit sums up and sends counts for
    all classes and bins, however few rows it has."""
    slots = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(min(math.ceil(train.count() / rows) or 1, slots))


def bin_sample(train: DataFrame, n: int = BIN_SAMPLE_ROWS) -> np.ndarray:
    """Measures of about ``n`` training rows (all of fewer), chosen by a hash of
    their row_id and sorted one by one."""
    share = min(1.0, n / max(train.count(), 1))
    chosen = F.pmod(F.xxhash64("row_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    return np.sort(train.filter(chosen).select(*MEASURES).toPandas().to_numpy(float), axis=0)


def bin_edges(values: np.ndarray, bins: int) -> list[float]:
    """Upper limits of all but the last of at most ``bins`` bins of sorted values.

    Each bin has a fair share of the values, so that none is missing where Spark
    looks for split points in a sample of its own. All different values get a bin
    if they are few and none is too rare.
    """
    distinct, counts = np.unique(values, return_counts=True)
    upto = np.cumsum(counts)
    for share in (len(values) / (4 * bins), len(values) / bins):
        edges, last = [], 0
        while (i := int(np.searchsorted(upto, last + share))) < len(distinct) - 1 and len(values) - upto[i] >= share / 2:
            edges.append(float(distinct[i]))
            last = upto[i]
        if len(edges) < bins:
            break
    return edges


@dataclass(frozen=True)
class StyleTree:
    """A fitted tree as arrays over its nodes, the root first. A row goes to ``left``
    if its ``feature`` is at most ``threshold``; a leaf has feature -1."""

    prediction: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray

    COLUMNS = "node INT, prediction INT, feature INT, threshold DOUBLE, left INT, right INT"

    def children(self, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The next node of each row of ``x``; leaves stay."""
        inner = self.feature[node] >= 0
        values = x[np.arange(len(x)), np.where(inner, self.feature[node], 0)]
        return np.where(inner, np.where(values <= self.threshold[node], self.left[node], self.right[node]), node)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x``."""
        node = np.zeros(len(x), np.int64)
        while len(node) and (self.feature[node] >= 0).any():
            node = self.children(node, x)
        return node

    def cut(self, depth: int) -> StyleTree:
        """The tree that a depth limit would have given."""
        feature, level = self.feature.copy(), [0]
        for _ in range(depth):
            level = [child for n in level if feature[n] >= 0 for child in (self.left[n], self.right[n])]
        feature[level] = -1
        return StyleTree(self.prediction, feature, self.threshold, self.left, self.right)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the tree as a table, replacing what is at ``path``."""
        arrays = (self.prediction, self.feature, self.threshold, self.left, self.right)
        rows = [(i, *row) for i, row in enumerate(zip(*(a.tolist() for a in arrays)))]
        write_table(spark.createDataFrame(rows, self.COLUMNS).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StyleTree:
        table = spark.read.schema(cls.COLUMNS).parquet(path).toPandas().sort_values("node")
        return cls(*(table[c].to_numpy() for c in ("prediction", "feature", "threshold", "left", "right")))


def fit_trees(train: DataFrame, trials: Sequence[Trial]) -> list[StyleTree]:
    """One tree per trial, all from the same passes over the training rows."""
    sample = bin_sample(train)
    edges = {bins: [bin_edges(values, bins) for values in sample.T] for bins in {t.max_bins for t in trials}}
    settings = [trees.TreeSetting(t.impurity, t.max_depth, edges[t.max_bins]) for t in trials]
    n_classes = train.schema["label"].metadata["ml_attr"]["num_vals"]
    found = trees.fit_trees(train, MEASURES, settings, n_classes)
    return [read_tree(nodes, s.edges) for nodes, s in zip(found, settings)]


def fit_trial(train: DataFrame, t: Trial) -> StyleTree:
    """Fit one tree."""
    return fit_trees(train, [t])[0]


def fit_trials(train: DataFrame, trials: Sequence[Trial]) -> dict[int, StyleTree]:
    """Fit one tree per trial, each to its own depth."""
    return {t.trial: tree for t, tree in zip(trials, fit_trees(train, trials))}


def read_tree(nodes: trees.Nodes, edges: Sequence[Sequence[float]]) -> StyleTree:
    """A tree fitted on bin numbers, over the measures themselves. Two leaves that
    predict the same class become one."""
    nodes = dict(nodes)
    for n in sorted(nodes, reverse=True):
        feature, _, prediction = nodes[n]
        if feature >= 0 and nodes[2 * n][0] < 0 and nodes[2 * n + 1][0] < 0 and nodes[2 * n][2] == nodes[2 * n + 1][2]:
            nodes[n] = (-1, -1, prediction)
            del nodes[2 * n], nodes[2 * n + 1]
    numbers = sorted(nodes)
    place = {n: i for i, n in enumerate(numbers)}
    feature, upto, prediction = (np.array(column) for column in zip(*(nodes[n] for n in numbers)))
    return StyleTree(
        prediction, feature,
        np.array([edges[f][b] if f >= 0 else np.nan for f, b in zip(feature, upto)]),
        np.array([place.get(2 * n, 0) for n in numbers]),
        np.array([place.get(2 * n + 1, 0) for n in numbers]),
    )


def fit_grid(train: DataFrame, trials: Sequence[Trial]) -> dict[tuple[str, int], StyleTree]:
    """One tree per (impurity, bins), at the largest depth any trial asks for."""
    deepest: dict[tuple[str, int], int] = {}
    for t in trials:
        deepest[(t.impurity, t.max_bins)] = max(deepest.get((t.impurity, t.max_bins), 0), t.max_depth)
    groups = [Trial(0, imp, depth, bins) for (imp, bins), depth in deepest.items()]
    return dict(zip(deepest, fit_trees(train, groups)))


def _hit_counter(groups: Sequence[tuple[StyleTree, Sequence[tuple[int, int]]]]):
    """mapInPandas function: per task, how many rows each trial predicts right.

    ``groups`` is [(tree, [(trial number, depth), ...]), ...]. Each tree is walked
    level by level for the whole Arrow batch at once; the prediction of the node
    reached at depth d is the cut tree's prediction.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {t: 0.0 for _, trials in groups for t, _ in trials}
        n_rows = 0
        for batch in batches:
            x, y = batch[list(MEASURES)].to_numpy(float), batch["label"].to_numpy(float)
            n_rows += len(y)
            for tree, trials in groups:
                node = np.zeros(len(y), np.int64)
                for depth in range(max(d for _, d in trials) + 1):
                    for t in (t for t, d in trials if d == depth):
                        totals[t] += float(np.count_nonzero(tree.prediction[node] == y))
                    node = tree.children(node, x)
        yield pd.DataFrame({"trial": list(totals), "hits": list(totals.values()), "n": [n_rows] * len(totals)})

    return count


def score_trials(spark: SparkSession, test: DataFrame, trials: Sequence[Trial], trees: dict[tuple[str, int], StyleTree]) -> DataFrame:
    """(trial, impurity, max_depth, max_bins, accuracy, error) for every trial,
    from one pass over the test rows. Percentages; null with no test rows.

    ``test`` needs the feature columns and ``label``. Each task returns one
    row per trial (its hit count), so only 50 rows per task leave the
    executors; the trees shipped to the tasks are bounded by the depth limit.
    """
    groups = [(tree, [(t.trial, t.max_depth) for t in trials if (t.impurity, t.max_bins) == key]) for key, tree in trees.items()]
    partial = test.select(*MEASURES, "label").mapInPandas(_hit_counter(groups), "trial INT, hits DOUBLE, n BIGINT")
    sums = {r.trial: (r.hits, r.n) for r in partial.groupBy("trial").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect()}
    out = []
    for t in trials:
        hits, n = sums.get(t.trial, (0.0, 0))
        acc = hits / n * 100.0 if n else None
        out.append((t.trial, t.impurity, t.max_depth, t.max_bins, acc, None if acc is None else 100.0 - acc))
    schema = "trial INT, impurity STRING, max_depth INT, max_bins INT, accuracy DOUBLE, error DOUBLE"
    return spark.createDataFrame(out, schema)


def best_trial(grid: DataFrame) -> DataFrame:
    """The trial with the highest accuracy; a tie goes to the smallest trial."""
    return grid.orderBy(F.desc_nulls_last("accuracy"), F.asc("trial")).limit(1)


def in_folds(labelled: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Labelled rows with their ``fold``, from 1.

    Rows with equal label and measures share a fold. Such recipes are numbered in an
    order that keeps each label together and dealt to the folds in turn, so the folds
    get equally many of each label, to one recipe.
    """
    recipes = labelled.select("label", *MEASURES).distinct()
    numbered = number_in_order(recipes, ["label", F.xxhash64(*MEASURES), *MEASURES], "number")
    fold = (F.col("number") % folds + 1).cast("int").alias("fold")
    return labelled.join(numbered.select("label", *MEASURES, fold), ["label", *MEASURES])


def cross_validate(labelled: DataFrame, trial: Trial, n_classes: int, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """(row_id, label, fold, prediction): each row as predicted by a tree that was
    fitted with one setting on the other folds."""
    rows = in_folds(labelled, folds).select("row_id", *MEASURES, "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)

    def fit(fold: int) -> StyleTree:
        return fit_trial(in_tasks(as_training_rows(rows.filter(F.col("fold") != fold), n_classes)), trial)

    try:
        with ThreadPoolExecutor(max_workers=DEFAULT_PARALLELISM) as pool:
            fitted = list(pool.map(fit, range(1, folds + 1)))
    finally:
        rows.unpersist()

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, found = batch[list(MEASURES)].to_numpy(float), np.zeros(len(batch), np.int32)
            for fold, tree in enumerate(fitted, 1):
                own = np.flatnonzero(batch["fold"] == fold)
                found[own] = tree.prediction[tree.leaves(x[own])]
            yield batch[["row_id", "label", "fold"]].assign(prediction=found)

    return rows.mapInPandas(predict, "row_id long, label int, fold int, prediction int")


def with_leaves(rows: DataFrame, tree: StyleTree, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of every row, its ``leaf`` and the ``prediction`` there;
    both are null where a measure is."""
    columns = list(dict.fromkeys([*keep, *MEASURES]))
    rows = rows.select(*columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in keep)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[list(MEASURES)].to_numpy(float)
            leaf = tree.leaves(x)
            known = ~batch[list(MEASURES)].isna().any(axis=1).to_numpy()
            yield batch[list(keep)].assign(
                leaf=pd.array(leaf, "Int32").copy(), prediction=pd.array(tree.prediction[leaf], "Int32")
            ).assign(**{c: lambda df, c=c: df[c].where(known) for c in ("leaf", "prediction")})

    return rows.mapInPandas(find, f"{fields}, leaf INT, prediction INT")


def predictions(test: DataFrame, tree: StyleTree) -> DataFrame:
    """(row_id, label, prediction) for every test row."""
    return with_leaves(test.withColumn("label", F.col("label").cast("int")), tree, ["row_id", "label"]).drop("leaf")


def predict_styles(recipes: DataFrame, tree: StyleTree, styles: DataFrame) -> DataFrame:
    """(row_id, style, predicted_style): the style as given and the one the tree
    predicts from the measures, or null where one of these is null."""
    names = F.broadcast(styles.select(F.col("label").alias("prediction"), F.col("style").alias("predicted_style")))  # one row per class
    return with_leaves(recipes, tree, ["row_id", "style"]).join(names, "prediction", "left").select("row_id", "style", "predicted_style")


def rules(train: DataFrame, tree: StyleTree, styles: DataFrame) -> DataFrame:
    """The leaves of a tree as rules: a recipe with every measure above ``lower``
    and at most ``upper`` (null: no limit) is of ``style``; ``n_right`` of
    ``n_train`` training rows under the rule were."""
    found, waiting = [], [(0, [None] * len(MEASURES), [None] * len(MEASURES))]
    while waiting:
        node, lower, upper = waiting.pop()
        axis, value = int(tree.feature[node]), float(tree.threshold[node])
        if axis < 0:
            found.append((node, len(found), int(tree.prediction[node]), lower, upper))
            continue
        waiting.append((int(tree.left[node]), lower, [value if i == axis else u for i, u in enumerate(upper)]))
        waiting.append((int(tree.right[node]), [value if i == axis else l for i, l in enumerate(lower)], upper))
    schema = "leaf INT, rule INT, label INT, lower ARRAY<DOUBLE>, upper ARRAY<DOUBLE>"
    limits = train.sparkSession.createDataFrame(found, schema)
    counts = with_leaves(train, tree, ["label"]).groupBy("leaf").agg(
        F.count("*").alias("n_train"), F.count_if(F.col("label") == F.col("prediction")).alias("n_right"))
    return counts.join(limits, "leaf").join(styles.select("label", "style"), "label", "left").select(
        "rule", "label", "style", "lower", "upper", "n_train", "n_right")


TREE_SPLIT_SQL = f"""
WITH labelled AS (
  SELECT r.row_id, {', '.join('r.' + c for c in MEASURES)}, s.label
  FROM beer_recipes r JOIN style_codes s ON r.style = s.style
  WHERE {' AND '.join(f'r.{c} IS NOT NULL' for c in MEASURES)}
), flagged AS (
  SELECT *, substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 4) < 'a666' AS is_train FROM labelled
)
SELECT row_id, 'train' AS split FROM flagged WHERE is_train
UNION ALL
SELECT f.row_id, 'test' AS split FROM flagged f
WHERE NOT f.is_train AND NOT EXISTS (
  SELECT 1 FROM flagged t WHERE t.is_train AND t.label = f.label AND
  {' AND '.join(f't.{c} = f.{c}' for c in MEASURES)}
)
"""
