import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from mashtun import jobs
from mashtun.operators import trees
from mashtun.plans import classification as cl
from mashtun.schema import MEASURES
from mashtun.sources import tables

SMALL_GRID = cl.trial_grid(max_depths=(2, 4, 6), max_bins=(16, 32))


@pytest.fixture(scope="module")
def split_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    n_classes = cl.class_count(tables.style_codes(spark, data_dir))
    train, test = cl.split(jobs._labelled(spark, data_dir))
    return cl.as_training_rows(train, n_classes).cache(), cl.as_training_rows(test, n_classes).cache(), n_classes


def test_cut_trees_score_like_separately_fitted_trees(spark, split_rows):
    train, test, _ = split_rows
    grid = {r.trial: r.accuracy for r in cl.score_trials(spark, test, SMALL_GRID, cl.fit_grid(train, SMALL_GRID)).collect()}
    for t, model in cl.fit_trials(train, SMALL_GRID).items():
        pred = cl.predictions(test, model)
        acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")) * 100.0).first()[0]
        assert grid[t] == acc


def test_all_style_labels_are_classes(spark, split_rows):
    train, test, n_classes = split_rows
    assert n_classes == 148
    assert train.schema["label"].metadata["ml_attr"]["num_vals"] == 148
    tree = cl.fit_trial(train, cl.Trial(1, "gini", 3, 16))
    labels = {r.prediction for r in cl.predictions(test, tree).collect()}
    assert labels <= set(range(148))


def test_split_is_disjoint_by_value(spark, split_rows):
    train, test, _ = split_rows
    assert train.join(test, ["label", "size", "og", "fg", "abv", "ibu", "color", "boil_size", "boil_time",
                             "boil_gravity", "efficiency"]).count() == 0


def test_best_trial_tie_goes_to_first(spark):
    grid = spark.createDataFrame(
        [(1, "gini", 3, 16, 50.0, 50.0), (2, "gini", 3, 32, 70.0, 30.0), (3, "gini", 3, 64, 70.0, 30.0)],
        "trial INT, impurity STRING, max_depth INT, max_bins INT, accuracy DOUBLE, error DOUBLE",
    )
    assert cl.best_trial(grid).first().trial == 2


def test_grid_order_and_numbering():
    grid = cl.trial_grid()
    assert len(grid) == 50
    assert (grid[0].impurity, grid[0].max_depth, grid[0].max_bins) == ("gini", 3, 16)
    assert (grid[5].max_depth, grid[5].max_bins) == (5, 16)
    assert (grid[25].impurity, grid[49].max_depth, grid[49].max_bins) == ("entropy", 12, 256)


def test_full_grid_beats_majority_and_predictions_match_best(spark, data_root, split_rows):
    data_dir = f"{data_root}/sf0.001"
    train, test, _ = split_rows
    top = train.groupBy("label").count().orderBy(F.desc("count"), "label").first().label
    majority = test.agg(F.avg((F.col("label") == top).cast("double")) * 100.0).first()[0]
    grid = jobs.tree_grid(spark, data_dir).collect()
    # Shallow trees generalise; depth-12 entropy trees overfit this small
    # sample and may fall below the majority baseline, as fitted by Spark.
    assert len(grid) == 50 and all(r.accuracy >= majority - 1 for r in grid if r.max_depth <= 7)
    assert all(abs(r.accuracy + r.error - 100.0) < 1e-9 for r in grid)
    best = jobs.tree_best(spark, data_dir).first()
    assert best.accuracy == max(r.accuracy for r in grid)
    pred = jobs.tree_predictions(spark, data_dir)
    share = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")) * 100.0).first()[0]
    assert share == best.accuracy
    assert pred.count() == test.count()


def test_accuracy_is_close_to_trees_that_spark_splits_itself(spark, split_rows):
    train, test, _ = split_rows
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    for trial in SMALL_GRID[::4]:
        own = cl.predictions(test, cl.fit_trial(train, trial))
        tree = DecisionTreeClassifier(impurity=trial.impurity, maxDepth=trial.max_depth, maxBins=trial.max_bins, seed=1)
        other = tree.fit(vectors.transform(train)).transform(vectors.transform(test))
        share = lambda df: df.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")) * 100.0).first()[0]
        assert abs(share(own) - share(other)) < 5


def test_bins():
    assert cl.bin_edges(np.array([1.0, 1, 2, 2, 3, 3]), 16) == [1.0, 2.0]
    assert cl.bin_edges(np.array([5.0] * 9), 16) == [] and cl.bin_edges(np.array([]), 16) == []
    for bins in (16, 64, 256):
        values = np.sort(np.r_[np.random.default_rng(bins).lognormal(size=9000), np.ones(3000)])
        edges = cl.bin_edges(values, bins)
        sizes = np.bincount(np.searchsorted(edges, values), minlength=len(edges) + 1)
        assert bins / 2 < len(edges) < bins and sizes.min() >= len(values) / bins / 8


def test_batch_predictions_and_rules_use_the_stored_tree(spark, data_root, scratch_dir, monkeypatch):
    data_dir = f"{data_root}/sf0.001"
    predicted = jobs.tree_predictions(spark, data_dir, scratch_dir).collect()
    monkeypatch.setattr(jobs, "_tree_search", None)  # from here on the tree is loaded
    names = {r.label: r["style"] for r in tables.style_codes(spark, data_dir).collect()}
    recipes = {r.row_id: r for r in tables.beer_recipes(spark, data_dir).collect()}
    measures = lambda r: tuple(r[m] for m in MEASURES)
    known = {measures(recipes[r.row_id]): r.prediction for r in predicted}

    batch = {r.row_id: r for r in tables.recipe_batch(spark, data_dir).collect()}
    found = jobs.predict_batch_styles(spark, data_dir, scratch_dir).collect()
    assert sorted(r.row_id for r in found) == sorted(batch)
    shared = 0
    for r in found:
        here = measures(batch[r.row_id])
        assert r["style"] == batch[r.row_id]["style"] and (r.predicted_style is None) == (None in here)
        if here in known:
            shared += 1
            assert r.predicted_style == names[known[here]]
    assert shared

    rules = jobs.tree_rules(spark, data_dir, scratch_dir).collect()
    splits = {r.row_id for r in jobs.tree_split(spark, data_dir).filter("split = 'train'").collect()}
    assert sum(r.n_train for r in rules) == len(splits) and all(0 < r.n_right <= r.n_train for r in rules)
    for here, label in list(known.items())[:200]:
        under = [r for r in rules if all((l is None or x > l) and (u is None or x <= u) for x, l, u in zip(here, r.lower, r.upper))]
        assert [(r.label, r["style"]) for r in under] == [(label, names[label])]


def test_cross_validation(spark, data_root):
    labelled = jobs._labelled(spark, f"{data_root}/sf0.001")
    rows = {r.row_id: r for r in labelled.collect()}
    found = cl.cross_validate(labelled, cl.Trial(1, "gini", 5, 32), 148).collect()
    assert sorted(r.row_id for r in found) == sorted(rows) and {r.fold for r in found} == {1, 2, 3, 4, 5}
    folds, predicted = {}, {}
    for r in found:
        here = tuple(rows[r.row_id][m] for m in MEASURES)
        assert r.label == rows[r.row_id].label
        assert folds.setdefault((r.label, here), r.fold) == r.fold
        assert predicted.setdefault((r.fold, here), r.prediction) == r.prediction
    for label in {label for label, _ in folds}:
        sizes = np.bincount([fold for (other, _), fold in folds.items() if other == label], minlength=6)[1:]
        assert sizes.max() - sizes.min() <= 1
    again = {r.row_id: r.fold for r in cl.in_folds(labelled.repartition(7)).collect()}
    assert again == {r.row_id: r.fold for r in found}
    labels = [r.label for r in found]
    majority = max(labels.count(label) for label in set(labels))
    assert sum(r.label == r.prediction for r in found) >= majority - len(found) / 100


def test_fits_have_no_more_tasks_than_slots(spark, split_rows):
    train, _, _ = split_rows
    assert cl.in_tasks(train, rows=10).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert cl.in_tasks(train, rows=1 << 30).rdd.getNumPartitions() == 1


def test_trees_do_not_depend_on_what_one_task_may_grow(spark):
    # Measures, and labels that follow two of them for the most part, made up for the test.
    draw = np.random.default_rng(3)
    x = draw.integers(0, 12, (3000, 3))
    y = np.where(draw.random(3000) < 0.8, x[:, 0] // 4 + 3 * (x[:, 2] > 5), draw.integers(0, 6, 3000))
    rows = spark.createDataFrame([(*map(float, own), int(label)) for own, label in zip(x, y)], "a double, b double, c double, label int")
    edges = [[float(i) for i in range(11)]] * 3
    settings = [trees.TreeSetting("gini", 6, edges), trees.TreeSetting("entropy", 4, edges)]
    whole = trees.fit_trees(rows, "abc", settings, 6)
    assert whole == trees.fit_trees(rows.repartition(5), "abc", settings, 6, task_rows=200)
    assert whole == trees.fit_trees(rows, "abc", settings, 6, task_rows=1)

    features = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    for found, s in zip(whole, settings):
        model = DecisionTreeClassifier(impurity=s.impurity, maxDepth=s.max_depth, seed=1).fit(features)
        tree = cl.read_tree(found, edges)
        assert len(tree.feature) == model.numNodes
        expected = [r.prediction for r in model.transform(features).select("prediction").collect()]
        assert tree.prediction[tree.leaves(x.astype(float))].tolist() == expected
