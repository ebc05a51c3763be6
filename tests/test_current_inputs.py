"""Results follow the input tables and not how or when they were stored."""

import numpy as np
from helpers import recipes, write_tables
from pyspark.sql import functions as F

from mashtun import jobs
from mashtun.operators import keyed
from mashtun.operators.keyed import KeyedTableSpec
from mashtun.plans import classification, clustering, searches
from mashtun.schema import MEASURES
from mashtun.sources.csv import read_recipes_csv


def points(spark, n, scale=1.0):
    values = [((F.col("id") * (7 + i)) % (11 + i)) * scale for i in range(10)]
    return spark.range(n).select(F.col("id").alias("row_id"), F.array(*[v.cast("double") for v in values]).alias("features"))


def test_fits_do_not_depend_on_the_layout_of_their_input(spark):
    rows = points(spark, 400)
    assert clustering.fit_kmeans(rows, restarts=1) == clustering.fit_kmeans(rows.repartition(7), restarts=1)
    labelled = spark.range(12_000).select(
        F.col("id").alias("row_id"), (F.col("id") % 5).cast("int").alias("label"),
        *[(F.xxhash64("id", F.lit(i)) % 1000 + F.col("id") % 5 * 90).cast("double").alias(m) for i, m in enumerate(MEASURES)])
    trial = classification.Trial(0, "gini", 4, 16)
    fit = lambda df: classification.fit_trial(classification.as_training_rows(df, 5), trial)
    trees = [fit(labelled.repartition(n)) for n in (4, 40)]
    for part in ("prediction", "feature", "threshold", "left", "right"):
        assert np.array_equal(getattr(trees[0], part), getattr(trees[1], part), equal_nan=part == "threshold")
    assert (trees[0].feature >= 0).sum() > 5


def test_replaced_input_gives_new_results(spark, scratch_dir):
    line = lambda scale: points(spark, 50, scale).select("row_id", F.concat_ws(",", F.col("features").cast("array<string>")).alias("line"))
    write_tables(scratch_dir, point_lines=line(1.0), beer_recipes=recipes(spark, [{"abv": 5.5}]))
    first = jobs.kmeans_centers(spark, scratch_dir).collect()
    assert jobs.abv_range(spark, scratch_dir, stored=True).count() == 1
    write_tables(scratch_dir, point_lines=line(3.0), beer_recipes=recipes(spark, [{"abv": 5.5}, {"abv": 5.6}]))
    assert jobs.kmeans_centers(spark, scratch_dir).collect() != first
    assert jobs.abv_range(spark, scratch_dir, stored=True).count() == 2


def test_keyed_table_keeps_empty_text_and_may_be_all_key(spark, scratch_dir):
    spec = KeyedTableSpec("t", ("style", "name"), 2, 2)
    table = keyed.build(recipes(spark, [{"style": ""}, {"style": "Saison"}]), spec)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        keyed.write(table, spec, f"{scratch_dir}/t")
        assert sorted(keyed.read(spark, spec, f"{scratch_dir}/t").collect()) == [("", "Pale Ale"), ("Saison", "Pale Ale")]
        keyed.write(table.filter("style = ''"), spec, f"{scratch_dir}/t")
        assert keyed.read(spark, spec, f"{scratch_dir}/t").collect() == [("", "Pale Ale")]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_range_edges(spark):
    def found(search, column, values):
        rows = searches.run(recipes(spark, [{column: v} for v in values]), search)
        return sorted(r[column] for r in rows.collect())

    assert found(searches.IBU_RANGE, "ibu", [9.99, 10.0, 19.99, 20.0]) == [10.0, 19.99]
    assert found(searches.COLOR_RANGE, "color", [5.99, 6.0, 19.99, 20.0]) == [6.0, 19.99]


def test_clean_file_without_row_numbers(spark, scratch_dir):
    rows = recipes(spark, [{"name": "B", "clustering_id": 2}, {"name": "A"}]).orderBy("row_id").coalesce(1)
    rows.drop("row_id").write.option("header", True).csv(f"{scratch_dir}/clean")
    back = read_recipes_csv(spark, f"{scratch_dir}/clean", numbered=False)
    assert back.columns == rows.columns
    assert [(r.row_id, r.name, r.clustering_id) for r in back.orderBy("row_id").collect()] == [(0, "B", 2), (1, "A", 1)]


def test_later_merges_keep_earlier_ones(spark, scratch_dir):
    row = lambda name, abv: {"style": "Stout", "name": name, "abv": abv}
    data, out = f"{scratch_dir}/data", f"{scratch_dir}/out"

    def merged(*batch):
        write_tables(data, recipe_batch=recipes(spark, list(batch)))
        return {r["name"]: r["abv"] for r in jobs.merge_batch_by_style(spark, data, out).collect()}

    write_tables(data, beer_recipes=recipes(spark, [row("A", 1.0), row("B", 1.0)]))
    assert merged(row("A", 2.0)) == {"A": 2.0, "B": 1.0}
    assert merged(row("B", 3.0), row("C", 3.0)) == {"A": 2.0, "B": 3.0, "C": 3.0}
    assert merged(row("B", 3.0), row("C", 3.0)) == {"A": 2.0, "B": 3.0, "C": 3.0}
    write_tables(data, beer_recipes=recipes(spark, [row("A", 5.0), row("D", 5.0)]))
    assert merged(row("C", 4.0)) == {"A": 5.0, "C": 4.0, "D": 5.0}
