"""Statistics that follow the changes of a stored table."""

import random

import pytest

from helpers import recipes
from mashtun.operators.statistics import SummarizedTable, summarize_groups
from mashtun.plans.keyed_tables import BY_STYLE
from pyspark.sql import functions as F

MEASURES = ("abv", "ibu")


def kept(table):
    return {(r.measure, r.style): (r.n_rows, r.min_value, r.max_value, r.avg_value) for r in table.statistics().collect()}


def afresh(table):
    rows = summarize_groups(table.read(), "style", MEASURES).collect()
    return {(r.measure, r.style): (r.n_rows, r.least, r.most, r["mean"] if r["mean"] is None else pytest.approx(r["mean"], nan_ok=True)) for r in rows}


def some_recipes(spark, seed, n):
    rng = random.Random(seed)
    return recipes(spark, [
        {"name": f"n{rng.randrange(12)}", "style": rng.choice(["A", "a", "B ", "B"]), "abv": rng.choice([None, 0.1, 0.2, 5.55, 9.0]),
         "ibu": rng.choice([None, 1e300, 3.3, 40.0])} for _ in range(n)])


def test_statistics_equal_a_full_recomputation_after_each_change(spark, scratch_dir):
    table = SummarizedTable(spark, BY_STYLE, f"{scratch_dir}/t", "style", MEASURES)
    table.load(some_recipes(spark, 1, 60))
    assert kept(table) == afresh(table)
    for seed in (2, 3):
        batch = some_recipes(spark, seed, 12)
        table.upsert(batch)
        once = kept(table)
        assert once == afresh(table)
        table.upsert(batch)
        assert kept(table) == once
        table.delete(F.col("abv") > 8, F.col("name") == f"n{seed}")
        assert kept(table) == afresh(table)
    table.delete(F.col("style") == "A")
    assert kept(table) == afresh(table) and ("abv", "A") not in kept(table)


def test_a_replaced_extreme_leaves_no_trace(spark, scratch_dir):
    table = SummarizedTable(spark, BY_STYLE, f"{scratch_dir}/t", "style", MEASURES)
    table.load(recipes(spark, [{"name": "x", "abv": 1.0}, {"name": "y", "abv": 5.0}, {"name": "z", "abv": 9.0}]))
    table.upsert(recipes(spark, [{"name": "x", "abv": 6.0}, {"name": "z", "abv": None}]))
    assert kept(table)["abv", "Saison"] == (3, 5.0, 6.0, 5.5)


def test_changes_made_elsewhere_are_noticed(spark, scratch_dir):
    table = SummarizedTable(spark, BY_STYLE, f"{scratch_dir}/t", "style", MEASURES)
    table.load(recipes(spark, [{"name": "x", "abv": 1.0}]))
    super(SummarizedTable, table).upsert(recipes(spark, [{"name": "y", "abv": 3.0}]))
    assert kept(table)["abv", "Saison"] == (2, 1.0, 3.0, 2.0)
    with pytest.raises(ValueError):
        SummarizedTable(spark, BY_STYLE, f"{scratch_dir}/t", "abv", MEASURES)
