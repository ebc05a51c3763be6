import pytest
from pyspark.sql import functions as F

from helpers import recipes
from mashtun.operators import keyed
from mashtun.operators.keyed import KeyedTableError, KeyedTableSpec
from mashtun.plans import keyed_tables, searches


def test_last_row_wins(spark):
    df = recipes(spark, [dict(name="Witty", style="Witbier", abv=6.0), dict(name="Witty", style="Witbier", abv=4.0)])
    out = keyed.build(df, keyed_tables.BY_STYLE).collect()
    assert len(out) == 1 and out[0].abv == 4.0


def test_overwritten_name_is_not_found_by_prefix(spark):
    df = recipes(spark, [dict(name="Summer A"), dict(name="Winter B")])
    assert searches.name_prefix(df, "Summer").count() == 0
    assert searches.name_prefix(df, "Winter").count() == 1


def test_prefix_is_case_sensitive(spark):
    df = recipes(spark, [dict(name="Summer Ale", abv=1.0), dict(name="summer ale", abv=2.0), dict(name="Late Summer", abv=3.0)])
    assert [r.name for r in searches.name_prefix(df, "Summer").collect()] == ["Summer Ale"]


def test_null_keys_are_skipped_and_other_columns_may_be_null(spark):
    df = recipes(spark, [dict(name=None), dict(name="A", abv=None), dict(name="A", abv=None, brew_method="BIAB")])
    out = keyed.build(df, keyed_tables.CUSTOM_EXAMPLE).collect()
    assert len(out) == 2
    assert all(r.abv is None for r in out)


@pytest.mark.parametrize("n_key,n_partition", [(4, 1), (1, 2), (0, 0), (1, 0)])
def test_invalid_key_lengths_rejected(n_key, n_partition):
    with pytest.raises(KeyedTableError):
        KeyedTableSpec("t", ("style", "name", "abv"), n_key, n_partition).validate()


def test_unknown_or_repeated_columns_rejected():
    with pytest.raises(KeyedTableError):
        KeyedTableSpec("t", ("style", "nope"), 1, 1).validate(["style", "name"])
    with pytest.raises(KeyedTableError):
        KeyedTableSpec("t", ("style", "style"), 1, 1).validate()


def test_deletes_boundaries(spark):
    df = recipes(
        spark,
        [dict(name="a1", abv=2.0), dict(name="a2", abv=1.0, clustering_id=4), dict(name="a3", abv=2.01)],
    )
    kept = searches.run(df, searches.ABV_DELETE_LOW)
    assert sorted(r.name for r in kept.collect()) == ["a2", "a3"]
    df = recipes(spark, [dict(name="i1", ibu=150.0), dict(name="i2", ibu=1.0), dict(name="i3", ibu=0.99)])
    assert [r.name for r in searches.run(df, searches.IBU_DELETE_HIGH).collect()] == ["i2"]
    df = recipes(spark, [dict(name="c1", color=2.0), dict(name="c2", color=1.99)])
    assert [r.name for r in searches.run(df, searches.COLOR_DELETE_LOW).collect()] == ["c1"]
    df = recipes(spark, [dict(name="g1", boil_gravity=100.0), dict(name="g2", boil_gravity=3.0), dict(name="g3", boil_gravity=2.9)])
    assert [r.name for r in searches.run(df, searches.GRAVITY_DELETE_LOW).collect()] == ["g2"]


def test_delete_is_idempotent(spark):
    df = recipes(spark, [dict(name=f"n{i}", abv=float(i)) for i in range(6)])
    once = searches.after_deletes(keyed.build(df, keyed_tables.BY_ABV), searches.ABV_DELETES)
    twice = searches.after_deletes(once, searches.ABV_DELETES)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_band_counts_cover_all_rows(spark):
    colors = [1.0, 2.0, 2.5, 3.0, 5.0, 8.0, 11.0, 14.0, 17.0, 19.0, 23.0, 29.0, 39.0, 40.0, 200.0]
    df = recipes(spark, [dict(name=f"n{i}", color=c) for i, c in enumerate(colors)])
    counts = {r.band: r.n_rows for r in searches.run(df, searches.COLOR_BAND_COUNTS).collect()}
    assert len(counts) == 12 and sum(counts.values()) == len(colors) - 1
    assert counts["Pale Straw"] == 2 and counts["Black"] == 2 and counts["Straw"] == 1


def test_merge_prefers_batch_and_is_idempotent(spark):
    base = recipes(spark, [dict(name="A", abv=5.0), dict(name="B", abv=6.0)])
    batch = recipes(spark, [dict(name="A", abv=7.0), dict(name="A", abv=8.0), dict(name="C", abv=4.0)])
    batch = batch.withColumn("row_id", F.col("row_id") - 100)  # batch rows are later whatever their ids
    table = keyed.build(base, keyed_tables.BY_STYLE)
    merged = keyed.merge(table, batch, keyed_tables.BY_STYLE)
    assert {r.name: r.abv for r in merged.collect()} == {"A": 8.0, "B": 6.0, "C": 4.0}
    again = keyed.merge(merged, batch, keyed_tables.BY_STYLE)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_write_and_read_round_trip_with_odd_partition_values(spark, scratch_dir):
    df = recipes(spark, [dict(name="A", style="Witbier "), dict(name="B", style="witbier"), dict(name="C", style="123")])
    table = keyed.build(df, keyed_tables.BY_STYLE)
    path = f"{scratch_dir}/by_style"
    keyed.write(table, keyed_tables.BY_STYLE, path)
    back = keyed.read(spark, keyed_tables.BY_STYLE, path)
    assert back.columns == list(keyed_tables.BY_STYLE.columns)
    assert sorted(back.collect()) == sorted(table.collect())


def test_stored_search_equals_recomputed(spark, data_root, scratch_dir):
    from mashtun import jobs

    def rounded(rows):
        # sums may add in another order; compare to 9 decimals
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)

    data_dir = f"{data_root}/odd"
    for job in (jobs.abv_range, jobs.ibu_summary, jobs.color_black, jobs.gravity_band_counts):
        fresh = job(spark, data_dir).collect()
        served = job(spark, data_dir, out_dir=scratch_dir, stored=True).collect()
        assert rounded(served) == rounded(fresh)


def test_merge_shuffles_the_stored_rows_once(spark, scratch_dir):
    spec = keyed_tables.BY_STYLE
    names = [f"n{i % 40}" for i in range(200)]
    keyed.write(keyed.build(recipes(spark, [dict(name=n) for n in names]), spec), spec, f"{scratch_dir}/stored")
    merged = keyed.merge(keyed.read(spark, spec, f"{scratch_dir}/stored"), recipes(spark, [dict(name="n3"), dict(name="new")]), spec)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and plan.count("Exchange hashpartitioning") == 1  # the latter for the batch
    keyed.write(merged, spec, f"{scratch_dir}/merged", already_clustered=True)
    rows = keyed.read(spark, spec, f"{scratch_dir}/merged").select("style", "name", F.input_file_name().alias("file"))
    ranges = sorted(tuple(r) for r in rows.groupBy("file").agg(F.min("name"), F.max("name")).select("min(name)", "max(name)").collect())
    assert rows.count() == 41 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
