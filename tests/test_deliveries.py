"""Refreshes of stored keyed tables and the audit of rows that are sent again."""

import duckdb
import pytest

from helpers import recipes, write_tables
from mashtun import jobs
from mashtun.operators.stored import StoredTable
from mashtun.plans import deliveries, keyed_tables
from mashtun.plans.keyed_tables import BY_ABV, BY_STYLE


def in_duckdb(sql, data_dir):
    con = duckdb.connect()
    for name in ("beer_recipes", "recipe_batch"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return sorted(con.sql(sql).fetchall())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_results_equal_their_sql(spark, data_root, scratch_dir, scale):
    data_dir = f"{data_root}/{scale}"
    refreshed = sorted(map(tuple, jobs.refresh_keyed_tables(spark, data_dir, scratch_dir).collect()))
    assert refreshed == in_duckdb(deliveries.REFRESH_KEYED_TABLES_SQL, data_dir)
    assert sorted(map(tuple, jobs.refresh_keyed_tables(spark, data_dir, scratch_dir).collect())) == refreshed
    changes = jobs.batch_changes(spark, data_dir).collect()
    assert sorted(map(tuple, changes)) == in_duckdb(deliveries.BATCH_CHANGES_SQL, data_dir)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_style_statistics_equal_their_sql(spark, data_root, scratch_dir, scale):
    data_dir = f"{data_root}/{scale}"
    wanted = in_duckdb(deliveries.REFRESH_STYLE_STATS_SQL, data_dir)
    found = sorted(map(tuple, jobs.refresh_style_stats(spark, data_dir, scratch_dir).collect()))
    assert [r[:6] for r in found] == [r[:6] for r in wanted]
    assert [r[6] for r in found] == pytest.approx([r[6] for r in wanted], rel=1e-12)


def test_searches_read_the_refreshed_table(spark, scratch_dir):
    data, out = f"{scratch_dir}/data", f"{scratch_dir}/out"
    write_tables(data, beer_recipes=recipes(spark, [{"name": "A", "abv": 5.5}, {"name": "B", "abv": 1.0}]),
                 recipe_batch=recipes(spark, [{"name": "C", "abv": 5.2}, {"name": "D", "abv": 2.0}, {"name": None}]))
    found = lambda: sorted(r["name"] for r in jobs.abv_range(spark, data, out, stored=True).collect())
    assert found() == ["A"]
    counts = {r.table_name: tuple(r)[1:] for r in jobs.refresh_keyed_tables(spark, data, out).collect()}
    assert counts["table_by_abv"] == (1, 2, 0, 1, 2) and counts["table_by_style"] == (2, 2, 0, 0, 4)
    assert found() == ["A", "C"]


def test_steps_change_one_state(spark, scratch_dir):
    table = StoredTable(spark, BY_STYLE, f"{scratch_dir}/t")
    with pytest.raises(ValueError):
        table.read()
    table.load(recipes(spark, [{"name": "A"}, {"name": "B"}]))
    batch = recipes(spark, [{"name": "B", "abv": 9.0}, {"name": "C"}])
    table.upsert(batch)
    once = sorted(table.read().collect())
    table.upsert(batch)
    assert sorted(table.read().collect()) == once and len(once) == 3
    again = StoredTable(spark, BY_STYLE, f"{scratch_dir}/t")
    again.delete(deliveries.F.col("name") == "A", deliveries.F.col("abv") > 8)
    assert [r["name"] for r in again.read().collect()] == ["C"]


def test_a_stopped_change_leaves_the_table(spark, scratch_dir):
    table = StoredTable(spark, BY_ABV, f"{scratch_dir}/t")
    table.load(recipes(spark, [{"name": "A"}]))
    # A version without the marker of a finished write.
    table.read().write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch_dir}/t/000000001")
    assert table.version() == 0
    table.upsert(recipes(spark, [{"name": "B"}]))
    assert table.version() == 1 and table.read().count() == 2


def test_changes_of_nulls_and_repeated_keys(spark):
    old = recipes(spark, [{"name": "A", "ibu": None, "color": 1.0}, {"name": "B"}, {"name": "B", "abv": 7.0}])
    new = recipes(spark, [{"name": "A", "ibu": None, "color": None}, {"name": "B", "abv": 1.0}, {"name": "B", "abv": 7.0}, {"name": "b"}, {"name": None}])
    found = deliveries.batch_changes(old, new, [keyed_tables.BY_STYLE]).collect()
    assert sorted((r.row_id, r["name"], r.changed) for r in found) == [(0, "A", ["color"]), (2, "B", [])]
