"""Each job against its SQL statement, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from mashtun import jobs
from mashtun.plans import analytics, classification, cleaning, keyed_tables, searches
from mashtun.sources import points

TABLES = ("beer_recipes", "recipe_batch", "recipe_raw", "point_lines", "style_codes", "color_names")

ORACLES = {
    "max_abv_per_style": (jobs.max_abv_per_style, analytics.MAX_ABV_PER_STYLE_SQL),
    "modal_color_recipes": (jobs.modal_color_recipes, analytics.MODAL_COLOR_RECIPES_SQL),
    "style_color_stats": (jobs.style_color_stats, analytics.STYLE_COLOR_STATS_SQL),
    "style_color_stats_all": (jobs.style_color_stats_all, analytics.STYLE_COLOR_STATS_ALL_SQL),
    "method_attenuation": (jobs.method_attenuation, analytics.METHOD_ATTENUATION_SQL),
    "method_attenuation_all": (jobs.method_attenuation_all, analytics.METHOD_ATTENUATION_ALL_SQL),
    "top_double_malt_method": (jobs.top_double_malt_method, analytics.TOP_DOUBLE_MALT_METHOD_SQL),
    "double_malt_method_counts": (jobs.double_malt_method_counts, analytics.DOUBLE_MALT_METHOD_COUNTS_SQL),
    "closest_styles_by_abv": (jobs.closest_styles_by_abv, analytics.CLOSEST_STYLES_BY_ABV_SQL),
    "style_profile": (jobs.style_profile, analytics.STYLE_PROFILE_SQL),
    "style_method_counts": (jobs.style_method_counts, analytics.STYLE_METHOD_COUNTS_SQL),
    "color_name_counts": (jobs.color_name_counts, analytics.COLOR_NAME_COUNTS_SQL),
    "style_strength_profile": (jobs.style_strength_profile, analytics.STYLE_STRENGTH_PROFILE_SQL),
    "method_color_profile": (jobs.method_color_profile, analytics.METHOD_COLOR_PROFILE_SQL),
    "clean_recipes": (jobs.clean_recipes, cleaning.CLEAN_RECIPES_SQL),
    "clean_rejects": (jobs.clean_rejects, cleaning.CLEAN_REJECTS_SQL),
    "ml_dataset": (jobs.ml_dataset, cleaning.ML_DATASET_SQL),
    "export_to_keyed_tables": (jobs.export_to_keyed_tables, cleaning.EXPORT_TO_KEYED_TABLES_SQL),
    "build_keyed_tables": (jobs.build_keyed_tables, keyed_tables.BUILD_KEYED_TABLES_SQL),
    "parse_points": (jobs.parse_points_job, points.PARSE_POINTS_SQL),
    "tree_split": (jobs.tree_split, classification.TREE_SPLIT_SQL),
    "merge_batch_by_style": (jobs.merge_batch_by_style, keyed_tables.merged_table_sql(keyed_tables.BY_STYLE)),
    "merge_batch_by_gravity": (jobs.merge_batch_by_gravity, keyed_tables.merged_table_sql(keyed_tables.BY_GRAVITY)),
    "table_custom": (jobs.table_custom, keyed_tables.keyed_table_sql(keyed_tables.CUSTOM_EXAMPLE)),
    "name_prefix": (jobs.name_prefix, searches.NAME_PREFIX_SQL),
    "style_contains": (jobs.style_contains, searches.STYLE_CONTAINS_SQL),
    "recipe_bands": (jobs.recipe_bands, searches.RECIPE_BANDS_SQL),
}
for spec in keyed_tables.STANDARD_TABLES:
    ORACLES[spec.name] = (getattr(jobs, spec.name), keyed_tables.keyed_table_sql(spec))
for const in dir(searches):
    if const.endswith("_SQL") and const not in ("NAME_PREFIX_SQL", "STYLE_CONTAINS_SQL", "RECIPE_BANDS_SQL"):
        name = const[: -len("_SQL")].lower()
        ORACLES[name] = (getattr(jobs, name), getattr(searches, const))


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_root, scale, name):
    job, sql = ORACLES[name]
    data_dir = f"{data_root}/{scale}"
    got = [tuple(_norm(x) for x in r) for r in job(spark, data_dir).collect()]
    want = duck_rows(data_dir, sql)
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_style_listing_is_in_name_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = [r.name for r in jobs.style_listing(spark, data_dir).collect()]
    assert got == sorted(got) and len(got) > 0
    want = [r[0] for r in duck_rows(data_dir, searches.STYLE_LISTING_SQL)]
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_count_estimates_within_stated_error(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    got = {r.style: r.n_names for r in jobs.style_name_counts_approx(spark, data_dir).collect()}
    exact = dict(duck_rows(data_dir, analytics.STYLE_NAME_COUNTS_EXACT_SQL))
    assert set(got) == set(exact)
    assert all(abs(got[s] - n) <= 0.05 * n + 1 for s, n in exact.items())
