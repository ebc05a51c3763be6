"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from mashtun import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scan_lines(plan):
    """The PushedFilters and ReadSchema lines of every scan in the plan."""
    return [line for line in plan.splitlines() if line.startswith(("PushedFilters", "ReadSchema"))]


def test_key_range_filters_reach_the_scan(spark, data_root):
    plan = plan_text(jobs.abv_range(spark, f"{data_root}/sf0.001"))
    scan = " ".join(scan_lines(plan))
    assert "In(clustering_id, [1,2,3])" in scan
    assert "GreaterThanOrEqual(abv,5.0)" in scan and "LessThan(abv,6.0)" in scan


def test_non_key_filter_stays_above_the_upsert(spark, data_root):
    plan = plan_text(jobs.name_prefix(spark, f"{data_root}/sf0.001"))
    assert "StringStartsWith" not in " ".join(scan_lines(plan))
    assert "StartsWith" in plan


def test_style_filter_is_pushed_and_columns_pruned(spark, data_root):
    plan = plan_text(jobs.style_listing(spark, f"{data_root}/sf0.001"))
    scan = " ".join(scan_lines(plan))
    assert "EqualTo(style,American Pale Ale)" in scan
    assert "og:" not in scan and "boil_gravity" not in scan


def test_lookup_and_winner_are_broadcast(spark, data_root):
    plan = plan_text(jobs.modal_color_recipes(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize(
    "name",
    ["max_abv_per_style", "style_profile", "abv_summary", "color_band_counts", "closest_styles_by_abv",
     "method_attenuation_all", "recipe_bands", "tree_split", "style_name_counts_approx"],
)
def test_relational_jobs_run_in_the_jvm(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_band_counts_use_one_scan(spark, data_root):
    plan = plan_text(jobs.color_band_counts(spark, f"{data_root}/sf0.001"))
    assert sum(line.startswith("ReadSchema") for line in scan_lines(plan)) == 1
