import pytest

from helpers import recipes
from mashtun.plans import analytics


def test_modal_color_uses_integer_colour_not_band(spark):
    df = recipes(spark, [dict(name=f"r{i}", color=c) for i, c in enumerate([4.1, 4.9, 6.0, 7.0, 8.0])])
    colors = spark.createDataFrame([(4, "Pale Gold"), (6, "Deep Gold")], "color_id INT, color_name STRING")
    out = analytics.modal_color_recipes(df, colors).collect()
    assert {(r.color_id, r.color_name, r.n_recipes) for r in out} == {(4, "PALE GOLD", 2)}
    assert sorted(r.name for r in out) == ["r0", "r1"]


def test_modal_color_tie_goes_to_smallest_and_unknown_name_is_null(spark):
    df = recipes(spark, [dict(color=c) for c in [190.5, 190.2, 189.0, 189.9, None]])
    colors = spark.createDataFrame([(4, "Pale Gold")], "color_id INT, color_name STRING")
    out = analytics.modal_color_recipes(df, colors).collect()
    assert {(r.color_id, r.color_name, r.n_recipes) for r in out} == {(189, None, 2)}


def test_modal_color_empty(spark):
    colors = spark.createDataFrame([(4, "Pale Gold")], "color_id INT, color_name STRING")
    assert analytics.modal_color_recipes(recipes(spark, []), colors).count() == 0


def test_population_stddev(spark):
    df = recipes(spark, [dict(style="X", color=float(c)) for c in [2, 4, 4, 4, 5, 5, 7, 9]] + [dict(style="Y", color=1.0)])
    row = analytics.style_color_stats(df, "X").first()
    assert (row.style, row.avg_color, row.std_color) == ("X", 5.0, 2.0)
    empty = analytics.style_color_stats(df, "Z").first()
    assert (empty.style, empty.avg_color, empty.std_color) == ("Z", None, None)
    per_style = {r.style: r.std_color for r in analytics.style_color_stats_all(df).collect()}
    assert per_style == {"X": 2.0, "Y": 0.0}


def test_attenuation_skips_undefined_ratios(spark):
    df = recipes(spark, [dict(brew_method="BIAB", og=og, fg=fg) for og, fg in [(1.050, 1.010), (1.100, 1.040), (1.000, 1.000)]])
    row = analytics.method_attenuation(df).first()
    assert row.apparent_pct == pytest.approx(70.0)
    assert row.real_pct == pytest.approx(57.377049, abs=1e-6)
    none = analytics.method_attenuation(df, "Extract").first()
    assert none.apparent_pct is None and none.real_pct is None


def test_top_double_malt_method_ties_and_thresholds(spark):
    rows = [dict(brew_method="BIAB", boil_gravity=15.0, abv=5.0), dict(brew_method="All Grain", boil_gravity=15.0, abv=5.0),
            dict(brew_method="Extract", boil_gravity=14.5, abv=5.0), dict(brew_method="Extract", boil_gravity=20.0, abv=3.5)]
    out = analytics.top_double_malt_method(recipes(spark, rows)).collect()
    assert [(r.brew_method, r.n_recipes) for r in out] == [("All Grain", 1)]
    counts = {r.brew_method: r.n_recipes for r in analytics.double_malt_method_counts(recipes(spark, rows)).collect()}
    assert counts == {"BIAB": 1, "All Grain": 1}


def test_closest_pair(spark):
    df = recipes(spark, [dict(style=s, abv=a) for s, a in [("C", 6.0), ("A", 4.0), ("B", 5.0), ("B", 5.0)]])
    out = analytics.closest_styles_by_abv(df).collect()
    assert [(r.style_a, r.style_b, r.gap) for r in out] == [("A", "B", 1.0)]
    assert analytics.closest_styles_by_abv(recipes(spark, [dict(style="A")])).count() == 0


def test_closest_pair_equal_means(spark):
    df = recipes(spark, [dict(style=s, abv=a) for s, a in [("D", 5.0), ("B", 5.0), ("C", 5.0), ("A", 1.0)]])
    out = analytics.closest_styles_by_abv(df).collect()
    assert [(r.style_a, r.style_b, r.gap) for r in out] == [("B", "C", 0.0)]


def test_name_count_estimate_is_close(spark):
    rows = [dict(style="S", name=f"n{i % 700}") for i in range(2000)] + [dict(style="T", name="x")]
    got = {r.style: r.n_names for r in analytics.style_name_counts_approx(recipes(spark, rows)).collect()}
    assert abs(got["S"] - 700) <= 0.05 * 700 + 1 and got["T"] == 1.0


def test_color_name_counts_group_by_lookup_name(spark):
    df = recipes(spark, [dict(color=c) for c in [2.5, 3.9, 4.0, 500.0, None]])
    colors = spark.createDataFrame([(2, "Pale Straw"), (3, "Straw"), (4, "Pale Gold")], "color_id INT, color_name STRING")
    got = {r.color_name: r.n_recipes for r in analytics.color_name_counts(df, colors).collect()}
    assert got == {"Pale Straw": 1, "Straw": 1, "Pale Gold": 1, None: 1}


def test_style_method_counts(spark):
    df = recipes(spark, [dict(style="A", brew_method="BIAB")] * 2 + [dict(style="A", brew_method="Extract")])
    got = {(r.style, r.brew_method): r.n_recipes for r in analytics.style_method_counts(df).collect()}
    assert got == {("A", "BIAB"): 2, ("A", "Extract"): 1}


def test_style_strength_profile(spark):
    rows = [dict(style="S", boil_gravity=g) for g in [2.9, 3.0, 7.99, 8.0, 12.5, 14.5, 99.0, None]]
    out = analytics.style_strength_profile(recipes(spark, rows)).first().asDict()
    assert out == {"style": "S", "n_recipes": 8, "n_non_alcoholic": 2, "n_light": 1, "n_normal": 0,
                   "n_special": 1, "n_double_malt": 2, "n_unclassed": 2}


def test_method_color_profile(spark):
    rows = [dict(brew_method="BIAB", color=c) for c in [1.9, 2.0, 3.5, 40.0, 200.0]]
    out = analytics.method_color_profile(recipes(spark, rows)).first().asDict()
    assert out["n_recipes"] == 5 and out["n_pale_straw"] == 1 and out["n_straw"] == 1
    assert out["n_black"] == 2 and out["n_unbanded"] == 1
