"""Statistics over the whole clean recipe table.

These queries read every recipe row: no upserts, no deletes, repeated rows
counted each time. Text compares exactly (case, blanks and Unicode count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mashtun.functions.brewing import (
    DOUBLE_MALT_ABV,
    DOUBLE_MALT_GRAVITY,
    REAL_ATTENUATION_FACTOR,
    apparent_attenuation,
    color_band,
    color_id,
    gravity_band,
    in_band,
    is_double_malt,
    real_attenuation,
)
from mashtun.schema import COLOR_BANDS, GRAVITY_BANDS
from mashtun.operators.aggregates import closest_pair, mean_stddev, most_frequent
from mashtun.operators.joins import broadcast_if_small

DEFAULT_STATS_STYLE = "American IPA"
DEFAULT_METHOD = "BIAB"
NAME_COUNT_RSD = 0.01


def max_abv_per_style(recipes: DataFrame) -> DataFrame:
    """Greatest abv of each style (null style is its own group)."""
    return recipes.groupBy("style").agg(F.max("abv").alias("max_abv"))


MAX_ABV_PER_STYLE_SQL = """
SELECT style, max(abv) AS max_abv FROM beer_recipes GROUP BY style
"""


def modal_color_recipes(recipes: DataFrame, colors: DataFrame) -> DataFrame:
    """The most common integer colour, its name in upper case, its row count,
    and every recipe of that colour.

    The count is a map-side-combined aggregate and the pick a top-1, so the
    winner is one row; that row is broadcast back over the recipes.
    """
    with_id = recipes.select("row_id", "name", color_id(F.col("color")).alias("color_id"))
    winner = most_frequent(with_id, "color_id", "n_recipes").withColumnRenamed("_key", "color_id")
    named = winner.join(broadcast_if_small(colors), "color_id", "left").select(
        "color_id", F.upper("color_name").alias("color_name"), "n_recipes"
    )
    return with_id.join(F.broadcast(named), "color_id").select(
        "color_id", "color_name", "n_recipes", "row_id", "name"
    )


MODAL_COLOR_RECIPES_SQL = """
WITH ids AS (
  SELECT row_id, name, CAST(trunc(color) AS INTEGER) AS color_id
  FROM beer_recipes WHERE color IS NOT NULL
), winner AS (
  SELECT color_id, count(*) AS n_recipes FROM ids
  GROUP BY color_id ORDER BY n_recipes DESC, color_id ASC LIMIT 1
)
SELECT w.color_id, upper(c.color_name) AS color_name, w.n_recipes, i.row_id, i.name
FROM winner w
JOIN ids i ON i.color_id = w.color_id
LEFT JOIN color_names c ON c.color_id = w.color_id
"""


def style_color_stats(recipes: DataFrame, style: str = DEFAULT_STATS_STYLE) -> DataFrame:
    """Mean and population standard deviation of colour for one style."""
    rows = recipes.filter(F.col("style") == style)
    return rows.agg(*mean_stddev("color")).select(F.lit(style).alias("style"), "avg_color", "std_color")


STYLE_COLOR_STATS_SQL = """
SELECT 'American IPA' AS style, avg(color) AS avg_color, stddev_pop(color) AS std_color
FROM beer_recipes WHERE style = 'American IPA'
"""


def style_color_stats_all(recipes: DataFrame) -> DataFrame:
    """Mean and population standard deviation of colour for every style."""
    return recipes.filter(F.col("color").isNotNull()).groupBy("style").agg(*mean_stddev("color"))


STYLE_COLOR_STATS_ALL_SQL = """
SELECT style, avg(color) AS avg_color, stddev_pop(color) AS std_color
FROM beer_recipes WHERE color IS NOT NULL GROUP BY style
"""


def _attenuation(factor: float) -> list:
    apparent = F.avg(apparent_attenuation(F.col("og"), F.col("fg")))
    return [apparent.alias("apparent_pct"), real_attenuation(apparent, factor).alias("real_pct")]


def method_attenuation(
    recipes: DataFrame, brew_method: str = DEFAULT_METHOD, factor: float = REAL_ATTENUATION_FACTOR
) -> DataFrame:
    """Mean apparent and real attenuation of one brewing method.

    A mean of per-row ratios; rows with og = 1 have no ratio and are skipped.
    """
    rows = recipes.filter(F.col("brew_method") == brew_method)
    return rows.agg(*_attenuation(factor)).select(
        F.lit(brew_method).alias("brew_method"), "apparent_pct", "real_pct"
    )


METHOD_ATTENUATION_SQL = """
SELECT 'BIAB' AS brew_method,
       avg((og - fg) / (og - 1) * 100) AS apparent_pct,
       avg((og - fg) / (og - 1) * 100) / 1.22 AS real_pct
FROM beer_recipes
WHERE brew_method = 'BIAB' AND og IS NOT NULL AND fg IS NOT NULL AND og <> 1
"""


def method_attenuation_all(recipes: DataFrame, factor: float = REAL_ATTENUATION_FACTOR) -> DataFrame:
    """Mean apparent and real attenuation of every brewing method with a ratio."""
    rows = recipes.filter(apparent_attenuation(F.col("og"), F.col("fg")).isNotNull())
    return rows.groupBy("brew_method").agg(*_attenuation(factor))


METHOD_ATTENUATION_ALL_SQL = """
SELECT brew_method,
       avg((og - fg) / (og - 1) * 100) AS apparent_pct,
       avg((og - fg) / (og - 1) * 100) / 1.22 AS real_pct
FROM beer_recipes
WHERE og IS NOT NULL AND fg IS NOT NULL AND og <> 1
GROUP BY brew_method
"""


def double_malt_method_counts(
    recipes: DataFrame, gravity: float = DOUBLE_MALT_GRAVITY, min_abv: float = DOUBLE_MALT_ABV
) -> DataFrame:
    """Double-malt recipes per brewing method."""
    rows = recipes.filter(is_double_malt(F.col("boil_gravity"), F.col("abv"), gravity, min_abv))
    return rows.groupBy("brew_method").agg(F.count(F.lit(1)).alias("n_recipes"))


DOUBLE_MALT_METHOD_COUNTS_SQL = """
SELECT brew_method, count(*) AS n_recipes FROM beer_recipes
WHERE boil_gravity > 14.5 AND abv > 3.5 GROUP BY brew_method
"""


def top_double_malt_method(
    recipes: DataFrame, gravity: float = DOUBLE_MALT_GRAVITY, min_abv: float = DOUBLE_MALT_ABV
) -> DataFrame:
    """The brewing method used most among double-malt recipes; ties go to the
    method first in code-point order."""
    counts = double_malt_method_counts(recipes, gravity, min_abv)
    return counts.orderBy(F.desc("n_recipes"), F.asc_nulls_last("brew_method")).limit(1)


TOP_DOUBLE_MALT_METHOD_SQL = """
SELECT brew_method, count(*) AS n_recipes FROM beer_recipes
WHERE boil_gravity > 14.5 AND abv > 3.5
GROUP BY brew_method ORDER BY n_recipes DESC, brew_method ASC NULLS LAST LIMIT 1
"""


def closest_styles_by_abv(recipes: DataFrame) -> DataFrame:
    """The two styles whose mean abv are closest."""
    means = recipes.filter(F.col("abv").isNotNull() & F.col("style").isNotNull()).groupBy("style").agg(
        F.avg("abv").alias("mean_abv")
    )
    return closest_pair(means, "style", "mean_abv", "gap")


CLOSEST_STYLES_BY_ABV_SQL = """
WITH m AS (
  SELECT style, avg(abv) AS mean_abv FROM beer_recipes
  WHERE abv IS NOT NULL AND style IS NOT NULL GROUP BY style
)
SELECT a.style AS style_a, b.style AS style_b, abs(a.mean_abv - b.mean_abv) AS gap
FROM m a JOIN m b ON a.style < b.style
ORDER BY gap, style_a, style_b LIMIT 1
"""


def style_profile(recipes: DataFrame) -> DataFrame:
    """Per style: row count and min, max and mean of abv, ibu and colour."""
    aggs = [F.count(F.lit(1)).alias("n_recipes")]
    for c in ("abv", "ibu", "color"):
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"), F.avg(c).alias(f"avg_{c}")]
    return recipes.groupBy("style").agg(*aggs)


STYLE_PROFILE_SQL = """
SELECT style, count(*) AS n_recipes,
       min(abv) AS min_abv, max(abv) AS max_abv, avg(abv) AS avg_abv,
       min(ibu) AS min_ibu, max(ibu) AS max_ibu, avg(ibu) AS avg_ibu,
       min(color) AS min_color, max(color) AS max_color, avg(color) AS avg_color
FROM beer_recipes GROUP BY style
"""


def style_name_counts_approx(recipes: DataFrame, rsd: float = NAME_COUNT_RSD) -> DataFrame:
    """Estimated distinct names per style (HyperLogLog++, relative error ``rsd``).

    Sketches merge on the map side, so a style holding a large share of the
    rows never gathers its names in one place.
    """
    return recipes.groupBy("style").agg(F.approx_count_distinct("name", rsd).cast("double").alias("n_names"))


STYLE_NAME_COUNTS_EXACT_SQL = """
SELECT style, CAST(count(DISTINCT name) AS DOUBLE) AS n_names FROM beer_recipes GROUP BY style
"""


def style_method_counts(recipes: DataFrame) -> DataFrame:
    """Recipes per (style, brewing method), every row counted."""
    return recipes.groupBy("style", "brew_method").agg(F.count(F.lit(1)).alias("n_recipes"))


STYLE_METHOD_COUNTS_SQL = """
SELECT style, brew_method, count(*) AS n_recipes FROM beer_recipes GROUP BY style, brew_method
"""


def color_name_counts(recipes: DataFrame, colors: DataFrame) -> DataFrame:
    """Recipes per colour name of the lookup, by integer colour.

    Rows without a colour are left out; colours missing from the lookup form
    one group with a null name. Counting happens per integer colour first
    (a few hundred values), so the lookup join touches only those.
    """
    per_id = (
        recipes.select(color_id(F.col("color")).alias("color_id"))
        .filter(F.col("color_id").isNotNull())
        .groupBy("color_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    named = per_id.join(broadcast_if_small(colors), "color_id", "left")
    return named.groupBy("color_name").agg(F.sum("n").alias("n_recipes"))


COLOR_NAME_COUNTS_SQL = """
SELECT c.color_name, count(*) AS n_recipes
FROM beer_recipes r LEFT JOIN color_names c ON c.color_id = CAST(trunc(r.color) AS INTEGER)
WHERE r.color IS NOT NULL
GROUP BY c.color_name
"""


def _band_column(name: str) -> str:
    return "n_" + name.replace(" ", "_")


def style_strength_profile(recipes: DataFrame) -> DataFrame:
    """Per style: recipes in each boil-gravity strength class, plus those with
    no class (gravity missing or below the first class), from one pass.

    Every class is its own count column, so the groupBy keeps one small
    buffer per style and aggregates on the map side.
    """
    g = F.col("boil_gravity")
    counts = [
        F.count_if(F.coalesce(in_band(g, lo, hi), F.lit(False))).alias(_band_column(name))
        for name, lo, hi in GRAVITY_BANDS
    ]
    unclassed = F.count_if(gravity_band(g).isNull()).alias("n_unclassed")
    return recipes.groupBy("style").agg(F.count(F.lit(1)).alias("n_recipes"), *counts, unclassed)


STYLE_STRENGTH_PROFILE_SQL = (
    "SELECT style, count(*) AS n_recipes, "
    + ", ".join(
        f"count(*) FILTER (WHERE boil_gravity >= {lo!r}"
        + (f" AND boil_gravity < {hi!r}" if hi is not None else "")
        + f") AS {_band_column(name)}"
        for name, lo, hi in GRAVITY_BANDS
    )
    + f", count(*) FILTER (WHERE boil_gravity IS NULL OR boil_gravity < {GRAVITY_BANDS[0][1]!r}) AS n_unclassed"
    + " FROM beer_recipes GROUP BY style"
)


def method_color_profile(recipes: DataFrame) -> DataFrame:
    """Per brewing method: recipes in each colour band, plus those with no
    band (colour missing or below the first band), from one pass."""
    c = F.col("color")
    counts = [
        F.count_if(F.coalesce(in_band(c, lo, hi), F.lit(False))).alias(_band_column(name).lower())
        for name, lo, hi in COLOR_BANDS
    ]
    unbanded = F.count_if(color_band(c).isNull()).alias("n_unbanded")
    return recipes.groupBy("brew_method").agg(F.count(F.lit(1)).alias("n_recipes"), *counts, unbanded)


METHOD_COLOR_PROFILE_SQL = (
    "SELECT brew_method, count(*) AS n_recipes, "
    + ", ".join(
        f"count(*) FILTER (WHERE color >= {lo!r}"
        + (f" AND color < {hi!r}" if hi is not None else "")
        + f") AS {_band_column(name).lower()}"
        for name, lo, hi in COLOR_BANDS
    )
    + f", count(*) FILTER (WHERE color IS NULL OR color < {COLOR_BANDS[0][1]!r}) AS n_unbanded"
    + " FROM beer_recipes GROUP BY brew_method"
)
