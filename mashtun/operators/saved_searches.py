"""Run many saved range searches against a table of recipes in one pass.

The limits of a search are whole numbers, lower ones included and upper ones excluded,
so a value counts only by its whole part. Recipes with the same key and whole parts are
therefore counted together first, and equal searches are answered once. What is left
is joined by blocks of values: a recipe lies in one block, a search touches those that
its ranges reach. However many recipes or searches a key has, a block stays small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measures that a search limits, with the width of their blocks: about that of a usual range.
BLOCK_WIDTHS = {"abv": 1, "ibu": 10, "color": 14}
# Beyond this, doubles skip whole numbers.
LARGEST_WHOLE = 2.0**53


def match_saved_searches(
    searches: DataFrame, recipes: DataFrame, key: str = "style", widths: Mapping[str, int] = BLOCK_WIDTHS
) -> DataFrame:
    """search_id, n_matches, newest_row_id and newest_name for each row of ``searches``.

    A search has a search_id, a value of ``key``, and for each measure m two whole numbers
    m_from and m_to. A recipe matches if its key is the same and each measure m has
    m_from <= m < m_to. The newest match is the one with the largest row_id. A null on either
    side, and a measure that is no finite number, match nothing.
    """
    limits = [f"{m}_{end}" for m in widths for end in ("from", "to")]
    usable = F.lit(True)
    for m in widths:
        usable = usable & (F.abs(m) < LARGEST_WHOLE)
    cells = recipes.filter(usable & F.col(key).isNotNull()).groupBy(key, *[F.floor(m).alias(m) for m in widths]).agg(
        F.count("*").alias("n"), F.max(F.struct("row_id", "name")).alias("newest"))
    cells = cells.select("*", *[F.floor(F.col(m) / w).alias(f"{m}_block") for m, w in widths.items()])

    asked = searches.select(key, *limits).distinct()
    for m, w in widths.items():
        asked = asked.filter(F.col(f"{m}_from") < F.col(f"{m}_to"))
        reached = F.sequence(F.floor(F.col(f"{m}_from") / w), F.floor((F.col(f"{m}_to") - 1) / w))
        asked = asked.withColumn(f"{m}_block", F.explode(reached))
    pairs = asked.join(cells, [key, *[f"{m}_block" for m in widths]])
    for m in widths:
        pairs = pairs.filter((F.col(m) >= F.col(f"{m}_from")) & (F.col(m) < F.col(f"{m}_to")))
    found = pairs.groupBy(key, *limits).agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))
    return searches.select("search_id", key, *limits).join(found, [key, *limits], "left").select(
        "search_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_matches"),
        F.col("newest.row_id").alias("newest_row_id"), F.col("newest.name").alias("newest_name"))
