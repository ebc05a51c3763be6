"""Saved searches against a comparison of every search with every recipe."""

import random

from helpers import recipes
from mashtun.operators.saved_searches import match_saved_searches

SCHEMA = "search_id long, style string, abv_from long, abv_to long, ibu_from long, ibu_to long, color_from long, color_to long"


def test_equals_comparing_everything(spark):
    rng = random.Random(5)
    value = lambda top: rng.choice([None, float("nan"), float("inf"), -0.5, *[round(rng.uniform(0, top), 1) for _ in range(20)]])
    rows = [{"name": f"n{i % 7}", "style": rng.choice([None, "A", "A", "a"]), "abv": value(9), "ibu": value(60), "color": value(40)} for i in range(4000)]
    asked = []
    for i in range(60):
        limits = []
        for top, width in ((9, 3), (60, 35), (40, 30)):
            low = rng.randrange(-2, top)
            limits += [low, rng.choice([None, low, low - 3, *[low + rng.randrange(1, width)] * 9])]
        asked.append((i // 2, rng.choice([None, "A", "A", "a"]), *limits))
    wanted = []
    for search_id, style, *limits in asked:
        hits = [i for i, r in enumerate(rows) if style is not None and r["style"] == style and None not in limits and all(
            r[m] is not None and limits[2 * j] <= r[m] < limits[2 * j + 1] for j, m in enumerate(("abv", "ibu", "color")))]
        wanted.append((search_id, len(hits), *((hits[-1], rows[hits[-1]]["name"]) if hits else (None, None))))
    table = recipes(spark, rows)
    found = match_saved_searches(spark.createDataFrame(asked, SCHEMA), table)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, wanted))
    assert sum(n for _, n, *_ in wanted) > 50
    none = match_saved_searches(spark.createDataFrame(asked, SCHEMA), table.limit(0)).collect()
    assert len(none) == 60 and not any(r.n_matches for r in none)
