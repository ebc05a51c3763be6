"""Nearest neighbours against comparing every query with every candidate."""

import random

import numpy as np
import pytest

from helpers import recipes
from mashtun import jobs
from mashtun.operators import keyed
from mashtun.plans.keyed_tables import BY_STYLE
from mashtun.sources import tables

AXES = ("abv", "ibu", "color")


def check(found, queries, candidates, k=5):
    """The distances are the smallest ones, and true for the recipes they name."""
    known = {(c.style, c.name): [c[a] for a in AXES] for c in candidates if None not in [c[a] for a in AXES]}
    names, points = list(known), np.array(list(known.values()), float).reshape(-1, 3)
    rows = {}
    for r in found:
        rows.setdefault(r.row_id, []).append((r["rank"], (r["style"], r["name"]), r["distance"]))
    for q in queries:
        mine = sorted(rows.pop(q.row_id, []))
        if None in [q[a] for a in AXES]:
            assert not mine
            continue
        here = np.array([q[a] for a in AXES], float)
        distance = np.sqrt(((points - here) ** 2).sum(axis=1))
        if (q.style, q.name) in known:
            distance[names.index((q.style, q.name))] = np.inf
        wanted = np.sort(distance[np.isfinite(distance)])[:k]
        assert [rank for rank, _, _ in mine] == list(range(1, len(wanted) + 1))
        assert np.allclose([d for _, _, d in mine], wanted, atol=1e-9)
        assert len({name for _, name, _ in mine}) == len(mine) and (q.style, q.name) not in {name for _, name, _ in mine}
        for _, name, d in mine:
            assert abs(np.sqrt(((np.array(known[name]) - here) ** 2).sum()) - d) < 1e-9
    assert not rows


def test_recipes_of_a_delivery(spark, data_root):
    for scale in ("odd", "sf0.001"):
        data_dir = f"{data_root}/{scale}"
        known = keyed.build(tables.beer_recipes(spark, data_dir), BY_STYLE).collect()
        check(jobs.similar_recipes(spark, data_dir).collect(), tables.recipe_batch(spark, data_dir).collect(), known)
