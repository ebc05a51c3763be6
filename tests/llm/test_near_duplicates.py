import random
import re
from collections import Counter

import numpy as np
import pytest
from helpers_llm import ODD_TEXTS, documents, words

from mashtun.llm import sketch_join
from mashtun.llm.components import connected_components


def components(nodes, links):
    parent = {i: i for i in nodes}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in nodes}


def shingle_set(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def edited_texts(seed, families=14):
    """Families of a text and copies with one to many changed words."""
    rng = random.Random(seed)
    texts = []
    for _ in range(families):
        base = words(rng, rng.choice([4, 12, 30, 80, 300])).split()
        for _ in range(rng.randrange(2, 12)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, len(base) // 20])):
                copy[rng.randrange(len(copy))] = words(rng, 1)
            texts.append(" ".join(copy[:len(copy) - rng.choice([0, 0, 1, 2])]))
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_equals_comparing_all_pairs(spark, width, percent):
    texts = edited_texts(width) + ODD_TEXTS + ["Same text HERE", "same  text here"] * 20
    sets = [shingle_set(t, width) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and
             100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    expected = components(range(len(sets)), links)
    docs = documents(spark, texts, keys="clash", component="clash")
    rows = {r.doc_id: r for r in sketch_join.near_duplicates(docs, width, percent).collect()}
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert [rows[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(sketch_join, "BUCKET_DOCS", 10)
    monkeypatch.setattr(sketch_join, "GROUP_SHINGLES", 1000)
    rng = random.Random(9)
    base = words(rng, 150, stock=10**6).split()
    texts = [" ".join(base[:i] + [words(rng, 1, stock=10**6)] + base[i + 1:]) for i in range(60)]
    rows = sketch_join.near_duplicates(documents(spark, texts), 3, 90).collect()
    assert {r.component_id for r in rows} == {0}


def test_unrelated_short_texts_share_no_bucket():
    rng = np.random.default_rng(3)
    for size in (4, 5, 7, 12, 30, 60):
        keys = Counter()
        for _ in range(4000):
            own = np.unique(rng.integers(0, 2**64, size, np.uint64))
            keys.update(set(sketch_join.segment_keys(own, 80).tolist()))
        assert max(keys.values()) == 1


@pytest.mark.parametrize("cuts", [1, 2, 8])
def test_similar_sets_share_a_key_after_any_number_of_cuts(monkeypatch, cuts):
    monkeypatch.setattr(sketch_join, "CUTS", cuts)
    rng = np.random.default_rng(cuts)
    for _ in range(5000):
        size = int(rng.integers(4, 40))
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        changed = int(rng.integers(0, size // 9 + 1))
        b = np.unique(np.r_[a[rng.permutation(size)[changed:]], rng.integers(0, 2**64, changed, np.uint64)])
        same = len(np.intersect1d(a, b))
        if same < size and 100 * same >= 80 * len(np.union1d(a, b)):
            assert np.intersect1d(sketch_join.segment_keys(a, 80), sketch_join.segment_keys(b, 80)).size


def test_repeated_rows_keep_their_links(spark):
    texts = edited_texts(6)
    docs = documents(spark, texts)
    once = {r.doc_id: r.component_id for r in sketch_join.near_duplicates(docs).collect()}
    twice = sketch_join.near_duplicates(docs.union(docs)).collect()
    assert len(set(once.values())) < len({" ".join(t.lower().split()) for t in texts})
    assert len(twice) == 2 * len(texts)
    assert {(r.doc_id, r.component_id) for r in twice} == set(once.items())


def test_no_documents(spark):
    assert sketch_join.near_duplicates(documents(spark, [None]).limit(0)).count() == 0


def test_similar_sets_share_a_segment_and_the_sketch_bounds_their_difference():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        for n in (5, 10, 19, 40, 200, 3000):
            for _ in range(50):
                a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
                swaps = int(sketch_join.largest_difference(n, n, percent)) // 2
                b = np.unique(np.r_[a[swaps:], rng.integers(0, 2**63, swaps).astype(np.uint64)])
                if swaps:
                    keys = [sketch_join.segment_keys(s, percent) for s in (a, b)]
                    assert len(np.intersect1d(*keys))
                table = sketch_join._table_of_sketches([sketch_join.parity_sketch(s) for s in (a, b)])
                assert np.bitwise_count(table[0] ^ table[1]).sum() <= len(np.setxor1d(a, b))


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200), (200, 300)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    nodes = {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(spark.createDataFrame(links + [(None, 5)], "a long, b long"))
    assert {r.id: r.component for r in got.collect()} == components(nodes, [(a, b) for a, b in links if a != b])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
