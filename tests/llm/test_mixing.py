import re
from collections import Counter

import numpy as np
import pytest
from helpers_llm import ODD_TEXTS, documents, stock_of_texts

from mashtun.llm import mixing

TEXTS = stock_of_texts(6, 300) + ODD_TEXTS
SOURCES = [["a", "a", "a", "b", "c", None][i % 6] for i in range(len(TEXTS))]


def wanted_targets(sizes, weights=mixing.WEIGHTS, most=mixing.MAX_REPEATS):
    """Targets shared out again and again, until none is above its limit."""
    weight, full = np.resize(weights, len(sizes)), {}
    while True:
        left, parts = sum(sizes) - sum(full.values()), sum(w for i, w in enumerate(weight) if i not in full)
        targets = [full.get(i, left * w / parts if parts else 0) for i, w in enumerate(weight)]
        above = {i: most * s for i, s in enumerate(sizes) if i not in full and targets[i] > most * s}
        if not above:
            return targets
        full |= above


def test_targets_share_by_weight_and_stop_at_three_times_the_source(spark):
    def targets(sizes, **options):
        rows = spark.createDataFrame(list(enumerate(sizes)), "source_no long, source_size long")
        return [r.target for r in mixing.source_targets(rows, **options).orderBy("source_no").collect()]

    assert targets([100, 100, 100, 100]) == pytest.approx([400 * w / 13 for w in (5, 2, 1, 5)])
    assert targets([10, 100, 100]) == pytest.approx([30, 120, 60])
    assert targets([0, 10]) == pytest.approx([0, 10])
    assert targets([]) == []
    assert targets([0, 0]) == [0, 0]
    assert targets([5, 7], most=1) == pytest.approx([5, 7])
    sizes = [int(10 ** x) for x in np.random.default_rng(1).uniform(0, 6, 500)]
    assert targets(sizes) == pytest.approx(wanted_targets(sizes))


def test_permutation_hits_every_number_once():
    for n in (1, 2, 3, 17, 1000):
        out = mixing.permute(np.arange(n), np.full(n, n), np.full(n, np.uint64(n * 7)))
        assert sorted(out.tolist()) == list(range(n))


def test_taken_words_come_near_the_targets_and_repeat(spark):
    docs = documents(spark, TEXTS, source=SOURCES, size="clash", block="clash")
    rows = {r.doc_id: r for r in mixing.mix_sources(docs, block_words=8, slots_per_shard=50).taken().collect()}
    again = {r.doc_id: r for r in mixing.mix_sources(docs.repartition(3), block_words=8, slots_per_shard=50).taken().collect()}
    assert rows == again
    sizes = [len(re.findall(mixing.WORD, t or "")) for t in TEXTS]
    assert [rows[i].size for i in range(len(TEXTS))] == sizes
    assert all(r.taken <= 3 * r.size for r in rows.values())
    names = ["a", "b", "c", None]
    totals = [sum(s for s, x in zip(sizes, SOURCES) if x == name) for name in names]
    for name, total, target in zip(names, totals, wanted_targets(totals)):
        own = [rows[i] for i, x in enumerate(SOURCES) if x == name]
        assert {r.source_size for r in own} == {total} and own[0].target == pytest.approx(target)
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.03)


def test_mixed_documents_hold_the_taken_words(spark):
    docs = documents(spark, TEXTS, source=SOURCES, n_chars=1)
    mix = mixing.mix_sources(docs, block_words=8)
    wanted = {r.doc_id: r.taken for r in mix.taken().collect() if r.taken}
    out = mixing.mixed_documents(docs, mix)
    assert out.columns == docs.columns
    got = Counter()
    for r in out.collect():
        got[r.doc_id] += len(re.findall(mixing.WORD, r.text))
        assert r.source == SOURCES[r.doc_id] and r.n_chars == len(r.text)
    assert got == wanted
    assert mixing.mix_sources(docs.limit(0)).taken().count() == 0


def test_repeated_rows_are_mixed_once(spark):
    docs = documents(spark, TEXTS, source=SOURCES)
    longer = docs.limit(1).withColumn("text", mixing.F.concat("text", mixing.F.lit(" one more word")))
    once = docs.filter("doc_id > 0").union(longer)
    mixed = lambda d: sorted((r.doc_id, r.text) for r in mixing.mixed_documents(d, mixing.mix_sources(d, block_words=8)).collect())
    assert mixed(docs.union(docs).union(longer)) == mixed(once)


def test_many_sources_and_shards_fill_every_quota(spark):
    names = [f"site{i % 900:03}" for i in range(len(TEXTS) * 4)]
    mix_ = mixing.mix_sources(documents(spark, TEXTS * 4, source=names), block_words=8, slots_per_shard=50)
    slots = mix_.slots.toPandas()
    quota = {r.source_no: (r.quota, r.n_blocks) for r in mix_.sources.collect()}
    assert len(quota) == 900
    assert slots.groupby("source_no").size().to_dict() == {i: q for i, (q, _) in quota.items() if q}
    for i, own in slots.groupby("source_no"):
        assert sorted(own["slot"]) == list(range(len(own)))
        uses = own["block"].value_counts().reindex(range(quota[i][1]), fill_value=0)
        assert uses.max() - uses.min() <= 1
    full = slots.groupby("shard").size().iloc[:-1]  # the last shard has what is left over
    assert full.between(15, 95).all() and full.mean() == pytest.approx(50, rel=0.02)
