import hashlib
import random
import re
from collections import defaultdict

from helpers_llm import ODD_TEXTS, documents, stock_of_texts

from mashtun.llm.exact_dedup import CuckooIndex, document_digests, exact_duplicates, update_index


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        text = text or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


def test_matches_grouping_by_text(spark):
    texts = stock_of_texts(1, 60)
    texts = ODD_TEXTS + texts + [t.replace(" ", "  ") for t in texts[:20]] + texts[:30] + ["same"] * 90
    docs = documents(spark, texts, copies="clash", keep_id="clash", text_sha256="clash")
    got = {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()}
    assert got == expected(enumerate(texts))
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_index_forgets_removed_digests_and_takes_new_ones(spark):
    docs = documents(spark, ["one", "two", "o n e", "three"])
    index = update_index(None, document_digests(docs), segments=3)
    gone = document_digests(documents(spark, ["one", "never seen"]))
    more = document_digests(documents(spark, ["two", "t w o"]).selectExpr("doc_id + 10 AS doc_id", "text"))
    later = {r.text_sha256: (r.keep_id, r.copies) for r in update_index(index, more, gone, segments=3).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(later) == {digest("two"), digest("three")}
    assert later[digest("three")] == (3, 1)
    assert later[digest("two")][1] == 3


def test_filter_grows_and_keeps_every_digest():
    rng = random.Random(5)
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000)]
    index = CuckooIndex(buckets=2)
    for i, d in enumerate(digests):
        index.insert([d, i])
    assert index.buckets * index.SLOTS >= 3000
    gone = set(rng.sample(digests, 1000))
    assert all(index.delete(d) for d in gone)
    assert [index.find(d) >= 0 for d in digests] == [d not in gone for d in digests]
    assert not index.delete("f" * 64)
