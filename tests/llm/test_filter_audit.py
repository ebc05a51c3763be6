"""The filter audit against applying the filters in every order to every document."""

import re
from itertools import permutations

from mashtun.llm.filter_audit import audit_filters, later_copies

from helpers_llm import ODD_TEXTS, documents, stock_of_texts

LABELS = "doc_id long, quality int, toxic int"


def brute_force(docs, labels):
    docs = [(i, t or "", s or "") for i, t, s in docs]
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    fails = {}
    for i, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                    "E": any(j < i and other == text for j, other, _ in docs)}
    rows = []
    for part in {s for _, _, s in docs}:
        own = [i for i, _, s in docs if s == part]
        shares, found = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                redundant = sum(fails[i][f] for i in own) - len(gone)
                left = [i for i in left if not fails[i][f]]
                shares[f] += len(gone)
                alone = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own)
                found.append((part, "".join(order), step, len(left), len(gone), redundant, alone,
                              len(good & set(gone)), len(toxic & set(gone)), f))
        rows += [(*row[:-1], shares[row[-1]]) for row in found]
    return sorted(rows)


def test_equals_applying_the_filters_in_every_order(spark):
    texts = ODD_TEXTS + stock_of_texts(3, 60) + ["SHOUT " * 60, "a#b " * 60, None, ""]
    texts += texts[20:50] + [texts[30]] * 150
    sources = [("a", "b", None, "")[i % 4] for i in range(len(texts))]
    labels = [(i, i % 2, (i // 2) % 2) for i in range(0, len(texts), 3)] + [(1, None, None), (10_000, 1, 1)]
    found = audit_filters(documents(spark, texts, source=sources), spark.createDataFrame(labels, LABELS))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == brute_force(list(zip(range(len(texts)), texts, sources)), labels)


def test_repeated_rows_other_columns_and_empty_tables(spark):
    docs = documents(spark, ["same", "same", "other"], source="x", lang="en").selectExpr("*", "1 as failed", "2 as words", "'p' as part")
    none = spark.createDataFrame([], LABELS)
    once, twice = audit_filters(docs, none).collect(), audit_filters(docs.union(docs), none).collect()
    assert len(once) == 600 and sorted(once) == sorted(twice)
    assert audit_filters(docs.limit(0), none).count() == 0
    unnamed = docs.selectExpr("cast(null as long) as doc_id", "text", "source")
    assert sorted(audit_filters(docs.select("doc_id", "text", "source").union(unnamed), none).collect()) == sorted(once)


def test_copies_in_many_tasks(spark):
    docs = documents(spark, ["copy"] * 500 + ["b"])
    assert sorted(r.doc_id for r in later_copies(docs).collect()) == list(range(1, 500))
