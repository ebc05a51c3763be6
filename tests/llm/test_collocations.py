"""Collocations against counting every phrase of every text."""

import random
import re
from collections import Counter

import pytest

from mashtun.llm.collocations import find_collocations, parse

from helpers_llm import ODD_TEXTS, documents


def brute_force(rows, least, longest, top):
    found = []
    for lang in {lang or "und" for _, lang in rows}:
        f, n = Counter(), 0
        for text, other in rows:
            if (other or "und") == lang:
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    n += len(words)
                    f.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in kept.items():
            if any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in kept.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def texts(seed, n):
    """Texts from a small stock of words and of passages that many of them share."""
    rng = random.Random(seed)
    stock = ["the", "of", "Ale", "malt", "hop", "é", "Ünder", "x\x1cy", "'s", "10%", "ab", "ba"]
    some = lambda k: "".join(rng.choice(stock) + rng.choice([" "] * 12 + ["\t", "  ", ". ", ", ", "\n", "!"]) for _ in range(k))
    passages = [some(90) for _ in range(4)]
    return ["".join(rng.choice([rng.choice(passages), some(rng.randrange(60))]) for _ in range(rng.randrange(5))) for _ in range(n)]


@pytest.mark.parametrize("least, longest, top", [(6, 5, 2000), (3, 3, 20), (9, 2, 2000)])
def test_equals_counting_every_phrase(spark, least, longest, top):
    rows = [(t, lang) for i, t in enumerate(texts(least, 150) + ODD_TEXTS) for lang in [("en", "de", None)[i % 3]]]
    docs = documents(spark, [t for t, _ in rows], lang=[lang for _, lang in rows]).selectExpr("*", "1 as n", "2 as chunk", "3 as f")
    found = find_collocations(docs, least, longest, top)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, least, longest, top)


def test_a_passage_gives_the_same_chunks_in_any_text():
    passage = " ".join(texts(1, 40))
    inner = set(parse(passage, 4)[1:-1])
    assert len(inner) > 20 and inner <= set(parse("something else before " + passage + " and after", 4))


def test_empty_tables_and_nothing_frequent(spark):
    docs = documents(spark, ["a b c", "a b c", None], lang=["en", "en", None])
    assert find_collocations(docs).count() == 0
    assert find_collocations(docs.limit(0)).count() == 0
    assert [r.phrase for r in find_collocations(docs, least=2).collect()] == ["a b c"]
