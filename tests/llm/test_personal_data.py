"""All names, addresses and numbers here are made up for the tests."""

import random
import re

from helpers_llm import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from mashtun.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TRICKY = [
    "a@b.c_d@e.f x@y a@b..c é@b.de ü1.2.3.4 1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255 1.2.3",
    "4539 1488 0343 6467, 4539-1488-0343-6467 4539148803436468 4539148803436467 12 +1 (846) 555-5432. +1 2 +123456789012345678",
    "🙂 me.too+x@mail.example.com 🙂 10.0.0.1:80 +49 30 1234567 0", "@ @@ a@ @b.c + +a 1-2-3 " + "9" * 3000, "a" * 4000 + " b@" + "c." * 3000 + "d",
]


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if good:
                spans.append((m.start(), rank, m.end(), kind))
    return [(k, a, b) for a, _, b, k in sorted(spans)]


def planted(rng):
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    card = "4" + number(14)
    card += next(c for c in "0123456789" if luhn(card + c))
    return rng.choice([
        f"{words(rng, 1)}.{number(2)}@mail{number(1)}.example.com", ".".join(str(rng.randrange(256)) for _ in range(4)),
        card, f"+1 ({number(3)}) 555-{number(4)}", number(8), f"{number(4)}-{number(2)}-{number(2)}",
    ])


def test_base_spans_equal_python_and_stay(spark):
    rng = random.Random(3)
    texts = TRICKY + ODD_TEXTS + [f"{words(rng, 9)} {planted(rng)} {words(rng, 4)} {planted(rng)}" for _ in range(250)]
    docs = documents(spark, texts, base="clash", row="clash", label="clash")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs.union(docs.limit(1))).collect()}
    for i, text in enumerate(texts):
        base = [tuple(s) for s in rows[i].base]
        assert base == expected(text), repr(text)[:80]
        assert set(base) <= {tuple(s) for s in rows[i].spans}


def test_model_adds_what_the_patterns_miss(spark):
    rng = random.Random(4)
    texts = [f"{words(rng, 9)} {planted(rng)} {words(rng, 4)}" for _ in range(600)]
    missed = [f"{words(rng, 5)} ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} {words(rng, 3)}" for _ in range(30)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts + missed)).collect()}
    added = [s for i in range(len(texts), len(texts) + len(missed)) for s in rows[i].spans]
    assert sum(s.kind == "phone" for s in added) >= 24
    wrong = sum(len(rows[i].spans) - len(rows[i].base) for i in range(len(texts)))
    assert wrong <= 12


def fitted_on(spark, monkeypatch, texts, **settings):
    """The proposals made for the texts and the model fitted on them."""
    seen, fit = [], personal_data.fit_span_model

    def keep(proposals):
        seen.extend([proposals, fit(proposals, **settings)])
        return seen[1]

    monkeypatch.setattr(personal_data, "fit_span_model", keep)
    personal_data.find_personal_data(documents(spark, texts))
    return seen


def test_a_rare_kind_has_a_threshold(spark, monkeypatch):
    rng = random.Random(5)
    texts = [f"{words(rng, 3)} {rng.randrange(1000, 9999)}-{rng.randrange(10, 99)}-{rng.randrange(10, 99)}" for _ in range(3000)]
    texts += [f"{words(rng, 3)} card 4539 1488 0343 6467 {words(rng, 2)}" for _ in range(12)]
    _, model = fitted_on(spark, monkeypatch, texts, examples=200)
    assert "card" in model.thresholds


def test_spelled_out_addresses_and_spaced_digits_are_proposed(spark, monkeypatch):
    texts = ["jane (at) example.com", "jane at example.com", "0 1 7 1 5 5 5 0 1 2"]
    proposals, _ = fitted_on(spark, monkeypatch, texts)
    found = {(r.row.doc_id, r.kind, r.start, r.end) for r in proposals.collect()}
    assert found == {(0, "email", 0, 21), (1, "email", 0, 19), *((2, k, 0, 19) for k in ("ip", "card", "phone"))}


def test_redaction_and_empty_table(spark):
    docs = documents(spark, ["🙂 mail a@b.de or +1 (846) 555-5432!", "none", ""])
    out = docs.withColumn("spans", personal_data.base_spans(F.col("text")))
    out = out.select(personal_data.redact(F.col("text"), F.col("spans")))
    assert [r[0] for r in out.collect()] == ["🙂 mail <email> or <phone>!", "none", ""]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_added_spans_do_not_overlap(spark, monkeypatch):
    monkeypatch.setattr(personal_data.SpanModel, "score", lambda self, p: p.withColumn("score", F.col("given")))
    model = personal_data.SpanModel(None, {k: 0.5 for k in personal_data.KINDS})
    given = [("a", "email", 5, 35, 0.7), ("a", "ip", 5, 15, 0.9), ("a", "card", 20, 40, 0.8), ("a", "phone", 38, 50, 0.6),
             ("b", "phone", 0, 9, 0.4), ("b", "phone", 9, 12, 0.5), ("b", "ip", 12, 14, 0.5), ("b", "card", 12, 14, 0.5)]
    rows = spark.createDataFrame(given, "row string, kind string, start int, end int, given double").withColumn("free", F.lit(True))
    found = sorted((r.row, *r.span) for r in model.select(rows).collect())
    assert found == [("a", "card", 20, 40), ("a", "ip", 5, 15), ("b", "ip", 12, 14), ("b", "phone", 9, 12)]
