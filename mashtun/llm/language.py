"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams that are typical of it. The
filters are stored sliced: position i holds bit i of all of them as one mask,
so looking up an n-gram once returns every language that contains it. A mask
has as many 64-bit words as the number of languages needs. The
n-grams of a text are counted per language, the counts are corrected for each
filter's rate of false positives, and the highest share decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mashtun.llm.common import in_slices, mix

UNDETERMINED = "und"
WORD_BITS = 64
NGRAM = 3
HASHES = 3
FILTER_POSITIONS = 1 << 20
# Rarer n-grams are left out, so a language has at most 1 / MIN_SHARE of them.
MIN_SHARE = 2e-5
# An n-gram is typical of the languages where it is at least this common,
# compared with the language where it is most common.
TYPICAL = 0.5
# Expected number of training documents per language; more are sampled by id.
TRAINING_DOCS = 2_000
# Long texts are worked through in pieces, so memory does not grow with them.
PIECE_CHARS = 1 << 16


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str, piece: int = PIECE_CHARS) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased letters, of ``piece`` characters at a
    time; whatever stands between two words counts as one blank. None for a text
    without letters."""
    text, after_letter, codes = f" {text.lower()} ", True, np.empty(0, np.uint64)
    for start in range(0, len(text), piece):
        new = np.frombuffer(text[start:start + piece].encode("utf-32-le", "replace"), "<u4")
        letter = _is_letter()[new]
        keep = letter | np.r_[after_letter, letter[:-1]]
        codes = np.r_[codes[-(NGRAM - 1):], np.where(letter, new, 32)[keep].astype(np.uint64)]
        after_letter = letter[-1]
        if len(codes) >= NGRAM:
            grams = np.zeros(len(codes) - NGRAM + 1, np.uint64)
            for i in range(NGRAM):
                grams = grams << np.uint64(21) | codes[i:len(codes) - NGRAM + 1 + i]
            yield mix(grams)


def _together(pieces: Iterator[np.ndarray], least: int = 16 * PIECE_CHARS) -> Iterator[np.ndarray]:
    """Join short pieces to arrays of ``least`` n-grams or a little more."""
    held, n = [], 0
    for piece in pieces:
        held.append(piece)
        n += len(piece)
        if n >= least:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


def _positions(grams: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """Double hashing: each position from the two halves of the n-gram's hash."""
    step = grams >> np.uint64(32) | np.uint64(1)
    for i in range(HASHES):
        yield (grams + np.uint64(i) * step) % np.uint64(n)


@dataclass(frozen=True)
class LanguageFilters:
    """Sliced filters: bit l of ``masks[i]``, counted through its words, is
    position i of language l's filter."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, Iterable[np.ndarray]], positions: int = FILTER_POSITIONS) -> LanguageFilters:
        """Filters of the n-grams of every language, given in one or more arrays."""
        masks = np.zeros((positions, -(-len(grams) // WORD_BITS)), np.uint64)
        for bit, language in enumerate(grams):
            for at in (at for piece in grams[language] for at in _positions(piece, positions)):
                masks[at, bit // WORD_BITS] |= np.uint64(1 << bit % WORD_BITS)
        return cls(tuple(grams), masks)

    def false_positives(self) -> np.ndarray:
        """Per language, the share of foreign n-grams that its filter reports."""
        return (self._counts(self.masks) / len(self.masks)) ** HASHES

    def _counts(self, masks: np.ndarray) -> np.ndarray:
        counts = [np.unpackbits(word.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                  for word in masks.T]
        return np.concatenate([*counts, np.empty(0, np.int64)])[:len(self.languages)]

    def decide(self, text: str | None, false_positives: np.ndarray) -> tuple[str, float]:
        """Language and score; ties go to the language listed first."""
        counts, total = np.zeros(len(self.languages), np.int64), 0
        for grams in ngrams(text or ""):
            found = np.full((len(grams), self.masks.shape[1]), np.uint64(0xFFFFFFFFFFFFFFFF))
            for at in _positions(grams, len(self.masks)):
                found &= self.masks[at]
            counts += self._counts(found)
            total += len(grams)
        if not total or not self.languages:
            return UNDETERMINED, 0.0
        shares = np.maximum(0.0, (counts / total - false_positives) / (1.0 - false_positives))
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum()) if shares[best] else 0.0


def fit_language_filters(training: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageFilters:
    """Learn the filters from ``text`` and ``lang`` of labelled documents.

    About ``docs_per_language`` documents of each language are read, chosen by
    a hash of doc_id; rows without a text or language are left out. Languages
    are listed by number of documents. Without rows no language is learned.
    """
    rows = training.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({}, positions=1)
    wanted = [(language, docs_per_language / n) for language, n in sizes.items()]
    wanted = F.broadcast(training.sparkSession.createDataFrame(wanted, "lang string, wanted double"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            for language, texts in batch.groupby("lang")["text"]:
                for found in _together(piece for t in texts for piece in ngrams(t)):
                    grams, n = np.unique(found, return_counts=True)
                    yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "n": n})

    counts = rows.join(wanted, "lang").filter(draw < F.col("wanted")).select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    found = common.filter(F.col("share") >= MIN_SHARE).select("lang", "gram", "share").toPandas()
    counts.unpersist()
    typical = found[found["share"] >= TYPICAL * found.groupby("gram")["share"].transform("max")]
    order = sorted(sizes, key=lambda x: (-sizes[x], x))
    grams = {x: [g.to_numpy().view(np.uint64)] for x, g in typical.groupby("lang")["gram"]}
    return LanguageFilters.build({x: grams.get(x, []) for x in order})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from
    its whole text alone. A null text or one without letters is ``und``, with
    score 0; rows without a doc_id are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rates = shared.value.false_positives()
        for batch in batches:
            found = [shared.value.decide(t, rates) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found], "score": [s for _, s in found]})

    rows = docs.filter("doc_id is not null").select("doc_id", "text")
    return rows.mapInPandas(identify, "doc_id long, lang_pred string, score double")
