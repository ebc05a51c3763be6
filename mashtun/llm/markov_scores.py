"""Score documents with a hidden Markov language model.

Texts are sequences of words with an end token. Words that make up at least one
part in ``SYMBOL_PARTS`` of the training tokens are symbols of the hidden Markov
model; every other word counts as one of ``CLASSES`` classes by its ending, and
has a probability within its class from its own count. Baum-Welch trains the latent
states: each partition sums its expected counts, Spark adds them up per symbol,
and the driver, which only ever sees one row per symbol, updates the model.
The scaled forward recursion then gives the exact likelihood of each whole text.

Counts of common words travel to the tasks; at most one word in ``KNOWN_PARTS``
can be that common. All other words meet their counts in a join, where none of
them is frequent enough to fill a partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mashtun.llm.common import in_slices, settled, some_rows

STATES = 8
SYMBOL_PARTS = 10_000
KNOWN_PARTS = 1_000_000
CLASSES = 256
TRAINING_PASSES = 3
# The first estimate comes from a few documents; every pass reads all of them.
FIRST_DOCS = 600
FIRST_PASSES = 25
SEGMENT = 256
SEGMENTS_AT_ONCE = 512
END = b""


def split_words(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, and the end token."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def word_class(word: bytes) -> int:
    return crc32(word[-2:]) % CLASSES


@dataclass(frozen=True)
class HiddenMarkov:
    """``start`` (K), ``move`` (K x K) and ``emit`` (symbols x K)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, smooth: float = 1e-3) -> HiddenMarkov:
        """Probabilities from expected counts, each mixed with a little of the
        overall distribution so that nothing is impossible."""
        overall = emit.sum(axis=1, keepdims=True) + 1.0
        share = emit / np.maximum(emit.sum(axis=0), 1e-300)
        scale = lambda x: (x + 1e-9) / (x + 1e-9).sum(axis=-1, keepdims=True)
        flat = 1.0 / len(start)
        return cls((1 - smooth) * scale(start) + smooth * flat, (1 - smooth) * scale(move) + smooth * flat,
                   (1 - smooth) * share + smooth * overall / overall.sum())

    @classmethod
    def first(cls, symbols: np.ndarray, n_symbols: int, states: int, seed: int = 0) -> HiddenMarkov:
        rng = np.random.default_rng(seed)
        counts = np.bincount(symbols, minlength=n_symbols)[:, None] * rng.uniform(0.5, 1.5, (n_symbols, states))
        return cls.from_counts(np.ones(states), np.eye(states) * 20 * states + 1, counts, smooth=0.01)

    def log10_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Scaled forward recursion, all sequences side by side."""
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        symbols, lengths = np.concatenate([sequences[i] for i in order]), lengths[order]
        starts = np.cumsum(lengths) - lengths
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        total, state = np.zeros(len(order)), None
        for t, n in enumerate(active):
            state = (self.start if state is None else state[:n] @ self.move) * self.emit[symbols[starts[:n] + t]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(order))
        out[order] = total
        return out

    def expected_counts(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts over rows of symbols padded with -1."""
        n, length = segments.shape
        k, valid = len(self.start), segments >= 0
        emitted = np.where(valid.T[:, :, None], self.emit[segments.T], 1.0)
        forward, scale = np.empty((length, n, k)), np.empty((length, n, 1))
        for t in range(length):
            now = (self.start if t == 0 else forward[t - 1] @ self.move) * emitted[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            forward[t] = now / scale[t]
        emitted /= scale
        backward, moves = np.ones((n, k)), np.zeros((k, k))
        posterior = np.empty_like(forward)
        for t in range(length - 1, -1, -1):
            posterior[t] = forward[t] * backward
            if t:
                weighted = emitted[t] * backward
                moves += forward[t - 1].T @ (weighted * valid[:, t, None])
                backward = weighted @ self.move.T
        seen = valid.T.ravel()
        symbols, weights = segments.T.ravel()[seen], posterior.reshape(-1, k)[seen]
        emit = np.stack([np.bincount(symbols, weights[:, i], len(self.emit)) for i in range(k)], axis=1)
        return posterior[0].sum(axis=0), moves * self.move, emit


def cut(sequences: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Training segments as padded tables of at most SEGMENTS_AT_ONCE rows."""
    pieces = [s[i:i + SEGMENT] for s in sequences for i in range(0, len(s), SEGMENT)]
    for i in range(0, len(pieces), SEGMENTS_AT_ONCE):
        rows = pieces[i:i + SEGMENTS_AT_ONCE]
        table = np.full((len(rows), max(map(len, rows))), -1, np.int64)
        for row, piece in zip(table, rows):
            row[:len(piece)] = piece
        yield table


def _sum_counts(model: HiddenMarkov, sequences: list[np.ndarray], totals: list[np.ndarray] | None) -> list[np.ndarray] | None:
    for table in cut(sequences):
        found = model.expected_counts(table)
        totals = [a + b for a, b in zip(totals, found)] if totals else list(found)
    return totals


@dataclass(frozen=True)
class Vocabulary:
    """Common words with their symbol and count, and the totals of all words."""

    places: dict[bytes, int]
    symbols: np.ndarray
    counts: np.ndarray
    class_sizes: np.ndarray
    tokens: int
    types: int

    @property
    def n_symbols(self) -> int:
        return CLASSES + int((self.symbols >= CLASSES).sum())

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Symbols of a text, places of its words (-1: not common) and the words that are not common."""
        words = split_words(text)
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        rare = [words[i] for i in np.flatnonzero(places < 0)]
        symbols = self.symbols[places]
        symbols[places < 0] = [word_class(w) for w in rare]
        return symbols, places, rare


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary; the end token is empty) and ``n`` over all texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"]:
                found.update(split_words(text))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.filter(F.col("n") * KNOWN_PARTS >= tokens).orderBy(F.desc("n"), "word").toPandas()
    ending = (F.crc32(F.expr("substring(word, -2, 2)")) % CLASSES).alias("class")
    rest = counts.filter(F.col("n") * SYMBOL_PARTS < tokens).groupBy(ending).agg(F.sum("n") + F.count("*")).collect()
    class_sizes = np.ones(CLASSES)
    for of, size in rest:
        class_sizes[of] += size
    words, n = [bytes(w) for w in common["word"]], common["n"].to_numpy(np.int64)
    frequent = n * SYMBOL_PARTS >= tokens
    symbols = np.where(frequent, CLASSES + np.cumsum(frequent) - 1, [word_class(w) for w in words]).astype(np.int64)
    # The place -1 reads the last item, which stands for words without a place.
    return Vocabulary({w: i for i, w in enumerate(words)}, np.r_[symbols, 0], np.r_[n, 0], class_sizes, tokens, types)


def train(encoded: DataFrame, n_symbols: int, states: int = STATES) -> HiddenMarkov:
    """Fit the model to ``symbols`` (binary, 16 bits each) of all rows."""
    first = some_rows(encoded, ["doc_id"], FIRST_DOCS).select("symbols").collect()
    sample = [np.frombuffer(r[0], "<u2").astype(np.int64) for r in first]
    model = HiddenMarkov.first(np.concatenate(sample) if sample else np.zeros(0, np.int64), n_symbols, states)
    for _ in range(FIRST_PASSES if sample else 0):
        model = HiddenMarkov.from_counts(*_sum_counts(model, sample, None))

    columns = [f"s{i}" for i in range(states)]
    for _ in range(TRAINING_PASSES if sample else 0):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            totals = None
            for batch in batches:
                totals = _sum_counts(shared.value, [np.frombuffer(s, "<u2").astype(np.int64) for s in batch["symbols"]], totals)
            if totals:
                start, move, emit = totals
                seen = np.flatnonzero(emit.any(axis=1))
                rows = pd.DataFrame(np.vstack([start, move, emit[seen]]), columns=columns)
                yield rows.assign(row=np.r_[np.arange(states + 1), seen + states + 1])

        sums = encoded.select("symbols").mapInPandas(expect, ", ".join(f"{c} double" for c in columns) + ", row long")
        counts = np.zeros((states + 1 + n_symbols, states))
        for row, *values in sums.groupBy("row").agg(*map(F.sum, columns)).collect():
            counts[row] = values
        model = HiddenMarkov.from_counts(counts[0], counts[1:states + 1], counts[states + 1:])
    return model


def score_documents(docs: DataFrame, training: str) -> DataFrame:
    """log10 probabilities of all texts, learned from the rows where the SQL
    condition ``training`` holds.

    Returns one row per row with a doc_id: doc_id, n_tokens (words and the end),
    n_known (those seen in training), train_tokens, base_score (each word by its
    own frequency) and score (hidden Markov model). A null text counts as empty.
    """
    rows = docs.filter("doc_id is not null").select("doc_id", "text", F.xxhash64("text").alias("text_hash"),
                                                    F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    counts = settled(count_words(rows.filter("training")))
    vocabulary = build_vocabulary(counts)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = shared.value
        logs, class_logs = np.log10(v.counts + 1), np.log10(v.class_sizes)
        for batch in in_slices(batches):
            out = []
            for text in batch["text"]:
                symbols, places, rare = v.encode(text)
                log, in_class = logs[places], symbols < CLASSES
                within = log[in_class].sum() - class_logs[symbols[in_class]].sum()
                out.append((len(places), len(places) - len(rare), log.sum(), within, symbols.astype("<u2").tobytes()))
            found = pd.DataFrame(out, columns=["n_tokens", "n_common", "log_counts", "log_within", "symbols"])
            yield pd.concat([batch[["doc_id", "text_hash", "training"]].reset_index(drop=True), found], axis=1)

    encoded = settled(rows.mapInPandas(encode, "doc_id long, text_hash long, training boolean, n_tokens long, n_common long, "
                                               "log_counts double, log_within double, symbols binary"))
    model = docs.sparkSession.sparkContext.broadcast(train(encoded.filter("training"), vocabulary.n_symbols))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = model.value.log10_likelihood([np.frombuffer(s, "<u2") for s in batch["symbols"]])
            yield batch.drop(columns="symbols").assign(score=found + batch["log_within"])

    scored = encoded.drop("training").mapInPandas(score, "doc_id long, text_hash long, n_tokens long, n_common long, "
                                                         "log_counts double, log_within double, score double")
    rare = _rare_words(rows, shared, counts, vocabulary.tokens)
    # Rows that repeat a doc_id and text share the sums of their rare words.
    share = F.when(F.col("n_rare") > 0, (F.col("n_tokens") - F.col("n_common")) / F.col("n_rare")).otherwise(0.0)
    log = F.coalesce(F.col("rare_log") * share, F.lit(0.0))
    same = (scored["doc_id"] == rare["id"]) & scored["text_hash"].eqNullSafe(rare["hash"])
    floor = float(np.log10(vocabulary.tokens + vocabulary.types + 1))
    return scored.join(rare, same, "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce(F.rint(F.col("rare_known") * share), F.lit(0.0)).cast("long")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log - F.col("n_tokens") * floor).alias("base_score"), (F.col("score") + log).alias("score"))


def _rare_words(rows: DataFrame, shared, counts: DataFrame, tokens: int) -> DataFrame:
    """Per document, the sum of log10(count + 1) over its words that are not common."""

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = shared.value.places
        for batch in in_slices(batches):
            found = [Counter(w for w in split_words(t) if w not in places) for t in batch["text"]]
            sizes = [len(f) for f in found]
            yield pd.DataFrame({
                "id": batch["doc_id"].repeat(sizes).to_numpy(), "hash": batch["text_hash"].repeat(sizes).to_numpy(),
                "word": [w for f in found for w in f], "times": [n for f in found for n in f.values()],
            })

    words = rows.select("doc_id", "text_hash", "text").mapInPandas(rare, "id long, hash long, word binary, times long")
    n = F.coalesce("n", F.lit(0))
    return words.join(counts.filter(F.col("n") * KNOWN_PARTS < tokens), "word", "left").groupBy("id", "hash").agg(
        F.sum("times").alias("n_rare"), F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(n + 1)).alias("rare_log"))
