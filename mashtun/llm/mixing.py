"""Mix the sources of a corpus to target weights.

The words of each source are packed into blocks of a fixed length. The mix is a
row of slots, cut into output shards. A multinomial draw says how many slots
each source gets in every shard, and over all shards each source fills its
quota. A source's slots are numbered on through
the shards, and a pseudorandom permutation of its block numbers says which
block goes into which slot: every block is used once before any is used again.
Everything follows from the seed and the rows, so a rerun gives the same mix.

Documents are packed inside cells of about ``DOCS_PER_CELL`` documents, and
blocks are found by (source, number); no source is gathered in one task. There
may be any number of sources: they are a table of their own, and a shard has
rows only for the sources that got slots in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mashtun.llm.common import in_slices, join_groups, mix, one_per_id, settled
from mashtun.operators.ordinal import number_in_order

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SLOTS_PER_SHARD = 65_536
DOCS_PER_CELL = 1_000
SHARDS_PER_TASK = 16
SEED = 20_11


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words wanted of each source, to ``source_no`` (from 0)
    and ``source_size``. ``weights`` repeat over the sources in order and share
    out the sum of the sizes. No target exceeds ``most`` times its source; what
    is above goes to the others by weight.

    A target is its weight times a level that all sources share. The level
    rises until none is above; each step sums the sources once, by weight.
    """
    turn = F.col("source_no") % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    limit, level, last = F.col("source_size") * F.lit(float(most)), 0.0, None
    while level != last:
        above = (weight * F.lit(level) > limit).alias("above")
        sums = sources.groupBy(turn.alias("turn"), above).agg(F.sum("source_size").alias("size"), F.count("*").alias("n"))
        sums = sorted(sums.collect())
        left = sum(r["size"] for r in sums) - most * sum(r["size"] for r in sums if r["above"])
        open_ = sum(weights[r["turn"]] * r["n"] for r in sums if not r["above"])
        last, level = level, left / open_ if open_ else float("inf")
    return sources.withColumn("target", F.least(weight * F.lit(level), limit))


def permute(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each ``index`` (below ``n``) in the permutation that ``key``
    names: a Feistel network over the next power of four, walked until the
    result is below ``n``."""
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        h, m, k = half[todo], low[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for round_ in range(4):
            left, right = right, left ^ mix(right ^ mix(k + np.uint64(round_))) & m
        out[todo] = left << h | right
        todo[todo] = out[todo] >= n[todo].astype(np.uint64)
    return out.astype(np.int64)


def _size():
    """Words of a text; none for null."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")


@dataclass(frozen=True)
class Mix:
    """``documents``: doc_id, size, source_no, source_size, target and its place in the blocks;
    ``sources``: source_no, source, source_size, target, n_blocks, quota;
    ``slots``: shard, source_no, slot, block."""

    documents: DataFrame
    sources: DataFrame
    slots: DataFrame
    block_words: int

    def pieces(self) -> DataFrame:
        """Words that each document has in each block: doc_id, source_no,
        block, first (word of the document) and words."""
        length = F.lit(self.block_words)
        start, end = F.col("start"), F.col("start") + F.col("size")
        rows = self.documents.filter("size > 0").select(
            "doc_id", "source_no", "first_block", start, end.alias("end"),
            F.explode(F.sequence(F.floor(start / length), F.floor((end - 1) / length))).alias("n"),
        )
        first = F.greatest(F.col("start"), F.col("n") * length)
        return rows.select(
            "doc_id", "source_no", (F.col("first_block") + F.col("n")).alias("block"),
            (first - F.col("start")).alias("first"),
            (F.least(F.col("end"), (F.col("n") + 1) * length) - first).alias("words"),
        )

    def uses(self) -> DataFrame:
        """How often the mix takes each piece: ``pieces`` and ``uses``."""
        counts = self.slots.groupBy("source_no", "block").agg(F.count("*").alias("uses"))
        return self.pieces().join(counts, ["source_no", "block"])

    def taken(self) -> DataFrame:
        """One row per document: doc_id, size, source_size, target, taken."""
        words = self.uses().groupBy("doc_id").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
        rows = self.documents.join(words, "doc_id", "left")
        return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS,
                slots_per_shard: int = SLOTS_PER_SHARD, seed: int = SEED) -> Mix:
    """Draw the mix of all documents.

    Sources are taken in code point order with null, which is a source of its
    own, last. A null text has no words. Rows without a doc_id are left out;
    of rows with the same doc_id the longest counts. Without words nothing is
    taken.
    """
    size = _size()
    rows = docs.filter("doc_id is not null").select("doc_id", F.struct(size.alias("size"), "source").alias("d"))
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")  # empty for null alone
    rows = settled(rows.groupBy("doc_id").agg(F.max("d").alias("d")).select("doc_id", "d.size", "d.source").select("*", name))

    found = rows.groupBy("source", "name").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    found = number_in_order(found, [F.col("source").asc_nulls_last()], "source_no").withColumn("source_no", F.col("source_no") - 1)
    sources = settled(source_targets(settled(found), weights))

    cell = F.pmod(F.xxhash64("doc_id"), F.floor(F.col("docs") / DOCS_PER_CELL) + 1).alias("cell")
    packed = join_groups(rows.drop("source"), sources.drop("source"), "name", "docs", rows.count())
    packed = packed.select("doc_id", "size", "source_no", "source_size", "target", cell)
    start = F.sum("size").over(Window.partitionBy("source_no", "cell").orderBy("doc_id")) - F.col("size")
    packed = packed.withColumn("start", start)
    cells = packed.groupBy("source_no", "cell").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    first = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("cell")) - F.col("blocks")
    cells = settled(cells.withColumn("first_block", first))
    packed = settled(packed.join(cells.drop("blocks"), ["source_no", "cell"]))

    n_blocks = F.col("n_blocks")
    quota = F.least(F.rint(F.col("target") * n_blocks / F.greatest("source_size", F.lit(1))).cast("long"), n_blocks * MAX_REPEATS)
    sources = sources.join(cells.groupBy("source_no").agg(F.sum("blocks").alias("n_blocks")), "source_no")
    sources = settled(sources.select("source_no", "source", "source_size", "target", "n_blocks", quota.alias("quota")))
    return Mix(packed, sources, _slots(sources, slots_per_shard, seed), block_words)


def _shards_of(quota: int, total: int, slots_per_shard: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Deal ``quota`` of ``total`` slots to the shards by their sizes: the shards
    that get any, and how many. A multinomial draw, made slot by slot where
    there are fewer slots than shards."""
    shards = -(-total // slots_per_shard)
    if quota < shards:
        return np.unique(rng.integers(total, size=quota) // slots_per_shard, return_counts=True)
    sizes = np.full(shards, slots_per_shard)
    sizes[-1] = total - (shards - 1) * slots_per_shard
    drawn = rng.multinomial(quota, sizes / total)
    return np.flatnonzero(drawn), drawn[drawn > 0]


def _slots(sources: DataFrame, slots_per_shard: int, seed: int) -> DataFrame:
    """Blocks in the slots of every shard."""
    total = sources.agg(F.sum("quota")).first()[0] or 0
    tasks = total // (slots_per_shard * SHARDS_PER_TASK) + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            drawn = [_shards_of(q, total, slots_per_shard, np.random.default_rng((seed, i))) for i, q in zip(batch["source_no"], batch["quota"])]
            rows = batch.loc[batch.index.repeat([len(n) for _, n in drawn]), ["source_no", "n_blocks"]]
            yield rows.assign(shard=np.concatenate([s for s, _ in drawn]), first=np.concatenate([np.cumsum(n) - n for _, n in drawn]),
                              n=np.concatenate([n for _, n in drawn]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["n"].cumsum() // slots_per_shard):
                each = rows.loc[rows.index.repeat(rows["n"])]
                slot = each["first"].to_numpy() + each.groupby(level=0).cumcount().to_numpy()
                n, source = each["n_blocks"].to_numpy(), each["source_no"].to_numpy()
                key = np.uint64(seed) << np.uint64(40) | source.astype(np.uint64) << np.uint64(8) | (slot // n).astype(np.uint64)
                yield pd.DataFrame({"shard": each["shard"].to_numpy(), "source_no": source, "slot": slot, "block": permute(slot % n, n, mix(key))})

    rows = sources.filter("quota > 0").select("source_no", "n_blocks", "quota").repartition(tasks, "source_no")
    dealt = rows.mapInPandas(deal, "source_no long, n_blocks long, shard long, first long, n long")
    return dealt.repartition(tasks, "shard", "source_no").mapInPandas(place, "shard long, source_no long, slot long, block long")


def mixed_documents(docs: DataFrame, mix_: Mix) -> DataFrame:
    """The mix as documents: all columns of ``docs``, with the words taken.

    A document whose blocks are used up to n times gives n rows; the k-th holds
    the text of its blocks that are used at least k times, in order. Documents
    of which nothing is taken are gone. Of rows with the same doc_id the longest
    is the one that was mixed. ``n_chars``, where there is one, is the
    length of the new text.
    """
    docs = one_per_id(docs.filter("doc_id is not null"), _size(), "source", "text")
    plan = mix_.uses().groupBy("doc_id").agg(F.collect_list(F.struct("first", "words", "uses")).alias("taken_pieces"))
    plan = plan.withColumnRenamed("doc_id", "taken_id")
    rows = docs.join(plan, F.col("doc_id") == F.col("taken_id")).drop("taken_id")
    cut = rows.select("doc_id", "text", "taken_pieces").mapInPandas(_cut, "doc_id long, text string")
    others = docs.drop("text")
    out = cut.join(others, "doc_id")
    columns = [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return out.select(*columns)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    word = re.compile(WORD)
    for batch in batches:
        ids, texts = [], []
        for doc_id, text, pieces in zip(batch["doc_id"], batch["text"], batch["taken_pieces"]):
            starts = [m.start() for m in word.finditer(text)] + [len(text)]
            pieces = sorted((p["first"], p["words"], p["uses"]) for p in pieces)
            for k in range(1, max(p[2] for p in pieces) + 1):
                ids.append(doc_id)
                texts.append("".join(text[starts[a]:starts[a + n]] for a, n, uses in pieces if uses >= k))
        yield pd.DataFrame({"doc_id": ids, "text": texts})
