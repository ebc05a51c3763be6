"""Phrases whose words occur together more often than chance would have it.

Texts are parsed into chunks that begin where their content says so, hence a
passage found in many documents gives the same chunks in each. The distinct
chunks, with how often each was parsed, are the dictionary. Phrases are counted
in the dictionary alone, weighted by these frequencies. A chunk repeats the first
words of the one after it, so that phrases over the boundary are seen; a phrase
belongs to the chunk in which it starts and counts once.

No phrase is more frequent than a part of it. So words are counted first, then
short keys of the pairs of frequent words, and only then phrases made of frequent
pairs. Which words and pairs are frequent is looked up in bitmaps of bounded size.
Where these or the keys err, a rare phrase is counted for nothing; the counts of
phrases are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mashtun.llm.common import join_groups, mix, new_folder, settled

# Marks in a chunk: the end of a piece of text, and the end of the chunk's own words.
PIECE_END, OWN_END, CHUNK_END = b".", b",", b";"
PIECE_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(PIECE_SEPARATORS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", PIECE_END * 10 + b" abcdefghijklmnopqrstuvwxyz")
WORDS_PER_CHUNK = 32  # on average
BYTES_AT_ONCE = 8 << 20
BITMAP_BITS = (1 << 15, 1 << 29)  # least and most
BITS_PER_KEY = 16


def parse(text: str, overlap: int) -> list[bytes]:
    """Chunks of a text in lower case (A-Z): its words, separated by blanks, with
    PIECE_END between pieces; then OWN_END and up to ``overlap`` words that follow.

    A chunk starts at each word whose next eight bytes have a certain hash.
    """
    folded = text.encode().translate(FOLD)
    data = np.frombuffer(folded + bytes(8), np.uint8)
    inside = (data[:-8] != 32) & (data[:-8] != PIECE_END[0])
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return []
    following = np.ndarray(len(folded) + 1, "<u8", data, strides=(1,))[starts]
    first = np.flatnonzero(mix(following) % np.uint64(WORDS_PER_CHUNK) == 0)
    first = first if len(first) and first[0] == 0 else np.r_[0, first]
    cuts = [*starts[first].tolist(), len(folded)]
    ends = [*np.r_[starts, [len(folded)] * overlap][first[1:] + overlap].tolist(), len(folded)]
    chunks = []
    for start, cut, end in zip(cuts, cuts[1:], ends):
        own = folded[start:cut].replace(PIECE_END, b" . ").strip()
        after = b"" if own.endswith(PIECE_END) else folded[cut:end].partition(PIECE_END)[0]
        chunks.append(b" ".join([*own.split(), OWN_END, *after.split()]))
    return chunks


def chunk_dictionary(docs: DataFrame, overlap: int) -> DataFrame:
    """Distinct chunks per lang, and how often each was parsed: lang, chunk, n."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.iloc[start:start + 500]
                found = [parse(text, overlap) for text in rows["text"]]
                yield pd.DataFrame({"lang": np.repeat(rows["lang"].to_numpy(), [len(f) for f in found]),
                                    "chunk": [chunk for f in found for chunk in f]})

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    return texts.mapInPandas(chunks, "lang string, chunk binary").groupBy("lang", "chunk").agg(F.count("*").alias("n"))


class Bitmap:
    """A set of 32-bit keys that may seem to hold a few more than it does."""

    def __init__(self, keys: DataFrame):
        least, most = BITMAP_BITS
        self.size = min(max(least, 1 << (BITS_PER_KEY * keys.count()).bit_length()), most)
        place = keys.select((F.col("key") % self.size).alias("place"))
        blocks = place.groupBy(F.expr(f"place div {least}").alias("block")).agg(
            F.bitmap_construct_agg(F.col("place") % least).alias("bits"))
        self.bits = np.zeros(self.size >> 3, np.uint8)
        for block, bits in blocks.collect():  # 4 KB each, 64 MB in all at most
            self.bits[block * least >> 3:(block + 1) * least >> 3] = np.frombuffer(bits, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys.astype(np.int64) % self.size
        return (self.bits[place >> 3] >> (place & 7) & 1).astype(bool)


WORD_KEY = "crc32(concat(encode(lang, 'UTF-8'), x'0A', phrase))"


def word_keys(lang: str, words: Sequence[bytes]) -> np.ndarray:
    """WORD_KEY of some words."""
    seed = zlib.crc32(lang.encode() + b"\n")
    return np.fromiter((zlib.crc32(word, seed) for word in words), np.uint64, len(words))


def phrases_in(chunks: Sequence[bytes], weights: np.ndarray, sizes: Sequence[int], lang: str,
               frequent: Mapping[int, Bitmap], as_keys: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of each of ``sizes`` words in some chunks, or keys made from those of
    their words, with their counts. Left out are phrases with a part that is not
    frequent, where that is known."""
    tokens = [PIECE_END, OWN_END, CHUNK_END, *b" ; ".join([*chunks, b""]).split()]
    codes, words = pd.factorize(np.array(tokens, object))
    codes = codes[3:]
    chunk = np.cumsum(codes == 2) - (codes == 2)
    borrowed = np.cumsum(codes == 1) > chunk  # after the chunk's own words
    stays = codes != 1
    codes, own, weight = codes[stays], ~borrowed[stays], weights[chunk[stays]]
    del tokens, chunk, borrowed, stays

    known, phrase, texts, keys = codes > 2, codes, words, word_keys(lang, words)
    of_words = keys
    for size in range(1, max(sizes) + 1):
        if size > 1:
            at = np.flatnonzero(known[:-1] & known[1:])
            found, values = pd.factorize(phrase[at] * len(words) + codes[at + size - 1])
            start, last = values // len(words), values % len(words)
            keys = mix(keys[start] << np.uint64(32) | of_words[last]) >> np.uint64(32)
            texts = keys if as_keys else texts[start] + (b" " + words)[last]
            known, phrase = known[:-1] & known[1:], np.zeros(max(len(known) - 1, 0), np.int64)
            phrase[at] = found
        if size in frequent and len(keys):
            known = known & frequent[size].holds(keys)[phrase]
        if size in sizes:
            counted = known & own[:len(known)]
            counts = np.bincount(phrase[counted], weight[:len(known)][counted], len(keys)).astype(np.int64)
            yield texts[counts > 0], counts[counts > 0]


def count_phrases(dictionary: DataFrame, sizes: Sequence[int], frequent: Mapping[int, Bitmap], as_keys: bool = False) -> DataFrame:
    """Occurrences ``f`` of phrases of some numbers of words, per lang and phrase
    (binary), or per key: phrases that share a key are then counted together."""
    shared = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def counted() -> Iterator[pd.DataFrame]:
            for lang, rows in pd.concat(held).groupby("lang"):
                for found, f in phrases_in(rows["chunk"].to_list(), rows["n"].to_numpy(), sizes, lang, shared.value, as_keys):
                    yield pd.DataFrame({"key": found.astype(np.int64), "f": f} if as_keys else {"lang": lang, "phrase": found, "f": f})

        n_bytes = 0
        for batch in batches:
            held.append(batch)
            n_bytes += batch["chunk"].str.len().sum()
            if n_bytes > BYTES_AT_ONCE:
                yield from counted()
                held, n_bytes = [], 0
        if n_bytes:
            yield from counted()

    by = "key long" if as_keys else "lang string, phrase binary"
    found = dictionary.mapInPandas(count, f"{by}, f long")
    return found.groupBy(*found.columns[:-1]).agg(F.sum("f").alias("f"))


def score_phrases(words: DataFrame, phrases: DataFrame, totals: DataFrame, longest: int) -> DataFrame:
    """Scores of frequent phrases, without those that a longer one makes redundant.

    ``words`` and ``phrases`` have lang, phrase and f, ``totals`` lang and n.
    """
    size = F.size(F.split("phrase", " "))
    k = F.explode(F.sequence(F.lit(1), size - 1))
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), size.alias("size"), k.alias("k"))
    sides = F.explode(F.array(
        F.struct(F.lit("l").alias("side"), F.expr("substring_index(phrase, ' ', k)").alias("part")),
        F.struct(F.lit("r").alias("side"), F.expr("substring_index(phrase, ' ', k - size)").alias("part"))))
    cuts = cuts.select("*", sides.alias("cut")).select("lang", "phrase", "a", "size", "k", "cut.side", F.struct("lang", "cut.part").alias("part"))
    cuts = settled(cuts)

    # Many phrases share a part such as "of the".
    counts = words.unionByName(phrases).select(F.struct("lang", F.col("phrase").alias("part")).alias("part"), "f")
    uses = cuts.groupBy("part").agg(F.count("*").alias("uses"))
    cuts = settled(join_groups(cuts, counts.join(uses, "part"), "part", "uses", cuts.count()))

    # A phrase in a longer one that is as frequent is also in one with just one more word.
    outer = ((F.col("side") == "l") & (F.col("k") == F.col("size") - 1)) | ((F.col("side") == "r") & (F.col("k") == 1))
    redundant = cuts.filter(outer & (F.col("a") >= F.col("f"))).select("part.*").distinct().withColumnRenamed("part", "phrase")

    part = lambda i, side: F.max(F.when((F.col("k") == i) & (F.col("side") == side), F.col("f")))
    wide = cuts.groupBy("lang", "phrase", "a").agg(*[part(i, s).alias(f"{s}{i}") for i in range(1, longest) for s in "lr"])
    wide = wide.join(redundant, ["lang", "phrase"], "left_anti").join(totals, "lang")
    exact = lambda column: F.col(column).cast("decimal(19,0)")

    def scored(i: int):
        ratio = F.call_function("div", F.lit(1000) * exact("a") * exact("n"), exact(f"l{i}") * exact(f"r{i}"))
        return F.when(F.col(f"l{i}").isNotNull(), F.struct(
            ratio.alias("score"), F.lit(i).alias("k"), F.col(f"l{i}").alias("l"), F.col(f"r{i}").alias("r")))

    lowest = F.array_min(F.array(*map(scored, range(1, longest))))
    return wide.select("lang", "phrase", "a", "n", lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each lang by how much more often they occur than
    their parts would meet by chance: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``longest`` words within a piece of text and occur ``a`` >=
    ``least`` times. Cut in two, their parts occur ``l`` and ``r`` times among ``n``
    words; the score is 1000 * a * n / (l * r), rounded down, at the cut where it is
    lowest. Phrases inside a longer one that is as frequent are left out. Equal
    scores are ranked by frequency, then by the bytes of the phrase.

    A null text counts as empty, a null lang as ``und``; repeated rows count each
    time. Without a frequent phrase there are no rows.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "chunks")
    chunk_dictionary(docs, longest - 1).write.parquet(path)
    dictionary = spark.read.parquet(path)

    counted = new_folder(spark, "words")
    count_phrases(dictionary, [1], {}).write.parquet(counted)
    words = spark.read.parquet(counted)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    words = words.filter(F.col("f") >= least)
    frequent = {1: Bitmap(words.select(F.expr(WORD_KEY).alias("key")))}
    pairs = settled(count_phrases(dictionary, [2], frequent, as_keys=True).filter(F.col("f") >= least))
    frequent[2] = Bitmap(pairs)
    phrases = settled(count_phrases(dictionary, range(2, longest + 1), frequent).filter(F.col("f") >= least))

    as_text = lambda df: df.withColumn("phrase", F.col("phrase").cast("string"))
    found = score_phrases(as_text(words), as_text(phrases), totals, longest)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
