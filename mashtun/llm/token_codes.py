"""Token ids on disk as directly addressable codes.

An id is split into bytes. Level 0 holds the lowest byte of every id, level 1
the next byte of those ids that have one, and so on. A bitmap on each level
marks the ids that continue on the next, and a rank directory counts the marks
before every block of the bitmap. The position of a token's next byte is the
number of marks before it, so any token is read without decoding those around it.

Files are written by Spark: each row of the Parquet table is a self-contained
segment of whole documents in ascending doc_id order, so a retried task leaves
no partial file behind, and any store that Spark can reach will do.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

RANK_BLOCK = 64  # bytes of bitmap for each entry of the rank directory
IDS_PER_SEGMENT = 500_000
ENCODED_AT_ONCE = 1 << 20  # characters
SEGMENT_SCHEMA = "part int, segment int, doc_ids array<long>, lengths array<long>, n_ids long, codes binary"


def pack(ids: np.ndarray) -> bytes:
    """Ids (unsigned, up to 32 bits) as directly addressable codes: for each
    level the number of its ids, their bytes, the bitmap and the directory."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bitmap).astype("<u4"), np.arange(0, len(bitmap), RANK_BLOCK)) if len(bitmap) else []
        directory = np.cumsum(np.r_[0, counts][:-1] if len(bitmap) else [], dtype="<u4")
        levels.append((len(rest), (rest & 0xFF).astype(np.uint8), bitmap, directory.astype("<u4")))
        rest = rest[more] >> 8
    return struct.pack("<I", len(levels)) + b"".join(
        struct.pack("<I", n) + chunks.tobytes() + bitmap.tobytes() + directory.tobytes()
        for n, chunks, bitmap, directory in levels
    )


class TokenCodes:
    """Reads packed ids: one with ``codes[i]``, a range with ``codes.slice(i, j)``."""

    def __init__(self, packed: bytes):
        self.levels = []
        at = 4
        for _ in range(struct.unpack_from("<I", packed)[0]):
            n = struct.unpack_from("<I", packed, at)[0]
            marks = -(-n // 8)
            blocks = -(-marks // RANK_BLOCK)
            chunks = np.frombuffer(packed, np.uint8, n, at + 4)
            bitmap = np.frombuffer(packed, np.uint8, marks, at + 4 + n)
            directory = np.frombuffer(packed, "<u4", blocks, at + 4 + n + marks)
            self.levels.append((chunks, bitmap, directory))
            at += 4 + n + marks + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _rank(bitmap: np.ndarray, directory: np.ndarray, i: int) -> int:
        """Marks before position ``i``."""
        if i >= 8 * len(bitmap):
            return int(directory[-1]) + int(np.bitwise_count(bitmap[(len(directory) - 1) * RANK_BLOCK:]).sum()) if len(bitmap) else 0
        byte = i >> 3
        block = byte // RANK_BLOCK
        before = int(directory[block]) + int(np.bitwise_count(bitmap[block * RANK_BLOCK:byte]).sum())
        return before + (int(bitmap[byte]) & (1 << (i & 7)) - 1).bit_count()

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (chunks, bitmap, directory) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(bitmap, directory, i)
        return value

    def slice(self, start: int, end: int) -> np.ndarray:
        """Ids from ``start`` up to before ``end``."""
        chunks, bitmap, directory = self.levels[0]
        ids = chunks[start:end].astype("<u4")
        where = np.arange(len(ids))
        for level in range(1, len(self.levels)):
            bits = np.unpackbits(bitmap[start >> 3:-(-end // 8)], bitorder="little")[start & 7:][:end - start]
            where = where[bits.astype(bool)]
            start, end = self._rank(bitmap, directory, start), self._rank(bitmap, directory, end)
            chunks, bitmap, directory = self.levels[level]
            ids[where] |= chunks[start:end].astype("<u4") << np.uint32(8 * level)
        return ids


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a byte as the character with its code, or as
    one from 256 on if that would not be printed."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in printed)
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def _known(character: str) -> bool:
    """Whether Python's own Unicode tables hold a character."""
    return unicodedata.category(character) != "Cn"


class WordIds:
    """Ids of texts under a byte-level BPE tokenizer that lower-cases, drops white
    space and has tokens of their own for the ends of words.

    Words are marked at their end by a control character, which makes the vocabulary
    a plain one over bytes: a letter and the mark merge first. tiktoken then encodes
    whole texts, several times as fast as the tokenizers library. That library gets
    the texts with the control character itself or with characters that came to
    Unicode later than to its tables.
    """

    MARK = "\x01"
    SUFFIX = "</w>"

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        parts = json.loads(definition)
        if parts["model"]["end_of_word_suffix"] != self.SUFFIX:
            raise ValueError(f"words of the tokenizer must end in {self.SUFFIX}")
        special = {token["content"] for token in parts["added_tokens"]}
        byte_of, ranks = _byte_of_letter(), {}
        for token, number in parts["model"]["vocab"].items():
            if token not in special:
                letters = token.removesuffix(self.SUFFIX)
                ranks[bytes(map(byte_of.get, letters)) + self.MARK.encode() * (letters != token)] = number
        self.encoding = tiktoken.Encoding("words", pat_str=rf"[^\s{self.MARK}]+{self.MARK}", mergeable_ranks=ranks, special_tokens={})
        words = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(words.replace(r"\s", r"\p{White_Space}"))
        # Searching for a set of characters is only fast within the first plane.
        self.odd = re.compile(f"[{self.MARK}{''.join(c for c in map(chr, range(1 << 16)) if not _known(c))}]")
        self.far = re.compile("[\U00010000-\U0010ffff]")

    def _encode(self, text: str) -> list[int]:
        if self.odd.search(text) or not all(map(_known, self.far.findall(text))):
            return self.library.encode(text, add_special_tokens=False).ids
        # A capital sigma becomes the same letter wherever it stands.
        folded = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return self.encoding.encode_ordinary(self.MARK.join([*self.words.findall(folded), ""]))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers. Long texts are
        encoded in parts, cut at blanks."""
        parts, at = [], 0
        while at < len(text):
            end = text.find(" ", at + ENCODED_AT_ONCE)
            end = len(text) if end < 0 else end
            parts.append(np.array(self._encode(text[at:end]), "<u4").tobytes())
            at = end
        return b"".join(parts)


@cache
def word_ids(definition: str) -> WordIds:
    """One encoder per Python process, which Spark uses for many tasks."""
    return WordIds(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids of all
    documents in ascending doc_id order to a new table at ``path``.

    A null text counts as empty and leaves only its end; rows without a doc_id
    are left out. Raises if something is at ``path``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        words, part, number = word_ids(shared.value), TaskContext.get().partitionId(), 0
        names: list[int] = []
        ids: list[bytes] = []

        def segment() -> pd.DataFrame:
            lengths = [len(x) // 4 for x in ids]
            codes = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({"part": [part], "segment": [number], "doc_ids": [list(names)], "lengths": [lengths],
                                 "n_ids": [sum(lengths)], "codes": [codes]})

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_list(), batch["text"]):
                names.append(doc_id)
                ids.append(words.encode(text or "") + end)
                held += len(ids[-1]) // 4
                if held >= IDS_PER_SEGMENT:
                    yield segment()
                    names, ids, held, number = [], [], 0, number + 1
        if names:
            yield segment()

    rows = docs.filter("doc_id is not null").select("doc_id", "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (binary: little-endian unsigned 32-bit integers) of every document."""
    table = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    # One row per written file: the only ordering over all of them.
    before_part = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    parts = parts.select("part", before_part.alias("before_part"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = table.select("part", "segment", "n_ids").withColumn("within", within).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("before_part") + F.col("within")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                codes, ends = TokenCodes(row.codes), np.cumsum(row.lengths)
                first = ends - row.lengths
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.start + first,
                                    "ids": [codes.slice(a, b).tobytes() for a, b in zip(first.tolist(), ends.tolist())]})

    rows = table.join(starts, ["part", "segment"]).select("doc_ids", "lengths", "start", "codes")
    return rows.mapInPandas(documents, "doc_id long, start long, ids binary")
