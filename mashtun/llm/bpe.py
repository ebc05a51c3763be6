"""Byte-level BPE encoding and decoding over a table of documents.

A text is cut into pre-tokens by a pattern, and each pre-token becomes ids in
one of two ways. If the whole pre-token is in the vocabulary, a minimal perfect
hash gives its id directly. Otherwise its bytes form a linked list, and a heap
of neighbouring pairs joins the pair of lowest rank, leftmost first, until no
pair is in the vocabulary.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from mashtun.llm.common import in_slices, mix

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_PIECES = 150_000
REMEMBERED_LENGTH = 64


class PerfectHash:
    """Minimal perfect hash from byte strings to their ranks.

    Keys are dealt to buckets of about four; each bucket keeps the first seed
    that sends its keys to free slots of a table without gaps. Buckets of one
    key name a free slot outright.
    """

    TRIES = 256

    def __init__(self, ranks: dict[bytes, int]):
        self.n = max(1, len(ranks))
        self.n_buckets = self.n // 4 + 1
        self.seeds = [0] * self.n_buckets
        self.keys: list[bytes | None] = [None] * self.n
        self.ranks = [0] * self.n
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for key in ranks:
            h = xxh3_64_intdigest(key)
            buckets.setdefault(h % self.n_buckets, []).append((h, key))
        free = np.ones(self.n, dtype=bool)
        single = []
        for b, members in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(members) == 1:
                single.append((b, members[0][1]))
                continue
            slots, self.seeds[b] = self._seed(np.array([h for h, _ in members], np.uint64), free)
            free[slots] = False
            for slot, (_, key) in zip(slots, members):
                self.keys[slot], self.ranks[slot] = key, ranks[key]
        for slot, (b, key) in zip(np.flatnonzero(free).tolist(), single):
            self.seeds[b], self.keys[slot], self.ranks[slot] = -slot - 1, key, ranks[key]

    def _seed(self, hashes: np.ndarray, free: np.ndarray) -> tuple[list[int], int]:
        first = 1
        while True:
            seeds = np.arange(first, first + self.TRIES, dtype=np.uint64)
            slots = (mix(hashes[None, :] ^ mix(seeds)[:, None]) % np.uint64(self.n)).astype(np.int64)
            ordered = np.sort(slots, axis=1)
            fits = free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if fits.any():
                i = int(fits.argmax())
                return slots[i].tolist(), first + i
            first += self.TRIES

    def get(self, key: bytes) -> int | None:
        h = xxh3_64_intdigest(key)
        seed = self.seeds[h % self.n_buckets]
        slot = -seed - 1 if seed < 0 else _mix(h ^ _mix(seed)) % self.n
        return self.ranks[slot] if self.keys[slot] == key else None


def _mix(x: int) -> int:
    """``common.mix`` for one Python integer."""
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    x = (x ^ x >> 27) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
    return x ^ x >> 31


class ByteTokenizer:
    """Encodes text to ids and ids back to bytes for one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.table = PerfectHash(ranks)
        self.longest = max(map(len, ranks), default=0)
        self.tokens = {i: token for token, i in ranks.items()}
        self.pattern = pattern

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteTokenizer:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, pattern)

    def piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        whole = self.table.get(piece) if len(piece) <= self.longest else None
        return [whole] if whole is not None else self._merge(piece)

    def _merge(self, piece: bytes) -> list[int]:
        rank, n = self.ranks.get, len(piece)
        after = list(range(1, n + 2))  # start of the next token, for each token's start
        before = list(range(-1, n))
        # A heap entry is one number: the rank of a pair, its start and its end.
        bits = (n + 1).bit_length()
        mask = (1 << bits) - 1
        heap = [(r << bits | i) << bits | i + 2 for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            pair = heappop(heap)
            left, end = pair >> bits & mask, pair & mask
            middle = after[left]
            if after[middle] != end:
                continue  # one of the two has been joined with another token
            after[left], after[middle], before[end] = end, -1, left
            if end < n and (r := rank(piece[left:after[end]])) is not None:
                heappush(heap, (r << bits | left) << bits | after[end])
            start = before[left]
            if start >= 0 and (r := rank(piece[start:end])) is not None:
                heappush(heap, (r << bits | start) << bits | end)
        ids, at = [], 0
        while at < n:
            ids.append(rank(piece[at:after[at]]))
            at = after[at]
        return ids

    def encoder(self) -> _Pieces:
        return _Pieces(self)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encoder().encode(text), "<u4").tolist()

    def decode(self, ids: bytes) -> bytes:
        """Bytes of ids given as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Ids, as bytes, of the pre-tokens met most recently; others are worked out.

    When it is full, its items become the older half, from which those that are
    met again come back.
    """

    def __init__(self, tokenizer: ByteTokenizer):
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}
        self.split = regex.compile(tokenizer.pattern).findall

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.tokenizer.piece(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


def encode_documents(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """``doc_id`` and ``ids`` (binary: little-endian unsigned 32-bit integers)
    of every whole text. A null text counts as empty and has no ids; rows
    without a doc_id are left out. Special tokens are ordinary text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = shared.value.encoder()
        for batch in in_slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [pieces.encode(t or "") for t in batch["text"]]})

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded text as a further column ``decoded`` (binary)."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            yield batch.assign(decoded=[shared.value.decode(ids) for ids in batch["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, decoded binary")
