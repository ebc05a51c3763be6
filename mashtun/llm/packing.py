"""Token sequences of fixed length, packed from whole documents.

A document longer than a sequence first fills sequences of its own. What is left
of the documents is dealt to windows by the differencing method of Karmarkar and
Karp: partial deals are merged, the two most uneven ones first, so that the
fullest window of one meets the emptiest of the other. That gives windows
of nearly one sequence each, mostly of uncut pieces; the little that reaches over
the end of a window moves to those with room. There are as many windows as the
tokens fill, and what remains of a group of documents goes to shorter sequences
whose lengths are powers of two and need no padding.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No token reaches from a printed character over the blank or line break after it.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
ENCODED_AT_ONCE = 1 << 20  # characters
WINDOWS_TOGETHER = 256  # sequences that one group of documents fills, roughly
PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, int]  # number of the document, first token, length


def deal(lengths: Sequence[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` so that their total lengths are nearly equal.
    Returns the items of each window."""
    heap = []
    for item, length in enumerate(lengths):
        totals = np.zeros(windows, np.int64)
        totals[0] = length
        heap.append((-length if windows > 1 else 0, item, totals, [[item]] + [[]] * (windows - 1)))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, age, totals, items = heapq.heappop(heap)
        _, _, others, theirs = heapq.heappop(heap)
        totals = totals + others[::-1]
        items = [a + b for a, b in zip(items, reversed(theirs))]
        order = np.argsort(-totals, kind="stable")
        totals = totals[order]
        heapq.heappush(heap, (int(totals[-1] - totals[0]), age, totals, [items[i] for i in order]))
    return heap[0][3] if heap else [[] for _ in range(windows)]


def cut(pieces: list[Piece], length: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``length`` tokens of some pieces, and the rest."""
    for i, (doc, start, n) in enumerate(pieces):
        if n > length:
            head = [(doc, start, length)] if length else []
            return pieces[:i] + head, [(doc, start + length, n - length), *pieces[i + 1:]]
        length -= n
    return pieces, []


def pack(lengths: Sequence[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces of documents with these lengths: all of ``capacity``
    tokens, but for a few at the end whose lengths are smaller powers of two."""
    sequences = [[(doc, start, capacity)] for doc, n in enumerate(lengths) for start in range(0, n - capacity + 1, capacity)]
    ends = [(doc, n - n % capacity, n % capacity) for doc, n in enumerate(lengths) if n % capacity]
    windows, rest = divmod(sum(n for _, _, n in ends), capacity)
    # The longest pieces suffer least from being cut.
    ends.sort(key=lambda piece: (-piece[2], piece[0]))
    spare, ends = cut(ends, rest)
    while rest:
        size = 1 << rest.bit_length() - 1
        head, spare = cut(spare, size)
        sequences.append(head)
        rest -= size
    if windows:
        over, short = [], []
        for items in deal([n for _, _, n in ends], windows):
            # Longest first, so that the end of the shortest piece is what is cut off.
            window, excess = cut([ends[i] for i in sorted(items)], capacity)
            over += excess
            short.append(window)
        for window in short:
            head, over = cut(over, capacity - sum(n for _, _, n in window))
            sequences.append(window + head)
    return sequences


class Encoder:
    """Ids of texts under a byte-level BPE vocabulary given as ranks."""

    def __init__(self, ranks: bytes, end_id: int):
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        self.end_id = end_id

    def ids(self, text: str) -> np.ndarray:
        """Ids of the whole text and the end id. Long texts are encoded in parts."""
        parts, at = [], 0
        while at < len(text):
            found = BOUNDARY.search(text, at + ENCODED_AT_ONCE)
            end = found.start() if found else len(text)
            parts.append(np.array(self.encoding.encode_ordinary(text[at:end]), "<u4"))
            at = end
        return np.concatenate([*parts, np.array([self.end_id], "<u4")])


def pack_documents(docs: DataFrame, ranks_file: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all ids into sequences.

    ``capacity`` is a power of two. One row per piece: doc_id, start (ids of its
    document before it), ids (binary: little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and its offset in that sequence. Pieces of a sequence
    follow each other without a gap. Documents are packed with their neighbours in
    the table, in groups of some hundred sequences, and never shuffled.

    A null text counts as empty and gives one piece, its end id; rows without a
    doc_id are left out; repeated rows are packed each.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError(f"capacity must be a power of two, not {capacity}")
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(zlib.compress(file.read()))

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(zlib.decompress(ranks.value), end_id)
        next_id = TaskContext.get().partitionId() << 40
        names: list[int] = []
        tokens: list[np.ndarray] = []
        held = 0

        def packed() -> pd.DataFrame:
            rows = []
            for number, pieces in enumerate(pack([len(ids) for ids in tokens], capacity), next_id):
                offset = 0
                for doc, start, n in pieces:
                    rows.append((names[doc], start, tokens[doc][start:start + n].tobytes(), len(tokens[doc]), number, offset))
                    offset += n
            return pd.DataFrame(rows, columns=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_list(), batch["text"]):
                names.append(doc_id)
                tokens.append(encoder.ids(text or ""))
                held += len(tokens[-1])
                if held >= WINDOWS_TOGETHER * capacity:
                    found = packed()
                    yield found
                    names, tokens, held, next_id = [], [], 0, int(found["sequence_id"].max()) + 1
        if names:
            yield packed()

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(sequences, PIECE_SCHEMA)
