"""Token counts of the sections of documents.

Each document is encoded once, as a whole. The character span of every token is
then joined with the spans of the document's sections, so the counts of the
sections add up to the count of the document, which separate encodings of the
sections would not. A token that reaches over a boundary is allocated by a rule:

* ``first``: to the section of its first character
* ``last``: to the section of its last character
* ``most``: to the section with most of its characters, the first of equals
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mashtun.llm.bpe import REMEMBERED_LENGTH, REMEMBERED_PIECES
from mashtun.llm.common import in_slices

# No pre-token reaches from a printed character over the blank or line break
# that follows it, so texts may be cut there.
CHUNK_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")
RULES = ("first", "last", "most")
COUNT_SCHEMA = "doc_id long, section int, start long, end long, n_tokens long"


class TokenSpans(dict):
    """Character spans of the tokens of a text, under a byte-level tokenizer.

    Keeps, for each chunk met recently, the tokens' ends as steps from one to
    the next, and their lengths; the chunk's own length closes the record.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, chunk: str) -> bytes:
        steps, last = [], 0
        for start, end in self.tokenizer.encode(chunk, add_special_tokens=False).offsets:
            steps += end - last, end - start
            last = end
        packed = struct.pack(f"<{len(steps)}i", *steps)
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[chunk] = packed
        return packed

    def of(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all tokens."""
        packed = b"".join(map(self.__getitem__, CHUNK_BOUNDARY.split(text)))
        steps, lengths = np.frombuffer(packed, "<i4").reshape(-1, 2).T
        ends = np.cumsum(steps, dtype=np.int64)
        return ends - lengths, ends


def section_starts(text: str, separator: str = "\n") -> np.ndarray:
    """First character of each section; a section ends with its separator.
    Every text has at least one section."""
    starts, at = [0], text.find(separator)
    while 0 <= at < len(text) - len(separator):
        starts.append(at + len(separator))
        at = text.find(separator, at + len(separator))
    return np.array(starts, np.int64)


def allocate(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str = "most") -> np.ndarray:
    """Number of tokens of each section, given where tokens and sections start."""
    first = np.searchsorted(sections, starts, "right") - 1
    last = np.searchsorted(sections, np.maximum(ends - 1, starts), "right") - 1
    owner = last if rule == "last" else first
    if rule == "most":
        for i in np.flatnonzero(first != last):
            edges = np.r_[starts[i], sections[first[i] + 1:last[i] + 1], ends[i]]
            owner[i] = first[i] + np.argmax(np.diff(edges))
    return np.bincount(owner, minlength=len(sections))


def count_section_tokens(docs: DataFrame, tokenizer_file: str, separator: str = "\n", rule: str = "most") -> DataFrame:
    """One row per section: doc_id, section (from 0), its first character and
    its end, and its tokens. A null text counts as empty and has one section
    without tokens; rows without a doc_id are left out."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.encode_special_tokens = True
        spans = TokenSpans(tokenizer)
        for batch in in_slices(batches):
            found = []
            for text in batch["text"]:
                text = text or ""
                sections = section_starts(text, separator)
                found.append((sections, np.r_[sections[1:], len(text)], allocate(*spans.of(text), sections, rule)))
            sizes = [len(s) for s, _, _ in found]
            yield pd.DataFrame({
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), sizes),
                "section": np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]),
                "start": np.concatenate([s for s, _, _ in found]),
                "end": np.concatenate([e for _, e, _ in found]),
                "n_tokens": np.concatenate([n for _, _, n in found]),
            })

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(count, COUNT_SCHEMA)
