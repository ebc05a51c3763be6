"""Exact deduplication of documents with a Cuckoo-filter index.

Two texts are equal when they are identical without their ASCII white space.
The index keeps one entry per live digest: the document that stays, its length
and the number of copies. Entries are cut into segments by digest; a task loads
a segment into a Cuckoo filter and applies the changes in order. A digest whose
fingerprint is not in the filter is new. A fingerprint hit is checked against
the digest stored in the same bucket, so a false hit never merges two texts.
When an insertion finds no free slot, the filter is rebuilt at twice the size
from the stored digests.

Copies are combined inside every input batch before they are shuffled, so a
text that fills a third of a corpus reaches its segment as one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mashtun.llm.common import each_group, join_groups, settled

WHITE_SPACE = r"[\x20\x09-\x0D]+"
DIGESTS_PER_SEGMENT = 50_000
ENTRY_SCHEMA = "text_sha256 string, keep_id long, keep_length long, copies long"
_CHANGES = f"{ENTRY_SCHEMA}, step int"
STORED, REMOVED, ADDED = 0, 1, 2


class CuckooIndex:
    """Digests in buckets of four slots, found by a 16-bit fingerprint.

    Every digest may lie in two buckets; each is computed from the other and
    the fingerprint, so a moved fingerprint needs no access to its digest.
    """

    SLOTS = 4
    MAX_MOVES = 200

    def __init__(self, buckets: int = 64):
        self.buckets = buckets
        self.tags = [0] * (buckets * self.SLOTS)
        self.content: list[list | None] = [None] * (buckets * self.SLOTS)

    def _places(self, digest: str) -> tuple[int, int, int]:
        tag = int(digest[:4], 16) or 1
        first = int(digest[4:20], 16) & (self.buckets - 1)
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 >> 7 & (self.buckets - 1))

    def find(self, digest: str) -> int:
        """Slot of the digest, or -1."""
        tag, *places = self._places(digest)
        for bucket in places:
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.tags[slot] == tag and self.content[slot][0] == digest:
                    return slot
        return -1

    def insert(self, entry: list) -> None:
        """Store an entry whose first item is a digest that is not in the index."""
        tag, bucket, other = self._places(entry[0])
        for place in (bucket, other):
            if self._put(place, tag, entry):
                return
        for move in range(self.MAX_MOVES):
            slot = bucket * self.SLOTS + move % self.SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            entry, self.content[slot] = self.content[slot], entry
            bucket = self._other(bucket, tag)
            if self._put(bucket, tag, entry):
                return
        kept = [*self.entries(), entry]
        self.__init__(self.buckets * 2)
        for e in kept:
            self.insert(e)

    def _put(self, bucket: int, tag: int, entry: list) -> bool:
        for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
            if not self.tags[slot]:
                self.tags[slot], self.content[slot] = tag, entry
                return True
        return False

    def delete(self, digest: str) -> bool:
        slot = self.find(digest)
        if slot >= 0:
            self.tags[slot], self.content[slot] = 0, None
        return slot >= 0

    def entries(self) -> list[list]:
        return [e for e in self.content if e is not None]


def document_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_sha256`` and ``length`` (code points) of every document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
        F.length(text).cast("long").alias("length"),
    )


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        best = batch.sort_values(["text_sha256", "length", "doc_id"], ascending=[True, False, True])
        first = best.drop_duplicates("text_sha256")
        yield pd.DataFrame({
            "text_sha256": first["text_sha256"].to_numpy(), "keep_id": first["doc_id"].to_numpy(),
            "keep_length": first["length"].to_numpy(),
            "copies": best.groupby("text_sha256", sort=True).size().to_numpy(), "step": ADDED,
        })


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for segment in each_group(batches, "segment"):
        index = CuckooIndex()
        columns = (segment[c].to_list() for c in ("text_sha256", "keep_id", "keep_length", "copies", "step"))
        for digest, keep, length, copies, step in zip(*columns):
            if step == REMOVED:
                index.delete(digest)
                continue
            slot = index.find(digest)
            if slot < 0:
                index.insert([digest, keep, length, copies])
                continue
            entry = index.content[slot]
            entry[3] += copies
            if (-length, keep) < (-entry[2], entry[1]):
                entry[1:3] = [keep, length]
        yield pd.DataFrame(index.entries(), columns=["text_sha256", "keep_id", "keep_length", "copies"])


def update_index(index: DataFrame | None, added: DataFrame | None = None, removed: DataFrame | None = None,
                 segments: int = 1) -> DataFrame:
    """The index after removing digests and then adding documents.

    ``index`` is an earlier result or None for an empty one, ``added`` comes
    from ``document_digests`` and ``removed`` has a column ``text_sha256``. A
    removed digest is forgotten with all its copies; removing one that is not
    there changes nothing. ``segments`` is the number of pieces that the
    digests are cut into, about one per ``DIGESTS_PER_SEGMENT``.
    """
    changes = []
    if index is not None:
        changes.append(index.select("*", F.lit(STORED).alias("step")))
    if removed is not None:
        none = F.lit(0).cast("long")
        changes.append(removed.select("text_sha256", none.alias("keep_id"), none.alias("keep_length"),
                                      none.alias("copies"), F.lit(REMOVED).alias("step")))
    if added is not None:
        changes.append(added.select("doc_id", "text_sha256", "length").mapInPandas(_combine, _CHANGES))
    rows = changes[0]
    for more in changes[1:]:
        rows = rows.unionByName(more)
    segment = F.pmod(F.xxhash64("text_sha256"), F.lit(segments)).alias("segment")
    rows = rows.select("*", segment).repartition("segment").sortWithinPartitions("segment", "step")
    return rows.mapInPandas(_apply, ENTRY_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the copy of its text that stays.

    Of equal texts the one with the most code points stays, then the smallest
    doc_id. A null text counts as empty, and all empty texts are equal. Returns
    doc_id, keep_id, group_size, kept, text_sha256; no rows for no documents.
    """
    digests = settled(document_digests(docs))
    total = digests.count()
    index = settled(update_index(None, digests, segments=total // DIGESTS_PER_SEGMENT + 1))
    repeated = index.filter("copies > 1").select("text_sha256", "keep_id", "copies")
    found = join_groups(digests, repeated, "text_sha256", "copies", total)
    keep = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256",
    )
