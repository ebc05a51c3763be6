"""Similarity join of documents on word shingles, by parity sketches.

A sketch has one bit for every place a shingle may be hashed to; each shingle
of the document flips its bit. Two sketches therefore differ in at most as many
bits as the sets have shingles that are not shared. For a similarity of p
percent that difference is at most d = (100 - p) (a + b) / (100 + p) for sets of
a and b shingles. So if the sketch is cut into more than d segments, similar
documents agree on a whole segment, and a join on segments finds all of them.

1. Documents with the same set of shingles are joined first; one stands for all.
2. Each document gives one key per segment for its size band, and for the next
   bands if a larger partner may lie there. Only the key, a hash of the
   segment's set bits, is kept.
3. Inside a bucket, short whole sketches are compared. Their distance is a lower
   bound of the difference, so no similar pair is lost here either.
4. The groups found are checked on the full sets.

Steps 3 and 4 return a spanning forest of the links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mashtun.llm.common import each_group, in_blocks, in_slices, join_groups, mix, settled, spanning_links
from mashtun.llm.components import connected_components
from mashtun.operators.joins import broadcast_if_small

BAND_GROWTH = 1.25
BUCKET_DOCS = 8_000
GROUP_SHINGLES = 4_000_000
CUTS = 8
PROFILE_SCHEMA = "doc_id long, n_shingles long, set_digest binary, sketch binary, keys array<long>"


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles, with A-Z in lower
    case. A shorter text is one shingle; one without words has none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = mix(out ^ hashes[i:len(hashes) - width + 1 + i]) + np.uint64(i)
    return np.unique(out)


def largest_difference(a, b, percent: int):
    """Most shingles that sets of sizes a and b may not share at this similarity."""
    return (100 - percent) * (a + b) // (100 + percent)


def _band_edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return np.array(edges)


_EDGES = _band_edges()


def segment_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the sketch's segments in every size band where a partner may lie.

    An empty segment is alike in unrelated documents, so it gives no key; there
    are some more segments than needed instead. Similar documents can then miss
    each other only if both have more empty segments than that, and every such
    document is cut again by another hash. Very few are left after ``CUTS`` cuts;
    these give keys for their empty segments too, so no link is ever lost.
    """
    n, keys = len(hashes), []
    if not n:
        return np.empty(0, np.int64)
    first, last = np.searchsorted(_EDGES, [n, n * 100 // percent], "right")
    spread = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
    for band in range(first, last + 1):
        largest = int(_EDGES[band]) - 1
        differ = largest_difference(largest, largest, percent)
        if not differ:
            continue  # only equal sets are similar
        spare = (differ + 1) // 6 + 1
        count = differ + 1 + spare
        for cut in range(CUTS):
            place, values = hashes, spread
            if cut:
                place = mix(hashes + np.uint64(cut))
                order = np.argsort(place)
                place, values = place[order], spread[order]
            segment = (place >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
            parity, segment = np.bitwise_xor.reduceat(values, starts), segment[starts]
            enough = count - len(segment) <= spare
            if not enough and cut == CUTS - 1:
                empty = np.setdiff1d(np.arange(count, dtype=np.uint64), segment)
                parity, segment = np.r_[parity, np.zeros(len(empty), np.uint64)], np.r_[segment, empty]
            keys.append(mix(parity ^ mix(segment + np.uint64(band << 40 | cut << 56))))
            if enough:
                break
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Whole sketch as 64-bit words; about one bit per shingle."""
    words = 1 << max(0, (len(hashes) - 1).bit_length() - 6)
    sketch = np.zeros(words, np.uint64)
    place = hashes & np.uint64(words * 64 - 1)
    np.bitwise_xor.at(sketch, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return sketch


def _table_of_sketches(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches folded to the length of the shortest; folding keeps the bound."""
    words = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(s.reshape(-1, words), axis=0) for s in sketches])


def _may_link(sketches: np.ndarray, sizes: np.ndarray, percent: int):
    def near(i: int, others: np.ndarray) -> np.ndarray:
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        return distance <= largest_difference(sizes[i], sizes[others], percent)
    return near


def _links(ids: np.ndarray, found: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    a = np.repeat(ids[[i for i, _ in found]], [len(x) for _, x in found]) if found else ids[:0]
    b = ids[np.concatenate([x for _, x in found])] if found else ids[:0]
    return pd.DataFrame({"a": a, "b": b})


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle Jaccard similarity of at least
    ``percent`` / 100: doc_id, n_shingles and component_id, the smallest doc_id
    reachable by links.

    Every row with a doc_id gives one row, also where a doc_id is repeated. A
    null text counts as empty; a text without words is linked with nothing.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", "text")

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            sets = [shingles(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "set_digest": [blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "sketch": [parity_sketch(s).tobytes() for s in sets], "keys": [segment_keys(s, percent) for s in sets],
            })

    profiles = settled(texts.mapInPandas(profile, PROFILE_SCHEMA).withColumn("row", F.monotonically_increasing_id()))
    sets = settled(profiles.filter("n_shingles > 0").groupBy("set_digest").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("row", "doc_id").alias("row"), F.count("*").alias("copies")))
    distinct = profiles.join(broadcast_if_small(sets.select("row")), "row", "left_semi")

    candidates = _sketch_links(distinct, percent)
    groups = settled(connected_components(candidates).withColumnRenamed("id", "doc_id"))
    links = _verified_links(texts, groups, width, percent)
    found = connected_components(links).withColumnRenamed("id", "doc_id")

    grouped = sets.join(found, "doc_id", "left").filter("copies > 1 OR component IS NOT NULL")
    grouped = settled(grouped.select("set_digest", "copies", F.coalesce("component", "doc_id").alias("component_id")))
    rows = profiles.select("doc_id", "n_shingles", "set_digest")
    return join_groups(rows, grouped, "set_digest", "copies", rows.count()).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _sketch_links(profiles: DataFrame, percent: int) -> DataFrame:
    """Links between documents that share a segment and whose sketches are close
    enough, as a spanning forest per bucket. Members are told apart by ``row``,
    since a doc_id may stand for several texts."""
    # The filter is what the join below would add; with it there, both uses of
    # these rows have the same plan and Spark shuffles them once.
    rows = profiles.select(F.explode("keys").alias("key"), "row").filter("key IS NOT NULL").repartition("key")
    buckets = rows.groupBy("key").agg(
        F.count("*").alias("members"), F.min("row").alias("least"), F.max("row").alias("most"),
        F.bit_xor(F.xxhash64("row")).alias("who"),
    ).filter("least < most")
    # Similar documents share many segments; one bucket per set of members will do.
    buckets = buckets.groupBy("who", "members").agg(F.min("key").alias("key")).select("key", "members")
    shared = settled(rows.join(buckets.hint("shuffle_hash"), "key"))
    shared = in_blocks(shared, "key", "members", BUCKET_DOCS, "row").select("unit", "row")
    shared = shared.join(profiles.select("row", "doc_id", "n_shingles", "sketch"), "row")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in each_group(batches, "unit"):
            sketches = _table_of_sketches([np.frombuffer(s, np.uint64) for s in bucket["sketch"]])
            near = _may_link(sketches, bucket["n_shingles"].to_numpy(), percent)
            found = spanning_links(len(bucket), near)
            if found:
                yield _links(bucket["doc_id"].to_numpy(), found)

    return shared.repartition("unit").sortWithinPartitions("unit").mapInPandas(compare, "a long, b long")


def _verified_links(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links inside the groups, by the full sets of shingles."""

    def hash_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(batches):
            sets = [shingles(t, width) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "component": batch["component"],
                                "n": [len(s) for s in sets], "hashes": [s.tobytes() for s in sets]})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in each_group(batches, "unit"):
            sets = [np.frombuffer(s, np.uint64) for s in group["hashes"]]
            sizes = group["n"].to_numpy()
            close = _may_link(_table_of_sketches([parity_sketch(s) for s in sets]), sizes, percent)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                hit = close(i, others)
                for k in np.flatnonzero(hit):
                    j = others[k]
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    hit[k] = 100 * shared >= percent * (sizes[i] + sizes[j] - shared)
                return hit

            found = spanning_links(len(group), near)
            if found:
                yield _links(group["doc_id"].to_numpy(), found)

    members = texts.join(broadcast_if_small(groups), "doc_id")
    members = members.mapInPandas(hash_texts, "doc_id long, component long, n long, hashes binary")
    members = settled(members.withColumn("row", F.monotonically_increasing_id()))
    # Of a repeated row, one is enough.
    once = settled(members.groupBy("component", "doc_id", "n", F.xxhash64("hashes")).agg(F.min("row").alias("row")).select("component", "n", "row"))
    weights = once.groupBy("component").agg(F.sum("n").alias("weight"))
    members = members.join(broadcast_if_small(once.select("row")), "row", "left_semi")
    members = in_blocks(members.join(weights, "component"), "component", "weight", GROUP_SHINGLES)
    members = members.select("unit", "doc_id", "n", "hashes").repartition("unit").sortWithinPartitions("unit")
    return members.mapInPandas(verify, "a long, b long")
