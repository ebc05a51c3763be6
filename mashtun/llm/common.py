"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mashtun.operators.joins import broadcast_if_small
from mashtun.sources.storage import shared_dir

# A key that holds at least one row in this many is joined by broadcast; there
# can be at most this many such keys, whatever the size of the table.
HOT_KEY_PARTS = 1000

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a
    lost executor costs a read and not the work behind it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh path in the shared folder for a table that a job writes."""
    return f"{shared_dir(spark)}/mashtun/llm/{label}-{uuid.uuid4().hex}"


def some_rows(df: DataFrame, key: Sequence[str], n: int) -> DataFrame:
    """At most ``n`` rows, the same ones whenever the rows are the same: those
    with the smallest hash of ``key``. A first cut by hash leaves about twice as
    many, so that tasks do not each send their own ``n`` rows to the driver."""
    total, place = df.count(), F.xxhash64(*key)
    if total > 2 * n:
        df = df.filter(F.pmod(place, F.lit(1 << 40)) < int((1 << 40) * 2 * n / total))
    return df.orderBy(F.pmod(place, F.lit(1 << 40)), *key).limit(n)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def one_per_id(docs: DataFrame, *order) -> DataFrame:
    """One row per doc_id, the one with the greatest ``order``. Only ids are counted
    where none is repeated; the texts of repeated ids alone are compared."""
    repeated = settled(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    ids = broadcast_if_small(repeated)
    best = docs.join(ids, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max_by(F.struct(*docs.columns), F.struct(*order)).alias("_row")).select("_row.*")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns).unionByName(best)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left join of ``rows`` with one row per ``key`` in ``groups``.

    ``groups[size]`` counts the rows of each key and ``total`` all rows. The
    few keys that hold at least ``total / HOT_KEY_PARTS`` rows are joined by
    broadcast where their rows lie; only the others are shuffled by key, so no
    task receives a group larger than that share.
    """
    hot = F.broadcast(groups.filter(F.col(size) * HOT_KEY_PARTS >= F.lit(total)))
    cold = groups.filter(F.col(size) * HOT_KEY_PARTS < F.lit(total))
    spread = rows.join(hot.select(key), key, "left_anti").join(cold, key, "left")
    return rows.join(hot, key).unionByName(spread)


def in_blocks(rows: DataFrame, key: str, weight: str, limit: int, member: str = "doc_id") -> DataFrame:
    """Give rows a column ``unit`` such that any two rows of a key meet in one
    unit, and no unit's weight goes far beyond ``limit``.

    ``weight`` is the sum over all rows of the key. A heavier key is
    cut into parts by a hash of ``member``, and each pair of parts is a unit.
    """
    parts = F.when(F.col(weight) <= limit, 1).otherwise(F.ceil(F.col(weight) * 2 / limit)).cast("int")
    part = F.pmod(F.xxhash64(member, F.lit(7)), parts)
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    rows = rows.select("*", part.alias("_part"), other.alias("_other"))
    unit = F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other"))
    return rows.withColumn("unit", unit).drop("_part", "_other")


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """A spanning forest of the graph over 0..n-1 in which ``near(i, others)``
    says which of ``others`` are linked with ``i``. Returns (i, its new
    neighbours). Nodes already reached are not compared again."""
    links, waiting, left = [], [], np.arange(n)
    while len(left):
        if waiting:
            i = waiting.pop()
        else:
            i, left = int(left[0]), left[1:]
        hit = near(i, left) if len(left) else np.zeros(0, bool)
        if hit.any():
            links.append((i, left[hit]))
            waiting.extend(left[hit].tolist())
            left = left[~hit]
    return links


def in_slices(batches: Iterable[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    """Smaller batches, for work that needs many times the memory of its texts."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def each_group(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut batches sorted by ``key`` into one frame per key, also where a key's
    rows continue in the next batch. Only the open group is held."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        if rest and rest[-1][key].iloc[-1] != values[0]:
            yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest = []
        start = 0
        for cut in cuts:
            part = batch.iloc[start:cut]
            yield pd.concat([*rest, part]) if rest else part
            rest, start = [], cut
        rest.append(batch.iloc[start:])
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]
