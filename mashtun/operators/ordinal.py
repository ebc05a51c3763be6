"""Global row numbering without sending every row to one task.

``row_number()`` over a window with no partition key moves the whole table
into a single task. Both operators here number rows 1..N in a total order
with the work spread over the cluster:

* ``number_by_integer_key`` cuts a unique integer key into value blocks,
  numbers rows inside each block, and adds the running total of the block
  sizes. A block of width w holds at most w rows, so no task is overloaded,
  and the block table is bounded by ``max_blocks`` rows.
* ``number_in_order`` handles any total order: it range-partitions and sorts
  the rows, tags each with its partition and position, saves that tagging
  with ``checkpoint()`` so it cannot change if a task is re-run, and adds the
  running total of partition sizes (one row per partition).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mashtun.sources.storage import shared_dir

DEFAULT_MAX_BLOCKS = 1 << 16
# Narrower blocks only add per-block overhead; wider ones start only when the
# key range exceeds max_blocks * this width.
DEFAULT_MIN_BLOCK_WIDTH = 1 << 13

# monotonically_increasing_id puts the partition index above bit 33.
_POSITION_BITS = 33


def _running_offsets(counts: DataFrame, part: str, size: str, offset: str) -> DataFrame:
    # counts has one row per block or partition, so this small window is
    # bounded by the block count, not by the data.
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part, F.coalesce(F.sum(size).over(w), F.lit(0)).alias(offset))


def number_by_integer_key(
    df: DataFrame,
    key: str,
    name: str = "ordinal",
    max_blocks: int = DEFAULT_MAX_BLOCKS,
    min_block_width: int = DEFAULT_MIN_BLOCK_WIDTH,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ascending ``key`` order.

    ``key`` must be a unique, non-null integer column (a file position).
    ``bounds`` (lowest, highest key) may be taken from a cheaper source, such
    as the unfiltered table; any range covering the keys works.

    The block sizes come from a second, narrow pass: Catalyst prunes it to
    the key and whatever ``df``'s filters need, so wide rows and expensive
    projections are computed only once, in the numbering pass.
    """
    lo, hi = bounds if bounds is not None else df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    width = max(min_block_width, math.ceil((hi - lo + 1) / max_blocks))
    block = F.expr(f"(CAST(`{key}` AS BIGINT) - {int(lo)}) div {int(width)}")
    within = F.row_number().over(Window.partitionBy("_block").orderBy(key))
    blocks = df.withColumn("_block", block)
    counts = blocks.groupBy("_block").agg(F.count(F.lit(1)).alias("_size"))
    numbered = blocks.withColumn("_within", within)
    offsets = _running_offsets(counts, "_block", "_size", "_offset")
    # The offsets table has at most max_blocks rows: a proven bound for broadcast.
    return (
        numbered.join(F.broadcast(offsets), "_block")
        .withColumn(name, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_block", "_within", "_offset")
    )


def number_in_order(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (unique over the rows) for the numbering
    to be repeatable.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure checkpoint() has a shared folder
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = ranged.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = _running_offsets(counts, "_part", "_size", "_offset")
    # One offsets row per partition of `ranged`: bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_mid", "_part", "_pos", "_offset")
    )
