"""Repeatable splits and value-based set difference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mashtun.operators.joins import broadcast_if_small

# Rows go to training when the first four hex digits of md5('<seed>:<row_id>')
# are below this threshold: 0xa666 / 0x10000 is about 0.65.
DEFAULT_SEED = 42
DEFAULT_THRESHOLD = "a666"


def hash_sample_flag(
    row_id: str = "row_id", seed: int = DEFAULT_SEED, threshold: str = DEFAULT_THRESHOLD
) -> Column:
    """True for rows in the sample.

    The flag depends only on the row's id, never on partitioning or task
    order, so the split is the same on every run and every cluster size. The
    hash is uniform, so each class is sampled at about the same rate.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(row_id).cast("string")))
    return F.substring(digest, 1, len(threshold)) < F.lit(threshold)


def exact_stratified_sample(
    df: DataFrame, by: str, fraction: float, row_id: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """The ``fraction`` of each class of ``by`` to the row (half a row counts as one),
    whatever the partitions; nulls are a class of their own.

    A class gives its rows with the smallest hashes. Counts by the first 16 bits of the
    hash tell where each class ends, so only the rows of one such bin are put in order.
    """
    place = F.xxhash64(F.lit(seed), F.col(row_id))
    rows = df.withColumns({"_place": place, "_bin": F.shiftright(place, 48)})
    counts = rows.groupBy(F.col(by).alias("_class"), "_bin").agg(F.count("*").alias("_n"))
    each = Window.partitionBy("_class")
    wanted = F.round(F.sum("_n").over(each) * fraction).cast("long")
    left = wanted - F.sum("_n").over(each.orderBy("_bin")) + F.col("_n")
    ends = counts.withColumn("_left", left).filter("_left BETWEEN 1 AND _n").select("_class", F.col("_bin").alias("_end"), "_left")
    rows = rows.join(broadcast_if_small(ends), F.col(by).eqNullSafe(F.col("_class")))
    rank = F.row_number().over(each.orderBy("_place", row_id))
    last = rows.filter("_bin = _end").withColumn("_rank", rank).filter("_rank <= _left")
    return rows.filter("_bin < _end").select(*df.columns).unionByName(last.select(*df.columns))


def subtract_by_value(df: DataFrame, other: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``columns`` match no row of ``other``.

    Repeated rows of ``df`` that survive all stay (unlike ``subtract``), and a
    copy of a removed row is removed too (unlike ``exceptAll``). A left anti
    join: both sides shuffle on the compared columns. The probe side is first
    reduced to distinct values (aggregated on the map side), so a value
    repeated in a third of ``other`` still ships once per task; a hot value
    on the ``df`` side is split by adaptive execution's skew handling.
    """
    keys = other.select(*columns).distinct()
    return df.join(keys, list(columns), "left_anti")
