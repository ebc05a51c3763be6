"""Aggregations, top-1 selections and band counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mashtun.functions.brewing import in_band
from mashtun.operators.ordinal import number_in_order


def summarize(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """One row: minimum, maximum and mean of ``column`` (null when empty)."""
    p = prefix or column
    c = F.col(column)
    return df.agg(F.min(c).alias(f"min_{p}"), F.max(c).alias(f"max_{p}"), F.avg(c).alias(f"avg_{p}"))


def mean_stddev(column: str, prefix: str | None = None) -> list[Column]:
    """Mean and population standard deviation (divides by the count)."""
    p = prefix or column
    return [F.avg(column).alias(f"avg_{p}"), F.stddev_pop(column).alias(f"std_{p}")]


def most_frequent(df: DataFrame, key: str | Column, count_name: str = "n") -> DataFrame:
    """The most frequent non-null value of ``key`` and its count, as one row.

    A tie goes to the smallest value. The grouped count is aggregated on the
    map side; the final pick is a top-1, which keeps one row per task.
    """
    k = F.col(key) if isinstance(key, str) else key
    counts = df.filter(k.isNotNull()).groupBy(k.alias("_key")).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc("_key")).limit(1)


def closest_pair(df: DataFrame, key: str, value: str, gap: str = "gap") -> DataFrame:
    """The two rows whose ``value`` differ least, as (key_a, key_b, gap) with
    key_a < key_b; ties go to the smallest (key_a, key_b). No rows if fewer
    than two rows.

    ``df`` must hold one row per key. In one dimension the closest pair is
    adjacent in (value, key) order, so rows are numbered in that order and
    each is joined to its successor: n - 1 candidate pairs instead of n^2.
    """
    rows = df.filter(F.col(value).isNotNull()).select(F.col(key).alias("_k"), F.col(value).alias("_v"))
    numbered = number_in_order(rows, [F.col("_v"), F.col("_k")], name="_i")
    a = numbered.select(F.col("_i").alias("_ia"), F.col("_k").alias("_ka"), F.col("_v").alias("_va"))
    b = numbered.select((F.col("_i") - 1).alias("_ia"), F.col("_k").alias("_kb"), F.col("_v").alias("_vb"))
    pairs = a.join(b, "_ia").select(
        F.least("_ka", "_kb").alias(f"{key}_a"),
        F.greatest("_ka", "_kb").alias(f"{key}_b"),
        F.abs(F.col("_vb") - F.col("_va")).alias(gap),
    )
    return pairs.orderBy(gap, f"{key}_a", f"{key}_b").limit(1)


def band_counts(
    df: DataFrame,
    column: str,
    bands: Sequence[tuple[str, float | None, float | None]],
    band_name: str = "band",
    count_name: str = "n_rows",
) -> DataFrame:
    """Rows per band, every band listed (zero counts included), in one scan.

    A single global aggregate counts all bands at once (partial counts per
    task, one tiny final merge), then the one-row result is unpivoted.
    """
    c = F.col(column)
    counts = df.agg(
        *[F.count_if(F.coalesce(in_band(c, lo, hi), F.lit(False))).alias(f"_b{i}") for i, (_, lo, hi) in enumerate(bands)]
    )
    stacked = ", ".join(f"'{name}', _b{i}" for i, (name, _, _) in enumerate(bands))
    return counts.selectExpr(f"stack({len(bands)}, {stacked}) AS (`{band_name}`, `{count_name}`)")
