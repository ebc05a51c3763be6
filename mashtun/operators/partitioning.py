"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-repartition ``df`` on ``key`` when it has fewer partitions than
    the cluster has task slots (a small file read as one or two splits), so
    CPU-heavy row work that follows uses every core. Large inputs already
    have enough splits and are returned unchanged, without a shuffle."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, key)
