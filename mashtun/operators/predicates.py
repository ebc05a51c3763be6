"""Row predicates for searches and deletes on keyed tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mashtun.schema import BUCKETS


def in_buckets(column: str = "clustering_id", buckets: Iterable[int] = BUCKETS) -> Column:
    """Bucket membership; the default lists every bucket."""
    return F.col(column).isin(*list(buckets))


def starts_with(column: str, prefix: str) -> Column:
    """Case-sensitive prefix test (LIKE 'x%')."""
    return F.col(column).startswith(prefix)


def contains(column: str, text: str) -> Column:
    """Case-sensitive substring test (LIKE '%x%')."""
    return F.col(column).contains(text)
