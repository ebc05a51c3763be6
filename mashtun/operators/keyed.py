"""Keyed tables: a projection of the recipe table with a primary key, where
loading a row with an existing key replaces the earlier row.

A keyed table is declared by an ordered column list and two lengths: the
first ``n_key`` columns form the primary key and the first ``n_partition``
the partition key. Rows with a null key column are skipped. Among rows with
the same key, the latest row (largest ``row_id``) supplies the other columns.

The last-row-wins rule is a grouped ``max_by``, which Spark aggregates
partially on the map side, so a key repeated in many rows costs one shuffle
row per task rather than one per input row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mashtun.schema import schema_for
from mashtun.sources.storage import write_table

ORDER_COLUMN = "row_id"


class KeyedTableError(ValueError):
    """A keyed-table declaration that cannot be built."""


@dataclass(frozen=True)
class KeyedTableSpec:
    """Declaration of a keyed table."""

    name: str
    columns: tuple[str, ...]
    n_key: int
    n_partition: int

    @property
    def key(self) -> tuple[str, ...]:
        return self.columns[: self.n_key]

    @property
    def partition_key(self) -> tuple[str, ...]:
        return self.columns[: self.n_partition]

    @property
    def other_columns(self) -> tuple[str, ...]:
        return self.columns[self.n_key :]

    def validate(self, available: Sequence[str] | None = None) -> KeyedTableSpec:
        """Raise KeyedTableError unless 1 <= n_partition <= n_key <= len(columns),
        the columns are distinct and, when given, all available."""
        cols = self.columns
        if len(set(cols)) != len(cols):
            raise KeyedTableError(f"{self.name}: repeated column in {cols}")
        if not (1 <= self.n_partition <= self.n_key <= len(cols)):
            raise KeyedTableError(
                f"{self.name}: need 1 <= n_partition ({self.n_partition}) <= n_key "
                f"({self.n_key}) <= number of columns ({len(cols)})"
            )
        if available is not None:
            missing = [c for c in cols if c not in set(available)]
            if missing:
                raise KeyedTableError(f"{self.name}: unknown columns {missing}")
        return self


def _not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    others: Sequence[str],
    order: Column | str = ORDER_COLUMN,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per key; ``others`` (and ``keep``) come from the row with the
    largest ``order``. Rows with a null key column are dropped first."""
    order_col = F.col(order) if isinstance(order, str) else order
    carried = list(others) + list(keep)
    rows = df.filter(_not_null(key))
    if not carried:
        return rows.select(*key).distinct()
    latest = F.max_by(F.struct(*[F.col(c) for c in carried]), order_col).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, *[F.col(f"_latest.{c}").alias(c) for c in carried])


def build(df: DataFrame, spec: KeyedTableSpec, keep_order: bool = False) -> DataFrame:
    """The keyed table loaded from ``df`` in ``row_id`` order.

    With ``keep_order`` the winning ``row_id`` is kept as a last column, which
    later upserts need to know which version is newer.
    """
    spec.validate(df.columns)
    keep = (ORDER_COLUMN,) if keep_order else ()
    return latest_per_key(df, spec.key, spec.other_columns, ORDER_COLUMN, keep)


def merge(table: DataFrame, batch: DataFrame, spec: KeyedTableSpec) -> DataFrame:
    """Upsert a later delivery into a keyed table.

    Every ``batch`` row counts as later than every ``table`` row; within the
    batch, the largest ``row_id`` wins. Merging the same batch again gives the
    same table.

    The stored rows are shuffled once, into ranges of the key: the rows of a key meet
    there, and ``write`` can store the result as ``already_clustered``.
    """
    spec.validate(batch.columns)
    old = table.select(*spec.columns, F.lit(0).alias("_delivery"))
    new = build(batch, spec).select(*spec.columns, F.lit(1).alias("_delivery"))
    n = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = old.unionByName(new).repartitionByRange(n, *spec.key)
    return latest_per_key(rows, spec.key, spec.other_columns, "_delivery")


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows matching ``predicate``; a null predicate keeps the row."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def write(
    table: DataFrame,
    spec: KeyedTableSpec,
    path: str,
    num_partitions: int | None = None,
    already_clustered: bool = False,
) -> None:
    """Store a keyed table in files that hold disjoint, sorted ranges of its key.

    Rows of one partition key lie together, and file statistics let a search
    skip the others. The key stays inside the files: as folder names, empty text
    would come back as null, and a table could not consist of key columns alone.

    ``already_clustered`` says the rows come from a stored table of the same
    key with rows removed (a delete): its files already hold disjoint key
    ranges, so a local sort suffices and nothing is shuffled.
    """
    rows = table.select(*spec.columns)
    if already_clustered:
        write_table(rows.sortWithinPartitions(*spec.key), path)
        return
    write_table(rows, path, sort_by=spec.key, num_partitions=num_partitions)


def write_with_order(table: DataFrame, spec: KeyedTableSpec, path: str, num_partitions: int | None = None) -> None:
    """Store a keyed table together with the winning ``row_id`` of each key,
    for tables that later upserts must compare against."""
    write_table(
        table.select(*spec.columns, ORDER_COLUMN),
        path,
        sort_by=spec.key,
        num_partitions=num_partitions,
    )


def read(spark, spec: KeyedTableSpec, path: str) -> DataFrame:
    """Read a stored keyed table back with its declared column order and types."""
    schema = schema_for(spec.columns)
    return spark.read.schema(schema).parquet(path).select(*spec.columns)
