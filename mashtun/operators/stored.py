"""A keyed table with one stored state that loads, deletes, upserts and searches share.

Spark cannot overwrite a table that it reads, so each change writes the next
version into a folder of its own, and the latest complete one is the table. A change
that stops part way leaves an incomplete version, which the next change replaces.
One writer at a time may change a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from mashtun.operators import keyed
from mashtun.operators.keyed import KeyedTableSpec
from mashtun.sources.storage import is_complete, list_children, remove_own_folder


class StoredTable:
    def __init__(self, spark: SparkSession, spec: KeyedTableSpec, folder: str):
        self.spark, self.spec, self.folder = spark, spec, folder.rstrip("/")
        self._written: list[str] = []

    def version(self) -> int | None:
        """Number of the latest complete version; None before the first load."""
        done = [int(n) for n in list_children(self.spark, self.folder) if is_complete(self.spark, f"{self.folder}/{n}")]
        return max(done, default=None)

    def read(self) -> DataFrame:
        version = self.version()
        if version is None:
            raise ValueError(f"{self.spec.name} has not been loaded into {self.folder}")
        return keyed.read(self.spark, self.spec, self._path(version))

    def load(self, recipes: DataFrame) -> None:
        """Replace all rows by those of ``recipes``; the last row of each key wins."""
        self._write(keyed.build(recipes, self.spec))

    def delete(self, *predicates: Column) -> None:
        """Remove the rows that match any of ``predicates``."""
        table = self.read()
        for predicate in predicates:
            table = keyed.delete_where(table, predicate)
        self._write(table, already_clustered=True)

    def upsert(self, batch: DataFrame) -> None:
        """Add the rows of ``batch``, all later than the stored ones, or replace those with their key."""
        self._write(keyed.merge(self.read(), batch, self.spec), already_clustered=True)

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:09d}"

    def _write(self, table: DataFrame, **options) -> None:
        version = self.version()
        path = self._path(0 if version is None else version + 1)
        keyed.write(table, self.spec, path, **options)
        # Versions from before this object stay for those who may still read them.
        for superseded in self._written:
            remove_own_folder(self.spark, superseded)
        self._written = [path]
