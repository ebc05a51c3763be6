"""Stored tables that keep statistics per group, and bring them up to date with
every change from the changed rows alone.

Counts and totals can take rows back. A minimum or maximum cannot: where a change
removes the value that was the extreme and adds none beyond it, the group is read
again. Totals are kept in decimals, so that a value that was added and removed leaves
no rounding behind; groups with a value that has no such decimal are read again too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mashtun.operators import keyed
from mashtun.operators.joins import broadcast_if_small
from mashtun.operators.keyed import KeyedTableSpec
from mashtun.operators.stored import StoredTable
from mashtun.sources.storage import is_complete, remove_own_folder, shared_dir, write_table

EXACT = "DECIMAL(28,12)"


def summarize_groups(rows: DataFrame, group: str, measures: Sequence[str]) -> DataFrame:
    """One row per group and measure: n_rows, n_values (those not null), total, least
    and most of the values, and their mean. ``total`` is null where a value does not fit ``EXACT``."""
    def summary(m: str) -> Column:
        exact = F.col(m).try_cast(EXACT)
        total = F.when(F.count(exact) == F.count(m), F.coalesce(F.sum(exact), F.lit(0))).cast("decimal(38,12)")
        return F.struct(
            F.lit(m).alias("measure"), F.count("*").alias("n_rows"), F.count(m).alias("n_values"), total.alias("total"),
            F.min(m).alias("least"), F.max(m).alias("most"), F.avg(m).alias("mean"))

    found = rows.groupBy(group).agg(F.array(*map(summary, measures)).alias("_all"))
    return found.select(group, F.explode("_all").alias("_one")).select(group, "_one.*")


class SummarizedTable(StoredTable):
    """A stored table with statistics of some measures per value of ``group``, a key column.

    Each version of the statistics belongs to one version of the table. If a change
    stops between the two, or was made through a plain ``StoredTable``, the
    statistics are computed afresh when they are next needed.
    """

    def __init__(self, spark: SparkSession, spec: KeyedTableSpec, folder: str, group: str, measures: Sequence[str]):
        super().__init__(spark, spec, folder)
        if group not in spec.key:
            raise ValueError(f"{group} is no key column of {spec.name}")
        self.group, self.measures = group, tuple(measures)
        self._summaries: list[str] = []

    def statistics(self) -> DataFrame:
        """measure, the group, n_rows, min_value, max_value and avg_value of the stored rows."""
        found = self._current()
        mean = F.when(F.col("n_values") > 0, F.coalesce(F.col("total").cast("double") / F.col("n_values"), "mean"))
        return found.select("measure", self.group, "n_rows", F.col("least").alias("min_value"),
                            F.col("most").alias("max_value"), mean.alias("avg_value"))

    def load(self, recipes: DataFrame) -> None:
        super().load(recipes)
        self._current()

    def delete(self, *predicates: Column) -> None:
        gone = F.lit(False)
        for predicate in predicates:
            gone = gone | F.coalesce(predicate, F.lit(False))
        before, change = self._current(), self._change(removed=self.read().filter(gone))
        super().delete(*predicates)
        self._follow(before, change)

    def upsert(self, batch: DataFrame) -> None:
        added = keyed.latest_per_key(batch, self.spec.key, self.spec.other_columns)
        keys = broadcast_if_small(added.select(*self.spec.key))
        before = self._current()
        change = self._change(removed=self.read().join(keys, list(self.spec.key), "left_semi"), added=added)
        super().upsert(batch)
        self._follow(before, change)

    def _change(self, removed: DataFrame, added: DataFrame | None = None) -> DataFrame:
        """Summaries of the rows that a change removes (sign -1) and adds (sign 1),
        taken before the change replaces the version they are in."""
        found = summarize_groups(removed, self.group, self.measures).withColumn("sign", F.lit(-1))
        if added is not None:
            found = found.unionByName(summarize_groups(added, self.group, self.measures).withColumn("sign", F.lit(1)))
        shared_dir(self.spark)
        return found.checkpoint()

    def _follow(self, before: DataFrame, change: DataFrame) -> None:
        of = lambda sign, column: F.max(F.when(F.col("sign") == sign, F.col(column)))
        signed = lambda column: F.sum(F.when(F.col("sign") < 0, -F.col(column)).otherwise(F.col(column)))
        parts = before.withColumn("sign", F.lit(0)).unionByName(change).groupBy(self.group, "measure").agg(
            signed("n_rows").alias("n_rows"), signed("n_values").alias("n_values"),
            F.when(F.count("total") == F.count("*"), signed("total")).cast("decimal(38,12)").alias("total"),
            *[of(sign, c).alias(f"{c}{i}") for c in ("least", "most") for i, sign in enumerate((0, -1, 1))],
        ).filter("n_rows > 0")
        # The old extreme is among the removed values, and no added one takes its place.
        lost = "(least1 <= least0 AND (least2 IS NULL OR least2 > least1)) OR (most1 >= most0 AND (most2 IS NULL OR most2 < most1))"
        lost = F.coalesce(F.expr(lost), F.lit(False)) | F.col("total").isNull()
        some = F.col("n_values") > 0
        now = parts.select(
            self.group, "measure", "n_rows", "n_values", "total",
            F.when(some, F.least("least0", "least2")).alias("least"), F.when(some, F.greatest("most0", "most2")).alias("most"),
            F.lit(None).cast("double").alias("mean"), (some & lost).alias("lost")).checkpoint()
        again = now.filter("lost").select(self.group).distinct()
        found = now.drop("lost")
        if not again.isEmpty():
            again = broadcast_if_small(again)
            rows = self.read().join(again, self.group, "left_semi")
            found = found.join(again, self.group, "left_anti").unionByName(summarize_groups(rows, self.group, self.measures))
        self._store(found)

    def _summary_path(self) -> str:
        return f"{self.folder}-statistics/{self.group}-{'-'.join(self.measures)}/{self.version():09d}"

    def _current(self) -> DataFrame:
        path = self._summary_path()
        # A replaced table starts again at version 0 only in a new folder, so versions never meet twice.
        if not is_complete(self.spark, path):
            self._store(summarize_groups(self.read(), self.group, self.measures))
        return self.spark.read.parquet(path)

    def _store(self, summaries: DataFrame) -> None:
        path = self._summary_path()
        write_table(summaries, path)
        for superseded in self._summaries:
            remove_own_folder(self.spark, superseded)
        self._summaries = [path]
