"""What a later delivery of recipes does to the stored keyed tables.

``refresh_table`` brings one table up to date: load, delete, upsert the delivery,
delete again. ``style_statistics`` does so with a table that keeps its statistics per
style current. ``batch_changes`` names the columns that a merge changes in rows that
are sent again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mashtun.operators import keyed
from mashtun.operators.keyed import KeyedTableSpec
from mashtun.operators.statistics import SummarizedTable
from mashtun.operators.stored import StoredTable
from mashtun.plans.keyed_tables import (
    BY_ABV, BY_COLOR, BY_GRAVITY, BY_IBU, BY_STYLE, STANDARD_TABLES, keyed_table_sql, merged_table_sql,
)
from mashtun.plans.searches import TABLE_DELETES

REFRESH_SCHEMA = "table_name STRING, n_before BIGINT, n_added BIGINT, n_matched BIGINT, n_deleted BIGINT, n_after BIGINT"
# Columns of a recipe that may differ when it is sent again.
CHANGING_COLUMNS = ("abv", "brew_method", "color", "ibu")
# Measures whose statistics per style are stored beside each table.
STYLE_MEASURES = {
    BY_ABV: ("abv",), BY_IBU: ("ibu",), BY_COLOR: ("color",), BY_GRAVITY: ("boil_gravity",), BY_STYLE: ("abv", "ibu", "color"),
}


def load_table(table: StoredTable, recipes: DataFrame) -> None:
    """Load a table and run its deletes."""
    table.load(recipes)
    delete_out_of_range(table)


def delete_out_of_range(table: StoredTable) -> None:
    deletes = TABLE_DELETES.get(table.spec, ())
    if deletes:
        table.delete(*[d.predicate() for d in deletes])


def refresh_table(table: StoredTable, recipes: DataFrame, batch: DataFrame) -> tuple[str, int, int, int, int, int]:
    """Refresh a stored table; returns a row of REFRESH_SCHEMA: its rows after the
    first deletes, keys the delivery adds, keys it finds there, rows the second
    deletes remove, and rows left."""
    load_table(table, recipes)
    before = table.read().count()
    table.upsert(batch)
    merged = table.read().count()
    delete_out_of_range(table)
    after = table.read().count()
    keys = keyed.latest_per_key(batch, table.spec.key, ()).count()
    added = merged - before
    return table.spec.name, before, added, keys - added, merged - after, after


def style_statistics(table: SummarizedTable, recipes: DataFrame, batch: DataFrame) -> DataFrame:
    """Refresh a stored table; returns its statistics, which followed each step:
    table_name, measure, style, n_rows, min_value, max_value, avg_value."""
    load_table(table, recipes)
    table.upsert(batch)
    delete_out_of_range(table)
    return table.statistics().select(F.lit(table.spec.name).alias("table_name"), "*")


def batch_changes(
    recipes: DataFrame, batch: DataFrame, specs: Sequence[KeyedTableSpec] = (BY_GRAVITY, BY_STYLE), columns: Sequence[str] = CHANGING_COLUMNS
) -> DataFrame:
    """(table_name, row_id, style, name, changed): for each key of ``batch`` that a
    table built from ``recipes`` holds, the row that replaces the stored one, and
    which of ``columns`` it changes. Two nulls are equal, a null and a value differ."""
    found = []
    for spec in specs:
        stored = keyed.build(recipes, spec).select(*spec.key, F.struct(*columns).alias("old"))
        carried = [c for c in ("style", "name") if c not in spec.key]
        new = keyed.latest_per_key(batch, spec.key, [*carried, *columns], keep=["row_id"])
        names = [F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(columns)]
        found.append(new.join(stored, list(spec.key)).select(
            F.lit(spec.name).alias("table_name"), "row_id", "style", "name", F.array_compact(F.array(*names)).alias("changed")))
    out = found[0]
    for rows in found[1:]:
        out = out.unionByName(rows)
    return out


def _refresh_sql(spec: KeyedTableSpec) -> str:
    key = ", ".join(spec.key)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
    same = " AND ".join(f"b.{c} = s.{c}" for c in spec.key)
    gone = " OR ".join(d.to_sql() for d in TABLE_DELETES.get(spec, ())) or "FALSE"
    return f"""
SELECT '{spec.name}' AS table_name, n_before, n_keys - n_matched AS n_added, n_matched, n_deleted,
       n_before + n_keys - n_matched - n_deleted AS n_after
FROM (
  WITH s AS (SELECT * FROM ({keyed_table_sql(spec)}) WHERE NOT ({gone})),
       b AS (SELECT DISTINCT {key} FROM recipe_batch WHERE {not_null})
  SELECT (SELECT count(*) FROM s) AS n_before, (SELECT count(*) FROM b) AS n_keys,
         (SELECT count(*) FROM b WHERE {gone}) AS n_deleted,
         (SELECT count(*) FROM b WHERE EXISTS (SELECT 1 FROM s WHERE {same})) AS n_matched
)"""


REFRESH_KEYED_TABLES_SQL = " UNION ALL ".join(map(_refresh_sql, STANDARD_TABLES))


def _statistics_sql(spec: KeyedTableSpec, measure: str) -> str:
    gone = " OR ".join(d.to_sql() for d in TABLE_DELETES.get(spec, ())) or "FALSE"
    return (
        f"SELECT '{spec.name}' AS table_name, '{measure}' AS measure, style, count(*) AS n_rows, min({measure}) AS min_value, "
        f"max({measure}) AS max_value, avg({measure}) AS avg_value FROM ({merged_table_sql(spec)}) WHERE NOT ({gone}) GROUP BY style"
    )


REFRESH_STYLE_STATS_SQL = " UNION ALL ".join(_statistics_sql(spec, m) for spec, measures in STYLE_MEASURES.items() for m in measures)


def _changes_sql(spec: KeyedTableSpec) -> str:
    same = " AND ".join(f"s.{c} = b.{c}" for c in spec.key)
    names = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in CHANGING_COLUMNS)
    newest = f"SELECT * FROM recipe_batch QUALIFY row_number() OVER (PARTITION BY {', '.join(spec.key)} ORDER BY row_id DESC) = 1"
    return (
        f"SELECT '{spec.name}' AS table_name, b.row_id, b.style, b.name, list_filter([{names}], lambda c: c IS NOT NULL) AS changed "
        f"FROM ({newest}) b JOIN ({keyed_table_sql(spec)}) s ON {same}"
    )


BATCH_CHANGES_SQL = " UNION ALL ".join(map(_changes_sql, (BY_GRAVITY, BY_STYLE)))
