"""The six keyed recipe tables, a user-defined one, and batch merges.

Each table is a projection of the clean recipe table with a primary key; the
latest row per key wins. They serve the searches in ``mashtun.plans.searches``.
"""

from __future__ import annotations

from mashtun.operators.keyed import KeyedTableSpec
from mashtun.schema import MEASURES

BY_ALL = KeyedTableSpec(
    "table_by_all",
    ("clustering_id", *MEASURES, "brew_method", "primary_temp", "name", "style"),
    n_key=13,
    n_partition=1,
)
BY_ABV = KeyedTableSpec("table_by_abv", ("clustering_id", "abv", "name", "style"), n_key=4, n_partition=1)
BY_IBU = KeyedTableSpec("table_by_ibu", ("clustering_id", "ibu", "name", "style"), n_key=4, n_partition=1)
BY_COLOR = KeyedTableSpec("table_by_color", ("clustering_id", "color", "name", "style"), n_key=4, n_partition=1)
BY_GRAVITY = KeyedTableSpec(
    "table_by_gravity",
    ("clustering_id", "boil_gravity", "style", "name", "abv", "ibu", "color", "brew_method"),
    n_key=4,
    n_partition=1,
)
BY_STYLE = KeyedTableSpec(
    "table_by_style", ("style", "name", "brew_method", "ibu", "abv", "color"), n_key=2, n_partition=1
)

# The six tables the loader builds, in load order.
STANDARD_TABLES = (BY_ALL, BY_ABV, BY_IBU, BY_COLOR, BY_GRAVITY, BY_STYLE)

# An example of a user-defined table: a composite partition key.
CUSTOM_EXAMPLE = KeyedTableSpec("table_custom", ("style", "brew_method", "name", "abv"), n_key=3, n_partition=2)


def keyed_table_sql(spec: KeyedTableSpec, source: str = "beer_recipes") -> str:
    """What a keyed table holds, as SQL over the recipe view."""
    cols = ", ".join(spec.columns)
    key = ", ".join(spec.key)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
    return (
        f"SELECT {cols} FROM {source} WHERE {not_null} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id DESC) = 1"
    )


def merged_table_sql(spec: KeyedTableSpec, base: str = "beer_recipes", batch: str = "recipe_batch") -> str:
    """What a keyed table holds after merging a later delivery, as SQL."""
    cols = ", ".join(spec.columns)
    key = ", ".join(spec.key)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in spec.key)
    both = (
        f"SELECT {cols}, 0 AS delivery, row_id FROM {base} WHERE {not_null} "
        f"UNION ALL SELECT {cols}, 1 AS delivery, row_id FROM {batch} WHERE {not_null}"
    )
    return (
        f"SELECT {cols} FROM ({both}) "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY delivery DESC, row_id DESC) = 1"
    )


def table_counts_sql(source: str = "beer_recipes") -> str:
    """Rows of each of the six tables, as SQL over a recipe view."""
    return " UNION ALL ".join(
        f"SELECT '{spec.name}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM ({keyed_table_sql(spec, source)})"
        for spec in STANDARD_TABLES
    )


BUILD_KEYED_TABLES_SQL = table_counts_sql()
