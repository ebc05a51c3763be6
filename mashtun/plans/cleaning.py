"""From the raw recipe export to the clean recipe table and the ML table.

Cleaning order matters and follows the export's conventions:

1. Trim name and style and squeeze inner blank runs; keep rows whose name and
   style are valid labels.
2. Number the kept rows in file order and give each a bucket 1, 2, 3, 1, ...
   Buckets are assigned before rows with missing values are dropped, so the
   three buckets end up slightly uneven.
3. Parse the numbers; convert boil gravity to degrees Plato unless the sugar
   scale already is Plato.
4. Drop rows with any missing value.

The numbering is the only step that needs a global order; it uses value
blocks of the file position (see ``mashtun.operators.ordinal``), so no task
receives the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mashtun.functions.brewing import normalize_gravity
from mashtun.functions.text import is_decimal, is_valid_label, parse_decimal, squeeze_blanks
from mashtun.operators.joins import broadcast_if_small
from mashtun.operators.ordinal import number_by_integer_key
from mashtun.operators.partitioning import spread
from mashtun.plans.keyed_tables import table_counts_sql
from mashtun.schema import BUCKETS, MEASURES, MISSING_TOKEN, RAW_NUMBERS, RECIPE_COLUMNS

# Columns of the raw export that cleaning reads.
RAW_INPUTS = ("row_id", "name", "style", *RAW_NUMBERS, "sugar_scale", "brew_method")

REASON_TEXT = "text"
REASON_MISSING = "missing"


def _squeezed(raw: DataFrame) -> DataFrame:
    return raw.select(
        "row_id",
        squeeze_blanks(F.col("name")).alias("name"),
        squeeze_blanks(F.col("style")).alias("style"),
        *RAW_NUMBERS,
        "sugar_scale",
        "brew_method",
    )


def _text_ok() -> Column:
    return is_valid_label(F.col("name")) & is_valid_label(F.col("style"))


def _typed(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Parse the numeric text fields and put boil gravity in degrees Plato.

    Two projections on purpose: each field is parsed once, and the
    conversion then reads the parsed gravity instead of re-parsing it for
    every term of the cubic.
    """
    parsed = rows.select(*keep, *[parse_decimal(F.col(c)).alias(c) for c in RAW_NUMBERS], "sugar_scale", "brew_method")
    gravity = normalize_gravity(F.col("boil_gravity"), F.col("sugar_scale")).alias("boil_gravity")
    return parsed.select(*keep, *[gravity if c == "boil_gravity" else c for c in RAW_NUMBERS], "brew_method")


def _complete(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond & ~F.col("brew_method").contains(MISSING_TOKEN)


def clean_recipes(
    raw: DataFrame, n_buckets: int = len(BUCKETS), start: int = 0, bounds: tuple[int, int] | None = None
) -> DataFrame:
    """The clean recipe table: one row per surviving raw row, repeats kept.

    ``start`` is the number of validated rows that came before ``raw`` (for
    an export cleaned in pieces); bucket numbering continues after them.
    ``bounds`` (lowest, highest row_id), when the caller knows them, saves a
    pass over ``raw``.
    """
    # Parse before numbering, so the numbering shuffle carries doubles, not
    # text; drop incomplete rows only after numbering, which counts them.
    if bounds is None:
        bounds = raw.agg(F.min("row_id"), F.max("row_id")).first()
    if bounds[0] is None:
        bounds = (0, 0)
    typed = _typed(_squeezed(spread(raw, "row_id")).filter(_text_ok()), ["row_id", "name", "style"])
    numbered = number_by_integer_key(typed, "row_id", "_n", bounds=bounds)
    bucket = ((F.col("_n") + (start - 1)) % n_buckets + 1).cast("int").alias("clustering_id")
    return numbered.select(bucket, *[c for c in RECIPE_COLUMNS if c != "clustering_id"]).filter(
        _complete(list(RECIPE_COLUMNS))
    ).select(*RECIPE_COLUMNS)


def clean_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning drops, with the first check it fails:
    ``text`` (name or style invalid), else ``missing`` (a value missing or
    unparseable). One pass, no shuffle."""
    rows = _squeezed(spread(raw, "row_id"))
    # A gravity that parses always converts, so completeness is decided on
    # the text fields: one pattern test per field.
    fields_ok = F.lit(True)
    for c in RAW_NUMBERS:
        fields_ok = fields_ok & is_decimal(F.col(c))
    complete = fields_ok & F.coalesce(~F.col("brew_method").contains(MISSING_TOKEN), F.lit(False))
    text_ok = _text_ok()
    failed = rows.filter(~(text_ok & complete))
    reason = F.when(~text_ok, F.lit(REASON_TEXT)).otherwise(F.lit(REASON_MISSING))
    return failed.select("row_id", reason.alias("reason"))


def ml_dataset(recipes: DataFrame, styles: DataFrame) -> DataFrame:
    """Labelled feature rows: the ten measures and the label of the style.

    Styles match exactly; rows with an unknown style or a missing measure are
    dropped. The style lookup is broadcast when its size allows.
    """
    features_ok = F.lit(True)
    for c in MEASURES:
        features_ok = features_ok & F.col(c).isNotNull()
    labelled = recipes.filter(features_ok).join(broadcast_if_small(styles.select("style", "label")), "style")
    return labelled.select("row_id", *MEASURES, "label")


_SQUEEZE = "regexp_replace(trim({c}), ' {{2,}}', ' ', 'g')"
_VALID = (
    "coalesce({c} IS NOT NULL AND length({c}) >= 3 AND regexp_full_match({c}, '[a-zA-Z][a-zA-Z 0-9_-]*'), FALSE)"
)
_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"
_PARSED = ", ".join(f"{_NUM.format(c=c)} AS {c}" for c in RAW_NUMBERS)
_CONVERTED = ", ".join(
    "CASE WHEN sugar_scale = 'Plato' THEN boil_gravity ELSE trunc((135.997 * (boil_gravity * boil_gravity * "
    "boil_gravity) - 630.272 * (boil_gravity * boil_gravity) + 1111.14 * boil_gravity - 616.868) * 10) / 10 + 0.0 "
    "END AS boil_gravity"
    if c == "boil_gravity"
    else c
    for c in RAW_NUMBERS
)
_SQUEEZED_SQL = (
    f"SELECT row_id, {_SQUEEZE.format(c='name')} AS name, {_SQUEEZE.format(c='style')} AS style, "
    f"{', '.join(RAW_NUMBERS)}, sugar_scale, brew_method FROM recipe_raw"
)
_TEXT_OK = f"{_VALID.format(c='name')} AND {_VALID.format(c='style')}"
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in (*RAW_NUMBERS, "brew_method")) + (
    " AND NOT contains(brew_method, 'N/A')"
)

CLEAN_RECIPES_SQL = f"""
WITH s AS ({_SQUEEZED_SQL}),
v AS (SELECT *, row_number() OVER (ORDER BY row_id) AS n FROM s WHERE {_TEXT_OK}),
p AS (SELECT row_id, n, name, style, {_PARSED}, sugar_scale, brew_method FROM v),
t AS (
  SELECT row_id, CAST((n - 1) % 3 + 1 AS INTEGER) AS clustering_id, name, style, {_CONVERTED}, brew_method
  FROM p
)
SELECT {', '.join(RECIPE_COLUMNS)} FROM t WHERE {_COMPLETE_SQL}
"""

CLEAN_REJECTS_SQL = f"""
WITH s AS ({_SQUEEZED_SQL}),
p AS (SELECT row_id, {_TEXT_OK} AS text_ok, {_PARSED}, sugar_scale, brew_method FROM s),
t AS (SELECT row_id, text_ok, {_CONVERTED}, brew_method FROM p)
SELECT row_id, CASE WHEN NOT text_ok THEN 'text' ELSE 'missing' END AS reason
FROM t WHERE NOT text_ok OR NOT coalesce({_COMPLETE_SQL}, FALSE)
"""

ML_DATASET_SQL = f"""
SELECT r.row_id, {', '.join('r.' + c for c in MEASURES)}, s.label
FROM beer_recipes r JOIN style_codes s ON r.style = s.style
WHERE {' AND '.join(f'r.{c} IS NOT NULL' for c in MEASURES)}
"""

EXPORT_TO_KEYED_TABLES_SQL = (
    f"WITH clean_recipes AS ({CLEAN_RECIPES_SQL}) " + table_counts_sql("clean_recipes")
)
