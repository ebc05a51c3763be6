"""Searches over the keyed recipe tables, after their deletes.

Each bucketed table first loses a range of its measure inside buckets 1 to 3
(the deletes), then answers range, band and summary searches restricted to
those buckets. The style table answers per-style listings and statistics.

A search is declared as data (``Search``): the table, its deletes, the row
filter and what to return. ``run`` turns it into one lazy plan; filters on key
columns are pushed below the last-row-wins aggregate by Catalyst, while a
filter on a non-key column (a name or style in the all-measures table) stays
above it, so an overwritten row is never seen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mashtun.functions.brewing import color_band, gravity_band
from mashtun.operators import keyed
from mashtun.operators.aggregates import band_counts, summarize
from mashtun.operators.keyed import KeyedTableSpec
from mashtun.operators.predicates import contains, in_buckets, starts_with
from mashtun.plans.keyed_tables import BY_ABV, BY_ALL, BY_COLOR, BY_GRAVITY, BY_IBU, BY_STYLE, keyed_table_sql
from mashtun.schema import BUCKETS, COLOR_BANDS, GRAVITY_BANDS


@dataclass(frozen=True)
class ValueRange:
    """A range of one column; None leaves a side open."""

    column: str
    lower: float | None = None
    upper: float | None = None
    lower_inclusive: bool = True
    upper_inclusive: bool = False

    def to_column(self) -> Column:
        c = F.col(self.column)
        cond = F.lit(True)
        if self.lower is not None:
            cond = cond & ((c >= self.lower) if self.lower_inclusive else (c > self.lower))
        if self.upper is not None:
            cond = cond & ((c <= self.upper) if self.upper_inclusive else (c < self.upper))
        return cond

    def to_sql(self) -> str:
        parts = []
        if self.lower is not None:
            parts.append(f"{self.column} {'>=' if self.lower_inclusive else '>'} {self.lower!r}")
        if self.upper is not None:
            parts.append(f"{self.column} {'<=' if self.upper_inclusive else '<'} {self.upper!r}")
        return " AND ".join(parts) or "TRUE"


@dataclass(frozen=True)
class Delete:
    """Remove the rows of a value range inside the listed buckets."""

    step: str
    where: ValueRange
    buckets: tuple[int, ...] = BUCKETS

    def predicate(self) -> Column:
        return in_buckets("clustering_id", self.buckets) & self.where.to_column()

    def to_sql(self) -> str:
        listed = ", ".join(str(b) for b in self.buckets)
        return f"(clustering_id IN ({listed}) AND {self.where.to_sql()})"


# Deletes of each bucketed table, in the order they run.
ABV_DELETES = (Delete("delete_low", ValueRange("abv", upper=2.0, upper_inclusive=True)),)
IBU_DELETES = (
    Delete("delete_low", ValueRange("ibu", upper=1.0)),
    Delete("delete_high", ValueRange("ibu", lower=150.0)),
)
COLOR_DELETES = (Delete("delete_low", ValueRange("color", upper=2.0)),)
GRAVITY_DELETES = (
    Delete("delete_high", ValueRange("boil_gravity", lower=100.0)),
    Delete("delete_low", ValueRange("boil_gravity", upper=3.0)),
)

TABLE_DELETES = {BY_ABV: ABV_DELETES, BY_IBU: IBU_DELETES, BY_COLOR: COLOR_DELETES, BY_GRAVITY: GRAVITY_DELETES}


@dataclass(frozen=True)
class Search:
    """A search: table, deletes, row filter, and the result kind.

    kind is ``rows`` (all table columns), ``summary`` (min, max, mean of
    ``measure``) or ``band_counts`` (rows per band of ``measure``).
    """

    table: KeyedTableSpec
    deletes: tuple[Delete, ...] = ()
    where: ValueRange | None = None
    buckets: tuple[int, ...] | None = BUCKETS
    kind: str = "rows"
    measure: str | None = None
    bands: tuple = field(default=())


def after_deletes(table: DataFrame, deletes: tuple[Delete, ...]) -> DataFrame:
    """The table as later reads see it once its deletes have run."""
    for d in deletes:
        table = keyed.delete_where(table, d.predicate())
    return table


def run(recipes: DataFrame, search: Search, table: DataFrame | None = None) -> DataFrame:
    """Answer ``search`` over the keyed table built from ``recipes``.

    When ``table`` is given (a stored table, deletes already applied) it is
    searched instead, which lets Parquet statistics skip row groups.
    """
    if table is None:
        table = after_deletes(keyed.build(recipes, search.table), search.deletes)
    rows = table
    if search.buckets is not None:
        rows = rows.filter(in_buckets("clustering_id", search.buckets))
    if search.where is not None:
        rows = rows.filter(search.where.to_column())
    if search.kind == "summary":
        return summarize(rows, search.measure)
    if search.kind == "band_counts":
        return band_counts(rows, search.measure, search.bands)
    return rows.select(*search.table.columns)


def search_sql(search: Search) -> str:
    """What ``run`` returns, as SQL over the recipe view."""
    base = keyed_table_sql(search.table)
    conds = [f"NOT coalesce({d.to_sql()}, FALSE)" for d in search.deletes]
    if search.buckets is not None:
        conds.append(f"clustering_id IN ({', '.join(str(b) for b in search.buckets)})")
    if search.where is not None:
        conds.append(search.where.to_sql())
    where = " AND ".join(conds) or "TRUE"
    rows = f"SELECT * FROM ({base}) WHERE {where}"
    if search.kind == "summary":
        m = search.measure
        return f"SELECT min({m}) AS min_{m}, max({m}) AS max_{m}, avg({m}) AS avg_{m} FROM ({rows})"
    if search.kind == "band_counts":
        arms = " UNION ALL ".join(
            f"SELECT '{name}' AS band, count(*) FILTER (WHERE {ValueRange(search.measure, lo, hi).to_sql()}) AS n_rows FROM t"
            for name, lo, hi in search.bands
        )
        return f"WITH t AS ({rows}) {arms}"
    return f"SELECT {', '.join(search.table.columns)} FROM ({rows})"


def _band_range(column: str, bands, name: str) -> ValueRange:
    for band, lo, hi in bands:
        if band == name:
            return ValueRange(column, lo, hi)
    raise KeyError(name)


DEFAULT_NAME_PREFIX = "Summer"
DEFAULT_STYLE_TEXT = "Exp"


def name_prefix(recipes: DataFrame, prefix: str = DEFAULT_NAME_PREFIX) -> DataFrame:
    """All-measures table rows whose name starts with ``prefix`` (case-sensitive)."""
    table = keyed.build(recipes, BY_ALL)
    return table.filter(starts_with("name", prefix))


def style_contains(recipes: DataFrame, text: str = DEFAULT_STYLE_TEXT) -> DataFrame:
    """All-measures table rows whose style contains ``text`` (case-sensitive)."""
    table = keyed.build(recipes, BY_ALL)
    return table.filter(contains("style", text))


NAME_PREFIX_SQL = f"SELECT * FROM ({keyed_table_sql(BY_ALL)}) WHERE starts_with(name, 'Summer')"
STYLE_CONTAINS_SQL = f"SELECT * FROM ({keyed_table_sql(BY_ALL)}) WHERE contains(style, 'Exp')"

# The deletes alone, returning what remains (no bucket restriction).
ABV_DELETE_LOW = Search(BY_ABV, ABV_DELETES, buckets=None)
IBU_DELETE_LOW = Search(BY_IBU, IBU_DELETES[:1], buckets=None)
IBU_DELETE_HIGH = Search(BY_IBU, IBU_DELETES, buckets=None)
COLOR_DELETE_LOW = Search(BY_COLOR, COLOR_DELETES, buckets=None)
GRAVITY_DELETE_HIGH = Search(BY_GRAVITY, GRAVITY_DELETES[:1], buckets=None)
GRAVITY_DELETE_LOW = Search(BY_GRAVITY, GRAVITY_DELETES, buckets=None)

ABV_RANGE = Search(BY_ABV, ABV_DELETES, ValueRange("abv", 5.0, 6.0))
ABV_SUMMARY = Search(BY_ABV, ABV_DELETES, ValueRange("abv", lower=2.0, lower_inclusive=False), kind="summary", measure="abv")
IBU_RANGE = Search(BY_IBU, IBU_DELETES, ValueRange("ibu", 10.0, 20.0))
IBU_SUMMARY = Search(BY_IBU, IBU_DELETES, ValueRange("ibu", 1.0, 150.0), kind="summary", measure="ibu")
COLOR_RANGE = Search(BY_COLOR, COLOR_DELETES, ValueRange("color", 6.0, 20.0))
COLOR_SUMMARY = Search(BY_COLOR, COLOR_DELETES, ValueRange("color", lower=2.0), kind="summary", measure="color")
COLOR_BAND_COUNTS = Search(BY_COLOR, COLOR_DELETES, kind="band_counts", measure="color", bands=COLOR_BANDS)
GRAVITY_BAND_COUNTS = Search(
    BY_GRAVITY, GRAVITY_DELETES, kind="band_counts", measure="boil_gravity", bands=GRAVITY_BANDS
)


def color_band_search(band: str) -> Search:
    """Rows of one colour band of the colour table, after its delete."""
    return Search(BY_COLOR, COLOR_DELETES, _band_range("color", COLOR_BANDS, band))


def gravity_band_search(band: str) -> Search:
    """Rows of one strength class of the gravity table, after its deletes."""
    return Search(BY_GRAVITY, GRAVITY_DELETES, _band_range("boil_gravity", GRAVITY_BANDS, band))


COLOR_PALE_STRAW = color_band_search("Pale Straw")
COLOR_STRAW = color_band_search("Straw")
COLOR_PALE_GOLD = color_band_search("Pale Gold")
COLOR_DEEP_GOLD = color_band_search("Deep Gold")
COLOR_PALE_AMBER = color_band_search("Pale Amber")
COLOR_MEDIUM_AMBER = color_band_search("Medium Amber")
COLOR_DEEP_AMBER = color_band_search("Deep Amber")
COLOR_AMBER_BROWN = color_band_search("Amber Brown")
COLOR_BROWN = color_band_search("Brown")
COLOR_RUBY_BROWN = color_band_search("Ruby Brown")
COLOR_DEEP_BROWN = color_band_search("Deep Brown")
COLOR_BLACK = color_band_search("Black")

GRAVITY_NON_ALCOHOLIC = gravity_band_search("non alcoholic")
GRAVITY_LIGHT = gravity_band_search("light")
GRAVITY_NORMAL = gravity_band_search("normal")
GRAVITY_SPECIAL = gravity_band_search("special")
GRAVITY_DOUBLE_MALT = gravity_band_search("double malt")

# SQL statements of the searches above, for tests.
ABV_DELETE_LOW_SQL = search_sql(ABV_DELETE_LOW)
ABV_RANGE_SQL = search_sql(ABV_RANGE)
ABV_SUMMARY_SQL = search_sql(ABV_SUMMARY)
IBU_DELETE_LOW_SQL = search_sql(IBU_DELETE_LOW)
IBU_DELETE_HIGH_SQL = search_sql(IBU_DELETE_HIGH)
IBU_RANGE_SQL = search_sql(IBU_RANGE)
IBU_SUMMARY_SQL = search_sql(IBU_SUMMARY)
COLOR_DELETE_LOW_SQL = search_sql(COLOR_DELETE_LOW)
COLOR_RANGE_SQL = search_sql(COLOR_RANGE)
COLOR_SUMMARY_SQL = search_sql(COLOR_SUMMARY)
COLOR_BAND_COUNTS_SQL = search_sql(COLOR_BAND_COUNTS)
GRAVITY_DELETE_HIGH_SQL = search_sql(GRAVITY_DELETE_HIGH)
GRAVITY_DELETE_LOW_SQL = search_sql(GRAVITY_DELETE_LOW)
GRAVITY_BAND_COUNTS_SQL = search_sql(GRAVITY_BAND_COUNTS)
COLOR_PALE_STRAW_SQL = search_sql(COLOR_PALE_STRAW)
COLOR_STRAW_SQL = search_sql(COLOR_STRAW)
COLOR_PALE_GOLD_SQL = search_sql(COLOR_PALE_GOLD)
COLOR_DEEP_GOLD_SQL = search_sql(COLOR_DEEP_GOLD)
COLOR_PALE_AMBER_SQL = search_sql(COLOR_PALE_AMBER)
COLOR_MEDIUM_AMBER_SQL = search_sql(COLOR_MEDIUM_AMBER)
COLOR_DEEP_AMBER_SQL = search_sql(COLOR_DEEP_AMBER)
COLOR_AMBER_BROWN_SQL = search_sql(COLOR_AMBER_BROWN)
COLOR_BROWN_SQL = search_sql(COLOR_BROWN)
COLOR_RUBY_BROWN_SQL = search_sql(COLOR_RUBY_BROWN)
COLOR_DEEP_BROWN_SQL = search_sql(COLOR_DEEP_BROWN)
COLOR_BLACK_SQL = search_sql(COLOR_BLACK)
GRAVITY_NON_ALCOHOLIC_SQL = search_sql(GRAVITY_NON_ALCOHOLIC)
GRAVITY_LIGHT_SQL = search_sql(GRAVITY_LIGHT)
GRAVITY_NORMAL_SQL = search_sql(GRAVITY_NORMAL)
GRAVITY_SPECIAL_SQL = search_sql(GRAVITY_SPECIAL)
GRAVITY_DOUBLE_MALT_SQL = search_sql(GRAVITY_DOUBLE_MALT)


# ---------------------------------------------------------------- style table

DEFAULT_AVG_STYLE = "Witbier"
DEFAULT_EXTREMES_STYLE = "Saison"
DEFAULT_LISTING_STYLE = "American Pale Ale"
DEFAULT_COUNT_STYLE = "Blonde Ale"


def _style_rows(recipes: DataFrame, style: str, table: DataFrame | None) -> DataFrame:
    source = table if table is not None else keyed.build(recipes, BY_STYLE)
    return source.filter(F.col("style") == style)


def style_avg_abv(recipes: DataFrame, style: str = DEFAULT_AVG_STYLE, table: DataFrame | None = None) -> DataFrame:
    """Mean abv of one style's rows in the style table (one row per name)."""
    return _style_rows(recipes, style, table).agg(F.avg("abv").alias("avg_abv"))


def style_color_extremes(
    recipes: DataFrame, style: str = DEFAULT_EXTREMES_STYLE, table: DataFrame | None = None
) -> DataFrame:
    """Lightest and darkest colour of one style in the style table."""
    return _style_rows(recipes, style, table).agg(F.min("color").alias("min_color"), F.max("color").alias("max_color"))


def style_listing(recipes: DataFrame, style: str = DEFAULT_LISTING_STYLE, table: DataFrame | None = None) -> DataFrame:
    """Name, style, abv and ibu of one style, in name order (code points).

    The partition key pins the style, so the sort covers one style's names.
    """
    return _style_rows(recipes, style, table).select("name", "style", "abv", "ibu").orderBy("name")


def style_count(recipes: DataFrame, style: str = DEFAULT_COUNT_STYLE, table: DataFrame | None = None) -> DataFrame:
    """Rows of one style in the style table, i.e. its distinct names."""
    return _style_rows(recipes, style, table).agg(F.count(F.lit(1)).alias("n_rows"))


def style_distinct(recipes: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Every style of the style table, exactly as stored."""
    source = table if table is not None else keyed.build(recipes, BY_STYLE)
    return source.select("style").distinct()


_STYLE_TABLE = keyed_table_sql(BY_STYLE)
STYLE_AVG_ABV_SQL = f"SELECT avg(abv) AS avg_abv FROM ({_STYLE_TABLE}) WHERE style = 'Witbier'"
STYLE_COLOR_EXTREMES_SQL = (
    f"SELECT min(color) AS min_color, max(color) AS max_color FROM ({_STYLE_TABLE}) WHERE style = 'Saison'"
)
STYLE_LISTING_SQL = (
    f"SELECT name, style, abv, ibu FROM ({_STYLE_TABLE}) WHERE style = 'American Pale Ale' ORDER BY name"
)
STYLE_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({_STYLE_TABLE}) WHERE style = 'Blonde Ale'"
STYLE_DISTINCT_SQL = f"SELECT DISTINCT style FROM ({_STYLE_TABLE})"


# ---------------------------------------------------------------- bands per recipe


def recipe_bands(recipes: DataFrame) -> DataFrame:
    """Colour band and strength class of every recipe, in one pass."""
    return recipes.select(
        "row_id",
        color_band(F.col("color")).alias("color_band"),
        gravity_band(F.col("boil_gravity")).alias("gravity_band"),
    )


def _case_sql(column: str, bands) -> str:
    arms = " ".join(f"WHEN {ValueRange(column, lo, hi).to_sql()} THEN '{name}'" for name, lo, hi in bands)
    return f"CASE {arms} END"


RECIPE_BANDS_SQL = (
    f"SELECT row_id, {_case_sql('color', COLOR_BANDS)} AS color_band, "
    f"{_case_sql('boil_gravity', GRAVITY_BANDS)} AS gravity_band FROM beer_recipes"
)
