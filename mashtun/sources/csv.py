"""CSV exports: the raw recipe export, the clean recipe file, lookups, and
the headerless feature file.

CSV rows carry no position of their own. The readers of recipes take it from the
order of the records in the file (``mashtun.sources.records``), also where names hold
line breaks, so the raw export gets the ``row_id`` that bucketing and upserts rely on.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mashtun.schema import MEASURES, MISSING_TOKEN, RAW_TEXT_COLUMNS, RECIPE_SCHEMA
from mashtun.sources.records import read_records

# Column titles of the clean recipe file, in its order.
CLEAN_TITLES = {
    "clustering_id": "ClusteringId", "name": "Name", "style": "Style", "size": "Size", "og": "OG", "fg": "FG", "abv": "ABV",
    "ibu": "IBU", "color": "Color", "boil_size": "BoilSize", "boil_time": "BoilTime", "boil_gravity": "BoilGravity",
    "efficiency": "Efficiency", "brew_method": "BrewMethod", "primary_temp": "PrimaryTemp",
}


# Quotes inside a quoted field are doubled, and blanks belong to the text.
CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _plain(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


def header_of(spark: SparkSession, path: str, known: Sequence[str]) -> list[str]:
    """The columns of a CSV file by its header, under their ``known`` names; case
    and punctuation do not matter. Raises ValueError unless all of them are there."""
    first = spark.read.options(**CSV_OPTIONS).option("header", True).csv(path).columns
    names = {_plain(name): name for name in known}
    found = [names.get(_plain(name), f"_{i}") for i, name in enumerate(first)]
    missing = set(known).difference(found)
    if missing:
        raise ValueError(f"{path}: no column {sorted(missing)} in the header {first}")
    return found


def _read_fields(spark: SparkSession, path: str, columns: Sequence[str], header: bool = True) -> DataFrame:
    """``position`` in file order and the named fields of every record, as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    fields = F.from_csv("record", schema.toDDL(), {**CSV_OPTIONS, "multiLine": "true"})
    return read_records(spark, path, header).select("position", fields.alias("fields")).select("position", "fields.*")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw export, every field as text, its columns found by the header.

    ``row_id`` is the record's position in the file, from 0 and without the header.
    """
    rows = _read_fields(spark, path, header_of(spark, path, RAW_TEXT_COLUMNS))
    return rows.select(F.col("position").alias("row_id"), *RAW_TEXT_COLUMNS)


def read_recipes_csv(spark: SparkSession, path: str, header: bool = True, numbered: bool = True) -> DataFrame:
    """The clean recipe file as CSV, typed; ``N/A`` reads as null.

    Columns are found by the header, or lie in the order of the recipe table if there
    is none. A file without a ``row_id`` column is read with ``numbered=False``; the
    positions of its records become the row_id.
    """
    columns = RECIPE_SCHEMA.names if numbered else RECIPE_SCHEMA.names[1:]
    rows = _read_fields(spark, path, header_of(spark, path, columns) if header else columns, header)
    value = lambda f: F.when(F.col(f.name) != MISSING_TOKEN, F.col(f.name)).try_cast(f.dataType).alias(f.name)
    position = [] if numbered else [F.col("position").alias("row_id")]
    return rows.select(*position, *[value(f) for f in RECIPE_SCHEMA if f.name in columns])


def write_recipes_csv(recipes: DataFrame, path: str) -> None:
    """Replace the clean recipe file at ``path``: CSV with a header, in row_id order,
    without the row_id. The names of its part files follow that order."""
    rows = recipes.repartitionByRange("row_id").sortWithinPartitions("row_id")
    rows.select(*[F.col(c).alias(title) for c, title in CLEAN_TITLES.items()]).write.mode("overwrite").options(
        **CSV_OPTIONS, header=True).csv(path)


def read_lookup(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A headerless two-column lookup: colours or styles."""
    return spark.read.schema(schema).option("header", False).csv(path)


def read_labeled_csv(spark: SparkSession, path: str, with_row_id: bool = True) -> DataFrame:
    """The headerless feature file: (row_id,) ten measures, then the integer label."""
    cols = ([T.StructField("row_id", T.LongType())] if with_row_id else []) + [
        T.StructField(c, T.DoubleType()) for c in MEASURES
    ]
    schema = T.StructType(cols + [T.StructField("label", T.IntegerType())])
    return spark.read.schema(schema).option("header", False).option("mode", "FAILFAST").csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace the CSV at ``path``; ordering, if any, is the caller's."""
    df.write.mode("overwrite").option("header", header).csv(path)
