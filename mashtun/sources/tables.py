"""Readers for the recipe tables stored as Parquet under one data folder.

Each table lives at ``<data_dir>/<name>.parquet``. Readers declare the schema
so nothing is inferred and Catalyst can prune columns and push filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mashtun.schema import (
    COLOR_NAMES_SCHEMA,
    POINT_LINES_SCHEMA,
    RAW_SCHEMA,
    RECIPE_SCHEMA,
    STYLE_CODES_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_recipes(spark: SparkSession, path: str) -> DataFrame:
    """A clean recipe table (typed) from Parquet."""
    return spark.read.schema(RECIPE_SCHEMA).parquet(path)


def beer_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean recipe file."""
    return read_recipes(spark, table_path(data_dir, "beer_recipes"))


def recipe_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later delivery of clean recipes; every row is later than beer_recipes."""
    return read_recipes(spark, table_path(data_dir, "recipe_batch"))


def recipe_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export: a file position and every field as text."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "recipe_raw"))


def point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless numeric lines for clustering, with their file position."""
    return spark.read.schema(POINT_LINES_SCHEMA).parquet(table_path(data_dir, "point_lines"))


def style_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style name to integer label."""
    return spark.read.schema(STYLE_CODES_SCHEMA).parquet(table_path(data_dir, "style_codes"))


def color_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer colour to colour band name."""
    return spark.read.schema(COLOR_NAMES_SCHEMA).parquet(table_path(data_dir, "color_names"))
