"""The headerless numeric point file: ten comma-separated numbers per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mashtun.functions.text import DECIMAL_PATTERN, anchored
from mashtun.operators.partitioning import spread

POINT_WIDTH = 10


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(row_id, line): every line of a text file, or of the files of a folder in the
    order of their names, with its position from 0.

    A line's position is the number of lines in the file splits before its own, plus
    its place there. Only a table of one row per split is put in order.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"))
    splits = lines.groupBy("split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("split")) - F.col("n")
    splits = F.broadcast(splits.select("split", (before - F.col("first")).alias("shift")))
    return lines.join(splits, "split").select((F.col("place") + F.col("shift")).alias("row_id"), "line")


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def valid_line(line: Column | None = None, width: int = POINT_WIDTH) -> Column:
    """True when the line splits into exactly ``width`` decimal numbers
    (blanks around a field ignored)."""
    fields = _fields(F.col("line") if line is None else line)
    numeric = F.forall(fields, lambda x: F.trim(x).rlike(anchored(DECIMAL_PATTERN)))
    return F.coalesce((F.size(fields) == width) & numeric, F.lit(False))


def parse_points(lines: DataFrame, width: int = POINT_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Split point lines into (points, rejected).

    points: (row_id, features ARRAY<DOUBLE>) for every valid line, repeats
    kept. rejected: (row_id, line) for the rest. One narrow pass each.
    """
    lines = spread(lines, "row_id")
    ok = valid_line(F.col("line"), width)
    features = F.transform(_fields(F.col("line")), lambda x: F.trim(x).cast("double"))
    points = lines.filter(ok).select("row_id", features.alias("features"))
    rejected = lines.filter(~ok).select("row_id", "line")
    return points, rejected


PARSE_POINTS_SQL = """
WITH f AS (SELECT row_id, string_split(line, ',') AS fields FROM point_lines)
SELECT row_id, list_transform(fields, lambda x: CAST(trim(x) AS DOUBLE)) AS features
FROM f
WHERE len(fields) = 10
  AND list_bool_and(list_transform(fields, lambda x: regexp_full_match(trim(x), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')))
"""
