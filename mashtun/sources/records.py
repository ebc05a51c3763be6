"""Records of delimited text files, in file order, where quoted fields may hold line breaks.

Spark can split a CSV file among tasks only if no field holds a line break. Here
tasks read plain lines from any split, and whether a line starts inside quotes
follows from the lines before it: a first pass finds, for each file split, in which
state it would end after either start, one row per split. These rows, taken in file
order, give every split its true start. Only the parts of records that lie in several
splits are then gathered, from these splits; all others stay where they were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_SCHEMA = "file string, block long, after_outside boolean, after_inside boolean, n_outside long, n_inside long"
RECORD_SCHEMA = "position long, split int, whole boolean, text string"


def ends_inside(line: str, inside: bool, separator: str = ",") -> bool:
    """Whether a quoted field is still open at the end of ``line``. Quotes open a
    field only at its start; two in a row stand for one inside it."""
    at = 0
    while True:
        if inside:
            at = line.find('"', at) + 1
            if not at:
                return True
            if line.startswith('"', at):
                at += 1
            else:
                inside = False
        elif at == 0 and line.startswith('"'):
            at, inside = 1, True
        else:
            at = line.find(f'{separator}"', at) + 2
            if at == 1:
                return False
            inside = True


def walk(lines: list[str], inside: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """For each line, whether it starts inside quotes and whether it starts a
    record; and the state after the last. Empty lines outside quotes are no records."""
    starts, at = np.empty(len(lines), bool), 0
    for i in [i for i, line in enumerate(lines) if '"' in line]:
        starts[at:i + 1], at = inside, i + 1
        inside = ends_inside(lines[i], inside)
    starts[at:] = inside
    filled = np.array([line not in ("", "\r") for line in lines], bool)
    return starts, ~starts & filled, inside


def _split_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: dict[tuple[str, int], list] = {}
    for batch in batches:
        for key, rows in batch.groupby(["file", "block"], sort=False):
            ends = seen.setdefault(key, [False, True, 0, 0])
            lines = rows["text"].to_list()
            for i in (0, 1):
                _, records, ends[i] = walk(lines, ends[i])
                ends[2 + i] += int(records.sum())
    yield pd.DataFrame([(*key, *ends) for key, ends in seen.items()],
                       columns=["file", "block", "after_outside", "after_inside", "n_outside", "n_inside"])


def _split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of every split with their positions, without headers. One that goes
    on in another split is not ``whole``; the part of it in this split is given."""
    split, inside, count, header = None, False, 0, None
    part: list[str] = []  # lines of the last record so far
    begun = True  # whether that record starts in this split

    def found(rows: list[tuple[int, bool, str]]) -> pd.DataFrame:
        if rows and rows[0][0] == header:
            rows = rows[1:]
        positions, whole, texts = zip(*rows) if rows else ((), (), ())
        return pd.DataFrame({"position": np.array(positions, np.int64), "split": split, "whole": np.array(whole, bool),
                             "text": np.array(texts, object)})

    for batch in batches:
        for number, rows in batch.groupby("split", sort=False):
            if number != split:
                if part:
                    yield found([(count - 1, begun and not inside, "\n".join(part))])
                first = rows.iloc[0]
                split, inside, count, part = number, bool(first["inside"]), int(first["before"]), []
                begun, header = not inside, count if first["header"] else None
            lines = rows["text"].to_list()
            starts, records, inside = walk(lines, inside)
            done = []
            for line, within, record in zip(lines, starts.tolist(), records.tolist()):
                if record:
                    if part:
                        done.append((count - 1, begun, part[0] if len(part) == 1 else "\n".join(part)))
                        begun = True
                    part = [line]
                    count += 1
                elif within:
                    part.append(line)
            yield found(done)
    if part:
        yield found([(count - 1, begun and not inside, "\n".join(part))])


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """``position`` (from 0, without headers) and ``record`` of a file, or of the
    files of a folder in the order of their names.

    Lines end with a line feed, with or without a carriage return. Each file starts
    with a header line if ``header``. Empty lines between records are skipped. A
    quote that is never closed takes the rest of its file into one record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))
    # Only lines with quotes and empty lines matter in the first pass.
    short = F.when(F.col("text").contains('"') | F.col("text").isin("", "\r"), F.col("text")).otherwise("-")
    # One row per file split, as the driver holds them itself to plan the scan.
    ends = sorted(lines.withColumn("text", short).mapInPandas(_split_ends, SPLIT_SCHEMA).collect(), key=lambda r: (r.file, r.block))
    splits, file, inside, before = [], None, False, 0
    for number, row in enumerate(ends):
        first = row.file != file
        file, inside = row.file, inside and not first
        before -= first and header
        after = row.after_inside if inside else row.after_outside
        splits.append((row.file, row.block, number, inside, before, first and header, inside or after))
        before += row.n_inside if inside else row.n_outside
        inside = after
    schema = "file string, block long, split int, inside boolean, before long, header boolean, crossed boolean"

    def records_of(chosen: list[tuple]) -> DataFrame:
        # A broadcast join leaves the lines of a split in their order.
        found = lines.join(F.broadcast(spark.createDataFrame(chosen, schema)), ["file", "block"])
        return found.select("split", "inside", "before", "header", "text").mapInPandas(_split_records, RECORD_SCHEMA)

    records = records_of(splits).filter("whole").select("position", "text")
    crossed = [split for split in splits if split[-1]]
    if crossed:
        parts = F.array_sort(F.collect_list(F.struct("split", "text")))
        records = records.unionByName(records_of(crossed).filter("not whole").groupBy("position").agg(
            F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text")))
    record = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    return records.select("position", record.alias("record"))
