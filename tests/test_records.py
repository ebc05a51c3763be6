"""Records with quotes and line breaks, read in small splits, against Python's csv module."""

import csv
import os
import random

import pytest

from mashtun import jobs
from mashtun.plans import cleaning
from mashtun.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS
from mashtun.sources.csv import read_raw_csv, read_recipes_csv
from mashtun.sources.records import ends_inside, read_records

# Made up for the test: names with everything that can confuse a reader.
NAMES = ["Pale Ale", 'Bob "X" Ale', "a,b", "two\nlines", '"', '""', '",\n"', "\n\n\n", "tab\t", " blanks ", "é\r\nü", "\\", '5" pipe', "N/A", "#1"]


@pytest.fixture()
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def write_files(folder, rows, ending="\n"):
    os.makedirs(folder)
    for number, start in enumerate(range(0, len(rows), 200)):
        with open(f"{folder}/part-{number}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator=ending)
            out.writerow(RAW_TEXT_COLUMNS)
            out.writerows(rows[start:start + 200])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_fields_with_quotes_and_line_breaks(spark, scratch_dir, small_splits, ending):
    rng = random.Random(1)
    rows = [[f"{i}", *(rng.choice(NAMES) * rng.choice([1, 1, 1, 30]) for _ in RAW_TEXT_COLUMNS[1:])] for i in range(500)]
    write_files(f"{scratch_dir}/in", rows, ending)
    found = read_raw_csv(spark, f"{scratch_dir}/in").orderBy("row_id").collect()
    assert [list(r) for r in found] == [[i, *row] for i, row in enumerate(rows)]


def test_columns_are_found_by_the_header(spark, scratch_dir):
    with open(f"{scratch_dir}/one.csv", "w") as file:
        titles = [c.title().replace("_", "") for c in reversed(RAW_TEXT_COLUMNS)]
        file.write(",".join(["Extra", *titles]) + "\n\n" + ",".join(["x", *reversed(RAW_TEXT_COLUMNS)]) + "\n\n")
    assert [tuple(r) for r in read_raw_csv(spark, f"{scratch_dir}/one.csv").collect()] == [(0, *RAW_TEXT_COLUMNS)]
    with open(f"{scratch_dir}/two.csv", "w") as file:
        file.write("name,style\na,b\n")
    with pytest.raises(ValueError, match="boil_gravity"):
        read_raw_csv(spark, f"{scratch_dir}/two.csv")


def test_open_quotes():
    assert ends_inside('a,"b', False) and ends_inside('"', False) and ends_inside('x""', True) and ends_inside('x",y,"z', True)
    assert not ends_inside('5" pipe', False) and not ends_inside('a,"b""",c', False) and not ends_inside('b"', True)


def test_clean_file_equals_cleaning_the_table(spark, scratch_dir, small_splits):
    rng = random.Random(2)
    good = dict.fromkeys(RAW_TEXT_COLUMNS, "1.5") | {"style": "Saison", "sugar_scale": "Plato", "brew_method": 'BIAB, "fast"\nor not'}
    rows = [{**good, "beer_id": f"{i}", "name": rng.choice(["Pale  Ale", "Old Ale ", *NAMES])} for i in range(300)]
    rows = [[row[c] for c in RAW_TEXT_COLUMNS] for row in rows]
    write_files(f"{scratch_dir}/in", rows)
    for _ in range(2):  # a second run replaces the first
        found = jobs.clean_csv_export(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").orderBy("row_id").collect()
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], RAW_SCHEMA)
    wanted = cleaning.clean_recipes(table).orderBy("row_id").collect()
    assert len(wanted) > 30 and [r.row_id for r in found] == list(range(len(wanted)))
    assert [tuple(r)[1:] for r in found] == [tuple(r)[1:] for r in wanted]
    with_header = [f for f in os.listdir(f"{scratch_dir}/out/clean/recipes_csv") if f.endswith(".csv")]
    assert open(f"{scratch_dir}/out/clean/recipes_csv/{with_header[0]}").readline().startswith("ClusteringId,Name,Style,Size,OG")


def test_empty_files(spark, scratch_dir):
    write_files(f"{scratch_dir}/in", [["x"] * len(RAW_TEXT_COLUMNS)])
    assert read_raw_csv(spark, f"{scratch_dir}/in").count() == 1
    with open(f"{scratch_dir}/none.csv", "w") as file:
        file.write(",".join(RAW_TEXT_COLUMNS) + "\n")
    assert read_raw_csv(spark, f"{scratch_dir}/none.csv").count() == 0
    assert read_recipes_csv(spark, f"{scratch_dir}/none.csv", header=False).count() == 1


def test_lines_are_worked_through_once_if_no_record_crosses_a_split(spark, scratch_dir):
    write_files(f"{scratch_dir}/in", [[name] * len(RAW_TEXT_COLUMNS) for name in NAMES])
    records = read_records(spark, f"{scratch_dir}/in")
    assert records._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
    assert sorted(r.position for r in records.collect()) == list(range(len(NAMES)))
