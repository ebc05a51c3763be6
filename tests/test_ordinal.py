import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mashtun.operators.ordinal import number_by_integer_key, number_in_order


def test_integer_key_numbering_matches_row_number(spark):
    rng = random.Random(7)
    keys = rng.sample(range(0, 10_000_000), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT").repartition(5)
    got = number_by_integer_key(df, "k", "n", max_blocks=64, min_block_width=1)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k")))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_integer_key_numbering_empty(spark):
    df = spark.createDataFrame([], "k BIGINT")
    assert number_by_integer_key(df, "k").count() == 0


def test_numbering_in_any_total_order(spark):
    rows = [(f"s{i % 37}", float(i % 11), i) for i in range(500)]
    df = spark.createDataFrame(rows, "s STRING, v DOUBLE, i INT")
    got = number_in_order(df, ["v", "s", "i"], "n", num_partitions=6)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("v", "s", "i")))
    assert sorted(got.collect()) == sorted(expected.collect())
