from decimal import ROUND_DOWN, Decimal

import pytest
from pyspark.sql import functions as F

from mashtun.functions import (
    color_band,
    gravity_band,
    is_decimal,
    is_valid_label,
    normalize_gravity,
    parse_decimal,
    sg_to_plato,
    squeeze_blanks,
)


def exact_plato(sg: str) -> float:
    g = Decimal(sg)
    p = Decimal("135.997") * g**3 - Decimal("630.272") * g**2 + Decimal("1111.14") * g - Decimal("616.868")
    return float((p * 10).to_integral_value(rounding=ROUND_DOWN) / 10) + 0.0


def test_sg_to_plato_edge_values(spark):
    df = spark.createDataFrame([(x,) for x in (0.990, 1.000, 1.040, 1.050, 1.059)], "g DOUBLE")
    got = [r[0] for r in df.select(sg_to_plato(F.col("g"))).collect()]
    assert got == [-2.6, 0.0, 9.9, 12.3, 14.5]
    # 1.000 gives -0.003, truncated to zero: never negative zero
    assert str(got[1]) == "0.0"


def test_sg_to_plato_matches_exact_decimals(spark):
    values = [f"{0.9 + i / 1000:.3f}" for i in range(0, 251)]
    df = spark.createDataFrame([(v,) for v in values], "g STRING")
    got = [r[0] for r in df.select(sg_to_plato(F.col("g").cast("double"))).collect()]
    assert got == [exact_plato(v) for v in values]


def test_normalize_gravity_keeps_plato(spark):
    df = spark.createDataFrame([(12.0, "Plato"), (1.040, "Specific Gravity"), (1.040, None)], "g DOUBLE, s STRING")
    got = [r[0] for r in df.select(normalize_gravity(F.col("g"), F.col("s"))).collect()]
    assert got == [12.0, 9.9, 9.9]


def test_color_and_gravity_band_edges(spark):
    df = spark.createDataFrame([(x,) for x in (1.9, 2.0, 3.0, 39.9, 40.0, 500.0, None)], "c DOUBLE")
    got = [r[0] for r in df.select(color_band(F.col("c"))).collect()]
    assert got == [None, "Pale Straw", "Straw", "Deep Brown", "Black", "Black", None]
    df = spark.createDataFrame([(x,) for x in (2.9, 3.0, 8.0, 10.5, 12.5, 14.5, None)], "g DOUBLE")
    got = [r[0] for r in df.select(gravity_band(F.col("g"))).collect()]
    assert got == [None, "non alcoholic", "light", "normal", "special", "double malt", None]


@pytest.mark.parametrize(
    "text,ok",
    [
        ("Ale", True),
        ("A_b-1", True),
        ("Ab", False),
        ("1st Ale", False),
        ("Kölsch", False),
        ("Bob's", False),
        ("Pale Ale\n", False),
        (None, False),
    ],
)
def test_valid_label(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(is_valid_label(F.col("t"))).first()[0] is ok


def test_squeeze_blanks(spark):
    df = spark.createDataFrame([("  Pale   Ale  ",), ("A  b",)], "t STRING")
    assert [r[0] for r in df.select(squeeze_blanks(F.col("t"))).collect()] == ["Pale Ale", "A b"]


def test_parse_decimal(spark):
    cases = [(" 5.49", 5.49), ("-0.53", -0.53), ("12..5", None), ("--", None), ("abc", None), ("1,5", None),
             ("N/A", None), (None, None), ("1e5", None), ("NaN", None), (".5", 0.5), ("7", 7.0)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t STRING")
    got = [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()]
    assert got == [v for _, v in cases]
    flags = [r[0] for r in df.select(is_decimal(F.col("t"))).collect()]
    assert flags == [v is not None for _, v in cases]
