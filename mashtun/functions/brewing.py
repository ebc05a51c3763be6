"""Brewing arithmetic and classification expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mashtun.schema import COLOR_BANDS, GRAVITY_BANDS, PLATO_SCALE

# Coefficients of the cubic that turns specific gravity into degrees Plato:
# 135.997 g^3 - 630.272 g^2 + 1111.14 g - 616.868.
PLATO_CUBIC = (135.997, -630.272, 1111.14, -616.868)

# Ratio of apparent to real attenuation.
REAL_ATTENUATION_FACTOR = 1.22

# A recipe is double malt above these boil gravity (Plato) and abv values.
DOUBLE_MALT_GRAVITY = 14.5
DOUBLE_MALT_ABV = 3.5


def _trunc_one_decimal(x: Column) -> Column:
    # x - fmod(x, 1) truncates toward zero exactly and cannot overflow; the
    # subtraction of equal values yields +0.0, and adding 0.0 clears any -0.0.
    tenths = x * 10.0
    return (tenths - tenths % 1.0) / 10.0 + 0.0


def sg_to_plato(sg: Column) -> Column:
    """Specific gravity to degrees Plato, truncated toward zero to one decimal."""
    a, b, c, d = PLATO_CUBIC
    plato = F.lit(a) * (sg * sg * sg) + F.lit(b) * (sg * sg) + F.lit(c) * sg + F.lit(d)
    return _trunc_one_decimal(plato)


def normalize_gravity(value: Column, scale: Column) -> Column:
    """Keep a gravity already on the Plato scale, convert any other one."""
    return F.when(F.coalesce(scale == PLATO_SCALE, F.lit(False)), value).otherwise(sg_to_plato(value))


def apparent_attenuation(og: Column, fg: Column) -> Column:
    """(og - fg) / (og - 1) * 100; null where og is 1 or either side is null."""
    return F.when(og != 1.0, (og - fg) / (og - 1.0) * 100.0)


def real_attenuation(apparent: Column, factor: float = REAL_ATTENUATION_FACTOR) -> Column:
    """Real attenuation estimated from apparent attenuation."""
    return apparent / factor


def color_id(color: Column) -> Column:
    """Integer part of a colour value, truncated toward zero; null if out of range."""
    return color.try_cast("int")


def is_double_malt(
    boil_gravity: Column,
    abv: Column,
    gravity: float = DOUBLE_MALT_GRAVITY,
    min_abv: float = DOUBLE_MALT_ABV,
) -> Column:
    """Strictly above both thresholds; nulls never qualify."""
    return F.coalesce((boil_gravity > gravity) & (abv > min_abv), F.lit(False))


def in_band(value: Column, lower: float | None, upper: float | None) -> Column:
    """Half-open range test [lower, upper); either edge may be open."""
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (value >= lower)
    if upper is not None:
        cond = cond & (value < upper)
    return cond


def _band(value: Column, bands: Sequence[tuple[str, float | None, float | None]]) -> Column:
    expr = None
    for name, lower, upper in bands:
        cond = in_band(value, lower, upper)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def color_band(color: Column, bands=COLOR_BANDS) -> Column:
    """Name of the colour band, or null below the first band or for null."""
    return _band(color, bands)


def gravity_band(boil_gravity: Column, bands=GRAVITY_BANDS) -> Column:
    """Name of the strength class, or null below the first class or for null."""
    return _band(boil_gravity, bands)
