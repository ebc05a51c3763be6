"""Column expressions: pure functions from Columns to Columns, all JVM-side."""

from mashtun.functions.brewing import (
    apparent_attenuation,
    color_band,
    color_id,
    gravity_band,
    in_band,
    is_double_malt,
    normalize_gravity,
    real_attenuation,
    sg_to_plato,
)
from mashtun.functions.text import is_decimal, is_valid_label, parse_decimal, squeeze_blanks

__all__ = [
    "apparent_attenuation",
    "color_band",
    "color_id",
    "gravity_band",
    "in_band",
    "is_decimal",
    "is_double_malt",
    "is_valid_label",
    "normalize_gravity",
    "parse_decimal",
    "real_attenuation",
    "sg_to_plato",
    "squeeze_blanks",
]
