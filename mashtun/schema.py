"""Column names, schemas and domain constants shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten brewing measures, in file order; they are the ML features and the
# fields of a point line.
MEASURES = (
    "size",
    "og",
    "fg",
    "abv",
    "ibu",
    "color",
    "boil_size",
    "boil_time",
    "boil_gravity",
    "efficiency",
)

# Numeric fields parsed from the raw export (the measures plus temperature).
RAW_NUMBERS = MEASURES + ("primary_temp",)

# Columns of the clean recipe table, in order.
RECIPE_COLUMNS = (
    "row_id",
    "clustering_id",
    "name",
    "style",
    *MEASURES,
    "brew_method",
    "primary_temp",
)

RECIPE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("clustering_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("style", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in MEASURES],
        T.StructField("brew_method", T.StringType()),
        T.StructField("primary_temp", T.DoubleType()),
    ]
)

# Fields of the raw export, all text except the file position.
RAW_TEXT_COLUMNS = (
    "beer_id",
    "name",
    "url",
    "style",
    "style_id",
    *MEASURES,
    "mash_thickness",
    "sugar_scale",
    "brew_method",
    "pitch_rate",
    "primary_temp",
    "priming_method",
    "priming_amount",
    "user_id",
)

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

STYLE_CODES_SCHEMA = T.StructType(
    [T.StructField("label", T.IntegerType()), T.StructField("style", T.StringType())]
)

COLOR_NAMES_SCHEMA = T.StructType(
    [T.StructField("color_id", T.IntegerType()), T.StructField("color_name", T.StringType())]
)

POINT_LINES_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("line", T.StringType())]
)

# The buckets that spread recipes over the keyed tables.
BUCKETS = (1, 2, 3)

# Marker the export writes for a missing value.
MISSING_TOKEN = "N/A"

# Sugar scale whose gravities are already in degrees Plato.
PLATO_SCALE = "Plato"

# Colour bands of the colour-keyed searches: (name, lower edge inclusive,
# upper edge exclusive or None for open). Below 2 there is no band.
COLOR_BANDS = (
    ("Pale Straw", 2.0, 3.0),
    ("Straw", 3.0, 4.0),
    ("Pale Gold", 4.0, 6.0),
    ("Deep Gold", 6.0, 9.0),
    ("Pale Amber", 9.0, 12.0),
    ("Medium Amber", 12.0, 15.0),
    ("Deep Amber", 15.0, 18.0),
    ("Amber Brown", 18.0, 20.0),
    ("Brown", 20.0, 24.0),
    ("Ruby Brown", 24.0, 30.0),
    ("Deep Brown", 30.0, 40.0),
    ("Black", 40.0, None),
)

# Strength classes by boil gravity in degrees Plato, same layout as above.
# Below 3 there is no class.
GRAVITY_BANDS = (
    ("non alcoholic", 3.0, 8.0),
    ("light", 8.0, 10.5),
    ("normal", 10.5, 12.5),
    ("special", 12.5, 14.5),
    ("double malt", 14.5, None),
)


def schema_for(columns, source: T.StructType = RECIPE_SCHEMA) -> T.StructType:
    """The sub-schema of ``source`` holding ``columns`` in the given order."""
    fields = {f.name: f for f in source.fields}
    return T.StructType([fields[c] for c in columns])
