"""Small recipe tables built in the tests."""

from mashtun.schema import RECIPE_COLUMNS, RECIPE_SCHEMA

DEFAULTS = dict(
    clustering_id=1, name="Pale Ale", style="Saison", size=20.0, og=1.05, fg=1.01, abv=5.0, ibu=30.0,
    color=8.0, boil_size=25.0, boil_time=60.0, boil_gravity=12.0, efficiency=75.0, brew_method="All Grain",
    primary_temp=19.0,
)


def recipes(spark, rows):
    """A recipe table from dicts; unnamed columns take DEFAULTS, row_id the list position."""
    data = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, "row_id": i, **r}
        data.append(tuple(_typed(full[c], f.dataType.typeName()) for c, f in zip(RECIPE_COLUMNS, RECIPE_SCHEMA.fields)))
    return spark.createDataFrame(data, RECIPE_SCHEMA)


def write_tables(path, **frames):
    """Write each frame as <path>/<name>.parquet, as the jobs expect."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    return path


def _typed(value, type_name):
    if value is None:
        return None
    return float(value) if type_name == "double" else value
