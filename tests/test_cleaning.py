from mashtun.plans import cleaning
from mashtun.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS

RAW_DEFAULTS = dict(
    beer_id="1", name="Pale Ale", url="u", style="Saison", style_id="1", size="20", og="1.050", fg="1.010",
    abv="5.2", ibu="30", color="8", boil_size="25", boil_time="60", boil_gravity="1.040", efficiency="75",
    mash_thickness="N/A", sugar_scale="Specific Gravity", brew_method="All Grain", pitch_rate="N/A",
    primary_temp="19", priming_method="N/A", priming_amount="N/A", user_id="N/A",
)


def raw(spark, rows, start=0):
    data = []
    for i, r in enumerate(rows):
        full = {**RAW_DEFAULTS, **r}
        data.append((start + i, *[full[c] for c in RAW_TEXT_COLUMNS]))
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_buckets_count_validated_rows_before_missing_rows_drop(spark):
    df = raw(spark, [dict(), dict(primary_temp="N/A"), dict(), dict()])
    out = cleaning.clean_recipes(df).orderBy("row_id").collect()
    assert [(r.row_id, r.clustering_id) for r in out] == [(0, 1), (2, 3), (3, 1)]


def test_text_validation_and_squeezing(spark):
    names = ["  Pale   Ale ", "#1 Pale", "Ab", "Bob's Brown", "Kölsch", "N/A", None, "Good_one-2"]
    df = raw(spark, [dict(name=n) for n in names])
    out = cleaning.clean_recipes(df).orderBy("row_id").collect()
    assert [(r.row_id, r.name, r.clustering_id) for r in out] == [(0, "Pale Ale", 1), (7, "Good_one-2", 2)]
    reasons = {r.row_id: r.reason for r in cleaning.clean_rejects(df).collect()}
    assert reasons == {1: "text", 2: "text", 3: "text", 4: "text", 5: "text", 6: "text"}


def test_gravity_units_and_bad_numbers(spark):
    df = raw(
        spark,
        [
            dict(boil_gravity="12.0", sugar_scale="Plato"),
            dict(boil_gravity="N/A"),
            dict(boil_gravity=" 1.059"),
            dict(ibu="1,5"),
            dict(abv="abc"),
            dict(brew_method="N/A"),
            dict(brew_method=None),
            dict(abv="-0.53"),
        ],
    )
    out = {r.row_id: r for r in cleaning.clean_recipes(df).collect()}
    assert sorted(out) == [0, 2, 7]
    assert out[0].boil_gravity == 12.0 and out[2].boil_gravity == 14.5 and out[7].abv == -0.53
    reasons = {r.row_id: r.reason for r in cleaning.clean_rejects(df).collect()}
    assert reasons == {1: "missing", 3: "missing", 4: "missing", 5: "missing", 6: "missing"}


def test_clean_and_rejects_partition_the_raw_rows(spark):
    rows = [dict(name=n, abv=a) for n in ["Ale", "x", "Stout Ale", "Porter"] for a in ["5", "N/A"]]
    df = raw(spark, rows)
    kept = {r.row_id for r in cleaning.clean_recipes(df).collect()}
    dropped = {r.row_id for r in cleaning.clean_rejects(df).collect()}
    assert kept.isdisjoint(dropped) and kept | dropped == set(range(len(rows)))


def test_cleaning_in_pieces_continues_numbering(spark):
    rows = [dict(name=n) for n in ["Ale", "Bock", "xx", "Dunkel", "Export", "Faro", "Gose"]]
    whole = cleaning.clean_recipes(raw(spark, rows)).collect()
    first = cleaning.clean_recipes(raw(spark, rows[:3]))
    n_valid = 2  # "xx" fails validation
    second = cleaning.clean_recipes(raw(spark, rows[3:], start=3), start=n_valid)
    assert sorted(first.union(second).collect()) == sorted(whole)


def test_ml_dataset_drops_unknown_styles_and_missing_features(spark):
    from helpers import recipes

    df = recipes(spark, [dict(style="Saison"), dict(style="saison"), dict(style="Saison", boil_gravity=None)])
    styles = spark.createDataFrame([(0, "Gose"), (1, "Saison")], "label INT, style STRING")
    out = cleaning.ml_dataset(df, styles).collect()
    assert [(r.row_id, r.label) for r in out] == [(0, 1)]
    assert out[0].__fields__[0] == "row_id" and out[0].__fields__[-1] == "label"


def test_cleaning_plan_has_no_single_partition_step(spark):
    df = raw(spark, [dict()])
    plan = cleaning.clean_recipes(df)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
