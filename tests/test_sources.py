import os

from helpers import recipes
from mashtun.schema import COLOR_NAMES_SCHEMA, RAW_TEXT_COLUMNS
from mashtun.sources.csv import read_lookup, read_raw_csv, read_recipes_csv, write_csv
from mashtun.sources.storage import output_root, shared_dir


def _write_export(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    header = ",".join(RAW_TEXT_COLUMNS)
    with open(os.path.join(folder, name), "w") as f:
        f.write(header + "\n" + "\n".join(lines) + "\n")


def test_raw_export_rows_numbered_in_file_order(spark, scratch_dir):
    def line(i):
        fields = [f"v{i}"] * len(RAW_TEXT_COLUMNS)
        return ",".join(fields)

    folder = f"{scratch_dir}/export"
    _write_export(folder, "part-a.csv", [line(i) for i in range(0, 50)])
    _write_export(folder, "part-b.csv", [line(i) for i in range(50, 80)])
    df = read_raw_csv(spark, folder)
    got = sorted((r.row_id, r.beer_id) for r in df.collect())
    assert got == [(i, f"v{i}") for i in range(80)]


def test_recipe_csv_round_trip_reads_missing_marker_as_null(spark, scratch_dir):
    df = recipes(spark, [dict(name="A"), dict(name="B", boil_gravity=None)])
    path = f"{scratch_dir}/recipes_csv"
    write_csv(df.coalesce(1), path, header=True)
    back = read_recipes_csv(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "\n".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    na_path = f"{scratch_dir}/na_csv"
    os.makedirs(na_path)
    with open(f"{na_path}/x.csv", "w") as f:
        f.write(text.replace(",,", ",N/A,"))
    assert read_recipes_csv(spark, na_path).filter("boil_gravity IS NULL").count() == 1


def test_lookup_csv(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/colors")
    with open(f"{scratch_dir}/colors/c.csv", "w") as f:
        f.write("0,Pale Straw\n1,Pale Straw\n2,Straw\n")
    df = read_lookup(spark, f"{scratch_dir}/colors", COLOR_NAMES_SCHEMA)
    assert [tuple(r) for r in df.orderBy("color_id").collect()] == [(0, "Pale Straw"), (1, "Pale Straw"), (2, "Straw")]


def test_output_root_is_under_shared_folder_and_per_input(spark):
    a = output_root(spark, "/data/one")
    b = output_root(spark, "/data/two")
    assert a != b and a.startswith(shared_dir(spark))
    assert output_root(spark, "/data/one", "/elsewhere/") == "/elsewhere"


def test_feature_file_round_trip_in_label_order(spark, scratch_dir):
    from mashtun import jobs
    from mashtun.sources.csv import read_labeled_csv

    styles = spark.createDataFrame([(0, "Gose"), (1, "Saison")], "label INT, style STRING")
    df = recipes(spark, [dict(style="Saison"), dict(style="Gose"), dict(style="Saison")])
    data_dir = f"{scratch_dir}/in"
    df.write.parquet(f"{data_dir}/beer_recipes.parquet")
    styles.write.parquet(f"{data_dir}/style_codes.parquet")
    out = jobs.ml_dataset(spark, data_dir, out_dir=f"{scratch_dir}/out")
    back = read_labeled_csv(spark, f"{scratch_dir}/out/ml/features_csv")
    assert sorted(back.collect()) == sorted(out.collect())
    files = sorted(f for f in os.listdir(f"{scratch_dir}/out/ml/features_csv") if f.endswith(".csv"))
    lines = [line for f in files for line in open(f"{scratch_dir}/out/ml/features_csv/{f}").read().splitlines()]
    assert [int(line.split(",")[-1]) for line in lines] == [0, 1, 1]


def test_file_order_across_many_splits(spark, scratch_dir):
    def line(i):
        return ",".join([f"v{i}"] * len(RAW_TEXT_COLUMNS))

    folder = f"{scratch_dir}/export"
    _write_export(folder, "a.csv", [line(i) for i in range(0, 400)])
    _write_export(folder, "b.csv", [line(i) for i in range(400, 700)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several splits per file
    try:
        df = read_raw_csv(spark, folder)
        got = sorted((r.row_id, r.beer_id) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i, f"v{i}") for i in range(700)]
