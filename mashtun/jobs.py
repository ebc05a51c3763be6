"""The recipe workloads as ``(spark, data_dir)`` entry points.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
tables put them under ``out_dir`` when given, else under a folder derived from
the session's shared folder (see ``mashtun.sources.storage``). Every job
returns a DataFrame; relational jobs stay lazy until the caller acts.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from mashtun.operators import keyed
from mashtun.operators.keyed import KeyedTableSpec
from mashtun.operators.neighbors import nearest
from mashtun.operators.statistics import SummarizedTable
from mashtun.operators.stored import StoredTable
from mashtun.plans import analytics, classification, cleaning, clustering, deliveries, keyed_tables, searches
from mashtun.plans.searches import Search
from mashtun.sources import tables
from mashtun.sources.points import parse_points, read_lines
from mashtun.sources.csv import read_raw_csv, read_recipes_csv, write_csv, write_recipes_csv
from mashtun.sources.storage import input_version, is_complete, list_children, output_root, write_table


def keyed_table_path(root: str, spec: KeyedTableSpec, state: str = "loaded") -> str:
    """Folder of one state of a stored keyed table: ``loaded`` after the load,
    then one folder per delete or merge step."""
    return f"{root}/keyed/{spec.name}/{state}"


# ---------------------------------------------------------------- analytics


def max_abv_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.max_abv_per_style(tables.beer_recipes(spark, data_dir))


def modal_color_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.modal_color_recipes(tables.beer_recipes(spark, data_dir), tables.color_names(spark, data_dir))


def style_color_stats(spark: SparkSession, data_dir: str, style: str = analytics.DEFAULT_STATS_STYLE) -> DataFrame:
    return analytics.style_color_stats(tables.beer_recipes(spark, data_dir), style)


def style_color_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.style_color_stats_all(tables.beer_recipes(spark, data_dir))


def method_attenuation(spark: SparkSession, data_dir: str, brew_method: str = analytics.DEFAULT_METHOD) -> DataFrame:
    return analytics.method_attenuation(tables.beer_recipes(spark, data_dir), brew_method)


def method_attenuation_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.method_attenuation_all(tables.beer_recipes(spark, data_dir))


def top_double_malt_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_double_malt_method(tables.beer_recipes(spark, data_dir))


def double_malt_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.double_malt_method_counts(tables.beer_recipes(spark, data_dir))


def closest_styles_by_abv(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.closest_styles_by_abv(tables.beer_recipes(spark, data_dir))


def style_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.style_profile(tables.beer_recipes(spark, data_dir))


def style_name_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.style_name_counts_approx(tables.beer_recipes(spark, data_dir))


def style_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.style_method_counts(tables.beer_recipes(spark, data_dir))


def style_strength_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.style_strength_profile(tables.beer_recipes(spark, data_dir))


def method_color_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.method_color_profile(tables.beer_recipes(spark, data_dir))


def color_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.color_name_counts(tables.beer_recipes(spark, data_dir), tables.color_names(spark, data_dir))


# ---------------------------------------------------------------- keyed tables


def _load_table(spark: SparkSession, recipes: DataFrame, spec: KeyedTableSpec, root: str) -> DataFrame:
    path = keyed_table_path(root, spec)
    keyed.write(keyed.build(recipes, spec), spec, path)
    return keyed.read(spark, spec, path)


def _table_job(spec: KeyedTableSpec):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        root = output_root(spark, data_dir, out_dir)
        return _load_table(spark, tables.beer_recipes(spark, data_dir), spec, root)

    job.__name__ = spec.name
    job.__doc__ = f"Build and store the keyed table {spec.name}; return it as stored."
    return job


table_by_all = _table_job(keyed_tables.BY_ALL)
table_by_abv = _table_job(keyed_tables.BY_ABV)
table_by_ibu = _table_job(keyed_tables.BY_IBU)
table_by_color = _table_job(keyed_tables.BY_COLOR)
table_by_gravity = _table_job(keyed_tables.BY_GRAVITY)
table_by_style = _table_job(keyed_tables.BY_STYLE)


def table_custom(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = keyed_tables.CUSTOM_EXAMPLE.columns,
    n_key: int = keyed_tables.CUSTOM_EXAMPLE.n_key,
    n_partition: int = keyed_tables.CUSTOM_EXAMPLE.n_partition,
    name: str = keyed_tables.CUSTOM_EXAMPLE.name,
    out_dir: str | None = None,
) -> DataFrame:
    """Build and store a user-defined keyed table.

    Raises KeyedTableError, writing nothing, unless
    1 <= n_partition <= n_key <= len(columns) and every column exists.
    """
    recipes = tables.beer_recipes(spark, data_dir)
    spec = KeyedTableSpec(name, tuple(columns), n_key, n_partition).validate(recipes.columns)
    return _load_table(spark, recipes, spec, output_root(spark, data_dir, out_dir))


def build_keyed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the six keyed tables; one row per table with rows written.

    Each table is written with overwrite semantics, so a rerun after a stop
    replaces partial output and no table mixes rows of two runs.
    """
    recipes = tables.beer_recipes(spark, data_dir)
    root = output_root(spark, data_dir, out_dir)
    return _build_all(spark, recipes, root)


# Table writes submitted at once; each is its own Spark job, so small tables
# keep all task slots busy and large ones simply queue on the cluster.
BUILD_PARALLELISM = 3


def _build_all(spark: SparkSession, recipes: DataFrame, root: str) -> DataFrame:
    def load(spec: KeyedTableSpec) -> tuple[str, int]:
        return spec.name, _load_table(spark, recipes, spec, root).count()

    with ThreadPoolExecutor(max_workers=BUILD_PARALLELISM) as pool:
        counts = list(pool.map(load, keyed_tables.STANDARD_TABLES))
    return spark.createDataFrame(counts, "table_name STRING, n_rows BIGINT")


# ---------------------------------------------------------------- deletes


def _store_after_deletes(
    spark: SparkSession, recipes: DataFrame, spec: KeyedTableSpec, deletes: tuple[searches.Delete, ...], root: str
) -> DataFrame:
    table = _load_table(spark, recipes, spec, root)
    for d in deletes:
        path = keyed_table_path(root, spec, d.step)
        keyed.write(keyed.delete_where(table, d.predicate()), spec, path, already_clustered=True)
        table = keyed.read(spark, spec, path)
    return table


def _delete_job(spec: KeyedTableSpec, deletes: tuple[searches.Delete, ...], name: str):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        root = output_root(spark, data_dir, out_dir)
        return _store_after_deletes(spark, tables.beer_recipes(spark, data_dir), spec, deletes, root)

    job.__name__ = name
    steps = ", then ".join(d.step for d in deletes)
    job.__doc__ = f"Load {spec.name}, run {steps} and store each result; return what remains."
    return job


abv_delete_low = _delete_job(keyed_tables.BY_ABV, searches.ABV_DELETES, "abv_delete_low")
ibu_delete_low = _delete_job(keyed_tables.BY_IBU, searches.IBU_DELETES[:1], "ibu_delete_low")
ibu_delete_high = _delete_job(keyed_tables.BY_IBU, searches.IBU_DELETES, "ibu_delete_high")
color_delete_low = _delete_job(keyed_tables.BY_COLOR, searches.COLOR_DELETES, "color_delete_low")
gravity_delete_high = _delete_job(keyed_tables.BY_GRAVITY, searches.GRAVITY_DELETES[:1], "gravity_delete_high")
gravity_delete_low = _delete_job(keyed_tables.BY_GRAVITY, searches.GRAVITY_DELETES, "gravity_delete_low")


# ---------------------------------------------------------------- merges


def _merge_job(spec: KeyedTableSpec, name: str):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        root = output_root(spark, data_dir, out_dir)
        # Merges into tables loaded from other recipes stay apart.
        loaded_from = input_version(spark, tables.table_path(data_dir, "beer_recipes"))[:12]
        folder = keyed_table_path(root, spec, f"merged-{loaded_from}")
        done = [n for n in list_children(spark, folder) if is_complete(spark, f"{folder}/{n}")]
        if done:
            table = keyed.read(spark, spec, f"{folder}/{done[-1]}")
        else:
            table = _load_table(spark, tables.beer_recipes(spark, data_dir), spec, root)
        path = f"{folder}/{int(done[-1]) + 1 if done else 0:09d}"
        keyed.write(keyed.merge(table, tables.recipe_batch(spark, data_dir), spec), spec, path, already_clustered=True)
        return keyed.read(spark, spec, path)

    job.__name__ = name
    job.__doc__ = (
        f"Upsert the later delivery into {spec.name} as the last merge under the same output folder left it, or as "
        "loaded before the first. Each merge writes a new snapshot; a merge that stopped part way is written again."
    )
    return job


merge_batch_by_style = _merge_job(keyed_tables.BY_STYLE, "merge_batch_by_style")
merge_batch_by_gravity = _merge_job(keyed_tables.BY_GRAVITY, "merge_batch_by_gravity")


def stored_table(spark: SparkSession, spec: KeyedTableSpec, root: str) -> StoredTable:
    """The table that refreshes change and stored searches read."""
    return StoredTable(spark, spec, keyed_table_path(root, spec, "current"))


def refresh_keyed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the six keyed tables, merge the later delivery into them and run the
    deletes before and after; one row per table says what changed. Searches with
    ``stored`` then read the refreshed tables."""
    root = output_root(spark, data_dir, out_dir)
    recipes, batch = tables.beer_recipes(spark, data_dir), tables.recipe_batch(spark, data_dir)
    refresh = lambda spec: deliveries.refresh_table(stored_table(spark, spec, root), recipes, batch)
    with ThreadPoolExecutor(max_workers=BUILD_PARALLELISM) as pool:
        rows = list(pool.map(refresh, keyed_tables.STANDARD_TABLES))
    return spark.createDataFrame(rows, deliveries.REFRESH_SCHEMA)


def refresh_style_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the keyed tables that hold a measure per style, with the statistics stored beside them; return these."""
    root = output_root(spark, data_dir, out_dir)
    recipes, batch = tables.beer_recipes(spark, data_dir), tables.recipe_batch(spark, data_dir)

    def refresh(spec: KeyedTableSpec) -> DataFrame:
        folder = keyed_table_path(root, spec, "current")
        table = SummarizedTable(spark, spec, folder, "style", deliveries.STYLE_MEASURES[spec])
        return deliveries.style_statistics(table, recipes, batch)

    with ThreadPoolExecutor(max_workers=BUILD_PARALLELISM) as pool:
        found = list(pool.map(refresh, deliveries.STYLE_MEASURES))
    return reduce(DataFrame.unionByName, found)


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns the later delivery changes in recipes that are sent again."""
    return deliveries.batch_changes(tables.beer_recipes(spark, data_dir), tables.recipe_batch(spark, data_dir))


# ---------------------------------------------------------------- searches


def similar_recipes(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = ("abv", "ibu", "color"), n: int = 5
) -> DataFrame:
    """For every recipe of the later delivery, the ``n`` known recipes closest to it in some measures."""
    known = keyed.build(tables.beer_recipes(spark, data_dir), keyed_tables.BY_STYLE)
    return nearest(tables.recipe_batch(spark, data_dir), known, measures, "row_id", ("style", "name"), n)


def _search_job(search: Search, name: str):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None, stored: bool = False) -> DataFrame:
        recipes = tables.beer_recipes(spark, data_dir)
        if not stored:
            return searches.run(recipes, search)
        # Sorted by key, so range filters skip row groups. Loaded first if it is missing.
        table = stored_table(spark, search.table, output_root(spark, data_dir, out_dir))
        if table.version() is None:
            deliveries.load_table(table, recipes)
        return searches.run(recipes, search, table=table.read())

    job.__name__ = name
    job.__doc__ = (
        f"Search {search.table.name} after its deletes ({search.kind}); with ``stored`` "
        "read the stored table, as loads and refreshes left it, instead of building it from the recipes."
    )
    return job


abv_range = _search_job(searches.ABV_RANGE, "abv_range")
abv_summary = _search_job(searches.ABV_SUMMARY, "abv_summary")
ibu_range = _search_job(searches.IBU_RANGE, "ibu_range")
ibu_summary = _search_job(searches.IBU_SUMMARY, "ibu_summary")
color_range = _search_job(searches.COLOR_RANGE, "color_range")
color_summary = _search_job(searches.COLOR_SUMMARY, "color_summary")
color_band_counts = _search_job(searches.COLOR_BAND_COUNTS, "color_band_counts")
gravity_band_counts = _search_job(searches.GRAVITY_BAND_COUNTS, "gravity_band_counts")
color_pale_straw = _search_job(searches.COLOR_PALE_STRAW, "color_pale_straw")
color_straw = _search_job(searches.COLOR_STRAW, "color_straw")
color_pale_gold = _search_job(searches.COLOR_PALE_GOLD, "color_pale_gold")
color_deep_gold = _search_job(searches.COLOR_DEEP_GOLD, "color_deep_gold")
color_pale_amber = _search_job(searches.COLOR_PALE_AMBER, "color_pale_amber")
color_medium_amber = _search_job(searches.COLOR_MEDIUM_AMBER, "color_medium_amber")
color_deep_amber = _search_job(searches.COLOR_DEEP_AMBER, "color_deep_amber")
color_amber_brown = _search_job(searches.COLOR_AMBER_BROWN, "color_amber_brown")
color_brown = _search_job(searches.COLOR_BROWN, "color_brown")
color_ruby_brown = _search_job(searches.COLOR_RUBY_BROWN, "color_ruby_brown")
color_deep_brown = _search_job(searches.COLOR_DEEP_BROWN, "color_deep_brown")
color_black = _search_job(searches.COLOR_BLACK, "color_black")
gravity_non_alcoholic = _search_job(searches.GRAVITY_NON_ALCOHOLIC, "gravity_non_alcoholic")
gravity_light = _search_job(searches.GRAVITY_LIGHT, "gravity_light")
gravity_normal = _search_job(searches.GRAVITY_NORMAL, "gravity_normal")
gravity_special = _search_job(searches.GRAVITY_SPECIAL, "gravity_special")
gravity_double_malt = _search_job(searches.GRAVITY_DOUBLE_MALT, "gravity_double_malt")


def name_prefix(spark: SparkSession, data_dir: str, prefix: str = searches.DEFAULT_NAME_PREFIX) -> DataFrame:
    return searches.name_prefix(tables.beer_recipes(spark, data_dir), prefix)


def style_contains(spark: SparkSession, data_dir: str, text: str = searches.DEFAULT_STYLE_TEXT) -> DataFrame:
    return searches.style_contains(tables.beer_recipes(spark, data_dir), text)


def style_avg_abv(spark: SparkSession, data_dir: str, style: str = searches.DEFAULT_AVG_STYLE) -> DataFrame:
    return searches.style_avg_abv(tables.beer_recipes(spark, data_dir), style)


def style_color_extremes(
    spark: SparkSession, data_dir: str, style: str = searches.DEFAULT_EXTREMES_STYLE
) -> DataFrame:
    return searches.style_color_extremes(tables.beer_recipes(spark, data_dir), style)


def style_listing(spark: SparkSession, data_dir: str, style: str = searches.DEFAULT_LISTING_STYLE) -> DataFrame:
    return searches.style_listing(tables.beer_recipes(spark, data_dir), style)


def style_count(spark: SparkSession, data_dir: str, style: str = searches.DEFAULT_COUNT_STYLE) -> DataFrame:
    return searches.style_count(tables.beer_recipes(spark, data_dir), style)


def style_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.style_distinct(tables.beer_recipes(spark, data_dir))


def recipe_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.recipe_bands(tables.beer_recipes(spark, data_dir))


# ---------------------------------------------------------------- cleaning


def _clean_and_store(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    path = f"{root}/clean/recipes"
    clean = cleaning.clean_recipes(tables.recipe_raw(spark, data_dir))
    write_table(clean, path, sort_by=["row_id"])
    return tables.read_recipes(spark, path)


def clean_recipes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw export, store the clean recipe table and return it."""
    return _clean_and_store(spark, data_dir, output_root(spark, data_dir, out_dir))


def clean_csv_export(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Clean a raw export given as a CSV file and write the clean recipe file,
    ``<out_dir>/clean/recipes_csv``; return that file's rows, typed and in its order.

    The fields that cleaning needs are stored once as a table, since numbering and
    cleaning read them several times.
    """
    write_table(read_raw_csv(spark, csv_path).select(*cleaning.RAW_INPUTS), f"{out_dir}/clean/export")
    raw = spark.read.parquet(f"{out_dir}/clean/export")
    write_recipes_csv(cleaning.clean_recipes(raw), f"{out_dir}/clean/recipes_csv")
    return read_recipes_csv(spark, f"{out_dir}/clean/recipes_csv", numbered=False)


def clean_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every raw row the cleaning drops, with its reason, in a
    quarantine table and return it."""
    path = f"{output_root(spark, data_dir, out_dir)}/clean/rejects"
    write_table(cleaning.clean_rejects(tables.recipe_raw(spark, data_dir)), path, sort_by=["row_id"])
    return spark.read.schema("row_id BIGINT, reason STRING").parquet(path)


def export_to_keyed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw export, store it, then build and store the six keyed
    tables from the stored clean rows; one row per table with rows written.

    Every step overwrites its own folder, so a rerun after a stop at any
    point ends with the same tables.
    """
    root = f"{output_root(spark, data_dir, out_dir)}/export"
    clean = _clean_and_store(spark, data_dir, root)
    return _build_all(spark, clean, root)


def ml_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled feature rows; also written as a headerless CSV sorted by label."""
    labelled = cleaning.ml_dataset(tables.beer_recipes(spark, data_dir), tables.style_codes(spark, data_dir))
    write_csv(labelled.orderBy("label", "row_id"), f"{output_root(spark, data_dir, out_dir)}/ml/features_csv")
    return labelled


# ---------------------------------------------------------------- clustering

# Fitted models by (application, state of the input files, algorithm, settings), so the
# five outputs of one fit share it within an application.
_FITS: dict[tuple, object] = {}


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    points, _ = parse_points(tables.point_lines(spark, data_dir))
    return points


def parse_points_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the point file; store invalid lines (row_id, line) in a
    quarantine table and return the valid points."""
    points, rejected = parse_points(tables.point_lines(spark, data_dir))
    write_table(rejected, f"{output_root(spark, data_dir, out_dir)}/points/quarantine", sort_by=["row_id"])
    return points


def _kmeans_centers(spark: SparkSession, data_dir: str, k: int, max_iter: int, seed: int) -> clustering.Centers:
    key = (spark.sparkContext.applicationId, input_version(spark, data_dir), "kmeans", k, max_iter, seed)
    if key not in _FITS:
        _FITS[key] = clustering.fit_kmeans(_points(spark, data_dir), k, max_iter, seed)
    return _FITS[key]


def _bisecting_model(spark: SparkSession, data_dir: str, k: int, seed: int):
    key = (spark.sparkContext.applicationId, input_version(spark, data_dir), "bisecting", k, seed)
    if key not in _FITS:
        _FITS[key] = clustering.fit_bisecting(_points(spark, data_dir), k, seed)
    return _FITS[key]


def kmeans_centers(
    spark: SparkSession,
    data_dir: str,
    k: int = clustering.DEFAULT_K,
    max_iter: int = clustering.DEFAULT_MAX_ITER,
    seed: int = clustering.DEFAULT_SEED,
) -> DataFrame:
    return clustering.centers_frame(spark, _kmeans_centers(spark, data_dir, k, max_iter, seed))


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = _kmeans_centers(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_MAX_ITER, clustering.DEFAULT_SEED)
    return clustering.kmeans_cost(_points(spark, data_dir), centers)


def kmeans_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one cluster id per point, with its row_id, replacing earlier
    output; return the stored assignments."""
    centers = _kmeans_centers(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_MAX_ITER, clustering.DEFAULT_SEED)
    path = f"{output_root(spark, data_dir, out_dir)}/kmeans/assignments"
    write_table(clustering.kmeans_assignments(_points(spark, data_dir), centers), path, sort_by=["row_id"])
    return spark.read.schema("row_id BIGINT, cluster INT").parquet(path)


def kmeans_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = _kmeans_centers(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_MAX_ITER, clustering.DEFAULT_SEED)
    return clustering.cluster_sizes(clustering.kmeans_assignments(_points(spark, data_dir), centers))


def kmeans_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    centers = _kmeans_centers(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_MAX_ITER, clustering.DEFAULT_SEED)
    points = _points(spark, data_dir)
    assigned = points.select("row_id", "features", clustering.nearest_cluster(centers).alias("cluster"))
    return clustering.preview(assigned)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, centres and sizes of k-means with two to ten clusters."""
    return clustering.compare_cluster_counts(_points(spark, data_dir))


def cluster_points(spark: SparkSession, text_path: str, out_dir: str) -> DataFrame:
    """Cluster a headerless text file of points; return (position, cluster) of its
    valid lines, counted from 0 over all lines.

    Writes the clusters alone, one line each in file order, to ``<out_dir>/clusters``
    and the invalid lines with their position to ``<out_dir>/quarantine``.
    """
    write_table(read_lines(spark, text_path), f"{out_dir}/lines")
    points, rejected = parse_points(spark.read.parquet(f"{out_dir}/lines"))
    write_table(rejected, f"{out_dir}/quarantine", sort_by=["row_id"])
    assigned = clustering.kmeans_assignments(points, clustering.fit_kmeans(points))
    write_csv(assigned.repartitionByRange("row_id").sortWithinPartitions("row_id").select("cluster"), f"{out_dir}/clusters")
    return assigned.withColumnRenamed("row_id", "position")


def bisect_centers(
    spark: SparkSession, data_dir: str, k: int = clustering.DEFAULT_K, seed: int = clustering.DEFAULT_SEED
) -> DataFrame:
    model = _bisecting_model(spark, data_dir, k, seed)
    return clustering.centers_frame(spark, [[float(x) for x in c] for c in model.clusterCenters()])


def bisect_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _bisecting_model(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_SEED)
    return clustering.bisecting_cost(_points(spark, data_dir), model)


def bisect_assignments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the leaf of every point, with its row_id, replacing earlier
    output; return the stored assignments."""
    model = _bisecting_model(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_SEED)
    path = f"{output_root(spark, data_dir, out_dir)}/bisecting/assignments"
    write_table(clustering.bisecting_assignments(_points(spark, data_dir), model), path, sort_by=["row_id"])
    return spark.read.schema("row_id BIGINT, cluster INT").parquet(path)


def bisect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _bisecting_model(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_SEED)
    return clustering.cluster_sizes(clustering.bisecting_assignments(_points(spark, data_dir), model))


def bisect_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    model = _bisecting_model(spark, data_dir, clustering.DEFAULT_K, clustering.DEFAULT_SEED)
    return clustering.preview(clustering.bisecting_scored(_points(spark, data_dir), model))


# ---------------------------------------------------------------- style prediction


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ml_dataset(tables.beer_recipes(spark, data_dir), tables.style_codes(spark, data_dir))


def tree_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, split): the repeatable training and test sets."""
    return classification.split_assignments(_labelled(spark, data_dir))


def _tree_search(spark: SparkSession, data_dir: str):
    """Fit and score the fifty settings once per application and input.

    Returns the grid and the tree of the best trial.
    """
    key = (spark.sparkContext.applicationId, input_version(spark, data_dir), "tree")
    if key in _FITS:
        return _FITS[key]
    n_classes = classification.class_count(tables.style_codes(spark, data_dir))
    train, test = classification.split(_labelled(spark, data_dir))
    train = classification.in_tasks(classification.as_training_rows(train, n_classes)).persist(StorageLevel.MEMORY_AND_DISK)
    test = test.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        trials = classification.trial_grid()
        trees = classification.fit_grid(train, trials)
        rows = classification.score_trials(spark, test, trials, trees).collect()
    finally:
        train.unpersist()
        test.unpersist()
    grid = spark.createDataFrame(rows, "trial INT, impurity STRING, max_depth INT, max_bins INT, accuracy DOUBLE, error DOUBLE")
    best = max(rows, key=lambda r: (r.accuracy if r.accuracy is not None else float("-inf"), -r.trial))
    _FITS[key] = (grid, trees[best.impurity, best.max_bins].cut(best.max_depth))
    return _FITS[key]


def style_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> classification.StyleTree:
    """The tree of the best setting: loaded if any application has stored it for
    these recipes and styles, else fitted and stored."""
    version = input_version(spark, tables.table_path(data_dir, "beer_recipes"), tables.table_path(data_dir, "style_codes"))
    path = f"{output_root(spark, data_dir, out_dir)}/models/style_tree-{version[:12]}"
    if not is_complete(spark, path):
        _tree_search(spark, data_dir)[1].save(spark, path)
    return classification.StyleTree.load(spark, path)


def tree_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and error of the fifty tree settings on the holdout."""
    return _tree_search(spark, data_dir)[0]


def tree_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best setting by holdout accuracy."""
    return classification.best_trial(_tree_search(spark, data_dir)[0])


def tree_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict every test row with the tree of the best setting."""
    _, test = classification.split(_labelled(spark, data_dir))
    return classification.predictions(test, style_tree(spark, data_dir, out_dir))


def predict_batch_styles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the style of every recipe of the later delivery from its measures."""
    tree = style_tree(spark, data_dir, out_dir)
    return classification.predict_styles(tables.recipe_batch(spark, data_dir), tree, tables.style_codes(spark, data_dir))


def tree_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The tree of the best setting as ranges of the measures, one row per leaf."""
    train, _ = classification.split(_labelled(spark, data_dir))
    return classification.rules(train, style_tree(spark, data_dir, out_dir), tables.style_codes(spark, data_dir))


def cross_validate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every labelled recipe with a tree of the best setting that was fitted
    without it, to estimate how the tree does on recipes it has not seen."""
    best = tree_best(spark, data_dir).first()
    trial = classification.Trial(best.trial, best.impurity, best.max_depth, best.max_bins)
    n_classes = classification.class_count(tables.style_codes(spark, data_dir))
    return classification.cross_validate(_labelled(spark, data_dir), trial, n_classes)
