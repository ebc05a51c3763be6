"""Where jobs write, and how tables are written and replaced.

Every written table goes under a shared folder that all executors can reach:
the one the session names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a private temporary folder instead.

Tables are written with Spark's commit protocol and ``mode("overwrite")``:
a job that stops part way leaves no ``_SUCCESS`` marker, and a rerun clears
the folder before writing, so a table never mixes rows of two runs. A table
that must be rewritten from itself (a delete or a merge) is written as a new
snapshot folder, because Spark cannot overwrite a path it is reading.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

# Fallback folder of each local application, so every call agrees.
_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    is also made the checkpoint folder so ``DataFrame.checkpoint`` works. On a
    cluster the setting is required: a machine-local folder would be lost with
    its executor.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not configured and spark.sparkContext.applicationId not in _LOCAL_FALLBACK:
        configured = spark.sparkContext.getCheckpointDir()  # set by the caller
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="mashtun-")
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")
        _LOCAL_FALLBACK[app] = folder
    return _LOCAL_FALLBACK[app]


def output_root(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Folder for the tables a job derives from ``data_dir``.

    ``out_dir`` wins when given; otherwise a folder under the shared folder,
    named by a digest of the input folder and the state of its files, so two
    inputs never share outputs and a replaced input starts afresh.
    """
    if out_dir:
        return out_dir.rstrip("/")
    tag = input_version(spark, data_dir)[:12]
    return f"{shared_dir(spark)}/mashtun/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a finished write."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def input_version(spark: SparkSession, *paths: str) -> str:
    """Digest of the names, sizes and times of all files of some tables: it
    changes when an input is replaced, so that nothing derived from the old one is used."""
    seen = [(path.rstrip("/"), 0, 0) for path in paths]
    for path in paths:
        fs, hpath = _fs(spark, path)
        if not fs.exists(hpath):
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha1(repr(sorted(seen)).encode()).hexdigest()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created itself moments before.

    Callers pass only paths they generated (a fresh unique name) in the same
    run; never a path from an argument, a setting or the data.
    """
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is missing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` as Parquet, replacing what is at ``path``.

    With ``sort_by`` the rows are range-partitioned on the sort key and sorted
    within each task, so files hold disjoint, ordered key ranges (row-group
    statistics then skip data on range filters) and a hot partition value is
    spread over several tasks instead of one. ``partition_by`` must be a
    prefix of ``sort_by`` for the write to need no extra sort.
    """
    out = df
    if sort_by:
        n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *sort_by).sortWithinPartitions(*sort_by)
    # Static: a rerun also removes partitions that have no rows any more.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
