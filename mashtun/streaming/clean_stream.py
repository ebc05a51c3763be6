"""Clean the raw export as files arrive, with the batch job's result.

Buckets number the validated rows across all batches. Each batch records how
many rows it validated in a small progress table; the next batch starts its
numbering after the sum of the earlier batches' counts. Files must arrive in
row_id order (each file a later range than the one before); a batch that
breaks this is refused rather than numbered wrongly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mashtun.functions.text import is_valid_label, squeeze_blanks
from mashtun.plans.cleaning import clean_recipes
from mashtun.schema import RAW_SCHEMA, RECIPE_COLUMNS, RECIPE_SCHEMA
from mashtun.sources.storage import path_exists

PROGRESS_SCHEMA = "batch_id BIGINT, n_valid BIGINT, min_row_id BIGINT, max_row_id BIGINT"


class OutOfOrderBatch(RuntimeError):
    """A micro-batch holds rows older than rows already numbered."""


def _earlier_progress(spark: SparkSession, progress_dir: str, batch_id: int):
    if not path_exists(spark, progress_dir):
        return 0, None
    done = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_dir).filter(F.col("batch_id") < batch_id)
    total, last = done.agg(F.sum("n_valid"), F.max("max_row_id")).first()
    return int(total or 0), last


def process_batch(raw: DataFrame, batch_id: int, table_dir: str, progress_dir: str) -> None:
    """Clean one micro-batch and store it under its batch id."""
    spark = raw.sparkSession
    offset, last_row = _earlier_progress(spark, progress_dir, batch_id)
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _clean_batch(spark, raw, batch_id, offset, last_row, table_dir, progress_dir)
    finally:
        raw.unpersist()


def _clean_batch(spark, raw, batch_id, offset, last_row, table_dir, progress_dir) -> None:
    ok = is_valid_label(squeeze_blanks(F.col("name"))) & is_valid_label(squeeze_blanks(F.col("style")))
    valid_id = F.when(ok, F.col("row_id"))
    # One pass for the batch's row range and its validated rows.
    n_valid, lo, hi, raw_lo, raw_hi = raw.agg(
        F.count(valid_id), F.min(valid_id), F.max(valid_id), F.min("row_id"), F.max("row_id")
    ).first()
    if last_row is not None and lo is not None and lo <= last_row:
        raise OutOfOrderBatch(f"batch {batch_id} starts at row {lo}, not after row {last_row}")
    bounds = (raw_lo, raw_hi) if raw_lo is not None else (0, 0)
    clean = clean_recipes(raw, start=offset, bounds=bounds)
    clean.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
    progress = spark.createDataFrame([(batch_id, n_valid, lo, hi)], PROGRESS_SCHEMA)
    progress.coalesce(1).write.mode("overwrite").parquet(f"{progress_dir}/batch={batch_id}")


def start(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start cleaning the raw export files landing in ``source_dir``.

    ``checkpoint_dir`` keeps the stream's progress; restarting with the same
    folders resumes after the last committed batch. With ``available_now``
    the query processes what is there and stops. A batch takes
    ``files_per_batch`` files, or all that have arrived if it is None; deliveries
    of several files, whose rows interleave, need None.
    """
    progress_dir = f"{table_dir}/_progress"
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(RAW_SCHEMA).options(**limit).parquet(source_dir)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, table_dir, progress_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean table written so far, every batch together."""
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], RECIPE_SCHEMA)
    return spark.read.schema(RECIPE_SCHEMA).option("basePath", table_dir).parquet(f"{table_dir}/batch_id=*").select(
        *RECIPE_COLUMNS
    )
