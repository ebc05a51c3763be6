"""Keep the style-and-name keyed table up to date from a recipe stream.

Each micro-batch reduces its rows to the latest per (style, name) and stores
them, with their row_id, as a folder of changes named after the batch id, so a
batch writes in proportion to its own size. Every ``COMPACT_EVERY`` batches the
changes since the last snapshot are merged with it into a new one. Readers take
the newest finished snapshot and the later changes, and keep per key the row
with the largest row_id. A replayed or late batch can therefore never let an
older row replace a newer one, and replaying a batch rewrites only its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mashtun.operators import keyed
from mashtun.plans.keyed_tables import BY_STYLE
from mashtun.schema import RECIPE_SCHEMA, schema_for
from mashtun.sources.storage import is_complete, list_children

SNAPSHOT_PREFIX = "snapshot="
CHANGES_PREFIX = "changes="
COMPACT_EVERY = 20


def _finished(spark: SparkSession, table_dir: str, prefix: str) -> dict[int, str]:
    """Folders of finished writes by batch id."""
    folders = {int(name.removeprefix(prefix)): f"{table_dir}/{name}"
               for name in list_children(spark, table_dir) if name.startswith(prefix)}
    return {batch_id: path for batch_id, path in folders.items() if is_complete(spark, path)}


def _rows(spark: SparkSession, table_dir: str, replacing: int | None = None) -> DataFrame:
    """Latest row per key, with its row_id. The snapshot of batch ``replacing``
    is not read, so that a replay of that batch can write it again."""
    snapshots = _finished(spark, table_dir, SNAPSHOT_PREFIX)
    snapshots.pop(replacing, None)
    changes = _finished(spark, table_dir, CHANGES_PREFIX)
    newest = max(snapshots, default=-1)
    paths = [path for i, path in changes.items() if i > newest]
    if snapshots:
        paths.append(snapshots[newest])
    schema = schema_for((*BY_STYLE.columns, "row_id"))
    stored = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return keyed.build(stored, BY_STYLE, keep_order=True)


def process_batch(batch: DataFrame, batch_id: int, table_dir: str, compact_every: int = COMPACT_EVERY) -> None:
    """Store the latest rows of one micro-batch, and a new snapshot when it is due."""
    changes = keyed.build(batch, BY_STYLE, keep_order=True)
    keyed.write_with_order(changes, BY_STYLE, f"{table_dir}/{CHANGES_PREFIX}{batch_id:012d}")
    if (batch_id + 1) % compact_every == 0:
        rows = _rows(batch.sparkSession, table_dir, replacing=batch_id)
        keyed.write_with_order(rows, BY_STYLE, f"{table_dir}/{SNAPSHOT_PREFIX}{batch_id:012d}")


def start(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start maintaining the style table from recipe files landing in ``source_dir``.

    A batch takes ``files_per_batch`` files, or all that have arrived if it is None.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    stream = spark.readStream.schema(RECIPE_SCHEMA).options(**limit).parquet(source_dir)
    writer = stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, table_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the last finished batch (empty before the first)."""
    return _rows(spark, table_dir).select(*BY_STYLE.columns)
