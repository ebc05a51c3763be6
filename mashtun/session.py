"""Session settings that suit the recipe jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting), UTC timestamps, and Arrow for
# the few pandas exchanges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int = 8, shuffle_partitions: int | None = None, driver_memory: str = "8g", **conf: str
) -> SparkSession:
    """A local session for development and tests.

    In local mode the driver JVM runs every task, so its heap is the
    executors' memory too; tree fitting needs more than the 1g default.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("mashtun")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    settings["spark.driver.memory"] = driver_memory
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
