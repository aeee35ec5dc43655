"""Spark session factories and helpers for running jobs concurrently."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. A larger codegen cache lets a build's many short queries reuse
# generated code, and RocksDB keeps per-user streaming state on disk instead of on the heap.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": 2_000,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": False,
}

# In local mode, listing directories on the driver is faster than launching a job, and task overhead is
# low enough to spread even a small table across all cores.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.artifact.isolation.enabled": False,
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": False,
}


def submitted_session() -> SparkSession:
    """Get or create a session whose master and resources are configured by ``spark-submit``."""
    return SparkSession.builder.appName("revloom").config(map=SETTINGS).getOrCreate()


def local_session(
    cores: int | str = "*", partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Get or create a local-mode session."""
    resource_settings = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": partitions,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("revloom")
    spark = builder.config(
        map=SETTINGS | LOCAL_SETTINGS | resource_settings
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to tune to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_in_parallel(spark: SparkSession, func: Callable, items: Collection) -> list:
    """Map ``func`` over a small collection, using one thread per item so that Spark stages can overlap."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable) -> list:
    """Run a few independent jobs concurrently."""
    return map_in_parallel(spark, lambda job: job(), jobs)
