"""Spark session configuration and a helper for running independent steps concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Results do not depend on these settings; the jobs can run in any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Matching is compute-heavy relative to shuffle size, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Tables have only a few partitions, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Streaming state tracks every sale seen, so use RocksDB to let it grow beyond available memory.
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("kinfold").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return the results in step order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def local_settings(
    cores: int, memory: str, *, short_run: bool = False
) -> dict[str, str]:
    """Return local-mode settings tuned for many small steps. `short_run` disables the costlier C2 JIT compiler."""
    java_options = [
        f"-Xms{memory}",
        "-XX:+UseParallelGC",
        "-XX:MetaspaceSize=512m",
        "-XX:ReservedCodeCacheSize=512m",
        # On virtual machines, concurrent page faults are far slower than pre-touching the heap from one thread.
        "-XX:+UseTransparentHugePages -XX:+AlwaysPreTouch -XX:PreTouchParallelChunkSize=64g",
        *(["-XX:TieredStopAtLevel=1"] if short_run else []),
    ]
    return {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
