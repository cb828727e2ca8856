"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kinfold.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Business keys and contact details have high cardinality and compress poorly with Parquet's default codec.
COMPRESSION = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kinfold-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder that is deleted on application exit."""
    folder = new_scratch_path(spark, prefix)
    Folder(spark, folder).create_for_this_run()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and collect aggregate metrics in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    observed = observation.get
    return checkpointed, {name: observed.get(name) or 0 for name in metrics}


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = checkpoint_with_metrics(rows, rows_seen=F.count("*"))
    return checkpointed, metrics["rows_seen"]


def spool(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, using its own session unless `spark` is given.

    Use this for state in iterative algorithms: a checkpoint inherits its plan's size estimate, which
    compounds with every iteration, whereas a Parquet table reports its actual size.
    """
    spark = spark or rows.sparkSession
    folder = create_temp_folder(spark, "spool")
    rows.write.mode("append").parquet(folder, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(folder)
