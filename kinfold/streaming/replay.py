"""Backfill a streaming job by replaying existing tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold.model import Entity
from kinfold.sources.inputs import Inputs
from kinfold.sources.scratch import COMPRESSION, create_temp_folder
from kinfold.sources.warehouse import Warehouse

NUM_WAVES = 3


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()


def in_waves(rows: DataFrame, waves: int = NUM_WAVES) -> list[DataFrame]:
    """Split rows into `waves` batches by hash, ignoring event time, so that many rows arrive late."""
    bucket = F.pmod(F.xxhash64(*rows.columns), waves)
    return [rows.filter(bucket == i) for i in range(waves)]


def union_deliveries(inputs: Inputs, entity: Entity) -> DataFrame:
    """Union the first and later staging rows, tagged with `delivery` 1 and 2 respectively."""
    first = inputs.staged(entity)
    later = inputs.staged_later(entity)
    return first.withColumn("delivery", F.lit(1)).unionByName(
        later.withColumn("delivery", F.lit(2))
    )


def replay_as_streams(
    warehouse: Warehouse,
    build_writer: Callable[..., DataStreamWriter],
    *tables: DataFrame,
) -> Warehouse:
    """Replay tables in batches as file streams passed to `build_writer(warehouse, *streams)`.

    The query stops after each batch and restarts from persisted state only. Returns the final warehouse.
    """
    spark = warehouse.spark
    folders = [create_temp_folder(spark, "feed") for _ in tables]
    for batches in zip(*map(in_waves, tables)):
        for df, folder in zip(batches, folders):
            df.write.mode("append").parquet(folder, compression=COMPRESSION)
        streams = [
            spark.readStream.schema(df.schema).parquet(folder)
            for df, folder in zip(batches, folders)
        ]
        run_available_now(build_writer(Warehouse(spark, warehouse.root), *streams))
    return Warehouse(spark, warehouse.root)
