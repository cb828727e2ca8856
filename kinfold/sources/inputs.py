"""Read input tables with explicit schemas. Each table is a single Parquet file or folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinfold.model import Entity
from kinfold.sources.folders import Folder

FILES_SCHEMA = "file_id bigint, entity string, file_name string, received_at timestamp_ntz, csv_text string"
DECISIONS_SCHEMA = "reference_id bigint, matched_id bigint, rule_number int, reviewer string, decided_at timestamp_ntz"
LABELS_SCHEMA = (
    "label_id bigint, id_1 bigint, id_2 bigint, same_person boolean, held_out boolean"
)

_MIN_BYTES_PER_TASK = 2**19
_ROW_GROUP_BYTES = 2**25


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def staged(self, entity: Entity) -> DataFrame:
        """Read an entity's staging rows for the initial load."""
        return self._staging(f"stg_{entity.name}", entity)

    def staged_later(self, entity: Entity) -> DataFrame:
        """Read the incremental staging rows inserted or updated after the initial cycle."""
        return self._staging(f"stg_{entity.name}_delta", entity)

    def files(self) -> DataFrame:
        """Read the CSV import files, one per row."""
        return self._read("import_files", FILES_SCHEMA)

    def decisions(self) -> DataFrame:
        """Read data steward decisions, each rejecting a matched pair under one rule."""
        return self._read("review_decisions", DECISIONS_SCHEMA)

    def labels(self) -> DataFrame:
        """Read the manually labeled pairs of customer records."""
        return self._read("match_labels", LABELS_SCHEMA)

    def _staging(self, table: str, entity: Entity) -> DataFrame:
        """Read a staging table, repartitioning to parallelize cleansing if it has fewer row groups than cores."""
        df = self._read(table, entity.staging_schema)
        folder = Folder(self.spark, self._path(table))
        size_bytes = folder.size()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        if num_partitions < 2 or size_bytes >= num_cores * _ROW_GROUP_BYTES:
            return df
        # The shuffle is only worthwhile if it at least doubles the parallelism of the input files.
        num_files = sum(not name.startswith((".", "_")) for name in folder.names())
        return (
            df.repartition(num_partitions, "id")
            if num_partitions >= 2 * num_files
            else df
        )

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
