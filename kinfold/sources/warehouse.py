"""Named Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder. A small manifest then records each table's folders and each job's
progress. Readers resolve tables through the manifest, so they never see a partial commit, and a restarted job
finds its tables consistent with its progress. Only one process may write to a warehouse at a time.

Upserts are merge-on-read: only the new rows are written, and readers filter out older rows with the same keys
until compaction removes them.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kinfold.limits import BROADCAST_BYTES, MAX_FOLDERS
from kinfold.operators.id_set import IdSet
from kinfold.operators.sieve import BloomFilter
from kinfold.sources.folders import Folder
from kinfold.sources.scratch import COMPRESSION, new_scratch_path

_PARTITION_COLUMN = "partition_name"

# Once a table has had an upsert, new rows record the warehouse version they were written in.
_VERSION_FIELD = StructField("written_in_version", LongType())

# Upper estimate of the ratio between the keys' in-memory size in a join and their size on disk.
_DECOMPRESSION_FACTOR = 64

_log = logging.getLogger(__name__)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def _build_key_filter(versioned_keys: DataFrame) -> IdSet | BloomFilter | None:
    """Build an exact set of versioned ids if it can be broadcast, otherwise a Bloom filter if the keys fit in one.

    The exact set is preferred because it avoids a shuffle even for the matching rows.
    """
    keys = versioned_keys.drop(_VERSION_FIELD.name)
    if [field.dataType for field in keys.schema] == [LongType()]:
        id_set = IdSet(
            versioned_keys.withColumnRenamed(_VERSION_FIELD.name, "_hidden_in")
        )
        if id_set.is_small:
            return id_set
    key_count = keys.count()
    return (
        BloomFilter(keys, key_count)
        if key_count and BloomFilter.can_hold(keys, key_count)
        else None
    )


class Warehouse:
    """A snapshot of the tables under `root`, taken on open, plus the changes committed through this instance."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open or create a warehouse. If `root` is omitted, create one in the shared scratch folder."""
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        if not root:
            _log.info("storing tables in %s", self.root)
        self._manifests = Folder(spark, f"{self.root}/_manifests")
        self._lock = threading.Lock()
        self._sieves: dict[str, tuple[list[str], IdSet | BloomFilter | None]] = {}
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "progress": {}}
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        if manifest_files:
            self._state = json.loads(self._manifests.read_text(manifest_files[-1]))

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def progress(self, key: str, default: Any = None) -> Any:
        return self._state["progress"].get(key, default)

    def entry(self, table: str) -> dict[str, Any]:
        """Return the table's manifest entry, or an empty dict if the table does not exist."""
        return self._state["tables"].get(table, {})

    def folders(self, table: str) -> dict[str, str | None]:
        """Map each of the table's folders, relative to the root, to its partition name."""
        return self.entry(table).get("folders", {})

    def upserts(self, table: str) -> list[str]:
        """Return the folders of upserted or deleted keys, which supersede the table's older rows."""
        return self.entry(table).get("upserts", [])

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        *,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later commits do not affect the result.

        If the table does not exist, return an empty DataFrame with the schema `if_absent`, or raise LookupError
        if no schema is given.
        """
        if not self.has(table):
            if if_absent is None:
                raise LookupError(f"there is no table {table} in {self.root}")
            return empty_table(self.spark, if_absent)
        folders = [
            f
            for f, name in self.folders(table).items()
            if partitions is None or name in partitions
        ]
        return self._current(table, folders)

    def scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        change = Transaction(self)
        yield change
        with self._lock:
            state = {
                "version": self.version + 1,
                "tables": {**self._state["tables"], **change.tables},
                "progress": {**self._state["progress"], **change.progress},
            }
            self._manifests.publish_text(
                f"{state['version']:012d}.json", json.dumps(state)
            )
            self._state = state
        for table in change.tables:
            if len(
                {*self.folders(table), *self.upserts(table)}
            ) > MAX_FOLDERS.in_session(self.spark):
                self.compact(table, large_folders=False)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table and return its new contents."""
        with self.change() as change:
            return change.replace(table, df)

    def compact(self, table: str, *, large_folders: bool = True) -> None:
        """Merge the folders of each partition, dropping superseded and deleted rows.

        With `large_folders=False`, a folder larger than all smaller ones combined is skipped, so a row is rewritten
        only when its folder doubles. This minor compaction runs automatically when a table has too many folders.
        """
        partitions = defaultdict(list)
        upserts = self.upserts(table)
        for folder, partition in self.folders(table).items():
            partitions[partition].append(folder)
        selected = {
            name: folders if large_folders else self._small(folders)
            for name, folders in partitions.items()
        }
        upserts_to_merge = upserts if selected == partitions else self._small(upserts)
        if not (upserts and selected == partitions):
            selected = {
                name: folders for name, folders in selected.items() if len(folders) > 1
            }
        if not selected and len(upserts_to_merge) < 2:
            return
        with self.change() as change:
            for partition, folders in selected.items():
                change.append(table, self._current(table, folders), partition)
            if selected != partitions and upserts_to_merge:
                change.hide(table, self._upserted_keys(table, upserts_to_merge))
            change.forget(
                table,
                [folder for folders in selected.values() for folder in folders],
                upserts_to_merge,
            )

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by replaced versions and failed transactions.

        They are safe to delete once no reader or writer is active.
        """
        referenced = (
            folder
            for table in self.tables
            for folder in (*self.folders(table), *self.upserts(table))
        )
        in_use = {"/".join(folder.split("/")[:2]) for folder in referenced}
        existing = (
            f"{t}/{name}"
            for t in self.tables
            for name in Folder(self.spark, f"{self.root}/{t}").names()
        )
        return [f"{self.root}/{folder}" for folder in existing if folder not in in_use]

    def _current(self, table: str, folders: Collection[str]) -> DataFrame:
        entry = self.entry(table)
        schema = StructType.fromJson(entry["schema"])
        if not (folders and self.upserts(table)):
            return self.scan(folders, schema)
        df = self.scan(folders, StructType([*schema, _VERSION_FIELD]))
        tombstones = self._upserted_keys(table, entry["upserts"])
        row_version = F.coalesce(df[_VERSION_FIELD.name], F.lit(0))
        key_conditions = [
            df[name].eqNullSafe(tombstones[name]) for name in entry["key"]
        ]

        def drop_superseded(candidates: DataFrame) -> DataFrame:
            return candidates.join(
                tombstones,
                [*key_conditions, row_version < tombstones[_VERSION_FIELD.name]],
                "left_anti",
            )

        key_filter = self._sieve(table, tombstones, entry["upserts"])
        if isinstance(key_filter, IdSet):
            current = key_filter.outside(
                df, *entry["key"], where=row_version < F.col("_hidden_in")
            )
        else:
            current = (
                key_filter.stopped(df).union(drop_superseded(key_filter.passing(df)))
                if key_filter
                else drop_superseded(df)
            )
        return current.drop(_VERSION_FIELD.name)

    def _sieve(
        self, table: str, keys: DataFrame, folders: list[str]
    ) -> IdSet | BloomFilter | None:
        """Return a cached key filter if the upserted keys may be too large to broadcast.

        The filter lets rows with other keys skip the shuffle.
        """
        cached = self._sieves.get(table)
        if not cached or cached[0] != folders:
            size_bytes = sum(
                Folder(self.spark, f"{self.root}/{folder}").size() for folder in folders
            )
            exceeds_broadcast_limit = (
                0 < BROADCAST_BYTES.of(keys) < size_bytes * _DECOMPRESSION_FACTOR
            )
            cached = self._sieves[table] = folders, (
                _build_key_filter(keys) if exceeds_broadcast_limit else None
            )
        return cached[1]

    def _upserted_keys(self, table: str, folders: Collection[str]) -> DataFrame:
        entry = self.entry(table)
        schema = StructType.fromJson(entry["schema"])
        return self.scan(
            folders,
            StructType([*(schema[name] for name in entry["key"]), _VERSION_FIELD]),
        )

    def _small(self, folders: list[str]) -> list[str]:
        sizes = {
            folder: Folder(self.spark, f"{self.root}/{folder}").size()
            for folder in folders
        }
        while sizes and 2 * max(sizes.values()) > sum(sizes.values()):
            del sizes[max(sizes, key=sizes.get)]
        return list(sizes)


class Transaction:
    """Uncommitted writes, not yet visible to readers. Each write returns its rows, read back from storage."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._version = warehouse.version + 1
        self.tables: dict[str, dict[str, Any]] = {}
        self.progress: dict[str, Any] = {}

    def append(
        self, table: str, df: DataFrame, partition: Column | str | None = None
    ) -> DataFrame:
        """Append rows. `partition` is either a constant partition name or a column evaluated per row."""
        return self.replace(table, df, partition, only=())

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column | str | None = None,
        *,
        only: Collection[str] | None = None,
        extra: Collection[str] = (),
    ) -> DataFrame:
        """Overwrite the whole table, or just the partitions in `only`.

        The columns in `extra` are written and returned, but excluded from the table schema.
        """
        entry = {"folders": {}, "upserts": []} if only is None else self._stored(table)
        retained_folders = {
            folder: name
            for folder, name in entry["folders"].items()
            if name not in only
        }
        new_folders = self._write(
            table, self._versioned(df) if entry["upserts"] else df, partition
        )
        self.tables[table] = entry | {
            "schema": df.drop(*extra).schema.jsonValue(),
            "folders": retained_folders | new_folders,
        }
        return self.warehouse.scan(new_folders, df.schema)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        partition: str | None = None,
    ) -> DataFrame:
        """Insert rows, replacing committed rows with the same key. A table must always use the same key columns."""
        if not self.warehouse.has(table):
            return self.append(table, df, partition)
        entry = self._stored(table)
        new_folders = self._write(table, self._versioned(df), partition)
        updates = {
            "key": list(key_columns),
            "folders": entry["folders"] | new_folders,
            "upserts": [*entry["upserts"], *new_folders],
        }
        self.tables[table] = entry | updates
        return self.warehouse.scan(new_folders, df.schema)

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the committed rows with these keys."""
        if self.warehouse.has(table):
            self.hide(table, self._versioned(keys))

    def hide(self, table: str, keys: DataFrame) -> None:
        """Write tombstones that mask each key's rows older than the version in the last column of `keys`."""
        entry = self._stored(table)
        upserts = [*entry["upserts"], *self._write(table, keys, None)]
        self.tables[table] = entry | {"key": keys.columns[:-1], "upserts": upserts}

    def forget(
        self, table: str, folders: Collection[str], upserts: Collection[str]
    ) -> None:
        """Remove the given data folders and upsert folders from the table's manifest entry."""
        entry = self._stored(table)
        self.tables[table] = entry | {
            "folders": {
                folder: name
                for folder, name in entry["folders"].items()
                if folder not in folders
            },
            "upserts": [folder for folder in entry["upserts"] if folder not in upserts],
        }

    def _stored(self, table: str) -> dict[str, Any]:
        return {"folders": {}, "upserts": []} | self.tables.get(
            table, self.warehouse.entry(table)
        )

    def _versioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _VERSION_FIELD.name, F.lit(self._version).cast(_VERSION_FIELD.dataType)
        )

    def _write(
        self, table: str, df: DataFrame, partition: Column | str | None
    ) -> dict[str, str | None]:
        folder = f"{table}/{uuid.uuid4().hex}"
        location = f"{self.warehouse.root}/{folder}"
        if not isinstance(partition, Column):
            df.write.parquet(location, compression=COMPRESSION)
            return {folder: partition}
        df.withColumn(_PARTITION_COLUMN, partition).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(location, compression=COMPRESSION)
        entries = (
            name.partition("=")
            for name in Folder(self.warehouse.spark, location).names()
        )
        return {
            f"{folder}/{column}={name}": name
            for column, _, name in entries
            if column == _PARTITION_COLUMN
        }
