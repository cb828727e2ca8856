"""Write micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kinfold.operators.lookup import filter_by_keys
from kinfold.operators.sieve import BloomFilter
from kinfold.sources.scratch import checkpoint, checkpoint_with_count
from kinfold.sources.warehouse import Transaction, Warehouse


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Transaction], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to `process_batch`. The caller sets the trigger and starts it.

    The batch id is committed atomically with the batch's writes, so a batch that Spark replays after a restart
    is detected and skipped.
    """
    progress_key = f"stream {name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.progress(progress_key, -1):
            # Spark commits the stream's own state only after the batch has been fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.change() as change:
            process_batch(batch, change)
            change.progress[progress_key] = batch_id

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )


def upsert_combined(
    change: Transaction,
    table: str,
    incoming: DataFrame,
    key_columns: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert and return `combine(stored, incoming)`, where `stored` holds the existing rows with matching keys.

    No other rows are rewritten.
    """
    stored = change.warehouse.read(table, if_absent=incoming.schema)
    if change.warehouse.has(table):
        stored = checkpoint(filter_by_keys(stored, incoming.select(*key_columns)))
        # Delete and append, so that readers filter on only the replaced keys and not the newly inserted ones.
        change.delete(table, stored.select(*key_columns))
    return change.append(table, combine(stored, incoming))


def latest_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the latest version per id by `updated_date`, then `delivery`, with `version_count` summed."""
    value_columns = [
        name for name in arrived.columns if name not in ("id", "version_count")
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct("updated_date", "delivery"))
    versions = stored.unionByName(arrived).select(
        "id", *value_columns, F.col("version_count").cast("int")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("id")
            .agg(
                latest.alias("latest"),
                F.sum("version_count").cast("int").alias("version_count"),
            )
            .select("id", "latest.*", "version_count")
        )

    # Most ids have a single version, so their rows can skip the shuffle.
    duplicate_ids, duplicate_count = checkpoint_with_count(
        versions.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    if not duplicate_count:
        return versions
    if not BloomFilter.can_hold(duplicate_ids, duplicate_count):
        return deduplicate(versions)
    bloom_filter = BloomFilter(duplicate_ids, duplicate_count)
    return bloom_filter.stopped(versions).union(
        deduplicate(bloom_filter.passing(versions))
    )


def quarantine_blank_keys(
    change: Transaction, df: DataFrame, table: str, key_column: str
) -> DataFrame:
    """Append cleansed rows with a null business key to the quarantine table and return the remaining rows."""
    df = checkpoint(df)
    change.append(f"{table}_quarantine", df.filter(F.col(key_column).isNull()))
    return df.filter(F.col(key_column).isNotNull())
