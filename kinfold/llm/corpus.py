"""Helpers for reading, keying, filtering, sorting and sampling corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kinfold.operators.lookup import MeasuredTable
from kinfold.sources.folders import Folder

_MIN_BYTES_PER_TASK = 2**19
_ROW_GROUP_BYTES = 2**25


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning by its first column if it is too small to give every core a row group."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    size = Folder(spark, path).size()
    cores = spark.sparkContext.defaultParallelism
    num_partitions = min(cores, size // _MIN_BYTES_PER_TASK)
    if size < cores * _ROW_GROUP_BYTES and len(df.inputFiles()) < num_partitions:
        return df.repartition(num_partitions, df.columns[0])
    return df


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def column_or_null(df: DataFrame, column: str, data_type: str) -> Column:
    """Return the column cast to `data_type`, or a typed null if the column is missing."""
    return (
        (F.col(column) if column in df.columns else F.lit(None))
        .cast(data_type)
        .alias(column)
    )


def row_key(*content: Column | str) -> Column:
    """Build a key from doc_id and a content hash, as ids may be null or duplicated. Sorts by doc_id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(*content).alias("content"),
    )


def exclude_by_key(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` to the single-column `excluded_keys` on `key`. Shuffles `docs` only if that table is large."""
    lookup = MeasuredTable(excluded_keys.toDF("_unwanted_key"))
    return (
        docs.join(lookup.join_side, key == lookup.rows["_unwanted_key"], "left_anti")
        if lookup.count
        else docs
    )


def sort_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id and the full text, globally sorted by doc_id (nulls first) and then by text hash."""
    sort_keys = "doc_id", F.xxhash64("text")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    return texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def collect_training_sample(labelled: DataFrame, max_rows: int) -> list[Row]:
    """Collect up to `max_rows` rows, sampled and ordered by hash so the result is independent of partitioning."""
    df = labelled.toDF(*(f"c{i}" for i in range(len(labelled.columns))))
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**32))
    # Every task emits its own top rows, so first filter out hashes too high to make the sample.
    is_candidate = row_hash < 2**32 * (2 * max_rows + 100) / max(1, df.count())
    return (
        df.filter(is_candidate).orderBy(row_hash, *df.columns).limit(max_rows).collect()
    )
