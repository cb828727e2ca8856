"""Utilities for running vectorised Python functions over a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from kinfold.llm.corpus import sanitize_text
from kinfold.llm.ragged import chunk_by_size
from kinfold.sources.folders import Folder
from kinfold.sources.scratch import create_temp_folder

# A task's working memory is a fixed multiple of this size, or of its largest value if that is bigger.
SLICE_BYTES = 3 * 2**20

# Spark's default batches of up to 64 MB would be held twice off-heap, so limit them to about one slice each.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 * 2**19

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]

_PACKAGE_ARCHIVE = "kinfold-tasks.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def slice_batches(
    batches: Batches, column: str, unit_bytes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of `column`: byte length for strings and binary, value * `unit_bytes` for integers."""
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        for row_slice in chunk_by_size(
            sizes.fill_null(0).to_numpy(), SLICE_BYTES // unit_bytes
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Like mapInArrow, but `func` yields plain sequences of columns and the package is shipped to the executors."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Sharing an allocator lets Arrow and numpy reuse freed memory, and lets the worker release it after each task.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    spark = df.sparkSession
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _ship_package(spark)
    return df.mapInArrow(process_partition, schema)


def derive_columns(
    df: DataFrame, source_col: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace a string or binary column with the columns `func` derives from it, one output row per input row.

    Nulls are passed as empty values. Other columns are preserved unless a derived column has the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    is_binary = isinstance(df.select(source_col).schema[0].dataType, BinaryType)
    value = (
        F.coalesce(source_col, F.lit(b"")) if is_binary else sanitize_text(source_col)
    )
    input_df = df.select("*", value.alias(uuid.uuid4().hex)).drop(
        source_col, *derived_schema.names
    )
    fields = [*input_df.schema.fields[:-1], *derived_schema.fields]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        return (
            [*batch.columns[:-1], *func(batch["source"])]
            for batch in slice_batches(batches, "source")
        )

    # Use positional column names, since the originals may be duplicated or contain dots.
    renamed_df = input_df.toDF(
        *(f"c{i}" for i in range(len(input_df.columns) - 1)), "source"
    )
    output_schema = StructType()
    for i, field in enumerate(fields):
        output_schema.add(f"c{i}", field.dataType)
    return map_batches(renamed_df, process_partition, output_schema).toDF(
        *(field.name for field in fields)
    )


def _ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application."""
    with _SHIP_PACKAGE_LOCK:
        if any(
            name.endswith(_PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = create_temp_folder(spark, "code")
        Folder(spark, folder).publish_bytes(_PACKAGE_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder}/{_PACKAGE_ARCHIVE}")
