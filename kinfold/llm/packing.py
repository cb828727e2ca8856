"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document of 1,300 tokens is split into sequences of 1,024, 256, 16 and 4. Sequences are bucketed by length, and each
batch is drawn from a single bucket, so no sequence needs padding or crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.corpus import sort_documents
from kinfold.llm.ragged import RaggedArray
from kinfold.llm.tasks import Batches, Columns, map_batches, slice_batches
from kinfold.llm.vocabulary import Vocabulary

# `part` is the partition id of the writing task; `place` indexes the sequences of one length within that partition.
_STORED_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, part int, place long, length long"


def pack_documents(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    max_length: int = 1024,
    batch_tokens: int = 2**19,
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id`, and write the sequences to a new folder, partitioned by length.

    Each document is split into as many sequences of `max_length` as fit, then one per set bit of the remaining length,
    longest first. Returns the output of `read_sequences`.

    A null or empty text gives one sequence containing only the end id; long texts are split without truncation. Every
    row is packed, including duplicates; null ids sort first, and ties are broken by a hash of the text. Empty input
    gives no sequences. Other columns are ignored. Texts are shuffled once; token ids are never shuffled.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    sequences_df = map_batches(
        sort_documents(docs),
        partial(_split_into_sequences, vocabulary, end_id, max_length),
        _STORED_SCHEMA,
    )
    sequences_df.write.partitionBy("length").option("compression", "zstd").parquet(
        folder
    )
    return read_sequences(docs.sparkSession, folder, batch_tokens)


def read_sequences(
    spark: SparkSession, folder: str, batch_tokens: int = 2**19
) -> DataFrame:
    """Return one row per sequence: doc_id, start (in its document), length, ids, doc_tokens, sequence_id and batch_id.

    Sequence and batch ids are contiguous from 0, ordered by descending length, then doc_id and start, regardless of
    how the corpus was partitioned. A batch holds `batch_tokens` tokens from one bucket, or a single sequence if that is
    longer; only a bucket's last batch may hold fewer. Filtering on `length` prunes the scan to that bucket.
    """
    sequences_df = spark.read.schema(_STORED_SCHEMA).parquet(folder)
    # One row per partition is collected and broadcast, so the size is bounded by the number of shuffle partitions.
    counts_df = sequences_df.groupBy("part", "length").count()
    counts_df = counts_df.groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("length", "count")))
    )
    partition_counts = dict(sorted(counts_df.collect()))
    lengths = np.array(
        sorted(
            {length for sizes in partition_counts.values() for length in sizes} or {1},
            reverse=True,
        )
    )
    counts = np.array(
        [
            [sizes.get(length, 0) for length in lengths]
            for sizes in partition_counts.values()
        ],
        np.int64,
    )
    counts = counts.reshape(len(partition_counts), len(lengths))
    partition_offsets = pa.table(
        {
            "part": pa.array(list(partition_counts), pa.int32()),
            "earlier": pa.array(list(_exclusive_cumsum(counts)), pa.list_(pa.int64())),
        }
    )
    bucket_sizes = counts.sum(axis=0)
    batch_sizes = np.maximum(1, batch_tokens // lengths)
    bucket = (F.array_position(F.lit(lengths), F.col("length")) - 1).cast("int")
    index_in_bucket = F.col("earlier")[bucket] + F.col("place")
    batch_index = F.call_function("div", index_in_bucket, F.lit(batch_sizes)[bucket])
    return sequences_df.join(
        F.broadcast(spark.createDataFrame(partition_offsets)), "part"
    ).select(
        "doc_id",
        "start",
        "length",
        "ids",
        "doc_tokens",
        (F.lit(_exclusive_cumsum(bucket_sizes))[bucket] + index_in_bucket).alias(
            "sequence_id"
        ),
        (
            F.lit(_exclusive_cumsum(-(-bucket_sizes // batch_sizes)))[bucket]
            + batch_index
        ).alias("batch_id"),
    )


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum(axis=0) - counts


def _split_into_sequences(
    vocabulary: Vocabulary, end_id: int, max_length: int, batches: Batches
) -> Iterator[Columns]:
    lengths = max_length >> np.arange(max_length.bit_length())
    written_counts = np.zeros_like(lengths)
    for batch in slice_batches(batches, "text"):
        token_ids = vocabulary.encode(batch["text"]).ending_with(end_id)
        # Number of sequences per document (row) and length (column).
        counts = token_ids.lengths[:, None] // lengths
        counts[:, 1:] &= 1
        sequence_indices = RaggedArray.counting(counts.ravel())
        doc_indices, bucket_indices = np.divmod(
            sequence_indices.row_numbers(), len(lengths)
        )
        sequences = RaggedArray.of_lengths(token_ids.values, lengths[bucket_indices])
        yield (
            batch["doc_id"].take(doc_indices),
            sequences.offsets[:-1] - token_ids.offsets[doc_indices],
            token_ids.lengths[doc_indices],
            sequences.to_binary(),
            np.full(len(sequences), TaskContext.get().partitionId(), np.int32),
            (written_counts + _exclusive_cumsum(counts))[doc_indices, bucket_indices]
            + sequence_indices.values,
            sequences.lengths,
        )
        written_counts += counts.sum(axis=0)
