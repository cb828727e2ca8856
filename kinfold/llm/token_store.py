"""On-disk storage for token ids, with each document compressed independently using a shared zstandard dictionary.

Short documents compress poorly on their own. The dictionary supplies the common patterns, so any document can be
fetched with one range read and decompressed independently. Folder layout:

    dictionary.zdict   trained on serialized id arrays
    shards/*.zst       one frame per document, in doc_id order; a whole shard decompresses to a flat stream of ids
    index/             Parquet: the location of each document's frame
    manifest.json      the dictionary's hash, the id width and each shard's starting token offset; written last
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.llm.corpus import sort_documents, sanitize_text
from kinfold.llm.files import TaskFolder, to_byte_ranges
from kinfold.llm.ragged import RaggedArray
from kinfold.llm.tasks import (
    Batches,
    Columns,
    derive_columns,
    map_batches,
    slice_batches,
)
from kinfold.llm.vocabulary import ID_TYPE, Vocabulary
from kinfold.sources.folders import Folder

_INDEX_SCHEMA = "doc_id long, shard int, start_in_shard long, n_tokens long, file string, offset long, length long"
_DICTIONARY = "dictionary.zdict"
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Compression:
    """Compression settings.

    The dictionary is trained on up to `sample_documents` whole documents, each with at most `short_bytes` of text.
    """

    level: int = 3
    dictionary_bytes: int = 110 * 1024
    sample_documents: int = 4000
    short_bytes: int = 4096


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    compression: Compression = Compression(),
) -> TokenStore:
    """Tokenize each row's `text`, append `end_id` and write the ids to a new folder in ascending `doc_id` order.

    Null or empty text is stored as just the end id, and each text is one frame regardless of length. Rows are not
    deduplicated. Null doc_ids sort first, and ties are broken by a hash of the text. Empty input produces an
    empty store. Other columns are ignored. Texts are shuffled once and tokenized once.
    """
    spark = docs.sparkSession
    root = Folder(spark, folder)
    if root.names():
        raise FileExistsError(f"{folder} is not empty")
    id_type = "<u2" if max(vocabulary.size - 1, end_id) < 2**16 else "<u4"
    serializer = _Serializer(vocabulary, end_id, id_type)
    dictionary = _train_dictionary(docs, serializer, compression)
    root.publish_bytes(_DICTIONARY, dictionary)

    write_partition = partial(
        _write_shard, f"{root.uri}/shards", serializer, dictionary, compression.level
    )
    map_batches(sort_documents(docs), write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )
    # This collects one row per shard, so it is bounded by the number of shuffle partitions.
    sizes = dict(
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    manifest = {
        "vocabulary": vocabulary.name,
        "end_id": end_id,
        "id_type": id_type,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shard_starts": [
            0,
            *accumulate(
                sizes.get(shard, 0) for shard in range(max(sizes, default=-1) + 1)
            ),
        ],
    }
    root.publish_text(_MANIFEST, json.dumps(manifest))
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a completed token store. Verifies the dictionary's checksum against the manifest on open."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._root = Folder(spark, folder)
        self.manifest = json.loads(self._root.read_text(_MANIFEST))
        self._dictionary = self._root.read_bytes(_DICTIONARY)
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"the dictionary in {folder} is not the one that the store was written with"
            )

    def index(self) -> DataFrame:
        """Return doc_id, start (the global token offset), n_tokens and the frame's file, offset and length."""
        entries = self._spark.read.schema(_INDEX_SCHEMA).parquet(
            f"{self._root.uri}/index"
        )
        shard_start = F.from_json(
            F.lit(json.dumps(self.manifest["shard_starts"])), "array<long>"
        )[F.col("shard")]
        start = (shard_start + F.col("start_in_shard")).alias("start")
        return entries.select("doc_id", start, "n_tokens", "file", "offset", "length")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return doc_id, start, ids and stored_bytes per document. Pass rows of `index` to fetch only that subset."""
        entries = self.index() if entries is None else entries
        frames_df = entries.select(
            "doc_id",
            "start",
            "n_tokens",
            F.struct("file", "offset", "length").alias("frame"),
        )
        read_partition = partial(
            _read_frames,
            f"{self._root.uri}/shards",
            self._dictionary,
            self.manifest["id_type"],
        )
        return map_batches(
            frames_df,
            read_partition,
            "doc_id long, start long, ids binary, stored_bytes long",
        )


@dataclass(frozen=True)
class _Serializer:
    vocabulary: Vocabulary
    end_id: int
    id_type: str

    def __call__(self, texts: pa.Array) -> RaggedArray:
        ids = self.vocabulary.encode(texts).ending_with(self.end_id)
        return RaggedArray(ids.values.astype(self.id_type), ids.offsets)


def _train_dictionary(
    docs: DataFrame, serializer: _Serializer, compression: Compression
) -> bytes:
    """Train a dictionary on distinct short texts, sampled by hash so the result is independent of partitioning."""
    modulus = max(1, docs.count() // compression.sample_documents)
    in_sample = (F.octet_length("text") <= compression.short_bytes) & (
        F.pmod(F.xxhash64("text"), F.lit(modulus)) == 0
    )
    sample_df = docs.select(sanitize_text().alias("text")).filter(in_sample).distinct()
    sample_df = sample_df.orderBy(F.xxhash64("text")).limit(
        compression.sample_documents
    )
    repartitioned_df = sample_df.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    ids_df = derive_columns(
        repartitioned_df,
        "text",
        lambda column: [serializer(column).to_binary()],
        "ids binary",
    )
    samples = sorted(bytes(row.ids) for row in ids_df.collect())
    if sum(map(len, samples)) > compression.dictionary_bytes and len(samples) >= 16:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=6, level=compression.level
        ).as_bytes()
    # Not enough training data: fall back to a raw content dictionary, which zstandard also accepts.
    return b"".join(samples)[: compression.dictionary_bytes]


def _write_shard(
    folder: str,
    serializer: _Serializer,
    dictionary: bytes,
    level: int,
    batches: Batches,
) -> Iterator[Columns]:
    slices = slice_batches(batches, "text")
    if (first_batch := next(slices, None)) is None:
        return
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    filename, file = TaskFolder(folder).create(".zst")
    shard = TaskContext.get().partitionId()
    n_tokens = 0
    n_bytes = 0
    with file:
        for batch in chain([first_batch], slices):
            ids = serializer(batch["text"])
            frames = RaggedArray.of_bytes(
                pa.array([compressor.compress(doc_tokens) for doc_tokens in ids])
            )
            file.write(frames.values)
            yield (
                batch["doc_id"],
                [shard] * len(batch),
                n_tokens + ids.offsets[:-1],
                ids.lengths,
                [filename] * len(batch),
                n_bytes + frames.offsets[:-1],
                frames.lengths,
            )
            n_tokens, n_bytes = n_tokens + len(ids.values), n_bytes + len(frames.values)


def _read_frames(
    folder: str, dictionary: bytes, id_type: str, batches: Batches
) -> Iterator[Columns]:
    shards = TaskFolder(folder)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in slice_batches(batches, "n_tokens", ID_TYPE.itemsize):
        frames = shards.read_ranges(to_byte_ranges(batch["frame"]))
        ids = [
            np.frombuffer(decompressor.decompress(frame), id_type)
            .astype(ID_TYPE)
            .tobytes()
            for frame in frames
        ]
        yield batch["doc_id"], batch["start"], ids, list(map(len, frames))
