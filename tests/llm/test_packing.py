from collections import Counter
from zlib import crc32

import pytest

from kinfold.llm.packing import pack_documents
from kinfold.llm.queries import BYTE_VOCABULARY, packed_sequences
from kinfold.llm.vocabulary import Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    reference_token_ids,
    packed,
    stored,
    tables,
)

VOCABULARY = Vocabulary.load(BYTE_VOCABULARY)


def reference_sequences(texts: list[str | None], max_length: int) -> list[dict]:
    sequences = []
    for doc_id, text in enumerate(texts):
        ids = [*reference_token_ids(BYTE_VOCABULARY, text), 0]
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            id_bytes = packed(ids[start : start + length])
            sequences.append(
                {
                    "doc_id": doc_id,
                    "start": start,
                    "length": length,
                    "ids": id_bytes,
                    "doc_tokens": len(ids),
                }
            )
            start += length
    sequences.sort(key=lambda sequence: -sequence["length"])
    return [
        sequence | {"sequence_id": sequence_id}
        for sequence_id, sequence in enumerate(sequences)
    ]


def test_splits_into_power_of_two_lengths_regardless_of_partitioning(
    either_spark, tmp_path
):
    sequences_df = pack_documents(
        documents(either_spark, EDGE_CASE_TEXTS),
        f"{tmp_path}/out",
        VOCABULARY,
        0,
        256,
        512,
    )
    rows = by_id(sequences_df, "sequence_id")
    batch_sizes = Counter((row.pop("batch_id"), row["length"]) for row in rows)
    assert rows == reference_sequences(EDGE_CASE_TEXTS, 256)

    assert [batch_id for batch_id, _ in batch_sizes] == list(range(len(batch_sizes)))
    last_batch_ids = {length: batch_id for batch_id, length in batch_sizes}
    assert all(
        size * length == 512
        or batch_id == last_batch_ids[length]
        and size * length < 512
        for (batch_id, length), size in batch_sizes.items()
    )
    assert {path.name for path in tmp_path.glob("out/length=*")} == {
        f"length={length}" for length in last_batch_ids
    }


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, tmp_path):
    docs_df = documents(
        spark, ["a", "a", "a b"], [3, 3, None], length=["x"] * 3, part=[None] * 3
    )
    rows = by_id(
        pack_documents(docs_df, f"{tmp_path}/out", VOCABULARY, 0), "sequence_id"
    )
    assert [(row["doc_id"], row["start"], row["length"]) for row in rows] == [
        (None, 0, 2),
        (3, 0, 2),
        (3, 0, 2),
        (None, 2, 1),
    ]
    assert [row["sequence_id"] for row in rows] == [0, 1, 2, 3]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        pack_documents(documents(spark, []), f"{tmp_path}/out", VOCABULARY, 0).collect()
        == []
    )


def test_max_length_must_be_power_of_two(spark, tmp_path):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, []), f"{tmp_path}/out", VOCABULARY, 0, max_length=1000
        )


def test_job_reports_checksums(spark):
    expected = reference_sequences([doc["text"] for doc in stored("documents")], 1024)
    for sequence in expected:
        sequence |= {"ids_crc32": crc32(sequence.pop("ids")), "offset": 0}
    assert (
        by_id(packed_sequences(spark, tables()).drop("batch_id"), "sequence_id")
        == expected
    )
