from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
import zstandard

from kinfold.llm.queries import WORD_VOCABULARY, stored_token_ids
from kinfold.llm.token_store import TokenStore, write_token_store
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

VOCABULARY = Vocabulary.load(WORD_VOCABULARY)


def expected_token_ids(text: str | None, eos_id: int = 1) -> list[int]:
    return [*reference_token_ids(WORD_VOCABULARY, text), eos_id]


def test_edge_case_texts_round_trip_in_doc_id_order(tight_spark, tmp_path):
    docs = documents(
        tight_spark,
        EDGE_CASE_TEXTS,
        [-(2**40) * i for i in range(len(EDGE_CASE_TEXTS))],
    )
    store = write_token_store(docs, f"{tmp_path}/a store", VOCABULARY, 1)
    token_lists = [expected_token_ids(text) for text in reversed(EDGE_CASE_TEXTS)]
    expected = list(
        zip(accumulate(map(len, token_lists), initial=0), map(packed, token_lists))
    )
    assert [(row["start"], row["ids"]) for row in by_id(store.read())] == expected

    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "a store/dictionary.zdict").read_bytes()
    )
    shards = sorted((tmp_path / "a store/shards").iterdir())
    frames = b"".join(shard.read_bytes() for shard in shards)
    stream = (
        zstandard.ZstdDecompressor(dictionary)
        .stream_reader(frames, read_across_frames=True)
        .read()
    )
    assert len(shards) > 1 and np.frombuffer(stream, "<u2").tolist() == sum(
        token_lists, []
    )


def test_dictionary_improves_held_out_compression_and_store_supports_random_access(
    spark, tmp_path
):
    texts = [doc["text"] for doc in stored("documents", "sf0.01")]
    store = write_token_store(
        documents(spark, texts[:800]), str(tmp_path), VOCABULARY, 1
    )
    dictionary = zstandard.ZstdCompressionDict(
        (tmp_path / "dictionary.zdict").read_bytes()
    )
    held_out = [
        np.array(expected_token_ids(text), "<u2")
        for text in texts[800:]
        if len(text) < 1000
    ]
    size_without_dict, size_with_dict = (
        sum(len(zstandard.ZstdCompressor(3, zdict).compress(ids)) for ids in held_out)
        for zdict in (None, dictionary)
    )
    assert dictionary.dict_id() and size_with_dict < 0.85 * size_without_dict

    entry = store.index().filter("doc_id = 400")
    file, offset, length = entry.select("file", "offset", "length").first()
    for shard in (tmp_path / "shards").iterdir():
        shard.write_bytes(
            bytes(offset) + shard.read_bytes()[offset : offset + length]
            if shard.name == file
            else b""
        )
    assert [row["ids"] for row in by_id(store.read(entry))] == [
        packed(expected_token_ids(texts[400]))
    ]


def test_handles_duplicate_and_null_doc_ids_wide_token_ids_and_column_collisions(
    spark, tmp_path
):
    docs = documents(
        spark, ["b", "b", "c c"], [5, 5, None], start=["x"] * 3, file=[None] * 3
    )
    rows = (
        write_token_store(docs, str(tmp_path), VOCABULARY, 70_000)
        .read()
        .orderBy("start")
        .collect()
    )
    expected = [(None, 0, "c c"), (5, 3, "b"), (5, 5, "b")]
    assert [row[:3] for row in rows] == [
        (doc_id, start, packed(expected_token_ids(text, 70_000)))
        for doc_id, start, text in expected
    ]


def test_empty_store_is_readable_and_rejects_overwrite_and_dictionary_mismatch(
    spark, tmp_path
):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), VOCABULARY, 1)
        .read()
        .count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["a"]), str(tmp_path), VOCABULARY, 1)
    (tmp_path / "other").mkdir()
    (tmp_path / "other/manifest.json").write_bytes(
        (tmp_path / "manifest.json").read_bytes()
    )
    (tmp_path / "other/dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, f"{tmp_path}/other")


def test_job_reports_checksums(spark):
    start = 0
    for row, doc in zip(
        by_id(stored_token_ids(spark, tables())), stored("documents"), strict=True
    ):
        ids = expected_token_ids(doc["text"])
        assert tuple(row.values())[:4] == (
            doc["doc_id"],
            start,
            len(ids),
            crc32(packed(ids)),
        )
        start += len(ids)
