from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinfold.llm.bpe import FragmentEncoder, decode_ids, encode_texts
from kinfold.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, bpe_round_trip
from kinfold.llm.ragged import all_unicode_characters
from kinfold.llm.vocabulary import Vocabulary
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    reference_token_ids,
    packed,
)

VOCABULARY = Vocabulary.load(BYTE_VOCABULARY)


def test_encoding_matches_reference_tokenizer_and_round_trips(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *samples.generate_random_texts(20_000),
        "'s".join(all_unicode_characters()[:220_000:7]),
    ]
    encoded_df = encode_texts(documents(spark, texts), VOCABULARY)
    assert [row["ids"] for row in by_id(encoded_df)] == [
        packed(reference_token_ids(BYTE_VOCABULARY, text)) for text in texts
    ]
    assert [row["text"] for row in by_id(decode_ids(encoded_df, VOCABULARY))] == [
        text or "" for text in texts
    ]


def test_splitting_words_at_forced_cuts_preserves_token_ids():
    encoder = FragmentEncoder(VOCABULARY)
    word = "xqjzvÜbergröße水曜日jqthe".encode()
    offsets = np.flatnonzero(encoder.forced_cuts(np.frombuffer(word, np.uint8)))
    fragments = [
        word[start:end] for start, end in zip(offsets, [*offsets[1:], len(word)])
    ]
    assert len(fragments) > 5
    assert [
        token for fragment in fragments for token in encoder.merge(fragment)
    ] == encoder.merge(word)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = np.random.default_rng(1)
    id_lists = [
        rng.integers(bound, size=12).tolist()
        for bound in (256, 300, 51_000)
        for _ in range(200)
    ] + [[50256]]
    ids_df = spark.createDataFrame(
        [(-1, None), *enumerate(map(packed, id_lists))], "doc_id long, ids binary"
    )
    expected = samples.library_tokenizer(BYTE_VOCABULARY).decode_batch(
        [[], *id_lists], skip_special_tokens=False
    )
    assert [row["text"] for row in by_id(decode_ids(ids_df, VOCABULARY))] == expected


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = documents(
        spark, ["a b", "a b", None], [7, 7, None], ids_=["x"] * 3
    ).withColumnRenamed("ids_", "IDS")
    encoded_df = encode_texts(
        docs_df.withColumns({"a.b": F.lit(1), "source": F.lit(None)}), VOCABULARY
    )
    assert encoded_df.columns == ["doc_id", "a.b", "source", "ids"]
    assert [(row["doc_id"], len(row["ids"])) for row in by_id(encoded_df)] == [
        (None, 0),
        (7, 8),
        (7, 8),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_ids(encode_texts(documents(spark, []), VOCABULARY), VOCABULARY).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(documents(spark, []), Vocabulary.load(WORD_VOCABULARY))


def test_job_reports_checksums(spark):
    for row, doc in zip(
        by_id(bpe_round_trip(spark, samples.tables())),
        samples.stored("documents"),
        strict=True,
    ):
        ids = reference_token_ids(BYTE_VOCABULARY, doc["text"])
        checksums = (
            sha256(packed(ids)).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        assert tuple(row.values()) == (doc["doc_id"], len(ids), *checksums)
