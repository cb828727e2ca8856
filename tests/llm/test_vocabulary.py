import json
import os

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from kinfold.llm import vocabulary
from kinfold.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from kinfold.llm.vocabulary import Vocabulary, unpack_token_ids
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    packed,
    generate_random_texts,
)

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + generate_random_texts(20_000)


def encode_texts(tokenizer: Vocabulary, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in tokenizer.encode(pa.array(texts))]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_per_word_encoding_matches_full_text_reference(name):
    assert encode_texts(Vocabulary.load(name), TEXTS) == [
        reference_token_ids(name, text) for text in TEXTS
    ]


def test_sentencepiece_encoding_with_leading_space_matches_reference():
    processor = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    texts = [text for text in TEXTS if text]
    assert encode_texts(
        Vocabulary.load("piece_bpe_32k.model"), [" " + text for text in texts]
    ) == processor.encode(texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_BYTES", 500)
    tokenizer = Vocabulary.load(BYTE_VOCABULARY)
    assert all(
        encode_texts(tokenizer, [text]) == [reference_token_ids(BYTE_VOCABULARY, text)]
        for text in TEXTS[:100]
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    settings = json.loads(Vocabulary.load(BYTE_VOCABULARY).content)
    settings["pre_tokenizer"]["add_prefix_space"] = True
    content = json.dumps(settings)
    texts = TEXTS[-500:]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(content).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        encode_texts(Vocabulary("prefixed.json", content.encode()), texts) == expected
    )


def test_rejects_non_tokenizer_files():
    with pytest.raises(ValueError, match="not a tokenizer file"):
        Vocabulary.load("README.md")


def test_unpacks_binary_token_ids_to_integers(spark):
    token_lists = [[], [0, 1, 258, 50256, 2**32 - 1]]
    df = spark.createDataFrame([(packed(ids),) for ids in token_lists], "ids binary")
    assert [
        row[0] for row in df.select(unpack_token_ids("ids")).collect()
    ] == token_lists
