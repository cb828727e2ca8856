"""Batch tokenization using public tokenizer files.

Token ids are passed between operators as binary values, four little-endian bytes per id, which is the format that
trainers memory-map. `unpack_token_ids` converts them to an array for inspection.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinfold.llm.ragged import RaggedArray

ID_TYPE = np.dtype("<u4")

_MAX_FILE_BYTES = 2**26
_REMEMBERED_BYTES = 40 * 2**20
_MAX_CHUNKS = 256
_PIECES_PER_CALL = 2000

# Covers every kind of word boundary that texts are split on. If a tokenizer encodes it differently in pieces than
# as a whole, it depends on context across those boundaries and is given unsplit texts.
_PROBE_TEXT = "One of the U.S. files, e.g. a.txt.\nIt's in the  box:\r\n\n\t1 000 x 2,5 </b> \u0301e ΑΣ ß 水 水\u00a0 ok. "


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert binary token ids to an array of integers."""
    ids = F.col(ids) if isinstance(ids, str) else ids

    def read_id(index: Column) -> Column:
        hex_digits = F.concat(
            *(F.hex(F.substring(ids, 4 * index + byte, 1)) for byte in (4, 3, 2, 1))
        )
        return F.conv(hex_digits, 16, 10).cast("long")

    return F.transform(
        F.array_repeat(F.lit(0), (F.length(ids) / 4).cast("int")),
        lambda _, index: read_id(index),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file in tokenizers (.json), sentencepiece (.model) or tiktoken (.tiktoken) format.

    It is read on the driver and serialised with the tasks, so executors do not need a local copy.
    """

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load the file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if (
            path.suffix not in _BACKENDS_BY_SUFFIX
            or path.stat().st_size > _MAX_FILE_BYTES
        ):
            raise ValueError(
                f"{path} is not a tokenizer file of at most {_MAX_FILE_BYTES} bytes"
            )
        return cls(path.name, path.read_bytes())

    @property
    def size(self) -> int:
        return _load_backend(self).size

    @property
    def byte_fallbacks(self) -> np.ndarray:
        """Boolean mask of the ids that represent raw bytes of an out-of-vocabulary character."""
        return _load_backend(self).byte_fallbacks

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids that the library produces for each full text, without adding special tokens."""
        return _load_backend(self).encode_texts(RaggedArray.of_bytes(texts))


class PieceEncoder:
    """Encodes texts piece by piece and concatenates the ids, keeping encoded pieces in a size-bounded cache."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[list[int]]]) -> None:
        self._encode = encode
        self._known = pa.table(
            dict.fromkeys(["piece", "ids"], pa.array([], pa.binary()))
        )

    def __call__(self, texts: RaggedArray, starts: np.ndarray) -> RaggedArray:
        pieces, row_offsets = texts.cut(starts)
        dict_array = pieces.to_binary().cast(pa.binary()).dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._ids(dict_array.dictionary).take(dict_array.indices), ID_TYPE
        )
        return RaggedArray(ids.values, ids.offsets[row_offsets])

    def _ids(self, pieces: pa.Array) -> pa.Array:
        if self._known.get_total_buffer_size() > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since pieces seen first tend to be the most frequent.
            self._known = self._known.take(np.arange(len(self._known) // 2))
        # Hashing the batch's few pieces is cheaper than maintaining a hash table for the much larger cache.
        matches = pc.index_in(self._known["piece"], pieces)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(pieces)), hit_indices)
        new_pieces = pieces.take(miss_indices)
        new_ids = self._encoded(new_pieces)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(matches.is_valid()).chunks, new_ids]
        )
        self._known = pa.concat_tables(
            [self._known, pa.table({"piece": new_pieces, "ids": new_ids})]
        )
        if self._known["ids"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        ids, lengths = array("I"), array("q")
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            for tokens in self._encode(
                pieces.slice(start, _PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            ):
                ids.fromlist(tokens)
                lengths.append(len(tokens))
        return (
            RaggedArray.of_lengths(np.array(ids, ID_TYPE), np.array(lengths))
            .to_binary()
            .cast(pa.binary())
        )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark spaces and newlines that follow a visible character, and full stops and commas after an ASCII letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    lag1 = padded[2:-1]
    lag2 = padded[1:-2]
    lag3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace is encoded as C2 xx, or as three bytes starting with E1 to E3.
    after_visible = (lag1 > 0x20) & (lag2 != 0xC2) & (lag3 - np.uint8(0xE1) > 2)
    after_letter = (lag1 | 0x20) - np.uint8(ord("a")) < 26
    return after_visible & ((data == ord(" ")) | (data == ord("\n"))) | after_letter & (
        (data == ord(".")) | (data == ord(","))
    )


class _TokenizerBackend:
    """Base class for a loaded tokenizer. Most words in a corpus repeat, so their encodings are cached."""

    size: int

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        raise NotImplementedError

    def is_byte_fallback(self, token_id: int) -> bool:
        raise NotImplementedError

    @cached_property
    def byte_fallbacks(self) -> np.ndarray:
        return np.fromiter(map(self.is_byte_fallback, range(self.size)), bool)

    def encode_texts(self, texts: RaggedArray) -> RaggedArray:
        return self._by_pieces(
            texts,
            (
                _mark_word_starts(texts.values)
                if self._splits_words
                else texts.row_starts()
            ),
        )

    def probe(self) -> str:
        return _PROBE_TEXT

    @cached_property
    def _by_pieces(self) -> PieceEncoder:
        return PieceEncoder(
            lambda pieces: self.encode([piece.decode() for piece in pieces])
        )

    @cached_property
    def _splits_words(self) -> bool:
        probe = RaggedArray.of_bytes(pa.array([self.probe()]))
        whole_ids, split_ids = (
            self._by_pieces(probe, starts)
            for starts in (probe.row_starts(), _mark_word_starts(probe.values))
        )
        return np.array_equal(whole_ids.values, split_ids.values)


class _HuggingFaceBackend(_TokenizerBackend):
    def __init__(self, content: bytes) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def is_byte_fallback(self, token_id: int) -> bool:
        return "\ufffd" in self._tokenizer.decode([token_id])

    def probe(self) -> str:
        return _PROBE_TEXT + "".join(
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )


class _SentencePieceBackend(_TokenizerBackend):
    """Encodes each text as if it followed a newline, to avoid the dummy prefix space that SentencePiece adds."""

    def __init__(self, content: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._lead = len(self._processor.encode("\n"))
        self.size = len(self._processor)

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            ids[self._lead :]
            for ids in self._processor.encode(
                ["\n" + text for text in texts], num_threads=1
            )
        )

    def is_byte_fallback(self, token_id: int) -> bool:
        return (
            self._processor.is_byte(token_id)
            and not self._processor.decode([token_id]).isspace()
        )


class _TiktokenBackend(_TokenizerBackend):
    """Encodes very long words in chunks, because they overflow the stack of tiktoken's regex engine."""

    _PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    _LONGEST_WORD = 10_000

    def __init__(self, content: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=self._PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.size = self._encoding.n_vocab

    def encode(self, texts: list[str]) -> Iterable[list[int]]:
        encode = self._encoding.encode_ordinary
        max_len = self._LONGEST_WORD
        for text in texts:
            if len(text) <= max_len:
                yield encode(text)
            else:
                yield [
                    token_id
                    for i in range(0, len(text), max_len)
                    for token_id in encode(text[i : i + max_len])
                ]

    def is_byte_fallback(self, token_id: int) -> bool:
        return "\ufffd" in self._encoding.decode([token_id])


_BACKENDS_BY_SUFFIX = {
    ".json": _HuggingFaceBackend,
    ".model": _SentencePieceBackend,
    ".tiktoken": _TiktokenBackend,
}


@lru_cache(maxsize=2)
def _load_backend(vocabulary: Vocabulary) -> _TokenizerBackend:
    """Load a backend. Python workers are reused across tasks and retain the last two, with their piece caches."""
    return _BACKENDS_BY_SUFFIX[Path(vocabulary.name).suffix](vocabulary.content)
