"""Byte-level BPE encoding by forced-boundary splitting, and decoding.

If two bytes are never adjacent within a vocabulary token, no merge can span them. Such a pair is a guaranteed token
boundary, as is every split made by the pre-tokenizer. Each distinct fragment between boundaries is encoded once,
independently, and the ids are concatenated. The output is identical to the tokenizer's.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from kinfold.llm.ragged import (
    RaggedArray,
    build_character_table,
    all_unicode_characters,
)
from kinfold.llm.tasks import derive_columns
from kinfold.llm.vocabulary import ID_TYPE, PieceEncoder, Vocabulary

# The byte-level pre-tokenizer matches these contractions, or a run of one character class after an optional space.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CHARACTER_CLASS_PATTERNS = (r"\p{L}", r"\p{N}", r"\s")
_WHITE_SPACE = len(_CHARACTER_CLASS_PATTERNS)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with `ids`, matching the tokenizers library with no added special tokens, truncation or padding.

    A special token that appears literally in a text maps to its id. Null or empty text yields no ids, and text of any
    length is encoded in full, in O(n log n) time. Rows are independent, so duplicates are preserved and empty input
    yields empty output. Other columns are preserved, except an existing `ids`. No shuffle is required.
    """
    _load_tokenizer_config(vocabulary)
    return derive_columns(
        docs,
        "text",
        lambda texts: [_get_encoder(vocabulary).encode(texts).to_binary()],
        "ids binary",
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `ids` with the decoded `text`, including special tokens.

    Null or empty ids yield an empty string. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. Rows are
    independent, regardless of length or count. Other columns are preserved, except an existing `text`.
    """
    _load_tokenizer_config(vocabulary)

    def decode(column: pa.Array) -> list[list[str]]:
        ids = RaggedArray.of_bytes(column, ID_TYPE)
        token_bytes = _build_token_bytes_table(vocabulary)
        decoded = RaggedArray.of_bytes(
            token_bytes.take(np.minimum(ids.values, len(token_bytes) - 1))
        )
        return [
            [
                str(text.data, "utf-8", "replace")
                for text in RaggedArray(decoded.values, decoded.offsets[ids.offsets])
            ]
        ]

    return derive_columns(df, "ids", decode, "text string")


class FragmentEncoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        config = _load_tokenizer_config(vocabulary)
        ids = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._byte_ids = [
            ids[character] for character in _build_byte_to_unicode_table()
        ]
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        tokens = RaggedArray.of_bytes(_build_token_bytes_table(vocabulary))
        self._never_joined = np.ones(2**16, bool)
        self._never_joined[
            _pack_byte_pairs(tokens.values)[~tokens.row_starts()[1:]]
        ] = False
        self._by_fragments = PieceEncoder(lambda fragments: map(self.merge, fragments))

    def encode(self, texts: pa.Array) -> RaggedArray:
        data = RaggedArray.of_bytes(texts)
        code_points = RaggedArray.of_code_points(texts)
        # Special tokens are split out first; pre-tokenization restarts on either side of each one.
        segment_starts = code_points.row_starts()
        within_special = np.zeros(len(code_points.values), bool)
        for text, offset in zip(texts.to_pylist(), code_points.offsets.tolist()):
            for match in self._special.finditer(text):
                start = offset + match.start()
                end = offset + match.end()
                segment_starts[start] = segment_starts[end : end + 1] = within_special[
                    start + 1 : end
                ] = True
        is_lead_byte = (data.values & 0xC0) != 0x80
        boundaries = self.forced_cuts(data.values)
        boundaries[is_lead_byte] |= _mark_word_starts(
            code_points.values, segment_starts
        )
        if within_special.any():
            char_index = np.cumsum(is_lead_byte) - 1
            boundaries &= ~np.append(within_special, False)[char_index + ~is_lead_byte]
        return self._by_fragments(data, boundaries)

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of forced boundaries: bytes that never follow the preceding byte within any token."""
        boundaries = np.ones(len(data), bool)
        boundaries[1:] = self._never_joined[_pack_byte_pairs(data)]
        return boundaries

    def merge(self, fragment: bytes) -> list[int]:
        """Apply BPE merges to adjacent tokens, lowest rank first and then left to right, until none applies."""
        if fragment in self._special_ids:
            return [self._special_ids[fragment]]
        get_merge = self._merges.get
        # A merged token keeps the position of its first byte. None marks the end of the list and vacated slots.
        tokens = [*map(self._byte_ids.__getitem__, fragment), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, pairwise(tokens)))
            if merge
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            second_pos = next_pos[pos]
            if get_merge((tokens[pos], tokens[second_pos])) is not merge:
                continue
            tokens[pos], tokens[second_pos] = merge[1], None
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if candidate := get_merge((tokens[left], merge[1])):
                heapq.heappush(heap, (candidate, left))
            if candidate := get_merge((merge[1], tokens[right])):
                heapq.heappush(heap, (candidate, pos))
        return [token for token in tokens if token is not None]


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _mark_word_starts(
    code_points: np.ndarray, segment_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points that start a pre-tokenizer match. Segments are matched independently."""
    char_classes = _build_character_class_table()[code_points]
    starts = segment_starts.copy()
    is_whitespace = char_classes == _WHITE_SPACE
    starts[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # The last character of a whitespace run either prefixes the next word or forms its own match.
    starts[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~segment_starts[1:]
    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~segment_starts[matches + offset]
            ]
        match_ends = matches + len(suffix) + 1
        starts[matches + 1], starts[match_ends[match_ends < len(code_points)]] = (
            False,
            True,
        )
    return starts


@cache
def _build_character_class_table() -> np.ndarray:
    """Classify code points with the tokenizers regex engine, since its Unicode version defines the classes."""
    filters = (
        normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for pattern in _CHARACTER_CLASS_PATTERNS
    )
    return build_character_table(
        [
            class_filter.normalize_str(all_unicode_characters())
            for class_filter in filters
        ]
    )


@cache
def _build_byte_to_unicode_table() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 maps to itself, the rest sequentially from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _load_tokenizer_config(vocabulary: Vocabulary) -> dict:
    """Parse the tokenizer file, raising ValueError unless it is plain byte-level BPE."""
    config = json.loads(vocabulary.content) if vocabulary.name.endswith(".json") else {}
    model = config.get("model", {})
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        (
            model.get("type"),
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(f"{vocabulary.name} is not a plain byte-level BPE tokenizer")
    return config


@lru_cache(maxsize=1)
def _build_token_bytes_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    config = _load_tokenizer_config(vocabulary)
    unicode_to_byte = {
        ord(character): byte
        for byte, character in enumerate(_build_byte_to_unicode_table())
    }
    bytes_by_id = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> FragmentEncoder:
    return FragmentEncoder(vocabulary)
