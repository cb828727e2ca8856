"""Ragged arrays: variable-length rows stored in flat NumPy arrays for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Interpret the bytes of a string or binary column as `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        joined_text = str(cls.of_bytes(texts).values.data, "utf-8")
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        return cls.of_lengths(
            code_points, pc.utf8_length(texts).fill_null(0).to_numpy()
        )

    @classmethod
    def counting(cls, lengths: np.ndarray) -> RaggedArray:
        """Build a ragged range, where row i is `arange(lengths[i])`."""
        rows = cls.of_lengths(np.arange(lengths.sum()), lengths)
        return cls(rows.values - rows.spread(rows.offsets[:-1]), rows.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of `row_values` by the length of the corresponding row."""
        return np.repeat(row_values, self.lengths)

    def row_numbers(self) -> np.ndarray:
        return self.spread(np.arange(len(self)))

    def row_starts(self) -> np.ndarray:
        """Return a boolean mask marking the first value of each row."""
        is_start = np.zeros(len(self.values) + 1, bool)
        is_start[self.offsets] = True
        return is_start[:-1]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by `mask` in each row."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def cut(self, start_mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split rows before each value marked in `start_mask`. Return the segments and each row's offset into them."""
        offsets = np.append(
            np.flatnonzero(start_mask | self.row_starts()), len(self.values)
        )
        return RaggedArray(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def ending_with(self, value: int) -> RaggedArray:
        """Return a copy with `value` appended to every row."""
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    cumulative_sizes = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + max_size, "right"
                )
            )
            - 1,
        )
        yield slice(start, end)
        start = end


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the non-empty words in order and the row index of each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.not_equal(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )


def all_unicode_characters() -> str:
    """Return all code points except surrogates, for building character class lookup tables."""
    return np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")


def build_character_table(classes: list[str]) -> np.ndarray:
    """Map each code point to the 1-based index of the last class that contains it, or 0 if none does."""
    table = np.zeros(0x110000, np.uint8)
    for class_id, characters in enumerate(classes, 1):
        table[np.frombuffer(characters.encode("utf-32-le"), "<u4")] = class_id
    return table
