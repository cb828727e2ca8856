"""Sample documents and test helpers. All texts here, including the corrupted ones, are synthetic."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "Two words",
    "It's what we've said, isn't it? 'Tis I'LL ''s 'll'd",
    "  spaces   and\ttabs \n lines \n\nend.  ",
    "no\u00a0break \u00a0 wide\u3000 \u2003\n thin\u2009, next\x85 file\x1c sep",
    "café cafe\u0301 \u0301x İstanbul ΟΔΟΣ, straße.",
    "水曜日に会いましょう。 Привет, мир! 🙂🙂 👩\u200d👩\u200d👧",
    "before<|endoftext|>after  <|endoftext|>\n <|endoftext|><|startoftext|>'s <|endoftext",
    "nul\x00 \x00byte \ufffd \U0010ffff \U00031350's",
    "3.14159, 1,000,000 ½ ٣ x2 2x",
    "same same same same same\nsame line\n\n\nsame line\n \n \nsame line #*$%&|<>",
    "a" * 30_000,
    " " * 30_000 + "x",
    "thentherewasanother" * 2_000,
    " ".join(f"word{i % 977}" for i in range(40_000)),
]

_TEXT_FRAGMENTS = [
    *" \n\t.,'<|>aAsStd01é\u0301\u00a0\u2003水🙂",
    "  ",
    "re",
    "ll",
    " the",
    "ing",
    "<|endoftext|>",
]


def generate_random_texts(count: int) -> list[str]:
    """Generate short random texts that exercise the boundaries between all character classes."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def tables(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def stored(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{tables(scale)}/{table}.parquet").to_pylist()


def documents(
    spark: SparkSession,
    texts: list[str | None],
    ids: list[int | None] | None = None,
    **extra_columns: list,
) -> DataFrame:
    """Create a multi-partition DataFrame of documents. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def by_id(rows: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts sorted by `key`, nulls first."""
    return sorted(
        rows.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
