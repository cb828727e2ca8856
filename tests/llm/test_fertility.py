import base64
import math
import random
import re
from collections import Counter
from statistics import mean

import pytest

from kinfold.llm.fertility import (
    ToleranceBand,
    QualityRules,
    assess_quality,
    drop_low_quality,
    load_default_vocabularies,
)
from kinfold.llm.queries import BYTE_VOCABULARY, fertility_verdicts
from kinfold.llm.vocabulary import Vocabulary
from kinfold.llm.word_counts import WORD_COUNT_COLUMNS
from tests.llm import samples
from tests.llm.samples import EDGE_CASE_TEXTS, by_id, documents, stored

VOCABULARIES = load_default_vocabularies()


def reference_counts(text: str) -> list[int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def reference_entropy(ids: list[int]) -> float:
    width = min(len(ids), 128)
    windows = [
        ids[min(start, len(ids) - width) :][:width] for start in range(0, len(ids), 128)
    ]
    distributions = [
        [count / width for count in Counter(window).values()] for window in windows
    ]
    return (
        mean(-sum(p * math.log(p, width) for p in probs) for probs in distributions)
        if width > 1
        else 0
    )


def load_clean_texts(lang: str) -> list[str]:
    clean_ids = {
        label["doc_id"] for label in stored("labels", "sf0.01") if label["quality"]
    }
    docs = [
        doc
        for doc in stored("documents", "sf0.01")
        if doc["doc_id"] in clean_ids and doc["lang"] == lang
    ]
    return [doc["text"] for doc in docs if len(doc["text"]) > 1000][:20]


def test_counts_and_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *samples.generate_random_texts(500),
        *(doc["text"] for doc in stored("documents")),
    ]
    decode = samples.library_tokenizer(BYTE_VOCABULARY).decode
    rows = by_id(
        assess_quality(documents(spark, texts), [Vocabulary.load(BYTE_VOCABULARY)])
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        ids = samples.reference_token_ids(BYTE_VOCABULARY, text)
        n_fallbacks = sum(
            count
            for token, count in Counter(ids).items()
            if "\ufffd" in decode([token])
        )
        assert [row[name] for name in WORD_COUNT_COLUMNS] == reference_counts(text)
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] is (row["rejected_by"] is None) and not (
            row["kept"] and row["base_failed"]
        )
        assert row["chars_per_token"] == pytest.approx(len(text) / max(1, len(ids)))
        assert row["byte_fallback_share"] == pytest.approx(
            n_fallbacks / max(1, len(ids))
        )
        assert row["token_entropy"] == pytest.approx(reference_entropy(ids), abs=1e-9)


def test_filter_agrees_with_quality_labels(spark):
    quality = {
        label["doc_id"]: label["quality"] for label in stored("labels", "sf0.01")
    }
    rows = [
        row
        for row in by_id(fertility_verdicts(spark, samples.tables("sf0.01")))
        if not row["base_failed"]
    ]
    junk_pass_rate, clean_pass_rate = (
        mean(row["kept"] for row in rows if quality.get(row["doc_id"]) == label)
        for label in (0, 1)
    )
    assert junk_pass_rate < 0.05 and clean_pass_rate > 0.99


def test_each_metric_rejects_low_quality_text_despite_many_duplicates(either_spark):
    # Synthetic low-quality texts: base64 data, rare characters and a table.
    rng = random.Random(1)
    clean_texts = load_clean_texts("en")
    junk_by_metric = {
        "chars_per_token": " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(80)
        ),
        "byte_fallback_share": " ".join(
            word + chr(rng.randrange(0x2800, 0x28FF)) for word in clean_texts[0].split()
        ),
        "token_entropy": " | ".join(clean_texts[1].split()),
    }
    docs_df = documents(either_spark, clean_texts + list(junk_by_metric.values()) * 40)
    assert [
        row["rejected_by"] for row in by_id(assess_quality(docs_df, VOCABULARIES))
    ] == [None] * 20 + list(junk_by_metric) * 40


def test_language_bands_take_precedence_over_script_bands(spark):
    to_thai = {letter: 0x0E01 + letter % 32 for letter in range(ord("A"), ord("z") + 1)}
    texts = [
        *load_clean_texts("en"),
        *load_clean_texts("fr"),
        *(text.translate(to_thai) for text in load_clean_texts("en")),
    ]
    docs_df = documents(spark, texts, lang=["en"] * 20 + ["fr"] * 20 + ["en"] * 20)

    def count_retained(rules: QualityRules) -> Counter:
        return Counter(
            map(
                tuple,
                assess_quality(docs_df, VOCABULARIES, rules)
                .filter("kept")["lang", "script"]
                .collect(),
            )
        )

    assert count_retained(QualityRules()) == {
        ("en", "Latin"): 20,
        ("fr", "Latin"): 20,
        ("en", "Thai"): 20,
    }
    strict_rules = QualityRules(
        bands={"fr": ToleranceBand(), "Latin": ToleranceBand(least_entropy=1.0)}
    )
    assert count_retained(strict_rules) == {("fr", "Latin"): 20, ("en", "Thai"): 20}


def test_filter_preserves_full_rows_with_null_or_duplicate_ids(either_spark):
    clean_text = load_clean_texts("de")[0]
    texts = [clean_text, "short", clean_text, clean_text, None, ""]
    ids = [None, None, 1, 1, 1, 2]
    docs_df = documents(
        either_spark, texts, ids, kept=["x"] * 6, key=["y"] * 6, lang=[None] * 6
    )
    expected = [
        {"doc_id": doc_id, "text": clean_text, "kept": "x", "key": "y", "lang": None}
        for doc_id in (None, 1, 1)
    ]
    assert by_id(drop_low_quality(docs_df, VOCABULARIES)) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, []), VOCABULARIES).collect() == []
