"""Main text extraction from web pages, using a tree-structured CRF over each page's DOM.

Every block-level node has a hidden label. The node's features give a unary potential for each label, and a pairwise
potential on each parent-child edge links neighbouring labels: a frame may contain anything, content may contain content
and boilerplate, and boilerplate contains only boilerplate. Sum-product message passing up and then down the tree gives
each node's exact marginal probability of being content. As a result, a one-word paragraph is kept with its surrounding
article, and a long comment is dropped with its thread.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.llm import crf
from kinfold.llm.corpus import collect_training_sample, sanitize_text
from kinfold.llm.page_features import Pages
from kinfold.llm.tasks import Columns, derive_columns

BLOCK_SEPARATOR = "\n\n"

# A frame is any node above the lowest common ancestor of the main text.
BOILERPLATE, CONTENT, FRAME = range(3)

# Indexed by [parent label, child label]. The last row applies to the root.
_ALLOWED_TRANSITIONS = np.array([[1, 0, 0], [1, 1, 0], [1, 1, 1], [1, 1, 1]], bool)


def train_content_model(
    labelled_df: DataFrame, sample_size: int = 3000, penalty: float = 1.0
) -> crf.CrfModel:
    """Train the content model on pages with `html` and the main `text` that `extract_main_text` should return.

    At most `sample_size` rows, sampled by hash, are collected to the driver for training.
    """
    examples = collect_training_sample(
        labelled_df.select(sanitize_text("html"), sanitize_text("text")), sample_size
    )
    pages = Pages(html for html, _ in examples)
    is_content = np.zeros(len(pages.texts), bool)
    for (start, end), (_, text) in zip(pairwise(pages.block_offsets), examples):
        matcher = SequenceMatcher(
            None, pages.texts[start:end], text.split(BLOCK_SEPARATOR), autojunk=False
        )
        for offset, _, size in matcher.get_matching_blocks():
            is_content[start + offset : start + offset + size] = True
    return crf.fit(
        pages.forest,
        *pages.features(),
        _label_nodes(pages, is_content),
        _ALLOWED_TRANSITIONS,
        penalty,
    )


def extract_main_text(
    pages_df: DataFrame, model: crf.CrfModel, threshold: float = 0.5
) -> DataFrame:
    """Replace `html` with its main `text`, that text's `n_chars`, and the model's `confidence` from 0.5 to 1.

    The text consists of the blocks whose node has a content probability above `threshold`, in page order and joined
    by blank lines. Within a block, character references are decoded, and whitespace and line breaks collapse to one
    space. Scripts, styles, form controls and hidden elements are skipped. The confidence is the character-weighted
    mean probability of the more likely class (content or not content).

    A null or empty page, or one without content, gives an empty text. Pages are parsed in full, regardless of length,
    depth or malformed markup. Rows are processed independently, so duplicates are preserved and empty input returns
    no rows. Other columns are preserved unless they share a name with an output column. No shuffle is required.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        pages = Pages(htmls.to_pylist())
        marginals, _, _ = model.sum_product(
            pages.forest, model.scores(pages.features()[0])
        )
        content_probs = marginals[pages.block_nodes, CONTENT]
        is_content = (content_probs > threshold).tolist()
        spans = [slice(*bounds) for bounds in pairwise(pages.block_offsets)]
        texts = [
            BLOCK_SEPARATOR.join(compress(pages.texts[span], is_content[span]))
            for span in spans
        ]
        page_indices = pages.page_of_node[pages.block_nodes]
        block_lengths = np.fromiter(map(len, pages.texts), np.float64)
        uncertainty = np.bincount(
            page_indices,
            block_lengths * np.clip(np.minimum(content_probs, 1 - content_probs), 0, 1),
            len(texts),
        )
        return (
            texts,
            list(map(len, texts)),
            1
            - uncertainty
            / np.maximum(np.bincount(page_indices, block_lengths, len(texts)), 1),
        )

    return derive_columns(
        pages_df, "html", extract_batch, "text string, n_chars long, confidence double"
    )


def _label_nodes(pages: Pages, is_content: np.ndarray) -> np.ndarray:
    content_counts = pages.forest.subtree_sums(pages.per_node(is_content))
    has_all_content = (content_counts > 0) & (
        content_counts == content_counts[pages.roots[pages.page_of_node]]
    )
    is_frame = pages.forest.subtree_sums(has_all_content) > 1
    return np.select([is_frame, content_counts > 0], [FRAME, CONTENT], BOILERPLATE)
