"""Per-node features for the content model: tag, attribute keywords, subtree text and position in the page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cached_property, lru_cache
from itertools import compress

import numpy as np

from kinfold.llm.crf import Forest, index_features
from kinfold.llm.dom import BLOCK_TAGS, HEADINGS, Dom, parse_attributes

# Keywords in class, id and role attributes that mark the boilerplate around an article, by category.
BOILERPLATE_KEYWORDS = {
    "comments": "comment comments discussion disqus feedback replies reply responses thread",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising promo promotion sponsor sponsored",
    "notice": "alert banner consent cookie cookies dialog gdpr login modal newsletter notice popup signup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination search skip tags toolbar",
    "sidebar": "aside complementary popular rail recommended related share side sidebar social teaser trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "brand head header logo masthead top topbar",
}
ARTICLE_KEYWORDS = "article body content entry main post prose story text"

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS)}
_BOILERPLATE_TAGS = [
    _TAG_IDS[tag]
    for tag in ("aside", "dialog", "footer", "form", "menu", "nav", "search")
]
_ARTICLE_TAGS = [_TAG_IDS[tag] for tag in ("article", "main")]
_HEADING_TAGS = [_TAG_IDS[tag] for tag in HEADINGS]
_HEADER = len(BOILERPLATE_KEYWORDS)

# Modifier classes such as "has-sidebar" and "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_TEXT_PATTERN = re.compile(
    r"©|\b(?:advertisement|comments?|cookies|related|reply|share|sign up|sponsored|subscribe)\b"
)
_SHORT_BLOCK_CHARS = 160

CategoricalFeature = tuple[np.ndarray, int]


class Pages:
    """A batch of pages parsed into one forest, with their text blocks in page order.

    Elements without text are pruned, as are wrapper divs that match no keyword and contain all of their parent's text.
    They carry no signal, and their count must not bias the model.
    """

    def __init__(self, htmls: Iterable[str]) -> None:
        dom = Dom.parse(htmls)
        self.texts = [block.text for block in dom.blocks]
        self._link_chars = [block.link_chars for block in dom.blocks]
        block_nodes = np.array([block.node for block in dom.blocks], np.int64)
        node_records = [
            (
                node.parent,
                node.depth,
                _TAG_IDS[node.tag],
                *_classify_element_names(node.attributes),
            )
            for node in dom.nodes
        ]
        parents, depths, tags, categories, has_article_keyword = (
            np.array(node_records, np.int64).reshape(-1, 5).T
        )
        full_forest = Forest(parents, depths)
        block_counts = full_forest.subtree_sums(
            np.bincount(block_nodes, minlength=len(tags))
        )
        is_wrapper = (
            (tags == _TAG_IDS["div"])
            & (categories + has_article_keyword == 0)
            & (block_counts == block_counts[parents])
        )
        keep_mask = (depths == 0) | (block_counts > 0) & ~is_wrapper

        self.forest, node_mapping = full_forest.only(keep_mask)
        self.block_nodes = node_mapping[block_nodes]
        self._control_nodes = node_mapping[dom.controls]
        self._nodes = list(compress(dom.nodes, keep_mask))
        self._tags = tags[keep_mask]
        self._parts = categories[keep_mask]
        self._named_article = has_article_keyword[keep_mask]
        self.page_of_node = np.cumsum(self.forest.depths == 0) - 1
        self.roots = np.flatnonzero(self.forest.depths == 0)

    @cached_property
    def block_offsets(self) -> np.ndarray:
        """Block offsets per page: page i spans the half-open range [block_offsets[i], block_offsets[i + 1])."""
        return np.searchsorted(
            self.page_of_node[self.block_nodes], np.arange(len(self.roots) + 1)
        )

    def per_node(self, block_values: Iterable[float]) -> np.ndarray:
        return np.bincount(
            self.block_nodes,
            np.fromiter(block_values, np.float64),
            len(self.page_of_node),
        )

    def features(self) -> tuple[np.ndarray, int]:
        """Return the feature indices of each node and the size of the feature space."""
        tags = self._tags
        categories = self._parts
        has_article_keyword = self._named_article
        subtree_sums = self.forest.subtree_sums
        path_sums = self.forest.path_sums
        is_boilerplate = np.isin(tags, _BOILERPLATE_TAGS) | (categories > 0) & (
            categories != _HEADER
        )
        is_header = (tags == _TAG_IDS["header"]) | (categories == _HEADER)
        is_article = (
            np.isin(tags, _ARTICLE_TAGS) | (has_article_keyword > 0)
        ) & ~is_boilerplate
        own_chars = self.per_node(map(len, self.texts))
        own_link_chars = self.per_node(self._link_chars)
        in_article = path_sums(is_article) > 0

        # Heuristic prior for how likely text is to belong to the article. It locates two reference nodes per page:
        # the headline, and the article body (the node with the most prose).
        prior = 0.01 ** np.minimum(
            path_sums(is_boilerplate | is_header & ~in_article), 4
        ) * np.where(in_article, 20, 1)
        heading_weight = (tags == _TAG_IDS["h1"]) + 1e-6 * (tags == _TAG_IDS["h2"])
        headline_relation = self._places(
            prior
            * heading_weight
            * (own_chars > 0)
            * np.where(own_link_chars < own_chars, 1, 0.1)
        )
        prose_score = (own_chars - own_link_chars) * prior
        body_relation = self._places(self._gathered(prose_score))
        relative_prior = _bucketize(
            self._share_of_best(prior, prior * (prose_score > 0)), 0.02, 0.5
        )

        tag = (tags, len(BLOCK_TAGS))
        role = (np.select([is_boilerplate, is_header, is_article], [1, 2, 3]), 4)
        text_length = _bucketize(subtree_sums(own_chars), 1, 25, 80, 300, 1200)
        link_density = _bucketize(
            subtree_sums(own_link_chars) / np.maximum(subtree_sums(own_chars), 1),
            0.01,
            0.3,
            0.6,
            0.9,
        )
        return index_features(
            tag,
            body_relation,
            headline_relation,
            relative_prior,
            _cross_features(
                (categories, len(BOILERPLATE_KEYWORDS) + 1),
                _binarize(has_article_keyword),
            ),
            _cross_features(body_relation, headline_relation),
            _cross_features(body_relation, link_density),
            _cross_features(role, body_relation),
            _cross_features(role, headline_relation),
            _cross_features(
                role,
                _binarize(in_article),
                _binarize(subtree_sums(is_article) - is_article),
                _binarize(subtree_sums(is_boilerplate) - is_boilerplate),
            ),
            _cross_features(tag, link_density),
            _cross_features(tag, _binarize(own_chars)),
            _cross_features(text_length, link_density),
            _cross_features(
                text_length,
                _binarize(
                    subtree_sums(np.bincount(self._control_nodes, minlength=len(tags)))
                ),
            ),
            _cross_features(relative_prior, text_length),
            _cross_features(relative_prior, link_density),
            _bucketize(
                self._share_of_best(
                    subtree_sums(prose_score), subtree_sums(prose_score)
                ),
                0.001,
                0.1,
                0.5,
                0.9,
                0.999,
            ),
            *self._block_features(headline_relation),
        )

    def _block_features(
        self, headline_relation: CategoricalFeature
    ) -> list[CategoricalFeature]:
        """Build first-block, wording and repetition features that distinguish comment threads from article sections."""
        subtree_sums = self.forest.subtree_sums
        n_nodes = len(self._nodes)
        block_counts = subtree_sums(self.per_node(1 for _ in self.texts))
        is_boilerplate = [
            len(text) < _SHORT_BLOCK_CHARS
            and bool(_BOILERPLATE_TEXT_PATTERN.search(text.lower()))
            for text in self.texts
        ]
        first_blocks = np.maximum.accumulate(self.block_nodes).searchsorted(
            np.arange(n_nodes)
        )

        def starts_with(block_mask: Sequence[bool]) -> CategoricalFeature:
            return _binarize(np.append(block_mask, False)[first_blocks] * block_counts)

        # Among elements with multiple blocks, count those that share a parent, tag and attributes.
        is_multi_block = (block_counts > 1) & (self.forest.depths > 0)
        repeat_counts = (
            np.fromiter(
                map(
                    Counter(compress(self._nodes, is_multi_block)).__getitem__,
                    self._nodes,
                ),
                np.int64,
            )
            * is_multi_block
        )
        has_repeated_children = _binarize(
            np.bincount(self.forest.parents + 1, repeat_counts > 1, n_nodes + 1)[1:]
        )
        is_heading = np.isin(self._tags[self.block_nodes], _HEADING_TAGS)
        return [
            _cross_features(
                _bucketize(
                    subtree_sums(self.per_node(is_boilerplate))
                    / np.maximum(block_counts, 1),
                    0.01,
                    0.2,
                    0.9,
                ),
                _bucketize(block_counts, 2, 4),
            ),
            _cross_features(
                starts_with(is_boilerplate),
                _bucketize(block_counts, 2, 4),
                headline_relation,
            ),
            _cross_features(
                starts_with(is_heading),
                _bucketize(repeat_counts, 2, 4),
                has_repeated_children,
                headline_relation,
            ),
        ]

    def _share_of_best(
        self, values: np.ndarray, reference_values: np.ndarray
    ) -> np.ndarray:
        """Normalize each value by the maximum of `reference_values` in its page."""
        return values / np.maximum(
            np.maximum.reduceat(reference_values, self.roots)[self.page_of_node], 1e-12
        )

    def _gathered(self, scores: np.ndarray) -> np.ndarray:
        """Move each leaf's score to its parent, then add half of every node's resulting score to its parent."""
        parents = self.forest.parents
        nodes = np.arange(len(scores))
        is_internal_or_root = np.isin(nodes, parents) | (parents < 0)
        totals = np.bincount(
            np.where(is_internal_or_root, nodes, parents), scores, len(nodes)
        )
        return totals + np.bincount(parents + 1, totals / 2, len(nodes) + 1)[1:]

    def _places(self, scores: np.ndarray) -> CategoricalFeature:
        """Encode each node's position relative to the first node in its page with the highest positive score."""
        parents = self.forest.parents
        nodes = np.arange(len(scores))
        reference = np.lexsort((-scores, self.page_of_node))[self.roots][
            self.page_of_node
        ]
        is_reference = nodes == reference
        is_reference_parent = nodes == parents[reference]
        in_parent_subtree = self.forest.path_sums(is_reference_parent) > 0
        conditions = [
            scores[reference] <= 0,
            is_reference,
            is_reference_parent,
            self.forest.subtree_sums(is_reference) > 0,
            parents == reference,
            self.forest.path_sums(is_reference) > 0,
            in_parent_subtree & (nodes < reference),
            in_parent_subtree,
            nodes < reference,
        ]
        return (
            np.select(conditions, range(len(conditions)), len(conditions)),
            len(conditions) + 1,
        )


def _binarize(values: np.ndarray) -> CategoricalFeature:
    return (values > 0).astype(np.int64), 2


def _bucketize(values: np.ndarray, *edges: float) -> CategoricalFeature:
    return np.searchsorted(edges, values, "right"), len(edges) + 1


def _cross_features(*features: CategoricalFeature) -> CategoricalFeature:
    codes, cardinalities = zip(*features)
    return np.ravel_multi_index(codes, cardinalities), int(np.prod(cardinalities))


@lru_cache(maxsize=4096)
def _classify_element_names(attributes: str) -> tuple[int, bool]:
    """Return the first matching BOILERPLATE_KEYWORDS category (1-based, or 0) and whether an article keyword matches."""
    values = parse_attributes(attributes)
    names = _MODIFIER_CLASS_PATTERN.sub(
        "",
        " ".join(values.get(name, "") for name in ("class", "id", "role", "itemprop")),
    )
    words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(names)}
    matches = (
        category
        for category, keywords in enumerate(BOILERPLATE_KEYWORDS.values(), 1)
        if words.intersection(keywords.split())
    )
    return next(matches, 0), bool(words.intersection(ARTICLE_KEYWORDS.split()))
