"""Vectorised feature extraction for DOM nodes, and decoding of node scores into a keep mask."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.dom import CONTENT_BIT, HINT_BITS, HINTS, KINDS, Forest

_KIND_IDS = {name: kind_id for kind_id, name in enumerate(KINDS)}


class TreeAggregator:
    """Aggregations over a forest. Subtrees are contiguous, so each aggregation takes one pass."""

    def __init__(self, forest: Forest):
        self.parents, self.ends = (
            np.array(x, np.int64) for x in (forest.parents, forest.ends)
        )
        self.nodes = np.arange(len(self.parents))
        self.is_root = self.parents == self.nodes
        self.pages = np.cumsum(self.is_root) - 1
        self.roots = np.flatnonzero(self.is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums_by_end = np.bincount(self.ends, values, len(values) + 1)[:-1]
        return np.cumsum(values - sums_by_end)

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's children."""
        return np.bincount(self.parents, values * ~self.is_root, len(values))

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots][self.pages]

    def page_most(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value in each node's page."""
        return np.maximum.reduceat(values, self.roots)[self.pages]


def compute_node_features(forest: Forest) -> np.ndarray:
    """Return one feature row per node: kind, depth, hints, text density and sibling statistics."""
    agg = TreeAggregator(forest)
    parents = agg.parents
    ones = np.ones_like(agg.nodes)
    kinds = np.array(forest.kinds, np.int64)
    hints = np.array(forest.hints, np.int64)
    texts = pa.array(forest.texts, pa.large_string())
    node_chars = pc.utf8_length(texts).to_numpy()
    chars = agg.below(node_chars)
    link_chars = agg.below(np.array(forest.link_chars, np.int64))
    periods = agg.below(pc.count_substring(texts, ".").to_numpy())
    non_link_chars = chars - link_chars
    page_chars = agg.page_most(chars)

    is_title = kinds == _KIND_IDS["title"]
    is_content = hints == CONTENT_BIT
    is_non_content = hints > CONTENT_BIT
    titles = agg.below(is_title)
    content_count = agg.below(is_content)
    # A hint on an article's wrapper, such as "sidebar-left", is a weak signal for its contents.
    # Teasers and replies also have content hints, but start with a link rather than plain text.
    first_text = np.searchsorted(
        np.cumsum(node_chars), np.cumsum(node_chars) - node_chars, "right"
    )
    starts_with_link = np.append(link_chars >= chars, False)[first_text]
    candidates = agg.below(is_content & ~starts_with_link)
    is_boilerplate = (
        is_non_content
        & (titles == 0)
        & (2 * non_link_chars * (candidates > 0) < page_chars)
    )
    is_boilerplate |= (hints & HINT_BITS["comments"] > 0) & (
        candidates < agg.page_most(candidates)
    )
    boilerplate_depth = agg.above(is_boilerplate)
    is_prose = np.isin(kinds, [_KIND_IDS["text"], _KIND_IDS["paragraph"]]) & (
        boilerplate_depth == 0
    )
    prose_chars = agg.children(non_link_chars * is_prose) * (
        kinds != _KIND_IDS["paragraph"]
    )
    is_densest = (prose_chars == agg.page_most(prose_chars)) & (prose_chars > 0)
    content_depth = agg.above(is_content)
    article_depth = agg.above(kinds == _KIND_IDS["article"])

    structure_features = [
        *(kinds == kind for kind in _KIND_IDS.values()),
        kinds[parents],
        np.array(forest.depths),
    ]
    hint_features = [
        *(agg.above(hints >> bit & 1) for bit in range(1, len(HINTS))),
        is_content,
        is_non_content,
        boilerplate_depth,
        agg.above(is_non_content),
        # A hint is less informative if it covers the whole page or lies outside an article.
        agg.above(is_non_content & (chars < page_chars)),
        agg.above(is_non_content & (content_depth > 0)),
        content_depth,
        agg.page_most(content_depth * (boilerplate_depth == 0)) - content_depth,
        article_depth,
        content_count,
        agg.above(is_content & starts_with_link),
        agg.above(is_non_content & (titles == 0)) * (agg.page_most(titles) > 0),
        agg.page_most(article_depth * (boilerplate_depth == 0)) - article_depth,
    ]
    density_features = [
        chars,
        _safe_ratio(chars, agg.below(ones)),
        _safe_ratio(link_chars, chars),
        _safe_ratio(periods, chars),
        _safe_ratio(chars, page_chars),
        _safe_ratio(agg.earlier(node_chars), page_chars),
        _safe_ratio(agg.below(node_chars * (boilerplate_depth == 0)), chars),
        agg.above(is_densest),
        agg.below(is_densest),
        agg.earlier(is_densest),
        titles,
        agg.earlier(is_title),
        agg.above(agg.children(is_title)),
    ]
    sibling_features = [
        agg.children(ones)[parents],
        agg.children(is_prose)[parents],
        _safe_ratio(chars, chars[parents]),
        _safe_ratio(chars, agg.children(ones))[parents],
        _safe_ratio(link_chars, chars)[parents],
        _safe_ratio(link_chars, chars)[parents[parents]],
        _safe_ratio(prose_chars, agg.page_most(prose_chars))[parents],
    ]
    return np.stack(
        [*structure_features, *hint_features, *density_features, *sibling_features],
        axis=1,
        dtype=np.float32,
    )


def decode(parents: list[int], margins: np.ndarray) -> list[bool]:
    """Return the keep mask that maximises total log-odds while keeping every kept node's parent.

    A bottom-up pass computes each node's gain as its margin plus its children's positive gains.
    A top-down pass then keeps a node if its gain is positive and its parent is kept. A low-scoring
    wrapper is thus kept if it contains a high-scoring article, while an obvious ad is dropped
    together with its text.
    """
    gains = margins.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[node] and keep_mask[parent]
    return keep_mask


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
