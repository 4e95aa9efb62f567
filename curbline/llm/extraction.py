"""Extract the main text of web pages using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node's subtree contains main text. Decoding then selects
the highest-scoring set of nodes in which no kept node has a dropped ancestor.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from curbline.llm.arrays import split_batches_by_bytes, packed, unpack_lists
from curbline.llm.boosting import BoostedTrees
from curbline.llm.dom import Forest
from curbline.llm.dom_features import TreeAggregator, decode, compute_node_features

MAX_TRAINING_NODES = 100_000
TREES, TREE_DEPTH = 80, 6
BATCH_BYTES = 512 * 1024


def fit_extractor(
    labelled_pages: DataFrame, max_nodes: int = MAX_TRAINING_NODES
) -> BoostedTrees:
    """Train an extractor on pages with ``html`` and ``main_blocks`` (the text of each main block).

    Pages are parsed on the executors, and the model is fitted on a deterministic sample of at most
    ``max_nodes`` nodes.
    """
    pages = labelled_pages.select("html", "main_blocks", xxhash64("html").alias("seed"))
    nodes = pages.mapInArrow(_label_nodes, "seed long, features binary, label boolean")
    sample = nodes.orderBy(xxhash64("seed"), "label").limit(max_nodes).toArrow()
    if not sample.num_rows:
        raise ValueError("an extractor needs labelled pages to learn from")
    features = unpack_lists(sample["features"], np.float32)[0].reshape(
        sample.num_rows, -1
    )
    return BoostedTrees.fit(features, sample["label"].to_numpy(), TREES, TREE_DEPTH)


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text of each row's ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. Null HTML or HTML without main text yields an empty string. Malformed
    markup is parsed on a best-effort basis, with no length or depth limit. Nodes with zero gain
    are dropped. Duplicate rows are preserved, and empty input returns no rows. An existing
    ``text`` column is overwritten; other columns pass through unchanged, including nulls.
    """

    @arrow_udf("string")
    def main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            chunks = split_batches_by_bytes(
                [pa.record_batch({"html": html})], "html", BATCH_BYTES
            )
            yield pa.concat_arrays(
                [extract_batch_texts(model, chunk["html"]) for chunk in chunks]
            )

    return pages.withColumn("text", main_text("html"))


def extract_batch_texts(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    """Return the main text of each page in a batch."""
    forest = _parse_pages(pages)
    keep_mask = decode(forest.parents, model.margins(compute_node_features(forest)))
    blocks: list[list[str]] = []
    for depth, text, is_kept in zip(
        forest.depths, forest.texts, keep_mask, strict=True
    ):
        if not depth:
            blocks.append([])
        elif text and is_kept:
            blocks[-1].append(text)
    return pa.array(map(" ".join, blocks), pa.string())


def _parse_pages(pages: pa.Array) -> Forest:
    forest = Forest()
    for html in pages.to_pylist():
        forest.add_page(html or "")
    return forest


def _label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html", BATCH_BYTES):
        forest = _parse_pages(batch["html"])
        agg, features = TreeAggregator(forest), compute_node_features(forest)
        main_texts = [
            set(blocks or ()) - {""} for blocks in batch["main_blocks"].to_pylist()
        ]
        is_main = [
            text in main_texts[page]
            for text, page in zip(forest.texts, agg.pages.tolist())
        ]
        index_in_page = agg.nodes - agg.roots[agg.pages]
        row_offsets = features.shape[1] * np.arange(len(features) + 1)
        yield pa.record_batch(
            {
                "seed": batch["seed"].to_numpy()[agg.pages] ^ index_in_page,
                "features": packed(features.ravel(), row_offsets),
                "label": agg.below(np.array(is_main)) > 0,
            }
        )
