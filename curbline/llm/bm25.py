"""BM25 scoring over hashed terms, using corpus-wide statistics and an in-memory inverted index."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    expand_spans,
)
from curbline.llm.word_hashes import SPLIT_ON_PUNCTUATION, hash_words

K1, B = 1.2, 0.75
BUCKETS = 2**17
BATCH_BYTES = 512 * 1024

_TERM_BITS = 40
_BYTES_PER_ROW = 256
_COUNTS = ("frequency", "bytes", "docs", "words")


@dataclass(frozen=True)
class Terms:
    """The 40-bit word hashes of a batch of documents, with per-document offsets."""

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Terms":
        """Split the texts on whitespace and ASCII punctuation and hash each word."""
        hashes, offsets = hash_words(texts, SPLIT_ON_PUNCTUATION)
        return cls((hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64), offsets)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document indices, terms and term frequencies, sorted by document and term."""
        keys = np.sort(parent_indices(self.offsets) << _TERM_BITS | self.words)
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        return keys >> _TERM_BITS, keys & (2**_TERM_BITS - 1), np.diff(runs)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide counts, using ``BUCKETS`` hash buckets regardless of corpus size."""

    documents: int
    mean_words: float
    frequency: np.ndarray
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "CorpusStatistics":
        """Compute document frequencies and corpus size in a single scan."""
        schema = ", ".join(f"{name} long" for name in ("bucket", *_COUNTS))
        partial_df = docs.select("text").mapInArrow(_count_terms, schema)
        totals_df = partial_df.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )
        table = totals_df.toArrow()
        counts = np.zeros((len(_COUNTS), BUCKETS), np.int64)
        counts[:, table["bucket"].to_numpy()] = [
            table[name].to_numpy() for name in _COUNTS
        ]
        total_bytes, num_docs, num_words = counts[1:].sum(axis=1).tolist()
        return cls(
            num_docs, max(num_words, 1) / max(num_docs, 1), counts[0], total_bytes
        )

    def term_weights(self) -> np.ndarray:
        """Return each bucket's inverse document frequency (IDF), which is always positive."""
        # Hash collisions can push a bucket's frequency above the total document count.
        doc_freq = np.minimum(self.frequency, self.documents)
        return np.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5)).astype(
            np.float32
        )


def compute_impacts(
    idf: np.ndarray, term_freqs: np.ndarray, length_ratios: np.ndarray
) -> np.ndarray:
    """Compute each posting's contribution to the BM25 score.

    ``length_ratios`` holds each posting's document length in words, divided by the corpus mean.
    """
    return idf * term_freqs * (K1 + 1) / (term_freqs + K1 * (1 - B + B * length_ratios))


class InvertedIndex:
    """Posting lists for a set of documents that also serve as the queries."""

    def __init__(self, terms: Terms, term_weights: np.ndarray, mean_words: float):
        lengths = np.diff(terms.offsets)
        docs, words, term_freqs = terms.postings()
        idf = term_weights[words & (BUCKETS - 1)]
        impacts = compute_impacts(idf, term_freqs, lengths[docs] / mean_words)
        del idf, term_freqs
        term_order = np.argsort(words)
        list_offsets = run_offsets(words[term_order])
        self._docs = docs[term_order]
        self._impacts = impacts[term_order]
        del words, impacts

        list_ids = np.empty(len(docs), np.int64)
        list_ids[term_order] = parent_indices(list_offsets)
        del term_order
        list_sizes = np.diff(list_offsets)[list_ids]
        is_shared = list_sizes > 1
        self._starts = list_offsets[list_ids[is_shared]]
        self._sizes = list_sizes[is_shared]
        self._queries = lengths_to_offsets(
            np.bincount(docs[is_shared], minlength=len(lengths))
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Return every other document's BM25 score, using all of ``query_doc`` as the query."""
        query = slice(self._queries[query_doc], self._queries[query_doc + 1])
        hits = expand_spans(self._starts[query], self._sizes[query])
        doc_scores = np.bincount(
            self._docs[hits], self._impacts[hits], len(self._queries) - 1
        )
        return doc_scores.astype(np.float64, copy=False)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(_COUNTS), BUCKETS), np.int64)
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        terms = Terms.of(batch["text"])
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        np.add.at(counts[0], terms.postings()[1] & (BUCKETS - 1), 1)
        # Store the byte, document and word totals in bucket 0.
        counts[1:, 0] += (sizes + _BYTES_PER_ROW).sum(), len(sizes), len(terms.words)
    used_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        [used_buckets, *counts[:, used_buckets]], names=["bucket", *_COUNTS]
    )
