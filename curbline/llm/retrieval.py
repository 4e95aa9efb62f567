"""Exact top-k BM25 search over a sharded corpus index.

A batch of seeds (query documents) is broadcast to every shard, which scores all its unused
documents and returns its top candidates per seed. Spark merges the candidates and truncates them
where a shard could have omitted a better one, so each result is an exact prefix of the seed's
global ranking.

Each task returns little more than its proportional share of a page, however many shards it reads,
and reports the best rank it withheld. If that rank belongs on a page, the search is retried
without the per-task limit.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    sort_array,
)

from curbline.llm.arrays import (
    deflated,
    deflated_steps,
    inflated,
    inflated_steps,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    packed,
    release_memory,
    run_offsets,
    expand_spans,
    segment_sums,
    unpack_lists,
)
from curbline.llm.bm25 import (
    BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    Terms,
    compute_impacts,
)
from curbline.llm.seed_groups import SeedGroups
from curbline.llm.sharing import PortableBroadcast
from curbline.session import preferring
from curbline.storage.workspace import materialize

INDEX_COLUMNS = {"vocabulary": "<i8", "codes": "<i4", "counts": "<i4", "offsets": "<i8"}
# Maximum neighbours returned per seed in one search. Fetching more takes another search.
PAGE_SIZE = 512
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ASCENDING_COLUMNS = ("vocabulary", "codes", "offsets")
_DOCS_AT_ONCE = 256
_LIST_WIDTH = 8
_SEED_BITS = 16
# Initial margin, in standard deviations, by which a task may exceed its share of a page.
_SLACK = 4.5
_NO_RANK = np.iinfo(np.int64).min
_MAX_DOC_NUMBER = 2**32 - 1


@dataclass(frozen=True)
class ShardIndex:
    """Each document's distinct terms, as ``codes`` into a sorted ``vocabulary``, with counts."""

    vocabulary: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, terms: Terms) -> "ShardIndex":
        """Build an index from tokenized documents."""
        doc_indices, term_ids, counts = terms.postings()
        offsets = np.searchsorted(doc_indices, np.arange(len(terms.offsets)))
        return cls(*np.unique(term_ids, return_inverse=True), counts, offsets)

    def row(self) -> dict[str, bytes]:
        """Serialize the index to compressed binary values for ``INDEX_COLUMNS``."""
        row = {}
        for column, dtype in INDEX_COLUMNS.items():
            compress = deflated_steps if column in _ASCENDING_COLUMNS else deflated
            row[column] = compress(getattr(self, column).astype(dtype))
        return row

    def postings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term codes, counts and offsets for the given rows."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = expand_spans(self.offsets[rows], sizes)
        return self.codes[indices], self.counts[indices], lengths_to_offsets(sizes)

    def narrowed(self, rows: np.ndarray) -> "ShardIndex":
        """Return an index containing only the given rows."""
        codes, counts, offsets = self.postings(rows)
        term_mask = np.zeros(len(self.vocabulary), bool)
        term_mask[codes] = True
        return ShardIndex(
            self.vocabulary[term_mask],
            lengths_to_offsets(term_mask)[codes],
            counts,
            offsets,
        )


class CorpusIndex:
    """An index table with one row per ``shard``, plus each shard's sorted ``doc_numbers``."""

    def __init__(
        self,
        shards_df: DataFrame,
        doc_numbers: PortableBroadcast[dict[int, np.ndarray]],
        corpus_stats: CorpusStatistics,
        slack: float = _SLACK,
    ):
        self._spark = shards_df.sparkSession
        self._numbers = doc_numbers
        self._corpus = corpus_stats
        self._slack = slack
        num_tasks = self._spark.sparkContext.defaultParallelism
        self._shards = shards_df.select("shard", *INDEX_COLUMNS).coalesce(num_tasks)

    def narrowed(self, docs: np.ndarray) -> "CorpusIndex":
        """Materialize an index of only ``docs``, so that its searches scan no other documents."""
        doc_numbers = self._numbers

        def filter_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard in _read_shards(batches):
                row = shard.narrowed(
                    np.flatnonzero(np.isin(doc_numbers.value[shard_id], docs))
                ).row()
                columns = {column: [value] for column, value in row.items()}
                yield pa.record_batch(
                    {"shard": pa.array([shard_id], pa.int32())} | columns
                )

        shards_df = materialize(
            self._shards.mapInArrow(filter_shards, self._shards.schema)
        )
        filtered_numbers = {
            shard_id: numbers[np.isin(numbers, docs)]
            for shard_id, numbers in doc_numbers.value.items()
        }
        return CorpusIndex(
            shards_df,
            PortableBroadcast(self._spark, filtered_numbers),
            self._corpus,
            self._slack,
        )

    def terms(self, docs: np.ndarray) -> Terms:
        """Fetch the terms for the given distinct document numbers, preserving their order."""
        doc_numbers = self._numbers

        def fetch_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, shard in _read_shards(batches):
                shard_docs = doc_numbers.value[shard_id]
                rows = np.flatnonzero(np.isin(shard_docs, docs))
                codes, counts, offsets = shard.postings(rows)
                words = packed(
                    shard.vocabulary[codes].repeat(counts),
                    lengths_to_offsets(counts)[offsets],
                )
                yield pa.record_batch({"doc": shard_docs[rows], "words": words})

        terms_table = self._shards.mapInArrow(
            fetch_terms, "doc long, words binary"
        ).toArrow()
        order = np.argsort(terms_table["doc"].to_numpy())[
            np.searchsorted(np.sort(docs), docs)
        ]
        return Terms(*unpack_lists(terms_table["words"].take(order), np.int64))

    def gathered(self, docs: np.ndarray) -> InvertedIndex:
        """Collect a small set of documents from across the shards into a local inverted index."""
        return InvertedIndex(
            self.terms(docs), self._corpus.term_weights(), self._corpus.mean_words
        )

    def search(
        self, seeds: np.ndarray, unused_mask: np.ndarray, demoted_ranges: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each seed's top unused documents in rank order, with a mask of the demoted ones.

        Each row of ``demoted_ranges`` holds an index into ``seeds`` and the start and end of the
        document numbers to rank last for that seed. Ties go to the lowest document number.
        """
        top_k = PAGE_SIZE // len(self._numbers.value) + 8
        query = _QueryIndex(
            self._seed_words(seeds),
            len(seeds),
            self._corpus,
            unused_mask,
            demoted_ranges,
            top_k,
        )
        query_broadcast = PortableBroadcast(self._spark, query)
        del query
        release_memory()
        pages = self._pages(query_broadcast, self._slack)
        if pages["has_gap"].to_numpy().any():
            # Duplicate rows skew results towards one task, and later searches will see that too.
            self._slack *= 1.25
            pages = self._pages(query_broadcast, slack=PAGE_SIZE)
        query_broadcast.destroy()
        for row in np.argsort(pages["seed"].to_numpy()).tolist():
            ranks = pages["ranks"][row].values.to_numpy()
            yield _MAX_DOC_NUMBER - (ranks & _MAX_DOC_NUMBER), ranks < 0

    def _pages(self, query: "Shared[_Query]", slack: float) -> pa.Table:
        """Merge each seed's ``ranks`` and flag pages missing a rank that a task withheld."""
        doc_numbers = self._numbers
        candidates_df = self._shards.mapInArrow(
            lambda batches: query.value.answer(
                _read_shards(batches), doc_numbers.value, slack
            ),
            "seed long, floor long, withheld long, ranks array<long>",
        )
        merged_df = candidates_df.groupBy("seed").agg(
            F.max("floor").alias("floor"),
            F.max("withheld").alias("withheld"),
            flatten(collect_list("ranks")).alias("ranks"),
        )
        exact_ranks = sort_array(
            F.filter("ranks", lambda rank: rank >= col("floor")), asc=False
        )
        pages_df = merged_df.withColumn("ranks", F.slice(exact_ranks, 1, PAGE_SIZE))
        cutoff = coalesce(get("ranks", PAGE_SIZE - 1), "floor")
        has_gap = coalesce(col("withheld") >= cutoff, lit(False))
        # Without cleanup, every search's shuffle files stay on disk until garbage collection.
        with preferring(self._spark, SHUFFLE_CLEANUP_CONF, "true"):
            return pages_df.select("seed", "ranks", has_gap.alias("has_gap")).toArrow()

    def _seed_words(self, seeds: np.ndarray) -> np.ndarray:
        """Return each seed's distinct terms, unordered, with the seed index in the low bits."""
        doc_numbers = self._numbers

        def fetch_seed_terms(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, shard in _read_shards(batches):
                _, rows, seed_indices = np.intersect1d(
                    doc_numbers.value[shard_id], seeds, return_indices=True
                )
                codes, _, offsets = shard.postings(rows)
                words = (
                    shard.vocabulary[codes] << _SEED_BITS
                    | seed_indices[parent_indices(offsets)]
                )
                yield pa.record_batch({"words": [words.tobytes()]})

        shard_words = self._shards.mapInArrow(
            fetch_seed_terms, "words binary"
        ).toArrow()["words"]
        return np.concatenate(
            [np.frombuffer(words.as_buffer(), np.int64) for words in shard_words]
        )


@dataclass(frozen=True)
class _Block:
    """A binary incidence ``matrix`` for a slice of ``words`` and a slice of ``seeds``."""

    words: slice
    seeds: slice
    matrix: np.ndarray


class _QueryIndex:
    """An inverted index from terms to seeds, used to rank documents.

    A rank is a sort key: the score's bits followed by the inverted document number.

    Posting lists are padded to whole fixed-width table rows, which are faster to copy than single
    entries. The padding refers to a sentinel seed whose scores are ignored. Seeds are numbered in
    group order. The vocabulary's posting lists come first, followed by the residual lists of seeds
    not covered by a group's matrix.
    """

    def __init__(
        self,
        words: np.ndarray,
        num_seeds: int,
        corpus_stats: CorpusStatistics,
        unused_mask: np.ndarray,
        demoted_ranges: np.ndarray,
        top_k: int,
    ):
        self._weights = corpus_stats.term_weights()
        self._mean_words = corpus_stats.mean_words
        self._unused = unused_mask
        self._depth = top_k
        self._count = num_seeds
        words.sort()
        seeds = words.astype(np.uint16)
        words >>= _SEED_BITS
        posting_offsets = run_offsets(words)
        # The last entry is a sentinel for terms that appear in no seed.
        self._vocabulary = np.append(
            words[posting_offsets[:-1]], np.iinfo(np.int64).max
        )
        doc_fractions = (
            corpus_stats.frequency[self._vocabulary & (BUCKETS - 1)]
            / corpus_stats.documents
        )
        self._dense = SeedGroups.of(seeds, posting_offsets, doc_fractions, num_seeds)
        self._order = np.argsort(self._dense.groups, kind="stable")
        positions = np.argsort(self._order).astype(np.uint16)
        self._shunned = np.column_stack(
            [positions[demoted_ranges[:, 0]], demoted_ranges[:, 1:]]
        )

        residual_lists = self._dense.outsiders(seeds, posting_offsets)
        sizes = np.append(np.diff(posting_offsets), [0, *map(len, residual_lists)])
        seeds = positions[np.concatenate([seeds, *residual_lists])]
        self._lines = lengths_to_offsets(-(-sizes // _LIST_WIDTH)).astype(np.int32)
        row_lengths = np.full(self._lines[-1], _LIST_WIDTH, np.uint8)
        row_lengths[self._lines[1:][sizes > 0] - 1] = (
            sizes[sizes > 0] - 1
        ) % _LIST_WIDTH + 1
        self._table = np.full((len(row_lengths), _LIST_WIDTH), np.uint16(self._count))
        self._table[np.arange(_LIST_WIDTH, dtype=np.uint8) < row_lengths[:, None]] = (
            seeds
        )

    def answer(
        self,
        shards: Iterable[tuple[int, ShardIndex]],
        doc_numbers: dict[int, np.ndarray],
        slack: float = _SLACK,
    ) -> Iterator[pa.RecordBatch]:
        """Yield each seed's threshold (``floor``) and all ranks in these shards that meet it.

        Ranks beyond the shards' share of a page are dropped; ``withheld`` is the best of those.
        """
        blocks = [self._block(words, seeds) for words, seeds in self._dense.blocks()]
        dense_indices = np.full(len(self._vocabulary), -1, np.int32)
        dense_indices[self._dense.words] = np.arange(len(self._dense.words))
        thresholds = np.full(self._count, _NO_RANK)
        candidates, num_scored = [], 0
        for shard_id, shard in shards:
            num_scored += np.count_nonzero(self._unused[doc_numbers[shard_id]])
            top_ranks = np.full((self._count, self._depth), _NO_RANK)
            for docs, scores in self._scores(
                shard, doc_numbers[shard_id], blocks, dense_indices
            ):
                _update_top_ranks(
                    top_ranks, *self._ranks_above(thresholds, scores, docs)
                )
                thresholds = np.maximum(thresholds, top_ranks[:, 0])
            candidates.append(top_ranks)
            if len(candidates) * self._depth > PAGE_SIZE // 2:
                candidates = [_sort_and_prune_ranks(np.hstack(candidates), thresholds)]
        ranks = _sort_and_prune_ranks(
            np.hstack([*candidates, np.full((self._count, 1), _NO_RANK)]), thresholds
        )
        fraction = num_scored / max(np.count_nonzero(self._unused), 1)
        limit = math.ceil(
            PAGE_SIZE * fraction
            + slack * (math.sqrt(PAGE_SIZE * fraction * (1 - fraction)) + 1)
        )
        overflow, ranks = np.hsplit(ranks, [max(ranks.shape[1] - limit, 0)])
        max_withheld = overflow.max(axis=1, initial=_NO_RANK, keepdims=True)
        meets_threshold = _meets_rank_threshold(ranks, thresholds)
        yield pa.record_batch(
            {
                "seed": self._order,
                "floor": thresholds,
                "withheld": pa.array(
                    max_withheld[:, 0],
                    mask=~_meets_rank_threshold(max_withheld, thresholds)[:, 0],
                ),
                "ranks": to_list_array(
                    ranks[meets_threshold],
                    lengths_to_offsets(meets_threshold.sum(axis=1)),
                ),
            }
        )

    def _block(self, words: slice, seeds: slice) -> _Block:
        block_terms = self._dense.words[words]
        seed_mask = np.zeros(self._count + 1, bool)
        matrix = np.empty((len(block_terms), len(seed_mask[seeds])), np.float32)
        for row, term in zip(matrix, block_terms):
            seed_mask[:] = False
            seed_mask[self._table[self._lines[term] : self._lines[term + 1]]] = True
            row[:] = seed_mask[seeds]
        return _Block(words, seeds, matrix)

    def _scores(
        self,
        shard: ShardIndex,
        doc_numbers: np.ndarray,
        blocks: list[_Block],
        dense_indices: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of unused document numbers, with one row of seed scores per document.

        Each document is multiplied by the global matrix and at most one group matrix. Posting
        lists supply the contributions that those two do not cover.
        """
        vocab_indices = np.searchsorted(self._vocabulary, shard.vocabulary)
        vocab_indices[self._vocabulary[vocab_indices] != shard.vocabulary] = (
            len(self._vocabulary) - 1
        )
        dense_indices = dense_indices[vocab_indices]
        # An unpickled array has its own copy of the dtype, which makes np.add.at many times slower.
        weights = self._weights[shard.vocabulary & (BUCKETS - 1)].astype(np.float32)
        unused_mask = self._unused[doc_numbers]
        block_ids = self._homes(shard, dense_indices)
        posting_bounds = self._lines[[vocab_indices, vocab_indices + 1]]

        for block_id in np.unique(block_ids[unused_mask]).tolist():
            global_block, *group_blocks = active_blocks = [
                blocks[i] for i in sorted({0, block_id})
            ]
            columns, starts, sizes = self._routes(
                active_blocks, dense_indices, posting_bounds
            )
            global_width = len(global_block.matrix)
            group_rows = np.flatnonzero(unused_mask & (block_ids == block_id))
            for rows in np.array_split(
                group_rows, -(-len(group_rows) // _DOCS_AT_ONCE)
            ):
                codes, counts, offsets = shard.postings(rows)
                doc_indices = parent_indices(offsets)
                codes = codes.astype(np.intp)
                length_ratios = (
                    segment_sums(counts, offsets) / self._mean_words
                ).astype(np.float32)
                impacts = compute_impacts(
                    weights[codes],
                    counts.astype(np.float32),
                    length_ratios[doc_indices],
                )
                # The last column is scratch space for terms scored only through posting lists.
                shape = len(rows), sum(len(block.matrix) for block in active_blocks) + 1
                dense_impacts = np.zeros(shape, np.float32)
                dense_impacts[doc_indices, columns[codes]] = impacts
                scores = dense_impacts[:, :global_width] @ global_block.matrix
                for block in group_blocks:
                    scores[:, block.seeds] += (
                        dense_impacts[:, global_width:-1] @ block.matrix
                    )
                self._add_lists(scores, offsets, starts[codes], sizes[codes], impacts)
                yield doc_numbers[rows], scores[:, :-1]

    def _homes(self, shard: ShardIndex, dense_indices: np.ndarray) -> np.ndarray:
        """Return the group whose matrix saves the most work for each document, or 0 if none."""
        dense_indices = dense_indices.take(shard.codes)
        dense_postings = np.flatnonzero(dense_indices >= 0)
        doc_indices = parent_indices(np.searchsorted(dense_postings, shard.offsets))
        dense_indices = dense_indices[dense_postings].astype(np.intp)
        num_docs = len(shard.offsets) - 1
        num_groups = len(self._dense.costs)
        flat_indices = doc_indices * num_groups + self._dense.homes[dense_indices]
        savings = np.bincount(
            flat_indices, self._dense.savings[dense_indices], num_docs * num_groups
        )
        return (savings.reshape(num_docs, num_groups) - self._dense.costs).argmax(
            axis=1
        )

    def _routes(
        self,
        blocks: list[_Block],
        dense_indices: np.ndarray,
        posting_bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each term's column in ``blocks`` (or -1) and its remaining postings' row span."""
        columns = np.full(len(dense_indices), -1, np.int32)
        bounds = posting_bounds.copy()
        column_offset = 0
        dense_terms = np.flatnonzero(dense_indices >= 0)
        for block in blocks:
            block_terms = dense_terms[
                (dense_indices[dense_terms] >= block.words.start)
                & (dense_indices[dense_terms] < block.words.stop)
            ]
            columns[block_terms] = (
                dense_indices[block_terms] - block.words.start + column_offset
            )
            residual_indices = len(self._vocabulary) + dense_indices[block_terms]
            bounds[:, block_terms] = self._lines[
                [residual_indices, residual_indices + 1]
            ]
            column_offset += len(block.matrix)
        return columns, bounds[0], bounds[1] - bounds[0]

    def _add_lists(
        self,
        scores: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        """Add posting-list impacts to ``scores``, one document at a time for CPU cache locality."""
        row_offsets = lengths_to_offsets(sizes)
        sizes = sizes.astype(np.intp)
        shifts = starts - row_offsets[:-1]
        entry_counts = sizes * _LIST_WIDTH
        bounds = zip(
            pairwise(offsets.tolist()), pairwise(row_offsets[offsets].tolist())
        )
        for doc_scores, ((start, end), span) in zip(scores, bounds):
            table_rows = shifts[start:end].repeat(sizes[start:end]) + np.arange(*span)
            seeds = self._table.take(table_rows, axis=0).ravel().astype(np.intp)
            np.add.at(
                doc_scores, seeds, impacts[start:end].repeat(entry_counts[start:end])
            )

    def _ranks_above(
        self, thresholds: np.ndarray, scores: np.ndarray, docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return seeds with top-k candidates above their threshold, and padded rows of ranks."""
        starts, ends = np.searchsorted(docs, self._shunned[:, 1:]).T
        scores[
            expand_spans(starts, ends - starts),
            np.repeat(self._shunned[:, 0], ends - starts),
        ] = -1
        score_bits = scores.view(np.int32)
        is_candidate = score_bits >= (thresholds >> 32).astype(np.int32)
        if np.count_nonzero(is_candidate) > 2 * self._depth * self._count:
            is_candidate &= (
                score_bits
                >= np.partition(score_bits, -self._depth, axis=0)[-self._depth]
            )
        rows, seeds = np.divmod(
            np.flatnonzero(is_candidate).astype(np.int32), self._count
        )
        ranks = (
            score_bits[rows, seeds].astype(np.int64) << 32
            | _MAX_DOC_NUMBER - docs[rows]
        )
        above_threshold = ranks > thresholds[seeds]
        seeds = seeds[above_threshold].astype(np.uint16)
        ranks = ranks[above_threshold]
        sizes = np.bincount(seeds, minlength=self._count)
        matched_seeds = np.flatnonzero(sizes)
        is_rank = np.arange(sizes.max()) < sizes[matched_seeds, None]
        padded_ranks = np.full(is_rank.shape, _NO_RANK)
        padded_ranks[is_rank] = ranks[np.argsort(seeds, kind="stable")]
        return matched_seeds, padded_ranks


def _update_top_ranks(
    top_ranks: np.ndarray, seeds: np.ndarray, ranks: np.ndarray
) -> None:
    """Merge ``ranks`` into the seeds' ascending rows of ``top_ranks``, keeping the highest."""
    merged = np.hstack([top_ranks[seeds], ranks])
    merged.sort()
    top_ranks[seeds] = merged[:, -top_ranks.shape[1] :]


def _meets_rank_threshold(ranks: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return ranks >= np.maximum(thresholds, _NO_RANK + 1)[:, None]


def _sort_and_prune_ranks(ranks: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Sort each row in place and drop columns that cannot appear on any seed's page."""
    ranks.sort()
    width = min(_meets_rank_threshold(ranks, thresholds).sum(axis=1).max(), PAGE_SIZE)
    return ranks[:, ranks.shape[1] - width :].copy()


def _read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, ShardIndex]]:
    for batch in batches:
        for row, shard_id in enumerate(batch["shard"].to_pylist()):
            arrays = {}
            for column, dtype in INDEX_COLUMNS.items():
                decompress = (
                    inflated_steps if column in _ASCENDING_COLUMNS else inflated
                )
                arrays[column] = decompress(batch[column][row], dtype)
            yield shard_id, ShardIndex(**arrays)
        release_memory()
