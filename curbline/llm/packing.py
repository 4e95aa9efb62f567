"""Pack related documents into the same training sequence using lexical retrieval.

Each sequence starts with a seed document and is filled with its top unused BM25 neighbours. The
neighbour that overflows is split, and its remainder seeds the next sequence of the same chain.
Many chains are built together, so one pass over the index shards serves a block of seeds. Once
all documents are assigned, the contents of incomplete sequences are repacked in the same way, so
only the final sequence needs padding.

Every seed is scored against every unused document, so the cost is quadratic in the corpus size.
The order is planned on the driver, using a small amount of metadata per document and the terms of
one block at a time.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from curbline.llm.arrays import (
    deflated,
    inflated,
    lengths_to_offsets,
    packed,
    release_memory,
    expand_spans,
)
from curbline.llm.bm25 import CorpusStatistics, InvertedIndex, Terms
from curbline.llm.retrieval import (
    SHUFFLE_CLEANUP_CONF,
    INDEX_COLUMNS,
    CorpusIndex,
    ShardIndex,
)
from curbline.llm.sharing import PortableBroadcast
from curbline.llm.tokens import WordEncoder
from curbline.llm.words import null_to_empty
from curbline.operators.frames import union_all
from curbline.session import preferring, small_arrow_batches
from curbline.storage.workspace import materialize, scratch_scope

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
SHARD_BYTES = 4 * 1024 * 1024

_SEQUENCES_PER_CHAIN = 2**32
# Fewer chains need more passes over the index, while more chains leave more to repack.
_MOST_CHAINS, _LEAST_SEQUENCES = 4096, 16
_TOKENS_PER_ROW = 64
# A search needs only the distinct terms of its seeds, so it can hold several blocks of seeds.
_BLOCKS_PER_SEARCH = 4
# Each indexing pass scans the input, so it should be large enough to keep every core busy.
_MOST_INSTALMENTS, _LEAST_SHARDS_PER_CORE = 3, 2
_SHARD_SCHEMA = (
    "shard int, doc_ids array<long>, lengths array<long>, token_ids binary, "
    + ", ".join(f"{name} binary" for name in INDEX_COLUMNS)
)
_PIECE_SCHEMA = (
    "doc_id long, copy long, doc_tokens long, start long, length long, sequence_id long, "
    "offset long, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_of_document: int = END_OF_DOCUMENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_of_document`` and pack the tokens into sequences.

    Each output row is a piece of a document with ``doc_tokens`` tokens. It holds ``length`` tokens
    from ``start`` as little-endian 32-bit ``token_ids``, placed at ``offset`` in ``sequence_id``.

    A null or empty text yields only the end token. Rows with the same ``doc_id``, including null,
    are all packed and numbered by ``copy``, and share a sequence only when nothing else is left.
    Ties are broken by lowest id, so the output is deterministic. A very long text spans many
    sequences, empty input returns no rows, and other columns are ignored.

    ``shard_bytes`` sets the size of shards and seed blocks, and does not limit the search scope.
    ``docs`` is read up to four times and must return the same rows each time.
    """
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    with small_arrow_batches(spark):
        corpus_stats = CorpusStatistics.of(texts)
    if not corpus_stats.documents:
        return spark.createDataFrame([], _PIECE_SCHEMA)
    encoder = WordEncoder.shared(spark, tokenizer_path)
    shards = _store_shards(
        texts, corpus_stats.total_bytes // shard_bytes + 1, encoder, end_of_document
    )

    indices_by_shard, lengths, id_codes = _number_documents(shards)
    doc_indices = PortableBroadcast(spark, indices_by_shard)
    index = CorpusIndex(shards, doc_indices, corpus_stats)
    planner = _PackingPlanner(
        index, lengths, id_codes, sequence_tokens, block_tokens=shard_bytes
    )
    with small_arrow_batches(spark):
        layout = PortableBroadcast(spark, planner.lay_out())
    release_memory()
    return shards.drop(*INDEX_COLUMNS).mapInArrow(
        lambda batches: layout.value.cut(batches, doc_indices.value), _PIECE_SCHEMA
    )


def plan_packing_order(
    index: InvertedIndex, lengths: list[int], id_codes: np.ndarray, capacity: int
) -> list[int]:
    """Return the order in which to concatenate documents before splitting every ``capacity`` tokens.

    Documents with equal ``id_codes`` are duplicates, and are packed together only as a last resort.
    """
    used_penalty = np.zeros(len(lengths))
    has_duplicates = (np.bincount(id_codes)[id_codes] > 1).tolist()
    order, filled, scores = [], 0, used_penalty
    for _ in lengths:
        doc = int(scores.argmax())
        order.append(doc)
        used_penalty[doc] = scores[doc] = -np.inf
        starts_sequence = not filled or filled + lengths[doc] > capacity
        filled = (filled + lengths[doc]) % capacity
        if starts_sequence:
            scores = index.scores(doc) + used_penalty
        if has_duplicates[doc]:
            np.minimum(scores, -1, out=scores, where=id_codes == id_codes[doc])
    return order


def _store_shards(
    texts: DataFrame,
    num_shards: int,
    encoder: PortableBroadcast[WordEncoder],
    end_of_document: int,
) -> DataFrame:
    """Index and materialize the shards in passes, keeping only one pass's shuffle files on disk."""
    spark = texts.sparkSession
    sharded = texts.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), num_shards).cast("int")
    )
    cores = spark.sparkContext.defaultParallelism
    num_passes = min(
        max(num_shards // (_LEAST_SHARDS_PER_CORE * cores), 1), _MOST_INSTALMENTS
    )
    # Write the same number of files per core so that search tasks finish together.
    tasks_per_core = -(
        -int(spark.conf.get("spark.sql.shuffle.partitions")) // (num_passes * cores)
    )
    num_partitions = tasks_per_core * cores
    shard_dfs = []
    for start, end in pairwise(
        num_shards * i // num_passes for i in range(num_passes + 1)
    ):
        # Shards are evenly sized, so partition them round-robin rather than by hash.
        partitioned = sharded.filter(
            col("shard").between(start, end - 1)
        ).repartitionById(num_partitions, "shard")
        shards = partitioned.groupBy("shard").applyInArrow(
            lambda shard: _index_shard(shard, encoder.value, end_of_document),
            _SHARD_SCHEMA,
        )
        with preferring(spark, SHUFFLE_CLEANUP_CONF, "true"):
            shard_dfs.append(materialize(shards))
    return union_all(shard_dfs)


def _index_shard(
    shard: pa.Table, encoder: WordEncoder, end_of_document: int
) -> pa.Table:
    release_memory()
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = shard["text"].combine_chunks()
    token_ids, offsets = encoder.encode(texts)
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "doc_ids": pa.array([shard["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "lengths": [np.diff(offsets) + 1],
            "token_ids": [
                deflated(
                    np.insert(token_ids, offsets[1:], end_of_document).astype("<u4")
                )
            ],
        }
        | {
            name: [value]
            for name, value in ShardIndex.of(Terms.of(texts)).row().items()
        }
    )


def _number_documents(
    shards: DataFrame,
) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Number documents in id order; return indices by shard, lengths and dictionary-encoded ids."""
    table = shards.select("shard", "doc_ids", "lengths").toArrow().sort_by("shard")
    doc_ids = pc.list_flatten(table["doc_ids"]).combine_chunks()
    sort_order = pc.sort_indices(doc_ids).to_numpy()
    shard_ends = np.cumsum(pc.list_value_length(table["doc_ids"]).to_numpy())
    return (
        dict(
            zip(
                table["shard"].to_pylist(),
                np.split(np.argsort(sort_order), shard_ends[:-1]),
            )
        ),
        pc.list_flatten(table["lengths"]).to_numpy()[sort_order],
        doc_ids.take(sort_order)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy(),
    )


@dataclass(frozen=True)
class _PackingLayout:
    """Mapping from document token spans to positions in chains.

    ``stretches`` holds each span's document, start, length, chain and offset, sorted by document.
    """

    stretches: np.ndarray
    copies: np.ndarray
    capacity: int

    def cut(
        self, batches: Iterable[pa.RecordBatch], indices_by_shard: dict[int, np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, shard in enumerate(batch["shard"].to_pylist()):
                yield self._pieces(batch.slice(row, 1), indices_by_shard[shard])

    def _pieces(self, shard: pa.RecordBatch, doc_indices: np.ndarray) -> pa.RecordBatch:
        low, high = np.searchsorted(self.stretches[0], [doc_indices, doc_indices + 1])
        docs, starts, lengths, chains, span_offsets = self.stretches[
            :, expand_spans(low, high - low)
        ]
        first_seq = span_offsets // self.capacity
        last_seq = (span_offsets + lengths - 1) // self.capacity
        span_ids = np.repeat(np.arange(len(lengths)), last_seq - first_seq + 1)
        sequences = expand_spans(first_seq, last_seq - first_seq + 1)
        piece_offsets = np.maximum(span_offsets[span_ids], sequences * self.capacity)
        piece_lengths = (
            np.minimum(
                (span_offsets + lengths)[span_ids], (sequences + 1) * self.capacity
            )
            - piece_offsets
        )
        rows = np.searchsorted(doc_indices, docs[span_ids])
        token_ids = inflated(shard["token_ids"][0], "<u4")
        return pa.record_batch(
            {
                "doc_id": shard["doc_ids"][0].values.take(rows),
                "copy": self.copies[docs[span_ids]],
                "doc_tokens": shard["lengths"][0].values.take(rows),
                "start": starts[span_ids] + piece_offsets - span_offsets[span_ids],
                "length": piece_lengths,
                "sequence_id": chains[span_ids] * _SEQUENCES_PER_CHAIN + sequences,
                "offset": piece_offsets % self.capacity,
                "token_ids": packed(token_ids, lengths_to_offsets(piece_lengths)),
            }
        )


@dataclass
class _Chain:
    """Documents in concatenation order. ``members`` lists those in the current sequence, seed first."""

    docs: list[int] = field(default_factory=list)
    members: list[int] = field(default_factory=list)
    filled: int = 0


class _PackingPlanner:
    """Plans the packing order. Duplicates (equal ``id_codes``) must have consecutive indices."""

    def __init__(
        self,
        index: CorpusIndex,
        lengths: np.ndarray,
        id_codes: np.ndarray,
        capacity: int,
        block_tokens: int,
    ):
        self._index = index
        self._capacity = capacity
        self._block_tokens = block_tokens
        self._lengths = lengths
        self._left = lengths.copy()
        self._originals = id_codes
        self._copies = lengths_to_offsets(np.bincount(id_codes))
        self._unused = np.ones(len(lengths), bool)
        self._stretches: list[np.ndarray] = []

    def lay_out(self) -> _PackingLayout:
        while len(docs := np.flatnonzero(self._left)):
            release_memory()
            remaining = self._left[docs]
            if (self._lengths[docs] + _TOKENS_PER_ROW).sum() <= self._block_tokens:
                index = self._index.gathered(docs)
                id_codes = self._originals[docs]
                chains = [
                    docs[
                        plan_packing_order(
                            index, remaining.tolist(), id_codes, self._capacity
                        )
                    ]
                ]
            else:
                if self._stretches:
                    self._index = self._index.narrowed(docs)
                num_chains = (
                    int(remaining.sum()) // (self._capacity * _LEAST_SEQUENCES) + 1
                )
                with scratch_scope():
                    chains = self._grow(docs, min(num_chains, _MOST_CHAINS))
            for chain in chains:
                self._settle(chain, is_last=len(chains) == 1)
        spans = np.hstack(self._stretches)
        spans = spans.take(np.argsort(spans[0], kind="stable"), axis=1)
        copy_numbers = np.arange(len(self._lengths)) - self._copies[self._originals]
        return _PackingLayout(spans, copy_numbers, self._capacity)

    def _settle(self, docs: np.ndarray, is_last: bool) -> None:
        """Add a chain's full sequences to the layout, plus its partial sequence if ``is_last``."""
        offsets = lengths_to_offsets(self._left[docs])
        if not is_last:
            offsets = np.minimum(offsets, offsets[-1] - offsets[-1] % self._capacity)
        starts = self._lengths[docs] - self._left[docs]
        lengths = np.diff(offsets)
        chain_ids = np.full(len(docs), len(self._stretches))
        spans = np.stack([docs, starts, lengths, chain_ids, offsets[:-1]])
        self._stretches.append(spans[:, lengths > 0])
        self._left[docs] -= lengths

    def _grow(self, docs: np.ndarray, max_chains: int) -> list[np.ndarray]:
        """Assign all ``docs`` to at most ``max_chains`` chains, extending them round-robin.

        Each search scans the whole index, so used documents are pruned once they exceed half of it.
        """
        self._unused[docs] = True
        index = self._index
        indexed_tokens = self._lengths[docs].sum()
        unused_docs = (doc for doc in docs if self._unused[doc])
        chains = [_Chain() for _ in range(max_chains)]
        queue = deque(chains)
        while self._unused.any():
            is_needed = self._unused.copy()
            is_needed[[chain.members[0] for chain in queue if chain.members]] = True
            needed_tokens = self._lengths[is_needed].sum()
            if indexed_tokens - needed_tokens > max(needed_tokens, self._block_tokens):
                index = index.narrowed(np.flatnonzero(is_needed))
                indexed_tokens = needed_tokens
            block, seed_tokens = {}, 0
            while queue and seed_tokens < _BLOCKS_PER_SEARCH * self._block_tokens:
                chain = queue.popleft()
                if (
                    seed := (
                        chain.members[0] if chain.members else next(unused_docs, None)
                    )
                ) is not None:
                    block[seed] = chain
                    seed_tokens += self._lengths[seed] + _TOKENS_PER_ROW
            self._extend(block, index)
            queue.extend(block.values())
        return [np.array(chain.docs) for chain in chains if chain.docs]

    def _extend(self, block: dict[int, _Chain], index: CorpusIndex) -> None:
        """Fill each seed's sequence from its search results, resuming next round if they run out.

        A new seed stays unused until its chain is processed, so earlier seeds can still select it.
        """
        seen_by_chain = [
            set(self._originals[[seed, *chain.members]])
            for seed, chain in block.items()
        ]
        duplicate_ranges = [
            (position, self._copies[code], self._copies[code + 1])
            for position, seen_codes in enumerate(seen_by_chain)
            for code in seen_codes
            if self._copies[code + 1] - self._copies[code] > 1
        ]
        duplicate_ranges = np.array(duplicate_ranges, np.int64).reshape(-1, 3)
        pages = index.search(np.array([*block]), self._unused, duplicate_ranges)
        for (seed, chain), seen_codes, page in zip(
            block.items(), seen_by_chain, pages, strict=True
        ):
            if self._unused[seed]:
                self._append(chain, seed)
            if not chain.members:
                continue
            docs, is_duplicate = page
            is_unused = self._unused[docs]
            for doc, is_fallback in zip(docs[is_unused], is_duplicate[is_unused]):
                if is_fallback or self._originals[doc] not in seen_codes:
                    seen_codes.add(self._originals[doc])
                    if self._append(chain, doc):
                        break

    def _append(self, chain: _Chain, doc: int) -> bool:
        """Append ``doc`` to the chain, mark it used and return whether it completes a sequence."""
        self._unused[doc] = False
        chain.docs.append(doc)
        chain.members.append(doc)
        completed, chain.filled = divmod(
            chain.filled + int(self._left[doc]), self._capacity
        )
        if completed:
            chain.members = [doc] if chain.filled else []
        return completed > 0
