"""Exact substring deduplication across documents using a distributed suffix array.

The suffix array is sparse (see :mod:`curbline.llm.anchors`) and is built with a merge sort:

1. Documents are hash-partitioned into blocks of a few megabytes. Blocks exchange anchor hashes
   and drop suffixes whose anchor is globally unique, since those cannot start a duplicate.
2. Each block sorts its remaining suffixes, range-partitions them by sampled splitters and emits
   one front-coded run per range. Suffixes are deduplicated within the block to limit skew: even
   a passage found in a third of all documents reaches its range only once per block.
3. Each range merges its runs with a loser tree, which also yields the longest common prefix
   (LCP) lengths, and returns the duplicated extent around each suffix to the source blocks.
4. Each block removes the duplicate spans from its texts.

Hashes are only a prefilter; every removal is verified by byte comparison. The stages form a
single query plan in which the texts are shuffled once and every task can be recomputed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from curbline.functions.columns import quoted
from curbline.llm.anchors import ANCHOR_DTYPE, ByteWindows, min_by_group
from curbline.llm.arrays import (
    compress_lists,
    decompress_lists,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    packed,
    run_offsets,
    expand_spans,
    segment_sums,
    unpack_lists,
)
from curbline.llm.string_merge import Runs, strings_to_rows
from curbline.llm.words import null_to_empty

WINDOW_BYTES = 50
BLOCK_BYTES = 8 * 1024 * 1024
MAX_SPLITTERS = 4095

_MIN_TASK_BYTES = 256 * 1024
_BYTES_PER_ROW = 32
_SAMPLES_PER_SPLITTER = 64
_BLOCKS_PER_BUCKET = 4
_MAX_DOC_ID = 2**63 - 1

_OCCURRENCE_DTYPE = np.dtype([*ANCHOR_DTYPE.descr, ("context", "<u4")])
_MATCH_DTYPE = np.dtype([("context", "<u4"), ("before", "u1"), ("after", "u1")])

_HASHES_SCHEMA = "bucket int, block int, hashes binary"
_RUNS_SCHEMA = (
    "part int, block int, first_context long, shared binary, tails binary, first_docs binary, "
    "occurrences binary"
)
_MATCHES_SCHEMA = "block int, verdicts binary, occurrences binary"
_RESULTS_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_duplicate_substrings(
    docs_df: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from each ``text`` every byte window that also occurs under a smaller ``doc_id``.

    ``text`` is replaced by ``n_bytes`` (its original length), ``removed`` (the maximal removed
    byte spans) and ``kept_bytes``. ``whole_characters`` expands spans to character boundaries.

    Null text is treated as empty, text shorter than a window is unchanged, and text longer than a
    block enlarges its block. Windows are matched against the original input and never cross
    documents. Rows with the same ID are all kept and are not deduplicated against each other, and
    a null ID sorts last. Empty input returns no rows. Other columns pass through unchanged,
    including nulls, unless their name collides with an output column.
    """
    result_schema = StructType.fromDDL(_RESULTS_SCHEMA)
    other_fields = [
        field
        for field in docs_df.schema
        if field.name.lower() not in ["text", *result_schema.names]
    ]
    aliased_fields = [
        StructField(f"carried_{i}", field.dataType)
        for i, field in enumerate(other_fields)
    ]
    texts_df = docs_df.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)).alias("rank"),
        null_to_empty("text").cast("binary").alias("text"),
        *(
            col(quoted(old.name)).alias(new.name)
            for old, new in zip(other_fields, aliased_fields)
        ),
    )
    sorter = _SuffixSort.planned(
        texts_df, ByteWindows(window_bytes), block_bytes, whole_characters
    )
    block_id = pmod(xxhash64("rank", "text"), lit(sorter.blocks)).cast("int")
    blocks_df = texts_df.withColumn("block", block_id)

    def group_by_id(id_col: str, rows: DataFrame) -> GroupedData:
        """Group by ID, assigning the few, evenly sized groups round-robin to avoid hash skew."""
        return (
            rows.toDF(*rows.columns)
            .repartitionById(sorter.tasks, id_col)
            .groupBy(id_col)
        )

    # Wrap methods in lambdas: Spark passes the grouping key based on arity, and counts ``self``.
    def cogroup_with_blocks(
        other_df: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_id("block", blocks_df).cogroup(
            group_by_id("block", other_df)
        )
        return cogrouped.applyInArrow(
            lambda rows, other_rows: func(rows, other_rows), schema
        )

    hashes_df = group_by_id("block", blocks_df).applyInArrow(
        lambda rows: sorter.hash_anchors(rows), _HASHES_SCHEMA
    )
    shared_hashes_df = group_by_id("bucket", hashes_df).applyInArrow(
        _filter_duplicate_hashes, _HASHES_SCHEMA
    )
    runs_df = cogroup_with_blocks(shared_hashes_df, sorter.sort_suffixes, _RUNS_SCHEMA)
    matches_df = group_by_id("part", runs_df).applyInArrow(
        lambda rows: sorter.merge_runs(rows), _MATCHES_SCHEMA
    )
    deduped_df = cogroup_with_blocks(
        matches_df, sorter.cut_texts, StructType([*aliased_fields, *result_schema])
    )
    return deduped_df.toDF(
        *(field.name for field in other_fields), *result_schema.names
    )


@dataclass(frozen=True)
class _Block:
    """A block's rows, sorted deterministically regardless of shuffle order."""

    number: int
    rows: pa.Table
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("rank", "ascending"), ("text", "ascending")])
        return cls(rows["block"][0].as_py(), rows, *flatten_bytes(rows["text"]))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _SuffixSort:
    """The executor-side stages of the suffix sort and their shared configuration."""

    windows: ByteWindows
    tasks: int
    blocks: int
    splitters: np.ndarray
    whole_characters: bool

    @classmethod
    def planned(
        cls,
        texts: DataFrame,
        windows: ByteWindows,
        block_bytes: int,
        whole_characters: bool,
    ) -> "_SuffixSort":
        """Size the job by input bytes and sample splitters from evenly spaced suffix prefixes."""
        text_length = length("text")
        (total_bytes,) = texts.agg(
            coalesce(F.sum(text_length + _BYTES_PER_ROW), lit(1))
        ).first()
        shuffle_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = min(shuffle_partitions, math.ceil(total_bytes / _MIN_TASK_BYTES))
        num_blocks = num_tasks * math.ceil(total_bytes / block_bytes / num_tasks)

        num_ranges = min(num_blocks, MAX_SPLITTERS + 1)
        stride = math.ceil(total_bytes / (num_ranges * _SAMPLES_PER_SPLITTER))
        first_start = pmod(xxhash64("rank", text_length), lit(stride)) + 1
        starts = when(
            first_start <= text_length, sequence(first_start, text_length, lit(stride))
        )
        prefix = substring("text", col("start").cast("int"), windows.anchor_bytes)
        sample_df = texts.withColumn("start", explode(starts)).select(
            prefix.alias("prefix")
        )
        prefixes = sample_df.distinct().toArrow()["prefix"].to_pylist()
        sample = np.sort(np.array(prefixes, f"S{windows.anchor_bytes}"))
        splitters = (
            sample[np.arange(1, num_ranges) * len(sample) // num_ranges]
            if prefixes
            else sample
        )
        return cls(windows, num_tasks, num_blocks, splitters, whole_characters)

    def hash_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchor keys as 32-bit hashes grouped by bucket."""
        block = _Block.of(rows)
        keys = np.sort(self._keyed_anchors(block)[1])
        keys = keys[run_offsets(keys)[:-1]]
        offsets = run_offsets(keys >> 32)
        buckets = (keys[offsets[:-1]] >> 32).astype(np.int32)
        hashes = packed(keys.astype(np.uint32), offsets)
        return pa.table(
            {
                "bucket": buckets,
                "block": np.full_like(buckets, block.number),
                "hashes": hashes,
            }
        )

    def sort_suffixes(self, rows: pa.Table, shared: pa.Table) -> pa.Table:
        """Build a block's sorted runs, attaching all of its context occurrences to one of them."""
        block = _Block.of(rows)
        anchors, keys = self._keyed_anchors(block)
        hashes, offsets = unpack_lists(shared["hashes"], np.uint32)
        shared_keys = (
            shared["bucket"].to_numpy().astype(np.int64)[parent_indices(offsets)] << 32
            | hashes
        )
        is_candidate = _is_duplicated(np.concatenate([keys, shared_keys]))[: len(keys)]
        anchors = anchors[is_candidate]
        keys = keys[is_candidate]

        contexts, context_ids = self.windows.contexts(block.data, anchors)
        partition_ids = self._parts(contexts, min_by_group(keys, context_ids))
        order = np.argsort(partition_ids, kind="stable")
        contexts = contexts[order]
        partition_ids = partition_ids[order]
        context_ids = np.argsort(order)[context_ids]
        doc_ids = block.rows["rank"].to_numpy()[block.rows_at(anchors["position"])]
        min_doc_ids = min_by_group(doc_ids, context_ids)

        occurrences = np.zeros(len(anchors), _OCCURRENCE_DTYPE)
        occurrences["position"], occurrences["context"] = (
            anchors["position"],
            context_ids,
        )
        for side in ("before", "after"):
            occurrences[side] = anchors[side] * (doc_ids > min_doc_ids[context_ids])

        runs = Runs.front_coded(strings_to_rows(contexts), run_offsets(partition_ids))
        run_starts = runs.offsets[:-1]
        has_occurrences = np.arange(len(run_starts)) == block.number % max(
            len(run_starts), 1
        )
        return pa.table(
            {
                "part": partition_ids[run_starts].astype(np.int32),
                "block": np.full_like(run_starts, block.number, np.int32),
                "first_context": run_starts,
                "shared": packed(runs.shared, runs.offsets),
                "tails": compress_lists(runs.tails, runs.tail_offsets()[runs.offsets]),
                "first_docs": packed(min_doc_ids, runs.offsets),
                "occurrences": packed(
                    occurrences, lengths_to_offsets(has_occurrences * len(occurrences))
                ),
            }
        )

    def merge_runs(self, runs_table: pa.Table) -> pa.Table:
        """Merge runs and return, per run, the context extents also found in an earlier document."""
        windows = self.windows
        prefix_lengths, offsets = unpack_lists(runs_table["shared"], np.uint16)
        tails = decompress_lists(
            runs_table["tails"],
            segment_sums(windows.context_bytes - prefix_lengths, offsets),
        )
        runs = Runs(windows.context_bytes, offsets, prefix_lengths, tails)
        order, lcps = runs.merge()
        doc_ids = unpack_lists(runs_table["first_docs"], np.int64)[0][order]

        is_new = lcps < runs.width
        context_ids = np.cumsum(is_new) - 1
        min_doc_ids = min_by_group(doc_ids, context_ids)
        surroundings = runs.decode(order[is_new], range(windows.length, runs.width))
        before, after = windows.repeated_extents(
            lcps[is_new], surroundings, min_doc_ids
        )

        is_duplicate = doc_ids > min_doc_ids[context_ids]
        matches = np.empty(len(order), _MATCH_DTYPE)
        matches["after"][order] = np.where(
            is_duplicate, surroundings[context_ids, 0], after[context_ids]
        )
        matches["before"][order] = np.where(
            is_duplicate, surroundings[context_ids, 1], before[context_ids]
        )
        matches["context"] = expand_spans(
            runs_table["first_context"].to_numpy(), np.diff(offsets)
        )
        has_match = matches["after"] > 0
        packed_matches = packed(
            matches[has_match], lengths_to_offsets(has_match)[offsets]
        )
        return runs_table.select(["block", "occurrences"]).append_column(
            "verdicts", packed_matches
        )

    def cut_texts(self, rows: pa.Table, matches_table: pa.Table) -> pa.Table:
        """Return the block's rows with their removed spans and remaining bytes."""
        block = _Block.of(rows)
        starts, ends = self._removed_spans(block, matches_table)
        span_rows = block.rows_at(starts)
        doc_starts = block.offsets[span_rows]
        removed = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = lengths_to_offsets(
            np.bincount(span_rows, minlength=len(block.rows))
        )

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        return (
            block.rows.drop_columns(["block", "rank", "text"])
            .append_column("n_bytes", pa.array(np.diff(block.offsets)))
            .append_column("removed", to_list_array(removed, span_offsets))
            .append_column("kept_bytes", packed(block.data[keep_mask], kept_offsets))
        )

    def _keyed_anchors(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """Return anchors and keys (bucket + 32 bits, so collisions stay rare at any scale)."""
        anchors = self.windows.anchors(block.data, block.offsets)
        key_space = np.uint64(math.ceil(self.blocks / _BLOCKS_PER_BUCKET) << 32)
        return anchors, (
            self.windows.anchor_hashes(block.data, anchors) % key_space
        ).view(np.int64)

    def _parts(self, contexts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each context's merge partition, splitting oversized ranges by anchor key."""
        range_ids = np.searchsorted(
            self.splitters, contexts.astype(self.splitters.dtype)
        )
        partitions_per_range = math.ceil(self.blocks / (len(self.splitters) + 1))
        return range_ids * partitions_per_range + keys % partitions_per_range

    def _removed_spans(
        self, block: _Block, matches_table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        occurrences = unpack_lists(matches_table["occurrences"], _OCCURRENCE_DTYPE)[0]
        matches = unpack_lists(matches_table["verdicts"], _MATCH_DTYPE)[0]
        matches_by_context = np.zeros(len(occurrences), _MATCH_DTYPE)
        matches_by_context[matches["context"]] = matches
        before, after = (
            np.maximum(
                occurrences[side], matches_by_context[side][occurrences["context"]]
            )
            for side in ("before", "after")
        )
        positions = occurrences["position"].astype(np.int64)
        has_match = after > 0
        starts = (positions - before)[has_match]
        ends = (positions + after)[has_match]
        span_rows = block.rows_at(starts)
        if self.whole_characters:
            is_continuation = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation[block.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]

        # Anchors are in window order, so starts and ends are both already sorted.
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (span_rows[1:] != span_rows[:-1])
        return starts[is_gap[:-1]], ends[is_gap[1:]]


def _filter_duplicate_hashes(bucket: pa.Table) -> pa.Table:
    hashes, offsets = unpack_lists(bucket["hashes"], np.uint32)
    is_duplicate = _is_duplicated(hashes)
    duplicate_hashes = packed(
        hashes[is_duplicate], lengths_to_offsets(is_duplicate)[offsets]
    )
    return bucket.drop_columns("hashes").append_column("hashes", duplicate_hashes)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    tie_indices = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[tie_indices]] = is_duplicate[order[tie_indices + 1]] = True
    return is_duplicate
