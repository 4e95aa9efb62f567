"""Near-duplicate document clustering with SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by signature
band, and every edge is verified against the full shingle sets. Buckets are never capped and never
exploded into pairs:

1. A bucket's minimum id is its leader, and each document is compared with its most frequent
   leader. This resolves most buckets, however large, because their members end up in one group.
2. In unresolved buckets, members whose group shares too few shingles with other groups are
   pruned, which eliminates candidates that have only boilerplate in common.
3. The remaining candidates are compared in tiles of bounded size, skipping pairs within a
   bucket's largest group. Each tile emits only the edges that merge groups.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    max_by,
    nvl,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from curbline.functions.columns import quoted
from curbline.llm import superminhash
from curbline.llm.arrays import (
    split_batches_by_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    packed,
    segment_sums,
)
from curbline.operators.components import connected_components
from curbline.operators.lookup import LookupTable, lookup
from curbline.storage.workspace import materialize

BATCH_BYTES = 1024 * 1024
TILE_SHINGLES = 500_000
TILE_DOCS = 250

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
_SHINGLE_SET_SCHEMA = "doc_id long, set array<long>"
_EDGE_SCHEMA = "source long, target long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold, shingle size and LSH banding parameters.

    With the defaults, a pair at exactly 75% shares no band about five times in a million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4

    def links(self, intersection_size: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard similarity threshold."""
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and that document is kept. Texts
    that are null or have no words match nothing. Rows with a null id also match nothing, and are
    kept with a null component. Rows with the same id are all returned, as one document with the
    edges of all its texts. The threshold is inclusive, text length is unlimited, and empty input
    returns no rows. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    with_leaders = _with_leaders(valid_sketches, "digest", "left")
    is_duplicate = nvl(col("leader") != col("doc_id"), lit(False))
    bucket_entries = with_leaders.filter(~is_duplicate).select(
        "doc_id", explode("buckets").alias("bucket")
    )

    similar_edges = _find_similar_edges(
        materialize(_with_leaders(bucket_entries, "bucket", "inner")), texts, similarity
    )
    exact_edges = with_leaders.filter(is_duplicate).select("leader", "doc_id")
    labels = connected_components(similar_edges.union(exact_edges))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    groups = lookup(
        labels.toDF("doc_id", "component"), LookupTable.measured(min_ids, "component")
    )
    return (
        lookup(sketches, LookupTable.measured(groups, "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", equal_null("component_id", "doc_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, with all their columns."""
    duplicates = group_near_duplicates(docs, similarity).filter(~col("kept"))
    return _filter_by_doc_ids(docs, duplicates, "anti").select(
        *map(quoted, docs.columns)
    )


def _filter_by_doc_ids(
    rows: DataFrame, doc_ids: DataFrame, how: str = "semi"
) -> DataFrame:
    return lookup(
        rows,
        LookupTable.measured(doc_ids.select("doc_id").distinct(), "doc_id"),
        how=how,
    )


def _with_leaders(rows: DataFrame, key: str, how: str) -> DataFrame:
    """Add ``leader``, the minimum id for each ``key`` shared by multiple documents."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    shared_keys = id_ranges.filter(col("leader") != col("last")).drop("last")
    return lookup(rows, LookupTable.measured(shared_keys, key), how=how)


def _find_similar_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect every pair of similar documents that share a bucket."""
    shingle_sets = materialize(
        _filter_by_doc_ids(texts, members).mapInArrow(
            partial(_compute_shingles, similarity), _SHINGLE_SET_SCHEMA
        )
    )
    collision_counts = (
        members.filter(col("leader") != col("doc_id"))
        .groupBy("doc_id", "leader")
        .count()
    )
    top_leader = max_by("leader", struct("count", bitwise_not("leader"))).alias(
        "leader"
    )
    pairs = LookupTable.measured(
        collision_counts.groupBy("doc_id").agg(top_leader), "doc_id"
    )
    leader_sets = _filter_by_doc_ids(
        shingle_sets, pairs.rows.select(col("leader").alias("doc_id"))
    )
    leaders = LookupTable(
        leader_sets.toDF("leader", "leader_set"), "leader", is_small=False
    )
    candidates = lookup(lookup(shingle_sets, pairs, how="inner"), leaders)
    leader_edges = materialize(
        candidates.mapInArrow(partial(_verify_pairs, similarity), _EDGE_SCHEMA)
    )

    labels = LookupTable.measured(
        connected_components(leader_edges).toDF("doc_id", "group"), "doc_id"
    )
    group = coalesce("group", "doc_id").alias("group")
    unresolved = _filter_multi_group_buckets(
        lookup(members, labels).select("bucket", "doc_id", group)
    )
    if not unresolved.isEmpty():
        unresolved = _filter_multi_group_buckets(
            _prune_candidates(unresolved, shingle_sets, similarity)
        )
    if unresolved.isEmpty():
        return leader_edges
    tile_assignments = LookupTable.measured(_assign_tiles(unresolved), "doc_id")
    tiles = lookup(shingle_sets, tile_assignments, how="inner").groupBy("tile")
    tile_edges = tiles.applyInArrow(
        lambda tile: _verify_tile(similarity, tile), _EDGE_SCHEMA
    )
    return leader_edges.union(materialize(tile_edges))


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple groups, adding the largest group as ``main_group``."""
    members = members.drop("main_group")
    group_sizes = members.groupBy("bucket", "group").count()
    buckets = group_sizes.groupBy("bucket").agg(
        count("*").alias("groups"),
        max_by("group", struct("count", "group")).alias("main_group"),
    )
    multi_group_buckets = buckets.filter(col("groups") > 1).drop("groups")
    return materialize(
        lookup(
            members, LookupTable.measured(multi_group_buckets, "bucket"), how="inner"
        )
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose group shares enough shingles with other groups to meet the threshold.

    At Jaccard similarity ``t``, each set shares at least a fraction ``t`` of its shingles, and the
    smaller set at least ``2t / (1 + t)``. ``may_be_smaller`` flags members that meet the latter bound.
    """
    groups = LookupTable.measured(
        members.select("doc_id", "group").distinct(), "doc_id"
    )
    docs = lookup(shingle_sets, groups, how="inner")
    group_shingles = docs.select("group", explode("set").alias("shingle")).distinct()
    shingle_counts = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), count("*").alias("n")
    )
    unshared_deltas = shingle_counts.filter(col("n") == 1).select(
        "group", lit(-1).alias("change")
    )
    deltas = unshared_deltas.union(group_shingles.select("group", lit(1)))
    shared_counts = deltas.groupBy("group").agg(F.sum("change").alias("shared"))

    percent = similarity.percent
    shared = col("shared")
    size = col("size")
    candidates = (
        docs.select("doc_id", "group", F.size("set").cast("long").alias("size"))
        .transform(lookup, LookupTable.measured(shared_counts, "group"))
        .filter(100 * shared >= percent * size)
        .withColumn("may_be_smaller", (100 + percent) * shared >= 2 * percent * size)
        .drop("group", "shared")
    )
    return lookup(members, LookupTable.measured(candidates, "doc_id"), how="inner")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to the left or right side of the tiles in which it must be compared.

    Buckets with the same main group mostly have the same members, so they are merged. Each merged
    bucket needs two grids, with the smaller set of a pair on the left: members outside the main
    group against all members, and members inside it against those outside.
    """
    is_main = col("group") == col("main_group")
    may_be_smaller = col("may_be_smaller")
    roles = array(
        may_be_smaller & ~is_main, lit(True), may_be_smaller & is_main, ~is_main
    )
    is_left = col("is_left")
    assignments = (
        members.drop("bucket")
        .distinct()
        .select("*", posexplode(roles).alias("role", "has_role"))
        .filter("has_role")
        .withColumn("grid", xxhash64("main_group", col("role") < 2))
        .withColumn("is_left", col("role") % 2 == 0)
    )
    cost = col("size") + math.ceil(TILE_SHINGLES / TILE_DOCS)
    grids = assignments.groupBy("grid").agg(
        ceil(F.sum(when(is_left, cost)) / TILE_SHINGLES).alias("height"),
        ceil(F.sum(when(~is_left, cost)) / TILE_SHINGLES).alias("width"),
    )

    def explode_tile_indices(size_col: str, is_hashed_side: Column) -> Column:
        hashed_index = array(pmod(xxhash64("doc_id"), col(size_col)))
        return explode(
            when(is_hashed_side, hashed_index).otherwise(
                sequence(lit(0), col(size_col) - 1)
            )
        )

    tile = xxhash64("grid", "row", "column").alias("tile")
    return (
        lookup(assignments, LookupTable.measured(grids.dropna(), "grid"), how="inner")
        .withColumn("row", explode_tile_indices("height", is_left))
        .withColumn("column", explode_tile_indices("width", ~is_left))
        .select(tile, "is_left", "doc_id", "group")
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        shingles, offsets = superminhash.build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        signatures = superminhash.compute_signatures(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        bucket_keys = superminhash.band_keys(signatures, similarity.bands)
        hashes = shingles.view(np.uint64)
        row_offsets = np.arange(len(offsets))
        digests = np.column_stack(
            [segment_sums(hashes, offsets), segment_sums(mix64(hashes), offsets)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": packed(digests.ravel(), 2 * row_offsets),
                "buckets": to_list_array(
                    bucket_keys.ravel(), similarity.bands * row_offsets
                ),
            }
        )


def _compute_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        shingle_sets = superminhash.build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "set": to_list_array(*shingle_sets)}
        )


def _verify_pairs(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sides = [_flatten_sets(batch[name]) for name in ("leader_set", "set")]
        sets_by_side = (
            np.split(elements, offsets[1:-1]) for elements, offsets in sides
        )
        intersection_sizes = np.fromiter(
            map(superminhash.overlap, *sets_by_side), np.int64
        )
        is_similar = similarity.links(
            intersection_sizes, sum(np.diff(offsets) for _, offsets in sides)
        )
        yield batch.select(["leader", "doc_id"]).filter(is_similar).rename_columns(
            ["source", "target"]
        )


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the verified edges between the tile's left and right groups."""
    sides = tile.filter(tile["is_left"]), tile.filter(pc.invert(tile["is_left"]))
    left, right = (_flatten_sets(side["set"]) for side in sides)
    size_sums = np.add.outer(np.diff(left[1]), np.diff(right[1]))
    rows, columns = similarity.links(
        superminhash.compute_overlap_matrix(left, right), size_sums
    ).nonzero()
    endpoints = (
        sides[0]["group"].to_numpy()[rows],
        sides[1]["group"].to_numpy()[columns],
    )

    parents: dict[int, int] = {}

    def find_root(group: int) -> int:
        while group in parents:
            group = parents[group]
        return group

    for pair in np.unique(np.column_stack(endpoints), axis=0).tolist():
        low, high = sorted(map(find_root, pair))
        if low != high:
            parents[high] = low
    sources, targets = (
        pa.array(list(ids), pa.int64()) for ids in (parents.values(), parents)
    )
    return pa.table({"source": sources, "target": targets})


def _flatten_sets(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )
