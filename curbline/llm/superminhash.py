"""NumPy routines for shingling, SuperMinHash signatures (Ertl, 2017) and exact set overlap."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from curbline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    expand_spans,
)
from curbline.llm.word_hashes import SPLIT_ON_WHITESPACE, hash_words

EMPTY_SLOT = np.uint64(2**64 - 1)

_HALF_WIDTH_BITS = np.uint64(32)
_COLUMN_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's ``size``-word shingles, with offsets.

    A text with fewer than ``size`` words yields one shingle. A text with no words yields none.
    """
    word_hashes, word_offsets = hash_words(texts, SPLIT_ON_WHITESPACE)
    lengths = np.diff(word_offsets)
    starts = word_offsets[:-1] + size * np.arange(len(lengths))
    padded = np.zeros(len(word_hashes) + size * (len(lengths) + 1), np.uint64)
    padded[expand_spans(starts, lengths)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - size, np.uint64)
    for shift in range(size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    shingles = mix64(rolling_hashes[expand_spans(starts, counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a SuperMinHash signature with ``size`` slots for each set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element
    permutes the slots and draws a value between ``j`` and ``j + 1`` for the slot at rank ``j``;
    each slot keeps its minimum. One element is therefore unlikely to supply the minimum for
    several slots, which reduces variance. Ranks are processed in order, vectorized over all
    elements. A set exits early once its slots are filled, since later values cannot be smaller.
    """
    signatures = np.full((len(offsets) - 1, size), EMPTY_SLOT)
    rng_states = elements.view(np.uint64)
    set_ids = parent_indices(offsets)
    is_active = np.diff(offsets) > 0
    permutations = row_offsets = None
    for rank in range(size):
        rng_states = rng_states + GOLDEN_RATIO_64
        bits = mix64(rng_states)
        swap_idx = rank + (
            (bits >> _HALF_WIDTH_BITS) * np.uint64(size - rank) >> _HALF_WIDTH_BITS
        ).view(np.int64)
        hash_values = np.uint64(rank) << _HALF_WIDTH_BITS | bits.astype(np.uint32)
        slot_idx = permutations[row_offsets + swap_idx] if rank else swap_idx
        np.minimum.at(signatures.reshape(-1), set_ids * size + slot_idx, hash_values)

        is_active[is_active] = signatures[is_active].max(axis=1) == EMPTY_SLOT
        active_idx = np.flatnonzero(is_active[set_ids])
        if not len(active_idx):
            break
        rng_states = rng_states[active_idx]
        set_ids = set_ids[active_idx]
        swap_idx = swap_idx[active_idx]
        if rank:
            row_offsets = row_offsets[active_idx]
        else:
            # Large sets finish after the first rank, so only small sets allocate permutations.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(set_ids)
            )
            row_offsets = size * np.arange(len(set_ids))
        permutations[row_offsets + swap_idx] = permutations[row_offsets + rank]
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key, seeded so keys differ across bands."""
    keys = np.arange(bands, dtype=np.uint64) * GOLDEN_RATIO_64
    for band_values in np.split(signatures, signatures.shape[1] // bands, axis=1):
        keys = mix64(keys + band_values)
    return keys.view(np.int64)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sets."""
    combined = np.sort(np.concatenate([left, right]))
    return np.count_nonzero(combined[1:] == combined[:-1])


def compute_overlap_matrix(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return pairwise intersection sizes for two lists of sets, each as ``(elements, offsets)``."""
    _, codes = np.unique(np.concatenate([left[0], right[0]]), return_inverse=True)
    codes_by_side = np.split(codes, [len(left[0])])
    in_left, in_right = (
        np.bincount(side_codes, minlength=len(codes)) > 0
        for side_codes in codes_by_side
    )
    is_common = in_left & in_right
    column_idx = np.where(is_common, np.cumsum(is_common) - 1, -1)

    def build_incidence(
        side_codes: np.ndarray, offsets: np.ndarray, start: int, width: int
    ) -> np.ndarray:
        batch_columns = column_idx[side_codes] - start
        in_batch = (batch_columns >= 0) & (batch_columns < width)
        matrix = np.zeros((len(offsets) - 1, width), np.float32)
        matrix[parent_indices(offsets)[in_batch], batch_columns[in_batch]] = 1
        return matrix

    num_common = int(is_common.sum())
    overlaps = np.zeros((len(left[1]) - 1, len(right[1]) - 1), np.int64)
    for start in range(0, num_common, _COLUMN_BATCH_SIZE):
        span = start, min(_COLUMN_BATCH_SIZE, num_common - start)
        product = (
            build_incidence(codes_by_side[0], left[1], *span)
            @ build_incidence(codes_by_side[1], right[1], *span).T
        )
        overlaps += product.astype(np.int64)
    return overlaps
