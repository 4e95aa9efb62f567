"""Sample suffixes with minimizers to find every repeated window of a given length.

A window's anchor is its minimizer: the short substring with the smallest hash. It depends only on
the window's bytes, so identical windows select the same offset and adjacent windows usually share
an anchor. Sorting only the suffixes that start at anchors is therefore enough to group identical
windows. For 50-byte windows, this takes a sixteenth of the space of a full suffix array.

A *context* consists of an anchor's suffix, truncated at the end of its last window, the number of
bytes its windows cover after and before the anchor, and the preceding bytes in reverse order.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbline.llm.arrays import hash_spans, expand_spans
from curbline.llm.string_merge import rows_to_strings, common_prefix_lengths

# An anchor's position and the number of bytes its windows cover before and after that position.
ANCHOR_DTYPE = np.dtype([("position", "<u4"), ("before", "u1"), ("after", "u1")])

_POSITIONS = 2**16
_ANCHORS_AT_ONCE = 2**17
# The 32-bit FNV prime, and the odd number nearest to 2 ** 32 divided by the golden ratio.
_BASE, _SCRAMBLER = 0x01000193, 0x9E3779B9


@dataclass(frozen=True)
class ByteWindows:
    """Anchor selection and duplicate detection for sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 2 <= self.length <= 255:
            raise ValueError("a window must have 2 to 255 bytes")

    @property
    def anchor_bytes(self) -> int:
        """Anchor length, chosen so chance matches are rare but many windows share an anchor."""
        return max(1, 2 * self.length // 5)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.length - self.anchor_bytes

    @property
    def context_bytes(self) -> int:
        """Width of a zero-padded context in bytes."""
        return self.length + 2 + self.reach

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the anchors of all windows that do not cross a text boundary."""
        anchor_offsets = np.zeros(len(data), np.uint8)
        for start in range(
            0, len(data) - self.length + 1, _POSITIONS - self.length + 1
        ):
            selected = self._choose(data[start : start + _POSITIONS])
            anchor_offsets[start : start + len(selected)] = selected
        is_window = np.ones(len(data), bool)
        tail_lengths = np.minimum(np.diff(offsets), self.length - 1)
        is_window[expand_spans(offsets[1:] - tail_lengths, tail_lengths)] = False

        same_anchor = np.zeros(len(data) + 1, bool)
        same_anchor[1:-1] = (
            is_window[1:]
            & is_window[:-1]
            & (anchor_offsets[1:] + 1 == anchor_offsets[:-1])
        )
        first, last = (
            np.flatnonzero(is_window & ~mask)
            for mask in (same_anchor[:-1], same_anchor[1:])
        )
        result = np.empty(len(first), ANCHOR_DTYPE)
        result["position"] = first + anchor_offsets[first]
        result["before"], result["after"] = (
            anchor_offsets[first],
            self.length - anchor_offsets[last],
        )
        return result

    def anchor_hashes(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each anchor's bytes."""
        batch_starts = (
            batch["position"].astype(np.int64) for batch in _split_anchors(anchors)
        )
        hashes = [
            hash_spans(data, starts, np.full(len(starts), self.anchor_bytes))
            for starts in batch_starts
        ]
        return np.concatenate(hashes)

    def contexts(
        self, data: np.ndarray, anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct contexts and each anchor's index into them.

        Periodic text has an anchor every few bytes, so contexts are deduplicated per batch first.
        """
        padded = np.pad(data, (self.reach, self.length))
        partials = [
            np.unique(self._contexts(padded, batch), return_inverse=True)
            for batch in _split_anchors(anchors)
        ]
        if len(partials) == 1:
            return partials[0]
        combined = np.concatenate([distinct for distinct, _ in partials])
        merged, merged_inverse = np.unique(combined, return_inverse=True)
        starts = np.cumsum([0, *(len(distinct) for distinct, _ in partials[:-1])])
        indices = [
            start + inverse
            for start, (_, inverse) in zip(starts, partials, strict=True)
        ]
        return merged, merged_inverse[np.concatenate(indices)]

    def repeated_extents(
        self, suffix_lcp: np.ndarray, context_tails: np.ndarray, first_docs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the bytes before and after each anchor that repeat an earlier document's window.

        The inputs describe sorted distinct contexts: the longest common prefix (LCP) length with
        the previous context, the bytes stored after the suffix, and the earliest document
        containing the context. Windows starting ``left_len`` bytes before two anchors are equal if
        the suffixes share ``length - left_len`` bytes and the reversed preceding bytes share
        ``left_len``.
        """
        after = context_tails[:, 0]
        before = context_tails[:, 1]
        leading = context_tails[:, 2:]
        leading_order = np.argsort(rows_to_strings(leading))
        leading_lcp = common_prefix_lengths(leading[leading_order])
        ranks = np.argsort(leading_order)
        repeated_before, repeated_after = np.zeros((2, len(suffix_lcp)), np.uint8)
        for left_len in range(self.reach + 1):
            right_len = self.length - left_len
            candidates = np.flatnonzero((before >= left_len) & (after >= right_len))
            right_groups = np.cumsum(suffix_lcp < right_len)[candidates]
            left_groups = np.cumsum(leading_lcp < left_len)[ranks[candidates]]
            _, window_ids = np.unique(
                right_groups << 32 | left_groups, return_inverse=True
            )
            duplicates = candidates[has_earlier_doc(first_docs[candidates], window_ids)]
            repeated_before[duplicates] = left_len
            repeated_after[duplicates] = np.maximum(
                repeated_after[duplicates], right_len
            )
        return repeated_before, repeated_after

    def _choose(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset, using the smallest 16-bit hash (leftmost on ties)."""
        hashes = _rolling_hashes(data.astype(np.uint32), self.anchor_bytes) * np.uint32(
            _SCRAMBLER
        )
        positions = np.arange(len(hashes), dtype=np.uint32)
        min_keys = hashes & ~np.uint32(_POSITIONS - 1) | positions
        width = 1
        while step := min(width, self.reach + 1 - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        return (min_keys - positions[: len(min_keys)]).astype(np.uint8)

    def _contexts(self, padded: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        spans = sliding_window_view(padded, self.reach + self.length)[
            anchors["position"]
        ]
        after = anchors["after"][:, None]
        before = anchors["before"][:, None]
        suffixes = spans[:, self.reach :] * (np.arange(self.length, dtype="u1") < after)
        leading = spans[:, self.reach - 1 :: -1] * (
            np.arange(self.reach, dtype="u1") < before
        )
        return rows_to_strings(np.hstack([suffixes, after, before, leading]))


def min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the minimum value in each group. Group ids are zero-based."""
    minima = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def has_earlier_doc(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the entries whose group contains an earlier document."""
    return doc_ids > min_by_group(doc_ids, group_ids)[group_ids]


def _split_anchors(anchors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(anchors, len(anchors) // _ANCHORS_AT_ONCE + 1)


def _rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a polynomial hash of every ``size`` consecutive values by recursive doubling."""
    if size == 1:
        return values
    if size % 2:
        return (
            _rolling_hashes(values, size - 1)[:-1] * np.uint32(_BASE)
            + values[size - 1 :]
        )
    half = size // 2
    half_hashes = _rolling_hashes(values, half)
    return half_hashes[:-half] * np.uint32(pow(_BASE, half, 2**32)) + half_hashes[half:]
