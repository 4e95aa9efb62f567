"""Front coding and k-way merging of sorted string runs, without rescanning known prefixes.

The merge uses the longest common prefix (LCP) aware loser tree of Bingmann, Eberle and Sanders
(2017). Strings are fixed-width and stored as the rows of a byte matrix.
"""

from array import array
from dataclasses import dataclass

import numpy as np

from curbline.llm.arrays import lengths_to_offsets

_EXHAUSTED = -1


def rows_to_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that NumPy can sort and search."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def strings_to_rows(strings: np.ndarray) -> np.ndarray:
    """Convert fixed-width strings to a byte matrix; the inverse of :func:`rows_to_strings`."""
    return strings.view(np.uint8).reshape(-1, strings.itemsize)


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's LCP length in bytes with the previous row, or 0 for the first row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


@dataclass(frozen=True)
class Runs:
    """Non-empty sorted runs where each string omits the prefix ``shared`` with its predecessor."""

    width: int
    offsets: np.ndarray
    shared: np.ndarray
    tails: np.ndarray

    @classmethod
    def front_coded(cls, rows: np.ndarray, offsets: np.ndarray) -> "Runs":
        """Front-code ``rows``, which must be sorted within each run delimited by ``offsets``."""
        lcps = common_prefix_lengths(rows).astype(np.uint16)
        lcps[offsets[:-1]] = 0
        width = rows.shape[1]
        return cls(
            width, offsets, lcps, rows[np.arange(width, dtype="u2") >= lcps[:, None]]
        )

    def tail_offsets(self) -> np.ndarray:
        """Return the offsets of each string's stored bytes in ``tails``."""
        return lengths_to_offsets(self.width - self.shared)

    def decode(self, indices: np.ndarray, columns: range) -> np.ndarray:
        """Decode the given byte columns of the strings at ``indices``."""
        base_offsets = self.tail_offsets()[:-1] - self.shared
        rows = np.empty((len(indices), len(columns)), np.uint8)
        for i, column in enumerate(columns):
            is_stored = self.shared <= column
            last_stored = np.cumsum(is_stored)[indices] - 1
            rows[:, i] = self.tails[base_offsets[is_stored][last_stored] + column]
        return rows

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the runs and return the string indices in sorted order, with their LCP array.

        Each tree node stores the loser of its last comparison and its LCP with the winner. An
        incoming candidate has an LCP with that same winner, so the longer LCP wins without a byte
        comparison. Bytes are compared only on a tie, starting after the common prefix, so the
        prefixes omitted by front coding never need to be decoded.
        """
        width = self.width
        num_runs = len(self.offsets) - 1
        tails = self.tails.tobytes()
        tail_offsets = self.tail_offsets().tolist()
        input_lcps = self.shared.tolist()
        cursors = self.offsets[:-1].tolist()
        ends = self.offsets[1:].tolist()
        heads = [
            int.from_bytes(tails[tail_offsets[i] : tail_offsets[i + 1]])
            for i in cursors
        ]
        suffix_masks = [256 ** (width - lcp) - 1 for lcp in range(width)]
        # Each node starts with a sentinel that beats every string, so it is replaced on first use.
        losers = [0] * num_runs
        node_lcps = [width + 1] * num_runs

        def sift_up(run: int, lcp: int) -> tuple[int, int]:
            node = (run + num_runs) >> 1
            while node:
                other_lcp = node_lcps[node]
                if other_lcp > lcp:
                    losers[node], node_lcps[node], run, lcp = (
                        run,
                        lcp,
                        losers[node],
                        other_lcp,
                    )
                elif other_lcp == lcp and _EXHAUSTED < lcp < width:
                    other_run = losers[node]
                    suffix = heads[run] & suffix_masks[lcp]
                    other_suffix = heads[other_run] & suffix_masks[lcp]
                    node_lcps[node] = (
                        width - ((suffix ^ other_suffix).bit_length() + 7) // 8
                    )
                    if other_suffix < suffix:
                        losers[node], run = run, other_run
                node >>= 1
            return run, lcp

        winner, lcp = 0, _EXHAUSTED
        for run in range(num_runs):
            winner, lcp = sift_up(run, 0)
        order, output_lcps = array("q"), array("q")
        while lcp != _EXHAUSTED:
            order.append(cursors[winner])
            output_lcps.append(lcp)
            i = cursors[winner] = cursors[winner] + 1
            if i < ends[winner]:
                heads[winner] = int.from_bytes(
                    tails[tail_offsets[i] : tail_offsets[i + 1]]
                )
                winner, lcp = sift_up(winner, input_lcps[i])
            else:
                winner, lcp = sift_up(winner, _EXHAUSTED)
        return np.asarray(order), np.asarray(output_lcps)
