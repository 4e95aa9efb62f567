"""NumPy views of Arrow batches and vectorised operations on ragged arrays.

A ragged array stores variable-length lists as one flat array plus ``offsets``: list ``n`` is
``flat[offsets[n]:offsets[n + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``target_bytes`` by at most one row in each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Release unused memory held by Arrow and NumPy's underlying allocator to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_lists(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column created by :func:`packed` into a flat array and offsets."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def packed(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list's raw bytes into a binary column, which Spark treats as opaque."""
    offset_buffer = pa.array(np.asarray(offsets) * flat.itemsize, pa.int32()).buffers()[
        1
    ]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def compress_lists(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress byte lists into a binary column.

    Uses zstd because Spark's shuffle codec does no entropy coding.
    """
    codec = pa.Codec("zstd")
    parts = (data[start:end] for start, end in pairwise(offsets.tolist()))
    return pa.array([codec.compress(part, asbytes=True) for part in parts], pa.binary())


def decompress_lists(
    values: pa.Array | pa.ChunkedArray, lengths: np.ndarray
) -> np.ndarray:
    """Decompress :func:`compress_lists` output into flat bytes, given the original lengths."""
    parts = map(pa.Codec("zstd").decompress, values.to_pylist(), lengths.tolist())
    return np.frombuffer(b"".join(parts), np.uint8)


def deflated(flat: np.ndarray) -> bytes:
    """Compress an array with zstd and prefix it with its uncompressed size in bytes."""
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return data.size.to_bytes(8, "little") + pa.Codec("zstd").compress(
        data, asbytes=True
    )


def inflated(value: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    """Decompress an array compressed by :func:`deflated`."""
    data = value.as_buffer()
    size = int.from_bytes(data[:8].to_pybytes(), "little")
    return np.frombuffer(
        pa.Codec("zstd").decompress(data[8:], size, asbytes=True), dtype
    )


def deflated_steps(flat: np.ndarray) -> bytes:
    """Delta-encode integers and compress them with :func:`deflated`.

    Intended for values that mostly increase by small amounts. The deltas are byte-shuffled so
    that their high bytes form runs of zeros.
    """
    deltas = np.diff(flat, prepend=flat.dtype.type(0)).astype(flat.dtype, copy=False)
    return deflated(deltas.view(np.uint8).reshape(-1, flat.itemsize).T.ravel())


def inflated_steps(value: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    """Decode an array encoded by :func:`deflated_steps`."""
    byte_planes = np.split(inflated(value, np.uint8), np.dtype(dtype).itemsize)
    deltas = np.column_stack(byte_planes).ravel().view(dtype)
    return np.cumsum(deltas, dtype=dtype, out=deltas)


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers. Unsigned sums wrap on overflow."""
    prefix_sums = np.cumsum(flat)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, counts)
    byte_offsets = 8 * expand_spans(np.ones_like(long_spans), counts)
    tail_blocks = (
        blocks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64)),
        lengths_to_offsets(counts),
    )
    return mix64(hashes)
