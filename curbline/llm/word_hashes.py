"""Vectorized 64-bit word hashing for batches of text, avoiding a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from curbline.llm.arrays import flatten_bytes, hash_spans


def _build_translation_table(separators: str) -> bytes:
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase
    return bytes.maketrans(
        from_chars.encode(), to_chars.ljust(len(from_chars)).encode()
    )


# Byte translation tables that lowercase A-Z and map every separator to a space.
SPLIT_ON_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_ON_PUNCTUATION = _build_translation_table(string.whitespace + string.punctuation)


def hash_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order, with per-text offsets. Null text has no words."""
    data, starts, lengths, offsets = find_word_spans(texts, translation_table)
    return hash_spans(data, starts, lengths), offsets


def find_word_spans(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> tuple[np.ndarray, ...]:
    """Return the translated bytes, word starts, word lengths and per-text word offsets."""
    raw, offsets = flatten_bytes(texts)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    in_word = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return data, starts, lengths, np.searchsorted(starts, offsets)
