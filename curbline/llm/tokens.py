"""Exact token encoding and counting with as few BPE merges as possible.

A vocabulary entry does not always encode to a single token, because the merges may never produce
it. Every entry is therefore encoded once before the job to find those that do. Executors look up
matching pre-tokens directly and run the merges only on the rest. Each distinct word is encoded
once and then cached.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from curbline.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    expand_spans,
    segment_sums,
)
from curbline.llm.byte_pairs import BpeMerges, PreTokenizer, find_single_token_ids
from curbline.llm.sharing import PortableBroadcast
from curbline.llm.words import null_to_empty

DEFAULT_TOKENIZER = "word_bpe_49k.json"
BATCH_BYTES = 4 * 1024 * 1024
CACHE_BYTES = 24 * 1024 * 1024

# Encoding uses roughly 30 times as much memory as the input text.
_ENCODE_CHUNK_SIZE = 1024 * 1024


def get_default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordEncoder:
    """Encodes like a byte-level ``tokenizers`` BPE file that drops white space, adding no tokens.

    It remembers about ``memo_bytes`` of words and ids at most. As a shared value it lives as long
    as its Python worker, so later tasks profit from earlier ones.
    """

    def __init__(self, path: str | Tokenizer, memo_bytes: int = CACHE_BYTES):
        tokenizer = path if isinstance(path, Tokenizer) else Tokenizer.from_file(path)
        self._pre_tokenizer = PreTokenizer(tokenizer)
        self._merges = BpeMerges(tokenizer)
        single_token_ids = find_single_token_ids(tokenizer)
        self._whole = pa.array([*single_token_ids], pa.binary())
        self._whole_ids = np.array([*single_token_ids.values()])
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    @classmethod
    def shared(cls, spark: SparkSession, path: str | None) -> "Shared[WordEncoder]":
        """Broadcast an encoder to all executors. Its size scales with the vocabulary."""
        content = Path(path or get_default_tokenizer_path()).read_bytes()
        return PortableBroadcast.built(
            spark, lambda: cls(Tokenizer.from_buffer(content))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        cache_idx, offsets = self._look_up(texts)
        return segment_sums(np.diff(self._offsets)[cache_idx], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        ids = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        batch = pa.record_batch({"text": texts.cast(pa.string())})
        for chunk in split_batches_by_bytes([batch], "text", _ENCODE_CHUNK_SIZE):
            chunk_ids, offsets = self._encode(chunk["text"])
            ids.append(chunk_ids)
            lengths.append(np.diff(offsets))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cache_idx, offsets = self._look_up(texts)
        starts = self._offsets[cache_idx]
        lengths = self._offsets[cache_idx + 1] - starts
        return (
            self._ids[expand_spans(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cache index and per-text offsets, encoding and caching any misses."""
        while (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > self._memo_bytes
        ):
            self._keep_first(len(self._words) * 3 // 4)
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words = word_lists.flatten().dictionary_encode()

        dictionary_idx = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(words.dictionary), -1)
        cache_idx[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )
        misses = np.flatnonzero(cache_idx < 0)
        pre_tokenizer = self._pre_tokenizer
        is_plain = pre_tokenizer.is_plain(words.dictionary.take(misses))
        for new_idx, split_fn in (
            (misses[is_plain], pre_tokenizer.split_plain),
            (misses[~is_plain], pre_tokenizer.split_any),
        ):
            if len(new_idx):
                cache_idx[new_idx] = len(self._words) + np.arange(len(new_idx))
                new_words = words.dictionary.take(new_idx)
                self._remember(new_words, *split_fn(new_words))
        return cache_idx[words.indices.to_numpy()], lengths_to_offsets(
            word_lists.value_lengths().to_numpy()
        )

    def _keep_first(self, count: int) -> None:
        """Evict all but the first ``count`` words, since frequent words tend to be cached first."""
        self._words, self._offsets = self._words[:count], self._offsets[: count + 1]
        self._ids = self._ids[: self._offsets[-1]]

    def _remember(
        self, words: pa.Array, pre_tokens: pa.Array, pre_token_offsets: np.ndarray
    ) -> None:
        single_token_idx = pc.index_in(pre_tokens, self._whole).fill_null(-1).to_numpy()
        is_single_token = single_token_idx >= 0
        merged_ids, merged_offsets = self._merges.encode(
            pre_tokens.filter(~is_single_token)
        )
        lengths = np.ones(len(pre_tokens), np.int64)
        lengths[~is_single_token] = np.diff(merged_offsets)

        ids = np.empty(lengths.sum(), np.uint32)
        is_direct = np.repeat(is_single_token, lengths)
        ids[is_direct], ids[~is_direct] = (
            self._whole_ids[single_token_idx[is_single_token]],
            merged_ids,
        )
        end_offsets = (
            len(self._ids) + lengths_to_offsets(lengths)[pre_token_offsets[1:]]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._offsets = np.concatenate([self._offsets, end_offsets])
        self._ids = np.concatenate([self._ids, ids])


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's full ``text``, without a shuffle.

    Null text is treated as empty and has no tokens. Special-token strings count as those tokens.
    There is no text length limit. Duplicate rows are preserved, and empty input returns no rows.
    Other columns, including nulls, pass through unless an added column has the same name.
    """
    encoder = WordEncoder.shared(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", BATCH_BYTES
            )
            yield pa.array(
                np.concatenate([encoder.value.count(chunk["text"]) for chunk in chunks])
            )

    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens("text")})
