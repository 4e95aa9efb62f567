"""Byte-level BPE tokenization, vectorised across words with NumPy."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from curbline.llm.arrays import flatten_bytes, lengths_to_offsets, expand_spans

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = dict(enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), start=0x100))
# Combining marks start here, so lower code points can be normalised independently.
_FIRST_MARK = 0x300
# This byte never occurs in UTF-8, so it distinguishes added tokens from ordinary pre-tokens.
_ADDED_TOKEN_MARKER = b"\xff"
_NO_MERGE = 2**31 - 1


class PreTokenizer:
    """Split words into byte pre-tokens according to a ``tokenizers`` config.

    Latin-script words take a fast path: they are normalised with a precomputed lookup table and
    split in a single regex pass. All other words fall back to the ``tokenizers`` library.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        config = json.loads(tokenizer.to_str())
        match config["pre_tokenizer"]:
            case {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if self._split_by_library(" a \t\n\v\f\r. ") == [b"a", b"."]:
                self._pattern = regex.compile(f"{pattern}| ")
            case _:
                raise ValueError(
                    "the tokenizer must split by a pattern that drops white space"
                )
        added = sorted((token["content"] for token in config["added_tokens"]), key=len)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, reversed(added))) or '(?!)'})"
        )
        normalized = [self._normalize(chr(code)) for code in range(_FIRST_MARK)]
        self._normal = np.array([ord(chars[:1] or " ") for chars in normalized], "<u4")
        plain_chars = "".join(
            f"\\x{{{code:x}}}"
            for code, chars in enumerate(normalized)
            if len(chars) == 1
            and chars.isprintable()
            and all(chr(code) != token[0] for token in added)
        )
        self._plain_word = rf"\A[{plain_chars}]*\z"

    def is_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words eligible for the :meth:`split_plain` fast path."""
        return np.asarray(pc.match_substring_regex(words, self._plain_word))

    def split_plain(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split words on the fast path and return the pre-tokens with per-word offsets."""
        data, offsets = flatten_bytes(words)
        joined = np.insert(data, offsets[1:], ord(" ")).tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        normalized = self._normal[code_points]
        matches = pa.array(
            self._pattern.findall(normalized.tobytes().decode("utf-32-le")), pa.binary()
        )
        is_space = np.asarray(pc.equal(matches, b" "))
        ends = np.flatnonzero(is_space) - np.arange(is_space.sum())
        is_word_end = code_points[normalized == ord(" ")] == ord(" ")
        return matches.filter(~is_space), np.append(0, ends[is_word_end])

    def split_any(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split arbitrary words with the library, in the same format as :meth:`split_plain`."""
        pre_tokens = [self._split_word(word) for word in words.to_pylist()]
        return pa.array(
            chain.from_iterable(pre_tokens), pa.binary()
        ), lengths_to_offsets([*map(len, pre_tokens)])

    def _split_word(self, word: str) -> list[bytes]:
        pre_tokens = []
        for i, part in enumerate(self._added.split(word)):
            pre_tokens += (
                [_ADDED_TOKEN_MARKER + part.encode()]
                if i % 2
                else self._split_by_library(part)
            )
        return pre_tokens

    def _split_by_library(self, text: str) -> list[bytes]:
        splits = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._normalize(text))
        return [_token_to_bytes(pre_token) for pre_token, _ in splits]

    def _normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return normalizer.normalize_str(text) if normalizer else text


def find_single_token_ids(tokenizer: Tokenizer) -> dict[bytes, int]:
    """Map each pre-token that the library encodes as a single token to its token id."""
    word_suffix = tokenizer.model.end_of_word_suffix or ""
    tokenize = tokenizer.model.tokenize
    verified_ids = {
        _token_to_bytes(token.removesuffix(word_suffix)): token_id
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if token.endswith(word_suffix)
        and [subword.id for subword in tokenize(token.removesuffix(word_suffix))]
        == [token_id]
    }
    added = tokenizer.get_added_tokens_decoder().items()
    return verified_ids | {
        _ADDED_TOKEN_MARKER + token.content.encode(): token_id
        for token_id, token in added
    }


class BpeMerges:
    """Vectorised BPE merges. Each iteration applies the lowest-rank merge in every pre-token."""

    # Each iteration removes only one symbol per pre-token, so longer pre-tokens fall back to the
    # library's heap-based implementation.
    MAX_BYTES = 64

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        if (
            model["type"] != "BPE"
            or model["continuing_subword_prefix"]
            or model["dropout"]
        ):
            raise ValueError("the tokenizer must be a plain BPE model")
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._spelling = {byte: code for code, byte in _UNPRINTABLE.items()}
        alphabet = [chr(self._spelling.get(byte, byte)) for byte in range(0x100)]
        self._inner = np.array([vocabulary[char] for char in alphabet])
        self._final = np.array([vocabulary[char + word_suffix] for char in alphabet])
        self._merged = np.array(
            [vocabulary[left + right] for left, right in model["merges"]]
        )
        self._pairs = pa.array(
            [
                vocabulary[left] << 32 | vocabulary[right]
                for left, right in model["merges"]
            ]
        )

    def encode(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty pre-tokens and return the token ids with per-pre-token offsets."""
        data, offsets = flatten_bytes(pre_tokens)
        last_positions = offsets[1:] - 1
        lengths = np.diff(offsets)
        symbols = self._inner[data]
        symbols[last_positions] = self._final[data[last_positions]]
        is_long = lengths > self.MAX_BYTES
        self._merge(symbols, offsets[:-1][~is_long], lengths[~is_long])
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long], strict=True):
            byte_level_text = (
                data[start:end].tobytes().decode("latin-1").translate(self._spelling)
            )
            ids = [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
            symbols[start:end] = ids + [-1] * (end - start - len(ids))
        return symbols[symbols >= 0], lengths_to_offsets(symbols >= 0)[offsets]

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place, marking removed symbols with -1.

        Each active symbol has a sort key that packs the rank of its merge with the next symbol
        (high bits) and its position (low bits). A pre-token's minimum key therefore identifies
        its lowest-rank merge, leftmost on ties.
        """
        positions = expand_spans(starts, lengths)
        keys = (
            self._ranks(symbols[positions], np.roll(symbols[positions], -1)) << 32
            | positions
        )
        keys[lengths_to_offsets(lengths)[1:] - 1] |= _NO_MERGE << 32
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            min_keys = np.minimum.reduceat(keys, offsets[:-1])
            can_merge = min_keys >> 32 != _NO_MERGE
            merge_idx = np.flatnonzero(keys == np.repeat(min_keys, lengths))[can_merge]
            symbol_pos = _unpack_position(keys[merge_idx])
            symbols[symbol_pos], symbols[_unpack_position(keys[merge_idx + 1])] = (
                self._merged[keys[merge_idx] >> 32],
                -1,
            )

            keys[merge_idx] = _NO_MERGE << 32 | symbol_pos
            has_next = merge_idx + 2 < offsets[1:][can_merge]
            has_prev = merge_idx > offsets[:-1][can_merge]
            left = np.concatenate([merge_idx[has_next], merge_idx[has_prev] - 1])
            right = np.concatenate([merge_idx[has_next] + 2, merge_idx[has_prev]])
            ranks = self._ranks(
                symbols[_unpack_position(keys[left])],
                symbols[_unpack_position(keys[right])],
            )
            keys[left] = ranks << 32 | _unpack_position(keys[left])

            is_active = np.repeat(can_merge, lengths)
            is_active[merge_idx + 1] = False
            keys = keys[is_active]
            lengths = lengths[can_merge] - 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = pc.index_in(left << 32 | right, self._pairs)
        return ranks.fill_null(_NO_MERGE).to_numpy().astype(np.int64)


def _unpack_position(keys: np.ndarray) -> np.ndarray:
    return keys & (2**32 - 1)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNPRINTABLE).encode("latin-1")
