"""A convolutional text classifier (Kim, 2014) over hashed words, trained in numpy.

Each word is embedded using two hashes: one of the word and one of its stem. Filters of several
widths are convolved over the embeddings and max-pooled within each chunk of words. A logistic
output layer then combines each filter's max and mean activation across the text's chunks.

Max pooling only propagates gradients to the highest-scoring windows, so with random initialisation
it would rarely discover sparse predictive words. The first embedding channel is therefore computed
from counts rather than learnt: it holds the smoothed log-odds ratio of the word or stem.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbline.llm.arrays import (
    hash_spans,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    expand_spans,
)
from curbline.llm.word_hashes import SPLIT_ON_PUNCTUATION, find_word_spans

EMBEDDING_BUCKETS = 2**20
CHANNELS = 4
STEM_BYTES = 6
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
CHUNK_WORDS = 32

_MAX_WIDTH = max(WIDTHS)
_PRIOR_COUNT, _MOST_PER_TEXT = 8.0, 4
_CHUNKS_PER_BATCH = 256
_BATCH_TEXTS = 16
_LEARNING_RATE = 0.01
_EMBEDDING_RATE = 0.01
_WORD_DROPOUT = 0.1


@dataclass(frozen=True)
class TextCnn:
    """A trained text CNN. Embedding row 0 is all zeros, reserved for padding and unknown words."""

    slots: np.ndarray
    keys: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int = 600, seed: int = 0
    ) -> "TextCnn":
        """Train on full texts with 0/1 labels, minimising cross-entropy over mini-batches."""
        rng = np.random.default_rng(seed)
        hashes, offsets = _hash_words_and_stems(texts)
        counts = _Counts.of(hashes, offsets, labels)
        model = cls._initial(counts, rng)
        token_ids = model._rows(hashes)
        trainer = _Trainer(model)
        for _ in range(steps if len(labels) else 0):
            batch = rng.choice(
                len(labels), min(len(labels), _BATCH_TEXTS), replace=False
            )
            lengths = np.diff(offsets)[batch]
            indices = expand_spans(offsets[batch], lengths)
            mask = rng.random((len(indices), 2)) >= _WORD_DROPOUT
            log_odds = counts.left_out_evidence(
                indices, np.repeat(labels[batch], lengths)[:, None]
            )
            trainer.step(
                token_ids[indices] * mask, log_odds * mask, lengths, labels[batch]
            )
        return model

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of label 1 for each text, without truncation."""
        hashes, offsets = _hash_words_and_stems(texts)
        token_ids, chunk_offsets = _pad_to_chunks(self._rows(hashes), np.diff(offsets))
        maxima = []
        stride = _CHUNKS_PER_BATCH * CHUNK_WORDS
        for start in range(0, len(token_ids) - _MAX_WIDTH, stride):
            inputs = self.embeddings.take(
                token_ids[start : start + stride + _MAX_WIDTH], axis=0
            )
            maxima.append(self.respond(_sliding_windows(inputs)).max(axis=1))
        pooled = _max_mean_pool(
            np.maximum(np.concatenate(maxima) + self.biases, 0), chunk_offsets
        )
        return (pooled * self.weights).sum(axis=(1, 2)) + self.intercept

    def respond(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by (chunk, position, filter)."""
        return (windows @ self.filters.T).reshape(-1, CHUNK_WORDS, len(self.filters))

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        """Look up embedding rows, checking the full hash so bucket collisions map to row 0."""
        token_ids = self.slots.take(hashes.view(np.int64) & (EMBEDDING_BUCKETS - 1))
        return token_ids * (self.keys.take(token_ids) == hashes)

    @classmethod
    def _initial(cls, counts: "_Counts", rng: np.random.Generator) -> "TextCnn":
        """Initialise from hashes seen at least twice, keeping the most predictive per bucket."""
        log_odds = counts.evidence(counts.positive, counts.negative)
        candidates = np.flatnonzero(counts.positive + counts.negative > 1)
        buckets = counts.keys[candidates].view(np.int64) & (EMBEDDING_BUCKETS - 1)
        order = np.lexsort((-np.abs(log_odds[candidates]), buckets))
        selected = order[run_offsets(buckets[order])[:-1]]
        slots = np.zeros(EMBEDDING_BUCKETS, np.int32)
        slots[buckets[selected]] = 1 + np.arange(len(selected))
        keys = np.concatenate(
            [np.zeros(1, np.uint64), counts.keys[candidates[selected]]]
        )
        embeddings = np.zeros((len(keys), CHANNELS), np.float32)
        embeddings[1:, 0] = log_odds[candidates[selected]]

        mask = _filter_mask()
        widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
        filters = rng.normal(0, 0.1, mask.shape)
        filters[:, ::CHANNELS] += 0.5 / widths[:, None]
        biases = (
            -np.tile(np.linspace(0.5, 2.5, FILTERS_PER_WIDTH), len(WIDTHS)) / widths
        )
        params = filters * mask, biases, np.full((2, len(mask)), 0.2), np.array([-3.0])
        return cls(
            slots, keys, embeddings, *(param.astype(np.float32) for param in params)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class _Counts:
    """Per-label counts of each distinct hash, with each text's contribution capped.

    For each hash occurrence, ``numbers`` holds its index into ``keys`` and ``own`` holds the
    count contributed by its text.
    """

    keys: np.ndarray
    numbers: np.ndarray
    own: np.ndarray
    positive: np.ndarray
    negative: np.ndarray
    base_rate: float

    @classmethod
    def of(
        cls, hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "_Counts":
        encoded = pa.array(hashes.ravel()).dictionary_encode()
        keys = encoded.dictionary.to_numpy()
        key_ids = encoded.indices.to_numpy().reshape(-1, 2)
        negative, positive = totals = np.zeros((2, len(keys)), np.float32)
        term_freq = np.zeros(key_ids.shape, np.uint8)
        for label, start, end in zip(labels, offsets[:-1], offsets[1:], strict=True):
            unique_ids, _, inverse, counts = np.unique_all(key_ids[start:end])
            counts = np.minimum(counts, _MOST_PER_TEXT)
            totals[label, unique_ids] += counts
            term_freq[start:end] = counts[inverse]
        base_rate = (positive.sum() + 1) / (totals.sum() + 2)
        return cls(keys, key_ids, term_freq, positive, negative, base_rate)

    def evidence(self, positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
        log_positive = np.log1p(positive / (_PRIOR_COUNT * self.base_rate))
        return log_positive - np.log1p(negative / (_PRIOR_COUNT * (1 - self.base_rate)))

    def left_out_evidence(
        self, word_indices: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return log-odds ratios that exclude each word's own text, to avoid target leakage."""
        key_ids = self.numbers[word_indices]
        term_freq = self.own[word_indices]
        positive = self.positive[key_ids]
        negative = self.negative[key_ids]
        return self.evidence(
            positive - term_freq * labels, negative - term_freq * (1 - labels)
        )


class _Trainer:
    """Optimises the filters and output layer with Adam, and the embeddings with plain SGD."""

    def __init__(self, model: TextCnn):
        self._model = model
        self._mask = _filter_mask()
        self._parameters = model.filters, model.biases, model.weights, model.intercept
        self._moments = [np.zeros((2, *param.shape)) for param in self._parameters]
        self._steps = 0

    def step(
        self,
        token_ids: np.ndarray,
        log_odds: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        model = self._model
        padded_ids, offsets = _pad_to_chunks(token_ids, lengths)
        inputs = model.embeddings.take(padded_ids, axis=0)
        inputs[:, :, 0] = _pad_to_chunks(log_odds, lengths)[0]
        windows = _sliding_windows(inputs)
        conv_out = model.respond(windows)
        activations = np.maximum(conv_out.max(axis=1) + model.biases, 0)
        pooled = _max_mean_pool(activations, offsets)
        logits = (pooled * model.weights).sum(axis=(1, 2)) + model.intercept
        errors = (sigmoid(logits) - labels) / len(labels)

        chunk, active = np.nonzero(activations)
        text_idx = parent_indices(offsets)[chunk]
        argmax = conv_out[chunk, :, active].argmax(axis=1)
        is_max = activations[chunk, active] == pooled[text_idx, 0, active]
        w_max, w_mean = model.weights[:, active]
        d_activations = errors[text_idx] * (
            w_max * is_max + w_mean / np.diff(offsets)[text_idx]
        )
        d_conv = d_activations * (active == np.arange(len(model.filters))[:, None])
        positions = CHUNK_WORDS * chunk + argmax

        d_inputs = (d_activations[:, None] * model.filters[active]).reshape(
            -1, CHANNELS
        )
        d_inputs[:, 0] = 0
        rows = padded_ids[positions[:, None] + np.arange(_MAX_WIDTH)].ravel()
        np.subtract.at(
            model.embeddings, rows, (_EMBEDDING_RATE * d_inputs).astype(np.float32)
        )
        model.embeddings[0] = 0
        d_filters = d_conv @ windows[positions] * self._mask
        self._adam(
            d_filters, d_conv.sum(axis=1), np.tensordot(errors, pooled, 1), errors.sum()
        )

    def _adam(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        step_size = (
            _LEARNING_RATE * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for param, (mean, mean_sq), gradient in zip(
            self._parameters, self._moments, gradients
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, starts, lengths, offsets = find_word_spans(texts, SPLIT_ON_PUNCTUATION)
    stem_hashes = ~hash_spans(data, starts, np.minimum(lengths, STEM_BYTES))
    return np.column_stack([hash_spans(data, starts, lengths), stem_hashes]), offsets


def _pad_to_chunks(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad each text to a whole number of chunks so that no window spans two texts."""
    chunk_offsets = lengths_to_offsets((lengths + _MAX_WIDTH) // CHUNK_WORDS + 1)
    padded = np.zeros((CHUNK_WORDS * chunk_offsets[-1] + _MAX_WIDTH, 2), values.dtype)
    padded[expand_spans(CHUNK_WORDS * chunk_offsets[:-1], lengths)] = values
    return padded, chunk_offsets


def _sliding_windows(inputs: np.ndarray) -> np.ndarray:
    stride = 2 * CHANNELS
    views = np.lib.stride_tricks.sliding_window_view(
        inputs.ravel(), _MAX_WIDTH * stride
    )
    return np.ascontiguousarray(views[:-1:stride])


def _max_mean_pool(activations: np.ndarray, chunk_offsets: np.ndarray) -> np.ndarray:
    mean = (
        np.add.reduceat(activations, chunk_offsets[:-1])
        / np.diff(chunk_offsets)[:, None]
    )
    return np.stack(
        [np.maximum.reduceat(activations, chunk_offsets[:-1]), mean], axis=1
    )


def _filter_mask() -> np.ndarray:
    """Return a mask that zeroes each filter beyond its width, as all are stored at max width."""
    positions = np.arange(_MAX_WIDTH).repeat(2 * CHANNELS)
    return positions < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
