"""Test signatures against reference SuperMinHash, and near-duplicate groups against brute force."""

import itertools
import random

import numpy as np
import pytest

from curbline.llm import near_duplicates, superminhash
from curbline.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets
from curbline.llm.near_duplicates import group_near_duplicates
from curbline.operators import lookup
from tests.builders import rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def compute_reference_signature(elements, size):
    slots = [int(superminhash.EMPTY_SLOT)] * size
    for element in elements.view(np.uint64):
        permutation = list(range(size))
        hashes = mix64(
            element + GOLDEN_RATIO_64 * np.arange(1, size + 1, dtype=np.uint64)
        )
        for rank, bits in enumerate(hashes.tolist()):
            swap_index = rank + ((bits >> 32) * (size - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            slots[permutation[rank]] = min(
                slots[permutation[rank]], rank << 32 | bits % 2**32
            )
    return slots


def test_early_termination_does_not_change_signatures():
    offsets = lengths_to_offsets([1, 0, 2, 9, 300])
    elements = np.random.default_rng(0).integers(-(2**63), 2**63, offsets[-1])
    element_sets = np.split(elements, offsets[1:-1])
    expected = [
        compute_reference_signature(element_set, 16) for element_set in element_sets
    ]
    assert superminhash.compute_signatures(elements, offsets, 16).tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    unions = np.random.default_rng(1).integers(0, 2**63, (2000, 40))
    left, right = (
        superminhash.compute_signatures(subsets.ravel(), 30 * np.arange(2001), 128)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


def brute_force_near_duplicates(docs):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in docs]
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for (a, left), (b, right) in itertools.combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and left
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return [
        (i, len(shingles), min(groups[i]), min(groups[i]) == i)
        for i, shingles in shingle_sets
    ]


def test_grouping_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = generate_text(1, 400).split()
    long_text = generate_text(2, 40_000)
    at_threshold = [
        " ".join(generate_text(3, 44).split()[:count]) for count in (44, 34)
    ]
    below_threshold = [
        " ".join(generate_text(4, 44).split()[:count]) for count in (44, 33)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(200, -1, -10)]
    short_texts = [
        "a b",
        "A\tB ",
        "a b c",
        "É b",
        "é b",
        "a b c d e",
        "a b c d e a b c d e",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        *chain,
        *short_texts,
        long_text,
        long_text[900:],
    ]
    docs = [*enumerate(texts), *[(None, chain[0])] * 2, *[(-7, chain[5])] * 2]
    result = group_near_duplicates(documents(spark, docs, "kept", "bucket", "leader"))
    assert_same_rows(rows(result), brute_force_near_duplicates(docs))


def test_finds_all_near_duplicates_in_single_skewed_bucket(spark, monkeypatch):
    def assign_single_bucket(slots, bands):
        return np.zeros((len(slots), bands), np.int64)

    monkeypatch.setattr(superminhash, "band_keys", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 40)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    rng = random.Random(0)
    base_words = generate_text(1, 100).split()
    boilerplate = generate_text(2, 80)

    def replace_random_words(count):
        positions = rng.sample(range(100), count)
        return " ".join(
            "edit" if index in positions else word
            for index, word in enumerate(base_words)
        )

    texts = [
        generate_text(3, 50),
        *(replace_random_words(rng.randint(1, 5)) for _ in range(90)),
        *(f"{boilerplate} {generate_text(10 + i // 2, 14 + i)}" for i in range(30)),
    ]
    result = group_near_duplicates(
        documents(spark, texts), near_duplicates.SimilarityConfig(bands=1)
    )
    assert_same_rows(rows(result), brute_force_near_duplicates(list(enumerate(texts))))
