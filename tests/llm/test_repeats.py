"""Tests for substring deduplication and its string merge against brute-force references."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import anchors, repeats
from curbline.llm.arrays import lengths_to_offsets
from curbline.llm.string_merge import Runs
from tests.builders import physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5).map(bytes)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1).map(sorted), min_size=1, max_size=9))
def test_merging_front_coded_runs_returns_sorted_strings_and_lcp_lengths(runs):
    strings = [string for run in runs for string in run]
    matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 5)
    encoded = Runs.front_coded(matrix, lengths_to_offsets([len(run) for run in runs]))
    order, lcp_lengths = encoded.merge()
    merged = [bytes(row) for row in encoded.decode(order, range(5))]
    assert merged == sorted(strings) == [strings[i] for i in order]
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def brute_force_remove_repeats(docs, length):
    """Yield the ID, byte length, removed spans and remaining bytes of each document."""
    ranked_docs = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in docs
    ]
    first_seen_rank = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - length + 1):
            first_seen_rank.setdefault(data[start : start + length], rank)
    for (doc_id, _), (rank, data) in zip(docs, ranked_docs, strict=True):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank[data[start : start + length]] < rank:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


def assert_matches_brute_force(result_df, docs, length):
    result_rows = result_df.collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.removed)], row.kept_bytes)
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(docs, length), key=repr
    )


def test_edge_case_rows_match_brute_force_and_texts_are_shuffled_once(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    min_match = "".join(map(chr, range(33, 83)))
    docs = [
        *enumerate(
            EDGE_CASE_TEXTS
            + [long_text, long_text[90_000:], "a" * 200_000, "ab" * 40 + "a" * 50]
        ),
        *enumerate(
            [
                min_match[:25],
                min_match[25:],
                min_match,
                min_match[1:] + " ",
                f" {min_match}{min_match} ",
            ],
            20,
        ),
        *(
            (
                100 + i,
                f"{generate_text(10 + i, i)} {passage[i:]} {generate_text(90 + i, 3)}",
            )
            for i in range(40)
        ),
        *[(-5, generate_text(3, 20))] * 2,
        *[(None, passage + generate_text(4, 20))] * 2,
    ]
    docs_df = documents(spark, docs, "n_bytes", "block", "rank", "a.b")
    result_df = repeats.remove_duplicate_substrings(docs_df, block_bytes=50_000)
    assert_matches_brute_force(result_df, docs, 50)
    assert physical_plan(result_df).count("ReusedExchange") == 2
    assert result_df.columns == [
        "doc_id",
        "block",
        "rank",
        "a.b",
        "n_bytes",
        "removed",
        "kept_bytes",
    ]


@pytest.mark.parametrize("length", [2, 13])
def test_repetitive_random_texts_match_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "MAX_SPLITTERS", 2)
    monkeypatch.setattr(anchors, "_ANCHORS_AT_ONCE", 64)
    rng = random.Random(length)
    docs = [(i, "".join(rng.choices("a\x00", k=rng.randrange(120)))) for i in range(90)]
    result_df = repeats.remove_duplicate_substrings(
        documents(spark, docs), length, block_bytes=1000
    )
    assert_matches_brute_force(result_df, docs, length)


def test_removed_span_can_expand_to_character_boundaries(spark):
    shared_text = "m" * 50
    docs_df = documents(spark, [f"©{shared_text}é", f"aé{shared_text}èz"])
    result_df = repeats.remove_duplicate_substrings(docs_df, whole_characters=True)
    assert rows(result_df.filter("doc_id = 1"), "kept_bytes") == [(b"az",)]


def test_empty_input_returns_no_rows(spark):
    assert not repeats.remove_duplicate_substrings(documents(spark, [])).collect()
