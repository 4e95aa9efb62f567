"""Tests that fingerprints estimate the generalised Jaccard similarity."""

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from curbline.llm.fingerprints import fingerprint, estimate_similarity
from tests.builders import physical_plan, rows
from tests.llm.corpus import documents, generate_text

# Pairs of weight vectors over the same terms.
SHAPES = [
    ([1], [2]),
    ([1, 10], [10, 1]),
    ([3, 1, 0, 40], [5, 1, 2, 25]),
    ([1] * 60 + [0] * 30, [0] * 30 + [1] * 60),
    ([90] + [1] * 90, [30] + [1] * 90),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    trials = 100
    texts = [
        "".join(f"t{trial}x{term} " * weight for term, weight in enumerate(weights))
        for weight_pair in SHAPES
        for trial in range(trials)
        for weights in weight_pair
    ]
    by_pair = fingerprint(documents(spark, texts)).groupBy(expr("doc_id DIV 2"))
    estimates = rows(
        by_pair.agg(estimate_similarity(F.min("fingerprint"), F.max("fingerprint")))
    )
    for index, (left, right) in enumerate(SHAPES):
        mean_rate = mean(
            rate for _, rate in estimates[index * trials : (index + 1) * trials]
        )
        exact_similarity = sum(map(min, left, right)) / sum(map(max, left, right))
        assert mean_rate == pytest.approx(exact_similarity, abs=0.02)


def test_fingerprint_handles_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    texts = [
        None,
        "",
        " \n",
        "b a a",
        "A\ta  B",
        "a b",
        long_text,
        long_text + " x" * 50_000,
    ]
    df = documents(spark, [*texts, (5, "a b"), (None, "a b")], "sample", "term", "r")
    result = fingerprint(df)
    fingerprints = dict(result.collect())
    assert fingerprints[0] == fingerprints[1] == fingerprints[2] == "0" * 512
    assert fingerprints[3] == fingerprints[4] and fingerprints[5] == fingerprints[None]
    assert sorted(Counter(fingerprints.values()).values()) == [1, 1, 2, 2, 3]
    assert "Python" not in physical_plan(result)
    assert not fingerprint(documents(spark, [])).collect()
