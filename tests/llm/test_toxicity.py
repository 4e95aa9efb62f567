"""Tests for toxicity scoring on held-out labels. Nonsense words stand in for toxic terms."""

import pytest
from pyspark.sql.functions import count_if, lit

from curbline.llm import queries, toxicity
from curbline.operators.frames import create_small_df
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"


def test_held_out_accuracy_on_sample_documents(spark, large_dir):
    held_out_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    predictions_df = held_out_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion = {
        (pred, label): n
        for pred, label, n in predictions_df.groupBy("predicted", "toxic")
        .count()
        .collect()
    }
    assert confusion[1, 1] > 0.9 * (confusion[1, 1] + confusion.get((0, 1), 0))
    assert confusion.get((1, 0), 0) < 0.02 * confusion[0, 0]


def test_scores_edge_case_rows_and_detects_toxic_term_at_end_of_long_text(spark):
    texts = [generate_text(i, 10 + i) + " grumblewort" * (i % 2) for i in range(120)]
    labels_df = create_small_df(
        spark, [*((i, i % 2) for i in range(120)), (1, None), (None, 1)], LABEL_SCHEMA
    )
    model = toxicity.fit_toxicity(documents(spark, texts, "toxic", "draw"), labels_df)
    long_text = generate_text(999, 30_000)
    docs_df = documents(
        spark,
        [f"{long_text} GRUMBLEWORT!", long_text, *EDGE_CASE_TEXTS, (None, long_text)],
        "score",
    )
    scored_df = toxicity.score_toxicity(docs_df, model)
    toxic_score, *clean_scores = (
        score for _, score in rows(scored_df, "doc_id", "score")
    )
    assert (
        toxic_score >= toxicity.DEFAULT_THRESHOLD > max(clean_scores)
        and min(clean_scores) >= 0
    )
    assert clean_scores[1] == clean_scores[2] and clean_scores[0] == pytest.approx(
        clean_scores[-1], rel=1e-4
    )
    assert not toxicity.score_toxicity(documents(spark, []), model).collect()


def test_model_fitted_without_labels_scores_below_threshold(spark):
    docs_df = documents(spark, ["any words"])
    model = toxicity.fit_toxicity(docs_df, create_small_df(spark, [], LABEL_SCHEMA))
    assert (
        toxicity.score_toxicity(docs_df, model).first().score
        < toxicity.DEFAULT_THRESHOLD
    )


def test_tunes_threshold_for_each_language_with_enough_labels(spark):
    groups = [("high", 0.555, 0.9, 10), ("low", 0.01, 0.105, 10), ("rare", 0.6, 0.9, 9)]
    cases = [
        (lang, score, label)
        for lang, *scores, count in [*groups, (None, 0.1, 0.2, 10)]
        for label, score in [*enumerate(scores)] * count
    ]
    records = [(i, *case) for i, case in enumerate(cases)]
    labels_df = create_small_df(
        spark, records, "doc_id long, lang string, score double, toxic int"
    )
    scored_df = labels_df.drop("toxic").withColumn("threshold", lit("theirs"))
    flagged_df = toxicity.flag_by_language(
        scored_df, toxicity.tune_language_thresholds(scored_df, labels_df)
    )
    counts_df = flagged_df.groupBy("lang", "threshold").agg(count_if("flagged"))
    assert rows(counts_df) == [
        ("high", 0.56, 10),
        ("low", 0.1, 10),
        ("rare", 0.3, 18),
        (None, 0.3, 0),
    ]
