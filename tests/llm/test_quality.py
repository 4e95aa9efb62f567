"""Tests for quality measures against hand-computed values, rule ordering and short-circuiting."""

from pyspark.sql.functions import col, lit, raise_error, repeat, sha2

from curbline.llm import quality
from tests.builders import physical_plan, rows
from tests.llm.corpus import documents, generate_text

EIGHT_WORD_TEXT = "a b c d e f g h"


def test_base_measures_for_edge_case_texts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n\t\n \n": (0, 0, 0, 0, 0),
        "😀é\u00a0x <#>": (2, 7, 3, 0, 0),
        "x\nx\nx \n\n\nx\r": (4, 4, 0, 1, 0),
        "a " * 8: (8, 8, 0, 0, 0),
        "a " * 9: (9, 9, 0, 0, 9),
        f"{EIGHT_WORD_TEXT} x\ny {EIGHT_WORD_TEXT.replace(' ', '  ')} a b": (
            20,
            20,
            0,
            0,
            16,
        ),
        "word " * 100_000: (100_000, 400_000, 0, 0, 100_000),
    }
    docs_df = documents(spark, [*expected, (None, "a"), (None, "a")], "n_words", "kept")
    result_df = quality.evaluate_quality(docs_df, with_measures=True)
    actual = rows(result_df, "doc_id", *quality.compute_base_measures(), "kept")
    expected_rows = [(i, *counts, False) for i, counts in enumerate(expected.values())]
    assert actual == expected_rows + [(None, 1, 1, 0, 0, 0, False)] * 2
    assert "Python" not in physical_plan(result_df) and "Exchange" not in physical_plan(
        result_df
    )


def test_each_rule_rejects_violations_and_accepts_values_at_threshold(spark):
    nine_gram = generate_text(9, 9)
    expected = {
        generate_text(1, 20): None,
        generate_text(1, 19): "too_short",
        f"{nine_gram} {generate_text(2, 42)} {nine_gram}": None,
        f"{nine_gram} {generate_text(2, 41)} {nine_gram}": "repetitive",
        generate_text(3, 20) + "####": None,
        generate_text(3, 20) + "#####": "symbols",
        f"{generate_text(4, 30)}\nend\nsame\nsame\nsame": None,
        f"{generate_text(4, 30)}\nsame\nsame\nsame": "same_lines",
        " ".join("abcdefghijklmnopqrstuvwxyz"): "word_length",
        " ".join(map(str, range(100, 130))): "few_letters",
        generate_text(5, 30).upper(): "shouting",
    }
    result_df = quality.evaluate_quality(documents(spark, [*expected]))
    actual = rows(result_df, "doc_id", "rejected_by", "kept")
    assert actual == [
        (i, rule, rule is None) for i, rule in enumerate(expected.values())
    ]


def test_rules_are_ordered_by_rejections_per_second(spark):
    is_even = col("doc_id") % 2 == 0
    slow_predicate = sha2(repeat("text", 100_000), 512) != "0"
    rules = {"never": lit(False), "slow": slow_predicate & is_even, "fast": is_even}
    profiles = quality.profile_rules(
        documents(spark, [generate_text(i, 10) for i in range(40)]), rules
    )
    rejection_rates = [(profile.name, profile.rejected_share) for profile in profiles]
    assert rejection_rates == [("fast", 0.5), ("slow", 0.5), ("never", 0.0)]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = {"later": raise_error(lit("evaluated")).isNull(), "first": col("id") >= 0}
    profiles = [quality.RuleProfile(name, 0, 0) for name in ("first", "later")]
    assert (
        rows(spark.range(2).select(quality.first_rejecting_rule(rules, profiles)))
        == [("first",)] * 2
    )
