"""Document quality rules, applied as a cascade that short-circuits on the first rejection.

Each rule's runtime and rejection rate are profiled on a sample. Rules then run in descending order
of rejections per second, so expensive rules see only rows that pass the cheap ones. The order
affects the cost and the reported reason, but never whether a row is kept. No Python runs on the
executors.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from curbline.functions.columns import let
from curbline.llm.words import WORD_PATTERN, null_to_empty, word_count, words
from curbline.operators.frames import select_without_inlining
from curbline.storage.workspace import materialized

WINDOW_WORDS = 8
SAMPLE_ROWS = 1000

_MIN_SECONDS = 1e-3
_SHARED_MEASURES = ("n_words", "word_chars")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet. Percentages are of its words, lines or word characters."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 20
    max_duplicate_line_percent: int = 40
    min_mean_word_length: int = 2
    max_mean_word_length: int = 20
    min_letter_percent: int = 50
    max_capital_percent: int = 50


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and runtime, measured on a sample."""

    name: str
    rejected_share: float
    seconds: float


def compute_base_measures(text_col: str = "text") -> dict[str, Column]:
    """Return expressions for document-level counts. All are 0 for null or empty text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words in repeated 8-word windows.
    """
    n_dup_lines = let(
        _lines(text_col), lambda lines: size(lines) - size(array_distinct(lines))
    )
    return {
        "n_words": word_count(text_col),
        "word_chars": _length_without(text_col, r"[\x20\x09-\x0D]+"),
        "n_symbols": length(null_to_empty(text_col))
        - _length_without(text_col, "[#*$%&|<>]+"),
        "n_dup_lines": n_dup_lines.cast("long"),
        "n_repeat_words": let(words(text_col), _count_repeated_words).cast("long"),
    }


def build_standard_rules(
    measures: Mapping[str, Column],
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> dict[str, Column]:
    """Return the rejection conditions, keyed by rule name.

    ``measures`` holds the expressions from :func:`compute_base_measures`, or precomputed columns.
    """
    n_words = measures["n_words"]
    word_chars = measures["word_chars"]
    n_lines = size(_lines(text_col)).cast("long")
    n_letters = _length_without(text_col, r"[^\p{L}\p{M}]+")
    n_uppercase = length(null_to_empty(text_col)) - _length_without(
        text_col, r"\p{Lu}+"
    )
    word_length_bounds = (
        thresholds.min_mean_word_length,
        thresholds.max_mean_word_length,
    )
    return {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * measures["n_repeat_words"]
        > thresholds.max_repeat_percent * n_words,
        "symbols": 100 * measures["n_symbols"]
        > thresholds.max_symbols_per_100_words * n_words,
        "same_lines": 100 * measures["n_dup_lines"]
        > thresholds.max_duplicate_line_percent * n_lines,
        "word_length": ~let(
            try_divide(word_chars, n_words), lambda x: x.between(*word_length_bounds)
        ),
        "few_letters": 100 * n_letters < thresholds.min_letter_percent * word_chars,
        "shouting": 100 * n_uppercase > thresholds.max_capital_percent * word_chars,
    }


def profile_rules(sample: DataFrame, rules: Mapping[str, Column]) -> list[RuleProfile]:
    """Profile each rule on the sample and sort by rejections per second, highest first."""
    with materialized(sample.repartition(1)) as materialized_sample:

        def profile_condition(condition: Column) -> tuple[float, float]:
            start_time = time.perf_counter()
            (rejection_rate,) = materialized_sample.agg(
                avg(condition.cast("int"))
            ).first()
            return rejection_rate or 0.0, time.perf_counter() - start_time

        overhead = min(profile_condition(length("text") > 0)[1] for _ in range(2))
        results = {
            name: profile_condition(condition) for name, condition in rules.items()
        }
    profiles = [
        RuleProfile(name, rejection_rate, max(seconds - overhead, _MIN_SECONDS))
        for name, (rejection_rate, seconds) in results.items()
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected_share / profile.seconds,
            profile.seconds,
        ),
    )


def first_rejecting_rule(
    rules: Mapping[str, Column], profiles: Sequence[RuleProfile]
) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules are not evaluated."""
    return coalesce(*(when(rules[profile.name], profile.name) for profile in profiles))


def evaluate_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    with_measures: bool = False,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Apply the quality rules to each row's ``text``, adding ``rejected_by`` and ``kept``.

    ``n_words`` and ``word_chars``, which most rules need, are also added, and ``with_measures``
    adds all of :func:`compute_base_measures`. A sample of about ``sample_rows`` rows is used only
    to order the rules.

    Null or empty text is rejected as too short, long text is never truncated, and a value exactly
    at a threshold passes. Duplicate rows are preserved and get the same result, and empty input
    returns no rows. Other columns pass through, including nulls, unless an added column has the
    same name.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    measures = compute_base_measures()
    precomputed = (
        measures
        if with_measures
        else {name: measures[name] for name in _SHARED_MEASURES}
    )
    docs, sample = (
        select_without_inlining(df.withColumns(precomputed), "*")
        for df in (docs, sample)
    )
    rules = build_standard_rules(
        measures | {name: col(name) for name in precomputed}, thresholds
    )
    reason = first_rejecting_rule(rules, profile_rules(sample, rules))
    evaluated = select_without_inlining(docs.withColumn("rejected_by", reason), "*")
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def _length_without(text_col: str, pattern: str) -> Column:
    return length(regexp_replace(null_to_empty(text_col), pattern, "")).cast("long")


def _lines(text_col: str) -> Column:
    return F.filter(
        split(null_to_empty(text_col), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated windows.

    A cheap hash check rules out most documents; the rest have their windows compared as text.
    """
    n_windows = size(tokens) - WINDOW_WORDS + 1
    starts = sequence(lit(1), n_windows)
    window_hashes = let(
        transform(tokens, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, WINDOW_WORDS))
        ),
    )

    def build_window(start: Column) -> Column:
        text = array_join(F.slice(tokens, start, WINDOW_WORDS), " ")
        return struct(text.alias("text"), start.alias("start"))

    repeated_starts = let(
        sort_array(transform(starts, build_window)), _find_repeated_window_starts
    )
    all_distinct = (n_windows < 2) | (size(array_distinct(window_hashes)) == n_windows)
    return when(all_distinct, 0).otherwise(let(repeated_starts, _count_covered_words))


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the ascending start positions of repeated windows. ``windows`` must be sorted by text."""

    def has_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["text"] == prev_window["text"]) | (
            window["text"] == next_window["text"]
        )

    return sort_array(F.filter(windows, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return aggregate(new_word_counts, lit(0), lambda total, count: total + count)
