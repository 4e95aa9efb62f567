"""Toxicity scoring with a convolutional network and per-language thresholds."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from curbline.llm.arrays import split_batches_by_bytes
from curbline.llm.convnet import TextCnn, sigmoid
from curbline.llm.sharing import PortableBroadcast
from curbline.llm.superminhash import build_shingle_sets
from curbline.llm.words import null_to_empty
from curbline.operators.lookup import LookupTable, lookup
from curbline.storage.workspace import materialized

DEFAULT_THRESHOLD = 0.3
MIN_LABELS = 10

_NUM_BINS = 100


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample, the only documents collected to the driver."""

    docs_per_label: int = 2500
    max_bytes: int = 16 * 1024 * 1024


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> TextCnn:
    """Train a classifier on a deterministic sample of full texts, using ``labels(doc_id, toxic)``.

    Null labels and ids are ignored, and conflicting labels for an id resolve to the maximum.
    Near-duplicate texts are deduplicated, since their words are not independent evidence. The
    sample over-represents the minority class, so the intercept is corrected for the class prior.
    With no labelled text, the model gives every text the same low score.
    """
    unique_labels = _deduplicate_labels(labels).withColumn("draw", xxhash64("doc_id"))
    negatives, positives = (
        unique_labels.filter(col("toxic") == label)
        .orderBy("draw")
        .limit(limits.docs_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    sampled = texts.join(broadcast(negatives.union(positives)), "doc_id").distinct()
    text_bytes = octet_length("text")
    cumulative_bytes = F.sum(text_bytes).over(Window.orderBy("draw", "text"))
    with materialized(sampled.filter(text_bytes <= limits.max_bytes)) as candidates:
        capped_sample = candidates.withColumn("bytes", cumulative_bytes).filter(
            col("bytes") <= limits.max_bytes
        )
        table = capped_sample.toArrow().sort_by(
            [("draw", "ascending"), ("bytes", "ascending")]
        )

    first_row_by_key: dict[tuple, int] = {}
    shingles, offsets = build_shingle_sets(table["text"], 3)
    for row, label in enumerate(table["toxic"].to_pylist()):
        first_row_by_key.setdefault(
            (label, *shingles[offsets[row] : offsets[row + 1]][:1]), row
        )
    deduplicated = table.take(pa.array(first_row_by_key.values(), pa.int64()))
    model = TextCnn.fit(deduplicated["text"], deduplicated["toxic"].to_numpy())

    class_counts = np.array(
        unique_labels.agg(*(count_if(col("toxic") == x) for x in (0, 1))).first()
    )
    clean_log_ratio, toxic_log_ratio = np.log(
        (class_counts + 1) / (np.bincount(deduplicated["toxic"], minlength=2) + 1)
    )
    return replace(model, intercept=model.intercept + toxic_log_ratio - clean_log_ratio)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on the row's full ``text``.

    Null text is scored as empty, and there is no text length limit. Duplicate rows are preserved,
    and empty input returns no rows. Other columns, including nulls, pass through, but an existing
    ``score`` column is overwritten.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", 1024 * 1024
            )
            logits = np.concatenate(
                [broadcast_model.value.logits(chunk["text"]) for chunk in chunks]
            )
            yield pa.array(sigmoid(logits.astype(np.float64)))

    return docs.withColumn("score", score("text"))


def tune_language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 on all labelled rows of each ``lang``.

    Thresholds are searched in steps of 0.01, and ties go to the closest to ``DEFAULT_THRESHOLD``.
    Null languages and languages with fewer than ``MIN_LABELS`` rows in either class are omitted.
    """
    toxic, score_bin = col("toxic"), col("level")
    histogram = (
        scored.select("doc_id", "lang", floor(col("score") * _NUM_BINS).alias("level"))
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("lang", "level", "toxic")
        .count()
    )
    count, cutoff = col("count"), col("cut")
    cutoff_stats = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(_NUM_BINS - 1))))
        .groupBy("lang", "cut")
        .agg(
            F.sum(count * toxic).alias("toxic"),
            F.sum(count * (1 - toxic)).alias("clean"),
            F.sum(count * (score_bin >= cutoff).cast("int")).alias("flagged"),
            F.sum(count * toxic * (score_bin >= cutoff).cast("int")).alias("caught"),
        )
        .filter((least("toxic", "clean") >= MIN_LABELS) & col("lang").isNotNull())
    )
    f1 = 2 * col("caught") / (col("flagged") + toxic)
    ranking_key = struct(f1, -F.abs(cutoff - DEFAULT_THRESHOLD * _NUM_BINS), cutoff)
    return cutoff_stats.groupBy("lang").agg(
        (max_by(cutoff, ranking_key) / _NUM_BINS).alias("threshold")
    )


def flag_by_language(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (``DEFAULT_THRESHOLD`` if missing) and ``flagged``."""
    joined = lookup(scored.drop("threshold"), LookupTable.measured(thresholds, "lang"))
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "flagged": col("score") >= threshold}
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic") != 0).cast("int").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
