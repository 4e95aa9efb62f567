"""Queries that run the text operators on the ``documents``, ``pages`` and ``labels`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from curbline.llm import (
    extraction,
    layouts,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeats,
    tokens,
    toxicity,
    urls,
)
from curbline.operators.frames import create_small_df
from curbline.storage.lake import table_path
from curbline.storage.workspace import materialize

CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_LAYOUTS = 1200

# The crawl's URL policy: host, path and verdict.
URL_RULES = (
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures, whether it is too short or repetitive, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measure_cols = {name: col(name) for name in quality.compute_base_measures()}
    rules = quality.build_standard_rules(measure_cols)
    base_failed = (rules["too_short"] | rules["repetitive"]).alias("base_failed")
    evaluated = quality.evaluate_quality(docs, with_measures=True)
    return evaluated.select("doc_id", *measure_cols, base_failed, "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = tokens.count_tokens(read_table(spark, data_dir, "documents"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL policy verdict and matching rule. Unmatched pages are allowed."""
    rules = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified = urls.classify_urls(
        read_table(spark, data_dir, "pages"), urls.RuleIndex.build(rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return substring deduplication counts for each document and a digest of the remaining bytes."""
    deduplicated = repeats.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a token checksum."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on synthetic layouts."""
    model = extraction.fit_extractor(
        layouts.generate_synthetic_pages(spark, TRAINING_LAYOUTS)
    )
    pages = extraction.extract_main_text(read_table(spark, data_dir, "pages"), model)
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training.

    ``predicted`` uses the default threshold, and ``flagged`` uses the per-language threshold.
    """
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    scores = materialize(scored.select("doc_id", "lang", "score"))
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.flag_by_language(
        scores, toxicity.tune_language_thresholds(scores, labels)
    ).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )
