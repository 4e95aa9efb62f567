"""Tests for lossless sequence packing, and for its BM25 index against a brute-force reference."""

import tracemalloc
from collections import Counter, defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curbline.llm import bm25, packing, queries, retrieval
from curbline.llm.packing import pack_documents
from curbline.llm.sharing import PortableBroadcast
from curbline.llm.tokens import get_default_tokenizer_path
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def compute_reference_bm25_scores(texts):
    """Return the BM25 score matrix, with each text as both a query (row) and a document (column)."""
    term_counts = [Counter(text.split()) for text in texts]
    vocab = sorted(set().union(*term_counts))
    tf = np.array([[counts[word] for word in vocab] for counts in term_counts])
    doc_freq = (tf > 0).sum(axis=0)
    lengths = tf.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
    term_scores = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * lengths / lengths.mean()))
    return (tf > 0) @ term_scores.T


def test_scores_match_bm25_formula(spark):
    texts = [
        " ".join(word[:3] for word in generate_text(seed, 5 + 3 * seed).split())
        for seed in range(30)
    ]
    stats = bm25.CorpusStatistics.of(documents(spark, texts))
    terms = bm25.Terms.of(pa.array(texts))
    index = bm25.InvertedIndex(terms, stats.term_weights(), stats.mean_words)
    term_counts = [Counter(text.split()) for text in texts]
    avg_length = sum(tf.total() for tf in term_counts) / len(term_counts)

    def score_term(word, tf):
        doc_freq = sum(word in counts for counts in term_counts)
        idf = np.log(1 + (len(term_counts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[word]
            * 2.2
            / (tf[word] + 1.2 * (0.25 + 0.75 * tf.total() / avg_length))
        )

    expected = [
        sum(score_term(word, tf) for word in term_counts[-1]) for tf in term_counts[:-1]
    ]
    assert index.scores(len(term_counts) - 1)[:-1] == pytest.approx(expected, rel=1e-5)


def generate_dominant_topic_texts():
    """Generate 240 synthetic texts, every third of which shares the same topic."""
    return [
        f"the own{i} " + (f"a{i} b{i}" if i % 3 else "curb meter") for i in range(240)
    ]


def test_frequent_term_scores_match_bm25_formula(spark):
    texts = generate_dominant_topic_texts()
    stats = bm25.CorpusStatistics.of(documents(spark, texts))
    terms = bm25.Terms.of(pa.array(texts))
    index = bm25.InvertedIndex(terms, stats.term_weights(), stats.mean_words)
    assert index.scores(0)[1:] == pytest.approx(
        compute_reference_bm25_scores(texts)[0, 1:], rel=1e-5
    )


def test_term_weight_stays_positive_when_bucket_count_exceeds_document_count():
    assert (
        bm25.CorpusStatistics(10, 1.0, np.array([10, 25]), 0).term_weights().min() > 0
    )


@pytest.mark.parametrize("shard_bytes", [10_000, 1_000_000])
def test_dominant_topic_documents_are_packed_together(spark, shard_bytes):
    docs_df = documents(spark, generate_dominant_topic_texts())
    pieces = pack_documents(docs_df, shard_bytes=shard_bytes).collect()
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    assert {piece.doc_id for piece in sorted_pieces[:80]} == set(range(0, 240, 3))


def test_packing_round_trips_documents_regardless_of_partitioning(spark):
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *(generate_text(i, 3 * i) for i in range(40)),
            ]
        ),
        *((100 + i, "the same words") for i in range(200)),
        *[(None, "no id"), (-1, generate_text(99, 70))] * 2,
    ]
    docs_df = documents(spark, docs, "shard", "start", "draw")
    pieces, repartitioned_pieces = (
        pack_documents(df, sequence_tokens=128, shard_bytes=20_000).collect()
        for df in (docs_df, docs_df.repartition(3))
    )
    assert set(pieces) == set(repartitioned_pieces)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id, piece["copy"]])
        tokens_by_doc[piece.doc_id, piece["copy"]] += np.frombuffer(
            piece.token_ids, "<u4"
        ).tolist()
    encode = Tokenizer.from_file(get_default_tokenizer_path()).encode
    expected = Counter((i, *encode(text or "").ids, 1) for i, text in docs)
    assert Counter((i, *ids) for (i, _), ids in tokens_by_doc.items()) == expected
    assert all(
        piece.doc_tokens == len(tokens_by_doc[piece.doc_id, piece["copy"]])
        for piece in pieces
    )

    lengths = get_sequence_lengths(pieces)
    partial_shards = [
        sequence_id >> 32 for sequence_id, length in lengths.items() if length != 128
    ]
    assert max(lengths.values()) == 128 and len(partial_shards) == len(
        set(partial_shards)
    )
    assert (
        len({piece.sequence_id >> 32 for piece in pieces if (piece.doc_id or 0) >= 100})
        > 2
    )


def test_related_documents_share_a_sequence_but_duplicates_do_not(spark):
    topics = ["red green blue", "cat dog horse", "one two three"]
    docs = [(i, topics[i % 3]) for i in range(9)] * 2
    docs_by_sequence = defaultdict(list)
    for piece in pack_documents(documents(spark, docs), sequence_tokens=12).collect():
        docs_by_sequence[piece.sequence_id].append(piece.doc_id)
    assert sorted(map(sorted, docs_by_sequence.values())) == sorted(
        [[0, 3, 6], [1, 4, 7], [2, 5, 8]] * 2
    )


def test_each_neighbour_is_top_scoring_unused_document_across_shards(spark):
    texts = [
        " ".join(word[:3] for word in generate_text(seed, 5 + seed).split())
        for seed in range(40)
    ]
    docs_df = documents(spark, texts)
    pieces = pack_documents(docs_df, sequence_tokens=400, shard_bytes=2000).collect()
    scores = compute_reference_bm25_scores(texts)
    unused = set(range(len(texts)))
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if not piece.offset:
            seed = piece.doc_id
        else:
            best_score = scores[seed, list(unused)].max()
            assert scores[seed, piece.doc_id] == pytest.approx(best_score, rel=1e-5)
        unused.discard(piece.doc_id)
    assert not unused


def test_concurrent_chains_find_neighbours_across_shards(spark):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    candidates = (
        word
        for word in sorted(tokenizer.get_vocab())
        if word.isascii() and word.isalpha()
    )
    keywords = [
        word
        for word in candidates
        if word.islower() and len(tokenizer.encode(word).ids) == 1
    ][:160]
    texts = [f"the {keyword}" for keyword in keywords * 2]
    capacity = 2 * (len(tokenizer.encode(texts[0]).ids) + 1)
    docs_df = documents(spark, texts)
    docs_by_sequence = defaultdict(list)
    for piece in pack_documents(
        docs_df, sequence_tokens=capacity, shard_bytes=8000
    ).collect():
        docs_by_sequence[piece.sequence_id].append(piece.doc_id)
    assert sorted(map(sorted, docs_by_sequence.values())) == [
        [i, i + 160] for i in range(160)
    ]


@pytest.mark.parametrize("step", [1, 3])
def test_search_returns_top_ranked_documents_from_full_and_filtered_index(spark, step):
    texts = [
        " ".join(word[:4] for word in generate_text(i, i % 40).split())
        for i in range(900)
    ]
    stats = bm25.CorpusStatistics.of(documents(spark, texts))
    docs_by_shard = dict(enumerate(np.split(np.arange(900), [1, 3, 600])))
    shards = [
        {"shard": shard_id}
        | retrieval.ShardIndex.of(bm25.Terms.of(pa.array(texts).take(shard_docs))).row()
        for shard_id, shard_docs in docs_by_shard.items()
    ]
    schema = "shard int, " + ", ".join(
        f"{name} binary" for name in retrieval.INDEX_COLUMNS
    )
    shards_df = spark.createDataFrame(shards, schema).coalesce(2)
    index = retrieval.CorpusIndex(
        shards_df, PortableBroadcast(spark, docs_by_shard), stats
    )
    retained_docs = np.arange(0, 900, step)
    seeds = retained_docs[:90]
    candidates = retained_docs[90:]
    unused = ~np.isin(np.arange(900), seeds)
    pages = index.narrowed(retained_docs).search(
        seeds, unused, np.zeros((0, 3), np.int64)
    )
    full_index = index.gathered(np.arange(900))
    for seed, (docs, _) in zip(seeds, pages, strict=True):
        scores = full_index.scores(seed)
        assert len(set(docs) & set(candidates)) == len(docs) > 100
        assert scores[docs] == pytest.approx(
            -np.sort(-scores[candidates])[: len(docs)], rel=1e-5
        )


def generate_mixed_vocabulary_texts(count):
    """Generate synthetic texts from eight vocabularies with slight overlap. Some texts are short."""
    rng, texts = np.random.default_rng(0), []
    for i in range(count):
        words = [
            f"v{i % 8}w{word}"
            for word in rng.integers(400, size=300 if i % 7 else i % 5)
        ]
        cross_vocab_words = [
            f"v{word % 8}w{word // 8}" for word in rng.integers(3200, size=i % 11)
        ]
        texts.append(" ".join(words + cross_vocab_words + ["the"] * (i % 3)))
    return texts


def build_seed_query(spark, texts, num_seeds, exclusions):
    """Return a query index for the first ``num_seeds`` texts, plus corpus terms and statistics."""
    stats = bm25.CorpusStatistics.of(documents(spark, texts))
    terms = bm25.Terms.of(pa.array(texts))
    docs, words, _ = terms.postings()
    seed_postings = (words << retrieval._SEED_BITS | docs)[docs < num_seeds]
    unused = np.arange(len(texts)) >= num_seeds
    exclusions = np.array(exclusions, np.int64).reshape(-1, 3)
    return (
        retrieval._QueryIndex(seed_postings, num_seeds, stats, unused, exclusions, 10),
        terms,
        stats,
    )


def test_mixed_vocabulary_search_avoids_dense_term_by_seed_matrix(spark):
    query, terms, _ = build_seed_query(
        spark, generate_mixed_vocabulary_texts(2400), 2000, []
    )
    candidates = np.arange(2000, 2400)
    shard = retrieval.ShardIndex.of(terms).narrowed(candidates)
    tracemalloc.start()
    try:
        (result,) = query.answer([(0, shard)], {0: candidates})
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result["ranks"].flatten()) == 2000 * 10
    assert peak_bytes < 3200 * 2000 * np.float32().nbytes / 2


def test_search_finds_top_neighbours_across_vocabularies(spark):
    texts = generate_mixed_vocabulary_texts(1200)
    # Order the candidates by vocabulary. Vocabulary 0 has no candidates, and those of
    # vocabulary 1 are excluded for its own seeds.
    texts = texts[:400] + [text for i in range(1, 8) for text in texts[400 + i :: 8]]
    exclusions = [(seed, 400, 500) for seed in range(1, 400, 8)]
    query, terms, stats = build_seed_query(spark, texts, 400, exclusions)
    (result,) = query.answer(
        [(0, retrieval.ShardIndex.of(terms))], {0: np.arange(len(texts))}
    )
    full_index = bm25.InvertedIndex(terms, stats.term_weights(), stats.mean_words)
    assert sorted(result["seed"].to_pylist()) == list(range(400))
    for row in result.to_pylist():
        scores = full_index.scores(row["seed"])
        first_candidate = 500 if row["seed"] % 8 == 1 else 400
        docs = ~np.array(row["ranks"]) & retrieval._MAX_DOC_NUMBER
        assert len(set(docs)) == 10 and docs.min() >= first_candidate
        assert scores[docs] == pytest.approx(
            np.sort(scores[first_candidate:])[-10:], rel=1e-5
        )


def test_multi_shard_task_returns_slightly_more_than_its_share_of_a_page(spark):
    query, terms, _ = build_seed_query(
        spark, [generate_text(i, 60) for i in range(9020)], 20, []
    )
    full_index = retrieval.ShardIndex.of(terms)
    docs_by_shard = dict(enumerate(np.split(np.arange(20, 1520), 100)))
    (result,) = query.answer(
        [
            (shard_id, full_index.narrowed(docs))
            for shard_id, docs in docs_by_shard.items()
        ],
        docs_by_shard,
    )
    assert (
        retrieval.PAGE_SIZE / 6
        < max(map(len, result["ranks"].to_pylist()))
        < retrieval.PAGE_SIZE / 3
    )


@pytest.mark.parametrize("unrelated", [220, 3000])
def test_page_is_complete_when_results_are_skewed_to_one_task(spark, unrelated):
    texts = ["the curb meter"] * 600 + ["the other words"] * unrelated
    stats = bm25.CorpusStatistics.of(documents(spark, texts))
    full_index = retrieval.ShardIndex.of(bm25.Terms.of(pa.array(texts)))
    docs_by_shard = {shard_id: np.arange(shard_id, 600, 8) for shard_id in range(8)}
    docs_by_shard[7] = np.append(docs_by_shard[7], np.arange(600, len(texts)))
    shards = [
        {"shard": shard_id} | full_index.narrowed(shard_docs).row()
        for shard_id, shard_docs in docs_by_shard.items()
    ]
    schema = "shard int, " + ", ".join(
        f"{name} binary" for name in retrieval.INDEX_COLUMNS
    )
    shards_df = spark.createDataFrame(spark.sparkContext.parallelize(shards, 2), schema)
    index = retrieval.CorpusIndex(
        shards_df, PortableBroadcast(spark, docs_by_shard), stats
    )
    unused = np.arange(len(texts)) > 0
    ((docs, _),) = index.search(np.array([0]), unused, np.zeros((0, 3), np.int64))
    assert docs.tolist() == [*range(1, retrieval.PAGE_SIZE + 1)]


def test_single_index_scan_batches_seeds_from_multiple_shards(spark, monkeypatch):
    original_search = retrieval.CorpusIndex.search
    batch_sizes = []

    def search_spy(index, seeds, *args):
        batch_sizes.append(len(seeds))
        return original_search(index, seeds, *args)

    monkeypatch.setattr(retrieval.CorpusIndex, "search", search_spy)
    docs_df = documents(spark, ["the " * 1023] * 8)
    pieces = pack_documents(docs_df, sequence_tokens=32, shard_bytes=2200).collect()
    assert list(get_sequence_lengths(pieces).values()) == [32] * 256
    assert batch_sizes == [8]


def test_used_documents_are_pruned_from_index_without_changing_output(
    spark, monkeypatch
):
    original_search = retrieval.CorpusIndex.search
    index_sizes = []

    def search_spy(index, *args):
        index_sizes.append(sum(map(len, index._numbers.value.values())))
        return original_search(index, *args)

    monkeypatch.setattr(retrieval.CorpusIndex, "search", search_spy)
    texts = [
        " ".join(word[:3] for word in generate_text(seed, 5 + seed).split())
        for seed in range(40)
    ]
    sharded, unsharded = (
        pack_documents(
            documents(spark, texts), sequence_tokens=400, shard_bytes=size
        ).collect()
        for size in (500, 1_000_000)
    )
    assert sorted(sharded) == sorted(unsharded)
    assert index_sizes[0] == len(texts) and index_sizes[-1] < len(texts) * 3 / 4


def test_materialized_shards_are_under_twice_the_text_size(spark, monkeypatch):
    materialize = packing.materialize
    captured_dfs = []
    monkeypatch.setattr(
        packing, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    texts = [generate_text(seed, 500) for seed in range(100)]
    pack_documents(documents(spark, texts))
    (shard,) = captured_dfs[0].select("token_ids", *retrieval.INDEX_COLUMNS).collect()
    assert sum(map(len, shard)) < 2 * len("".join(texts).encode())


def test_serialized_index_uses_under_three_bytes_per_posting():
    shard = retrieval.ShardIndex.of(
        bm25.Terms.of(pa.array([generate_text(i, 500) for i in range(200)]))
    )
    assert sum(map(len, shard.row().values())) < 3 * len(shard.codes)


def test_shards_are_indexed_in_batches_without_changing_output(spark, monkeypatch):
    num_docs = 30 * spark.sparkContext.defaultParallelism
    docs_df = documents(spark, [f"word{i % 7}" for i in range(num_docs)])
    expected = pack_documents(docs_df, sequence_tokens=10 * num_docs).collect()
    materialize, batch_dfs = packing.materialize, []
    monkeypatch.setattr(
        packing,
        "materialize",
        lambda df: batch_dfs.append(materialize(df)) or batch_dfs[-1],
    )
    pieces = pack_documents(
        docs_df, sequence_tokens=10 * num_docs, shard_bytes=1000
    ).collect()
    batch_doc_ids = [
        [*chain.from_iterable(row.doc_ids for row in df.collect())] for df in batch_dfs
    ]
    assert sorted(chain(*batch_doc_ids)) == [*range(num_docs)]
    assert max(map(len, batch_doc_ids)) < num_docs / 2
    assert sorted(pieces) == sorted(expected)


def test_seed_is_packed_with_all_neighbours_that_fit_and_its_duplicate_last(spark):
    num_docs = 1100
    docs = [(i, "") for i in (0, *range(num_docs))]
    pieces = pack_documents(documents(spark, docs), shard_bytes=30_000).collect()
    assert list(get_sequence_lengths(pieces).values()) == [num_docs + 1]
    sorted_pieces = sorted(pieces, key=lambda piece: piece.offset)
    assert [piece.doc_id for piece in sorted_pieces] == [*range(num_docs), 0]


def test_sample_documents_need_minimal_padding(spark, tiny_dir):
    lengths = get_sequence_lengths(queries.packed_pieces(spark, tiny_dir).collect())
    assert lengths.total() > 2048 * (len(lengths) - 1)


def test_empty_input_returns_no_pieces(spark):
    assert rows(pack_documents(documents(spark, []))) == []
