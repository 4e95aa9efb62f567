"""Tests comparing token counts and IDs with the ``tokenizers`` library."""

import json
import os
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbline.llm import queries
from curbline.llm.byte_pairs import find_single_token_ids
from curbline.llm.tokens import WordEncoder, count_tokens, get_default_tokenizer_path
from tests.builders import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    "İ",
    "ΟΣ",
    "e\u0301",
    "\xa0",
    " ",
    "aa",
]
LATIN_TEXT = st.text(st.characters(max_codepoint=0x370))
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | LATIN_TEXT | st.text())


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordEncoder(get_default_tokenizer_path(), memo_bytes=2000)


@settings(database=None, deadline=None)
@given(texts=st.lists(TEXTS.map("".join), min_size=1))
def test_token_ids_match_library_for_arbitrary_text(library, forgetful_encoder, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [library(text) for text in texts]


def test_token_ids_match_library_for_every_latin_character(library, forgetful_encoder):
    text = " ".join(f"a{c}b {c}{c} 1{c}. '{c}" for c in map(chr, range(0x400)))
    assert forgetful_encoder.encode(pa.array([text]))[0].tolist() == library(text)


def test_single_token_ids_exclude_vocab_entries_unreachable_by_merges():
    with open(get_default_tokenizer_path(), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["vocab"]["zqxzqx</w>"] = 60_000
    single_token_ids = find_single_token_ids(Tokenizer.from_str(json.dumps(config)))
    assert b"parking" in single_token_ids and b"zqxzqx" not in single_token_ids


def test_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="drops white space"):
        WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_broadcast_encoder_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="drops white space"):
        WordEncoder.shared(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_broadcasting_encoder_does_not_parse_vocabulary_on_driver(spark, monkeypatch):
    original_loads, parsed_texts = json.loads, []
    monkeypatch.setattr(
        json, "loads", lambda text: parsed_texts.append(text) or original_loads(text)
    )
    broadcast_encoder = WordEncoder.shared(spark, None)
    assert not any('"merges"' in text for text in parsed_texts)
    assert broadcast_encoder.value.count(pa.array(["parking parking"])).tolist() == [2]


def test_encoding_peak_memory_is_a_small_multiple_of_output_size(library):
    encoder = WordEncoder(get_default_tokenizer_path())
    texts = pa.array([generate_text(1, 300)] * 6000)
    tracemalloc.start()
    try:
        ids, offsets = encoder.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = library(texts[0].as_py())
    assert (ids.reshape(len(texts), -1) == expected).all()
    assert offsets.tolist() == [*range(0, len(ids) + 1, len(expected))]
    assert peak_bytes < 3.5 * ids.nbytes


def test_counts_tokens_in_edge_case_rows_without_truncation(spark, library):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000), "ab" * 20_000]),
        *[(None, "a b")] * 2,
    ]
    counts_df = count_tokens(documents(spark, docs, "n_tokens", "note"))
    expected = [
        (i, len((text or "").encode()), len(library(text)), "theirs")
        for i, text in docs
    ]
    assert rows(counts_df, "doc_id", "n_bytes", "n_tokens", "note") == expected
    assert not count_tokens(documents(spark, [])).collect()


def test_token_counts_match_library_on_sample_documents(spark, tiny_dir, library):
    docs = rows(queries.read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    counts = [(i, len(text.encode()), len(library(text))) for i, text in docs]
    assert rows(queries.token_counts(spark, tiny_dir)) == [
        (*row, row[2] > 2048) for row in counts
    ]
