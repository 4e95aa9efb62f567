"""Tests for main-text extraction on held-out layouts, synthetic pages and the sample pages."""

import html
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from curbline.llm import extraction, layouts, queries
from curbline.llm.boosting import BoostedTrees
from curbline.llm.dom_features import decode
from curbline.operators.frames import create_small_df
from tests.builders import rows
from tests.llm.corpus import generate_text
from tests.llm.site_templates import TEMPLATES


@pytest.fixture(scope="module")
def model(spark):
    return extraction.fit_extractor(
        layouts.generate_synthetic_pages(spark, queries.TRAINING_LAYOUTS)
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3), np.float32)
    labels = (features[:, 0] > 0.4) ^ (features[:, 2] > 0.7)
    trees = BoostedTrees.fit(features[:3000], labels[:3000], trees=20)
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.96


@pytest.mark.parametrize("seed", range(5))
def test_decode_finds_optimal_selection_without_orphan_nodes(seed):
    parents = [0, 0, 1, 1, 0, 4, 5, 7, 7]
    margins = np.random.default_rng(seed).normal(size=9)
    masks = itertools.product([False, True], repeat=len(parents))
    valid_masks = [
        mask
        for mask in masks
        if all(mask[parent] for parent in np.compress(mask, parents))
    ]
    assert decode(parents, margins) == list(max(valid_masks, key=margins.dot))


def test_accuracy_on_held_out_layouts(model):
    pages, blocks = zip(*map(layouts.compose_page, range(10_000, 10_200)), strict=True)
    extracted = extraction.extract_batch_texts(model, pa.array(pages)).to_pylist()
    is_correct = [
        sorted(a.split()) == sorted(" ".join(b).split())
        for a, b in zip(extracted, blocks)
    ]
    assert np.mean(is_correct) > 0.95


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_main_text_from_common_site_templates(model, template):
    for main_words, noise_words in itertools.product([60, 200], [6, 30, 90]):
        sizes = {
            "title": 6,
            "a": main_words,
            "b": main_words,
            "x": noise_words,
            "y": noise_words,
        }
        texts = {
            name: generate_text(seed, size) + "."
            for seed, (name, size) in enumerate(sizes.items())
        }
        extracted = extraction.extract_batch_texts(
            model, pa.array([TEMPLATES[template].format(**texts)])
        )
        assert extracted.to_pylist() == ["{title} {a} {b}".format(**texts)]


def test_extracts_main_text_from_synthetic_and_edge_case_pages(spark, model):
    first, second, noise = (generate_text(seed, 60) + "." for seed in range(3))
    news_page = f"""<title>Site</title><style>p {{}}</style><body class="has-sidebar">
        <div id="cookieNotice"><p>{noise}</p><button>OK</button></div>
        <header><a href="/">Site</a><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
        </header><main><article><h1> Fish &amp;\n chips </h1><p>{first}<br>un<b>bro</b>ken&#33;
        <div class="ad-slot">{noise}</div><script>write("</p>")</script><!-- note --><p>{second}
        </article><section class="comments"><article><p>{noise}</p></article></section></main>
        <aside><p>{noise}</p></aside><form><label>Mail</label></form><footer>&copy; Site"""
    expected = {
        news_page: f"Fish & chips {first} unbroken! {second}",
        f"<![bad]></div></p><article><p>{first}<p>{second}": f"{first} {second}",
        "<article>" + f"<p>{first}</p>" * 3000: " ".join([first] * 3000),
        "<div>" * 5000 + f"<article><p>{first}</p>": first,
        **dict.fromkeys([None, "", "<nav><a href=/>Home</a></nav>"], ""),
    }
    pages = create_small_df(
        spark, [*enumerate(expected)] * 2, "page_id long, html string"
    )
    result = extraction.extract_main_text(pages.withColumn("text", lit(0)), model)
    assert rows(result, "page_id", "text") == sorted(
        [*enumerate(expected.values())] * 2
    )
    assert not extraction.extract_main_text(pages.limit(0), model).collect()


def test_extracts_article_text_from_sample_pages(spark, data_dir, model):
    pages = extraction.extract_main_text(
        queries.read_table(spark, data_dir, "pages"), model
    )
    for markup, text in rows(pages, "html", "text"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        assert text == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
