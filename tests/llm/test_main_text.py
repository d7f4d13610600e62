"""Tests for HTML parsing, boosted trees, tree decoding and text extraction on unseen layouts."""

from __future__ import annotations

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandsync.llm.boosted_trees import fit_boosted_trees
from demandsync.llm.main_text import (
    decode_tree,
    extract_main_text,
    main_blocks,
    train_extractor,
)
from demandsync.llm.page_nodes import Nodes
from demandsync.llm.queries import page_texts, read_table
from tests.llm.corpus import generate_text, run_reference_sql, with_conflicting_columns
from tests.llm.pages import ARTICLE, LAYOUTS
from tests.support import create_df, collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def extractor(spark, small_source):
    return train_extractor(read_table(spark, small_source, "pages"))


@pytest.mark.parametrize(
    ("page", "runs"),
    [
        (
            "<p>a<b>b</b> c<br>d<p> e \n\t f&amp;&#65;&lt;i&gt;&nbsp;g",
            ["ab c d", "e f&A<i>\xa0g"],
        ),
        (
            '<script>x="</p>"</script>a<STYLE>p{}</style><!-- <p>b --><title>c</title>',
            ["a"],
        ),
        ('<div title="a > b">c</div></span></div>1 < 2<hr>3', ["c", "1 < 2", "3"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("<svg><title/></svg>a<p class='never closed", ["a"]),
        ("<script src=/js/>b</script><script src='c'/>a", ["a"]),
        ("<p>a<my-term>b</my-term>c</p><my-card>d</my-card>e", ["abc", "d", "e"]),
        ('<pre><code><span class="comment"># a</span>; b</code></pre>', ["# a; b"]),
        ('<p>a <span class="ad">b<span>c</span>d</span> e', ["a", "bcd", "e"]),
    ],
)
def test_parse_splits_html_into_text_runs(page, runs):
    assert list(filter(None, Nodes.parse([page]).texts)) == runs


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.sampled_from("<p> </p> <div a=' > </ < <a href> <li> <!-- &# x <h1>".split())
    )
)
def test_malformed_html_parses_to_valid_tree_with_finite_features(fragments):
    nodes = Nodes.parse(["".join(fragments), " ".join(fragments)])
    assert np.isfinite(nodes.features()).all()
    assert (nodes.parent <= np.arange(len(nodes.texts))).all()
    assert (nodes.end <= nodes.end[nodes.parent]).all()


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(5, 4000)).astype(np.float32)
    labels = (features[0] > 0) ^ (features[1] > 0.5)
    trees = fit_boosted_trees(features[:, :3000], labels[:3000], n_trees=30, depth=4)
    assert np.mean((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]) > 0.96


@pytest.mark.parametrize("seed", range(10))
def test_decode_tree_matches_brute_force(seed):
    rng = Random(seed)
    parents = [rng.randrange(node + (node == 0)) for node in range(9)]
    log_odds = [rng.gauss(0, 1) for _ in parents]
    valid_masks = [
        mask
        for mask in product([False, True], repeat=9)
        if all(
            mask[parent]
            for parent, selected in zip(parents, mask, strict=True)
            if selected
        )
    ]
    best_mask = max(valid_masks, key=lambda mask: np.dot(mask, log_odds))
    assert decode_tree(parents, log_odds) == list(best_mask)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(extractor, layout):
    assert main_blocks([LAYOUTS[layout]], extractor) == [ARTICLE]


def test_extracts_articles_from_sample_pages(spark, medium_source):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = run_reference_sql(medium_source, "FROM pages ORDER BY page_id").to_pylist()
    expected = [
        (page["page_id"], text := extract_article_text(page["html"]), len(text))
        for page in pages
    ]
    assert (
        collect_sorted(page_texts(spark, medium_source), "page_id", "text", "n_chars")
        == expected
    )


def test_handles_edge_case_pages(spark, extractor):
    blocks = [generate_text(40, seed) for seed in range(6000)]
    long_page = f"<article><p>{'<p>'.join(blocks)}</article>"
    deep_page = "<div>" * 20_000 + f"<article><p>{blocks[0]}"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<script>only()</script>"),
        (3, "u", blocks[0]),
        (3, "u", blocks[0]),
        (4, None, long_page),
        (5, "u", deep_page),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)), extractor
    )
    texts = [text for _, text in collect_sorted(extracted_df, "page_id", "text")]
    assert texts == ["", "", "", blocks[0], blocks[0], " ".join(blocks), blocks[0]]


def test_handles_empty_input(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [])
    assert extract_main_text(
        pages_df, train_extractor(pages_df, n_layouts=20)
    ).isEmpty()
