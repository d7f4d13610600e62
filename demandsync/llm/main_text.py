"""Extract the main text of HTML pages with gradient-boosted trees over their DOM nodes.

The model predicts the log odds that each node's subtree contains main text. Decoding then selects
the most likely set of nodes in which every selected node's parent is also selected. This excludes
paragraphs inside a dropped sidebar, and retains a low-scoring wrapper that contains the article.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress, cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from demandsync.llm.page_layouts import LabelledPage, RandomLayout
from demandsync.llm.page_nodes import BOILERPLATE_KINDS, KINDS, Nodes
from demandsync.llm.tables import sample_by_hash, to_utf8_bytes
from demandsync.llm.words import split_batches

_CHUNK_BYTES = 1024 * 1024
# Fallback text for the synthetic layouts when no sampled page has article markup.
_PLACEHOLDER = [
    "Plain words stand in for an article here, since only their sizes matter."
]


def train_extractor(
    pages: DataFrame,
    max_pages: int = 100,
    max_page_bytes: int = 200_000,
    n_layouts: int = 700,
    seed: int = 0,
) -> BoostedTrees:
    """Train an extractor on an unlabelled crawl `(page_id, html, ...)`.

    Up to `max_pages` pages of at most `max_page_bytes` are sampled by hash from those with an
    <article> or <main>, and labelled from their markup. The sample is augmented by rendering its
    articles in `n_layouts` random layouts. These limits apply to training only.
    """
    is_candidate = (F.octet_length("html") <= max_page_bytes) & F.col("html").rlike(
        "<(?:article|main)"
    )
    candidates = pages.filter(is_candidate).select(to_utf8_bytes("html"), "page_id")
    sample = sample_by_hash(
        candidates, F.xxhash64("page_id", "html"), max_pages, pages.count()
    )
    labelled = label_by_markup(
        [page.as_py().decode(errors="replace") for page in sample["html"]]
    )
    articles = cycle([page.blocks for page in labelled] or [_PLACEHOLDER])
    rng = Random(seed)
    synthetic_pages = [
        RandomLayout(blocks, rng).page() for blocks in islice(articles, n_layouts)
    ]
    return fit_extractor(labelled + synthetic_pages, seed)


def label_by_markup(pages: Sequence[str]) -> list[LabelledPage]:
    """Label non-boilerplate text in an <article> or <main> as main text, and drop pages with none.

    An article's title is included even when it is inside the article's own header.
    """
    nodes = Nodes.parse(pages)
    in_article = nodes.inherited & (KINDS["article"] | KINDS["main"]) != 0
    in_boilerplate = (
        nodes.inherited & sum(KINDS[kind] for kind in BOILERPLATE_KINDS) != 0
    )
    is_main = in_article & (nodes.in_headline | ~in_boilerplate)
    labelled = map(LabelledPage, pages, _blocks_by_page(nodes, is_main))
    return [page for page in labelled if page.blocks]


def fit_extractor(labelled: Sequence[LabelledPage], seed: int = 0) -> BoostedTrees:
    """Fit an extractor to labelled pages. A node is positive if its subtree has a main-text block."""
    nodes = Nodes.parse(page.html for page in labelled)
    target_blocks = [set(page.blocks) for page in labelled]
    is_main = [
        text in target_blocks[page]
        for text, page in zip(nodes.texts, nodes.page, strict=True)
    ]
    return fit_boosted_trees(
        nodes.features(), nodes.subtree_sum(is_main) > 0, seed=seed
    )


def decode_tree(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the node mask that maximises total log odds, where selecting a node requires its parent.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(gains[node] > 0 and (parent == node or selected[parent]))
    return selected


def _blocks_by_page(nodes: Nodes, selected: Sequence[bool]) -> list[list[str]]:
    page_slices = [
        slice(root, nodes.end[root]) for root in np.flatnonzero(nodes.depth == 0)
    ]
    return [
        list(filter(None, compress(nodes.texts[page], selected[page])))
        for page in page_slices
    ]


def main_blocks(pages: Sequence[str], extractor: BoostedTrees) -> list[list[str]]:
    """Return each page's main-text blocks in document order."""
    nodes = Nodes.parse(pages)
    log_odds = extractor.log_odds(nodes.features())
    return _blocks_by_page(nodes, decode_tree(nodes.parent.tolist(), log_odds.tolist()))


def extract_main_text(
    pages: DataFrame, extractor: BoostedTrees, separator: str = " "
) -> DataFrame:
    """Return `page_id`, `url` and main `text` for each `(page_id, url, html)` row, without a shuffle.

    Character references are decoded, ASCII whitespace within a block is collapsed to one space, and
    the trimmed blocks are joined by `separator`. Pages are parsed in full, even if long, deeply
    nested or malformed. A null page, or one without main text, yields an empty string. Duplicate
    rows are preserved, ids and URLs may be null, and other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "html", _CHUNK_BYTES):
            html_bytes = chunk["html"].fill_null(b"").to_pylist()
            decoded = [page.decode("utf-8-sig", "replace") for page in html_bytes]
            texts = [
                separator.join(blocks) for blocks in main_blocks(decoded, extractor)
            ]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages.select("page_id", "url", to_utf8_bytes("html"))
    return input_df.mapInArrow(
        extract_partition, input_df.drop("html").withColumn("text", F.lit("")).schema
    )
