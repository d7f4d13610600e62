"""Tests for source mixing: word targets, permutations, slot scheduling and output text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandsync.llm.mixing import (
    SlotSchedule,
    sample_mix,
    pack_blocks,
    permute,
    compute_source_targets,
)
from demandsync.llm.queries import production_mix, source_mix
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, tokenize_words
from tests.support import to_multiset, collect_sorted, session_settings

WEIGHTS = {"big": 1, "small": 5, None: 2}
# Each word encodes its document ID and position, so output words can be traced to the input.
TRACEABLE_DOCUMENTS = [
    (
        doc_id,
        " ".join(f"{doc_id}:{position}" for position in range(doc_id % 23)),
        source,
    )
    for doc_id, source in enumerate(
        ["big"] * 70 + ["small"] * 5 + [None] * 20 + ["unwanted"] * 5
    )
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, TRACEABLE_DOCUMENTS)


def build_small_mix(docs):
    return sample_mix(pack_blocks(docs, block_words=8), WEIGHTS, shard_blocks=16)


@pytest.fixture(scope="module")
def mix(docs):
    return build_small_mix(docs)


def test_source_targets_redistribute_excess_from_capped_sources():
    sizes = {"a": 10, "b": 90, "c": 900, "empty": 0}
    weights = {"a": 3, "b": 2, "c": 3, "empty": 1}
    assert compute_source_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 270,
        "c": 700,
        "empty": 0,
    }
    assert compute_source_targets(sizes, {"a": 1}, 1000, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "empty": 0,
    }


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    indices = np.arange(size)
    sizes = np.full(size, size)
    perm_a, perm_b = (
        permute(indices, sizes, np.full(size, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(indices)
    assert size < 17 or list(indices) != list(perm_a) != list(perm_b)


def test_shard_counts_have_exact_totals_and_near_multinomial_variance():
    sizes = np.array([600_000, 300_000, 100_000])
    schedule = SlotSchedule(sizes, sizes, block_words=10, shard_blocks=250, seed=0)
    offsets, counts = map(
        np.array, zip(*map(schedule.source_counts, range(400)), strict=True)
    )
    assert counts.sum(axis=0).tolist() == [60_000, 30_000, 10_000]
    assert (counts.sum(axis=1) == 250).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert 0.8 < counts[:, 0].std() / (250 * 0.6 * 0.4) ** 0.5 < 1.7


def test_sampled_word_counts_match_source_targets(mix):
    totals_df = (
        mix.taken_words().groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )
    by_source = {source: totals for source, *totals in totals_df.collect()}
    assert all(
        n_sampled == round(target) for _, target, n_sampled in by_source.values()
    )
    assert by_source["small"][1] == 3 * by_source["small"][0]
    assert by_source["unwanted"][1] == 0
    assert sum(row[1] for row in by_source.values()) == pytest.approx(
        sum(r[0] for r in by_source.values())
    )


def test_word_counts_agree_across_blocks_documents_and_totals(mix, docs):
    blocks = mix.blocks(docs).collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    mixed_df = mix.documents(docs)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(word for row in mixed_df.collect() for word in row.text.split())
        == word_counts
    )
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == +Counter(
        dict(collect_sorted(mix.taken_words(), "doc_id", "taken"))
    )

    assert sorted(block.shard * 16 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert all(len(block.text.split()) == block.n_words <= 8 for block in blocks)
    assert (
        max(Counter(block.source for block in blocks if block.n_words < 8).values())
        <= 3
    )
    repeats_by_source = defaultdict(set)
    for _, text, source in TRACEABLE_DOCUMENTS:
        repeats_by_source[source] |= {word_counts[word] for word in text.split()}
    assert all(max(counts) - min(counts) <= 1 for counts in repeats_by_source.values())


def test_query_plan_shuffles_text_once(mix, docs, capsys):
    mix.documents(docs.repartition(2).checkpoint()).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        sum(bool(re.search(r"\b(row|first)#", columns)) for columns in exchange_inputs)
        == 1
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_spans = to_multiset(
            build_small_mix(
                documents(spark, TRACEABLE_DOCUMENTS[::-1], partitions=1)
            ).spans()
        )
    assert rerun_spans == to_multiset(mix.spans())


def test_handles_edge_case_documents(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    mix = production_mix(docs)
    rows = mix.taken_words().collect()
    expected = Counter(
        (doc_id, len(tokenize_words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected
    assert list(mix.packed.sizes) == ["a", "b", "é", None]
    assert all(row.taken == 3 * row.size for row in rows if row.source != "é")
    texts = [row.text for row in mix.documents(docs).collect()]
    assert sum(len(tokenize_words(text)) for text in texts) == sum(
        row.size for row in rows
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    mix = production_mix(docs)
    assert mix.taken_words().isEmpty() and mix.documents(docs).isEmpty()


def test_sample_source_targets_follow_cyclic_weights(spark, small_source):
    mix_pdf = source_mix(spark, small_source).toPandas()
    sources_pdf = mix_pdf.groupby("source").agg({"target": "max", "taken": "sum"})
    weights = np.resize([1, 2, 3], len(sources_pdf))
    assert np.allclose(
        sources_pdf.target, mix_pdf["size"].sum() * weights / weights.sum()
    )
    assert np.allclose(sources_pdf.taken, sources_pdf.target, rtol=0, atol=0.5)
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
