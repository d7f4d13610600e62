"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from demandsync.llm.queries import read_table
from demandsync.llm.tables import materialize_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import create_arrow_table

QUESTION = generate_text(30, 999, vocabulary=5000)
CLEAN_DOCUMENTS = [
    (100 + i, generate_text(20 + 15 * i, 100 + i), "ab"[i % 3 == 0]) for i in range(60)
]
# Synthetic text, deliberately corrupted for the test.
LOW_QUALITY_DOCUMENTS = [
    (200 + i, generate_text(30 + 60 * i, i).replace(" ", "### "), "a")
    for i in range(14)
]
DUPLICATE_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[50][1], "b"),
    (301, CLEAN_DOCUMENTS[59][1] + " ka", "a"),
]
CONTAMINATED_DOCUMENTS = [(400, f"{generate_text(150, 400)} {QUESTION}", "a")]
ROWS = (
    CLEAN_DOCUMENTS
    + LOW_QUALITY_DOCUMENTS
    + DUPLICATE_DOCUMENTS
    + CONTAMINATED_DOCUMENTS
    + EDGE_CASE_DOCUMENTS
)


def write_corpus(output_dir, rows) -> str:
    labelled_rows = [
        row
        for row in rows
        if row in CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS + EDGE_CASE_DOCUMENTS[5:]
    ]
    tables = {
        "documents": create_arrow_table(
            "doc_id long, text string, source string, lang string, n_chars long",
            [(*row, None, row[1] and len(row[1]) or None) for row in rows],
        ),
        "labels": create_arrow_table(
            "doc_id long, quality int",
            [(row[0], int(row not in LOW_QUALITY_DOCUMENTS)) for row in labelled_rows],
        ),
        "benchmark": create_arrow_table(
            "item_id long, text string", [(0, QUESTION)] if rows else []
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    source_dir = write_corpus(tmp_path_factory.mktemp("corpus"), ROWS)
    stage_dfs = [with_conflicting_columns(read_table(spark, source_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_table(stage(spark, stage_dfs[-1], source_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_dropped_documents(outputs, stage_index: int) -> Counter:
    before, after = (
        Counter(row.doc_id for row in rows)
        for rows in outputs[stage_index : stage_index + 2]
    )
    assert not after - before
    return before - after


def test_filters_drop_only_low_quality_duplicate_and_contaminated_documents(outputs):
    assert set(get_dropped_documents(outputs, 0)) - {4, 5} == {
        1,
        2,
        3,
        *(row[0] for row in LOW_QUALITY_DOCUMENTS),
    }
    assert get_dropped_documents(outputs, 1) == {6: 1, 300: 1, 301: 1}
    assert get_dropped_documents(outputs, 2) == {400: 1}


def test_mixing_preserves_total_word_count_and_upsamples_small_sources(outputs):
    before, after = Counter(), Counter()
    for word_counts, rows in ((before, outputs[3]), (after, outputs[4])):
        for row in rows:
            word_counts[row.source] += len(tokenize_words(row.text))
    assert after.total() == pytest.approx(before.total(), abs=2)
    assert after["b"] > 2 * before["b"] and after["é"] < before["é"]
    assert max(Counter((row.doc_id, row.text) for row in outputs[4]).values()) == 3
    assert all(row.n_chars == len(row.text) for row in outputs[4])


def test_sharding_assigns_unique_shard_slot_pair_to_each_row(outputs):
    mixed, sharded = outputs[4:]
    assert Counter(row.text for row in sharded) == Counter(row.text for row in mixed)
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)
    assert all(
        0 <= row.shard < 40 and row.size == len(row.text.encode()) + 16
        for row in sharded
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
