"""Test phrase search, proximity search and contamination against brute-force text scans."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from demandsync.llm.decontamination import compute_contamination, drop_contaminated
from demandsync.llm.phrase_index import build_index, find_passages
from demandsync.llm.queries import benchmark_overlap
from demandsync.llm.statements import BENCHMARK_OVERLAP
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    collect_sorted,
    session_settings,
)

ITEMS_SCHEMA = "item_id long, text string"
# A synthetic 15-word benchmark question.
QUESTION = " ".join(f"q{i}" for i in range(15))


def items(spark, rows):
    return with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, rows))


def contains_subsequence(words: list[str], window: list[str]) -> bool:
    remaining = iter(words)
    return all(word in remaining for word in window)


def find_reference_passages(
    words: list[str], item: list[str], size: int, slop: int
) -> list[list[int]]:
    windows = [item[i : i + size] for i in range(max(len(item) - size + 1, bool(item)))]
    spans = sorted(
        [start, stop]
        for window in windows
        for start in range(len(words))
        for stop in range(
            start + len(window), min(start + len(window) + slop, len(words)) + 1
        )
        if contains_subsequence(words[start:stop], window)
        and not contains_subsequence(words[start + 1 : stop], window)
        and not contains_subsequence(words[start : stop - 1], window)
    )
    merged: list[list[int]] = []
    for span in spans:
        if merged and span[0] < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], span[1])
        else:
            merged.append(span)
    return merged


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 10**6), (0, 50), (2, 10**6)])
def test_passages_match_brute_force_scan(spark, tmp_path, slop, block_bytes):
    rng = Random(slop)
    texts, queries = (
        [rng.choices("aaabbcde", k=rng.randrange(length_limit)) for _ in range(n)]
        for n, length_limit in ((40, 50), (14, 9))
    )
    docs = documents(spark, [(i, " ".join(text), None) for i, text in enumerate(texts)])
    build_index(docs, str(tmp_path / "index"), segment_bytes=300)
    index = spark.read.parquet(str(tmp_path / "index"))
    item_rows = [(i, ", ".join(item).upper()) for i, item in enumerate(queries)]
    passages = find_passages(index, items(spark, item_rows), 4, slop, block_bytes)
    assert collect_sorted(passages, "doc_id", "item_id", "start", "stop") == [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(queries)
        for span in find_reference_passages(text, item, 4, slop)
    ]


def test_benchmark_overlap_matches_reference_sql(spark, small_source):
    expected = run_reference_sql(small_source, BENCHMARK_OVERLAP)
    assert any(expected["contaminated"].to_pylist())
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        assert_same_rows(benchmark_overlap(spark, small_source), expected)


def test_contamination_threshold_is_five_percent_of_words(spark):
    rows = [
        (1, f"{generate_text(285, 0)} {QUESTION}", None),
        (2, f"{generate_text(286, 0)} {QUESTION}", None),
        (3, QUESTION.rsplit(" ", 3)[0], None),
        (4, "q12 q13 q14", None),
    ]
    benchmark = items(spark, [(10, QUESTION), (9, QUESTION), (9, QUESTION)])
    report = compute_contamination(
        build_index(documents(spark, rows, partitions=1)), benchmark
    )
    assert collect_sorted(
        report, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (1, 300, 15, [9, 10], True),
        (2, 301, 15, [9, 10], False),
        (3, 12, 0, [], False),
        (4, 3, 0, [], False),
    ]


def test_drop_contaminated_handles_edge_cases(spark):
    contaminated_rows = [(None, QUESTION, "a"), (6, QUESTION, "b"), (6, QUESTION, "b")]
    docs = documents(spark, EDGE_CASE_DOCUMENTS + contaminated_rows)
    benchmark = items(
        spark, [(None, QUESTION), (1, None), (2, ""), (3, "?!"), (4, "one")]
    )
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    expected = Counter(row for row in EDGE_CASE_DOCUMENTS if row[1] != "One")
    assert to_multiset(decontaminated.select("doc_id", "text", "source")) == expected


def test_drop_contaminated_handles_empty_inputs(spark):
    blank_docs = documents(spark, EDGE_CASE_DOCUMENTS[:3])
    assert drop_contaminated(blank_docs, items(spark, [(1, QUESTION)])).count() == 3
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_DOCUMENTS[:5]), items(spark, [])
        ).count()
        == 5
    )
    assert drop_contaminated(
        documents(spark, []), items(spark, [(1, QUESTION)])
    ).isEmpty()
