"""Tests that SimHash fingerprints, Golay keys and near-duplicate groups match their definitions."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from demandsync.llm import golay
from demandsync.llm.queries import near_duplicates
from demandsync.llm.simhash import (
    SimHashRules,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    run_reference_sql,
    tokenize_words,
)
from tests.support import to_multiset, create_df, collect_sorted


def compute_reference_simhash(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    components: dict[int, int] = {}
    for root_id in sorted(fingerprints):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                neighbors = (
                    other_id
                    for other_id in fingerprints
                    if (fingerprints[other_id] ^ fingerprints[doc_id]).bit_count()
                    <= max_distance
                )
                stack.extend(neighbors)
    return components


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def flip_random_bits(fingerprint: int, n_bits: int, rng: Random) -> int:
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_golay_words_have_one_or_six_indices_and_collide_within_two_bits():
    # The Golay code is linear, so one representative per coset covers all 23-bit words.
    words = np.arange(2048, dtype=np.int32)
    indices = golay.nearby_indices(words)
    assert Counter(len(set(row)) for row in indices.tolist()) == {
        1: 1 + 23 + 253,
        6: 1771,
    }
    for bit_a, bit_b in combinations(range(23), 2):
        neighbor_indices = golay.nearby_indices(words ^ (1 << bit_a | 1 << bit_b))
        assert (
            (indices[:, :, None] == neighbor_indices[:, None, :]).any(axis=(1, 2)).all()
        )


def test_fingerprints_within_four_bits_share_a_key():
    rng = Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(20_000)]
    perturbed = [
        flip_random_bits(value, rng.choice([1, 2, 3, 4, 4, 4]), rng)
        for value in fingerprints
    ]
    keyed_batches = (
        golay.fuzzy_keys(np.array(list(map(signed, batch))))
        for batch in (fingerprints, perturbed)
    )
    shared_row_keys = np.intersect1d(
        *(row_ids << 32 | keys for row_ids, keys in keyed_batches)
    )
    assert len(np.unique(shared_row_keys >> 32)) == len(fingerprints)


@pytest.mark.parametrize(
    "rules", [SimHashRules(), SimHashRules(max_distance=3, bucket_size=5)]
)
def test_groups_match_brute_force_connected_components(spark, rules):
    rng = Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(4), rng) for _ in range(150)
    ]
    fingerprints += [
        flip_random_bits(value, 3 + i % 3, rng)
        for i, value in enumerate(fingerprints[1:40])
    ]
    for _ in range(10):
        fingerprints.append(flip_random_bits(fingerprints[-1], rules.max_distance, rng))
    rng.shuffle(fingerprints)
    fingerprints_df = create_df(
        spark,
        "doc_id long, fingerprint long",
        list(enumerate(map(signed, fingerprints))),
    )
    actual = dict(
        collect_sorted(
            group_fingerprints(fingerprints_df, rules), "doc_id", "component_id"
        )
    )
    assert actual == compute_reference_components(
        dict(enumerate(fingerprints)), rules.max_distance
    )


def test_near_duplicates_match_reference_on_sample_data(spark, small_source):
    rows = run_reference_sql(small_source, "FROM documents ORDER BY doc_id").to_pylist()
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"]) for row in rows
    }
    components = compute_reference_components(fingerprints)
    actual = collect_sorted(
        near_duplicates(spark, small_source), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]


def test_handles_edge_case_documents(spark):
    groups_df = find_near_duplicate_groups(documents(spark, EDGE_CASE_DOCUMENTS))
    assert to_multiset(
        groups_df.select("doc_id", "fingerprint", "component_id")
    ) == Counter(
        (
            doc_id,
            signed(compute_reference_simhash(text)),
            doc_id if tokenize_words(text) else 1,
        )
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(3000, 9)
    duplicates = [(None, text, "a"), (21, text.upper(), "a"), (20, text + " more", "b")]
    docs = documents(spark, EDGE_CASE_DOCUMENTS + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        None,
        -7,
        1,
        4,
        5,
        6,
        6,
        20,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError, match="distances"):
        SimHashRules(max_distance=5)
