"""Test the array and DataFrame helpers shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandsync.llm import tables
from demandsync.llm.arrays import from_varints, slice_by_weight, to_varints
from demandsync.llm.words import LOWER_CASE, LOWER_CASE_ALPHANUMERIC, split_words
from tests.llm.corpus import tokenize_words
from tests.support import assert_same_rows, session_settings


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    encoded, _ = to_varints(np.array(values, np.int64))
    assert from_varints(encoded.tobytes() * 2).tolist() == values * 2


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_all_items_within_the_limit(weights, limit):
    chunks = [
        weights[row_slice] for row_slice in slice_by_weight(np.array(weights), limit)
    ]
    assert sum(chunks, []) == weights
    assert all(chunk and sum(chunk[:-1]) < limit for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9É_. \t\n\x0b\x1c\x00 "), min_size=1))
def test_split_words_matches_regex_tokenizer(texts):
    for translation, word_pattern in [
        (LOWER_CASE, r"[^\x20\x09-\x0D]+"),
        (LOWER_CASE_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ]:
        actual = split_words([text and text.encode() for text in texts], translation)
        expected = [tokenize_words(text, word_pattern) for text in texts]
        assert actual.lengths.tolist() == list(map(len, expected))
        assert actual.vocabulary.take(actual.tokens).cast("string").to_pylist() == sum(
            expected, []
        )


def test_prefix_sum_matches_window_sum_and_avoids_skew(spark):
    group = F.when(F.col("id") % 10 == 0, F.col("id") % 3)
    df = spark.range(2000, numPartitions=2).withColumns(
        {"g": group, "w": F.col("id") % 7}
    )
    window_sum = F.sum("w").over(
        Window.partitionBy("g").orderBy(F.xxhash64("id"))
    ) - F.col("w")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = tables.add_prefix_sum(
            df, "before", F.col("w"), ["g"], F.xxhash64("id")
        )
        actual = totals.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), df.withColumn("before", window_sum))
    assert np.bincount(actual["task"]).max() < 2000 / 3


def test_lookup_is_broadcast_only_below_size_threshold(spark, monkeypatch):
    def get_physical_plan() -> str:
        joined = tables.join_lookup(spark.range(10**9), spark.range(100), "id")
        return joined._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_physical_plan()
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 1000)
    assert "Broadcast" not in get_physical_plan()


def test_arrow_batch_size_is_limited_unless_configured(spark):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def measure_max_batch_bytes() -> int:
        tables.limit_arrow_batches(spark)
        text = F.rpad(F.col("id").cast("string"), 100_000, "x")
        return (
            spark.range(200, numPartitions=1).agg(F.max(batch_bytes(text))).first()[0]
        )

    with session_settings(spark, {tables.ARROW_BATCH_SETTING: "64m"}):
        assert measure_max_batch_bytes() >= 200 * 100_000
        spark.conf.unset(tables.ARROW_BATCH_SETTING)
        assert measure_max_batch_bytes() < tables.ARROW_BATCH_BYTES + 101_000


@pytest.mark.parametrize(("limit", "n_rows"), [(20, 5000), (20, 10**6), (6000, 5000)])
def test_hash_sample_is_independent_of_range_expansion(spark, limit, n_rows):
    df, hash_col = spark.range(5000), F.xxhash64("id")
    expected = [row.id for row in df.orderBy(hash_col).take(limit)]
    assert (
        tables.sample_by_hash(df, hash_col, limit, n_rows)["id"].to_pylist() == expected
    )
