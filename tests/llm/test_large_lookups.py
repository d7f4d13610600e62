"""Test that lookups too large to broadcast return the same rows and avoid hot-key skew."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandsync.llm import tables
from demandsync.llm.decontamination import drop_contaminated
from demandsync.llm.quality import quantile_threshold
from demandsync.llm.simhash import SimHashRules, drop_near_duplicates
from demandsync.llm.url_lists import flag_blocked_captures
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, to_multiset, create_df


@pytest.fixture(autouse=True)
def nothing_is_small(as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)


@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", 0), ("left", None), ("left_semi", 0), ("left_anti", 1)],
)
def test_hot_join_key_is_distributed_across_partitions(spark, how, hot_key):
    join_key = F.when(F.col("id") < 1000, F.lit(hot_key)).otherwise(F.col("id"))
    skewed_df = spark.range(2000, numPartitions=2).withColumn("key", join_key)
    lookup_df = spark.range(0, 2000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = tables.join_lookup(skewed_df, lookup_df, "key", how)
    actual = joined.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), skewed_df.join(lookup_df, "key", how))
    assert np.bincount(actual["task"]).max() < 400


def test_flags_blocked_captures_with_skewed_hosts(spark):
    # The hostnames are synthetic.
    before, listed_at, after = (datetime(2024, month, 1) for month in (1, 2, 3))
    hot_url = "https://a.hot.test/x"
    other_url = "https://other.test/"
    rows = (
        [(hot_url, after)] * 9
        + [(hot_url, before), (other_url, after)]
        + [(None, None)] * 3
    )
    captures = create_df(spark, "url string, fetched_at timestamp_ntz", rows)
    entries = create_df(
        spark,
        "list_name string, pattern string, action string,"
        " effective_at timestamp_ntz, expires_at timestamp_ntz",
        [("spam", "hot.test", "block", listed_at, None)],
    )
    actual = to_multiset(
        flag_blocked_captures(captures, entries).select("url", "blocked")
    )
    assert actual == {
        (hot_url, True): 9,
        (hot_url, False): 1,
        (other_url, False): 1,
        (None, False): 3,
    }


def test_quantile_threshold_handles_mostly_null_ids(spark):
    ratings = create_df(
        spark, "doc_id long, rating double", [(1, -2.0), (2, 2.0), *[(None, 3.0)] * 8]
    )
    labels = create_df(spark, "doc_id long, quality int", [(1, 0), (2, 1)])
    threshold = quantile_threshold(ratings, labels=labels)
    assert -2 < threshold.rating < 2 and threshold.quantile == 0.1


def test_decontaminates_heavily_duplicated_rows(spark):
    question = generate_text(20, 1, vocabulary=5000)
    clean_rows = [(None, None, "a")] * 5 + [(2, generate_text(50, 2), "a")]
    docs = documents(
        spark, clean_rows + [(3, question, "a")] * 5 + [(4, question, "b")]
    )
    decontaminated = drop_contaminated(
        docs, create_df(spark, "item_id long, text string", [(0, question)])
    )
    assert_same_rows(decontaminated, documents(spark, clean_rows))


def test_deduplicates_heavily_duplicated_rows(spark):
    duplicated_row = (1, generate_text(3000, 1), "a")
    unique_row = (2, generate_text(50, 2), "a")
    docs = documents(
        spark,
        [duplicated_row] * 5 + [unique_row, (3, duplicated_row[1] + " ka lo", "b")],
    )
    deduplicated = drop_near_duplicates(docs, SimHashRules(bucket_size=1))
    assert_same_rows(deduplicated, documents(spark, [duplicated_row, unique_row]))
