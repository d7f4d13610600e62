"""Test the operators for skewed groups and long graph paths against brute-force implementations."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandsync.operators.graphs import (
    connected_components,
    compute_distances_from_start,
)
from demandsync.operators.groups import (
    add_running_aggregates,
    max_before,
    min_after,
    add_row_number,
    count_before,
)
from demandsync.operators.readback import match_creates_to_readbacks
from demandsync.operators.skew import build_hot_key_condition, join_many_to_one
from tests.support import to_multiset, create_df, collect_sorted, session_settings

fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
small_nullable_ints = st.none() | st.integers(-2, 2)


def get_max_partition_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    return spark.range(450_000, numPartitions=8).withColumn("key", key)


@fast_settings
@given(
    st.lists(
        st.tuples(small_nullable_ints, small_nullable_ints), min_size=20, max_size=60
    )
)
def test_running_aggregates_span_partition_boundaries(spark, as_on_a_cluster, pairs):
    rows = [(position, key, value) for position, (key, value) in enumerate(pairs)]
    actual_df = add_running_aggregates(
        create_df(spark, "place int, key int, value int", rows),
        ["key"],
        ["place"],
        earlier=count_before(),
        largest=max_before(F.col("value")),
        smallest=min_after(F.col("value")),
    )
    expected = []
    for position, key, value in rows:
        preceding = [v for p, k, v in rows if k == key and p < position]
        following = [v for p, k, v in rows if k == key and p > position]
        preceding_max = max((v for v in preceding if v is not None), default=None)
        following_min = min((v for v in following if v is not None), default=None)
        expected.append(
            (position, key, value, len(preceding) or None, preceding_max, following_min)
        )
    assert collect_sorted(actual_df, *actual_df.columns) == expected


@fast_settings
@given(
    st.lists(small_nullable_ints, min_size=5, max_size=12),
    st.sets(small_nullable_ints),
    st.sampled_from(["inner", "left"]),
)
def test_skew_join_matches_standard_join(
    spark, as_on_a_cluster, fact_keys, dim_keys, how
):
    fact_df = create_df(spark, "key int", [(key,) for key in fact_keys])
    dim_df = create_df(
        spark, "key int, label string", [(key, str(key)) for key in dim_keys]
    )
    assert to_multiset(join_many_to_one(fact_df, dim_df, ["key"], how)) == to_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        join_many_to_one(create_df(spark, "id int", [(1,)]), spark.range(2), ["id"])


def test_hot_key_is_detected_and_distributed_across_partitions(spark):
    skewed_df = create_skewed_df(spark)
    hot_key_df = skewed_df.filter(build_hot_key_condition(skewed_df, ["key"]))
    assert collect_sorted(hot_key_df.select("key").distinct(), "key") == [(-1,)]
    assert build_hot_key_condition(skewed_df, ["id"]) is None

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_row_number(skewed_df, "number", ["key"], ["id"]).checkpoint()
        joined_df = join_many_to_one(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).checkpoint()
    assert numbered_df.filter("key = -1 AND number <> id / 3 + 1").isEmpty()
    assert numbered_df.count() == joined_df.count() == skewed_df.count()
    assert (
        max(get_max_partition_share(numbered_df), get_max_partition_share(joined_df))
        < 0.15
    )


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(-9, 20), st.integers(-9, 20)), min_size=10, max_size=30
    )
)
@example([])
@example(list(pairwise(Random(0).sample(range(200), 200))))
def test_connected_components_match_brute_force(spark, edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )
    actual_df = connected_components(create_df(spark, "a bigint, b bigint", edges))
    assert collect_sorted(actual_df, "node", "root") == expected


def test_distances_from_start_handle_long_paths_cycles_and_dangling_links(spark):
    rng = Random(0)
    graphs = [
        {node: rng.choice([None, *range(14)]) for node in range(12)} for _ in range(30)
    ]
    for length, last_link in [(1, 0), (2, None), (64, 999), (256, 0), (300, 150)]:
        graphs.append(
            {node: node + 1 for node in range(length - 1)} | {length - 1: last_link}
        )

    expected = []
    for group_id, links in enumerate(graphs):
        node, distances = 0, {}
        while node in links and node not in distances:
            distances[node] = len(distances)
            node = links[node]
        expected += [
            (group_id, *node_distance) for node_distance in sorted(distances.items())
        ]

    rows = [
        (g, n, link, n == 0)
        for g, links in enumerate(graphs)
        for n, link in links.items()
    ]
    actual_df = compute_distances_from_start(
        create_df(spark, "g int, node int, link int, is_start boolean", rows), "g"
    )
    assert collect_sorted(actual_df, "g", "node", "distance") == expected


timestamp_strategy = st.builds(
    lambda minutes, micros: datetime(1969, 12, 31, 23, 30)
    + timedelta(0, 60 * minutes, micros),
    st.sampled_from(range(0, 65, 5)),
    st.integers(-1, 1),
)


@fast_settings
@given(
    st.lists(timestamp_strategy, min_size=20, max_size=40),
    st.lists(timestamp_strategy, min_size=3, max_size=10),
)
def test_each_create_matches_first_listed_readback_in_time_window(
    spark, as_on_a_cluster, received_times, fetched_times
):
    max_delay = timedelta(minutes=15)
    creates_df = create_df(
        spark,
        "response_id bigint, customer_id bigint, ref string, received_at timestamp_ntz",
        [(i, 1, "r", time) for i, time in enumerate(received_times)],
    )
    readbacks_df = create_df(
        spark,
        "customer_id bigint, ref string, page_no bigint, item_pos int, order_id bigint,"
        " resource_id bigint, fetched_at timestamp_ntz",
        [(1, "r", i, 1, i, None, time) for i, time in enumerate(fetched_times)],
    )
    expected = [
        next(
            (
                order_id
                for order_id, time in enumerate(fetched_times)
                if start <= time <= start + max_delay
            ),
            None,
        )
        for start in received_times
    ]
    actual_df = match_creates_to_readbacks(creates_df, readbacks_df, max_delay)
    assert collect_sorted(actual_df, "response_id", "order_id") == list(
        enumerate(expected)
    )
