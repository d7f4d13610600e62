"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.operators.skew import join_many_to_one
from demandsync.session import materialize, create_scratch_dir
from demandsync.sinks.tables import write_table


def compute_distances_from_start(nodes: DataFrame, group_col: str) -> DataFrame:
    """Compute the `distance` of each node reachable from its group's start node.

    `nodes` has one row per group and `node`, with a single outgoing `link` and an `is_start` flag.
    Links may dangle or form cycles. Uses pointer jumping: each iteration propagates distances
    from the nodes reached so far and doubles the number of hops each link spans.

    Each iteration is written as a table, which also resets the size estimates that would
    otherwise multiply from one self-join to the next.
    """
    scratch_dir = create_scratch_dir(nodes.sparkSession)
    state = nodes.select(
        group_col, "node", "link", F.when(F.col("is_start"), 0).alias("distance")
    )
    for step in count():
        linked = state.filter(F.col("link").isNotNull())
        next_hops = linked.select(
            group_col, F.col("node").alias("link"), F.col("link").alias("onward")
        )
        doubled_links = linked.join(next_hops, [group_col, "link"]).select(
            group_col, "node", F.col("onward").alias("link")
        )
        new_distances = linked.filter(F.col("distance").isNotNull()).select(
            group_col,
            F.col("link").alias("node"),
            (F.col("distance") + 2**step).alias("distance"),
        )
        merged = (
            state.select(group_col, "node", "distance", F.lit(True).alias("exists"))
            .unionByName(doubled_links, allowMissingColumns=True)
            .unionByName(new_distances, allowMissingColumns=True)
            .groupBy(group_col, "node")
            .agg(*(F.min(name).alias(name) for name in ("link", "distance", "exists")))
        )
        state = write_table(
            merged.filter("exists").drop("exists"), f"{scratch_dir}/{step}"
        )
        max_distance = state.agg(F.max("distance")).first()[0]
        # A path can only continue if it reached the maximum distance possible in this iteration.
        if max_distance != 2 ** (step + 1) - 1:
            break
    return state.filter(F.col("distance").isNotNull()).select(
        group_col, "node", "distance"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots get no row.

    `edges` has the columns `a` and `b`. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every component
    is a star centred on its smallest node.
    """
    scratch_dir = create_scratch_dir(edges.sparkSession)
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    for step in count():
        directed_edges = write_table(directed_edges.distinct(), f"{scratch_dir}/{step}")
        if _is_star_forest(directed_edges):
            break
        directed_edges = _small_star(_large_star(directed_edges))
    return directed_edges


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if smaller still.

    The root of a large component is the smaller endpoint of all its edges, making it a hot key.
    """
    min_neighbours = materialize(_min_neighbours(edges, "root"))
    joined = join_many_to_one(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
