"""Mine frequent itemsets of meals that are loaded together."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.schemas import DAY_KEY
from demandsync.session import materialize

_MAX_BROADCAST_ITEMSETS = 100_000


def frequent_bundles(
    demand: DataFrame, min_support: float = 0.005, min_loads: int = 5
) -> DataFrame:
    """Return every set of two or more delivery codes that meets `min_support` and `min_loads`.

    A load is the set of codes for one flight on one day, so its size is bounded by the menu.
    """
    codes = F.sort_array(F.collect_set("delivery_code")).alias("codes")
    loads = materialize(
        demand.groupBy(*DAY_KEY, "flight_no").agg(codes).select("codes")
    )
    total_loads = loads.count()
    min_count = max(min_loads, math.ceil(Fraction(str(min_support)) * total_loads))
    return _mine_frequent_itemsets(loads, min_count).select(
        F.array_join("items", "+").alias("codes"),
        F.array_size("items").alias("code_count"),
        F.col("loads").alias("load_count"),
        F.try_divide("loads", F.lit(total_loads)).alias("support"),
    )


def _mine_frequent_itemsets(loads: DataFrame, min_count: int) -> DataFrame:
    """Return the sorted `items` and support count (`loads`) of each frequent itemset.

    An itemset must have two or more codes and occur in at least `min_count` loads.

    Uses pattern growth, adding one code per pass. A projection pairs an itemset with the suffix
    (`later`) of a load that contains it. Codes that are infrequent with the itemset are pruned from
    its suffixes and identical projections are merged, so a load's subsets are never enumerated.
    Unlike prefix trees, projections are rows: they are pruned before the shuffle, and no task has
    to hold them in memory.
    """
    projections = loads.select(
        F.array().cast("array<string>").alias("items"),
        F.col("codes").alias("later"),
        F.lit(1).alias("loads"),
    )
    load_count = F.sum("loads").alias("loads")
    results = []
    while True:
        extended = _extend_itemsets(projections)
        candidates = extended.withColumn("code", F.explode("later")).groupBy(
            "items", "code"
        )
        frequent = materialize(
            candidates.agg(load_count).filter(F.col("loads") >= min_count)
        )
        results.append(
            frequent.withColumn("items", F.array_append("items", F.col("code")))
        )
        n_itemsets = frequent.count()
        if n_itemsets == 0:
            return reduce(DataFrame.union, results).select("items", "loads")
        extensions = frequent.groupBy("items").agg(
            F.collect_list("code").alias("partners")
        )
        projections = materialize(
            extended.filter(F.array_size("later") > 1)
            .join(
                (
                    F.broadcast(extensions)
                    if n_itemsets <= _MAX_BROADCAST_ITEMSETS
                    else extensions
                ),
                "items",
            )
            .withColumn("later", F.sort_array(F.array_intersect("partners", "later")))
            .filter(F.array_size("later") > 1)
            .groupBy("items", "later")
            .agg(load_count)
        )


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Emit one row per code in `later`, appending it to `items` and keeping the suffix after it."""
    return projections.select("*", F.posexplode("later").alias("place", "code")).select(
        F.array_append("items", F.col("code")).alias("items"),
        F.slice("later", F.col("place") + 2, F.array_size("later")).alias("later"),
        "loads",
    )
