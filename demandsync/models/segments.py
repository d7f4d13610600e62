"""Cluster flight numbers into catering profiles by their sales channel mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.functions.channels import CHANNEL_COLUMNS, quantity_by_channel
from demandsync.session import materialize

_SHARE_COLUMNS = [f"{name}_share" for name in CHANNEL_COLUMNS]

Centre = tuple[float, ...]


def channel_mix(demand: DataFrame) -> DataFrame:
    """Return the total `meals` per flight number and each channel's share of that total."""
    key = ["customer_id", "flight_no"]
    totals = demand.groupBy(key).agg(
        F.sum("quantity").alias("meals"), *quantity_by_channel()
    )
    shares = (
        (F.col(name) / F.col("meals")).alias(f"{name}_share")
        for name in CHANNEL_COLUMNS
    )
    return totals.select(*key, "meals", *shares)


def _squared_distances(centres: list[Centre]) -> Column:
    def squared_distance(centre: Centre) -> Column:
        return sum(
            (F.col(name) - value) ** 2
            for name, value in zip(_SHARE_COLUMNS, centre, strict=True)
        )

    return F.array(*map(squared_distance, centres))


def _nearest_centre_index(centres: list[Centre]) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fill_empty_segments(
    mixes: DataFrame, centres: list[Centre], n_segments: int
) -> list[Centre]:
    """Reseed any cluster that k-means left empty with the mix farthest from its nearest centre."""
    while True:
        scored_mix = F.struct(F.array_min(_squared_distances(centres)), *_SHARE_COLUMNS)
        farthest = dict(
            mixes.groupBy(_nearest_centre_index(centres))
            .agg(F.max(scored_mix))
            .collect()
        )
        centres = [centres[segment] for segment in sorted(farthest)]
        distance, *mix = max(farthest.values())
        if len(centres) == n_segments or distance == 0:
            return centres
        centres = sorted([*centres, tuple(mix)])


def assign_segments(mixes: DataFrame, n_segments: int = 4, seed: int = 1) -> DataFrame:
    """Add each mix's k-means `segment`, numbered from 0 by ascending share of on-board sales."""
    mixes = materialize(mixes)
    if mixes.isEmpty():
        return mixes.withColumn("segment", F.lit(0))
    points = mixes.select(array_to_vector(F.array(*_SHARE_COLUMNS)).alias("features"))
    model = KMeans(k=n_segments, seed=seed).fit(points)
    centres = sorted(tuple(centre.tolist()) for centre in model.clusterCenters())
    return mixes.withColumn(
        "segment",
        _nearest_centre_index(_fill_empty_segments(mixes, centres, n_segments)),
    )
