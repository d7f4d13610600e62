"""Sales channels: onboard sales, prepaid, crew, and a catch-all for other order types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandsync.functions.amounts import sum_where

# Channel labels, in the sort order used for demand output.
SOLA = "Sola"
PREPAID = "Prepaid"
EKSTRA = "Ekstra"
CREW = "Crew"
_CHANNEL_SORT_ORDER = [SOLA, PREPAID, EKSTRA, CREW]

# Column name -> channel label, for reports pivoted by channel.
CHANNEL_COLUMNS = {"sola": SOLA, "prepaid": PREPAID, "crew": CREW, "ekstra": EKSTRA}


def classify_channel() -> Column:
    """Derive a booking line's `channel` from its `order_type`."""
    order_type = F.col("order_type")
    return (
        F.when(order_type == 1, SOLA)
        .when(order_type == 3, PREPAID)
        .when(order_type == 5, CREW)
        .otherwise(EKSTRA)
        .alias("channel")
    )


def channel_rank() -> Column:
    """Return the 1-based position of a row's `channel` in the channel sort order."""
    return F.array_position(F.lit(_CHANNEL_SORT_ORDER), F.col("channel")).alias(
        "channel_rank"
    )


def quantity_by_channel() -> list[Column]:
    """Return one aggregate expression summing `quantity` for each of `CHANNEL_COLUMNS`."""
    return [
        sum_where(F.col("channel") == channel, "quantity").alias(col_name)
        for col_name, channel in CHANNEL_COLUMNS.items()
    ]
