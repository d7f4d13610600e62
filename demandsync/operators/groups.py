"""Skew-tolerant window operations: first row per group, row numbers and running aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandsync.functions.amounts import coalesce_zero
from demandsync.operators.skew import PartitionLayout, estimate_key_skew
from demandsync.session import materialize


def first_in_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group.

    Spark applies the row number limit both before and after the shuffle, so each task shuffles
    one row per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def flag_rows(
    df: DataFrame, name: str, selected: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Flag the rows that appear in `selected`. A join on a unique key cannot be skewed."""
    flags = selected.select(*key_cols, F.lit(True).alias(name))
    return df.join(flags, list(key_cols), "left").fillna({name: False})


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over the preceding (or following) rows within a group.

    `combine` merges two partial aggregates, either of which may be null.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, value: Column, group_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Build the window expression. Lookahead reverses the sort to keep evaluation linear."""
        direction = F.desc if self.backwards else F.asc
        window = Window.partitionBy(*group_cols).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def count_before() -> RunningAggregate:
    """Count the preceding rows. The result is null for a group's first row."""
    return RunningAggregate(F.lit(1), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def max_before(value: Column) -> RunningAggregate:
    """Take the max of preceding rows. Acts as `lag` for a struct starting with the sort key."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the min of following rows. Acts as `lead` for a struct starting with the sort key."""
    return RunningAggregate(value, F.min, F.least, backwards=True)


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    layout: PartitionLayout | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates without sending all rows of a hot key to a single task.

    `df` is checked for hot keys first, so it should be a scan or materialized. Passing a `layout`
    for the groups implies that there are none.
    """
    window_exprs = {
        name: agg.over(agg.value, group_cols, order) for name, agg in aggregates.items()
    }
    if layout:
        return layout.gather(df).withColumns(window_exprs)
    skew = estimate_key_skew(df, group_cols)
    if skew.is_hot is None:
        return skew.gather(df).withColumns(window_exprs)
    hot_groups = add_range_partitioned_aggregates(
        df.filter(skew.is_hot), group_cols, order, aggregates
    )
    return df.filter(~skew.is_hot).withColumns(window_exprs).unionByName(hot_groups)


def add_row_number(
    df: DataFrame,
    name: str,
    group_cols: Sequence[str],
    order: Sequence[str],
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group; see `add_running_aggregates`."""
    counted = add_running_aggregates(
        df, group_cols, order, layout, **{name: count_before()}
    )
    return counted.withColumn(name, (coalesce_zero(name) + 1).cast("int"))


def add_range_partitioned_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates per range partition and carry totals across the boundaries.

    Intended for a few large groups, or for a global ordering if `group_cols` is empty.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order)
    with_partition_id = materialize(
        repartitioned.withColumn("_piece", F.spark_partition_id())
    )
    partition_cols = [*group_cols, "_piece"]

    totals = with_partition_id.groupBy(*partition_cols).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry_exprs = [
        agg.over(F.col(name), group_cols, ["_piece"]).alias(name)
        for name, agg in aggregates.items()
    ]
    carry_totals = totals.select(
        F.struct(*partition_cols).alias("_key"), F.struct(*carry_exprs).alias("_carry")
    )
    combined_exprs = {
        name: agg.combine(
            agg.over(agg.value, partition_cols, order), F.col("_carry")[name]
        )
        for name, agg in aggregates.items()
    }
    # Safe to broadcast: one row per hot key and per boundary, so at most two per shuffle partition.
    joined = with_partition_id.join(
        F.broadcast(carry_totals), F.struct(*partition_cols) == F.col("_key"), "left"
    )
    return joined.withColumns(combined_exprs).drop("_piece", "_key", "_carry")
