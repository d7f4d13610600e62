"""Model expected meals as the product of a flight level, a weekday factor and a month factor.

The fit reproduces the observed total of every flight, weekday and month, which makes it the
maximum-likelihood Poisson model. Given the 19 calendar factors, each flight's level has a
closed-form solution. Only those 19 are optimised, using Newton's method with one pass over the
flights per iteration. This converges in a few iterations even when flights operate in few months,
where iterative proportional fitting can need thousands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.session import materialize

_FLIGHT_KEY = ["customer_id", "flight_no"]
_WEEKDAYS, _MONTHS = 7, 12
# One row per (weekday, month) combination, with both one-hot encoded.
_DESIGN_MATRIX = np.hstack(
    [
        np.repeat(np.eye(_WEEKDAYS), _MONTHS, axis=0),
        np.tile(np.eye(_MONTHS), (_WEEKDAYS, 1)),
    ]
)
_CELLS, _FACTORS = _DESIGN_MATRIX.shape

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 4.0


def _design_row_index() -> Column:
    """Return the `_DESIGN_MATRIX` row index for `service_date`."""
    return F.weekday("service_date") * _MONTHS + F.month("service_date") - 1


def _moments(
    flights: DataFrame, log_factors: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Sum meals * log(exposure) over flights, with its gradient and Hessian in `log_factors`."""
    weights = np.exp(_DESIGN_MATRIX @ log_factors)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            meals = batch["meals"].to_numpy()
            cells = batch["cells"]
            day_counts = np.zeros((len(meals), _CELLS))
            flight_indices = cells.value_parent_indices().to_numpy()
            np.add.at(day_counts, (flight_indices, cells.flatten().to_numpy()), 1)
            exposure = day_counts @ weights
            shares = day_counts * weights / exposure[:, None]
            margins = shares @ _DESIGN_MATRIX
            hessian = (_DESIGN_MATRIX.T * (meals @ shares)) @ _DESIGN_MATRIX - (
                margins.T * meals
            ) @ margins
            sums = np.concatenate(
                [[meals @ np.log(exposure)], meals @ margins, hessian.ravel()]
            )
            yield pa.record_batch({"index": np.arange(len(sums)), "value": sums})

    partial_sums = flights.select("meals", "cells").mapInArrow(
        sum_batches, "index bigint, value double"
    )
    sums = np.array(
        [
            value
            for _, value in sorted(partial_sums.groupBy("index").sum("value").collect())
        ]
    )
    return (
        sums[0],
        sums[1 : 1 + _FACTORS],
        sums[1 + _FACTORS :].reshape(_FACTORS, _FACTORS),
    )


def _fit_log_factors(flights: DataFrame, observed: np.ndarray) -> np.ndarray:
    """Fit the log calendar factors, halving any Newton step that lowers the likelihood."""
    log_factors = np.zeros(_FACTORS)
    step = np.zeros(_FACTORS)
    best_log_likelihood = -np.inf
    if not observed.any():
        return log_factors
    scale = np.sqrt(np.maximum(observed, 1))
    for _ in range(_MAX_ITERATIONS):
        log_exposure, expected, hessian = _moments(flights, log_factors + step)
        log_likelihood = observed @ (log_factors + step) - log_exposure
        if log_likelihood < best_log_likelihood - _TOLERANCE * observed.sum():
            step = step / 2
            continue
        log_factors = log_factors + step
        best_log_likelihood = log_likelihood
        if np.allclose(expected, observed, rtol=_TOLERANCE, atol=0):
            return log_factors
        # The factors' scale is arbitrary, so the Hessian is singular; use the min-norm solution.
        inverse = np.linalg.pinv(
            hessian / np.outer(scale, scale), rcond=1e-12, hermitian=True
        )
        step = inverse @ ((observed - expected) / scale) / scale
        step = step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
    raise ArithmeticError(
        f"the seasonal factors did not settle in {_MAX_ITERATIONS} steps"
    )


def fit_factors(flight_days: DataFrame) -> DataFrame:
    """Fit a `factor` for each flight, weekday (`period` 1 is Monday) and month, labelled by `kind`.

    `flight_days` holds `meals` per flight number and service date, and is read twice.
    """
    observed = np.zeros(_FACTORS)
    for cell, meals in flight_days.groupBy(_design_row_index()).sum("meals").collect():
        observed += meals * _DESIGN_MATRIX[cell]
    # Each flight's collected list is bounded at one entry per calendar day.
    flights = materialize(
        flight_days.groupBy(_FLIGHT_KEY).agg(
            F.sum("meals").alias("meals"),
            F.collect_list(_design_row_index()).alias("cells"),
        )
    )
    log_factors = _fit_log_factors(flights, observed)

    weights = F.lit(np.exp(_DESIGN_MATRIX @ log_factors))
    exposure = F.aggregate("cells", F.lit(0.0), lambda acc, cell: acc + weights[cell])
    flight_factors = flights.select(
        F.lit("flight").alias("kind"),
        *_FLIGHT_KEY,
        (F.col("meals") / exposure).alias("factor"),
    )
    kinds = ["weekday"] * _WEEKDAYS + ["month"] * _MONTHS
    periods = [*range(1, _WEEKDAYS + 1), *range(1, _MONTHS + 1)]
    table = pa.table({"kind": kinds, "period": periods, "factor": np.exp(log_factors)})
    calendar_factors = flights.sparkSession.createDataFrame(table.filter(observed > 0))
    return flight_factors.unionByName(calendar_factors, allowMissingColumns=True)


def apply_factors(flight_days: DataFrame, factors: DataFrame) -> DataFrame:
    """Add `expected_meals`, dropping rows that lack a flight, weekday or month factor."""

    def select_factors(kind: str, *key: Column | str) -> DataFrame:
        factor = F.col("factor").alias(f"by_{kind}")
        return factors.filter(F.col("kind") == kind).select(*key, factor)

    periods = {
        "weekday": F.weekday("service_date") + 1,
        "month": F.month("service_date"),
    }
    df = flight_days.withColumns(periods).join(
        select_factors("flight", *_FLIGHT_KEY), _FLIGHT_KEY
    )
    for kind in periods:
        # Safe to broadcast: at most twelve rows.
        df = df.join(
            F.broadcast(select_factors(kind, F.col("period").alias(kind))), kind
        )
    expected = F.col("by_flight") * F.col("by_weekday") * F.col("by_month")
    return df.select(*flight_days.columns, expected.alias("expected_meals"))
