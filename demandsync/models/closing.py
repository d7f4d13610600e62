"""Predict changes to a flight's meal count after the order cutoff.

Late changes are concentrated on certain routes, where a route is a customer's flight number. Both
models therefore use per-route statistics over the training flights. These are leave-one-out
statistics: excluding a flight's own outcome avoids target leakage, so training features match
those available for a new flight.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.config import LEAD_DAYS
from demandsync.functions.amounts import coalesce_zero, sum_where
from demandsync.operators.bookings import add_booking_meals, daily_versions
from demandsync.operators.skew import join_many_to_one
from demandsync.session import materialize

# Pseudo-counts that smooth route statistics toward the global mean, the fallback for new routes.
_PRIOR_FLIGHTS_FOR_RATE = 2
_PRIOR_FLIGHTS_FOR_UPLIFT = 10
# Cap on booking age: all older bookings are treated as equally stale.
_STALE_DAYS = 45
# Just enough regularisation to keep coefficients finite when features are constant or collinear.
_RIDGE_PENALTY = 1e-3


def flight_outcomes(
    flights: DataFrame,
    bookings: DataFrame,
    booking_lines: DataFrame,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Return the cutoff and final meal counts of each flight booked by the order cutoff.

    `booking_age` is the age in days, at the cutoff, of the booking version that was ordered.
    """
    on_time_id = F.when(F.col("days_ahead") >= lead_days, F.col("booking_id"))
    versions = add_booking_meals(daily_versions(flights, bookings), booking_lines)
    outcomes = versions.groupBy(
        "flight_id", "customer_id", "flight_date", "flight_nr_id"
    ).agg(
        F.max_by("meals", on_time_id).alias("cutoff_meals"),
        F.max_by("meals", "booking_id").alias("final_meals"),
        (F.max_by("days_ahead", on_time_id) - lead_days).alias("booking_age"),
    )
    booked = outcomes.filter(F.col("cutoff_meals").isNotNull())
    return booked.withColumn("changed", F.col("cutoff_meals") != F.col("final_meals"))


def _add_route_features(outcomes: DataFrame, is_training: Column) -> DataFrame:
    """Add `change_rate`, `uplift` and `usual_meals` from the route's other training flights."""
    cutoff = F.col("cutoff_meals")
    final = F.col("final_meals")
    metrics = {
        "flights": F.lit(1),
        "changes": F.col("changed").cast("int"),
        "ordered": cutoff,
        "added": F.when(cutoff > 0, final - cutoff).otherwise(0),
        "served": final,
    }
    route_key = F.struct("customer_id", "flight_nr_id")
    outcomes = materialize(outcomes.withColumn("route", route_key))
    mean_exprs = (
        coalesce_zero(F.avg(metric)).alias(name) for name, metric in metrics.items()
    )
    global_means = outcomes.filter(is_training).agg(*mean_exprs).first()
    route_totals = outcomes.groupBy("route").agg(
        *(
            sum_where(is_training, metric).alias(name)
            for name, metric in metrics.items()
        )
    )

    def loo_sum(name: str, prior_flights: int = 0) -> Column:
        own_value = F.when(is_training, metrics[name]).otherwise(0)
        return F.col(name) - own_value + prior_flights * global_means[name]

    def smoothed_ratio(numerator: str, denominator: str, prior: int) -> Column:
        return coalesce_zero(
            F.try_divide(loo_sum(numerator, prior), loo_sum(denominator, prior))
        )

    features = {
        "change_rate": smoothed_ratio("changes", "flights", _PRIOR_FLIGHTS_FOR_RATE),
        "uplift": smoothed_ratio("added", "ordered", _PRIOR_FLIGHTS_FOR_UPLIFT),
        "usual_meals": (loo_sum("served") + cutoff) / (loo_sum("flights") + 1),
    }
    with_totals = join_many_to_one(outcomes, route_totals, ["route"])
    return materialize(with_totals.withColumns(features).drop("route", *metrics))


def _fit_linear_predictor(
    training: DataFrame,
    label: Column,
    features: list[Column],
    family: str,
    fit_intercept: bool,
) -> Column | None:
    """Fit a GLM and return its linear predictor as a column, or None if the label is constant."""
    if not training.agg(F.min(label) < F.max(label)).first()[0]:
        return None
    examples = training.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    regression = GeneralizedLinearRegression(
        family=family, fitIntercept=fit_intercept, regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = regression.fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))


def predict_final_meals(outcomes: DataFrame, start: date) -> DataFrame:
    """Train on flights before `start` and return `predicted_meals` for those on or after it."""
    is_training = F.col("flight_date") < start
    flights = _add_route_features(outcomes, is_training)
    cutoff = F.col("cutoff_meals")
    rate = F.col("change_rate")
    baseline = F.col("usual_meals")
    is_cancelled = (cutoff == 0).cast("int")
    features = [
        cutoff,
        cutoff * F.col("uplift"),
        rate * cutoff,
        rate * cutoff * F.least("booking_age", F.lit(_STALE_DAYS)),
        rate * (baseline - cutoff) * (1 - is_cancelled),
        rate * baseline * is_cancelled,
    ]
    label = F.col("final_meals") - cutoff
    delta = _fit_linear_predictor(
        flights.filter(is_training), label, features, "gaussian", fit_intercept=False
    )
    predicted = cutoff * (1 + F.col("uplift")) if delta is None else cutoff + delta
    return flights.filter(~is_training).select(
        "flight_id",
        "customer_id",
        "flight_date",
        "cutoff_meals",
        "final_meals",
        F.greatest(predicted, F.lit(0.0)).alias("predicted_meals"),
    )


def score_change_risk(outcomes: DataFrame, start: date) -> DataFrame:
    """Train on flights before `start` and return the `risk` of change for those on or after it."""
    is_training = F.col("flight_date") < start
    flights = _add_route_features(outcomes, is_training)
    rate = F.col("change_rate")
    log_odds = _fit_linear_predictor(
        flights.filter(is_training),
        F.col("changed"),
        [rate],
        "binomial",
        fit_intercept=True,
    )
    risk = rate if log_odds is None else 1 / (1 + F.exp(-log_odds))
    return flights.filter(~is_training).select(
        "flight_id", "customer_id", "flight_date", "changed", risk.alias("risk")
    )
