"""Forecasting and modelling jobs based on historical demand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from demandsync.config import DEFAULT_FORECAST_START
from demandsync.models import bundles, closing, daily, seasonal, segments
from demandsync.operators.demand import meals_per_flight_day
from demandsync.operators.skew import PartitionLayout
from demandsync.plans import outputs
from demandsync.plans.stages import read_demand
from demandsync.schemas import DAY_KEY
from demandsync.session import materialize, create_scratch_dir
from demandsync.sinks.tables import write_table
from demandsync.sources.tables import read_tables


def _read_flight_outcomes(spark: SparkSession, source: str) -> DataFrame:
    tables = read_tables(spark, source, "flights", "bookings", "booking_lines")
    return closing.flight_outcomes(*tables)


def forecast_final_meals(
    spark: SparkSession, source: str, start: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Predict each flight's final meal count from the data available when its order closes."""
    return closing.predict_final_meals(_read_flight_outcomes(spark, source), start)


def late_change_risk(
    spark: SparkSession, source: str, start: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Score how likely a flight's meal count is to change after closing, so staff can recheck."""
    return closing.score_change_risk(_read_flight_outcomes(spark, source), start)


def forecast_daily_demand(
    spark: SparkSession,
    source: str,
    start: date = DEFAULT_FORECAST_START,
    days: int = 31,
) -> DataFrame:
    """Forecast daily demand per delivery code, for buying ingredients before bookings exist."""
    return daily.forecast_demand(read_demand(spark, source), start, days)


def demand_seasonal_factors(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and write flight, weekday and month factors, and return expected daily meal counts."""
    flight_days = materialize(meals_per_flight_day(read_demand(spark, source)))
    path = f"{output or create_scratch_dir(spark)}/{outputs.SEASONAL_FACTORS}"
    return seasonal.apply_factors(
        flight_days, write_table(seasonal.fit_factors(flight_days), path)
    )


def flight_mix_segments(
    spark: SparkSession, source: str, profiles: int = 4
) -> DataFrame:
    """Cluster flight numbers into catering profiles by sales channel mix."""
    return segments.assign_segments(
        segments.channel_mix(read_demand(spark, source)), profiles
    )


def meal_bundles(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of meals on the same flight, as candidates for pre-packed trolleys."""
    return bundles.frequent_bundles(
        read_demand(spark, source, days=PartitionLayout(DAY_KEY))
    )
