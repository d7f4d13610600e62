"""Forecast daily demand per delivery code.

Timetables repeat weekly, so a code's demand depends mostly on the weekday. All codes also share a
common seasonality. The forecast is a code's seasonally adjusted median for the weekday, multiplied
by a seasonal index that decays from its recent value toward 1.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandsync.functions.amounts import coalesce_zero
from demandsync.session import materialize

_RECENT_WEEKS = 2
# Daily decay factor for the seasonal index's deviation from 1.
_DAMPING = 0.97


def _compute_seasonal_indices(history: DataFrame) -> tuple[dict[int, float], int]:
    """Return weekly demand relative to the mean, latest first, and the history length in days.

    Weeks without demand are excluded, as is an incomplete first week, whose total would depend
    on which weekdays it covers.
    """
    weeks = (
        history.groupBy(F.floor(F.col("age") / 7))
        .agg(F.sum("meals"), F.max("age"))
        .collect()
    )
    n_days = max((max_age + 1 for _, _, max_age in weeks), default=0)
    totals = {
        week: meals for week, meals, _ in sorted(weeks) if week < n_days // 7
    } or {0: 1}
    mean = fmean(totals.values())
    return {week: meals / mean for week, meals in totals.items()}, n_days


def forecast_demand(demand: DataFrame, start: date, horizon_days: int) -> DataFrame:
    """Return `predicted_meals` and `actual_meals` for `horizon_days` days from `start`.

    The forecast uses only demand before `start`.
    """
    key = ["delivery_code", "service_date"]
    daily = materialize(demand.groupBy(key).agg(F.sum("quantity").alias("meals")))
    origin = F.lit(start - timedelta(1))
    history = daily.withColumn("age", F.datediff(origin, "service_date")).filter(
        F.col("age") >= 0
    )
    indices, history_days = _compute_seasonal_indices(history)
    codes = history.select("delivery_code").distinct()

    index_by_week = F.map_from_arrays(
        F.lit(list(indices)), F.lit(list(indices.values()))
    )
    ages = F.sequence(
        F.col("week") * 7, F.least(F.col("week") * 7 + 6, F.lit(history_days - 1))
    )
    baseline = (
        codes.select("*", F.explode(index_by_week).alias("week", "level"))
        .withColumn("age", F.explode(ages))
        .join(history, ["delivery_code", "age"], "left")
        .groupBy("delivery_code", F.weekday(F.date_sub(origin, "age")).alias("weekday"))
        .agg(F.median(coalesce_zero("meals") / F.col("level")).alias("usual_meals"))
    )
    recent_index = fmean(list(indices.values())[:_RECENT_WEEKS])
    damped_index = 1 + (recent_index - 1) * F.pow(F.lit(_DAMPING), "ahead")
    return (
        codes.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .withColumn("service_date", F.date_add(origin, "ahead"))
        .withColumn("weekday", F.weekday("service_date"))
        .join(baseline, ["delivery_code", "weekday"], "left")
        .join(daily, key, "left")
        .select(
            *key,
            coalesce_zero("meals").alias("actual_meals"),
            (coalesce_zero("usual_meals") * damped_index).alias("predicted_meals"),
        )
    )
