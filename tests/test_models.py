"""Test approximate aggregates against exact counts, and forecasts against a holdout month."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandsync.config import DEFAULT_FORECAST_START as START
from demandsync.models import bundles, closing, daily, seasonal, segments
from demandsync.plans import forecasts, planning
from demandsync.plans.stages import read_demand
from demandsync.sources.tables import read_tables
from tests.support import (
    to_multiset,
    get_documented_columns,
    create_df,
    collect_sorted,
    query,
    run_reference_sql,
)

SHARE_COLUMNS = ["sola_share", "prepaid_share", "crew_share", "ekstra_share"]
FLIGHT_DAYS_SCHEMA = (
    "customer_id bigint, flight_no string, service_date date, meals bigint"
)
OUTCOMES_SQL = """
    WITH sized AS (
        SELECT flight_id, flight_date, booking_id, booked_at < flight_date - 3 AS on_time,
               (SELECT coalesce(sum(quantity), 0)::BIGINT FROM booking_lines l
                WHERE l.booking_id = bookings.booking_id AND quantity > 0) AS meals
        FROM flights JOIN bookings USING (flight_id)
    )
    SELECT flight_id, arg_max(meals, booking_id) FILTER (on_time), arg_max(meals, booking_id)
    FROM sized WHERE flight_date >= '2025-01-01' GROUP BY ALL HAVING bool_or(on_time) ORDER BY ALL
"""


@pytest.fixture(params=["odd_source", "medium_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, source):
    lines_pdf = (
        run_reference_sql(source, "channel_lines").to_pandas().query("quantity > 0")
    )
    groups = dict(iter(lines_pdf.groupby(["meal_type_id", "channel"]).quantity))
    quantile_rows = planning.approx_quantity_quantiles(spark, source).collect()
    assert len(quantile_rows) == len(groups)
    for row in quantile_rows:
        values = groups[row.meal_type_id, row.channel].to_numpy()
        assert (row.line_count, row.max_quantity) == (len(values), values.max())
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_approx_distinct_flights_are_close_to_exact_counts(spark, source):
    reference_sql = """
        SELECT meal_type_id, unnest([strftime(flight_date, '%Y-%m'), 'all']) AS month, flight_id
        FROM booking_lines JOIN bookings USING (booking_id) JOIN flights USING (flight_id)
        WHERE meal_type_id IS NOT NULL AND quantity > 0 AND flight_date IS NOT NULL
    """
    group_keys = ["meal_type_id", "month"]
    flight_ids = query(source, reference_sql).to_pandas().groupby(group_keys).flight_id
    result_pdf = (
        planning.approx_distinct_flights(spark, source)
        .toPandas()
        .set_index(group_keys)
        .sort_index()
    )
    assert result_pdf.line_count.to_dict() == flight_ids.size().to_dict()
    assert np.allclose(
        result_pdf.flight_estimate, flight_ids.nunique(), rtol=0.03, atol=1
    )


def test_final_meals_forecast_beats_cutoff_count_baseline(spark, medium_source):
    forecast_pdf = forecasts.forecast_final_meals(spark, medium_source).toPandas()
    errors = forecast_pdf[["predicted_meals", "cutoff_meals"]].sub(
        forecast_pdf.final_meals, axis=0
    )
    model_mse, baseline_mse = (errors**2).mean()
    assert len(forecast_pdf) >= 500
    assert model_mse < baseline_mse


def test_change_risk_meets_auc_threshold_and_is_calibrated(spark, medium_source):
    risk_pdf = forecasts.late_change_risk(spark, medium_source).toPandas()
    concordance = np.sign(
        np.subtract.outer(
            *(risk_pdf.risk[risk_pdf.changed == label].to_numpy() for label in (1, 0))
        )
    )
    assert (concordance.mean() + 1) / 2 >= 0.7
    assert abs(risk_pdf.risk.mean() - risk_pdf.changed.mean()) <= 0.07


def test_every_flight_booked_before_cutoff_has_valid_prediction(spark, source):
    expected = [tuple(row.values()) for row in query(source, OUTCOMES_SQL).to_pylist()]
    columns = ("flight_id", "cutoff_meals", "final_meals", "predicted_meals")
    forecast_rows = collect_sorted(
        forecasts.forecast_final_meals(spark, source), *columns
    )
    risk_rows = collect_sorted(
        forecasts.late_change_risk(spark, source), "flight_id", "changed", "risk"
    )
    assert [row[:3] for row in forecast_rows] == expected
    assert [row[:2] for row in risk_rows] == [
        (flight_id, cutoff != final) for flight_id, cutoff, final in expected
    ]
    assert all(0 <= row[-1] < math.inf for row in forecast_rows)
    assert all(0 <= row[-1] <= 1 for row in risk_rows)


@pytest.mark.parametrize(
    "model", [closing.predict_final_meals, closing.score_change_risk]
)
def test_post_cutoff_bookings_do_not_leak_into_predictions(spark, medium_source, model):
    table_names = ("flights", "bookings", "booking_lines")
    flights_df, bookings_df, lines_df = read_tables(spark, medium_source, *table_names)
    known_at_cutoff_df = bookings_df.join(flights_df, "flight_id").where(
        (F.col("flight_date") < START) | (F.datediff("flight_date", "booked_at") > 3)
    )
    with_future, without_future = (
        model(closing.flight_outcomes(flights_df, df, lines_df), START)
        .orderBy("flight_id")
        .toPandas()
        for df in (bookings_df, known_at_cutoff_df.select(bookings_df.columns))
    )
    assert np.allclose(with_future.iloc[:, -1], without_future.iloc[:, -1], rtol=1e-9)


@pytest.mark.parametrize(
    "history",
    [
        [],
        [(10, 10)],
        [(10, 10), (10, 15)],
        [(10, 20), (10, 20)],
        [(0, 0), (0, 5), (0, 0)],
    ],
    ids=str,
)
def test_closing_models_handle_minimal_training_data(spark, history):
    schema = (
        "flight_id bigint, customer_id bigint, flight_date date, flight_nr_id bigint,"
        " cutoff_meals bigint, final_meals bigint, booking_age int, changed boolean"
    )
    rows = [
        (i, 1, date(2024, 12, 1), i, cutoff, final, 0, cutoff != final)
        for i, (cutoff, final) in enumerate(history)
    ]
    outcomes_df = create_df(
        spark, schema, [*rows, (9, 2, START, None, 10, 10, 0, False)]
    )
    assert (
        10
        <= closing.predict_final_meals(outcomes_df, START).first().predicted_meals
        <= 20
    )
    assert 0 <= closing.score_change_risk(outcomes_df, START).first().risk <= 1


@pytest.mark.parametrize("sample", ["small_source", "medium_source"])
def test_daily_forecast_beats_per_code_mean_baseline(request, spark, sample):
    source_dir = request.getfixturevalue(sample)
    demand_pdf = run_reference_sql(source_dir, "meal_demand").to_pandas()
    train_pdf = demand_pdf[demand_pdf.service_date < START]
    daily_means = (
        train_pdf.groupby("delivery_code").quantity.sum()
        / (START - train_pdf.service_date.min()).days
    )
    actuals = demand_pdf.groupby(["delivery_code", "service_date"]).quantity.sum()

    forecast_pdf = forecasts.forecast_daily_demand(spark, source_dir).toPandas()
    assert len(forecast_pdf) == 31 * len(daily_means)
    assert all(
        row.actual_meals == actuals.get(row[1:3], 0)
        for row in forecast_pdf.itertuples()
    )
    assert (forecast_pdf.predicted_meals >= 0).all()
    model_abs_error = (
        (forecast_pdf.predicted_meals - forecast_pdf.actual_meals).abs().sum()
    )
    assert (
        model_abs_error
        < (forecast_pdf.delivery_code.map(daily_means) - forecast_pdf.actual_meals)
        .abs()
        .sum()
    )


def test_future_demand_does_not_leak_into_daily_forecast(spark, small_source):
    demand_df = read_demand(spark, small_source)
    with_future, without_future = (
        to_multiset(daily.forecast_demand(df, START, 31).drop("actual_meals"))
        for df in (demand_df, demand_df.where(F.col("service_date") < START))
    )
    assert with_future == without_future


def test_daily_forecast_keeps_weekly_seasonality_despite_zero_demand_week(spark):
    mondays = [date(2024, 12, 30) - timedelta(weeks=week) for week in (0, 1, 3, 4)]
    demand_df = create_df(
        spark,
        "delivery_code string, service_date date, quantity bigint",
        [("a", monday, 10) for monday in mondays],
    )
    forecast_rows = collect_sorted(
        daily.forecast_demand(demand_df, START, 7), "service_date", "predicted_meals"
    )
    assert [meals for _, meals in forecast_rows] == pytest.approx(
        [0, 0, 0, 0, 0, 10, 0], abs=0.5
    )


def assert_margins_match(fitted_df) -> None:
    calendar_columns = {
        "weekday": F.weekday("service_date"),
        "month": F.month("service_date"),
    }
    fitted_pdf = fitted_df.withColumns(calendar_columns).toPandas()
    assert (fitted_pdf.expected_meals > 0).all()
    for group_keys in (["customer_id", "flight_no"], "weekday", "month"):
        totals = fitted_pdf.groupby(group_keys)[["meals", "expected_meals"]].sum()
        assert np.allclose(totals.expected_meals, totals.meals, rtol=1e-8)


def test_seasonal_factors_reproduce_marginal_totals(spark, source, tmp_path):
    assert_margins_match(
        forecasts.demand_seasonal_factors(spark, source, str(tmp_path))
    )
    kinds_df = (
        spark.read.parquet(f"{tmp_path}/seasonal_factors").select("kind").distinct()
    )
    assert collect_sorted(kinds_df, "kind") == [("flight",), ("month",), ("weekday",)]


def test_recovers_exact_seasonality_with_minimal_flight_overlap(spark):
    rows = []
    for month in range(1, 12):
        for day in (date(2024, month, 3) + timedelta(offset) for offset in range(30)):
            rows.append(
                (1, f"XX {month}", day, month * (day.weekday() + 1) * 3**day.month)
            )
    rows.append((2, "", date(2025, 1, 1), 1))
    flight_days_df = create_df(spark, FLIGHT_DAYS_SCHEMA, rows)
    fitted_pdf = seasonal.apply_factors(
        flight_days_df, seasonal.fit_factors(flight_days_df)
    ).toPandas()
    assert len(fitted_pdf) == len(rows)
    assert np.allclose(fitted_pdf.expected_meals, fitted_pdf.meals, rtol=1e-7)


def test_segments_explain_most_channel_mix_variance(spark, source):
    segments_pdf = forecasts.flight_mix_segments(spark, source).toPandas()
    shares_pdf = segments_pdf[SHARE_COLUMNS]
    within_cluster_sse = (
        ((shares_pdf - shares_pdf.groupby(segments_pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert sorted(segments_pdf.segment.unique()) == [0, 1, 2, 3]
    assert (
        segments_pdf.meals.sum()
        == run_reference_sql(source, "meal_demand").to_pandas().quantity.sum()
    )
    assert np.allclose(shares_pdf.sum(axis=1), 1)
    assert (
        within_cluster_sse
        <= ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum() / 2
    )


@pytest.mark.parametrize("shares", [[0.5], [0, 1], [0, 1e-7, 1e-3, 1]], ids=str)
def test_up_to_four_distinct_mixes_get_separate_segments(spark, shares):
    rows = [(float(share), 1.0 - share, 0.0, 0.0) for share in shares] * 20
    segments_df = segments.assign_segments(
        create_df(
            spark, ", ".join(f"{column} double" for column in SHARE_COLUMNS), rows
        )
    )
    assert collect_sorted(segments_df.distinct(), "segment", "sola_share") == list(
        enumerate(shares)
    )


def test_frequent_bundles_match_brute_force_itemset_counts(spark):
    rng = Random(0)
    codes = ["1", "10", "2", "ø", "a b", "😀", "ｘ"]
    loads = [rng.choices(codes, k=rng.randrange(1, 8)) for _ in range(100)]
    itemset_counts = Counter(
        "+".join(itemset)
        for load in loads
        for size in range(2, 8)
        for itemset in combinations(sorted(set(load)), size)
    )
    demand_df = create_df(
        spark,
        "customer_id bigint, service_date date, flight_no string, delivery_code string",
        [
            (1, START, str(flight_no), code)
            for flight_no, load in enumerate(loads)
            for code in load
        ],
    )
    actual = collect_sorted(
        bundles.frequent_bundles(demand_df, min_support=0.07), "codes", "load_count"
    )
    assert 7 in itemset_counts.values()
    assert actual == sorted(
        bundle for bundle in itemset_counts.items() if bundle[1] >= 7
    )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.forecast_final_meals,
        forecasts.late_change_risk,
        forecasts.forecast_daily_demand,
        forecasts.demand_seasonal_factors,
        forecasts.flight_mix_segments,
        planning.approx_quantity_quantiles,
        planning.approx_distinct_flights,
    ],
)
def test_empty_input_returns_empty_result_with_documented_columns(
    spark, empty_source, job
):
    result_df = job(spark, empty_source)
    assert result_df.isEmpty()
    assert result_df.columns == get_documented_columns(job.__name__)
