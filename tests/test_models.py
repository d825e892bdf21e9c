"""Tests that evaluate the models on holdout data or against brute-force results."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_borders_df,
    make_metric,
    metrics,
    make_request,
    make_requests_df,
    ride,
    rides,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tripflow.functions.times import HOUR, day_start, floor_time
from tripflow.models import (
    allocation,
    cancellations,
    fares,
    forecast,
    metric_text,
    neighbors,
    patterns,
    surge_duration,
)
from tripflow.models.neighbors import nearest_by_cosine
from tripflow.operators.series import get_latest_time
from tripflow.plans import predictions, streams
from tripflow.plans.definitions import load_sql_definition
from tripflow.scratch import materialize
from tripflow.sources import dataset
from tripflow.sources.folder_tables import KeyedFolder

START = at("00:00")
HOURS_PER_WEEK = 168


def offset_from_start(**timedelta_kwargs):
    return START + timedelta(**timedelta_kwargs)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def recorded(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def hourly(recorded):
    """Return archived ride counts by city (rows) and hour (columns), zero-filled to whole days."""
    archive_pdf = run_sql(load_sql_definition("archived_rides"), recorded).to_pandas()
    hours = archive_pdf.event_time.dt.floor("h")
    all_hours = pd.date_range(
        hours.min().floor("D"), hours.max().replace(hour=23), freq="h"
    )
    return pd.crosstab(archive_pdf.city, hours).reindex(columns=all_hours, fill_value=0)


def test_forecast_beats_both_baselines_on_holdout_week(spark, recorded, hourly):
    result_pdf = predictions.demand_forecast(spark, recorded).toArrow().to_pandas()
    pivoted_pdf = result_pdf.pivot(index="city", columns="hour_start")
    known_cities_pdf = hourly[hourly.iloc[:, :-HOURS_PER_WEEK].any(axis=1)]
    train_counts, test_counts = np.hsplit(
        known_cities_pdf.to_numpy(), [-HOURS_PER_WEEK]
    )

    def rmse(predicted):
        return np.sqrt(((predicted - test_counts) ** 2).mean())

    predicted = pivoted_pdf.forecast_rides.to_numpy()
    assert list(pivoted_pdf.index) == list(known_cities_pdf.index)
    assert (pivoted_pdf.actual_rides.to_numpy() == test_counts).all() and (
        predicted >= 0
    ).all()
    assert rmse(predicted) <= 0.97 * rmse(train_counts[:, -HOURS_PER_WEEK:])
    assert rmse(predicted) <= 0.97 * rmse(train_counts.mean(axis=1, keepdims=True))


@pytest.mark.parametrize("density, weekly_peak", [(1, 0), (10, 0), (100, 0), (0, 500)])
def test_forecast_beats_both_baselines_on_denser_data_and_preserves_weekly_peaks(
    hourly, density, weekly_peak
):
    daily_profile = (
        hourly.loc[hourly.sum(axis=1).idxmax()].to_numpy().reshape(-1, 24).mean(axis=0)
    )
    rates = np.tile(daily_profile * density if density else np.full(24, 20.0), (28, 1))
    rates[2::7, 20] += weekly_peak
    counts = np.random.default_rng(0).poisson(rates)
    predicted = forecast.fit_weekly_profile(counts[:21], np.arange(21)).reshape(7, 24)
    forecasts = predicted, counts[14:21], counts[:21].mean()
    model_error, *baseline_errors = (
        np.linalg.norm(values - counts[21:]) for values in forecasts
    )
    assert model_error <= 0.97 * min(baseline_errors)
    assert predicted[2, 20] >= 0.95 * weekly_peak


def test_holdout_week_does_not_leak_into_forecast(spark):
    history = [ride(offset_from_start(days=day, hours=8)) for day in range(21)]
    holdout_rides = [
        ride(offset_from_start(days=14), city=city) for city in ["Aster"] * 50 + ["new"]
    ]
    baseline_df, modified_df = (
        forecast.backtest_last_week(rides(spark, *history, *extra))
        for extra in ([], holdout_rides)
    )
    assert_same_rows(baseline_df.drop("actual_rides"), modified_df.drop("actual_rides"))


def test_forecast_is_robust_to_single_spike(spark):
    history = [ride(offset_from_start(days=day, hours=8)) for day in range(28)] * 20
    baseline_df, spike_df = (
        forecast.forecast_next_week(rides(spark, *history, *extra)).agg(
            F.max("forecast_rides")
        )
        for extra in ([], history[:1] * 5000)
    )
    assert spike_df.first()[0] < 1.5 * baseline_df.first()[0]


def test_next_week_forecast_preserves_seasonality(spark):
    weekday_rides = [
        ride(offset_from_start(days=day, hours=8)) for day in range(14) if day % 7 < 5
    ] * 60
    weekend_rides = [
        ride(offset_from_start(days=day, hours=8)) for day in range(14) if day % 7 >= 5
    ] * 10
    result_df = forecast.forecast_next_week(
        rides(spark, *weekday_rides, *weekend_rides)
    )
    predicted = dict(collect_sorted_rows(result_df, "hour_start", "forecast_rides"))
    assert list(predicted) == [
        offset_from_start(days=14, hours=hour) for hour in range(HOURS_PER_WEEK)
    ]
    assert sum(predicted.values()) == pytest.approx(320, rel=0.02)
    assert (
        predicted[offset_from_start(days=14, hours=8)]
        > 2 * predicted[offset_from_start(days=19, hours=8)]
    )
    assert (
        predicted[offset_from_start(days=14, hours=8)]
        > 50 * predicted[offset_from_start(days=14, hours=20)]
    )


def test_clusters_converge_and_explain_demand_profile_variance(spark, recorded, hourly):
    result_pdf = (
        predictions.demand_pattern_clusters(spark, recorded).toArrow().to_pandas()
    )
    result_pdf = result_pdf.set_index("city").loc[hourly.index]
    counts = hourly.to_numpy().reshape(len(hourly), -1, 24).sum(axis=1)
    weights = counts.sum(axis=1)
    labels = result_pdf.cluster_id.to_numpy()
    profiles = counts / weights[:, None]
    centroids = np.array(
        [np.average(profiles[labels == n], 0, weights[labels == n]) for n in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    global_centroid_distances = np.linalg.norm(
        profiles - np.average(profiles, 0, weights), axis=1
    )

    assert (result_pdf.rides == weights).all()
    assert np.allclose(result_pdf.distance, assigned_distances, rtol=0, atol=1e-3)
    assert (assigned_distances - distances.min(axis=1)).max() <= 1e-3
    assert weights @ assigned_distances**2 <= weights @ global_centroid_distances**2 / 2


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    records = [
        ride("01:00", city="a"),
        ride("02:00", city="c"),
        *[ride("01:30", city="b")] * 3,
    ]
    clustered_df = patterns.cluster_cities(rides(spark, *records))
    cluster_by_city = dict(collect_sorted_rows(clustered_df, "city", "cluster_id"))
    assert cluster_by_city["a"] == cluster_by_city["b"] and set(
        cluster_by_city.values()
    ) == {0, 1}
    assert set(collect_sorted_rows(clustered_df, "distance")) == {(0.0,)}


def test_profile_unique_to_small_cities_gets_its_own_cluster(spark):
    def make_city_rides(city, peak_hour, peak_count, other_hours):
        return [
            ride(offset_from_start(hours=hour), city=city)
            for hour in [peak_hour] * peak_count + other_hours
        ]

    large_cities = [
        make_city_rides(f"large {n}", 8, 30, [n % 10, n // 10]) for n in range(70)
    ]
    small_cities = [
        make_city_rides(f"{hour} {n}", hour, 9, [])
        for hour in (13, 18, 23)
        for n in range(20)
    ]
    clustered_df = patterns.cluster_cities(
        rides(spark, *sum(large_cities + small_cities, []))
    )
    assignments = set(
        collect_sorted_rows(
            clustered_df, F.substring_index("city", " ", 1), "cluster_id"
        )
    )
    assert len(assignments) == len({cluster_id for _, cluster_id in assignments}) == 4


def test_similar_days_match_brute_force_within_tolerance(spark, recorded, hourly):
    day_vectors = hourly.to_numpy().reshape(len(hourly), -1, 24)
    unit_vectors = day_vectors / np.maximum(
        np.linalg.norm(day_vectors, axis=2, keepdims=True), 1
    )
    get_city_index = hourly.index.get_loc
    first_day = hourly.columns[0].date()
    matches = collect_sorted_rows(predictions.similar_demand_days(spark, recorded))

    query_cities = hourly.index[day_vectors[:, -1].any(axis=1)]
    assert [row[:2] for row in matches] == [
        (city, n) for city in query_cities for n in range(1, 6)
    ]
    assert len({(row[0], *row[2:4]) for row in matches}) == len(matches)
    for city, rank, match_city, match_date, similarity in matches:
        scores = unit_vectors[:, :-1] @ unit_vectors[get_city_index(city), -1]
        expected_similarity = scores[
            get_city_index(match_city), (match_date - first_day).days
        ]
        assert similarity == pytest.approx(expected_similarity)
        assert similarity >= np.sort(scores, axis=None)[-rank] - 0.02


@pytest.mark.parametrize("candidates", [3, 2000])
def test_sharded_search_is_exact_without_tolerance(spark, candidates):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(120 + candidates, 5))
    points[120 : 120 + candidates // 3] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    query_vectors = points[:120]
    candidate_vectors = points[120:]
    input_dfs = [
        spark.createDataFrame(
            enumerate(vectors.tolist()), f"{name} long, vector array<double>"
        )
        for name, vectors in (("query", query_vectors), ("match", candidate_vectors))
    ]
    result_df = nearest_by_cosine(*input_dfs, limit=5, task_rows=100)
    similarities = [
        row[2]
        for row in collect_sorted_rows(
            result_df, "query", "sort_position", "similarity"
        )
    ]
    assert similarities == pytest.approx(
        list(-np.sort(-query_vectors @ candidate_vectors.T)[:, :5].ravel())
    )


def test_fraction_of_pairs_scored_decreases_with_more_candidates(
    spark, hourly, monkeypatch
):
    profiles = hourly.to_numpy().reshape(len(hourly), -1, 24).sum(axis=1)
    original_search = neighbors._CellIndex.search
    rng = np.random.default_rng(0)
    pair_counts = []
    scored_fractions = []

    def make_day_vectors(id_col, count):
        sampled_profiles = profiles[rng.integers(len(profiles), size=count)]
        counts = rng.poisson(
            200 * sampled_profiles / sampled_profiles.sum(axis=1, keepdims=True)
        )
        vectors = (counts / np.linalg.norm(counts, axis=1, keepdims=True)).tolist()
        return materialize(
            spark.createDataFrame(pa.table({id_col: range(count), "vector": vectors}))
        )

    def search_spy(index, probes_df, *args):
        pair_counts.extend(
            index._sizes[cell] for (cell,) in probes_df.select("cell").collect()
        )
        return original_search(index, probes_df, *args)

    monkeypatch.setattr(neighbors._CellIndex, "search", search_spy)
    for num_candidates in (500, 10_000):
        pair_counts.clear()
        nearest_by_cosine(
            make_day_vectors("query", 50),
            make_day_vectors("match", num_candidates),
            5,
            tolerance=0.015,
        )
        scored_fractions.append(sum(pair_counts) / (50 * num_candidates))
    assert scored_fractions[1] < 0.8 * scored_fractions[0]


def test_tariff_fit_requires_three_distinct_durations_and_r_squared_requires_fare_variance(
    spark,
):
    samples_by_city = {
        "exact": [(60, 5), (120, 7), (600, 23), (7201, 1), (0, 99), (300, 0)],
        "flat": [(60, 5), (120, 5), (180, 5)],
        "thin": [(60, 5), (60, 6), (120, 7)],
    }
    records = [
        ride(city=city, duration_sec=float(seconds), fare=float(fare))
        for city, samples in samples_by_city.items()
        for seconds, fare in samples
    ]
    assert collect_sorted_rows(
        fares.fit_tariffs(rides(spark, *records)).drop("spread")
    ) == [
        pytest.approx(("exact", 3, 3.0, 2.0, 1.0)),
        pytest.approx(("flat", 3, 5.0, 0.0, None)),
        ("thin", 3, None, None, None),
    ]
    assert fares.find_overcharged_rides(rides(spark, *records)).isEmpty()


def test_cancellation_risk_beats_base_rate_on_holdout_week(spark, recorded):
    requests_pdf = run_sql(
        load_sql_definition("distinct_requests"), recorded
    ).to_pandas()
    is_test = requests_pdf.request_ts >= requests_pdf.request_ts.max().floor(
        "D"
    ) - timedelta(days=6)
    labels = pd.Series(
        (requests_pdf.status == "cancelled").to_numpy(), requests_pdf.request_id
    )
    result_pdf = predictions.cancellation_risk(spark, recorded).toArrow().to_pandas()
    risk = result_pdf.risk
    cancelled = result_pdf.cancelled

    def log_loss(probability):
        return -np.log(np.where(cancelled, probability, 1 - probability)).mean()

    roc_auc = (risk.rank()[cancelled].mean() - (cancelled.sum() + 1) / 2) / (
        ~cancelled
    ).sum()
    result_labels = sorted(zip(result_pdf.request_id, cancelled, strict=True))
    assert result_labels == sorted(labels[is_test.to_numpy()].items())
    assert risk.between(0, 1, inclusive="neither").all()
    assert roc_auc >= 0.58
    assert log_loss(risk) < log_loss(labels[~is_test.to_numpy()].mean())


def test_streaming_alerts_match_batch_scores_and_have_higher_cancellation_rate(
    spark, data_dir
):
    scored_df = predictions.cancellation_risk(spark, data_dir)
    high_risk_df = scored_df.where(F.col("risk") >= 0.25)
    alerts_df = streams.stream_cancellation_alerts(spark, data_dir)
    assert_same_rows(
        alerts_df.select("request_id", "risk"), high_risk_df.drop("cancelled")
    )
    cancellation_rate = F.avg(F.col("cancelled").cast("int"))
    assert (
        high_risk_df.agg(cancellation_rate).first()[0]
        > 2 * scored_df.agg(cancellation_rate).first()[0]
    )


def test_cancellation_risk_ignores_fields_unavailable_at_booking(spark):
    train_requests = [make_request() for _ in range(20)]
    train_requests += [
        make_request(multiplier=2.0, status="cancelled") for _ in range(20)
    ]
    test_time = offset_from_start(days=9)
    unknown_features = {"zone": None, "multiplier": None, "city": "new", "fare": None}
    test_requests = [
        make_request(test_time),
        make_request(test_time, **unknown_features),
        make_request(test_time, 8, 1e9),
    ]
    outcome_fields = {"status": "cancelled", "cancelled_by": "rider", "driver_id": None}
    baseline_df, modified_df = (
        cancellations.backtest_last_week(
            make_requests_df(
                spark, *train_requests, *({**row, **overrides} for row in test_requests)
            )
        )
        for overrides in ({}, outcome_fields)
    )
    assert collect_sorted_rows(
        baseline_df, "request_id", "risk"
    ) == collect_sorted_rows(modified_df, "request_id", "risk")
    low_surge_risk, unknown_risk, high_surge_risk = (
        risk for _, risk in collect_sorted_rows(baseline_df, "request_id", "risk")
    )
    assert 0 < low_surge_risk < unknown_risk < high_surge_risk < 1


def test_surge_duration_forecast_beats_training_mean_on_holdout_week(spark, recorded):
    requests_pdf = run_sql(
        load_sql_definition("distinct_requests"), recorded
    ).to_pandas()
    peaks = requests_pdf.groupby(
        [requests_pdf.request_ts.dt.floor("10min"), "zone_id"]
    ).surge_multiplier.max()
    remaining_minutes = {}
    for start, zone in reversed(peaks.index[peaks >= 1.5]):
        remaining_minutes[start, zone] = (
            remaining_minutes.get((start + timedelta(minutes=10), zone), -10) + 10
        )
    first_test_day = requests_pdf.request_ts.max().floor("D") - timedelta(days=6)
    train_mean = np.mean(
        [
            minutes
            for (start, _), minutes in remaining_minutes.items()
            if start < first_test_day
        ]
    )

    result_pdf = (
        predictions.surge_duration_forecast(spark, recorded).toArrow().to_pandas()
    )
    window_keys = list(
        zip(
            result_pdf.window_start.dt.tz_localize(None),
            result_pdf.zone_id,
            strict=True,
        )
    )
    assert sorted(window_keys) == sorted(
        key for key in remaining_minutes if key[0] >= first_test_day
    )
    assert list(result_pdf.actual_minutes) == [
        remaining_minutes[key] for key in window_keys
    ]
    assert list(result_pdf.peak_multiplier) == list(peaks[window_keys])
    forecasts = result_pdf.forecast_minutes, train_mean
    errors = [
        np.linalg.norm(predicted - result_pdf.actual_minutes) for predicted in forecasts
    ]
    assert (result_pdf.forecast_minutes >= 0).all() and errors[0] <= 0.97 * errors[1]


def test_future_requests_do_not_leak_into_surge_forecast(spark):
    def make_surge(start_bucket, end_bucket):
        return [
            make_request(offset_from_start(minutes=10 * bucket), multiplier=2.0)
            for bucket in range(start_bucket, end_bucket)
        ]

    base_requests = [
        *make_surge(-40, -35),
        *make_surge(-20, -18),
        *make_surge(-2, 1),
        make_request(offset_from_start(days=6)),
    ]
    short_surge, long_surge = (
        collect_sorted_rows(
            surge_duration.backtest_last_week(
                make_requests_df(spark, *base_requests, *extra)
            )
        )[0]
        for extra in ([], make_surge(1, 9))
    )
    assert short_surge[:-1] == long_surge[:-1] and (
        short_surge[-1],
        long_surge[-1],
    ) == (0, 80)


def test_allocation_moves_idle_drivers_to_high_demand_zones(spark):
    driver_ids = range(100, 106)
    ride_history = [
        ride(offset_from_start(days=day, hours=9), driver_id=n)
        for day in range(3)
        for n in driver_ids
    ]
    demand = [
        make_request(offset_from_start(days=day, hours=9), zone, driver_id=None)
        for day in range(3)
        for zone in [2] * 100 + [6] * 200
    ]
    latest_requests = [
        make_request(offset_from_start(days=3, hours=6), 1, driver_id=n)
        for n in driver_ids
    ]
    borders_df = make_borders_df(spark, (1, 2), (3, 2), (3, 4), (4, 5), (5, 6))
    requests_df = make_requests_df(spark, *demand, *latest_requests)
    plan_df = allocation.allocation_plan(
        requests_df, borders_df, rides(spark, *ride_history)
    )
    assert collect_sorted_rows(
        plan_df, "hour_start", "from_zone_id", "to_zone_id", "hops", "drivers"
    ) == [
        (offset_from_start(days=3, hours=9), 1, 2, 1, 2),
        (offset_from_start(days=3, hours=9), 1, 6, 5, 4),
    ]


def test_receiving_zones_send_no_drivers_and_receive_at_most_their_deficit(
    spark, recorded
):
    moves = predictions.driver_allocation_plan(spark, recorded).collect()
    inbound_drivers = Counter()
    for move in moves:
        inbound_drivers[move.hour_start, move.to_zone_id] += move.drivers
    assert moves
    for move in moves:
        assert (move.hour_start, move.from_zone_id) not in inbound_drivers
        deficit = move.drivers_wanted - move.drivers_present
        assert 0 < inbound_drivers[move.hour_start, move.to_zone_id] <= deficit


def test_reallocated_drivers_see_higher_demand_in_holdout_hours(spark, data_root):
    requests_df, borders_df, archive_df = (
        dataset.read_table(spark, str(data_root / "sf0.1"), name)
        for name in (
            dataset.REQUESTS_TABLE,
            dataset.BORDERS_TABLE,
            dataset.ARCHIVE_TABLE,
        )
    )
    cutoff = day_start(get_latest_time(requests_df, "request_ts")) - timedelta(days=2)
    train_dfs = requests_df.where(F.col("request_ts") < cutoff), archive_df.where(
        F.col("event_time") < cutoff
    )
    plan_df = allocation.allocation_plan(
        train_dfs[0], borders_df, train_dfs[1], hours=24
    )
    moves = collect_sorted_rows(
        plan_df, "hour_start", "from_zone_id", "to_zone_id", "drivers"
    )

    request_counts = Counter(
        collect_sorted_rows(requests_df, floor_time("request_ts", HOUR), "zone_id")
    )
    origin_demand = sum(
        drivers * request_counts[hour, origin] for hour, origin, _, drivers in moves
    )
    target_demand = sum(
        drivers * request_counts[hour, target] for hour, _, target, drivers in moves
    )
    assert target_demand > origin_demand


def test_search_returns_relevant_window_for_each_question(spark, tmp_path):
    defaults = {"events": 10, "fare": 20.0, "duration": 600.0}
    cases = {
        "When was there a rush in São Telmo?": ("São Telmo", 5, {"events": 40}),
        "when was norby pricey": ("Norby", 9, {"fare": 45.0}),
        "Any slow trips on Tuesday morning?": ("Aster", 31, {"duration": 1500.0}),
        "Any slow trips in the evening?": ("Aster", 20, {"duration": 1500.0}),
        "What happened in 霧鈴 on 2024-01-02 at 03:00?": (
            "霧鈴",
            27,
            dict.fromkeys(defaults),
        ),
    }
    window_overrides = {
        (city, hour): overrides for city, hour, overrides in cases.values()
    }
    windows = [
        make_metric(
            offset_from_start(hours=hour),
            city,
            **{**defaults, **window_overrides.get((city, hour), {})},
        )
        for city in ("Aster", "Norby", "São Telmo", "霧鈴", "")
        for hour in range(48)
    ]
    index = KeyedFolder(spark, str(tmp_path), metric_text.EMBEDDING_LAYOUT)
    assert metric_text.index_windows(metrics(spark, *windows), index) == len(windows)

    matches_df = metric_text.search_windows(
        index.read(), dict(enumerate([*cases, "", "xyzzy"])), 1
    )
    assert collect_sorted_rows(
        matches_df, "question", "city", "window_start"
    ) == sorted(
        (question, city, offset_from_start(hours=hour))
        for question, (city, hour, _) in cases.items()
    )
    assert matches_df.where(F.col("city") == "Norby").first().description == (
        "Norby on Monday morning, 2024-01-01 at 09:00, steady with 10 rides, "
        "expensive fares of $45.00, typical trips of 10.0 minutes"
    )
    for (values,) in collect_sorted_rows(index.read(), "embedding_values"):
        assert np.linalg.norm(values) == pytest.approx(1)


def test_search_distinguishes_highest_from_lowest_across_paraphrases(spark, tmp_path):
    cases = [
        (
            {"fare": 29.0},
            ["Where were fares highest?", "When were people charged the most?"],
        ),
        (
            {"fare": 15.0},
            ["Where were fares lowest?", "least costly moment", "did prices dip?"],
        ),
        ({"events": 30}, ["When was demand high?", "Show the heaviest traffic"]),
        (
            {"events": 2},
            ["When were there barely any bookings?", "When was it not crowded?"],
        ),
        (
            {"duration": 900.0},
            ["When did journeys take the most time?", "top travel times"],
        ),
        (
            {"duration": 300.0},
            ["Where do riders spend the fewest minutes?", "fastest rides"],
        ),
        ({"fare": 28.0, "duration": 320.0}, ["When were fares high but trips short?"]),
    ]
    defaults = {"events": 10, "fare": 20.0, "duration": 600.0}
    window_overrides = (
        [overrides for overrides, _ in cases] + [{}] * 40 + [dict.fromkeys(defaults)]
    )
    windows = [
        make_metric(offset_from_start(minutes=n), **defaults | overrides)
        for n, overrides in enumerate(window_overrides)
    ]
    index = KeyedFolder(spark, str(tmp_path), metric_text.EMBEDDING_LAYOUT)
    metric_text.index_windows(metrics(spark, *windows), index)

    expected = [
        (text, offset_from_start(minutes=n))
        for n, (_, texts) in enumerate(cases)
        for text in texts
    ]
    unmatched_questions = [
        None,
        "rides in Aster on Monday",
        "What is the highest mountain?",
    ]
    questions = dict(enumerate([text for text, _ in expected] + unmatched_questions))
    matches_df = metric_text.search_windows(index.read(), questions, limit=1)
    assert collect_sorted_rows(matches_df, "question", "window_start") == sorted(
        expected
    )
