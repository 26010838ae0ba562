"""Evaluate the models on held-out data and against simple baselines."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from edgemeter.defaults import FORECAST_CUTOFF
from edgemeter.learning import forecast, regions
from tests.support.inputs import (
    COUNTRIES,
    make_feed_record,
    make_df,
    make_numbered_rows,
    uri,
    write_warehouse,
)
from tests.support.results import assert_rows, to_multiset, run_sql


def relative_error(predicted: float, actual: float) -> float:
    return abs(predicted - actual) / (predicted + actual) if predicted + actual else 0.0


def test_forecast_beats_domain_mean_baseline_on_held_out_days(spark, sample_dir):
    reference = to_multiset(
        run_sql(sample_dir, forecast.forecast_domain_usage, "forecast_days")
    )
    held_out = [row for row in reference if row[2] is not None]
    forecasts = {
        row[:2]: row[2]
        for row in to_multiset(forecast.forecast_domain_usage(spark, sample_dir))
    }
    model_error = sum(relative_error(forecasts[row[:2]], row[2]) for row in held_out)
    assert len(held_out) >= 200
    assert model_error <= 0.7 * sum(relative_error(row[3], row[2]) for row in held_out)


def test_forecast_is_finite_and_non_negative_for_every_known_domain(spark, data_dir):
    rows = forecast.forecast_domain_usage(spark, data_dir).collect()
    reference = to_multiset(
        run_sql(data_dir, forecast.forecast_domain_usage, "forecast_days")
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        row[:2] for row in reference
    )
    assert all(0 <= row.forecast_bytes < float("inf") for row in rows)


def test_forecast_fits_seasonality_and_trend_and_ignores_outliers_and_future_data(
    spark,
):
    def seasonal_usage(day: int) -> int:
        return int(1e6 * 1.01**day * (0.6 if day % 7 < 2 else 1))

    histories = {
        "rhythm": {
            day: seasonal_usage(day) * (50 if day == -3 else 1) for day in range(-90, 1)
        },
        "fell silent": {day: 500 if day < -5 else 0 for day in range(-60, 1)},
        "rarely active": {day: 900 * (day % 5 == 0) for day in range(-60, 1)},
        "seen once": {-40: 300, 1: 10**9},
        "refunds only": {-1: -5},
    }
    daily_usage = make_df(
        spark,
        "domain string, usage_date date, bytes_out bigint",
        *(
            (domain, FORECAST_CUTOFF + timedelta(days=day), size)
            for domain, history in histories.items()
            for day, size in history.items()
        ),
    )
    models = forecast.fit_bandwidth(daily_usage, FORECAST_CUTOFF)
    for row in forecast.predict_bandwidth(models, FORECAST_CUTOFF, days=14).collect():
        day = (row.usage_date - FORECAST_CUTOFF).days
        expected = {"rhythm": seasonal_usage(day), "seen once": 300}.get(row.domain, 0)
        assert row.forecast_bytes == pytest.approx(expected, rel=0.1), row


def test_trend_is_bounded_for_long_inactive_domain(spark):
    rows = [
        ("gone", date(1970, 1, 1) + timedelta(days=day), 1 + day * 1000)
        for day in range(40)
    ]
    daily_usage = make_df(
        spark, "domain string, usage_date date, bytes_out bigint", *rows
    )
    models = forecast.fit_bandwidth(daily_usage, FORECAST_CUTOFF)
    predictions = forecast.predict_bandwidth(models, FORECAST_CUTOFF, days=14).collect()
    assert all(0 < row.forecast_bytes < 10 * rows[-1][2] for row in predictions)


def assert_good_clusters(features: np.ndarray, rows: list) -> None:
    def compute_centroids(labels: np.ndarray) -> dict:
        return {label: features[labels == label].mean(axis=0) for label in set(labels)}

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = compute_centroids(labels)
        return np.linalg.norm(features - [centroids[label] for label in labels], axis=1)

    labels = np.array([row.cluster_id for row in rows])
    assigned_distances = compute_centroid_distances(labels)
    nearest_distances = np.min(
        [
            np.linalg.norm(features - centroid, axis=1)
            for centroid in compute_centroids(labels).values()
        ],
        0,
    )
    assert set(labels) <= set(range(8))
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= nearest_distances + 1e-6) >= 0.99
    assert (
        np.sum(assigned_distances**2)
        <= np.sum(compute_centroid_distances(features.argmax(axis=1)) ** 2) + 1e-6
    )


def test_region_accuracy_matches_or_beats_network_baseline(spark, sample_dir):
    def accuracy(rows) -> float:
        return np.mean(
            [region == predicted for _, region, predicted in rows if region != "None"]
        )

    baseline_rows = to_multiset(
        run_sql(
            sample_dir, regions.infer_unmapped_region, "commonest_region_of_network"
        )
    )
    model_rows = to_multiset(regions.infer_unmapped_region(spark, sample_dir))
    assert to_multiset(row[:2] for row in model_rows) == to_multiset(
        row[:2] for row in baseline_rows
    )
    assert accuracy(model_rows) >= accuracy(baseline_rows) - 0.01


def test_region_falls_back_from_network_to_domain_to_global_mode(spark, tmp_path):
    training_rows = [
        ("192.0.2.1", "a", '"US"'),
        ("192.0.9.9", "a", '"US"'),
        ("2001:db8:1:5::1", "b", '"JP"'),
        (None, "c", '"DE"'),
    ]
    expected = {
        ("192.0.77.1", "b", '"JP"'): "North America",
        ("2001:db8:1:9::2", "a", None): "Japan",
        ("2001:db8:2::1", "c", '"ZZ"'): "EMEA",
        (None, "b", '"NZ"'): "Japan",
        (None, "unseen", '"NZ"'): "North America",
    }
    days = [date(2024, 3, 24)] * len(training_rows) + [date(2024, 3, 25)] * len(
        expected
    )
    records = [
        make_feed_record(
            record_id,
            str(days[record_id]),
            client_ip=client_ip,
            uri=uri(domain),
            country=country,
        )
        for record_id, (client_ip, domain, country) in enumerate(
            [*training_rows, *expected]
        )
    ]
    data_dir = write_warehouse(
        tmp_path, access_log=records, country_lines=make_numbered_rows(COUNTRIES)
    )
    predictions = regions.infer_unmapped_region(spark, data_dir).drop("region")
    assert_rows(predictions, *enumerate(expected.values(), len(training_rows)))
    untrained_predictions = regions.infer_unmapped_region(
        spark, data_dir, training_end=datetime(2000, 1, 1)
    )
    assert to_multiset(untrained_predictions.select("predicted_region")) == {
        (None,): len(records)
    }
