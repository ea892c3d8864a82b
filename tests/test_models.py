"""Tests that models beat simple baselines on holdout data, avoid data leakage, and handle small training sets."""

import math
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from ridelog.models.duration import predict_durations
from ridelog.models.forecast import forecast_demand
from ridelog.models.labels import predict_categories, suggest_purposes
from ridelog.models.segments import usage_segments
from ridelog.queries import models, sql
from tests.compare import to_multiset, fetch_sql_rows
from tests.samples import EXPORT, make_silver_df, ride

CUTOFF = date(2024, 3, 1)
TRAINING_RIDES = f"{sql.PARSED_RIDES} WHERE started_at < '{CUTOFF}'"
HOLDOUT_RIDES = f"{sql.PARSED_RIDES} WHERE started_at >= '{CUTOFF}'"


@pytest.fixture
def data_dir(generated_data) -> str:
    return str(generated_data / "sf0.01")


def test_category_classifier(spark, data_dir):
    predictions = models.category_classifier(spark, data_dir).collect()
    [(majority_class,)] = fetch_sql_rows(
        data_dir, f"SELECT mode(categoria) FROM {TRAINING_RIDES}"
    )
    holdout_sql = f"""SELECT data_inicio, local_inicio, local_fim, distancia, categoria
        FROM {HOLDOUT_RIDES} AND categoria IN ('negocio', 'pessoal')"""
    assert to_multiset(row[:5] for row in predictions) == to_multiset(
        fetch_sql_rows(data_dir, holdout_sql)
    )
    assert all(
        (row.business_probability >= 0.5) == (row.predicted == "negocio")
        for row in predictions
    )
    assert (
        fmean(
            (row.predicted == row.categoria) - (majority_class == row.categoria)
            for row in predictions
        )
        >= 0.10
    )


def test_purpose_imputation(spark, data_dir):
    predictions = models.purpose_imputation(spark, data_dir).collect()
    top_purposes_sql = f"""SELECT proposito FROM {TRAINING_RIDES} AND proposito IS NOT NULL
        GROUP BY proposito ORDER BY count(*) DESC, proposito LIMIT 10"""
    classes = [name for (name,) in fetch_sql_rows(data_dir, top_purposes_sql)]
    expected_sql = f"SELECT {sql.RIDE_COLUMNS} FROM {HOLDOUT_RIDES} OR (started_at IS NOT NULL AND proposito IS NULL)"
    assert to_multiset(row[:7] for row in predictions) == to_multiset(
        fetch_sql_rows(data_dir, expected_sql)
    )
    assert {row.predicted for row in predictions} <= set(classes)
    labeled_rows = [row for row in predictions if row.proposito in classes]
    assert (
        fmean(
            (row.predicted == row.proposito) - (classes[0] == row.proposito)
            for row in labeled_rows
        )
        >= 0.15
    )


def test_duration_regression(spark, data_dir):
    predictions = models.duration_regression(spark, data_dir).collect()
    [(median,)] = fetch_sql_rows(
        data_dir, f"SELECT median(minutes) FROM {TRAINING_RIDES} AND distance > 0"
    )
    holdout_sql = f"SELECT data_inicio, local_inicio, local_fim, distance, minutes FROM {HOLDOUT_RIDES} AND distance * minutes > 0"
    assert to_multiset(row[:5] for row in predictions) == to_multiset(
        fetch_sql_rows(data_dir, holdout_sql)
    )
    total_abs_error = sum(
        abs(row.predicted_minutes - row.actual_minutes) for row in predictions
    )
    assert total_abs_error <= 0.7 * sum(
        abs(median - row.actual_minutes) for row in predictions
    )


def test_demand_forecast(spark, data_dir):
    forecast = models.daily_demand_forecast(spark, data_dir).collect()
    actual_counts = to_multiset(
        fetch_sql_rows(data_dir, f"SELECT dt_refe, categoria FROM {sql.EXPORT_RIDES}")
    )
    assert len({row[:2] for row in forecast}) == len(forecast) == 62
    assert all(
        row.dt_refe.startswith("2024-03") and row.actual_rides == actual_counts[row[:2]]
        for row in forecast
    )
    mean_baseline = {
        category: fmean(
            actual_counts[f"2024-02-{day:02}", category] for day in range(2, 30)
        )
        for category in ("negocio", "pessoal")
    }
    total_abs_error = sum(
        abs(row.forecast_rides - row.actual_rides) for row in forecast
    )
    assert total_abs_error <= 0.8 * sum(
        abs(mean_baseline[row.categoria] - row.actual_rides) for row in forecast
    )


def test_usage_segments(spark, data_dir):
    segment_rows = models.ride_usage_segments(spark, data_dir).collect()
    expected_sql = f"""SELECT hour(started_at), isodow(started_at) > 5, distance, count(*)
        FROM {sql.PARSED_RIDES} WHERE started_at IS NOT NULL AND distance > 0 GROUP BY ALL"""
    assert to_multiset(row[:4] for row in segment_rows) == to_multiset(
        fetch_sql_rows(data_dir, expected_sql)
    )

    ride_counts = [row.rides for row in segment_rows]
    features = np.repeat(
        [
            (row.start_hour, row.is_weekend, math.log(row.distance))
            for row in segment_rows
        ],
        ride_counts,
        axis=0,
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.repeat([row.segment for row in segment_rows], ride_counts)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()


def test_holdout_labels_do_not_leak_into_classifier(spark):
    training_rides = [
        ride("02-01-2024 08:00"),
        ride("02-03-2024 20:00", "2", "Pessoal", destination="Praia"),
    ] * 3

    def predict_business_probability(label: str) -> float:
        holdout_ride = ride(
            "03-01-2024 00", "n/d", label, origin=None, destination="Praia Nova"
        )
        [prediction] = predict_categories(
            make_silver_df(spark, [*training_rides, holdout_ride, ride("03-01-2024")]),
            CUTOFF,
        ).collect()
        return prediction.business_probability

    probability = predict_business_probability("Negocio")
    assert 0 < probability < 0.5 and predict_business_probability(
        "Pessoal"
    ) == pytest.approx(probability)


def test_holdout_rides_do_not_leak_into_forecast(spark):
    rides = [ride("02-16-2024 08:00"), ride("02-23-2024 08:00")] * 4 + [
        ride("03-01-2024 08:00")
    ] * 90
    forecast_df = forecast_demand(make_silver_df(spark, rides), CUTOFF, days=8).filter(
        "forecast_rides + actual_rides > 0"
    )
    assert to_multiset(forecast_df) == to_multiset(
        [("2024-03-01", "negocio", 90, 4.0), ("2024-03-08", "negocio", 0, 4.0)]
    )


def test_forecast_has_no_lookback_limit(spark):
    forecast_df = forecast_demand(
        make_silver_df(spark, [ride("03-03-2023 08:00")] * 4), CUTOFF, days=1
    )
    assert to_multiset(forecast_df) == to_multiset(
        [("2024-03-01", "negocio", 0, 4.0), ("2024-03-01", "pessoal", 0, 0.0)]
    )


def test_classifier_distinguishes_rare_places_by_full_name(spark):
    def make_ride(day: str, category: str, place: str) -> tuple:
        return ride(f"{day}-2024 08:00", category=category, destination=place)

    common_rides = [
        make_ride("02-01", category, f"Loja {n}")
        for n in range(600)
        for category in ("Negocio", "Pessoal")
    ]
    rare_rides = [
        make_ride("02-01", "Negocio", "Loja Rara"),
        make_ride("02-01", "Pessoal", "Loja Nova"),
    ]
    holdout_rides = [
        make_ride("03-07", "Negocio", place)
        for place in ("Loja Nova", "Loja Inédita", "Loja Rara")
    ]
    predictions_df = predict_categories(
        make_silver_df(spark, common_rides + rare_rides + holdout_rides), CUTOFF
    )
    probabilities = dict(
        predictions_df.select("local_fim", "business_probability").collect()
    )
    assert (
        probabilities["Loja Nova"]
        < probabilities["Loja Inédita"]
        < probabilities["Loja Rara"]
    )


def test_models_learn_simple_pattern_despite_edge_case_rows(spark):
    def make_rides(day: str) -> list[tuple]:
        return [
            ride(
                f"{day}-2024 08:00",
                "3",
                purpose="Reunião",
                destination="Sede Sul",
                end=f"{day}-2024 08:10",
            ),
            ride(
                f"{day}-2024 19:00",
                "40",
                purpose="Lazer",
                destination="Praia Sul",
                end=f"{day}-2024 20:00",
            ),
        ]

    rides_df = make_silver_df(
        spark, make_rides("02-01") * 50 + EXPORT + make_rides("04-04")
    )
    holdout_filter = "data_inicio LIKE '04-04-2024%'"
    purposes_df = (
        suggest_purposes(rides_df, CUTOFF)
        .filter(holdout_filter)
        .select("proposito", "predicted")
    )
    assert dict(purposes_df.collect()) == {"reunião": "reunião", "lazer": "lazer"}
    durations_df = (
        predict_durations(rides_df, CUTOFF)
        .filter(holdout_filter)
        .select("actual_minutes", "predicted_minutes")
    )
    assert dict(durations_df.collect()) == pytest.approx({10: 10, 60: 60}, rel=0.05)


def test_models_handle_single_training_example(spark):
    rides_df = make_silver_df(
        spark,
        [
            ride(f"{day}-2024 08:00", end=f"{day}-2024 08:20")
            for day in ("02-01", "03-07")
        ],
    )
    assert predict_categories(rides_df, CUTOFF).first()[-2:] == (1.0, "negocio")
    assert suggest_purposes(rides_df, CUTOFF).first().predicted == "reunião"
    assert predict_durations(
        rides_df, CUTOFF
    ).first().predicted_minutes == pytest.approx(20)
    assert usage_segments(rides_df).collect() == [(8, False, 5, 2, 0)]
