"""Evaluate the models on held-out data and check that they score every eligible row, including edge cases."""

import random

import numpy as np
import pandas as pd
import pytest

from stormledger.models import queries
from stormledger.statements import build_statement
from tests.builders import event, write_inputs
from tests.comparing import (
    assert_matches_sql,
    query_duckdb,
    read_input_rows,
    to_sorted_tuples,
)

MODEL_INPUT_SQL = """(
    SELECT *, year(occurred_at) % 5 = 0 AS held_out FROM stored_events
    QUALIFY count(event_key) OVER (PARTITION BY event_key) = 1
        AND record_status = 'confirmed' AND occurred_at IS NOT NULL
)"""


def table(df):
    return df.toArrow().to_pandas()


def query_scalar(data_dir, sql):
    return query_duckdb(data_dir, sql)[0][0].as_py()


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_significance_model_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    predictions = (
        table(queries.predict_significant(spark, sample_dir))
        .dropna()
        .astype({"is_significant": float})
    )
    base_rate = query_scalar(
        sample_dir,
        f"SELECT avg((rating_value >= 2)::INT) FROM {MODEL_INPUT_SQL} WHERE NOT held_out",
    )
    assert area_under_roc(predictions.is_significant, predictions.probability) >= 0.9
    model_brier, baseline_brier = (
        ((predictions.is_significant - prob) ** 2).mean()
        for prob in (predictions.probability, base_rate)
    )
    assert model_brier <= 0.6 * baseline_brier


def test_narrative_classifier_meets_accuracy_and_macro_recall_thresholds(
    spark, sample_dir
):
    predictions = table(queries.rate_from_narrative(spark, sample_dir)).dropna()
    is_correct = predictions.actual_class == predictions.predicted_class
    assert (
        is_correct.mean() >= 0.75
        and is_correct.groupby(predictions.actual_class).mean().mean() >= 0.55
    )


def test_damage_model_outperforms_mean_baseline(spark, sample_dir):
    predictions = table(queries.estimate_property_damage(spark, sample_dir)).dropna()
    log_actual = np.log(predictions.property_damage_usd)
    log_predicted = np.log(predictions.estimated_damage_usd)
    training_sql = f"FROM {MODEL_INPUT_SQL} WHERE NOT held_out AND property_damage_usd > 0 AND isfinite(property_damage_usd)"
    mean_log_damage = query_scalar(
        sample_dir, f"SELECT avg(ln(property_damage_usd)) {training_sql}"
    )
    assert np.linalg.norm(log_actual - log_predicted) <= 0.75 * np.linalg.norm(
        log_actual - mean_log_damage
    )


def test_confirmation_model_meets_auc_threshold(spark, sample_dir):
    predictions = table(queries.predict_report_confirmation(spark, sample_dir)).dropna()
    assert area_under_roc(predictions.was_confirmed, predictions.probability) >= 0.65


@pytest.mark.parametrize(
    ("job", "is_valid", "scored_rows"),
    [
        (
            queries.predict_significant,
            "probability BETWEEN 0 AND 1",
            f"""SELECT event_key, rating_value >= 2 AS is_significant
            FROM {MODEL_INPUT_SQL} WHERE held_out OR rating_value IS NULL""",
        ),
        (
            queries.rate_from_narrative,
            "predicted_class IN ('Weak', 'Strong', 'Violent')",
            rf"""SELECT event_key,
                IF(intensity_class IN ('Weak', 'Strong', 'Violent'), intensity_class, NULL) AS actual_class
            FROM {MODEL_INPUT_SQL} WHERE regexp_matches(narrative, '[^\s\pZ]') AND (held_out OR actual_class IS NULL)""",
        ),
        (
            queries.estimate_property_damage,
            "estimated_damage_usd > 0 AND estimated_damage_usd < double('inf')",
            f"""SELECT event_key, property_damage_usd FROM {MODEL_INPUT_SQL}
            WHERE property_damage_usd IS NULL
                OR held_out AND property_damage_usd > 0 AND isfinite(property_damage_usd)""",
        ),
        (
            queries.predict_report_confirmation,
            "probability BETWEEN 0 AND 1",
            f"""SELECT report_id, was_confirmed FROM ({build_statement("dedupe_reports")}) LEFT JOIN (
                SELECT report_id, event_id IS NOT NULL AS was_confirmed FROM ({build_statement("match_reports_to_events")})
            ) USING (report_id) WHERE valid_at >= '2026-01-01'""",
        ),
    ],
    ids=["significance", "narrative", "damage", "confirmation"],
)
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_scores_exactly_the_held_out_and_unlabeled_rows(
    spark, request, folder, job, is_valid, scored_rows
):
    data_dir = request.getfixturevalue(folder)
    result_df = job(spark, data_dir)
    assert_matches_sql(
        result_df.where(is_valid).select(result_df.columns[:2]), data_dir, scored_rows
    )


@pytest.mark.parametrize(
    "codes", [["EF2"], ["EF2", "EF5"]], ids=["one class", "two classes"]
)
def test_narrative_classifier_handles_classes_missing_from_training(
    spark, tmp_path, codes
):
    narratives = {"EF2": "roof lost", "EF5": "swept away"}
    events = [
        event("2019-05-01", code, narrative=narratives[code])
        for code in codes
        for _ in range(6)
    ]
    events += [
        event("2020-05-01", code, narrative=narratives[code].upper()) for code in codes
    ]
    predictions = table(
        queries.rate_from_narrative(spark, write_inputs(tmp_path, stored_events=events))
    )
    assert len(predictions) == len(codes) and predictions.actual_class.equals(
        predictions.predicted_class
    )


def test_forecast_is_comparable_to_climate_normals_without_data_leakage(
    spark, sample_dir, tmp_path
):
    key_columns = ["state", "year", "month_number"]
    forecast = (
        table(queries.forecast_monthly_counts(spark, sample_dir))
        .set_index(key_columns)
        .sort_index()
    )
    events = pd.DataFrame(read_input_rows(sample_dir, "stored_events")).query(
        "record_status == 'confirmed'"
    )
    counts = events.groupby(
        [events.state, events.occurred_at.dt.year, events.occurred_at.dt.month]
    ).size()
    assert len(forecast) == 780 and list(forecast.actual_tornadoes) == [
        counts.get(key, 0) for key in forecast.index
    ]
    counts_by_key = counts.to_dict()
    climate_normals = [
        np.mean(
            [counts_by_key.get((state, year, month), 0) for year in range(1991, 2021)]
        )
        for state, _, month in forecast.index
    ]
    errors = [
        ((forecast.actual_tornadoes - predicted) ** 2).mean()
        for predicted in (forecast.expected_tornadoes, climate_normals)
    ]
    assert errors[0] <= 1.1 * errors[1] and (forecast.expected_tornadoes >= 0).all()

    training_events = [
        row
        for row in read_input_rows(sample_dir, "stored_events")
        if row["occurred_at"] and row["occurred_at"].year <= 2020
    ]
    training_only_forecast = table(
        queries.forecast_monthly_counts(
            spark, write_inputs(tmp_path, stored_events=training_events)
        )
    )
    assert np.allclose(
        training_only_forecast.set_index(key_columns).sort_index().expected_tornadoes,
        forecast.expected_tornadoes,
    )


def test_season_clusters_converge_and_reduce_within_cluster_variance(spark, sample_dir):
    monthly_shares_sql = ", ".join(
        f"avg((month(occurred_at) = {month})::INT)" for month in range(1, 13)
    )
    county_profiles_sql = f"""
        SELECT state_key AS state, county_key, count(*) AS tornadoes, [{monthly_shares_sql}] AS profile
        FROM ({build_statement("classified_events")}) WHERE confirmed AND year IS NOT NULL AND state_key || county_key != ''
        GROUP BY 1, 2 HAVING count(*) >= 3
    """
    expected = query_duckdb(sample_dir, county_profiles_sql).to_pandas()
    actual = table(queries.county_season_clusters(spark, sample_dir))
    joined = actual.merge(expected)
    assert len(joined) == len(actual) == len(expected) and set(joined.cluster) == {
        0,
        1,
        2,
        3,
    }
    profiles = np.stack(joined.profile)
    centroids = np.stack(
        [profiles[joined.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(joined.distance, distances[joined.index, joined.cluster])
    assert np.isclose(joined.distance, distances.min(axis=1)).mean() >= 0.98
    assert (joined.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_counties_with_identical_seasonal_profiles_form_one_cluster(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stored_events=[event(county=name) for name in ["ASHGROVE", "OXLEY"] * 3],
    )
    assert (
        to_sorted_tuples(
            queries.county_season_clusters(spark, data_dir), "cluster", "distance"
        )
        == [(0, 0.0)] * 2
    )


def test_injected_data_entry_errors_rank_first(spark, tmp_path):
    rng = random.Random(5)

    def make_typical_event(rating, **overrides):
        length = 2**rating * rng.lognormvariate(0, 0.5)
        begin_lat = 32.5 + rng.uniform(-0.2, 0.2)
        path_size = {
            "path_length_miles": length,
            "path_width_yards": int(50 * 2**rating * rng.lognormvariate(0, 0.5)),
        }
        coordinates = {
            "begin_latitude": begin_lat,
            "end_latitude": begin_lat + length / 69,
            "end_longitude": -86.5,
        }
        damage = {"property_damage_usd": 5000 * 5**rating * rng.lognormvariate(0, 1)}
        return event(code=f"EF{rating}", **path_size | coordinates | damage | overrides)

    anomalies = [
        make_typical_event(0, event_key="path_width", path_width_yards=8000),
        make_typical_event(1, event_key="damage", property_damage_usd=25e9),
        make_typical_event(0, event_key="casualties", fatalities=900),
        make_typical_event(
            2, event_key="position", begin_longitude=86.5, end_longitude=86.5
        ),
        make_typical_event(1, event_key="endpoints", end_latitude=3.25),
    ]
    rated = [make_typical_event(rng.randrange(6)) for _ in range(1400)]
    unrated = [
        make_typical_event(rating, rating_value=None) for rating in [0] * 99 + [5]
    ]
    data_dir = write_inputs(tmp_path, stored_events=rated + unrated + anomalies)
    ranked = table(queries.suspect_event_scores(spark, data_dir)).sort_values(
        "suspect_rank"
    )
    assert list(ranked.event_key[:5]) == list(ranked.main_signal[:5])
    assert (
        list(ranked.suspect_rank) == list(range(1, 1506))
        and ranked.score.is_monotonic_decreasing
    )
    assert ranked.set_index("event_key").score[unrated[-1]["event_key"]] < 4


def test_anomaly_scores_are_finite_for_all_confirmed_edge_case_rows(spark, odd_dir):
    scores = table(queries.suspect_event_scores(spark, odd_dir)).score
    assert np.isfinite(scores).sum() == query_scalar(
        odd_dir, "SELECT count(*) FROM stored_events WHERE record_status = 'confirmed'"
    )
