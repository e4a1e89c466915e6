"""Tests for the models and estimators: holdout performance, data leakage and determinism."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from platerank.learning.gaps import (
    infer_cuisine,
    predict_cuisines,
    predict_price_tier,
    predict_tiers,
)
from platerank.learning.outlook import (
    FORECAST_HORIZON,
    backtest_counts,
    backtest_rises,
    forecast_review_growth,
    predict_hot_places,
)
from platerank.learning.pace import detect_review_anomalies
from platerank.learning.segments import place_segments, segment_places
from platerank.quality.coverage import approx_distinct_places
from platerank.scoring.staging import PRICE_LEVELS, read_staged_places, stage_places
from platerank.sources.runs import get_latest_run
from platerank.sources.schemas import EVENTS, OBSERVATIONS, PLACES
from platerank.sources.store import read_published
from platerank.sources.tables import read_table
from tests.support import (
    make_event,
    make_df,
    append_input_file,
    make_observation,
    place,
    collect_sorted_rows,
    run_sql,
    weekly_run_ts,
)


def make_staged_places(spark, *places):
    return stage_places(
        make_df(spark, PLACES, [{"rating": 4.0, **row} for row in places])
    )


def test_price_tier_model_beats_baseline(spark, large_sample_dir, tmp_path):
    predictions = predict_price_tier(spark, large_sample_dir, str(tmp_path)).toPandas()
    assert predictions.predicted_tier.between(1, 4).all()
    labeled = predictions.dropna()
    metrics = read_published(spark, str(tmp_path), "price_tier_metrics").first()
    assert metrics.accuracy == pytest.approx(
        (labeled.known_tier == labeled.predicted_tier).mean()
    )
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.15


def test_price_tier_prediction_has_no_target_leakage(spark):
    for price_level in (PRICE_LEVELS[0], PRICE_LEVELS[3], None):
        target_place = place("a", price_level=price_level, types=["only here"])
        predictions = predict_tiers(
            make_staged_places(
                spark, target_place, place("b", price_level=PRICE_LEVELS[2])
            )
        )
        assert ("a", 3) in collect_sorted_rows(
            predictions, "place_id", "predicted_tier"
        )
        assert (
            predict_tiers(make_staged_places(spark, target_place))
            .first()
            .predicted_tier
            == 2
        )


def test_infers_cuisine_from_names(spark, large_sample_dir, tmp_path):
    predictions = infer_cuisine(spark, large_sample_dir, str(tmp_path))
    assert predictions.where("predicted_term IS NULL").isEmpty()
    assert (
        read_published(spark, str(tmp_path), "cuisine_metrics").first().hit_rate >= 0.7
    )


def test_cuisine_model_scales_to_thousands_of_classes(spark):
    terms = [f"kind{n:04}" for n in range(2000)]
    places = [
        place(f"{term} {i}", name=f"The {term}", types=[term])
        for term in terms
        for i in range(3)
    ]
    cuisines = make_df(spark, {"term": "string"}, [(term,) for term in terms])
    assert predict_cuisines(make_staged_places(spark, *places), cuisines).where(
        "hit"
    ).count() == len(places)


def test_cuisine_model_handles_non_latin_scripts_and_case_folding(spark):
    type_by_name = {
        "すし太郎": "sushi",
        "Große Pizza": "pizza",
        "花すし": "food",
        "GROSSE ECKE": "food",
    }
    places = make_staged_places(
        spark,
        *(
            place(name, name=name, types=[place_type])
            for name, place_type in type_by_name.items()
        ),
    )
    cuisines = make_df(spark, {"term": "string"}, [("pizza",), ("sushi",), ("thai",)])
    predicted = dict(
        collect_sorted_rows(
            predict_cuisines(places, cuisines), "place_id", "predicted_term"
        )
    )
    assert (predicted["花すし"], predicted["GROSSE ECKE"]) == ("sushi", "pizza")
    assert predicted["すし太郎"] == "pizza", "its own types must not count"


def test_forecast_beats_no_change_baseline(spark, large_sample_dir, tmp_path):
    forecasts = forecast_review_growth(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    assert (forecasts.forecast_count >= 0).all()
    metrics = read_published(spark, str(tmp_path), "review_forecast_metrics").first()
    assert metrics.forecast_error <= 0.8 * metrics.no_change_error


def test_outlier_does_not_distort_other_forecasts(spark):
    weekly_gains = {"steady": 7, "also steady": 7, "quiet": 0, "runaway": 10**12}
    observations = [
        make_observation(0, run, name, review_count=100 + run * gain)
        for name, gain in weekly_gains.items()
        for run in range(10)
    ]
    forecasts = backtest_counts(make_df(spark, OBSERVATIONS, observations))
    for row in forecasts.where("place_id <> 'runaway'").collect():
        assert row.forecast_count == pytest.approx(row.actual_count, abs=3)


def test_rise_probability_meets_auc_threshold(spark, large_sample_dir, tmp_path):
    predictions = predict_hot_places(spark, large_sample_dir, str(tmp_path)).collect()
    assert all(0 <= row.rise_probability <= 1 for row in predictions)
    positive_probs = [row.rise_probability for row in predictions if row.rose]
    negative_probs = [row.rise_probability for row in predictions if row.rose is False]
    auc = (np.sign(np.subtract.outer(positive_probs, negative_probs)).mean() + 1) / 2
    assert auc >= 0.6
    metrics = read_published(spark, str(tmp_path), "rise_probability_metrics").first()
    assert metrics.auc == pytest.approx(auc)


@pytest.mark.parametrize(
    ("backtest", "prediction"),
    [(backtest_counts, "forecast_count"), (backtest_rises, "rise_probability")],
)
def test_backtest_ignores_future_runs_and_row_order(
    spark, sample_dir, backtest, prediction
):
    observations = read_table(spark, sample_dir, "place_snapshots")
    after_cutoff = (
        f"run_ts > TIMESTAMP_NTZ '{get_latest_run(observations) - FORECAST_HORIZON}'"
    )
    perturbed_df = observations.withColumns(
        {
            name: expr(f"if({after_cutoff}, 1, {name})")
            for name in ("rating", "review_count")
        }
    )
    expected = collect_sorted_rows(backtest(observations), "place_id", prediction)
    assert (
        collect_sorted_rows(
            backtest(perturbed_df.repartition(7)), "place_id", prediction
        )
        == expected
    )


def test_detects_bursts_and_purges_against_per_place_baseline(spark):
    review_counts = {
        "bought": [20, 21, 21, 80, 81, 82],
        "purged": [200, 202, 203, 180, 181, 183],
        "busy": [1000, 1060, 1115, 1190, 1250, 1305],
        "one deleted": [50, 50, 49, 50, 50, 51],
    }
    observations = [
        make_observation(
            0, run, name, review_count=count, rating=4.6 if 80 <= count < 90 else 4.0
        )
        for name, history in review_counts.items()
        for run, count in enumerate(history)
    ]
    events = [
        make_event(
            "e", "one deleted", "2024-07-07", new={"rating": 4.2, "review_count": 90}
        )
    ]
    anomalies = detect_review_anomalies(
        make_df(spark, OBSERVATIONS, observations), make_df(spark, EVENTS, events)
    )
    assert collect_sorted_rows(
        anomalies, "place_id", "seen_at", "anomaly", "reviews_gained", "lifts_rating"
    ) == [
        ("bought", weekly_run_ts(3), "burst", 59, True),
        ("one deleted", weekly_run_ts(0), "purge", -40, False),
        ("purged", weekly_run_ts(3), "purge", -23, False),
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("rows_per_task", [5, 1000])
def test_detects_burst_and_purge_on_same_day(spark, rows_per_task):
    events = [
        make_event(
            str(hour),
            "a",
            f"2024-07-07T{hour:02}:00",
            new={"review_count": 100 + hour + spike},
        )
        for hour in range(21)
        for spike in [800 * (hour == 9)]
    ]
    observations_df = make_df(spark, OBSERVATIONS, [])
    events_df = make_df(spark, EVENTS, events)
    anomalies = detect_review_anomalies(observations_df, events_df, rows_per_task)
    assert collect_sorted_rows(
        anomalies, "anomaly", "reviews_gained", "expected_gain"
    ) == [
        ("burst", 801, pytest.approx(1)),
        ("purge", -799, pytest.approx(1)),
    ]


def test_segments_are_compact_converged_and_deterministic(
    spark, large_sample_dir, tmp_path
):
    segmented_df = place_segments(spark, large_sample_dir, str(tmp_path))
    places = segmented_df.toPandas()
    points = places[["rating_z", "exposure_z"]].to_numpy()
    assert points.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert points.std(axis=0) == pytest.approx(1)

    centroids = (
        read_published(spark, str(tmp_path), "segment_means")
        .orderBy("segment")
        .toPandas()
    )
    assert list(centroids.places) == list(np.bincount(places.segment, minlength=6))
    sq_distances = (
        (points[:, None] - centroids[["rating_z", "exposure_z"]].to_numpy()) ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == places.segment).mean() >= 0.98
    assert sq_distances[places.index, places.segment].sum() <= (points**2).sum() / 3

    shuffled_df = read_staged_places(spark, large_sample_dir).repartition(7)
    assert collect_sorted_rows(segment_places(shuffled_df)) == collect_sorted_rows(
        segmented_df
    )


def test_identical_places_form_one_segment_at_origin(spark):
    places = make_staged_places(
        spark, *(place(str(i), rating=4.1, review_count=7) for i in range(30))
    )
    assert {row[1:] for row in collect_sorted_rows(segment_places(places))} == {
        (0, 0, 0)
    }


def test_approx_distinct_places_is_within_tolerance(spark, large_sample_dir):
    _, exact_rows = run_sql(
        large_sample_dir,
        """SELECT neighborhood, date_trunc('month', run_ts)::DATE AS run_month,
                  count(DISTINCT run_ts), count(DISTINCT place_id)
           FROM place_snapshots GROUP BY CUBE (neighborhood, run_month)""",
    )
    estimates_df = approx_distinct_places(spark, large_sample_dir)
    estimates = {row[:3]: row[3] for row in estimates_df.collect()}
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.05, abs=2
    )


def test_sketches_update_incrementally_without_old_snapshots(spark, tmp_path):
    append_input_file(
        tmp_path / "old",
        "place_snapshots",
        [make_observation(1, 0, "a"), make_observation(2, 0, "")],
    )
    append_input_file(
        tmp_path / "new",
        "place_snapshots",
        [make_observation(3, 1, "a"), make_observation(4, 1, "c")],
    )
    for data_dir in ("old", "new"):
        estimates = approx_distinct_places(
            spark, str(tmp_path / data_dir), str(tmp_path)
        )
    assert (None, None, 2, 3) in collect_sorted_rows(estimates)
