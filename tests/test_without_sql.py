"""Test invariants on edge-case data for jobs that have no single correct result."""

import math
from collections import Counter
from itertools import combinations

from platerank.learning.gaps import infer_cuisine, predict_price_tier
from platerank.learning.outlook import forecast_review_growth, predict_hot_places
from platerank.learning.pace import suspicious_reviews
from platerank.learning.segments import place_segments
from platerank.places.duplicates import similar_listings
from platerank.plain_sql import render_sql
from platerank.search.coverage import minimal_search_plan
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def select(data_dir, sql, **subqueries):
    """Run a query and return its rows, replacing each ``{placeholder}`` with the named SQL query."""
    return run_sql(
        data_dir, sql.format(**{k: f"({render_sql(v)})" for k, v in subqueries.items()})
    )[1]


def get_baseline_and_latest_values(data_dir, column):
    """Return each place's value as of four weeks before the latest run, and its value in that run."""
    sql = f"""
        SELECT place_id,
               arg_max({column}, run_ts) FILTER (run_ts <= latest - INTERVAL 28 DAY) AS known,
               max({column}) FILTER (run_ts = latest)
        FROM (SELECT *, max(run_ts) OVER () AS latest FROM {{seen}})
        GROUP BY place_id HAVING known IS NOT NULL"""
    return select(data_dir, sql, seen="sightings")


def test_similar_listings_match_brute_force(spark, odd_dir):
    trigrams = {}
    listings_sql = "SELECT place_id, name || address FROM raw_restaurants WHERE '' NOT IN (name, address)"
    for place_id, text in select(odd_dir, listings_sql):
        normalized = "".join(c for c in text.lower() if c.isalpha() or c.isdecimal())
        trigrams[place_id] = {normalized[i : i + 3] for i in range(len(normalized) - 2)}
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    expected = [pair for pair in pairs if pair[2] >= 0.85]
    assert expected
    assert_same_rows(similar_listings(spark, odd_dir).collect(), expected)


def test_search_plan_covers_all_places_without_redundant_searches(spark, odd_dir):
    coverage_sql = "SELECT area_id, included_type, list(DISTINCT place_id) FROM {flat} GROUP BY ALL"
    places_by_search = {
        row[:2]: row[2] for row in select(odd_dir, coverage_sql, flat="flatten_places")
    }
    plan = minimal_search_plan(spark, odd_dir).collect()
    coverage_counts = Counter(
        place_id for row in plan for place_id in places_by_search[row[:2]]
    )
    assert set(coverage_counts) == set().union(*places_by_search.values()) and len(
        plan
    ) < len(places_by_search)
    for row in plan:
        assert row.places == len(places_by_search[row[:2]])
        assert (
            row.sole_places
            == sum(coverage_counts[p] == 1 for p in places_by_search[row[:2]])
            > 0
        )


def test_predicts_price_tier_for_every_rated_place(spark, odd_dir):
    predictions_df = predict_price_tier(spark, odd_dir)
    expected = select(
        odd_dir, "SELECT place_id, price_level FROM {rated}", rated="stg_restaurants"
    )
    assert_same_rows(
        collect_sorted_rows(predictions_df, "place_id", "known_tier"), expected
    )
    assert {row.predicted_tier for row in predictions_df.collect()} <= {1, 2, 3, 4}


def test_infers_cuisine_for_every_named_place(spark, odd_dir):
    predictions_df = infer_cuisine(spark, odd_dir)
    term_counts_sql = """SELECT place_id, count(term) FROM raw_restaurants NATURAL LEFT JOIN {matches}
                  WHERE rating IS NOT NULL AND name <> '' GROUP BY ALL"""
    expected = select(odd_dir, term_counts_sql, matches="cuisine_matches")
    assert_same_rows(
        collect_sorted_rows(predictions_df, "place_id", "known_terms"), expected
    )
    assert set(collect_sorted_rows(predictions_df, "predicted_term")) <= set(
        select(odd_dir, "FROM cuisine_terms")
    )


def test_forecasts_growth_for_every_place_with_review_count(spark, odd_dir):
    forecasts = forecast_review_growth(spark, odd_dir).collect()
    assert_same_rows(
        [row[:3] for row in forecasts],
        get_baseline_and_latest_values(odd_dir, "review_count"),
    )
    assert all(0 <= row.forecast_count < math.inf for row in forecasts)


def test_predicts_rise_probability_for_every_rated_place(spark, odd_dir):
    predictions = predict_hot_places(spark, odd_dir).collect()
    ratings = get_baseline_and_latest_values(odd_dir, "rating")
    expected = [
        (place_id, baseline, latest and latest > baseline)
        for place_id, baseline, latest in ratings
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.rise_probability <= 1 for row in predictions)


def test_segments_use_standardized_features(spark, odd_dir):
    segment_rows = place_segments(spark, odd_dir).collect()
    z_scores_sql = """
        SELECT place_id, (rating - avg(rating) OVER ()) / stddev_pop(rating) OVER (),
               (exposure - avg(exposure) OVER ()) / stddev_pop(exposure) OVER ()
        FROM (SELECT *, log10(review_count + 1) AS exposure FROM raw_restaurants)
        WHERE rating + review_count IS NOT NULL"""
    assert_same_rows([row[:3] for row in segment_rows], select(odd_dir, z_scores_sql))
    assert {row.segment for row in segment_rows} == set(range(6))


def test_review_anomalies_are_unique_and_have_correct_direction(spark, odd_dir):
    anomalies = suspicious_reviews(spark, odd_dir).collect()
    assert len({row[:2] for row in anomalies}) == len(anomalies) > 0
    for row in anomalies:
        assert row.previous_seen_at < row.seen_at
        assert (row.reviews_gained > row.expected_gain) == (row.anomaly == "burst")
