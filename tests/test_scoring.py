"""Test score thresholds, rounding and null handling against hand-calculated values."""

import bisect
from datetime import datetime

from platerank.changes.compaction import CompactedLog
from platerank.functions.times import DEFAULT_NOW
from platerank.quality.checks import ModelChecks, all_passed, run_checks
from platerank.scoring.history import month_starts
from platerank.scoring.rules import ScoringRules
from platerank.scoring.scores import compute_scores, restaurant_scores, score_places
from platerank.scoring.spread import PERCENTILES, approx_score_quantiles
from platerank.scoring.staging import read_staged_places, stage_events, stage_places
from platerank.sources.schemas import EVENTS, PLACES, SCORES_AND_FLAGS
from platerank.sources.tables import read_table
from tests.support import make_event, make_df, place, collect_sorted_rows

T, F = True, False


def compute_scores_by_place(spark, places, events=(), **rule_overrides):
    staged_dfs = stage_places(make_df(spark, PLACES, places)), stage_events(
        make_df(spark, EVENTS, events)
    )
    scores_df = score_places(*staged_dfs, DEFAULT_NOW, ScoringRules(**rule_overrides))
    return {
        row.place_id: row
        for row in scores_df.select("place_id", *SCORES_AND_FLAGS).collect()
    }


def make_rated_place(place_id, neighborhood, rating, review_count):
    return place(
        place_id, neighborhood=neighborhood, rating=rating, review_count=review_count
    )


def test_scores_match_hand_calculated_values(spark):
    places = [
        make_rated_place("a", "North", 4.5, 300),
        make_rated_place("b", "North", 4.8, 30),
        make_rated_place("c", "North", 4.0, 1670),
        make_rated_place("d", "North", 4.7, 0),
        make_rated_place("unrated", "North", None, 50),
        make_rated_place("f", "South", 4.1, None),
        make_rated_place("g", "South", 4.1, 29),
        make_rated_place("h", None, 4.5, 320),
        make_rated_place("i", "East", 4.0, 0),
    ]
    inserts = {"aci": "2023-07-09", "b": "2024-01-09 06:00", "dfh": "2024-06-23"}
    updates = [
        ("a", "06-02", 4.0, 4.2),
        ("a", "06-07", 4.2, 4.5),
        ("c", "06-23", 4.0, 4.2),
        ("c", "07-07", 4.2, 4.0),
        ("f", "07-07", None, 4.1),
        ("i", "06-09", 4.1, 4.2),
        ("i", "06-16", 4.2, None),
        ("i", "06-23", None, 4.1),
        ("i", "06-30", 4.1, 4.0),
    ]
    events = [make_event(p, p, time) for ids, time in inserts.items() for p in ids]
    events += [
        make_event(p + day, p, f"2024-{day}", {"rating": old}, {"rating": new})
        for p, day, old, new in updates
    ]
    assert sorted(compute_scores_by_place(spark, places, events).values()) == [
        ("a", 9.0, 3.0, 0.6, 1.82, 0, F, T, T, F),
        ("b", 9.6, 0.3, 0.0, 3.22, 1, F, F, T, F),
        ("c", 8.0, 10.0, 0.0, 1.24, 0, T, F, F, F),
        ("d", 9.4, 0.0, 0.0, None, 1, F, F, F, T),
        ("f", 8.2, None, 0.0, None, 1, F, F, F, T),
        ("g", 8.2, 5.0, 0.0, 2.78, 0, T, F, F, F),
        ("h", 9.0, None, 0.0, 1.8, 0, F, F, F, F),
        ("i", 8.0, None, 0.0, None, 0, T, F, F, F),
    ]


def test_scores_round_half_up_and_thresholds_are_inclusive(spark):
    places = [
        make_rated_place("half", "North", 4.0, 201),
        make_rated_place("rest", "North", 4.0, 1799),
        make_rated_place("third", "South", 4.005, 999),
        make_rated_place("edge", "South", 3.6, 99),
    ]
    rating_drop_event = make_event(
        "e", "edge", "2024-07-01", {"rating": 3.6025}, {"rating": 3.6}
    )
    scores = compute_scores_by_place(spark, places, [rating_drop_event])
    assert scores["half"].popularity_score == 1.01
    assert scores["third"].hidden_gem_score == 1.34
    assert scores["edge"].is_hidden_gem
    assert scores["edge"].velocity_score == -0.01


def test_max_review_counts_do_not_overflow(spark):
    scores = compute_scores_by_place(
        spark,
        [make_rated_place(place_id, "North", 5.0, 2**63 - 1) for place_id in "ab"],
    )
    assert scores["a"].popularity_score == 5 and scores["a"].is_best_overall


def test_thresholds_are_configurable(spark):
    places = [make_rated_place("a", "North", 4.2, 20)]
    default_scores = compute_scores_by_place(spark, places)["a"]
    custom_scores = compute_scores_by_place(
        spark, places, best_min_rating=4.5, gem_min_reviews=10
    )["a"]
    assert (default_scores.is_best_overall, default_scores.is_hidden_gem) == (T, F)
    assert (custom_scores.is_best_overall, custom_scores.is_hidden_gem) == (F, T)


def test_models_are_queryable_by_name(spark, sample_dir):
    place_count = restaurant_scores(spark, sample_dir).count()
    join_sql = (
        "SELECT * FROM stg_restaurants JOIN mart_restaurant_scores USING (place_id)"
    )
    assert spark.sql(join_sql).count() == place_count
    assert not spark.table("stg_cdc_events").isEmpty()


def test_month_starts_handles_year_boundary():
    assert month_starts(datetime(2024, 1, 1), 2) == [
        datetime(2023, 12, 1),
        datetime(2024, 1, 1),
    ]


def test_log_compaction_preserves_rows_and_scores(spark, sample_dir, tmp_path):
    events_df = read_table(spark, sample_dir, "cdc_events")
    compacted_log = CompactedLog(spark, str(tmp_path))
    compacted_log.replace(events_df, DEFAULT_NOW)
    live_df = compacted_log.live().drop("reason")
    assert collect_sorted_rows(
        live_df.union(compacted_log.archive())
    ) == collect_sorted_rows(events_df)
    for now in (DEFAULT_NOW, datetime(2024, 7, 25)):
        scores_df = score_places(
            read_staged_places(spark, sample_dir), stage_events(live_df), now
        )
        assert collect_sorted_rows(scores_df) == collect_sorted_rows(
            compute_scores(spark, sample_dir, now)
        )


def test_approx_quantile_rank_error_is_within_one_percent(spark, large_sample_dir):
    scores = compute_scores(spark, large_sample_dir).collect()
    quantiles = approx_score_quantiles(spark, large_sample_dir).collect()
    assert len(quantiles) == 6 * 4 * len(PERCENTILES)
    for group, score_col, pct, count, value in quantiles:
        group_rows = (
            row for row in scores if group in ("all", str(row.price_level or "unknown"))
        )
        values = sorted(
            row[score_col] for row in group_rows if row[score_col] is not None
        )
        min_rank = bisect.bisect_left(values, value) + 1
        max_rank = bisect.bisect_right(values, value)
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - (count / 100 + 1)
            <= count * pct / 100
            <= max_rank + (count / 100 + 1)
        )


def test_each_quality_check_detects_violations(spark):
    rows = [
        ("a", "ok"),
        ("a", "bad"),
        ("a", "bad"),
        (None, None),
        (None, "it's"),
        ("", "OK"),
    ]
    models = {"model": make_df(spark, {"id": "string", "kind": "string"}, rows)}
    checks = [ModelChecks("model", "id", ["id", "kind"], {"kind": ["ok", "it's"]})]
    report_df = run_checks(models, checks)
    assert set(
        collect_sorted_rows(report_df, "column_name", "check_name", "failures")
    ) == {
        ("id", "not_null", 2),
        ("kind", "not_null", 1),
        ("id", "unique", 1),
        ("kind", "accepted_values", 2),
    }
    assert not all_passed(report_df)
    assert all_passed(run_checks({"model": models["model"].limit(0)}, checks))
