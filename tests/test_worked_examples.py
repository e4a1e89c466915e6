"""Small test cases with hand-computed expected results, independent of the jobs' own SQL."""

from datetime import date, datetime

import pytest

from platerank.catalog import get_all_jobs
from platerank.scoring.staging import PRICE_LEVELS
from tests.support import (
    make_event,
    make_observation,
    place,
    make_response,
    collect_sorted_rows,
    weekly_run_ts,
    write_tables,
)

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


def image(rating, review_count=99, **extra_fields):
    return {"rating": rating, "review_count": review_count, **extra_fields}


# "b" opens in May and overtakes "a" in June. The rating drop for "a" comes after the last
# as-of date (July 1) and must not leak into any monthly snapshot.
COMPETITOR_TABLES = {
    "raw_restaurants": [place(place_id, neighborhood="North") for place_id in "ab"],
    "cdc_events": [
        make_event("1", "a", "2024-04-20", new=image(4.5)),
        make_event("2", "b", "2024-05-20", new=image(4.0)),
        make_event("3", "b", "2024-06-20", image(4.0), image(4.8)),
        make_event("4", "a", "2024-07-02", image(4.5), image(1.0)),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: get_all_jobs()[job_name](
        spark, write_tables(tmp_path, tables)
    )


def test_score_history(run):
    score_columns = (
        "rating_score",
        "velocity_score",
        "hidden_gem_score",
        "is_new_spot",
    )
    assert collect_sorted_rows(
        run("score_history", **COMPETITOR_TABLES), "place_id", "as_of", *score_columns
    ) == [
        ("a", MAY, 9.0, 0.0, 2.25, True),
        ("a", JUNE, 9.0, 0.0, 2.25, True),
        ("a", JULY, 9.0, 0.0, 2.25, False),
        ("b", JUNE, 8.0, 0.0, 2.0, False),
        ("b", JULY, 9.6, 1.6, 2.4, True),
    ]


def test_board_movements(run):
    movements_df = run("board_movements", **COMPETITOR_TABLES).filter(
        "category IN ('best_overall', 'new_spot')"
    )
    assert collect_sorted_rows(
        movements_df,
        "category",
        "as_of",
        "place_id",
        "rank",
        "previous_rank",
        "movement",
    ) == [
        ("best_overall", MAY, "a", 1, None, "entered"),
        ("best_overall", JUNE, "a", 1, 1, "same"),
        ("best_overall", JUNE, "b", 2, None, "entered"),
        ("best_overall", JULY, "a", 2, 1, "down"),
        ("best_overall", JULY, "b", 1, 2, "up"),
        ("new_spot", MAY, "a", 1, None, "entered"),
        ("new_spot", JUNE, "a", 1, 1, "same"),
        ("new_spot", JULY, "a", None, 1, "left"),
        ("new_spot", JULY, "b", 1, None, "entered"),
    ]


def test_place_history(run):
    events = [
        make_event("1", "a", "2024-05-01", new=image(3.0)),
        make_event("10", "a", "2024-06-01", image(3.0), image(3.5)),
        make_event("9", "a", "2024-06-01", image(3.0), image("4")),
        {**make_event("5", "a", "2024-06-15"), "new_value": '{"rating": 1'},
        make_event("6", "a", "2024-07-01", image(4.0), image(4.0)),
    ]
    columns = ("version", "valid_from", "valid_to", "event_id", "rating")
    assert collect_sorted_rows(run("place_history", cdc_events=events), *columns) == [
        (1, MAY, JUNE, "1", 3.0),
        (2, JUNE, JULY, "9", 4.0),
        (3, JULY, None, "6", 4.0),
    ]


def test_field_changes(run):
    before_image = image(4, 10, name="Inn", types=["bar", "cafe"])
    after_image = image("4.0", 12, name="Inn", types=["cafe", "bar"], website="")
    changes_df = run(
        "field_changes",
        cdc_events=[make_event("1", "a", "2024-05-01", before_image, after_image)] * 2,
    )
    assert collect_sorted_rows(
        changes_df, "field", "old_text", "new_text", "old_number", "new_number"
    ) == [
        ("review_count", None, None, 10.0, 12.0),
        ("types", "bar|cafe", "cafe|bar", None, None),
        ("website", None, "", None, None),
    ]


def test_log_chain_audit(run):
    events = [
        make_event("1", "a", "2024-05-01", new=image(3.0)),
        *[make_event("2", "a", "2024-05-02", image(3.0), image(3.5))] * 2,
        make_event("3", "a", "2024-05-03", image(3.6), image(3.7)),
        make_event("4", "a", "2024-05-04", new=image(3.7)),
        make_event("5", "b", "2024-05-01", image(2.0), image(2.5)),
    ]
    violations_df = run("log_chain_audit", cdc_events=events)
    assert collect_sorted_rows(
        violations_df, "event_id", "problem", "previous_event_id"
    ) == [
        ("3", "broken_chain", "2"),
        ("4", "extra_insert", "3"),
        ("5", "starts_with_update", None),
    ]


def test_presence_spells(run):
    observations = [
        make_observation(0, week_number, "a") for week_number in (0, 1, 1, 4)
    ]
    observations += [make_observation(0, week_number, "A") for week_number in (2, 9)]
    assert collect_sorted_rows(
        run("presence_spells", place_snapshots=observations)
    ) == [
        ("A", 1, weekly_run_ts(2), weekly_run_ts(2), 1, 1, True),
        ("A", 2, weekly_run_ts(9), weekly_run_ts(9), 1, 0, False),
        ("a", 1, weekly_run_ts(0), weekly_run_ts(1), 2, 1, True),
        ("a", 2, weekly_run_ts(4), weekly_run_ts(4), 1, 1, False),
    ]


def test_reconcile_tables(run):
    discrepancies_df = run(
        "reconcile_tables",
        raw_restaurants=[
            place("fine", photo_url=""),
            place("stale", name=""),
            place("new", photo_url="p"),
        ],
        restaurant_hashes=[place("fine", photo_url=""), place("stale"), place("gone")],
        raw_restaurant_photos=[("fine", "old", MAY), ("gone", "p", MAY)],
        cdc_events=[
            make_event(place_id, place_id, None)
            for place_id in ("fine", "stale", "gone")
        ],
    )
    assert collect_sorted_rows(discrepancies_df) == [
        ("gone", "orphan_events"),
        ("gone", "orphan_photo"),
        ("gone", "orphan_state"),
        ("new", "no_insert"),
        ("new", "no_state"),
        ("new", "photo_differs"),
        ("stale", "state_differs"),
    ]


def test_search_yield(run):
    yield_df = run(
        "search_yield",
        search_areas=[(area_id, "North") for area_id in (1, 2, 3, 4)],
        search_types=[(0, "restaurant")],
        search_responses=[
            make_response(1, 0, 0, [{"id": "won outside the grid"}]),
            make_response(
                2, 0, 1, [{"id": "won outside the grid"}, {"id": "a"}, {"id": "a"}]
            ),
            make_response(3, 0, 2, [{"id": "a"}] + [{}] * 19),
            make_response(4, 0, 3, [{"id": "b"}], error="503"),
        ],
    )
    assert collect_sorted_rows(
        yield_df, "area_id", "status", "places_returned", "places_won", "at_cap"
    ) == [
        (1, "ok", 2, 1, False),
        (2, "ok", 1, 0, True),
        (3, "failed", 0, 0, False),
        (4, "missing", 0, 0, False),
    ]


def test_open_by_hour(run):
    rating_and_hours_by_place = {
        "late": (4.0, "Sunday: 11:00 PM – 2:00 AM"),
        "early": (4.5, "Monday: 12:30 AM – 3:00 AM"),
    }
    places = [
        place(place_id, rating=rating, hours=[hours], neighborhood="North")
        for place_id, (rating, hours) in rating_and_hours_by_place.items()
    ]
    counts_df = run("open_by_hour", raw_restaurants=places)
    assert collect_sorted_rows(
        counts_df, "weekday", "hour_of_day", "open_places", "best_place_id"
    ) == [
        (1, 0, 1, "late"),
        (1, 1, 2, "early"),
        (1, 2, 1, "early"),
        (7, 23, 1, "late"),
    ]


def test_facet_counts(run):
    places = [
        place(
            "a",
            rating=5.0,
            review_count=99,
            neighborhood="North",
            types=["thai_restaurant"],
        ),
        place("b", rating=3.0, review_count=99, price_level=PRICE_LEVELS[0]),
        place("unrated", neighborhood="South"),
    ]
    counts_df = run(
        "facet_counts", raw_restaurants=places, cuisine_terms=[("thai",), ("sushi",)]
    )
    columns = (
        "neighborhood",
        "cuisine",
        "price_level",
        "places",
        "hidden_gem",
        "avg_rating",
    )
    assert set(collect_sorted_rows(counts_df, *columns)) == {
        (None, None, None, 2, 1, 4.0),
        (None, None, 1, 1, 0, 3.0),
        (None, "thai", None, 1, 1, 5.0),
        ("north", None, None, 1, 1, 5.0),
        ("north", "thai", None, 1, 1, 5.0),
    }


def test_stream_velocity(run):
    events = [
        make_event("1", "a", "2024-05-03T23:00", image(4.1), image(4.2)),
        make_event("2", "a", "2024-05-26T23:00", image(4.2), image(4.1)),
    ]
    weekly_rows = (
        run("stream_velocity", cdc_events=events)
        .drop("place_id")
        .orderBy("as_of_date")
        .collect()
    )
    assert weekly_rows == [
        *((date(2024, 5, day), 1, 0.1, True) for day in (5, 12, 19)),
        (date(2024, 5, 26), 2, 0.0, False),
        (date(2024, 6, 2), 2, 0.0, False),
        *((date(2024, 6, day), 1, -0.1, False) for day in (9, 16, 23)),
    ]
