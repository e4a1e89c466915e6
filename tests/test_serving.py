"""Test single and batch recommendations, large limits, opening hours and the JSON export."""

import json
from itertools import cycle, islice
from pathlib import Path

import pytest
from pyspark.sql.functions import lower

from platerank.scoring.scores import compute_scores
from platerank.serving.cards import build_place_cards
from platerank.serving.choices import CATEGORIES
from platerank.serving.dashboard import dashboard_page
from platerank.serving.export import write_records
from platerank.serving.hours import format_opening_hours, parse_opening_ranges
from platerank.serving.recommend import (
    RECORD_COLUMNS,
    answer_queries,
    answer_requests,
    get_candidates,
    recommend,
)
from platerank.serving.requests import get_valid_requests, rejected_requests
from platerank.sources.schemas import REQUESTS
from platerank.sources.scratch import materialize
from tests.support import make_df, collect_sorted_rows, weekly_run_ts

REQUEST_PARAMS = [
    ("best_overall", None, None, None, 7),
    ("hot_right_now", "", "BURGER", "", 50),
    ("hidden_gem", None, "s_shi", "02", 3),
    ("hidden_gems", "LANTERN ROAD CORRIDOR, GREATER OVRENNA", None, None, 23),
    (None, None, None, None, 2**31 - 1),
    (None, None, None, None, 20),
]


def make_requests_df(spark, request_params):
    return make_df(
        spark,
        REQUESTS,
        [(i, weekly_run_ts(0), *request) for i, request in enumerate(request_params)],
    )


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return materialize(compute_scores(spark, sample_dir))


def test_single_request_matches_batch_result(spark, scores):
    batch_rows = (
        answer_requests(make_requests_df(spark, REQUEST_PARAMS), scores)
        .orderBy("rank")
        .collect()
    )
    for request_id, request in enumerate(REQUEST_PARAMS):
        single_request_rows = recommend(scores, *request).collect()
        assert single_request_rows and single_request_rows == [
            row[2:] for row in batch_rows if row.request_id == request_id
        ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_results_larger_than_page_size_are_not_truncated(spark, scores):
    valid_requests_df = get_valid_requests(make_requests_df(spark, REQUEST_PARAMS))
    paged_df = answer_queries(valid_requests_df, scores, page=10)
    assert collect_sorted_rows(paged_df) == collect_sorted_rows(
        answer_queries(valid_requests_df, scores)
    )


def test_broad_pattern_candidates_are_limited_to_requested_neighborhoods(spark, scores):
    by_neighborhood = scores.filter("neighborhood <> ''").groupBy(lower("neighborhood"))
    place_counts = dict(by_neighborhood.count().filter("count < 10").collect())
    neighborhoods = list(islice(cycle(place_counts), 300))
    request_params = [
        (None, neighborhood, "%" * (i + 1), None, 5)
        for i, neighborhood in enumerate(neighborhoods)
    ]
    candidates_df = get_candidates(
        scores, get_valid_requests(make_requests_df(spark, request_params)), depth=5
    )
    assert 0 < candidates_df.count() <= sum(map(place_counts.get, neighborhoods))


def test_many_pattern_only_requests_match_single_request_results(spark, scores):
    request_params = [
        (None, None, f"{a}%{b}", None, 3) for a in "abcikprst_" for b in "aeghnouz_"
    ] + REQUEST_PARAMS
    batch_rows = (
        answer_requests(make_requests_df(spark, request_params), scores)
        .orderBy("rank")
        .collect()
    )
    for request_id in range(0, len(request_params), 5):
        single_request_rows = recommend(scores, *request_params[request_id]).collect()
        assert single_request_rows == [
            row[2:] for row in batch_rows if row.request_id == request_id
        ]


def test_large_limit_returns_all_matches_in_order(scores):
    all_rows = recommend(scores, limit=1000).collect()
    assert len(all_rows) == scores.count()
    assert recommend(scores, limit=10**9).collect() == all_rows


def test_dashboard_page_matches_per_category_requests(spark, sample_dir, scores):
    page_rows = dashboard_page(spark, sample_dir).orderBy("rank").collect()
    assert len({row.category for row in page_rows}) > 1
    for category in CATEGORIES:
        cards_df = build_place_cards(
            recommend(scores, category.name, REQUEST_PARAMS[3][1], "restaurant", 2, 5)
        )
        assert cards_df.collect() == [
            row[3:] for row in page_rows if row.category == category.name
        ]


@pytest.mark.parametrize("mistake", [{"price": "2.5"}, {"price": "$$"}, {"limit": -1}])
def test_invalid_parameter_raises_value_error(scores, mistake):
    with pytest.raises(ValueError):
        recommend(scores, **mistake)


def test_filter_values_are_safe_from_sql_injection(scores):
    assert recommend(
        scores, neighborhood="' OR true --", cuisine="\\'", price="9" * 40
    ).isEmpty()


def test_rejected_requests_include_reason(spark):
    request_params = [
        (None, None, None, " 2", 5),
        (None, None, None, "2", -1),
        (None, None, None, "-2", 0),
    ]
    rejected_df = rejected_requests(make_requests_df(spark, request_params))
    assert collect_sorted_rows(rejected_df, "request_id", "reason") == [
        (0, "price_not_an_integer"),
        (1, "negative_limit"),
    ]


def test_json_export_includes_null_fields(scores, tmp_path):
    files = Path(write_records(scores, str(tmp_path))).glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(records) == scores.count()
    assert {tuple(record) for record in records} == {RECORD_COLUMNS}
    assert any(record["price_level"] is None for record in records)


def test_opening_hours_are_split_on_first_separator(spark):
    entries = [
        "Monday: 11:00 AM - 9:00 PM",
        "Wed  9-5",
        "\tTue: Closed\n",
        " Open daily",
    ]
    places = [("a", json.dumps(entries)), ("b", "Daily: late"), ("c", ""), ("d", None)]
    formatted_df = format_opening_hours(
        make_df(spark, {"place_id": "string", "hours": "string"}, places)
    )
    assert collect_sorted_rows(formatted_df) == [
        ("a", 0, "Monday", "11:00 AM - 9:00 PM"),
        ("a", 1, "Wed", "9-5"),
        ("a", 2, "Tue", "Closed"),
        ("a", 3, " Open daily", ""),
        ("b", 0, "Daily", "late"),
    ]


def test_opening_ranges_infer_am_pm_from_end_time_and_span_midnight(spark):
    entries = [
        "Monday: 11:30 AM – 2:30 PM, 5:00 – 10:00 PM",
        "Tuesday: Open 24 hours",
        "Sunday: 10:00 PM - 12:30 AM",
        "Friday: Closed",
        None,
    ]
    places_df = make_df(
        spark, {"place_id": "string", "hours": "array<string>"}, [("a", entries)]
    )
    assert collect_sorted_rows(parse_opening_ranges(places_df).drop("place_id")) == [
        (1, 1020, 1320),
        (1, 690, 870),
        (2, 0, 1440),
        (7, 1320, 1470),
    ]
