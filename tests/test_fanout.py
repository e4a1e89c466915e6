"""Tests for fetching a run's searches from a fake search service."""

import json
import os
import time

import pytest
from py4j.protocol import Py4JJavaError

from platerank.search.fanout import fetch_searches
from platerank.search.grid import plan_searches
from platerank.search.responses import flatten_places
from platerank.sources.schemas import INPUT_TABLES
from platerank.sources.tables import read_table
from tests.support import make_df, collect_sorted_rows, weekly_run_ts


@pytest.fixture
def searches(spark):
    areas = make_df(
        spark, INPUT_TABLES["search_areas"], enumerate(["North", "Down", "Époque"])
    )
    types = make_df(spark, INPUT_TABLES["search_types"], enumerate(["bar", "cafe"]))
    return plan_searches(areas, types)


def make_fake_fetcher(call_log):
    def fetch(search):
        with open(call_log, "a") as log_file:
            log_file.write(f"{search['request_seq']}\n")
        if search["neighborhood"] == "Down":
            raise TimeoutError("no answer")
        return json.dumps({"places": [{"id": search["text_query"]}]})

    return fetch


def test_persists_bodies_and_errors_for_downstream_jobs(spark, searches, tmp_path):
    call_log = tmp_path / "calls.txt"
    for run in (0, 1, 1):
        responses = fetch_searches(
            searches, make_fake_fetcher(call_log), weekly_run_ts(run), str(tmp_path)
        )
        assert collect_sorted_rows(responses, "request_seq", "error") == [
            (n, "TimeoutError: no answer" if n in (2, 3) else None) for n in range(6)
        ]
    place_ids = collect_sorted_rows(flatten_places(spark, str(tmp_path)), "place_id")
    assert place_ids == [("food in North",)] * 4 + [("food in Époque",)] * 4
    assert sorted(call_log.read_text().split()) == sorted("012345" * 2)


def test_retries_only_failed_searches_up_to_max_attempts(spark, searches, tmp_path):
    call_log = tmp_path / "calls.txt"
    for _ in range(2):
        responses = fetch_searches(
            searches,
            make_fake_fetcher(call_log),
            weekly_run_ts(0),
            str(tmp_path),
            attempts=3,
        )
    assert "".join(sorted(call_log.read_text().split())) == "0122233345"
    assert len(set(collect_sorted_rows(responses, "response_id"))) == 10


def test_restart_fetches_only_pending_searches(spark, searches, tmp_path):
    def fetch_or_crash(search):
        if search["request_seq"] == 5:
            # Wait for two files, since the first task writes one even if it has no rows.
            deadline = time.monotonic() + 30
            while (
                len(list(tmp_path.glob("*.parquet/part-*"))) < 2
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            os._exit(1)
        return "{}"

    with pytest.raises(Py4JJavaError):
        fetch_searches(
            searches,
            fetch_or_crash,
            weekly_run_ts(0),
            str(tmp_path),
            searches_per_task=1,
        )
    persisted_df = read_table(spark, str(tmp_path), "search_responses")
    persisted_seqs = [row.request_seq for row in persisted_df.collect()]
    assert persisted_seqs

    call_log = tmp_path / "calls.txt"
    responses = fetch_searches(
        searches, make_fake_fetcher(call_log), weekly_run_ts(0), str(tmp_path)
    )
    fetched_before_crash = [
        row.request_seq for row in responses.filter("body = '{}'").collect()
    ]
    assert set(persisted_seqs) <= set(fetched_before_crash)
    assert sorted(
        [*fetched_before_crash, *map(int, call_log.read_text().split())]
    ) == list(range(6))
    assert responses.count() == 6


def test_crashed_task_repeats_only_in_flight_requests(spark, tmp_path):
    areas = make_df(spark, INPUT_TABLES["search_areas"], enumerate(["North"] * 120))
    searches = plan_searches(
        areas, make_df(spark, INPUT_TABLES["search_types"], [(0, "bar")])
    )
    call_log = tmp_path / "calls.txt"
    fetch = make_fake_fetcher(call_log)

    def fetch_or_crash(search):
        body = fetch(search)
        if len(call_log.read_text().split()) >= 100:
            os._exit(1)
        return body

    with pytest.raises(Py4JJavaError):
        fetch_searches(searches, fetch_or_crash, weekly_run_ts(0), str(tmp_path))
    assert (
        fetch_searches(searches, fetch, weekly_run_ts(0), str(tmp_path)).count() == 120
    )
    assert len(call_log.read_text().split()) <= 120 + 4
