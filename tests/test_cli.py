"""Tests for the command-line interface."""

import json

import pytest

from platerank import cli
from platerank.sources.inputs import read_input
from platerank.sources.store import read_published
from tests.support import (
    append_input_file,
    place,
    make_response,
    collect_sorted_rows,
    weekly_run_ts,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def invoke_cli(*args):
        return cli.main(list(map(str, args))), capsys.readouterr().out.splitlines()

    return invoke_cli


def test_refresh_then_query(run, tmp_path):
    dir_args = ("--input", tmp_path / "in", "--output", tmp_path / "out")
    places = [
        {"id": i, "rating": r, "userRatingCount": 50}
        for i, r in [("a", 4.2), ("b", 4.8)]
    ]
    append_input_file(
        tmp_path / "in", "search_responses", [make_response(1, 0, 0, places)]
    )
    assert run("refresh", *dir_args)[0] == 0

    _, lines = run("recommend", *dir_args[2:], "--category", "best_overall")
    assert [json.loads(line)["place_id"] for line in lines] == ["b", "a"]
    assert run("neighborhoods", *dir_args[2:])[1] == [
        '{"sort_order":1,"neighborhood":"Area 0"}'
    ]

    append_input_file(
        tmp_path / "in",
        "search_responses",
        [make_response(2, 1, 0, [{"id": "c", "rating": 3.0}])],
    )
    assert run("refresh", *dir_args)[0] == cli.EXIT_CHECKS_FAILED


def test_fetcher_is_resolved_by_name(spark, run, tmp_path):
    append_input_file(tmp_path, "search_areas", [(1, "North")])
    append_input_file(tmp_path, "search_types", [(1, "bar")])
    # builtins:str stubs the search service by echoing the request.
    run(
        "fetch", "--input", tmp_path, "--run", "2024-07-14", "--fetcher", "builtins:str"
    )
    (response,) = read_input(spark, str(tmp_path), "search_responses").collect()
    assert response.run_ts == weekly_run_ts(0) and "food in North" in response.body


def test_failed_checks_set_exit_code(run, odd_dir, tmp_path):
    assert (
        run("check", "--input", odd_dir, "--output", tmp_path)[0]
        == cli.EXIT_CHECKS_FAILED
    )


def test_jobs_read_refresh_output_from_shared_directory(spark, run, tmp_path):
    dir_args = ("--input", tmp_path, "--output", tmp_path)
    append_input_file(tmp_path, "raw_restaurants", [place("seeded", rating=3.0)])
    responses = [
        make_response(n, 20 + n, 0, [{"id": "new", "rating": 4 + n / 2}])
        for n in (0, 1)
    ]
    append_input_file(tmp_path, "search_responses", responses)
    run("refresh", *dir_args)
    run("run", "badges", *dir_args)
    assert collect_sorted_rows(read_published(spark, str(tmp_path), "badges")) == [
        ("new", ["Hot Right Now", "New Spot"]),
        ("seeded", []),
    ]
    run("run", "stale_places", *dir_args)
    stale_df = read_published(spark, str(tmp_path), "stale_places")
    assert collect_sorted_rows(stale_df, "place_id", "days_unseen") == [
        ("seeded", 22 * 7)
    ]


def test_runs_job_by_name_and_publishes_result(spark, run, sample_dir, tmp_path):
    assert any(line.startswith("rating_velocity") for line in run("jobs")[1])
    for now, has_rows in [("2024-07-07", True), ("2030-01-01", False)]:
        run(
            "run",
            "rating_velocity",
            "--input",
            sample_dir,
            "--output",
            tmp_path,
            "--now",
            now,
        )
        assert (
            read_published(spark, str(tmp_path), "rating_velocity").isEmpty()
            != has_rows
        )


def test_recommend_before_first_refresh_is_usage_error(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("recommend", "--output", tmp_path)
