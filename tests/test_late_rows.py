"""Tests that late-arriving rows and jobs sharing a directory give the same result as a full rebuild."""

from datetime import timedelta

import pytest

from platerank.catalog import get_all_jobs
from platerank.plans.refresh import Warehouse
from platerank.scoring.scores import compute_scores, score_places
from platerank.scoring.staging import read_staged_events, read_staged_places
from platerank.sources.runs import run_label
from platerank.sources.store import OverwriteTable, read_published
from platerank.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_event,
    append_input_file,
    make_observation,
    place,
    make_response,
    collect_sorted_rows,
    weekly_run_ts,
    write_tables,
)
from tests.test_refresh import snapshot_warehouse, list_files, make_search_result

JOBS = get_all_jobs()

ON_TIME_RESPONSES = [
    make_response(1, 0, 5, [make_search_result("a", 3.0, "old.jpg")]),
    make_response(
        2,
        1,
        5,
        [
            make_search_result("a", 3.5, "displaced.jpg"),
            make_search_result("c", 2.0, "only.jpg"),
        ],
    ),
    make_response(
        3,
        2,
        5,
        [
            make_search_result("a", 3.5),
            make_search_result("b", 4.0),
            make_search_result("c", 2.5),
        ],
    ),
]
# Has a lower request_seq in the middle run, so it retracts an update and moves an insert earlier.
LATE_RESPONSES = [
    make_response(
        4,
        1,
        1,
        [
            make_search_result("a", 3.0),
            make_search_result("b", 4.0),
            make_search_result("c", 2.5),
        ],
    )
]


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("weekly_refresh", "search_responses"),
        ("build_snapshot", "search_responses"),
        ("extract_and_load", "search_responses"),
        ("ingest_and_capture", "search_responses"),
        ("resume_refresh", "search_responses"),
        ("stream_refresh", "search_responses"),
        ("cdc_cycle", "place_snapshots"),
        ("backfill_change_log", "place_snapshots"),
        ("upsert_photos", "place_snapshots"),
        ("upsert_state", "place_snapshots"),
        ("approx_distinct_places", "place_snapshots"),
    ],
)
def test_rerun_ingests_late_rows_from_every_run(spark, tmp_path, name, source):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_tables(tmp_path / "in", {**tables, source: tables[source][::2]})
    resumed_dir = str(tmp_path / "resumed")
    fresh_dir = str(tmp_path / "fresh")
    JOBS[name](spark, data_dir, resumed_dir)
    append_input_file(data_dir, source, tables[source][1::2])

    results = [
        collect_sorted_rows(JOBS[name](spark, data_dir, out_dir))
        for out_dir in (resumed_dir, fresh_dir)
    ]
    assert results[0] == results[1] != []
    assert snapshot_warehouse(Warehouse(spark, resumed_dir)) == snapshot_warehouse(
        Warehouse(spark, fresh_dir)
    )
    if name not in ("stream_refresh", "upsert_photos"):
        files_before = list_files(resumed_dir)
        JOBS[name](spark, data_dir, resumed_dir)
        assert list_files(resumed_dir) == files_before


def test_late_response_corrects_change_log_photos_and_downstream_jobs(spark, tmp_path):
    data_dir = write_tables(tmp_path, {})

    def run_job(name, *columns):
        return collect_sorted_rows(JOBS[name](spark, data_dir, data_dir), *columns)

    for responses, expected_counts in [
        (ON_TIME_RESPONSES[:2], (2, 1)),
        (ON_TIME_RESPONSES[2:], (3, 3)),
        (LATE_RESPONSES, (3, 2)),
    ]:
        append_input_file(data_dir, "search_responses", responses)
        run_job("incremental_scores")
        velocity = run_job("stream_velocity", "place_id", "updates", "net_change")
        assert (
            tuple(map(sum, zip(*run_job("stream_change_counts", "inserts", "updates"))))
            == expected_counts
        )

    change_log = read_table(spark, data_dir, "cdc_events")
    assert collect_sorted_rows(
        change_log, "place_id", "change_type", "detected_at"
    ) == [
        ("a", "INSERT", weekly_run_ts(0)),
        ("a", "UPDATE", weekly_run_ts(1)),
        ("a", "UPDATE", weekly_run_ts(2)),
        ("b", "INSERT", weekly_run_ts(1)),
        ("c", "INSERT", weekly_run_ts(1)),
    ]
    assert velocity == [("a", 1, 0.0), ("a", 1, 0.5), *[("a", 2, 0.5)] * 4]
    assert collect_sorted_rows(
        read_table(spark, data_dir, "raw_restaurant_photos")
    ) == [("a", "old.jpg", weekly_run_ts(0))]
    standings = read_published(spark, data_dir, "standings")
    assert collect_sorted_rows(standings.filter("is_hot_right_now"), "place_id") == [
        ("a",)
    ]


def test_run_report_recomputes_only_from_first_changed_run(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, {"search_responses": ON_TIME_RESPONSES})
    columns = "run_ts", "responses", "inserts", "place_rows", "photo_rows", "state_rows"
    assert collect_sorted_rows(
        JOBS["ingest_and_capture"](spark, data_dir, data_dir), *columns
    ) == [
        (weekly_run_ts(0), 1, 1, 1, 1, 1),
        (weekly_run_ts(1), 1, 1, 2, 2, 2),
        (weekly_run_ts(2), 1, 1, 3, 2, 3),
    ]

    scanned_files = []
    original_replace = OverwriteTable.replace

    def spy_replace(table, df, *args):
        if table.path.endswith(("run_report", "arrivals")):
            scanned_files.extend(df.inputFiles())
        return original_replace(table, df, *args)

    monkeypatch.setattr(OverwriteTable, "replace", spy_replace)
    append_input_file(
        data_dir, "search_responses", [*LATE_RESPONSES, make_response(5, 3, 5, [])]
    )
    assert collect_sorted_rows(
        JOBS["ingest_and_capture"](spark, data_dir, data_dir), *columns
    ) == [
        (weekly_run_ts(0), 1, 1, 1, 1, 1),
        (weekly_run_ts(1), 2, 2, 3, 1, 3),
        (weekly_run_ts(2), 1, 0, 3, 1, 3),
        (weekly_run_ts(3), 1, 0, 3, 1, 3),
    ]
    scanned_runs = {
        file.split("run=")[1].partition("/")[0]
        for file in scanned_files
        if "run=" in file
    }
    assert scanned_runs == {run_label(weekly_run_ts(1)), run_label(weekly_run_ts(2))}


def test_two_sources_sharing_a_directory_do_not_revert_updates(spark, tmp_path):
    observations = [
        make_observation(1, 3, "a", rating=5.0),
        make_observation(2, 3, "d", rating=1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        {"search_responses": ON_TIME_RESPONSES, "place_snapshots": observations},
    )
    for name in ("stream_upsert", "weekly_refresh", "upsert_restaurants", "cdc_cycle"):
        JOBS[name](spark, data_dir, data_dir)
    append_input_file(data_dir, "search_responses", LATE_RESPONSES)
    append_input_file(
        data_dir, "place_snapshots", [make_observation(3, 4, "d", rating=1.5)]
    )

    ratings = [("a", 5.0), ("b", 4.0), ("c", 2.5)]
    for name, expected_rating in [
        ("weekly_refresh", 1.0),
        ("stream_upsert", 1.5),
        ("upsert_state", 1.5),
    ]:
        assert collect_sorted_rows(
            JOBS[name](spark, data_dir, data_dir), "place_id", "rating"
        ) == [*ratings, ("d", expected_rating)]
    assert collect_sorted_rows(
        JOBS["scan_state"](spark, data_dir), "place_id", "rating"
    ) == [*ratings, ("d", 1.5)]
    history = JOBS["cdc_cycle"](spark, data_dir, data_dir).filter("place_id = 'a'")
    assert [row.new_rating for row in history.orderBy("detected_at").collect()] == [
        3,
        3,
        3.5,
        5,
    ]


def test_dry_run_starts_from_refreshed_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"search_responses": ON_TIME_RESPONSES})
    scores = collect_sorted_rows(JOBS["weekly_refresh"](spark, data_dir, data_dir))
    assert len(collect_sorted_rows(JOBS["upsert_state"](spark, data_dir))) == 3
    assert collect_sorted_rows(JOBS["weekly_refresh"](spark, data_dir)) == scores


def test_refresh_scoring_prunes_old_event_partitions(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"search_responses": ON_TIME_RESPONSES})
    JOBS["weekly_refresh"](spark, data_dir, data_dir)
    append_input_file(
        data_dir,
        "search_responses",
        [make_response(9, 20, 5, [make_search_result("a", 4.0)])],
    )
    scores = JOBS["weekly_refresh"](spark, data_dir, data_dir)
    staged_dfs = read_staged_places(spark, data_dir), read_staged_events(
        spark, data_dir
    )
    assert collect_sorted_rows(scores) == collect_sorted_rows(
        score_places(*staged_dfs, weekly_run_ts(20))
    )
    scanned_files = Warehouse(spark, data_dir, data_dir).current_scores().inputFiles()
    assert (
        len({file.rpartition("/")[0] for file in scanned_files if "/events/" in file})
        == 1
    )


def test_reuses_published_scores_until_source_tables_change(spark, tmp_path):
    observations = [make_observation(1, 3, "d", rating=1.0)]
    data_dir = write_tables(
        tmp_path,
        {"search_responses": ON_TIME_RESPONSES, "place_snapshots": observations},
    )
    published_df = JOBS["weekly_refresh"](spark, data_dir, data_dir)
    assert (
        compute_scores(spark, data_dir, weekly_run_ts(2)).inputFiles()
        == published_df.inputFiles()
    )
    JOBS["upsert_restaurants"](spark, data_dir, data_dir)
    assert (
        compute_scores(spark, data_dir, weekly_run_ts(2)).count()
        == published_df.count() + 1
    )


def test_scoring_reads_full_log_only_when_compacted_log_is_insufficient(
    spark, tmp_path
):
    events = [
        make_event("1", "a", "2023-01-01"),
        make_event("2", "a", "2024-06-01", {"rating": 2}, {"rating": 3}),
    ]
    tables = {"cdc_events": events, "raw_restaurants": [place("a", rating=3.0)]}
    data_dir = write_tables(tmp_path, {**tables, "search_responses": ON_TIME_RESPONSES})
    JOBS["compact_change_log"](spark, data_dir, data_dir, weekly_run_ts(0))
    published_df = JOBS["weekly_refresh"](spark, data_dir, data_dir)

    def reads_full_log(now):
        return any(
            "cdc_events" in file
            for file in compute_scores(spark, data_dir, now).inputFiles()
        )

    assert collect_sorted_rows(
        compute_scores(spark, data_dir, weekly_run_ts(3))
    ) == collect_sorted_rows(published_df)
    assert not reads_full_log(weekly_run_ts(3)) and reads_full_log(
        weekly_run_ts(0) - timedelta(1)
    )
    append_input_file(data_dir, "cdc_events", [make_event("3", "a", "2022-01-01")])
    assert reads_full_log(weekly_run_ts(2))


@pytest.mark.parametrize("name", ["stream_upsert", "stream_changes"])
def test_single_row_batch_rewrites_one_partition(spark, tmp_path, name):
    rows = [make_observation(i, 0, f"place {i}") for i in range(200)]
    data_dir = write_tables(tmp_path / "in", {"place_snapshots": rows})
    out_dir = tmp_path / "out"
    JOBS[name](spark, data_dir, str(out_dir))
    partitions_before = set(out_dir.rglob("part=*"))
    append_input_file(
        data_dir, "place_snapshots", [make_observation(200, 1, "one more")]
    )
    assert JOBS[name](spark, data_dir, str(out_dir)).count() == 201
    assert (
        len(partitions_before) == 16
        and len(set(out_dir.rglob("part=*")) - partitions_before) == 1
    )
