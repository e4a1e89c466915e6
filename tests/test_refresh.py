"""End-to-end refresh tests: initial loads, incremental runs, retries and restarts."""

from pathlib import Path

import pytest

from platerank.changes.capture import backfill_change_log, capture_new_runs, cdc_cycle
from platerank.plans.incremental import (
    CURRENT_SCORES,
    apply_score_changes,
    incremental_scores,
)
from platerank.plans.recovery import SimulatedCrash, crash_at
from platerank.plans.refresh import RefreshStep, Warehouse, weekly_refresh
from platerank.search.snapshots import build_snapshot
from platerank.sources.schemas import OBSERVATIONS, RESPONSES
from platerank.sources.store import read_published
from platerank.sources.tables import ChangeStore
from tests.support import (
    make_df,
    append_input_file,
    make_observation,
    make_response,
    collect_sorted_rows,
    weekly_run_ts,
    write_tables,
)


def make_search_result(place_id, rating, photo=None):
    photos = [{"name": photo}] if photo else []
    return {"id": place_id, "rating": rating, "userRatingCount": 40, "photos": photos}


# Responses for three runs. The truncated body and the error response are synthetic.
RESPONSES_BY_RUN = [
    [
        make_response(
            1,
            0,
            1,
            [make_search_result("rising", 3.0), make_search_result("vanishing", 4.0)],
        ),
        make_response(
            2,
            0,
            0,
            [
                make_search_result("rising", 4.0, "first.jpg"),
                make_search_result("unrated", 4.5),
            ],
        ),
    ],
    [
        make_response(
            3,
            1,
            0,
            [make_search_result("rising", 4.1), make_search_result("unrated", None)],
        ),
        make_response(4, 1, 1, body='{"places": [{"id": "vanishing"'),
    ],
    [
        make_response(
            5,
            2,
            0,
            [make_search_result("rising", 4.3), make_search_result("vanishing", 4.0)],
        ),
        make_response(6, 2, 1, [make_search_result("ghost", 5.0)], error="503"),
    ],
]
ALL_RESPONSES = [row for run in RESPONSES_BY_RUN for row in run]


def snapshot_warehouse(warehouse):
    return {
        "places": collect_sorted_rows(warehouse.places.read()),
        "photos": collect_sorted_rows(warehouse.photos.read()),
        "events": collect_sorted_rows(warehouse.changes.events()),
        "state": collect_sorted_rows(warehouse.changes.state()),
        "rejects": collect_sorted_rows(warehouse.extracts.rejects()),
        "scores": collect_sorted_rows(warehouse.scores.read()),
        "quality": collect_sorted_rows(warehouse.quality.read()),
    }


def list_files(directory):
    return sorted(Path(directory).rglob("*"))


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("unbroken")))
    assert warehouse.refresh(make_df(spark, RESPONSES, ALL_RESPONSES))
    return warehouse


def test_initial_refresh_populates_empty_warehouse(unbroken):
    assert collect_sorted_rows(
        unbroken.changes.events(), "place_id", "change_type", "detected_at"
    ) == [
        ("rising", "INSERT", weekly_run_ts(0)),
        ("rising", "UPDATE", weekly_run_ts(1)),
        ("rising", "UPDATE", weekly_run_ts(2)),
        ("unrated", "INSERT", weekly_run_ts(0)),
        ("unrated", "UPDATE", weekly_run_ts(1)),
        ("vanishing", "INSERT", weekly_run_ts(0)),
    ]
    assert collect_sorted_rows(
        unbroken.scores.read(), "place_id", "neighborhood", "velocity_score"
    ) == [
        ("rising", "Area 0", 0.6),
        ("vanishing", "Area 0", 0.0),
    ]
    assert collect_sorted_rows(unbroken.photos.read()) == [
        ("rising", "first.jpg", weekly_run_ts(0))
    ]
    assert ("vanishing", weekly_run_ts(2)) in collect_sorted_rows(
        unbroken.changes.state(), "place_id", "last_seen"
    )
    assert collect_sorted_rows(
        unbroken.extracts.rejects(), "response_id", "reason", "body"
    ) == [
        (4, "malformed", ALL_RESPONSES[3]["body"]),
        (6, "error", ALL_RESPONSES[5]["body"]),
    ]


def test_repeated_refresh_writes_no_files(spark, unbroken):
    files_before = list_files(unbroken.out_dir)
    assert Warehouse(spark, unbroken.out_dir).refresh(
        make_df(spark, RESPONSES, ALL_RESPONSES)
    )
    assert list_files(unbroken.out_dir) == files_before


def test_refresh_recovers_from_crash_at_every_step(spark, unbroken, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.refresh(make_df(spark, RESPONSES, RESPONSES_BY_RUN[0]))
    initial_events = collect_sorted_rows(warehouse.changes.events())
    initial_state = collect_sorted_rows(warehouse.changes.state())
    for step in RefreshStep:
        with pytest.raises(SimulatedCrash):
            restarted = Warehouse(spark, str(tmp_path), on_step=crash_at(step))
            restarted.refresh(
                make_df(
                    spark,
                    RESPONSES,
                    ALL_RESPONSES if step is RefreshStep.EXTRACTED else [],
                )
            )
        if step is RefreshStep.EVENTS_WRITTEN:
            assert collect_sorted_rows(warehouse.changes.events()) == initial_events
            assert collect_sorted_rows(warehouse.changes.state()) == initial_state
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(unbroken)

    active_dfs = [
        warehouse.changes.events(),
        warehouse.changes.state(),
        warehouse.extracts.snapshots(),
    ]
    active_dfs += [
        table.read() for table in (warehouse.places, warehouse.photos, warehouse.scores)
    ]
    active_files = " ".join(file for df in active_dfs for file in df.inputFiles())
    unused_dirs = warehouse.unused_folders()
    assert len(unused_dirs) == 7 and not any(
        directory in active_files for directory in unused_dirs
    )


def test_failed_quality_checks_do_not_block_publishing_scores(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    response_without_review_count = make_response(1, 0, 0, [{"id": "a", "rating": 4.0}])
    assert not warehouse.refresh(
        make_df(spark, RESPONSES, [response_without_review_count])
    )
    assert warehouse.scores.read().count() == 1


def test_build_snapshot_stores_json_arrays_and_publishes_run_counts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"search_responses": ALL_RESPONSES})
    build_snapshot(spark, data_dir, str(tmp_path))
    snapshots_df = spark.read.parquet(f"{tmp_path}/extracts/*/snapshots")
    assert set(collect_sorted_rows(snapshots_df, "types", "hours")) == {("[]", "[]")}
    run_counts_df = read_published(spark, str(tmp_path), "places_per_run")
    assert collect_sorted_rows(run_counts_df) == [
        (weekly_run_ts(0), 3),
        (weekly_run_ts(1), 2),
        (weekly_run_ts(2), 2),
    ]


def test_cdc_cycle_resumes_after_backfill(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    append_input_file(
        data_dir,
        "place_snapshots",
        [make_observation(1, 0, "a", website=""), make_observation(2, 0, "b")],
    )
    backfill_change_log(spark, data_dir, out_dir)
    append_input_file(
        data_dir,
        "place_snapshots",
        [make_observation(3, 1, "a"), make_observation(4, 1, "b", lat=1.0)],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            cdc_cycle(spark, data_dir, out_dir), "place_id", "change_type"
        ) == [
            ("a", "INSERT"),
            ("a", "UPDATE"),
            ("b", "INSERT"),
        ]


def test_capture_skips_empty_batch(spark, tmp_path):
    capture_new_runs(
        make_df(spark, OBSERVATIONS, []), ChangeStore(spark, str(tmp_path))
    )
    assert list_files(tmp_path) == []


def test_incremental_score_changes_keep_replica_in_sync(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"search_responses": RESPONSES_BY_RUN[0]})
    out_dir = str(tmp_path / "out")
    assert set(
        collect_sorted_rows(incremental_scores(spark, data_dir, out_dir), "action")
    ) == {("insert",)}

    append_input_file(data_dir, "search_responses", RESPONSES_BY_RUN[1])
    changes_df = incremental_scores(spark, data_dir, out_dir)
    assert collect_sorted_rows(changes_df, "place_id", "action") == [
        ("rising", "update"),
        ("unrated", "delete"),
    ]
    assert collect_sorted_rows(
        incremental_scores(spark, data_dir, out_dir)
    ) == collect_sorted_rows(changes_df)

    current_scores_df = read_published(spark, out_dir, "standings")
    assert collect_sorted_rows(current_scores_df) == collect_sorted_rows(
        weekly_refresh(spark, data_dir, out_dir), *CURRENT_SCORES
    )
    assert collect_sorted_rows(
        apply_score_changes(current_scores_df, changes_df)
    ) == collect_sorted_rows(current_scores_df)
