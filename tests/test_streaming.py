"""Test that streaming jobs match batch results regardless of batching, restarts or replays."""

import pytest
from pyspark.errors import StreamingQueryException

from platerank.catalog import get_all_jobs
from platerank.plain_sql import render_sql
from platerank.sources.inputs import read_input, stream_input
from platerank.sources.store import AppendOnlyTable
from platerank.streaming.deliveries import process_available_batches
from platerank.streaming.responses import live_rejects
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    append_input_file,
    collect_sorted_rows,
    run_sql,
)


def in_any_order(rows):
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def in_landing_order(rows):
    return in_any_order(
        sorted(rows, key=lambda row: (row["run_ts"], row["observation_id"]))
    )


def in_whole_runs(rows):
    latest_run_ts = max(row["run_ts"] for row in rows)
    return [r for r in rows if r["run_ts"] < latest_run_ts], [
        r for r in rows if r["run_ts"] == latest_run_ts
    ]


STREAMING_JOBS = {
    "stream_refresh": ("search_responses", in_whole_runs),
    "stream_snapshot": ("search_responses", in_any_order),
    "stream_search_health": ("search_responses", in_any_order),
    "stream_changes": ("place_snapshots", in_landing_order),
    "stream_upsert": ("place_snapshots", in_any_order),
    "stream_velocity": ("cdc_events", in_any_order),
    "stream_change_counts": ("cdc_events", in_any_order),
    "stream_recommendations": ("recommendation_requests", in_any_order),
}


def test_rejected_responses_are_deduplicated_on_redelivery(spark, tmp_path):
    responses = generate_edge_case_tables()["search_responses"]
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        append_input_file(data_dir, "search_responses", responses)
        get_all_jobs()["stream_snapshot"](spark, data_dir, out_dir)
    _, expected = run_sql(
        data_dir, f"SELECT response_id, reason FROM ({render_sql('failed_requests')})"
    )
    assert_same_rows(
        collect_sorted_rows(
            live_rejects(spark, out_dir).read(), "response_id", "reason"
        ),
        expected,
    )


def test_stream_fails_when_sink_is_ahead_of_checkpoint(spark, tmp_path):
    append_input_file(tmp_path, "cuisine_terms", [("thai",)])
    sink = AppendOnlyTable(spark, str(tmp_path / "terms"), {"term": "string"})
    sink.append(read_input(spark, str(tmp_path), "cuisine_terms"), "delivery0000000007")
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        process_available_batches(
            stream_input(spark, str(tmp_path), "cuisine_terms"), sink, sink.append
        )
