"""Build and store run snapshots: one flattened row per distinct place returned in a run."""

from __future__ import annotations

import logging
from collections.abc import Container

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, to_json

from platerank.catalog import job
from platerank.operators.ranking import first_per_key
from platerank.search.responses import flat_places, parse_responses, rejected_responses
from platerank.sources import files
from platerank.sources.runs import RunChecksums, find_changed_runs, filter_by_runs
from platerank.sources.schemas import ARRAY_FIELDS, REJECTS, SNAPSHOTS
from platerank.sources.scratch import cached, output_folder
from platerank.sources.store import (
    RunPartitionedTable,
    OverwriteTable,
    parse_version_number,
    run_of,
)
from platerank.sources.tables import read_table

log = logging.getLogger(__name__)

SNAPSHOT_KEY = ("run_ts", "place_id")

# Sort columns that determine a place's first occurrence within a run.
SEARCH_ORDER = {"request_seq": "bigint", "response_id": "bigint", "pos": "int"}

_PLACES_PER_RUN = {"run_ts": "timestamp_ntz", "places": "bigint"}


def deduplicate_places(places: DataFrame) -> DataFrame:
    """Keep the first row per run and place. Missing values are not filled from later duplicates."""
    return first_per_key(places, SNAPSHOT_KEY, ", ".join(SEARCH_ORDER))


def build_snapshots(parsed: DataFrame) -> DataFrame:
    """Build a snapshot for each run in the parsed responses, keeping the search order columns."""
    deduplicated = deduplicate_places(flat_places(parsed)).selectExpr(
        "*", "run_ts AS ingested_at"
    )
    return deduplicated.selectExpr(*SNAPSHOTS, *SEARCH_ORDER)


def with_json_arrays(places: DataFrame) -> DataFrame:
    """Serialize ``types`` and ``hours`` as JSON strings so any snapshot consumer can read them."""
    return places.withColumns({name: to_json(name) for name in ARRAY_FIELDS})


class SnapshotStore(RunPartitionedTable):
    """Store for snapshots and rejected responses, which are committed together for each run.

    Stored rows keep their search order, so a late-arriving response to an earlier search
    replaces them.
    """

    _PARTS = {"snapshots": {**SNAPSHOTS, **SEARCH_ORDER}, "rejects": REJECTS}

    def add(self, responses: DataFrame) -> bool:
        """Ingest runs that are new or have new responses. Return False if there are none."""
        ingested_runs = self.tallies()
        changed_runs = find_changed_runs(responses, "response_id", ingested_runs)
        if not changed_runs:
            return False
        metadata = {
            "responses": ingested_runs | changed_runs,
            "runs": [
                name for name in self.run_folders() if run_of(name) not in changed_runs
            ],
        }
        with cached(parse_responses(filter_by_runs(responses, changed_runs))) as parsed:
            snapshots, rejects = with_json_arrays(
                build_snapshots(parsed)
            ), rejected_responses(parsed)
            if changed_runs.keys() & ingested_runs:
                snapshots = deduplicate_places(
                    snapshots.union(self._read("snapshots", changed_runs))
                )
                rejects = rejects.union(self._read("rejects", changed_runs)).distinct()
            with self.commit(
                max(ingested_runs | changed_runs), metadata
            ) as version_dir:
                metadata["runs"] += self.write_runs(
                    snapshots, "run_ts", version_dir, "snapshots"
                )
                metadata["runs"] += self.write_runs(
                    rejects, "run_ts", version_dir, "rejects"
                )
        return True

    def tallies(self) -> RunChecksums:
        """Return the count and checksum of the ingested responses for each run."""
        return self.notes().get("responses", {})

    def runs(self, after_version: int = 0) -> list[str]:
        """Return the sorted labels of the runs written after version ``after_version``."""
        return sorted(
            {
                run_of(name)
                for name in self.run_folders()
                if parse_version_number(name) > after_version
            }
        )

    def snapshots(self, runs: Container[str] | None = None) -> DataFrame:
        """Read the snapshots for the given run labels (default: all), deserializing JSON arrays."""
        array_columns = {
            name: from_json(name, "array<string>") for name in ARRAY_FIELDS
        }
        return (
            self._read("snapshots", runs).drop(*SEARCH_ORDER).withColumns(array_columns)
        )

    def rejects(self, runs: Container[str] | None = None) -> DataFrame:
        """Read the failed responses for the given run labels (default: all), with body and reason."""
        return self._read("rejects", runs)

    def unused(self) -> list[str]:
        """Return the paths of failed writes and of run partitions superseded by reprocessing."""
        latest_version = self.number()
        active = set(self.run_folders())
        partitions = files.glob_paths(self.spark, self.path, "v*/*/run=*")
        superseded = (
            name
            for name in partitions
            if parse_version_number(name) < latest_version and name not in active
        )
        return super().unused() + [f"{self.path}/{name}" for name in superseded]

    def _read(self, dataset: str, runs: Container[str] | None) -> DataFrame:
        partitions = (
            name for name in self.run_folders() if runs is None or run_of(name) in runs
        )
        return self.scan_runs(
            [name for name in partitions if f"/{dataset}/" in name],
            self._PARTS[dataset],
        )


@job
def build_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each run's snapshot, rejected responses and distinct place count."""
    out_dir = output_folder(spark, out_dir)
    store = SnapshotStore(spark, f"{out_dir}/extracts")
    store.add(read_table(spark, data_dir, "search_responses"))
    snapshots = store.snapshots()
    counts_table = OverwriteTable(spark, f"{out_dir}/places_per_run", _PLACES_PER_RUN)
    if not counts_table.covers(version_label := f"{store.number():08d}"):
        counts_table.replace(
            snapshots.groupBy("run_ts").agg(expr("count(*) AS places")), version_label
        )
    for run_ts, place_count in sorted(counts_table.read().collect()):
        log.info("Run %s: %d unique places", run_ts, place_count)
    return snapshots
