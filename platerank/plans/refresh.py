"""The weekly refresh: from landed search responses to the score table and its quality report.

Every step reads only persisted data and commits its output with a checkpoint of the input it has
processed. A step that is up to date is a no-op, so the job can be interrupted at any point and
safely rerun, and a backlog of runs is processed in one pass. Late-arriving responses cause their
run to be reprocessed, leaving all tables as if the responses had arrived on time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.capture import capture_changes
from platerank.functions.times import DEFAULT_NOW
from platerank.plans.loads import merge_photos, merge_places
from platerank.quality.checks import all_passed, run_checks
from platerank.scoring.rules import DEFAULT_RULES
from platerank.scoring.scores import (
    SCORES_TABLE,
    first_inserts,
    get_score_input_fingerprint,
    score_table,
)
from platerank.scoring.staging import (
    EVENTS_VIEW,
    PLACES_VIEW,
    register_view,
    stage_events,
    stage_places,
)
from platerank.search.snapshots import SnapshotStore
from platerank.sources.runs import run_label, parse_run_label
from platerank.sources.schemas import CAPTURED_EVENTS, QUALITY_REPORT, SCORES
from platerank.sources.scratch import output_folder
from platerank.sources.store import OverwriteTable, VersionStore, parse_version_number
from platerank.sources.tables import ChangeStore, UpsertTable, read_table

log = logging.getLogger(__name__)

_FIRST_SEEN = {"place_id": "string", "first_seen_at": "timestamp_ntz"}


class RefreshStep(Enum):
    """The steps of a refresh, in execution order."""

    EXTRACTED = "snapshots extracted"
    PLACES_MERGED = "places merged"
    PHOTOS_MERGED = "photos merged"
    EVENTS_WRITTEN = "events written, not yet committed"
    STATE_SAVED = "events and state committed"
    SCORES_PUBLISHED = "scores published"
    CHECKED = "quality report written"


def _log_step(step: RefreshStep) -> None:
    log.info("Refresh: %s", step.value)


class Warehouse:
    """The tables under ``out_dir`` and the pipeline steps that update them.

    Until their first write, the place, photo, state and event log tables fall back to the
    read-only data in ``seed_dir``. ``on_step`` is called after every step that was not skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        seed_dir: str | None = None,
        on_step: Callable[[RefreshStep], None] = _log_step,
    ) -> None:
        self.out_dir = output_folder(spark, out_dir)
        self.extracts = SnapshotStore(spark, f"{self.out_dir}/extracts")
        self.places = UpsertTable(spark, self.out_dir, seed_dir, "raw_restaurants")
        self.photos = UpsertTable(
            spark, self.out_dir, seed_dir, "raw_restaurant_photos"
        )
        self.changes = ChangeStore(spark, self.out_dir, seed_dir)
        self.first_seen = OverwriteTable(
            spark, f"{self.out_dir}/first_inserts", _FIRST_SEEN
        )
        self.scores = OverwriteTable(spark, f"{self.out_dir}/{SCORES_TABLE}", SCORES)
        self.quality = OverwriteTable(
            spark, f"{self.out_dir}/quality_report", QUALITY_REPORT
        )
        self._in_place = str(seed_dir).rstrip("/") == self.out_dir
        self._on_step = on_step

    def refresh(self, responses_df: DataFrame) -> bool:
        """Run every step for the new runs in ``responses_df``. Return True if all checks passed."""
        self.ingest(responses_df)
        return self.publish()

    def ingest(self, responses_df: DataFrame) -> None:
        """Extract the new runs, merge them and capture their changes."""
        self.extract(responses_df)
        self.load()
        self.capture()

    def extract(self, responses_df: DataFrame) -> None:
        """Store snapshots for new runs and for runs with late-arriving responses."""
        if self.extracts.add(responses_df):
            self._on_step(RefreshStep.EXTRACTED)

    def load(self) -> None:
        """Upsert the stored snapshots into the place table and the photo table."""
        label = self.extracts.label()
        checkpoint = self._progress()
        if (pending_runs := self._pending(self.places)) is not None:
            merge_places(
                self.places, self.extracts.snapshots(pending_runs), label, checkpoint
            )
            self._on_step(RefreshStep.PLACES_MERGED)
        if (pending_runs := self._pending(self.photos)) is not None:
            all_snapshots_df = self.extracts.snapshots()
            merge_photos(
                self.photos,
                self.extracts.snapshots(pending_runs),
                all_snapshots_df,
                label,
                checkpoint,
            )
            self._on_step(RefreshStep.PHOTOS_MERGED)

    def capture(self) -> None:
        """Write change events for the stored snapshots and save the CDC state."""
        if (pending_runs := self._pending(self.changes)) is not None:
            last_run = self.extracts.label()
            first_run = min(pending_runs, default=last_run)
            snapshots_df = self.extracts.snapshots(
                [run for run in self.extracts.runs() if run >= first_run]
            )
            on_events_written = partial(self._on_step, RefreshStep.EVENTS_WRITTEN)
            capture_changes(
                snapshots_df,
                self.changes,
                (first_run, last_run),
                self._progress(),
                on_events_written,
            )
            self._on_step(RefreshStep.STATE_SAVED)

    def publish(self) -> bool:
        """Publish the scores, views and quality report. Return True if all checks passed."""
        label = self.label()
        models = {PLACES_VIEW: self.staged_places(), EVENTS_VIEW: self.staged_events()}
        if not self.scores.covers(label):
            fingerprint = get_score_input_fingerprint(
                self.scores.spark, self.out_dir, self.now()
            )
            metadata = {"basis": fingerprint if self._in_place else None}
            self.scores.replace(self.current_scores(), label, metadata)
            self._on_step(RefreshStep.SCORES_PUBLISHED)
        models[SCORES_TABLE] = self.scores.read()
        for name, df in models.items():
            register_view(df, name)
        if not self.quality.covers(label):
            self.quality.replace(run_checks(models), label)
            self._on_step(RefreshStep.CHECKED)
        return all_passed(self.quality.read())

    def staged_places(self) -> DataFrame:
        """Return the staging model of the place table."""
        return stage_places(self.places.read())

    def staged_events(self, start_run: str = "") -> DataFrame:
        """Return the staged seed events plus the events captured from ``start_run`` onward."""
        seed_df = stage_events(self.changes.seed_events)
        return seed_df.union(
            self.changes.captured_events(start_run).selectExpr(*seed_df.columns)
        )

    def label(self) -> str:
        """Return a version label that advances whenever the place table or event log changes."""
        return (
            f"{self.changes.label()}+{self.changes.number() + self.places.number():08d}"
        )

    def now(self) -> datetime:
        """Return the reporting time: the last captured run's timestamp, or ``DEFAULT_NOW``."""
        label = self.changes.label()
        return parse_run_label(label) if label else DEFAULT_NOW

    def current_scores(self) -> DataFrame:
        """Compute the scores as of the last captured run, reading only recent runs of the log."""
        now = self.now()
        recent_events_df = self.staged_events(
            run_label(now - timedelta(DEFAULT_RULES.velocity_days + 1))
        )
        return score_table(
            self.staged_places(),
            recent_events_df,
            now,
            first_seen=self._extend_first_seen(),
        )

    def unused_folders(self) -> list[str]:
        """Return the directories that are safe to delete once in-flight queries have finished."""
        tables = [self.extracts, self.places, self.photos, self.changes]
        tables += [self.first_seen, self.scores, self.quality]
        return [path for table in tables for path in table.unused()]

    def _extend_first_seen(self) -> DataFrame:
        """Incrementally update and return each place's first-seen timestamp.

        Late-arriving rows can only move an insert to an earlier run, so a running minimum is exact.
        """
        processed_version = self.first_seen.notes().get("changes", -1)
        latest_version = self.changes.number()
        if processed_version < latest_version:
            new_folders = [
                name
                for name in self.changes.run_folders()
                if parse_version_number(name) > processed_version
            ]
            columns = ["place_id", "change_type", "detected_at"]
            stored_df = self.first_seen.read().selectExpr(
                "place_id", "'INSERT'", "first_seen_at"
            )
            events_df = self.changes.scan_runs(new_folders, CAPTURED_EVENTS).select(
                columns
            )
            events_df = events_df.union(
                stored_df
                if processed_version >= 0
                else self.changes.seed_events.select(columns)
            )
            self.first_seen.replace(
                first_inserts(events_df), notes={"changes": latest_version}
            )
        return self.first_seen.read()

    def _progress(self) -> dict:
        return {"extracts": self.extracts.number()}

    def _pending(self, table: VersionStore) -> list[str] | None:
        """Return the runs extracted since ``table`` was written, or None if it is up to date."""
        processed_version = table.notes().get("extracts", 0)
        return (
            self.extracts.runs(after_version=processed_version)
            if processed_version < self.extracts.number()
            else None
        )


@job
def weekly_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the new runs of search responses to all tables, and return the published scores."""
    warehouse = Warehouse(spark, out_dir, seed_dir=data_dir)
    warehouse.refresh(read_table(spark, data_dir, "search_responses"))
    return warehouse.scores.read()


@job
def extract_and_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the new runs, upsert them into the place and photo tables, and return the places."""
    warehouse = Warehouse(spark, out_dir, seed_dir=data_dir)
    warehouse.extract(read_table(spark, data_dir, "search_responses"))
    warehouse.load()
    return warehouse.places.read()
