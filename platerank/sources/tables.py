"""Read the current version of a table by name.

Each refresh updates four tables: places, photos, the change log and the CDC state. Their input
files are only a *seed*: they are never modified, and new versions are written alongside them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platerank.sources import files
from platerank.sources.inputs import input_path, read_input, read_input_or_empty
from platerank.sources.schemas import CAPTURED_EVENTS, EVENTS, INPUT_TABLES, STATE
from platerank.sources.store import (
    RunPartitionedTable,
    OverwriteTable,
    VersionStore,
    run_of,
)

_CHANGES_FOLDER = "changes"
_TABLE_FOLDERS = {
    "cdc_events": _CHANGES_FOLDER,
    "restaurant_hashes": _CHANGES_FOLDER,
    "raw_restaurants": "raw_restaurants",
    "raw_restaurant_photos": "raw_restaurant_photos",
}


def get_table_versions(spark: SparkSession, base_dir: str, name: str) -> VersionStore:
    """Return the version store for one of the four refreshed tables."""
    return VersionStore(spark, f"{base_dir}/{_TABLE_FOLDERS[name]}")


def get_table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> list:
    """Return a fingerprint of a refreshed table that changes whenever its contents may have."""
    versions = get_table_versions(spark, data_dir, name)
    seed_fingerprint = files.get_path_fingerprint(spark, input_path(data_dir, name))
    return [*seed_fingerprint, versions.notes().get("identity"), versions.number()]


def _read_seed(
    spark: SparkSession, out_dir: str, seed_dir: str | None, name: str
) -> DataFrame:
    """Read the seed for a table in ``out_dir``: another folder's current table, or input files."""
    if (
        seed_dir
        and (seed_versions := get_table_versions(spark, seed_dir, name)).committed()
    ):
        if not seed_versions.is_same(get_table_versions(spark, out_dir, name)):
            return read_table(spark, seed_dir, name)
    return read_input_or_empty(spark, seed_dir, name)


class UpsertTable(OverwriteTable):
    """A table with one row per place, seeded from the same table in ``seed_dir``, or empty.

    Each row is stored with its ``run_ts`` so that a row from an earlier run cannot overwrite it.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, seed_dir: str | None, name: str
    ) -> None:
        seed_df = _read_seed(spark, out_dir, seed_dir, name)
        super().__init__(spark, f"{out_dir}/{name}", INPUT_TABLES[name], seed_df)
        self.with_runs = OverwriteTable(
            spark,
            self.path,
            {**self.schema, "run_ts": "timestamp_ntz"},
            seed_df.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS run_ts"),
        )


class ChangeStore(RunPartitionedTable):
    """Storage for the change log and the CDC state, which must be updated atomically.

    Each version commits the events of some runs together with the full state after those runs.
    Until the first commit, the log and the state come from ``seed_dir``, or are empty.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, seed_dir: str | None = None
    ) -> None:
        super().__init__(spark, f"{out_dir}/{_CHANGES_FOLDER}")
        self.seed_events = _read_seed(spark, out_dir, seed_dir, "cdc_events")
        self.seed_state = _read_seed(spark, out_dir, seed_dir, "restaurant_hashes")

    def state(self) -> DataFrame:
        """Return the latest tracked values for each place."""
        latest_paths = [f"{folder}/state" for folder in self.committed()[-1:]]
        return self.scan(latest_paths, STATE) if latest_paths else self.seed_state

    def captured_events(self, since: str = "") -> DataFrame:
        """Return the events captured after seeding, starting at the run labelled ``since``."""
        return self.scan_runs(self.run_folders(since), CAPTURED_EVENTS)

    def events(self) -> DataFrame:
        """Return the full change log, including the seed events."""
        return self.seed_events.union(self.captured_events().selectExpr(*EVENTS))

    def save(
        self,
        events: DataFrame,
        state: DataFrame,
        run_range: tuple[str, str],
        metadata: dict,
        on_events_written: Callable[[], None],
    ) -> None:
        """Atomically replace the state and all events from the start of ``run_range`` onward."""
        first_run, last_run = run_range
        metadata = {
            **metadata,
            "runs": [name for name in self.run_folders() if run_of(name) < first_run],
        }
        with self.commit(max(last_run, self.label()), metadata) as folder:
            metadata["runs"] += self.write_runs(events, "detected_at", folder, "events")
            on_events_written()
            state.write.parquet(f"{folder}/state")

    def save_state(self, state: DataFrame, label: str, metadata: dict) -> None:
        """Replace the state without writing any events."""
        with self.commit(max(label, self.label()), metadata) as folder:
            state.write.parquet(f"{folder}/state")

    def unused(self) -> list[str]:
        """List failed writes and superseded states. Replaced events are retained for streams."""
        return super().unused() + [
            f"{folder}/state" for folder in self.committed()[:-1]
        ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, including any refreshes committed to its folder."""
    if (
        name not in _TABLE_FOLDERS
        or not get_table_versions(spark, data_dir, name).committed()
    ):
        return read_input(spark, data_dir, name)
    if _TABLE_FOLDERS[name] == name:
        return OverwriteTable(spark, f"{data_dir}/{name}", INPUT_TABLES[name]).read()
    change_store = ChangeStore(spark, data_dir, seed_dir=data_dir)
    return change_store.events() if name == "cdc_events" else change_store.state()
