"""Upserts of snapshots into the tables that hold each place's latest values.

Merges are last-write-wins per place, so any number of runs can be merged in a single batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.changes.capture import build_observation_metadata, state_rows
from platerank.changes.observations import (
    get_latest_observations,
    read_snapshot_observations,
    parse_array_columns,
)
from platerank.operators.ranking import first_per_key
from platerank.sources.runs import find_changed_runs
from platerank.sources.scratch import output_folder
from platerank.sources.tables import ChangeStore, UpsertTable, read_table

_MERGE_KEY = ["place_id"]


def extract_photos(snapshots_df: DataFrame) -> DataFrame:
    """Return a photo record for each snapshot that has a photo."""
    return snapshots_df.filter("photo_url <> ''").selectExpr(
        "run_ts", "place_id", "photo_url AS photo_resource_name", "ingested_at"
    )


def get_latest_records(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the latest record for each place, preferring ``updates_df`` when run times tie."""
    combined_df = updates_df.selectExpr(*stored_df.columns, "0 AS age").union(
        stored_df.selectExpr("*", "1")
    )
    return first_per_key(combined_df, _MERGE_KEY, "run_ts DESC NULLS LAST, age").drop(
        "age"
    )


def merge_places(
    places_table: UpsertTable, updates_df: DataFrame, label: str, metadata: dict
) -> None:
    """Upsert the latest record for each place, overwriting all columns, even with nulls."""
    places_table.with_runs.replace(
        get_latest_records(places_table.with_runs.read(), updates_df), label, metadata
    )


def merge_photos(
    photos_table: UpsertTable,
    snapshots_df: DataFrame,
    all_snapshots_df: DataFrame,
    label: str,
    metadata: dict,
) -> None:
    """Upsert the latest photo for each place from ``snapshots_df``.

    A late-arriving row without a photo may supersede the row that a stored photo came from. In
    that case the place falls back to its other photos in ``all_snapshots_df`` or the seed data.
    """
    stored_df = photos_table.with_runs.read()
    join_keys = [*_MERGE_KEY, "run_ts"]
    no_photo_df = snapshots_df.filter("photo_url IS NULL OR photo_url = ''").select(
        *join_keys
    )
    if (
        photos_table.committed()
        and not stored_df.join(no_photo_df, join_keys, "left_semi").isEmpty()
    ):
        stored_df = stored_df.join(no_photo_df, join_keys, "left_anti").unionByName(
            photos_table.with_runs.seed
        )
        snapshots_df = all_snapshots_df
    photos_table.with_runs.replace(
        get_latest_records(stored_df, extract_photos(snapshots_df)), label, metadata
    )


def _read_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_array_columns(
        get_latest_observations(read_table(spark, data_dir, "place_snapshots"))
    )


@job
def upsert_restaurants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the flat snapshots into the place table. Places without a snapshot are unchanged."""
    places_table = UpsertTable(
        spark, output_folder(spark, out_dir), data_dir, "raw_restaurants"
    )
    merge_places(
        places_table, _read_latest_snapshots(spark, data_dir), places_table.label(), {}
    )
    return places_table.read()


@job
def upsert_photos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert snapshot photos into the photo table, keeping a photo that later snapshots lack."""
    photos_table = UpsertTable(
        spark, output_folder(spark, out_dir), data_dir, "raw_restaurant_photos"
    )
    observations_df = read_snapshot_observations(spark, data_dir)
    merge_photos(
        photos_table, observations_df, observations_df, photos_table.label(), {}
    )
    return photos_table.read()


@job
def upsert_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every observed place into the CDC state and recompute all row hashes.

    No change events are logged. CDC resumes from this state as if it had processed those runs.
    """
    store = ChangeStore(spark, output_folder(spark, out_dir), seed_dir=data_dir)
    observations_df = read_table(spark, data_dir, "place_snapshots")
    changed_runs = find_changed_runs(
        observations_df, "observation_id", store.notes().get("observations", {})
    )
    if changed_runs or not store.committed():
        # Any observation takes precedence over a seed row, regardless of timestamp.
        stored_df = store.state().drop("hash").selectExpr("*", "true AS seeded")
        if store.committed():
            seed_keys_df = store.seed_state.selectExpr(
                *_MERGE_KEY, "last_seen", "true AS seeded"
            )
            stored_df = stored_df.drop("seeded").join(
                seed_keys_df, [*_MERGE_KEY, "last_seen"], "left"
            )
        stored_df = stored_df.selectExpr(
            "* EXCEPT (seeded)", "if(seeded, NULL, last_seen) AS run_ts"
        )
        updates_df = _read_latest_snapshots(spark, data_dir).selectExpr(
            "*", "run_ts AS last_seen"
        )
        state_df = state_rows(get_latest_records(stored_df, updates_df))
        store.save_state(
            state_df,
            max(changed_runs, default=""),
            build_observation_metadata(store, changed_runs),
        )
    return store.state()
