"""Helpers for observations (flat snapshot rows). Retries can duplicate a place within a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.functions.json_text import parse_string_array
from platerank.operators.ranking import first_per_key
from platerank.sources.schemas import ARRAY_FIELDS
from platerank.sources.tables import read_table


def sightings(observations: DataFrame) -> DataFrame:
    """Deduplicate observations by place and run, keeping the first one ingested.

    Each place has at most one row per run afterwards, so per-place window partitions stay small.
    """
    return first_per_key(observations, ["place_id", "run_ts"], "observation_id")


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return each place's first observation in its latest run, even if older runs arrive late."""
    return first_per_key(
        observations, ["place_id"], "run_ts DESC NULLS LAST, observation_id"
    )


def parse_array_columns(observations: DataFrame) -> DataFrame:
    """Parse ``types`` and ``hours``. Anything but a JSON array of strings becomes null."""
    return observations.withColumns(
        {name: parse_string_array(name) for name in ARRAY_FIELDS}
    )


def read_snapshot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated snapshot observations, leaving array columns as JSON strings."""
    return sightings(read_table(spark, data_dir, "place_snapshots"))
