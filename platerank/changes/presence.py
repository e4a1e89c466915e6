"""Changes that CDC does not track: places that disappear, reappear, move or change neighborhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.changes.observations import sightings
from platerank.functions.geo import distance_m
from platerank.operators.sequence import number_rows
from platerank.operators.skew import salted_join
from platerank.sources.tables import read_table


def compute_presence_intervals(observations: DataFrame) -> DataFrame:
    """Return each place's intervals of consecutive runs and the number of runs missed after each."""
    place_runs = observations.select("place_id", "run_ts")
    runs = number_rows(place_runs.select("run_ts").distinct(), ["run_ts"], "run")
    numbered_place_runs = salted_join(
        place_runs.distinct(), runs, ["run_ts"], spread_by="place_id"
    )
    # Gaps and islands: run number minus row number is constant across consecutive runs.
    intervals = (
        numbered_place_runs.selectExpr(
            "*", "run - row_number() OVER (PARTITION BY place_id ORDER BY run) gap"
        )
        .groupBy("place_id", "gap")
        .agg(
            expr("min(run_ts) AS first_run"),
            expr("max(run_ts) AS last_run"),
            expr("min(run) AS start"),
            expr("max(run) + 1 AS stop"),
        )
        .withColumn("after_all", runs.selectExpr("max(run) + 1").scalar())
    )
    window = "OVER (PARTITION BY place_id ORDER BY start)"
    return intervals.selectExpr(
        "place_id",
        f"row_number() {window} AS spell",
        "first_run",
        "last_run",
        "CAST(stop - start AS int) AS runs",
        f"CAST(coalesce(lead(start) {window}, after_all) - stop AS int) AS runs_missed_after",
        f"lead(start) {window} IS NOT NULL AS came_back",
    )


def find_location_changes(observations: DataFrame) -> DataFrame:
    """Return observations whose coordinates or neighborhood differ from the place's previous one."""
    previous_sql = """lag(struct(run_ts, neighborhood, lat, lng))
                  OVER (PARTITION BY place_id ORDER BY run_ts) AS previous"""
    return (
        sightings(observations)
        .selectExpr("*", previous_sql)
        .withColumn(
            "distance_m", distance_m("previous.lat", "previous.lng", "lat", "lng")
        )
        .selectExpr(
            "place_id",
            "run_ts",
            "previous.run_ts AS previous_run_ts",
            "previous.neighborhood AS old_neighborhood",
            "neighborhood AS new_neighborhood",
            "lat IS DISTINCT FROM previous.lat OR lng IS DISTINCT FROM previous.lng AS moved",
            "distance_m",
        )
        .filter("previous_run_ts IS NOT NULL")
        .filter("moved OR old_neighborhood IS DISTINCT FROM new_neighborhood")
    )


@job
def presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the runs in which each place was present, since the change log records no deletes."""
    return compute_presence_intervals(read_table(spark, data_dir, "place_snapshots"))


@job
def untracked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coordinate and neighborhood changes, which affect scores but emit no CDC event."""
    return find_location_changes(read_table(spark, data_dir, "place_snapshots"))
