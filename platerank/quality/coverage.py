"""Completeness metrics across runs: field fill rates and distinct place counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from platerank.catalog import job
from platerank.changes.observations import sightings
from platerank.functions.json_text import parse_string_array
from platerank.sources.runs import find_changed_runs, filter_by_runs
from platerank.sources.schemas import ARRAY_FIELDS, PLACES, TRACKED_FIELDS
from platerank.sources.scratch import output_folder
from platerank.sources.store import AppendOnlyTable
from platerank.sources.tables import read_table

EXTRACTED_FIELDS = (*TRACKED_FIELDS, "lat", "lng")

SKETCHES = {"neighborhood": "string", "run_ts": "timestamp_ntz", "sketch": "binary"}

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches stay small.
_SKETCH_LG_K = 14


def compute_fill_rates(observations: DataFrame) -> DataFrame:
    """Compute the share of places with a value per run and field, alongside the previous run's."""
    flags_df = observations.select(
        "run_ts",
        "place_id",
        "observation_id",
        *(_is_filled(f).alias(f) for f in EXTRACTED_FIELDS),
    )
    counts_sql = ", ".join(
        f"struct('{f}' AS field, count_if({f}) AS filled)" for f in EXTRACTED_FIELDS
    )
    previous_share_sql = "lag(filled_share) OVER (PARTITION BY field ORDER BY run_ts)"
    return (
        sightings(flags_df)
        .groupBy("run_ts")
        .agg(expr("count(*) AS places"), expr(f"array({counts_sql}) AS counts"))
        .selectExpr("run_ts", "places", "inline(counts)")
        .selectExpr(
            "run_ts", "field", "places", "filled", "filled / places AS filled_share"
        )
        .selectExpr("*", f"{previous_share_sql} AS previous_share")
    )


def _is_filled(field: str) -> Column:
    if field in ARRAY_FIELDS:
        return size(parse_string_array(field)) > 0
    return expr(
        f"{field} <> ''" if PLACES[field] == "string" else f"{field} IS NOT NULL"
    )


def build_place_sketches(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the place IDs per neighborhood and run.

    Merging is idempotent, so sketches of duplicate or late-arriving rows can be appended safely.
    """
    return observations.groupBy("neighborhood", "run_ts").agg(
        expr(f"hll_sketch_agg(xxhash64(place_id), {_SKETCH_LG_K}) AS sketch")
    )


def estimate_distinct_places(sketches: DataFrame) -> DataFrame:
    """Estimate distinct places per neighborhood and month. Totals have a null in either column."""
    return (
        sketches.selectExpr("*", "trunc(CAST(run_ts AS date), 'month') AS run_month")
        .cube("neighborhood", "run_month")
        .agg(
            expr("CAST(size(collect_set(run_ts)) AS bigint) AS runs"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_places"),
        )
    )


@job
def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's fill rate to detect when the source stops sending it."""
    return compute_fill_rates(read_table(spark, data_dir, "place_snapshots"))


@job
def approx_distinct_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct places per neighborhood and month, sketching only runs with new rows."""
    sketch_table = AppendOnlyTable(
        spark, f"{output_folder(spark, out_dir)}/place_sketches", SKETCHES
    )
    observations = read_table(spark, data_dir, "place_snapshots")
    processed_runs = sketch_table.notes().get("observations", {})
    if changed_runs := find_changed_runs(
        observations, "observation_id", processed_runs
    ):
        new_sketches = build_place_sketches(filter_by_runs(observations, changed_runs))
        sketch_table.append(
            new_sketches,
            max(processed_runs | changed_runs),
            {"observations": processed_runs | changed_runs},
        )
    return estimate_distinct_places(sketch_table.read())
