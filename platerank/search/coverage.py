"""Search coverage analysis: yield per search, neighborhood overlap and redundant searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.operators.components import connected_components
from platerank.operators.expand import cross_join_entries
from platerank.operators.set_cover import minimal_cover
from platerank.operators.skew import salted_join
from platerank.search.grid import RESULT_CAP
from platerank.search.responses import (
    ID_ONLY_FIELDS,
    parse_responses,
    read_responses,
    get_results_with_id,
)
from platerank.search.snapshots import deduplicate_places
from platerank.sources.scratch import materialize
from platerank.sources.tables import read_table

_SEARCH_KEY = ["run_ts", "area_id", "included_type"]

# The self-join emits a row per pair of a place's neighborhoods, so salt at a low threshold.
_LABELS_PER_TASK = 500


def compute_search_yield(
    areas: DataFrame, place_types: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the status, place counts and result cap flag for each run and planned search.

    ``places_won`` counts the places attributed to the search after deduplication.
    """
    parsed = materialize(
        parse_responses(responses, ID_ONLY_FIELDS).drop("body", "error")
    )
    places = get_results_with_id(parsed)
    statuses = parsed.groupBy(*_SEARCH_KEY).agg(
        expr("if(bool_or(reason IS NULL), 'ok', 'failed') AS status"),
        expr(f"bool_or(size(places) >= {RESULT_CAP}) AS at_cap"),
    )
    returned_counts = places.groupBy(*_SEARCH_KEY).agg(
        expr("count(DISTINCT place_id) AS returned")
    )
    attributed_counts = (
        deduplicate_places(places).groupBy(*_SEARCH_KEY).agg(expr("count(*) AS won"))
    )

    searches = cross_join_entries(areas.select("area_id"), place_types).select(
        "area_id", "type_id", "included_type"
    )
    planned_searches = cross_join_entries(searches, parsed.select("run_ts").distinct())
    return (
        planned_searches.join(statuses, _SEARCH_KEY, "left")
        .join(returned_counts, _SEARCH_KEY, "left")
        .join(attributed_counts, _SEARCH_KEY, "left")
        .selectExpr(
            "run_ts",
            "area_id",
            "type_id",
            "coalesce(status, 'missing') AS status",
            "coalesce(returned, 0) AS places_returned",
            "coalesce(won, 0) AS places_won",
            "coalesce(at_cap, false) AS at_cap",
        )
    )


def find_overlapping_neighborhoods(parsed: DataFrame) -> DataFrame:
    """Return neighborhood pairs that share a place, with the Jaccard similarity of their places."""
    memberships = materialize(
        get_results_with_id(parsed).select("place_id", "neighborhood").distinct()
    )
    place_counts = memberships.groupBy("neighborhood").count()
    with_counts = materialize(
        salted_join(memberships, place_counts, ["neighborhood"], spread_by="place_id")
    )
    left, right = (
        with_counts.toDF(f"neighborhood_{side}", "place_id", f"places_{side}")
        for side in "ab"
    )
    pairs = salted_join(
        left,
        right,
        ["place_id"],
        spread_by="neighborhood_a",
        rows_per_task=_LABELS_PER_TASK,
        fan_out=True,
    )
    return (
        pairs.filter("neighborhood_a < neighborhood_b")
        .groupBy("neighborhood_a", "neighborhood_b", "places_a", "places_b")
        .agg(expr("count(*) AS shared_places"))
        .selectExpr(
            "*", "shared_places / (places_a + places_b - shared_places) AS overlap"
        )
    )


def assign_neighborhood_zones(parsed: DataFrame) -> DataFrame:
    """Assign each neighborhood to a zone: its connected component in the shared-place graph.

    Each place adds an edge from each of its neighborhoods to the smallest one by name, which
    gives the same components as adding an edge for every pair.
    """
    parsed = materialize(parsed.select("neighborhood", "places"))
    memberships = get_results_with_id(parsed).select("place_id", "neighborhood")
    min_neighborhoods = materialize(
        memberships.groupBy("place_id").agg(expr("min(neighborhood) AS home"))
    )
    edges = salted_join(
        memberships, min_neighborhoods, ["place_id"], spread_by="neighborhood"
    )
    components = connected_components(
        edges.selectExpr("neighborhood AS a", "home AS b")
    )

    neighborhoods = materialize(
        parsed.selectExpr("neighborhood AS node", "0 AS places")
        .union(min_neighborhoods.selectExpr("home", "1"))
        .groupBy("node")
        .agg(expr("sum(places) AS places"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS neighborhood", "coalesce(component, node) AS zone", "places"
        )
    )
    zones = neighborhoods.groupBy("zone").agg(
        expr("min(neighborhood) AS zone_id"),
        expr("count(*) AS zone_neighborhoods"),
        expr("sum(places) AS zone_places"),
    )
    return salted_join(neighborhoods, zones, ["zone"], spread_by="neighborhood").drop(
        "zone", "places"
    )


def find_minimal_search_set(parsed: DataFrame) -> DataFrame:
    """Return a small set of searches that covers every known place and has no redundant search."""
    coverage = get_results_with_id(parsed).selectExpr(
        "struct(area_id, included_type) AS option", "place_id AS item"
    )
    return minimal_cover(coverage).selectExpr(
        "option.*", "items AS places", "sole_items AS sole_places"
    )


@job
def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each planned search's status, place counts and whether it hit the cap, per run."""
    table_names = ("search_areas", "search_types", "search_responses")
    return compute_search_yield(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


@job
def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighborhoods that share places, where search order decides a place's neighborhood."""
    return find_overlapping_neighborhoods(
        read_responses(spark, data_dir, ID_ONLY_FIELDS)
    )


@job
def search_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighborhoods that share places and therefore must be refreshed together."""
    return assign_neighborhood_zones(read_responses(spark, data_dir, ID_ONLY_FIELDS))


@job
def minimal_search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a minimal set of searches that covers every known place, to reduce paid API calls."""
    return find_minimal_search_set(read_responses(spark, data_dir, ID_ONLY_FIELDS))
