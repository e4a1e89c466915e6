"""Build the grid of search requests for a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.catalog import job
from platerank.operators.expand import cross_join_entries
from platerank.operators.sequence import number_rows
from platerank.sources.tables import read_table

# Maximum number of places the search service returns per request.
RESULT_CAP = 20


def plan_searches(areas: DataFrame, place_types: DataFrame) -> DataFrame:
    """Return one request per area and place type, numbered from 0 by area and then by type.

    Order matters downstream: a place takes its neighborhood from the first search that returns it.
    """
    numbered_areas = number_rows(areas, ["area_id"], "area_number")
    return cross_join_entries(
        numbered_areas, place_types.select("type_id", "included_type")
    ).selectExpr(
        "(area_number - 1) * entry_count + entry_index AS request_seq",
        "area_id",
        "type_id",
        "neighborhood",
        "included_type",
        "concat('food in ', neighborhood) AS text_query",
        f"{RESULT_CAP} AS max_result_count",
    )


@job
def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a run's searches: one per neighborhood and place type, numbered in search order."""
    return plan_searches(
        read_table(spark, data_dir, "search_areas"),
        read_table(spark, data_dir, "search_types"),
    )
