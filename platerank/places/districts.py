"""Food districts: areas with a high density of places, found by DBSCAN clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.catalog import job
from platerank.operators.proximity import POSITION, aggregate_within, cluster_within
from platerank.operators.skew import salted_join
from platerank.places.nearby import HAS_LOCATION_SQL
from platerank.sources.scratch import materialize
from platerank.sources.tables import read_table

DISTRICT_RADIUS_M = 150
MIN_CORE_PLACES = 5


def find_districts(
    places_df: DataFrame,
    radius_m: float = DISTRICT_RADIUS_M,
    min_places: int = MIN_CORE_PLACES,
) -> DataFrame:
    """Assign a DBSCAN role and district to each place that has coordinates.

    A 'core' place has at least ``min_places`` within the radius, including itself. A district is a
    connected component of core places, identified by their lowest id. A 'border' place is within
    the radius of a core place and takes the lowest such district id. All others are 'isolated'.
    """
    located_df = places_df.filter(HAS_LOCATION_SQL).select("place_id", *POSITION)
    points_df = materialize(
        located_df.groupBy(*POSITION).agg(
            expr("count(*) AS places"), expr("min(place_id) AS lowest_id")
        )
    )
    neighbors_df = points_df.withColumnRenamed("places", "close")
    density_df = materialize(
        aggregate_within(points_df, neighbors_df, radius_m, {"close": "sum"})
    )

    clustered_df = materialize(
        cluster_within(density_df.filter(f"close >= {min_places}"), radius_m)
    )
    district_ids_df = clustered_df.groupBy("cluster").agg(
        expr("min(lowest_id) AS district_id")
    )
    core_df = materialize(
        salted_join(clustered_df, district_ids_df, ["cluster"], spread_by="lowest_id")
    )
    border_candidates_df = density_df.filter(f"close < {min_places} AND close > places")
    border_df = aggregate_within(
        border_candidates_df, core_df, radius_m, {"district_id": "min"}
    )

    columns = (*POSITION, "places", "district_id")
    members_df = materialize(
        core_df.selectExpr(*columns, "'core' AS role").union(
            border_df.selectExpr(*columns, "'border'")
        )
    )
    sizes_df = members_df.groupBy("district_id").agg(
        expr("sum(places) AS district_size")
    )
    districts_df = salted_join(
        members_df, sizes_df, ["district_id"], spread_by="lat, lng"
    )
    return salted_join(
        located_df, districts_df, POSITION, spread_by="place_id", how="left"
    ).selectExpr(
        "place_id", "coalesce(role, 'isolated') AS role", "district_id", "district_size"
    )


@job
def food_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense food districts from coordinates, as an alternative to search labels."""
    return find_districts(read_table(spark, data_dir, "raw_restaurants"))
