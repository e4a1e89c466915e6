"""Test radius searches against brute force in dense areas, at the antimeridian and near a pole."""

import random
from itertools import combinations

import pytest

from platerank.operators.proximity import (
    aggregate_within,
    cluster_within,
    nearest_within,
)
from tests.support import (
    make_df,
    group_by_label,
    brute_force_components,
    haversine_distance_m,
    collect_sorted_rows,
)

RADIUS_M = 150


def generate_points():
    rng = random.Random(5)
    cluster_specs = [
        (0, 0, 0.002, 120),
        (0.0005, 0, 0.00002, 40),
        (-33, 180, 0.003, 60),
    ]
    points = [
        (rng.gauss(lat, stddev), (rng.gauss(lng, stddev) + 180) % 360 - 180)
        for lat, lng, stddev, count in cluster_specs
        for _ in range(count)
    ]
    polar_points = [
        (90 - rng.random() * 0.004, rng.uniform(-180, 180)) for _ in range(30)
    ]
    return [*points, *polar_points, (45.0, 45.0)]


POINTS = generate_points()

# The low limit forces the search to subdivide its grid cubes; the high one checks every target.
parametrize_max_cube_targets = pytest.mark.parametrize("max_cube_targets", [20, 1000])


@pytest.fixture
def sites(spark):
    schema = {
        "lat": "double",
        "lng": "double",
        "target_id": "bigint",
        "brand": "string",
    }
    return make_df(
        spark, schema, [(*point, i, "ab"[i % 2]) for i, point in enumerate(POINTS)]
    )


def find_points_within_radius(origin):
    distances = sorted(
        (haversine_distance_m(origin, point), i) for i, point in enumerate(POINTS)
    )
    return [i for distance, i in distances if distance <= RADIUS_M]


@parametrize_max_cube_targets
def test_aggregates_include_exactly_the_targets_within_radius(sites, max_cube_targets):
    targets_df = sites.selectExpr(
        "lat", "lng", "target_id AS total", "target_id AS lowest"
    )
    aggregations = {"total": "sum", "lowest": "min"}
    origins_df = sites.select("lat", "lng")
    result_df = aggregate_within(
        origins_df, targets_df, RADIUS_M, aggregations, max_cube_targets
    )
    assert set(collect_sorted_rows(result_df)) == {
        (*p, sum(find_points_within_radius(p)), min(find_points_within_radius(p)))
        for p in POINTS
    }


@parametrize_max_cube_targets
def test_nearest_targets_are_ordered_by_distance(sites, max_cube_targets):
    result_df = nearest_within(sites, sites, RADIUS_M, 4, max_cube_targets)
    nearest_by_origin = {
        row[:2]: row[2]
        for row in collect_sorted_rows(result_df, "lat", "lng", "nearest.target_id")
    }
    assert nearest_by_origin == {
        point: find_points_within_radius(point)[:4] for point in POINTS
    }


def test_colocated_targets_are_ordered_by_id(spark):
    schema = {"lat": "double", "lng": "double", "target_id": "int"}
    targets_df = make_df(
        spark, schema, [(0.0, -0.0 if i % 2 else 0.0, 500 - i) for i in range(500)]
    )
    result = nearest_within(targets_df.limit(1), targets_df, RADIUS_M, 3).first()
    assert result.nearest == [(0, 1), (0, 2), (0, 3)]


@parametrize_max_cube_targets
def test_clusters_match_connected_components_within_radius(sites, max_cube_targets):
    clusters_df = cluster_within(sites, RADIUS_M, ["brand"], max_cube_targets)
    ids = range(len(POINTS))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if a % 2 == b % 2 and haversine_distance_m(POINTS[a], POINTS[b]) <= RADIUS_M
    ]
    assert group_by_label(
        collect_sorted_rows(clusters_df, "target_id", "cluster")
    ) == brute_force_components(ids, edges)
