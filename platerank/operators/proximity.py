"""Exact great-circle radius searches that avoid all-pairs comparisons in dense areas.

Points are converted to Cartesian coordinates and bucketed into a grid of cubes twice the radius
wide, so each origin probes eight cubes. Targets in a sparse cube are checked individually. Dense
cubes are subdivided recursively: subcubes outside the radius are pruned, those fully inside use
precomputed aggregates, and only those on the boundary are searched further.

Callers should deduplicate positions (``lat``, ``lng``) first to avoid redundant work.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from platerank.functions.geo import chord_length_m, distance_m, to_cartesian
from platerank.operators.components import connected_components
from platerank.operators.ranking import top_per_group
from platerank.operators.skew import salted_join
from platerank.sources.scratch import materialize

POSITION = ("lat", "lng")

# A cube with more targets than this is subdivided rather than scanned.
MAX_CUBE_TARGETS = 128

# Each level quarters the edge length. From level 1, any two points in a cube are within the radius.
_SPLITS_PER_EDGE = 4

# Chord distances within this tolerance of the radius fall back to the great-circle formula.
_TOLERANCE_M = 1e-6

_PROBES_PER_TASK = 50_000
_AXES = "xyz"


def aggregate_within(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    measures: Mapping[str, str],
    max_cube_targets: int = MAX_CUBE_TARGETS,
) -> DataFrame:
    """Aggregate the targets within ``radius_m`` of each origin, dropping origins that have none.

    ``measures`` maps target columns, which must not exist in ``origins``, to 'sum', 'min' or 'max'.
    """
    search = _RadiusSearch(radius_m, max_cube_targets, measures)
    matches = search.run(origins, targets.select(*POSITION, *measures), list(measures))
    return matches.groupBy(*origins.columns).agg(*map(expr, search.totals()))


def nearest_within(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: float,
    k: int,
    max_cube_targets: int = MAX_CUBE_TARGETS,
) -> DataFrame:
    """Return up to ``k`` nearest targets within ``radius_m`` of each origin.

    ``nearest`` is an ascending array of ``(distance_m, target_id)`` structs. Targets must have a
    ``target_id``, which breaks ties, and may share a position.
    """
    candidates = materialize(
        top_per_group(targets, POSITION, "target_id", k).drop("rank")
    )
    matches = _RadiusSearch(radius_m, max_cube_targets, enough=k).run(
        origins.select(*POSITION), candidates, ["target_id", "target_lat", "target_lng"]
    )
    distances = matches.withColumn(
        "distance_m", distance_m("lat", "lng", "target_lat", "target_lng")
    )
    return (
        top_per_group(distances, POSITION, "distance_m, target_id", k)
        .groupBy(*POSITION)
        .agg(expr("sort_array(collect_list(struct(distance_m, target_id))) AS nearest"))
    )


def cluster_within(
    points: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    max_cube_targets: int = MAX_CUBE_TARGETS,
) -> DataFrame:
    """Add a ``cluster`` label to each point using single-linkage clustering.

    Points are linked if they are at most ``radius_m`` apart and have equal ``by`` columns. Graph
    nodes are small cubes rather than points, so the graph stays sparse even in dense areas.
    """
    search = _RadiusSearch(radius_m, max_cube_targets, {"b": "min"}, by=by)
    node_sql = (
        f"concat_ws('/', {', '.join([*search.indexes('', level=1), *by])}) AS node"
    )
    nodes = _with_cartesian_coords(points, "").selectExpr(*points.columns, node_sql)
    edges = search.run(
        nodes.selectExpr(*by, *POSITION, "node AS a"),
        nodes.selectExpr(*by, *POSITION, "node AS b"),
        ["b"],
    )
    components = connected_components(edges)
    labeled_df = salted_join(
        nodes, components, ["node"], spread_by="lat, lng", how="left"
    )
    return labeled_df.selectExpr(
        *points.columns, "coalesce(component, node) AS cluster"
    )


def _with_cartesian_coords(points: DataFrame, prefix: str) -> DataFrame:
    coords = to_cartesian(f"{prefix}lat", f"{prefix}lng")
    return points.withColumns(
        {f"{prefix}{axis}": value for axis, value in zip(_AXES, coords)}
    )


def _vector_norm_sql(component_template: str) -> str:
    """Return SQL for a vector's Euclidean norm, given SQL for its component along axis ``{0}``."""
    components = (component_template.format(axis) for axis in _AXES)
    return f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"


@dataclass(frozen=True)
class _RadiusSearch:
    """A radius search over a hierarchical grid.

    If ``enough`` is set, an origin's radius shrinks once that many targets are guaranteed in range.
    """

    radius_m: float
    max_cube_targets: int
    measures: Mapping[str, str] = field(default_factory=dict)
    enough: int | None = None
    by: Sequence[str] = ()

    def run(
        self, origins: DataFrame, targets: DataFrame, payload_cols: Sequence[str]
    ) -> DataFrame:
        """Join origins to the ``payload_cols`` of each target, or aggregated cube, in range."""
        targets = targets.withColumnsRenamed(
            {name: f"target_{name}" for name in POSITION}
        )
        targets = _with_cartesian_coords(targets, "target_").selectExpr(
            "*", f"{self._cube(0)} AS cube"
        )
        match_dfs = self._descend(self._first_probes(origins), targets, level=0)
        return reduce(
            DataFrame.union,
            (df.selectExpr(*origins.columns, *payload_cols) for df in match_dfs),
        )

    def totals(self) -> list[str]:
        """Return a SQL aggregate expression for each measure, aliased to the measure's name."""
        return [
            f"{agg_func}({name}) AS {name}" for name, agg_func in self.measures.items()
        ]

    def indexes(self, prefix: str, level: int) -> list[str]:
        """Return SQL for the three grid indexes of a point's cube at subdivision ``level``."""
        return [f"floor({prefix}{axis} / {self._edge_m(level)}D)" for axis in _AXES]

    def _descend(
        self, probes: DataFrame, targets: DataFrame, level: int
    ) -> Iterator[DataFrame]:
        """Yield the matches in this level's sparse cubes, then recurse into the dense cubes."""
        cube_sizes = targets.groupBy(*self._keys).count()
        dense_cubes = cube_sizes.filter(f"count > {self.max_cube_targets}").select(
            *self._keys
        )
        if self._edge_m(level) <= _TOLERANCE_M or dense_cubes.isEmpty():
            yield self._check_each(probes, targets)
            return
        dense_cubes = materialize(dense_cubes)
        yield self._check_each(probes, self._filter(targets, dense_cubes, "left_anti"))

        dense_targets = self._filter(targets, dense_cubes, "left_semi")
        dense_targets = materialize(
            dense_targets.selectExpr("*", f"{self._cube(level + 1)} AS part")
        )
        subcube_probes = materialize(self._visit_parts(probes, dense_targets))
        if self.measures:
            yield subcube_probes.filter("whole")
        boundary_probes = subcube_probes.filter("NOT whole").selectExpr(*probes.columns)
        if not boundary_probes.isEmpty():
            subcube_targets = dense_targets.drop("cube").withColumnRenamed(
                "part", "cube"
            )
            yield from self._descend(boundary_probes, subcube_targets, level + 1)

    @property
    def _keys(self) -> list[str]:
        return [*self.by, "cube"]

    def _edge_m(self, level: int) -> float:
        return 2 * (self.radius_m + _TOLERANCE_M) / _SPLITS_PER_EDGE**level

    def _cube(self, level: int) -> str:
        # Hash collisions only add false candidates, which the distance check filters out.
        return f"xxhash64({', '.join(self.indexes('target_', level))})"

    def _first_probes(self, origins: DataFrame) -> DataFrame:
        min_indexes = [f"floor({axis} / {self._edge_m(0)}D - 0.5)" for axis in _AXES]
        corners = product(*((index, f"{index} + 1") for index in min_indexes))
        cube_hashes = ", ".join(f"xxhash64({', '.join(corner)})" for corner in corners)
        return _with_cartesian_coords(origins, "").selectExpr(
            "*",
            f"{chord_length_m(self.radius_m)}D AS reach",
            f"explode(array({cube_hashes})) AS cube",
        )

    def _filter(self, targets: DataFrame, cubes: DataFrame, how: str) -> DataFrame:
        return salted_join(
            targets, cubes, self._keys, spread_by="target_lat, target_lng", how=how
        )

    def _meet(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        return salted_join(
            probes,
            candidates,
            self._keys,
            spread_by="lat, lng",
            rows_per_task=_PROBES_PER_TASK,
        )

    def _check_each(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        chord_sql = _vector_norm_sql("{0} - target_{0}")
        within_radius = (
            distance_m("lat", "lng", "target_lat", "target_lng") <= self.radius_m
        )
        return self._meet(probes, targets).filter(
            expr(f"{chord_sql} <= reach + {_TOLERANCE_M}")
            & (
                expr(f"{chord_sql} <= {chord_length_m(self.radius_m) - _TOLERANCE_M}D")
                | within_radius
            )
        )

    def _visit_parts(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Expand each probe to the subcubes of its cube whose bounding boxes are in range."""
        bounds = [
            f"{func}(target_{axis}) AS {func}_{axis}"
            for axis in _AXES
            for func in ("min", "max")
        ]
        subcubes = targets.groupBy(*self.by, "cube", "part").agg(
            *map(expr, ["count(*) AS size", *bounds, *self.totals()])
        )
        subcube_probes = self._meet(probes, subcubes).selectExpr(
            "*",
            _vector_norm_sql("greatest(min_{0} - {0}, {0} - max_{0}, 0)") + " AS near",
            _vector_norm_sql("greatest({0} - min_{0}, max_{0} - {0})") + " AS far",
        )
        if self.enough:
            knn_upper_bound = f"min(if(size >= {self.enough}, far, NULL)) OVER (PARTITION BY lat, lng)"
            subcube_probes = subcube_probes.withColumn(
                "reach", expr(f"least(reach, {knn_upper_bound})")
            )
        fully_contained = f"far <= reach - {_TOLERANCE_M}" if self.measures else "false"
        return (
            subcube_probes.filter(f"near <= reach + {_TOLERANCE_M}")
            .withColumn("cube", col("part"))
            .selectExpr(*probes.columns, *self.measures, f"{fully_contained} AS whole")
        )
