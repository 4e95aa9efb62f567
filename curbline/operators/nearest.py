"""Exact geospatial k-nearest-neighbour search.

Sites are indexed in a 3D grid with cells twice as wide as the search radius, so each point probes
at most eight cells. Candidates per cell are capped to avoid a Cartesian product in dense areas.
Overflow sites are reindexed in a finer grid, where a point probes only the cells that could
improve its current results. Uniformly distributed sites need a single pass.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from curbline.functions import geo
from curbline.operators.frames import union_all
from curbline.operators.lookup import LookupTable, lookup
from curbline.operators.ranking import asc_nulls_last_order, top_k_per_key
from curbline.storage.workspace import materialize

SITES_PER_CUBE = 128

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 4
_MIN_CELL_SIZE_M = 1e-6
_FLOAT_TOLERANCE_M = 1e-7


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, site_id: str, radius_m: float, k: int = 1
) -> DataFrame:
    """Find the ``k`` nearest sites within ``radius_m`` for each of the distinct ``points``.

    Both inputs need ``latitude`` and ``longitude``, and ``site_id`` must be unique. Returns the
    point's columns plus a 1-based rank (``position``), ``site_id`` and ``distance_m``. Points with
    no site in range are omitted. Sites are ranked by distance rounded to the centimetre, with
    ties broken by the lowest id.
    """
    query_points = points.select(
        struct("*").alias("point"), _cartesian_position().alias("at")
    )
    probes = _build_initial_probes(query_points, radius_m)
    # Among sites with identical coordinates, only the k lowest ids can appear in the result.
    site_coords = sites.select(
        col(site_id).alias("site"), _cartesian_position().alias("site_at")
    )
    remaining = top_k_per_key(
        site_coords, ["site_at"], asc_nulls_last_order("site"), k
    ).drop("position")

    cell_size, prev_matches = 2.0 * radius_m, []
    while True:
        remaining = materialize(
            remaining.withColumn("cube", _grid_cell("site_at", cell_size))
        )
        cells = LookupTable.measured(_top_sites_per_cell(remaining), "cube")
        cell_matches = lookup(probes, cells, how="inner")
        candidates = union_all(
            [*prev_matches, _filter_sites_within_radius(cell_matches, radius_m)]
        )
        nearest = top_k_per_key(candidates, ["point"], asc_nulls_last_order("score"), k)
        if cells.rows.filter("has_more").isEmpty():
            break

        nearest = materialize(nearest)
        prev_matches = [nearest.drop("position")]
        cell_size = max(cell_size / _SPLIT_FACTOR, _MIN_CELL_SIZE_M)
        remaining = remaining.join(cells.rows.select(inline("shown")), "site", "anti")
        kth_scores = nearest.filter(col("position") == k).select("point", "score")
        probes = materialize(
            _refine_probes(cell_matches, remaining, kth_scores, cell_size, radius_m)
        )

    distance = geo.distance_m(col("point"), col("site_at")).alias("distance_m")
    return nearest.select(
        "point.*", "position", col("score.site").alias(site_id), distance
    )


def _vector(components: Sequence[Column]) -> Column:
    return struct(
        *(value.alias(axis) for axis, value in zip(_AXES, components, strict=True))
    )


def _norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(value * value for value in components))


def _cartesian_position() -> Column:
    position = _vector(geo.to_cartesian("latitude", "longitude"))
    for name in ("latitude", "longitude"):
        position = position.withField(name, col(name))
    return position


def _grid_cell(position: str, cell_size: float, offset: float = 0.0) -> Column:
    return _vector(
        [floor((col(position)[axis] + offset) / cell_size) for axis in _AXES]
    )


def _distance_sort_key(distance_m: Column, site_id: str) -> Column:
    return struct(floor(distance_m * 100 + 0.5).alias("cm"), col(site_id).alias("site"))


def _build_initial_probes(points: DataFrame, radius_m: float) -> DataFrame:
    """Pair each point with the eight grid cells that cover its search radius."""
    offsets = [
        _vector(list(map(lit, step))) for step in itertools.product((0, 1), repeat=3)
    ]
    base_cells = points.withColumn(
        "lowest", _grid_cell("at", 2.0 * radius_m, -radius_m)
    )
    cell = _vector([col("lowest")[axis] + col("corner")[axis] for axis in _AXES])
    probes = base_cells.withColumn("corner", explode(array(*offsets)))
    return probes.select("point", "at", cell.alias("cube"))


def _top_sites_per_cell(sites: DataFrame) -> DataFrame:
    """Collect each cell's lowest-id sites into ``shown`` and flag overflow with ``has_more``."""
    ranked_df = top_k_per_key(
        sites, ["cube"], asc_nulls_last_order("site"), SITES_PER_CUBE + 1
    )
    is_within_limit = col("position") <= SITES_PER_CUBE
    return ranked_df.groupBy("cube").agg(
        collect_list(when(is_within_limit, struct("site", "site_at"))).alias("shown"),
        bool_or(~is_within_limit).alias("has_more"),
    )


def _filter_sites_within_radius(cell_matches: DataFrame, radius_m: float) -> DataFrame:
    chord = _norm([col("at")[axis] - col("site_at")[axis] for axis in _AXES])
    return (
        cell_matches.select("point", "at", inline("shown"))
        .filter(chord <= radius_m)
        .withColumn("distance_m", geo.chord_to_arc_length(chord))
        .filter(col("distance_m") <= radius_m)
        .select(
            "point",
            "site_at",
            _distance_sort_key(col("distance_m"), "site").alias("score"),
        )
    )


def _refine_probes(
    cell_matches: DataFrame,
    remaining: DataFrame,
    kth_scores: DataFrame,
    cell_size: float,
    radius_m: float,
) -> DataFrame:
    """Pair each point with the subcells whose sites could improve on its k-th best score."""
    subcells = remaining.groupBy(
        "cube", _grid_cell("site_at", cell_size).alias("part")
    ).agg(
        _vector([F.min(col("site_at")[axis]) for axis in _AXES]).alias("low"),
        _vector([F.max(col("site_at")[axis]) for axis in _AXES]).alias("high"),
        F.min("site").alias("least_site"),
    )
    point = col("at")
    low = col("low")
    high = col("high")
    axis_distances = [
        greatest(low[axis] - point[axis], point[axis] - high[axis], lit(0.0))
        for axis in _AXES
    ]
    lower_bound_m = geo.chord_to_arc_length(_norm(axis_distances)) - _FLOAT_TOLERANCE_M
    can_improve = coalesce(
        _distance_sort_key(lower_bound_m, "least_site") < col("score"), lit(True)
    )

    overflow_probes = cell_matches.filter("has_more").select("point", "at", "cube")
    overflow_probes = overflow_probes.join(kth_scores, "point", "left")
    return (
        lookup(overflow_probes, LookupTable.measured(subcells, "cube"), how="inner")
        .filter((lower_bound_m <= radius_m) & can_improve)
        .select("point", "at", col("part").alias("cube"))
    )
