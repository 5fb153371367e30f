"""Exact geospatial DBSCAN for finding dense clusters of businesses.

Coordinates are converted to 3D Cartesian points, so the poles and the antimeridian need no special
handling. Businesses at the same location are aggregated into one weighted *site*. Sites are indexed
in a hierarchical grid where each cube splits into 4 x 4 x 4 children. Cubes entirely within a
site's radius are counted in bulk, and only those crossing the radius boundary are refined. This
limits pairwise comparisons to cubes with few sites, even in very dense areas.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.operators.components import connected_components
from ratingflow.operators.joins import balanced_join, union_all
from ratingflow.workspace import materialize, shuffle_partition_count

EARTH_RADIUS_METRES = 6_371_000
LEAF_SITES = 64

# The unit of length is the side of a level-0 cube, set to twice the search radius. The diagonal of
# a level-1 cube (a cell) is then shorter than the radius, so all sites in a cell are neighbours.
_SCALED_RADIUS = 0.5
_MAX_LEVEL = 12
_AXES = ("x", "y", "z")


def density_clusters(
    businesses: DataFrame,
    radius_metres: float = 200.0,
    min_neighbours: int = 5,
    leaf_size: int = LEAF_SITES,
) -> DataFrame:
    """Return (business_id, neighbour_count, point_kind, cluster_id) for every business.

    A business with at least ``min_neighbours`` within the radius, including itself, is a 'core'
    point. Connected core points form a cluster, identified by its minimum core ID. A non-core
    business within the radius of a core point is a 'border' point and takes the lowest such
    cluster ID. All others, including those without valid coordinates, are 'noise'.
    """
    points = businesses.select(
        "business_id", _to_scaled_cartesian(radius_metres).alias("point")
    )
    sites = materialize(
        points.where(F.col("point").isNotNull())
        .groupBy("point")
        .agg(F.min("business_id").alias("site"), F.count("*").alias("weight"))
    )
    cell_counts = materialize(_count_neighbours_by_cell(sites, leaf_size))
    neighbour_counts = cell_counts.groupBy("site").agg(
        F.sum("weight").alias("neighbour_count")
    )
    site_stats = materialize(
        sites.join(neighbour_counts, "site").withColumns(
            {
                "cell": _cube_index(1),
                "is_core": F.col("neighbour_count") >= min_neighbours,
            }
        )
    )
    labelled = site_stats.join(
        _assign_cluster_ids(site_stats, cell_counts), "site", "left"
    )
    point_kind = F.when(F.col("is_core"), "core").when(
        F.col("cluster_id").isNotNull(), "border"
    )
    return balanced_join(points, labelled, "point").select(
        "business_id",
        F.coalesce("neighbour_count", F.lit(0)).alias("neighbour_count"),
        point_kind.otherwise("noise").alias("point_kind"),
        "cluster_id",
    )


def _count_neighbours_by_cell(sites: DataFrame, leaf_size: int) -> DataFrame:
    """Count the businesses within each site's radius by cell, returning (site, cell, weight)."""
    queries = sites.select(
        "site", "point", F.explode(_candidate_root_cubes()).alias("parent")
    )
    candidates, matches = sites, []
    intersects, is_covered = _box_radius_conditions()
    for level in range(1, _MAX_LEVEL + 1):
        candidates = candidates.withColumn("cube", _cube_index(level))
        cubes = _summarize_cubes(candidates, level, leaf_size)
        overlaps = materialize(
            balanced_join(queries, cubes, "parent", "inner")
            .where(intersects)
            .withColumn("is_covered", is_covered)
            .drop("parent", "low", "high")
        )
        partial_overlaps = overlaps.where(~F.col("is_covered")).drop("weight")
        points = candidates.select("cube", F.col("point").alias("other"), "weight")
        pairs = balanced_join(
            partial_overlaps.where(~F.col("is_crowded")), points, "cube", "inner"
        )
        matches += [
            overlaps.where("is_covered"),
            pairs.where(_is_other_within_radius()),
        ]

        queries = partial_overlaps.where("is_crowded").selectExpr(
            "site", "point", "cube AS parent"
        )
        if queries.isEmpty():
            break
        # Each query fans out at the next level, so repartition first to balance the tasks.
        queries = queries.repartition(
            shuffle_partition_count(sites.sparkSession), "site"
        )
        dense_cubes = cubes.where("is_crowded").select("cube")
        candidates = materialize(
            balanced_join(candidates, dense_cubes, "cube", "left_semi")
        )
    weights = union_all([df.select("site", "cell", "weight") for df in matches])
    return weights.groupBy("site", "cell").agg(F.sum("weight").alias("weight"))


def _summarize_cubes(sites: DataFrame, level: int, leaf_size: int) -> DataFrame:
    """Compute each non-empty cube's bounding box, total weight and whether to subdivide it."""
    return sites.groupBy(
        "cube", _cube_index(level - 1).alias("parent"), _cube_index(1).alias("cell")
    ).agg(
        F.struct(*(F.min(f"point.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in _AXES)).alias("high"),
        F.sum("weight").alias("weight"),
        ((F.count("*") > leaf_size) & F.lit(level < _MAX_LEVEL)).alias("is_crowded"),
    )


def _assign_cluster_ids(site_stats: DataFrame, cell_counts: DataFrame) -> DataFrame:
    """Return (site, cluster_id) for sites within the radius of a core point.

    Core points in a cell always share a cluster, so each cell is one graph node, identified by its
    minimum core ID. Distances only need rechecking in cells that contain a non-core site, and
    those cells hold fewer businesses than the core threshold.
    """
    cells = site_stats.groupBy("cell").agg(
        F.min(F.when(F.col("is_core"), F.col("site"))).alias("node"),
        F.bool_and("is_core").alias("only_cores"),
    )
    sites = materialize(balanced_join(site_stats, cells, "cell", "inner"))
    core_points = (
        sites.where("is_core")
        .select(
            "cell", "node", F.when(~F.col("only_cores"), F.col("point")).alias("other")
        )
        .distinct()
    )
    sources = sites.select(
        "site", "point", F.when(F.col("is_core"), F.col("node")).alias("home")
    )
    edges = materialize(
        balanced_join(cell_counts.join(sources, "site"), core_points, "cell", "inner")
        .where(F.col("other").isNull() | _is_other_within_radius())
        .select("site", "home", "node")
    )
    core_edges = edges.dropna(subset="home").select(
        "node", F.col("home").alias("other")
    )
    return (
        balanced_join(edges, connected_components(core_edges), "node")
        .groupBy("site")
        .agg(F.min(F.coalesce("component", "node")).alias("cluster_id"))
    )


def _to_scaled_cartesian(radius_metres: float) -> Column:
    """Convert valid coordinates to (x, y, z), scaling the radius's chord to ``_SCALED_RADIUS``."""
    if not 1 <= radius_metres <= math.pi * EARTH_RADIUS_METRES:
        raise ValueError(
            f"the radius must lie between a metre and half the globe: {radius_metres}"
        )
    scale = _SCALED_RADIUS / (2 * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES)))
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    point = F.struct(
        (scale * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (scale * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (scale * F.sin(latitude)).alias("z"),
    )
    return F.when(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180),
        point,
    )


def _cube_index(level: int) -> Column:
    return F.struct(
        *(F.floor(F.col("point")[axis] * 4**level).alias(axis) for axis in _AXES)
    )


def _candidate_root_cubes() -> Column:
    """Return the eight level-0 cubes (two per axis) that the point's search radius can overlap."""
    min_corner = [F.floor(F.col("point")[axis] - _SCALED_RADIUS) for axis in _AXES]
    cubes = (
        F.struct(
            *(
                (low + offset).alias(axis)
                for low, offset, axis in zip(min_corner, offsets, _AXES)
            )
        )
        for offsets in product((0, 1), repeat=len(_AXES))
    )
    return F.array(*cubes)


def _is_within_radius(deltas: list[Column]) -> Column:
    return sum(delta * delta for delta in deltas) <= _SCALED_RADIUS**2


def _is_other_within_radius() -> Column:
    return _is_within_radius(
        [F.col("point")[axis] - F.col("other")[axis] for axis in _AXES]
    )


def _box_radius_conditions() -> tuple[Column, Column]:
    """Return predicates for whether the radius intersects and fully covers the box (low, high)."""
    low_deltas = [F.col("low")[axis] - F.col("point")[axis] for axis in _AXES]
    high_deltas = [F.col("point")[axis] - F.col("high")[axis] for axis in _AXES]
    nearest = [F.greatest(a, b, F.lit(0.0)) for a, b in zip(low_deltas, high_deltas)]
    farthest = [F.least(a, b) for a, b in zip(low_deltas, high_deltas)]
    return _is_within_radius(nearest), _is_within_radius(farthest)
