"""Exact 2D k-nearest-neighbour search using joins on a multi-resolution grid.

Each distinct location first gets a search radius: any cell containing the location and enough points
gives an upper bound on its neighbour distances. The location is then joined to the points in nearby
cells of about that size. Dense regions use small cells and sparse regions use large ones, so each cell
is probed by a bounded number of locations and the cost is linear in the point count for any distribution.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.operators.keyed import lookup_join, top_per_key
from filinglens.scratch import materialize

# Cell sizes are powers of two. A single cell at the coarsest level spans coordinates from -512 to 512.
FINEST_LEVEL = -34
COARSEST_LEVEL = 10

_CELL_KEY = ("level", "cell_x", "cell_y")


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest neighbours of each point (`id`, `x`, `y`), ranked from 1 with ties broken by id."""
    points = materialize(points)
    # Among points with identical coordinates, only the first k + 1 can be selected as neighbours.
    eligible_points = materialize(
        top_per_key(points, ["x", "y"], ["id"], k + 1, "turn")
    )
    probes = materialize(
        _get_candidate_cells(_compute_search_radii(eligible_points, k + 1))
    )
    levels = [row.level for row in probes.select("level").distinct().collect()]
    neighbour_cells = _assign_grid_cells(eligible_points, levels).selectExpr(
        *_CELL_KEY, "id AS neighbour", "x AS other_x", "y AS other_y"
    )
    pairs_within_radius = (
        lookup_join(neighbour_cells, probes, _CELL_KEY, "inner")
        .selectExpr(
            "x",
            "y",
            "radius",
            "neighbour",
            "hypot(x - other_x, y - other_y) AS distance",
        )
        .filter("distance <= radius")
    )
    nearest_by_location = top_per_key(
        pairs_within_radius, ["x", "y"], ["distance", "neighbour"], k + 1, "turn"
    )
    candidates = lookup_join(points, nearest_by_location, ["x", "y"], "inner").filter(
        "neighbour != id"
    )
    ranked = top_per_key(candidates, ["id"], ["distance", "neighbour"], k, "rank")
    return ranked.select("id", "rank", "neighbour", "distance")


def _compute_search_radii(eligible_points: DataFrame, min_points: int) -> DataFrame:
    """Compute a radius per location that contains at least `min_points` points, or all points if there are fewer."""
    point_cells = _assign_grid_cells(
        eligible_points, list(range(FINEST_LEVEL, COARSEST_LEVEL + 1))
    )
    bounds_aggs = [
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in "xy"
    ]
    cells = point_cells.groupBy(*_CELL_KEY).agg(F.count("*").alias("n"), *bounds_aggs)
    bounding_boxes = cells.filter(f"n >= {min_points} OR level = {COARSEST_LEVEL}")
    farthest_corner_distance = (
        "hypot(greatest(x - min_x, max_x - x), greatest(y - min_y, max_y - y))"
    )
    return (
        lookup_join(
            point_cells.filter("turn = 1"), bounding_boxes, _CELL_KEY, "inner"
        ).groupBy("x", "y")
        # Pad the radius to allow for floating-point error.
        .agg(F.expr(f"min({farthest_corner_distance}) * (1 + 1e-9) AS radius"))
    )


def _get_candidate_cells(radii: DataFrame) -> DataFrame:
    """Return the cells (at most 3x3) overlapping each search radius, at the grid level matching that radius."""
    level_sql = (
        f"int(least(greatest(ceil(log2(radius)), {FINEST_LEVEL}), {COARSEST_LEVEL}))"
    )
    probes = radii.selectExpr("*", f"{level_sql} AS level")
    for axis in "xy":
        cell_range = f"sequence({_cell_index_sql(f'{axis} - radius')}, {_cell_index_sql(f'{axis} + radius')})"
        probes = probes.selectExpr("*", f"explode({cell_range}) AS cell_{axis}")
    return probes


def _assign_grid_cells(points: DataFrame, levels: list[int]) -> DataFrame:
    points_by_level = points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    )
    return points_by_level.selectExpr(
        "*", f"{_cell_index_sql('x')} AS cell_x", f"{_cell_index_sql('y')} AS cell_y"
    )


def _cell_index_sql(coordinate: str) -> str:
    return f"floor(({coordinate} + {2 ** (COARSEST_LEVEL - 1)}) / pow(2, level))"
