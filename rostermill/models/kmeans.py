"""Deterministic k-means for points in the unit square.

MLlib's k-means samples its initial centres per partition, so its result depends on the file
layout. Here, centres are initialized from the four quadrants around the mean, and any others by
farthest-point selection. Most iterations run on a bounded grid; only the last ones scan all points.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostermill.core.scratch import materialize

Point = tuple[float, float]

GRID_STEPS = 128

# Round centres so that floating-point summation order cannot shift a cluster boundary.
_DECIMALS = 9


def nearest_centre(x: Column, y: Column, centres: Sequence[Point]) -> Column:
    """Return the zero-based index of the nearest centre, breaking ties by lowest ``(x, y)``."""
    if not centres:
        return F.lit(None).cast("int")
    sorted_centres = sorted(centres)
    distances = _squared_distances(x, y, sorted_centres)
    indices = F.lit([centres.index(centre) for centre in sorted_centres])
    return indices[F.array_position(distances, F.array_min(distances)) - 1]


def fit_centres(
    df: DataFrame, x: str, y: str, k: int, tolerance: float = 0.005
) -> list[Point]:
    """Fit ``k`` centres, sorted by ascending mean x; fewer only if there are fewer distinct points.

    Each centre is within ``tolerance`` of the mean of the points assigned to it.
    """
    points = df.select(
        F.col(x).alias("x"), F.col(y).alias("y"), F.lit(1).alias("weight")
    )
    global_mean = points.select(
        *(F.round(F.avg(axis), _DECIMALS) for axis in "xy")
    ).first()
    if global_mean[0] is None:
        return []
    # Align the grid with the mean so that every cell lies in exactly one quadrant.
    cell = [
        F.floor((F.col(axis) - mean) * GRID_STEPS)
        for axis, mean in zip("xy", global_mean)
    ]
    grid = materialize(
        points.groupBy(cell[0].alias("column"), cell[1].alias("row")).agg(
            F.count("*").alias("weight"),
            *(_weighted_mean(axis).alias(axis) for axis in "xy")
        )
    )
    quadrants = grid.groupBy(F.col("column") >= 0, F.col("row") >= 0).agg(
        _weighted_mean("x"), _weighted_mean("y")
    )
    centres = sorted(quadrant[2:] for quadrant in quadrants.collect())[:k]
    return _run_lloyd(points, _run_lloyd(grid, centres, k, tolerance), k, tolerance)


def _weighted_mean(axis: str) -> Column:
    return F.round(F.sum(F.col("weight") * F.col(axis)) / F.sum("weight"), _DECIMALS)


def _squared_distances(x: Column, y: Column, centres: Sequence[Point]) -> Column:
    offsets = ((x - centre_x, y - centre_y) for centre_x, centre_y in centres)
    return F.array(*(dx * dx + dy * dy for dx, dy in offsets))


def _run_lloyd(
    points: DataFrame, centres: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Run Lloyd's algorithm. Each iteration is one aggregation that returns a row per cluster."""
    while True:
        cluster_id = nearest_centre(F.col("x"), F.col("y"), centres)
        clusters = (
            points.groupBy(cluster_id)
            .agg(_weighted_mean("x"), _weighted_mean("y"))
            .collect()
        )
        updates = sorted(((x, y), centres[cluster_id]) for cluster_id, x, y in clusters)
        centres = [mean for mean, _ in updates]
        extra_centres = (
            _find_farthest_point(points, centres) if len(centres) < k else []
        )
        if not extra_centres and all(
            math.dist(*update) <= tolerance for update in updates
        ):
            return [centre for _, centre in updates]
        centres += extra_centres


def _find_farthest_point(points: DataFrame, centres: Sequence[Point]) -> list[Point]:
    """Return the point farthest from its nearest centre, or ``[]`` if every point is a centre."""
    distance = F.sqrt(F.array_min(_squared_distances(F.col("x"), F.col("y"), centres)))
    candidates = points.filter(distance > 10.0**-_DECIMALS).orderBy(
        distance.desc(), "x", "y"
    )
    return [(point.x, point.y) for point in candidates.take(1)]
