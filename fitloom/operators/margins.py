"""Maximum-margin separation of two point sets by a line through a pivot, one problem per row.

The operators take the output of :func:`fitloom.sources.point_sets.parse_problems`. The three
margin operators need no shuffle and never enumerate a large problem's point pairs: each row is
reduced to two convex hulls and a few candidate normals, on which the margin is evaluated.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    array_union,
    atan2,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    cos,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    rint,
    sequence,
    sin,
    struct,
    transform,
    when,
)

from fitloom.functions import geometry
from fitloom.runtime.shipping import ship_package

NO_MARGIN = -1.0
# Strict separation requires a margin above this; points within it may count as on the line.
TOLERANCE = 1e-9
# Angle in radians by which the strict search rotates each candidate in both directions.
STRICT_ROTATION_ANGLE = 1e-7
# A point pair yields no candidate if both coordinates of its sum are within this of zero.
ZERO_SUM_TOLERANCE = 1e-10
DIRECTIONS_PER_TURN = 10_000_000
MIN_EXTENT = 1e-5

_HALF_TURN = DIRECTIONS_PER_TURN // 2
_POINTS_PER_TILE = 128
_DIRECTIONS_PER_BUCKET = 50_000


def _center_on_pivot(problems: DataFrame) -> DataFrame:
    """Translate each problem's points so that its pivot is at the origin."""

    def subtract_pivot(point: Column) -> Column:
        return struct(
            *[(point[axis] - col("pivot")[axis]).alias(axis) for axis in "xy"]
        )

    ship_package(problems.sparkSession)
    return problems.withColumns(
        {side: transform(side, subtract_pivot) for side in "ab"}
    )


def _unit(angle: Column) -> Column:
    return struct(cos(angle).alias("x"), sin(angle).alias("y"))


def _project_hulls(normal: Column) -> Column:
    def project(point: Column) -> Column:
        return point["x"] * normal["x"] + point["y"] * normal["y"]

    return struct(*[transform(f"hull_{side}", project).alias(side) for side in "ab"])


def _projection_extents(projections: Column) -> dict[str, Column]:
    return {
        f"{name}_{side}": agg_fn(projections[side])
        for side in "ab"
        for name, agg_fn in (("min", array_min), ("max", array_max))
    }


def _strict_margin(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    margin = greatest(least(-max_a, min_b), least(-max_b, min_a))
    return when(margin > TOLERANCE, margin)


def _tolerant_margin(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    a_below = (max_a <= TOLERANCE) & (min_b >= -TOLERANCE) & (max_a < min_b)
    b_below = (max_b < -TOLERANCE) & (min_a > TOLERANCE)
    margin = when(a_below, least(-max_a, min_b)).when(b_below, least(-max_b, min_a))
    return when(margin <= 0, 0.0).otherwise(margin)


def _compute_max_margins(
    problems: DataFrame,
    hulls_and_normals: Column,
    turns: Sequence[float],
    margin_fn: Callable[..., Column],
) -> DataFrame:
    def rotate_normal(angle: Column) -> Column:
        return array(*[_unit(angle + rotation) for rotation in turns])

    projections = transform(
        flatten(transform("normals", rotate_normal)), _project_hulls
    )
    max_margin = array_max(
        transform(projections, lambda x: margin_fn(**_projection_extents(x)))
    )
    well_formed = isnull("reason")
    return (
        _center_on_pivot(problems)
        .withColumn("reduced", hulls_and_normals)
        .select("*", "reduced.*")
        .select(
            "problem_id",
            well_formed.alias("well_formed"),
            (array_size("a") + array_size("b")).alias("n_points"),
            when(well_formed, coalesce(max_margin, lit(NO_MARGIN))).alias("margin"),
        )
    )


def exact_margins(problems: DataFrame) -> DataFrame:
    """Compute the maximum ``margin`` over all strictly separating lines, or -1 if none exists."""
    hulls_and_normals = geometry.hulls_and_max_margin_normal(col("a"), col("b"))
    return _compute_max_margins(problems, hulls_and_normals, [0.0], _strict_margin)


def strict_margins(problems: DataFrame) -> DataFrame:
    """Compute the maximum ``margin`` over strictly separating *candidate* lines, or -1 if none."""
    turns = (0.0, STRICT_ROTATION_ANGLE, -STRICT_ROTATION_ANGLE)
    hulls_and_normals = geometry.hulls_and_best_candidates(
        col("a"), col("b"), turns, ZERO_SUM_TOLERANCE
    )
    return _compute_max_margins(problems, hulls_and_normals, turns, _strict_margin)


def tolerant_margins(problems: DataFrame) -> DataFrame:
    """Like :func:`strict_margins`, but allow points on the line when A is on its negative side."""
    turns = (0.0, TOLERANCE, -TOLERANCE)
    zero_sum_tolerance = math.nextafter(TOLERANCE, 0)
    hulls_and_normals = geometry.hulls_and_best_candidates(
        col("a"), col("b"), turns, zero_sum_tolerance
    )
    return _compute_max_margins(problems, hulls_and_normals, turns, _tolerant_margin)


def _n_direction_buckets() -> Column:
    """Return the number of bounded-size buckets needed for a problem's candidate directions."""
    n_pairs = array_size("a").cast("long") * array_size("b")
    return ceil(least(n_pairs, lit(_HALF_TURN)) / _DIRECTIONS_PER_BUCKET).cast("int")


def _split_into_tiles(centered: DataFrame) -> DataFrame:
    """Split each problem's point pairs into bounded-size tiles and repartition by tile."""
    point_sets = [geometry.distinct_points(col(side)).alias(side) for side in "ab"]
    tiles = centered.select(
        "problem_id", _n_direction_buckets().alias("n_fans"), *point_sets
    )
    for side in "ab":
        starts = sequence(lit(1), array_size(side), lit(_POINTS_PER_TILE))
        tiles = tiles.withColumn(f"start_{side}", explode(starts))
        tiles = tiles.withColumn(
            side, F.slice(side, col(f"start_{side}"), _POINTS_PER_TILE)
        )
    n_partitions = int(centered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(n_partitions, "problem_id", "start_a", "start_b")


def _tile_axes() -> Column:
    """Return a tile's distinct candidate directions, treating opposite directions as duplicates."""

    def quantize_direction(y: Column, x: Column, tolerance: float) -> Column:
        direction = rint(atan2(y, x) / math.tau * DIRECTIONS_PER_TURN).try_cast("int")
        has_direction = greatest(F.abs(x), F.abs(y)) > tolerance
        return when(has_direction, pmod(direction, lit(_HALF_TURN)))

    def get_pair_directions(a: Column) -> Column:
        return transform(
            "b",
            lambda b: quantize_direction(
                -(a["x"] + b["x"]), a["y"] + b["y"], ZERO_SUM_TOLERANCE
            ),
        )

    point_directions = transform(
        concat("a", "b"), lambda point: quantize_direction(point["y"], point["x"], 0.0)
    )
    return array_compact(
        array_union(point_directions, flatten(transform("a", get_pair_directions)))
    )


def compute_candidate_extents(problems: DataFrame) -> DataFrame:
    """Compute each set's min and max projection per problem and distinct candidate ``direction``.

    Directions are in ten-millionths of a full turn. Extents below 1e-5 in magnitude are set to 0.
    """
    centered = _center_on_pivot(problems.where(isnull("reason")))
    candidates = _split_into_tiles(centered).withColumn(
        "direction", explode(_tile_axes())
    )
    bucket = (col("direction") % col("n_fans")).alias("fan")
    buckets = candidates.groupBy("problem_id", bucket).agg(
        collect_set("direction").alias("directions")
    )
    hulls = centered.select(
        "problem_id",
        _n_direction_buckets().alias("n_fans"),
        *[geometry.convex_hull(col(side)).alias(f"hull_{side}") for side in "ab"],
    ).withColumn("fan", explode(sequence(lit(0), col("n_fans") - 1)))
    axes = buckets.join(hulls.hint("merge"), ["problem_id", "fan"])
    axes = axes.withColumn("direction", explode("directions"))
    normals = axes.withColumn(
        "normal", _unit(col("direction") * math.tau / DIRECTIONS_PER_TURN)
    )
    projected = normals.withColumn("projections", _project_hulls(col("normal")))
    extent_cols = _projection_extents(col("projections"))
    extents = projected.withColumns(extent_cols)

    def build_extent_struct(direction: Column, values: Sequence[Column]) -> Column:
        thresholded = [
            when(F.abs(value) < MIN_EXTENT, 0.0).otherwise(value).alias(name)
            for name, value in zip(extent_cols, values)
        ]
        return struct(direction.alias("direction"), *thresholded)

    min_a, max_a, min_b, max_b = map(col, extent_cols)
    forward = build_extent_struct(col("direction"), [min_a, max_a, min_b, max_b])
    backward = build_extent_struct(
        col("direction") + _HALF_TURN, [-max_a, -min_a, -max_b, -min_b]
    )
    return extents.select("problem_id", inline(array(forward, backward)))
