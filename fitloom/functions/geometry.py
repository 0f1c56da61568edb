"""Convex hulls and candidate pruning for finding a separating line in near-linear time.

Point lists are ``array<struct<x, y>>`` with the pivot at the origin; inside UDFs, points are complex
numbers. A line through the origin is represented by the angle of its normal. The UDFs are
vectorized across all problems in a batch.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

POINTS_TYPE = "array<struct<x:double,y:double>>"

# Up to this many pairs, brute-force enumeration is faster than searching.
_MAX_BRUTE_FORCE_PAIRS = 1024
_PROBLEMS_PER_BATCH = 500
# Sets that overlap by more than this along every normal are treated as non-separable.
_OVERLAP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Lists:
    """Ragged array of ``count`` contiguous lists. ``owners`` holds each value's problem index."""

    values: np.ndarray
    owners: np.ndarray
    count: int

    @classmethod
    def of_points(cls, point_lists: pa.Array) -> "_Lists":
        x, y = (
            axis.to_numpy(zero_copy_only=False)
            for axis in pc.list_flatten(point_lists).flatten()
        )
        sizes = pc.list_value_length(point_lists).fill_null(0).to_numpy()
        return cls(
            x + 1j * y, np.repeat(np.arange(len(point_lists)), sizes), len(point_lists)
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(self.count + 1))

    def of(self, problem_idx: int) -> np.ndarray:
        return self.values[self.offsets[problem_idx] : self.offsets[problem_idx + 1]]

    def where(self, indexer: np.ndarray) -> "_Lists":
        return _Lists(self.values[indexer], self.owners[indexer], self.count)

    def times(self, factor: complex) -> "_Lists":
        return _Lists(self.values * factor, self.owners, self.count)

    def joined(self, *others: "_Lists") -> "_Lists":
        values = np.concatenate([part.values for part in (self, *others)])
        problem_ids = np.concatenate([part.owners for part in (self, *others)])
        return _Lists(values, problem_ids, self.count).where(
            np.argsort(problem_ids, kind="stable")
        )

    def distinct(self) -> "_Lists":
        """Deduplicate each list and sort it in ascending order."""
        sorted_lists = self.where(
            np.lexsort((self.values.imag, self.values.real, self.owners))
        )
        return sorted_lists.where(
            _run_starts(sorted_lists.values) | _run_starts(sorted_lists.owners)
        )

    def to_arrow(self) -> pa.Array:
        values = self.values
        if np.iscomplexobj(values):
            values = pa.StructArray.from_arrays(
                [values.real.copy(), values.imag.copy()], [*"xy"]
            )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


# Maps each problem's two point sets and its max-margin normal, if any, to candidate normals.
_Normals = Callable[[_Lists, _Lists, _Lists], _Lists]


def _filter_points(points: Column, filter_fn: Callable[[_Lists], _Lists]) -> Column:
    @arrow_udf(POINTS_TYPE)
    def filter_batch(point_lists: pa.Array) -> pa.Array:
        return filter_fn(_Lists.of_points(point_lists)).to_arrow()

    return filter_batch(points)


def distinct_points(points: Column) -> Column:
    """Deduplicate a point list. Avoids ``array_distinct``, which is quadratic on structs."""
    return _filter_points(points, _Lists.distinct)


def convex_hull(points: Column) -> Column:
    """Return the convex hull vertices, which attain every extreme projection of the points."""
    return _filter_points(points, _compute_hulls)


def hulls_and_max_margin_normal(a: Column, b: Column) -> Column:
    """Return ``hull_a``, ``hull_b`` and ``normals`` (the max-margin normal, empty on overlap)."""
    return _compute_hulls_and_normals(a, b, lambda a, b, optimal_angles: optimal_angles)


def hulls_and_best_candidates(
    a: Column, b: Column, turns: Sequence[float], zero_sum: float
) -> Column:
    """Return ``hull_a``, ``hull_b`` and pruned ``normals`` that include the best candidate.

    Candidates are the point directions and the perpendiculars of each pairwise sum a + b with a
    coordinate whose magnitude exceeds the ``zero_sum`` tolerance. The margin decreases
    monotonically as a line rotates away from the max-margin line, so only the nearest candidate on
    either side is kept for each of ``turns``, the angular offsets later added to the candidates.
    """
    return _compute_hulls_and_normals(
        a,
        b,
        partial(_select_candidate_angles, turns=np.array(turns), zero_sum=zero_sum),
    )


def _compute_hulls_and_normals(
    a: Column, b: Column, select_normals: _Normals
) -> Column:
    def reduce_problems(a: _Lists, b: _Lists) -> pa.Array:
        # A point at the pivot does not constrain the line's direction, but affects the margin.
        hull_a, hull_b = (
            _compute_hulls(points.where(points.values != 0)) for points in (a, b)
        )
        fields = {
            "hull_a": hull_a.joined(a.where(a.values == 0).distinct()),
            "hull_b": hull_b.joined(b.where(b.values == 0).distinct()),
            "normals": select_normals(
                a,
                b,
                _max_margin_angles(_compute_hulls(hull_a.times(-1).joined(hull_b))),
            ),
        }
        return pa.StructArray.from_arrays(
            [field.to_arrow() for field in fields.values()], list(fields)
        )

    @arrow_udf(
        f"struct<hull_a:{POINTS_TYPE},hull_b:{POINTS_TYPE},normals:array<double>>"
    )
    def reduce_batch(a_lists: pa.Array, b_lists: pa.Array) -> pa.Array:
        chunk_bounds = pairwise(
            [*range(0, len(a_lists), _PROBLEMS_PER_BATCH), len(a_lists)]
        )
        chunks = (
            (a_lists[start:end], b_lists[start:end]) for start, end in chunk_bounds
        )
        return pa.concat_arrays(
            [reduce_problems(*map(_Lists.of_points, chunk)) for chunk in chunks]
        )

    return reduce_batch(a, b)


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _argmin_per_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each run of equal ``groups``."""
    is_start = _run_starts(groups)
    values = np.where(np.isnan(values), np.inf, values)
    minima = np.minimum.reduceat(values, np.flatnonzero(is_start))
    min_idx = np.flatnonzero(values == minima[np.cumsum(is_start) - 1])
    return min_idx[_run_starts(groups[min_idx])]


def _compute_hulls(point_sets: _Lists) -> _Lists:
    """Return the convex hull vertices of each set in counter-clockwise order."""
    sorted_points = point_sets.distinct()
    lower = _compute_lower_hulls(sorted_points)
    upper = _compute_lower_hulls(sorted_points.where(slice(None, None, -1)))
    return lower.joined(upper.where(~_is_run_boundary(upper.owners)))


def _is_run_boundary(groups: np.ndarray) -> np.ndarray:
    return _run_starts(groups) | _run_starts(groups[::-1])[::-1]


def _compute_lower_hulls(sorted_points: _Lists) -> _Lists:
    """Compute lower hulls with Quickhull, repeatedly adding the farthest point below each edge."""
    points = sorted_points.values
    is_vertex = _is_run_boundary(sorted_points.owners)
    pending_idx = np.flatnonzero(~is_vertex)
    while len(pending_idx):
        vertex_idx = np.flatnonzero(is_vertex)
        edge_idx = np.searchsorted(vertex_idx, pending_idx)
        start = points[vertex_idx[edge_idx - 1]]
        end = points[vertex_idx[edge_idx]]
        cross = ((end - start).conj() * (points[pending_idx] - start)).imag
        pending_idx, edge_idx, cross = (
            values[cross < 0] for values in (pending_idx, edge_idx, cross)
        )
        is_vertex[pending_idx[_argmin_per_group(cross, edge_idx)]] = True
        pending_idx = pending_idx[~is_vertex[pending_idx]]
    return sorted_points.where(is_vertex)


def _max_margin_angles(hulls: _Lists) -> _Lists:
    """Return the angle of the max-margin normal for each separable problem.

    With A reflected through the origin, this normal points at the nearest point on the hull.
    """
    vertices, problem_ids = hulls.values, hulls.owners
    next_idx = np.arange(1, len(vertices) + 1)
    is_last = next_idx == hulls.offsets[problem_ids + 1]
    edges = vertices[np.where(is_last, hulls.offsets[problem_ids], next_idx)] - vertices
    edge_normals = _Lists(1j * edges, problem_ids, hulls.count).where(edges != 0)
    nearest_vertices = hulls.where(_argmin_per_group(np.abs(vertices), problem_ids))

    def project(points: np.ndarray, normals: np.ndarray) -> np.ndarray:
        return (points * (normals / np.abs(normals)).conj()).real

    projections = project(
        vertices, nearest_vertices.values[np.cumsum(_run_starts(problem_ids)) - 1]
    )
    min_projections = projections[_argmin_per_group(projections, problem_ids)]
    margins = _Lists(
        project(vertices[edges != 0], edge_normals.values),
        edge_normals.owners,
        hulls.count,
    )
    margins = margins.joined(
        _Lists(min_projections, nearest_vertices.owners, hulls.count)
    )
    best_idx = _argmin_per_group(-margins.values, margins.owners)
    best_normals = edge_normals.joined(nearest_vertices).where(
        best_idx[margins.values[best_idx] >= -_OVERLAP_TOLERANCE]
    )
    return _Lists(np.angle(best_normals.values), best_normals.owners, hulls.count)


def _select_candidate_angles(
    a: _Lists, b: _Lists, optimal_angles: _Lists, turns: np.ndarray, zero_sum: float
) -> _Lists:
    a, b = (
        points.where(np.isin(points.owners, optimal_angles.owners)) for points in (a, b)
    )
    sums = _Lists.joined(*_candidate_sums(a, b, optimal_angles, turns, 2 * zero_sum))
    sums = sums.where(
        np.maximum(np.abs(sums.values.real), np.abs(sums.values.imag)) > zero_sum
    )
    normals = a.joined(b, sums.times(1j), sums.times(-1j))
    # Adding 0 normalizes -0.0 to 0.0, so a point at the pivot has angle 0.
    angles = _Lists(np.angle(normals.values + 0), normals.owners, a.count)
    reference_angles = optimal_angles.values[optimal_angles.offsets[angles.owners]]
    nearest_idx = []
    for offset in (*-turns, *np.pi - turns):
        ccw_distance = (angles.values - (reference_angles + offset)) % (2 * np.pi)
        nearest_idx += [
            _argmin_per_group(distance, angles.owners)
            for distance in (ccw_distance, -ccw_distance)
        ]
    return angles.where(np.concatenate(nearest_idx)).distinct()


def _candidate_sums(
    a: _Lists, b: _Lists, optimal_angles: _Lists, turns: np.ndarray, tolerance: float
) -> Iterator[_Lists]:
    """Yield all pairwise sums a + b for small problems, then a pruned set for each large one."""
    b_sizes = np.diff(b.offsets)
    is_large = np.diff(a.offsets) * b_sizes > _MAX_BRUTE_FORCE_PAIRS
    pair_counts = np.where(is_large, 0, b_sizes)[a.owners]
    repeated_a = a.where(np.repeat(np.arange(len(a.values)), pair_counts))
    pair_offsets = np.repeat(pair_counts.cumsum() - pair_counts, pair_counts)
    b_idx = (
        b.offsets[repeated_a.owners] + np.arange(len(repeated_a.values)) - pair_offsets
    )
    yield _Lists(repeated_a.values + b.values[b_idx], repeated_a.owners, a.count)
    for problem_idx in np.flatnonzero(is_large):
        point_sets, target_angles = (
            a.of(problem_idx),
            b.of(problem_idx),
        ), optimal_angles.of(problem_idx) - turns
        sums = np.concatenate(
            [
                _near_perpendicular_sums(*point_sets, angle, tolerance)
                for angle in target_angles
            ]
        )
        yield _Lists(sums, np.full(len(sums), problem_idx), a.count)


def _near_perpendicular_sums(
    a: np.ndarray, b: np.ndarray, angle: float, tolerance: float
) -> np.ndarray:
    """Return O(n) sums a + b, including those closest to perpendicular to ``angle``.

    After rotating ``angle`` onto the x axis, these are the segments with the maximum and minimum
    slope between a reflected A point and a B point. For segments within ``tolerance`` of vertical,
    both the first and last A point in that x range are used, since one may give a zero sum.
    """
    rotation = np.exp(-1j * angle)
    a = a[np.argsort(-a * rotation)]
    b = b[np.argsort(b * rotation)]
    reflected_a = -a * rotation
    rotated_b = b * rotation
    first_idx = np.searchsorted(reflected_a.real, rotated_b.real - tolerance).clip(
        max=len(a) - 1
    )
    last_idx = (
        np.searchsorted(reflected_a.real, rotated_b.real + tolerance, side="right") - 1
    )
    sums = [a[first_idx] + b, a[last_idx] + b]
    for a_points, b_points in (
        (reflected_a, rotated_b),
        (reflected_a.conj(), rotated_b.conj()),
    ):
        a_idx, b_idx = _find_max_slope_segment(a_points, b_points, tolerance)
        sums.append(a[a_idx] + b[b_idx])
        b_idx, a_idx = _find_max_slope_segment(b_points, a_points, tolerance)
        sums.append(a[a_idx] + b[b_idx])
    return np.concatenate(sums)


def _find_max_slope_segment(
    starts: np.ndarray, ends: np.ndarray, min_dx: float
) -> tuple[list[int], list[int]]:
    """Return the start and end indices of the max-slope segment with ``dx > min_dx``, if any.

    Uses Dinkelbach's algorithm: pair each end with the start that has the lowest intercept at the
    current slope, then repeat with the best pair's slope. ``starts`` must be sorted by ascending x.
    """
    start_counts = np.searchsorted(starts.real, ends.real - min_dx)
    end_idx = np.flatnonzero(start_counts)
    best_pair, slope = ([], []), 0.0
    while len(end_idx):
        intercepts = starts.imag - slope * starts.real
        is_running_min = intercepts == np.minimum.accumulate(intercepts)
        start_idx = np.maximum.accumulate(is_running_min * np.arange(len(starts)))[
            start_counts[end_idx] - 1
        ]
        deltas = ends[end_idx] - starts[start_idx]
        slopes = deltas.imag / deltas.real
        best_idx = np.argmax(slopes)
        if best_pair[0] and not slopes[best_idx] > slope:
            break
        best_pair = ([start_idx[best_idx]], [end_idx[best_idx]])
        slope = slopes[best_idx]
    return best_pair
