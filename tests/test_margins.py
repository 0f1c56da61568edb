"""Test separating-line margins against a brute-force search over all candidates and points."""

import numpy as np
import pytest
from fitloom.sources.point_sets import ill_formed, parse_problems
from tests.support import assert_rows_equal


def format_body(a, b, pivot=(0, 0)):
    lines = [[len(a)], *a, [len(b)], *b, pivot]
    return "\n".join(" ".join(map(str, line)) for line in lines)


def parse_body(body):
    """Return both point sets as arrays of offsets from the pivot, or None if malformed."""
    try:
        lines, point_sets = iter(body.split("\n")), []
        for _ in "ab":
            point_sets.append(
                np.array([next(lines).split() for _ in range(int(next(lines)))], float)
            )
        point_sets.append(np.array([next(lines).split()], float))
    except (AttributeError, StopIteration, ValueError):
        return None
    if all(
        points.shape[1:] == (2,) and np.isfinite(points).all() for points in point_sets
    ):
        return point_sets[0] - point_sets[2], point_sets[1] - point_sets[2]
    return None


def compute_angles(vectors):
    return np.arctan2(vectors[:, 1], vectors[:, 0])


def compute_sum_normal_angles(a, b, zero_tolerance):
    sums = (a[:, None] + b).reshape(-1, 2)
    sum_angles = compute_angles(sums[np.abs(sums).max(axis=1) > zero_tolerance])
    return np.concatenate([sum_angles + np.pi / 2, sum_angles - np.pi / 2])


def compute_projection_bounds(a, b, angles, angle_offset=0.0):
    angles = np.add.outer(angles, sorted({-angle_offset, 0.0, angle_offset})).ravel()
    proj_a, proj_b = (
        points @ np.array([np.cos(angles), np.sin(angles)]) for points in (a, b)
    )
    return (
        proj_a.min(axis=0),
        proj_a.max(axis=0),
        proj_b.min(axis=0),
        proj_b.max(axis=0),
    )


def compute_max_strict_margin(a, b, angles, angle_offset=0.0):
    min_a, max_a, min_b, max_b = compute_projection_bounds(a, b, angles, angle_offset)
    max_margin = max(np.minimum(-max_a, min_b).max(), np.minimum(-max_b, min_a).max())
    return max_margin if max_margin > 1e-9 else -1.0


def strict(a, b):
    angles = np.concatenate(
        [compute_angles(a), compute_angles(b), compute_sum_normal_angles(a, b, 1e-10)]
    )
    return compute_max_strict_margin(a, b, angles, 1e-7)


def exact(a, b):
    points = np.concatenate([-a, b])
    return compute_max_strict_margin(
        a,
        b,
        np.concatenate(
            [compute_angles(points), compute_sum_normal_angles(points, -points, 0)]
        ),
    )


def tolerant(a, b):
    """Return the max margin excluding and including rounding-sensitive lines touching both sets."""
    angles = np.concatenate(
        [
            compute_angles(a),
            compute_angles(b),
            compute_sum_normal_angles(a, b, 0.999e-9),
        ]
    )
    min_a, max_a, min_b, max_b = compute_projection_bounds(a, b, angles, 1e-9)
    a_below = np.minimum(-max_a, min_b)
    b_below = np.minimum(-max_b, min_a)
    margins = np.where(
        a_below >= -1e-9, a_below.clip(0), np.where(b_below > 1e-9, b_below, -1)
    )
    touches_both = np.maximum(abs(max_a), abs(min_b)) < 1e-6
    return np.where(touches_both, -1, margins).max(), margins.max()


def generate_synthetic_bodies():
    rng = np.random.default_rng(5)
    for i in range(240):
        max_points = 50 if i % 4 == 0 else 5
        offset, scale = rng.normal(size=2) * 9, rng.choice([1, 3, 8], 2)
        a, b = (
            rng.normal(size=(max_points - rng.integers(4), 2)) * scale for _ in "ab"
        )
        a, b = (
            points.round(i % 3)
            for points in (a - offset, b + offset * rng.choice([1, 1.5, 4]))
        )
        if i % 5 == 0:
            b[: min(len(a), len(b)) // 2] = -a[: min(len(a), len(b)) // 2]
        if i % 7 == 0:
            (a if i % 2 else b)[0].fill(0)
        pivot = rng.integers(-9, 9, 2)
        yield format_body(a + pivot, b + pivot, pivot)
    vertical_points = [(-2, y) for y in range(-70, 70) if y]
    yield format_body(vertical_points, [(2, -y) for _, y in vertical_points])
    yield format_body(vertical_points, [(2.5, y / 3) for _, y in vertical_points])
    yield format_body([(-1, 0), (1, 0)], [(0, 2)])
    yield format_body([(0, 0)], [(0, 0)])


def test_malformed_bodies_are_rejected_with_reason(spark):
    # The malformed bodies are synthetic test data.
    reasons = {
        None: "no body",
        "0\n1\n1 1\n0 0": "bad count of A",
        "99999999999999999999\n1 1": "bad count of A",
        "2147483647\n1 1": "too few lines",
        "1\n1 1\n\n1\n2 2\n0 0": "bad count of B",
        "1\n1 1\n2147483647\n2 2\n0 0": "too few lines",
        "1\n1 1\n1\n2 2": "too few lines",
        "1\n1,5 1\n1\n2 2\n0 0": "bad point in A",
        "1\n1 1\n1\n1e999 2\n0 0": "bad point in B",
        "1\n1 1\n1\n2 2\n0 0 0": "bad pivot",
    }
    bodies = [*reasons, " 1\r\n\t+1.e0  -.5 \r\n1\n2 2\n0 0\nignored"]
    problems_df = spark.createDataFrame(
        list(enumerate(bodies)), "problem_id long, body string"
    )
    assert_rows_equal(
        ill_formed(parse_problems(problems_df)), enumerate(reasons.values())
    )
