"""Text parser for point-set problems, each made up of two point sets, A and B, and a pivot.

A body contains, one item per line: a positive count, that many A points, another count, that many
B points and the pivot. A point is two finite numbers. Trailing lines are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    get,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from fitloom.functions.numbers import UNSIGNED_DECIMAL, is_finite
from fitloom.operators.layout import prevent_filter_pushdown
from fitloom.sources.folders import read_folders

_PADDING = r"[ \t\r]"
_COUNT_LINE = rf"\A{_PADDING}*+\+?([0-9]++){_PADDING}*+\z"
_COORDINATE = rf"([+-]?{UNSIGNED_DECIMAL})"
_POINT_LINE = rf"\A{_PADDING}*+{_COORDINATE}{_PADDING}++{_COORDINATE}{_PADDING}*+\z"


def read_problem_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read one problem per file in ``directory``, using the file name as ``problem_id``."""
    body = make_valid_utf8(col("content").cast("string"))
    return (
        read_folders(spark, directory).select("path", body).toDF("problem_id", "body")
    )


def _count(line: Column) -> Column:
    count = regexp_extract(line, _COUNT_LINE, 1).try_cast("int").cast("long")
    return when(count > 0, count)


def _parse_point(line: Column) -> Column:
    x, y = (
        regexp_extract(line, _POINT_LINE, group).try_cast("double") for group in (1, 2)
    )
    return struct(x.alias("x"), y.alias("y"))


def _is_valid_point(point: Column) -> Column:
    return is_finite(point["x"]) & is_finite(point["y"])


def parse_problems(problems: DataFrame) -> DataFrame:
    """Parse the ``body`` of each ``problem_id`` into point arrays ``a`` and ``b`` and a ``pivot``.

    A malformed body never raises; it yields nulls in those columns and an error in ``reason``.
    """
    lines = col("lines")
    n_a = col("n_a")
    n_b = col("n_b")

    def get_line(index: Column) -> Column:
        return get(lines, index.try_cast("int"))

    def parse_points(start: Column, count: Column) -> Column:
        is_complete = n_a + n_b + 2 < size(lines)
        return when(
            is_complete, transform(F.slice(lines, start + 1, count), _parse_point)
        )

    extracted = (
        problems.select("problem_id", split("body", "\n").alias("lines"))
        .withColumn("n_a", _count(get_line(lit(0))))
        .withColumn("n_b", _count(get_line(n_a + 1)))
        .withColumns(
            {
                "a": parse_points(lit(1), n_a),
                "b": parse_points(n_a + 2, n_b),
                "pivot": _parse_point(get_line(n_a + n_b + 2)),
            }
        )
    )
    reason = (
        when(lines.isNull(), "no body")
        .when(n_a.isNull(), "bad count of A")
        .when(n_a + 1 >= size(lines), "too few lines")
        .when(n_b.isNull(), "bad count of B")
        .when(col("a").isNull(), "too few lines")
        .when(~forall("a", _is_valid_point), "bad point in A")
        .when(~forall("b", _is_valid_point), "bad point in B")
        .when(~_is_valid_point(col("pivot")), "bad pivot")
    )
    validated_cols = [
        when(isnull("reason"), col(c)).alias(c) for c in ("a", "b", "pivot")
    ]
    parsed = extracted.withColumn("reason", reason).select(
        "problem_id", *validated_cols, "reason"
    )
    return prevent_filter_pushdown(parsed)


def ill_formed(parsed: DataFrame) -> DataFrame:
    """Return the ``problem_id`` and ``reason`` of each problem that failed to parse."""
    return parsed.where(col("reason").isNotNull()).select("problem_id", "reason")


def explode_points(parsed: DataFrame) -> DataFrame:
    """Return one row per point with its ``side``, ``point_no``, coordinates and pivot offset."""
    n_a, pos = col("n_a"), col("place")
    points = parsed.withColumn("n_a", size("a")).select(
        "problem_id",
        "pivot",
        "n_a",
        posexplode(concat("a", "b")).alias("place", "point"),
    )
    return points.select(
        "problem_id",
        when(pos < n_a, "A").otherwise("B").alias("side"),
        when(pos < n_a, pos).otherwise(pos - n_a).alias("point_no"),
        "point.x",
        "point.y",
        (col("point.x") - col("pivot.x")).alias("dx"),
        (col("point.y") - col("pivot.y")).alias("dy"),
    )
