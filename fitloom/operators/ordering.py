"""Ranks and running aggregates over groups of any size.

A window function processes each group in a single task, which fails on heavily skewed data.
This module range-partitions rows by the sort order instead. Windows run within each partition,
and partial aggregates from a group's other partitions are merged in through a broadcast carry
table of at most two rows per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from fitloom.runtime.workspace import checkpoint

# Groups known to have at most this many rows are sorted in a single task.
ROWS_PER_TASK = 1_000_000

_RANGE_COL = "_range"
_CARRY_COL = "_carry"
_CARRY_FOR_COL = "_carry_for"


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Build the window spec for this frame. Expanding frames keep aggregation linear-time."""
        direction = desc if self is WindowFrame.AFTER else asc
        end = Window.unboundedFollowing if self is WindowFrame.WHOLE else -1
        window_spec = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window_spec.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results can be merged across range partitions."""

    value: Column
    span: WindowFrame
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(
    value: Column, span: WindowFrame = WindowFrame.BEFORE
) -> RunningAggregate:
    """Sum ``value`` over the window frame, defaulting to 0 if it has no non-null values."""
    return RunningAggregate(
        value, span, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def running_count(span: WindowFrame = WindowFrame.BEFORE) -> RunningAggregate:
    """Count the rows in the window frame. With ``BEFORE``, this is the zero-based rank."""
    return running_sum(lit(1), span)


def running_min(
    value: Column, span: WindowFrame = WindowFrame.BEFORE
) -> RunningAggregate:
    """Compute the minimum non-null ``value`` in the window frame."""
    return RunningAggregate(value, span, F.min, least)


def running_max(
    value: Column, span: WindowFrame = WindowFrame.BEFORE
) -> RunningAggregate:
    """Compute the maximum non-null ``value`` in the window frame."""
    return RunningAggregate(value, span, F.max, greatest)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ready for running aggregates."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    crosses_ranges: bool
    is_stored: bool = True

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_group_size: int | None = None,
    ) -> "OrderedGroups":
        """Range-partition ``frame``. ``order_by`` must be unique within a group.

        Partition bounds are sampled, so the result is checkpointed to keep them stable across
        task retries. Repartitioning is skipped if ``keys`` are given and ``max_group_size`` is
        at most ``ROWS_PER_TASK``.
        """
        if keys and max_group_size is not None and max_group_size <= ROWS_PER_TASK:
            return cls(frame, tuple(keys), tuple(order_by), crosses_ranges=False)
        partitioned = frame.repartitionByRange(*keys, *order_by).withColumns(
            {_RANGE_COL: spark_partition_id(), "_table": lit(0)}
        )
        partitioned = checkpoint(partitioned)
        crosses_ranges = partitioned.rdd.getNumPartitions() > 1
        return cls(
            partitioned, tuple(keys) or ("_table",), tuple(order_by), crosses_ranges
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal helper columns."""
        return self.frame.drop(_RANGE_COL, "_table")

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a transformation that filters rows or adds columns between scans."""
        return replace(self, frame=transform(self.frame))

    def stored(self) -> "OrderedGroups":
        """Checkpoint pending scans to avoid recomputation when the next step reads the rows twice."""
        if self.is_stored:
            return self
        return replace(self, frame=checkpoint(self.frame), is_stored=True)

    def scan(self, **columns: RunningAggregate) -> "OrderedGroups":
        """Add one column per running aggregate."""
        if self.crosses_ranges:
            frame = self._with_carry(self.stored().frame, columns)
            keys = (_RANGE_COL, *self.keys)
            carry_cols = {name: col(_CARRY_COL)[name] for name in columns}
        else:
            frame = self.frame
            keys = self.keys
            carry_cols = dict.fromkeys(columns, lit(None))
        result_cols = {}
        for name, agg in columns.items():
            local_agg = agg.aggregate(agg.value).over(agg.span.window(keys, self.order))
            if agg.span is WindowFrame.WHOLE:
                result_cols[name] = agg.merge(
                    coalesce(carry_cols[name], local_agg), lit(None)
                )
            else:
                result_cols[name] = agg.merge(local_agg, carry_cols[name])
        return replace(
            self, frame=frame.withColumns(result_cols).drop(_CARRY_COL), is_stored=False
        )

    def _with_carry(
        self, frame: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        partial_aggs = frame.groupBy(_RANGE_COL, *self.keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
        )
        carry_cols = [
            agg.aggregate(col(name))
            .over(agg.span.window(self.keys, [_RANGE_COL]))
            .alias(name)
            for name, agg in columns.items()
        ]
        join_key = struct(_RANGE_COL, *self.keys)
        carry = partial_aggs.select(
            join_key.alias(_CARRY_FOR_COL),
            struct(*carry_cols).alias(_CARRY_COL),
            count("*")
            .over(WindowFrame.WHOLE.window(self.keys, [_RANGE_COL]))
            .alias("_ranges"),
        )
        # Only the first and last group of a partition can span multiple partitions, so the
        # broadcast size is bounded by the partition count, regardless of the number of groups.
        boundary_carry = carry.where(col("_ranges") > 1).drop("_ranges")
        joined = frame.join(
            broadcast(boundary_carry), join_key == col(_CARRY_FOR_COL), "left"
        )
        return joined.drop(_CARRY_FOR_COL)


def with_rank(
    frame: DataFrame, order_by: Sequence[str], rank_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive zero-based rank within each group, sorted by ``order_by``."""
    return (
        OrderedGroups.of(frame, keys, order_by).scan(**{rank_col: running_count()}).rows
    )


def top_n_per_group(
    frame: DataFrame,
    order_by: Sequence[str],
    n: int,
    rank_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows per group, sorted by ``order_by``, with their zero-based rank."""
    if not keys:
        top_rows = frame.orderBy(*order_by).limit(n)
        entries = sort_array(collect_list(struct(*order_by, struct("*").alias("_row"))))
        collected = top_rows.agg(entries["_row"].alias("_rows"))
        return collected.select(posexplode("_rows").alias(rank_col, "_row")).select(
            "_row.*", rank_col
        )
    # Up to this threshold, Spark applies the per-group limit in each task before the shuffle.
    group_limit_threshold = frame.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(group_limit_threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        top_rows = frame.withColumn(rank_col, row_number).where(col(rank_col) <= n)
        return top_rows.withColumn(rank_col, col(rank_col) - 1)
    top_rows = with_rank(frame, order_by, rank_col, keys).where(col(rank_col) < n)
    return top_rows.withColumn(rank_col, col(rank_col).cast("int"))
