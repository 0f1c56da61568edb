"""Exact grouped statistics.

Order statistics are computed from value counts and their cumulative sums, so no task ever holds
an entire group. ``weight`` names an optional column of frequency weights for pre-aggregated rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    covar_pop,
    floor,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fitloom.functions.numbers import (
    clip,
    finite_or_null,
    floor_to_multiple,
    is_finite,
    normal_two_sided_tail,
)
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import (
    OrderedGroups,
    WindowFrame,
    top_n_per_group,
    running_sum,
)
from fitloom.runtime.workspace import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Prevents rounding error from flagging a value exactly on a Tukey fence as an outlier.
FENCE_TOLERANCE = 1e-9
MIN_P_VALUE = 1e-300


def row_weight(weight: str | None) -> Column:
    """Return the frequency weight column, or a literal 1 if none is given."""
    return col(weight) if weight else lit(1)


def value_counts(
    frame: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of values in ``columns``."""
    return frame.groupBy(*columns).agg(F.sum(row_weight(weight)).alias("n"))


def with_proportion(counts: DataFrame) -> DataFrame:
    """Add a ``share`` column holding each row's ``n`` as a fraction of the total."""
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def top_values(frame: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most frequent values with their one-based rank ``place`` and count ``n``.

    Ties are broken by ascending value.
    """
    counts = value_counts(frame, [column]).withColumn("_order", -col("n"))
    top = top_n_per_group(counts, ["_order", column], limit, "place")
    return top.select((col("place") + 1).alias("place"), column, "n")


def histogram(
    frame: DataFrame, column: str, bin_width: float, **extra_aggs: Column
) -> DataFrame:
    """Return ``n`` and ``share`` per non-empty bin. Non-finite values go into a null bin."""
    bin_start = floor_to_multiple(finite_or_null(col(column)), bin_width).alias(
        "bin_start"
    )
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    bins = checkpoint(frame.groupBy(bin_start).agg(count("*").alias("n"), *aggregates))
    return with_proportion(bins).select("bin_start", "n", "share", *extra_aggs)


def means(
    frame: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return the ``mean`` of each group's non-null values."""
    frequency = row_weight(weight)
    mean = try_divide(F.sum(col(value).cast("double") * frequency), F.sum(frequency))
    return frame.where(col(value).isNotNull()).groupBy(*keys).agg(mean.alias("mean"))


def modes(
    frame: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return each group's non-null count ``n``, ``mode`` (lowest on ties) and ``mode_count``."""
    counts = value_counts(frame.where(col(value).isNotNull()), [*keys, value], weight)
    most_frequent = F.min(struct((-col("n")).alias("order"), col(value).alias("value")))
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        most_frequent["value"].alias("mode"),
        F.max("n").alias("mode_count"),
    )


def quantiles(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's non-null count ``n``, ``mean`` and one exact quantile per level.

    The quantile at level p is linearly interpolated at zero-based position ``p * (n - 1)``.
    """
    counts = value_counts(frame.where(col(value).isNotNull()), [*keys, value], weight)
    counts = counts.withColumnRenamed("n", "_n")
    value_col = col(value).cast("double")
    frequency = col("_n")
    offset = col("_before")
    cumulative = OrderedGroups.of(counts, keys, [value]).scan(
        _before=running_sum(frequency), _total=running_sum(frequency, WindowFrame.WHOLE)
    )

    def value_at(position: Column) -> Column:
        return F.max(
            when((offset <= position) & (position < offset + frequency), value_col)
        )

    def quantile(level: float) -> Column:
        position = level * (col("_total") - 1)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        fraction = F.max(position - floor(position))
        return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)

    return cumulative.rows.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        try_divide(F.sum(value_col * frequency), F.sum(frequency)).alias("mean"),
        *[quantile(level).alias(name) for name, level in levels.items()],
    )


def medians(
    frame: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return ``n``, ``mean`` and ``median`` per group, averaging the middle pair for even ``n``."""
    return quantiles(frame, keys, value, {"median": 0.5}, weight)


def box_statistics(frame: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the quartiles, whiskers and outlier count of each group's finite values."""
    value_col = col(value)
    counts = value_counts(frame.where(is_finite(value_col)), [*keys, value])
    counts = checkpoint(counts.withColumnRenamed("n", "_rows"))
    quartile_lookup = Lookup.store(
        quantiles(counts, keys, value, QUARTILES, "_rows"), keys
    )
    fence_margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1")) + FENCE_TOLERANCE
    is_inlier = value_col.between(col("q1") - fence_margin, col("q3") + fence_margin)
    return (
        quartile_lookup.attach(counts)
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, value_col)).alias("whisker_low"),
            F.max(when(is_inlier, value_col)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("_rows"))).alias("n_outliers"),
        )
    )


def correlation(frame: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Compute the Pearson correlation over the ``n`` rows where both columns are finite.

    The correlation is null if either column is constant.
    """
    pairs = frame.where(is_finite(col(x_col)) & is_finite(col(y_col)))
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    coefficient = clip(try_divide(covar_pop(x_col, y_col), stddev_product), -1.0, 1.0)
    return pairs.agg(count("*").alias("n"), coefficient.alias("correlation"))


def two_sample_counts(
    frame: DataFrame,
    keys: Sequence[str],
    value: Column,
    in_a: Column,
    weight: str | None = None,
) -> DataFrame:
    """Count the rows in samples ``a`` and ``b`` for each group and distinct ``value``.

    ``in_a`` is true for sample a and false for sample b; rows where it is null are excluded.
    """
    valid_df = frame.where(in_a.isNotNull() & value.isNotNull())
    return valid_df.groupBy(*keys, value.alias("value")).agg(
        F.sum(when(in_a, row_weight(weight)).otherwise(0)).alias("a"),
        F.sum(when(~in_a, row_weight(weight)).otherwise(0)).alias("b"),
    )


def rank_sums(
    counts: DataFrame, keys: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Compute the Mann-Whitney U statistic from the output of :func:`two_sample_counts`.

    ``u`` counts the pairs in which sample a has the higher value, with ties counted as 0.5.
    Also returns the sample sizes ``n_a`` and ``n_b``, the distinct value count ``n_values``, and
    the tie correction term ``ties``, the sum of t^3 - t over the value counts t.
    """
    a, b = col("a"), col("b")
    tie_count = (a + b).cast("double")
    cumulative = OrderedGroups.of(counts, keys, ["value"], max_group_size).scan(
        _lower=running_sum(b)
    )
    return cumulative.rows.groupBy(*keys).agg(
        zeroifnull(F.sum(a)).alias("n_a"),
        zeroifnull(F.sum(b)).alias("n_b"),
        zeroifnull(F.sum(a * (col("_lower") + b / 2))).alias("u"),
        count("*").alias("n_values"),
        F.sum(tie_count * tie_count * tie_count - tie_count).alias("ties"),
    )


def mann_whitney(
    frame: DataFrame,
    keys: Sequence[str],
    value: str,
    in_a: Column,
    weight: str | None = None,
) -> DataFrame:
    """Run the Mann-Whitney U test for each group.

    Returns the sample sizes, ``u``, the tie-corrected ``z`` and a two-sided ``p_value`` with
    continuity correction. ``z`` and ``p_value`` are null when a sample is empty or all values
    are equal.
    """
    rank_stats = rank_sums(
        two_sample_counts(frame, keys, col(value), in_a, weight), keys
    )
    n_pairs = col("n_a").cast("double") * col("n_b")
    n = (col("n_a") + col("n_b")).cast("double")
    variance = n_pairs / 12 * (n + 1 - try_divide(col("ties"), n * (n - 1)))
    stddev = when((n_pairs > 0) & (col("n_values") > 1), sqrt(variance))
    centered_u = col("u") - n_pairs / 2
    test_stats = rank_stats.withColumns(
        {
            "z": try_divide(centered_u, stddev),
            "_tail": normal_two_sided_tail(try_divide(F.abs(centered_u) - 0.5, stddev)),
        }
    )
    tail_prob = col("_tail")
    p_value = when(tail_prob < MIN_P_VALUE, 0.0).otherwise(clip(tail_prob, 0.0, 1.0))
    return test_stats.select(*keys, "n_a", "n_b", "u", "z", p_value.alias("p_value"))
