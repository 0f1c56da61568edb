"""Reproducible splits, shuffles and batches.

Randomness is derived from a hash of the seed and the row ID, so results are independent of
input order and partitioning, and deterministic across task retries.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    map_from_arrays,
    md5,
    shiftrightunsigned,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from fitloom.functions.columns import named
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import (
    OrderedGroups,
    WindowFrame,
    running_count,
    running_sum,
    with_rank,
)
from fitloom.runtime.workspace import checkpoint

SEED = 42
SPLIT = "split"
TRAIN = "train"
VALIDATION = "val"
TEST = "test"

# Splits with up to this many classes avoid shuffling the rows; larger ones fall back to ranking.
FEW_CLASSES = 128

_KEY_DIGITS = 32
_INITIAL_PREFIX_LENGTH = 2
_DIGITS_PER_PASS = 3


def shuffle_key(row_id: Column, *seeds: Column) -> Column:
    """Return the hex MD5 of ``<seed>:<id>``, a sort key that gives a pseudo-random permutation."""
    return md5(concat_ws(":", *[part.cast("string") for part in (*seeds, row_id)]))


def holdout_size(n_rows: int, fraction: float) -> int:
    """Return ``ceil(fraction * n_rows)``, treating ``fraction`` as an exact decimal."""
    return math.ceil(Fraction(str(fraction)) * n_rows)


def allocate_holdout(sizes: Sequence[int], fraction: float) -> list[int]:
    """Allocate holdout rows to classes by largest remainder; ties go to the earlier class."""
    n_rows = sum(sizes)
    n_holdout = holdout_size(n_rows, fraction)
    allocations = [divmod(size * n_holdout, n_rows or 1) for size in sizes]
    quotas = [quotient for quotient, _ in allocations]
    by_remainder = sorted(range(len(sizes)), key=lambda index: -allocations[index][1])
    for index in by_remainder[: n_holdout - sum(quotas)]:
        quotas[index] += 1
    return quotas


def stratified_split(
    frame: DataFrame,
    label: str,
    row_id: str,
    holdouts: Mapping[str, float],
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column with exact-size holdouts that preserve class proportions.

    Each holdout in turn takes ``ceil(fraction * n)`` of the ``n`` unassigned rows, selecting the
    lowest shuffle keys in each class. Remaining rows are ``train``. Row IDs must be unique.
    """
    if not all(0 <= fraction <= 1 for fraction in holdouts.values()):
        raise ValueError(
            f"Hold-out fractions must lie between 0 and 1: {dict(holdouts)}"
        )
    keyed = frame.withColumns(
        {"_class": xxhash64(label), "_key": shuffle_key(col(row_id), lit(seed))}
    )
    prefix = substring("_key", 1, _INITIAL_PREFIX_LENGTH).alias("_prefix")
    counts = keyed.groupBy(label, "_class", prefix).agg(F.count("*").alias("_rows"))
    limited_counts = counts.orderBy(label).limit(
        FEW_CLASSES * 16**_INITIAL_PREFIX_LENGTH + 1
    )
    histograms = _group_histograms_by_class(limited_counts.drop(label).collect())
    if len(histograms) <= FEW_CLASSES:
        conditions = _holdout_conditions_by_cutoff(
            keyed, histograms, list(holdouts.values())
        )
    else:
        keyed, conditions = _holdout_conditions_by_rank(
            keyed, label, list(holdouts.values())
        )
    holdout_cases = [
        when(condition, name) for name, condition in zip(holdouts, conditions)
    ]
    split = coalesce(*holdout_cases, lit(TRAIN))
    return keyed.withColumn(SPLIT, split).drop("_class", "_key", "_rank", "_quotas")


@dataclass
class _CutoffSearch:
    """Radix selection state: a class's ``rank``-th lowest of the ``rows`` keys with ``prefix``."""

    holdout: int
    class_hash: int
    rank: int
    rows: int
    prefix: str = ""

    @property
    def is_found(self) -> bool:
        return self.rank == self.rows or len(self.prefix) == _KEY_DIGITS

    def narrow(self, histogram: Mapping[str, int]) -> None:
        for prefix in sorted(
            candidate for candidate in histogram if candidate.startswith(self.prefix)
        ):
            if self.rank <= histogram[prefix]:
                self.prefix, self.rows = prefix, histogram[prefix]
                return
            self.rank -= histogram[prefix]
        raise RuntimeError("The rows to split changed between two passes over them")


def _group_histograms_by_class(
    prefix_counts: Sequence[tuple[int, str, int]],
) -> dict[int, dict[str, int]]:
    histograms: dict[int, dict[str, int]] = defaultdict(dict)
    for class_hash, prefix, count in prefix_counts:
        histograms[class_hash][prefix] = count
    return histograms


def _holdout_conditions_by_cutoff(
    keyed: DataFrame, histograms: dict[int, dict[str, int]], fractions: Sequence[float]
) -> list[Column]:
    """Build holdout conditions from per-class cutoff keys, radix-selected on bounded histograms."""
    sizes = [sum(histogram.values()) for histogram in histograms.values()]
    assigned_counts = [0] * len(sizes)
    cutoffs = []
    for holdout, fraction in enumerate(fractions):
        quotas = allocate_holdout(
            [size - assigned for size, assigned in zip(sizes, assigned_counts)],
            fraction,
        )
        assigned_counts = [
            assigned + quota for assigned, quota in zip(assigned_counts, quotas)
        ]
        cutoffs += [
            _CutoffSearch(holdout, *stats)
            for stats in zip(histograms, assigned_counts, sizes)
            if stats[1]
        ]

    pending = cutoffs
    while pending:
        for cutoff in pending:
            cutoff.narrow(histograms[cutoff.class_hash])
        pending = [cutoff for cutoff in pending if not cutoff.is_found]
        if pending:
            histograms = _refine_histograms(keyed, pending)

    def get_cutoff_key(holdout: int) -> Column:
        holdout_cutoffs = [cutoff for cutoff in cutoffs if cutoff.holdout == holdout]
        class_hashes = lit([cutoff.class_hash for cutoff in holdout_cutoffs]).cast(
            "array<bigint>"
        )
        cutoff_keys = lit(
            [cutoff.prefix.ljust(_KEY_DIGITS, "f") for cutoff in holdout_cutoffs]
        )
        return try_element_at(map_from_arrays(class_hashes, cutoff_keys), col("_class"))

    return [col("_key") <= get_cutoff_key(holdout) for holdout in range(len(fractions))]


def _refine_histograms(
    keyed: DataFrame, cutoffs: Sequence[_CutoffSearch]
) -> dict[int, dict[str, int]]:
    prefix_length = len(cutoffs[0].prefix)
    is_last_pass = max(cutoff.rows for cutoff in cutoffs) <= 16**_DIGITS_PER_PASS
    next_length = _KEY_DIGITS if is_last_pass else prefix_length + _DIGITS_PER_PASS
    bucket = concat_ws(
        ":", col("_class").cast("string"), substring("_key", 1, prefix_length)
    )
    candidates = keyed.where(
        bucket.isin([f"{c.class_hash}:{c.prefix}" for c in cutoffs])
    )
    return _group_histograms_by_class(
        candidates.groupBy("_class", substring("_key", 1, next_length))
        .count()
        .collect()
    )


def _holdout_conditions_by_rank(
    keyed: DataFrame, label: str, fractions: Sequence[float]
) -> tuple[DataFrame, list[Column]]:
    """Build holdout conditions for any number of classes, keeping quotas and ranks in DataFrames.

    Produces the same split as :func:`_holdout_conditions_by_cutoff`.
    """
    class_counts = keyed.groupBy(label).agg(F.count("*").alias("_rows"))
    initial_cols = {"_taken": lit(0), "_quotas": array().cast("array<bigint>")}
    class_counts = checkpoint(class_counts.withColumns(initial_cols))
    n_unassigned = class_counts.agg(F.sum("_rows")).first()[0]
    for fraction in fractions:
        n_holdout = holdout_size(n_unassigned, fraction)
        divisor = n_unassigned or 1
        numerator_sql = f"CAST(_rows - _taken AS DECIMAL(38, 0)) * {n_holdout}"
        allocations = class_counts.selectExpr(
            "*",
            f"{numerator_sql} DIV {divisor} AS _whole",
            f"-({numerator_sql} % {divisor}) AS _order",
        )
        ranked = OrderedGroups.of(allocations, [], ["_order", label]).scan(
            _place=running_count(),
            _shared=running_sum(col("_whole"), WindowFrame.WHOLE),
        )
        extra_row = (col("_place") < n_holdout - col("_shared")).cast("long")
        n_assigned = col("_taken") + col("_whole") + extra_row
        class_counts = ranked.rows.select(
            label,
            "_rows",
            n_assigned.alias("_taken"),
            array_append("_quotas", n_assigned).alias("_quotas"),
        )
        n_unassigned -= n_holdout
    quotas = Lookup.store(class_counts.select(label, "_quotas"), [label])
    ranked_rows = quotas.attach(with_rank(keyed, ["_key"], "_rank", [label]))
    return ranked_rows, [
        col("_rank") < col("_quotas")[index] for index in range(len(fractions))
    ]


def has_train_and_validation(frame: DataFrame) -> bool:
    """Return whether both the train and validation splits are non-empty."""
    return {TRAIN, VALIDATION} <= {
        split for (split,) in frame.select(SPLIT).distinct().collect()
    }


def sample_at_most(
    frame: DataFrame, key: str, max_keys: int, seed: int = SEED
) -> DataFrame:
    """Return all rows for a seeded random sample of up to ``max_keys`` distinct ``key`` values."""
    random_value = shiftrightunsigned(xxhash64(lit(seed), named(key)), 11) / 2**53
    random_values = frame.select(random_value.alias("draw"))
    (approx_distinct,) = random_values.agg(approx_count_distinct("draw", 0.02)).first()
    if approx_distinct <= max_keys // 2:
        return frame
    # Prefilter to likely candidates so the shuffle and sort stay small regardless of table size.
    candidates = random_values.where(
        col("draw") < (2 * max_keys + 100) / approx_distinct
    ).distinct()
    (cutoff,) = candidates.orderBy("draw").limit(max_keys).agg(F.max("draw")).first()
    return frame.where(random_value <= lit(cutoff))


def assign_stratified_folds(
    frame: DataFrame, label: str, row_id: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``, assigned round-robin within each class in shuffle key order."""
    keyed = frame.withColumn("_key", shuffle_key(col(row_id), lit(seed)))
    ranked = with_rank(keyed, ["_key"], "fold", [label]).drop("_key")
    return ranked.withColumn("fold", (col("fold") % n_folds).cast("int"))


def seeded_shuffle(
    frame: DataFrame, row_id: str, position_col: str = "position", seed: int = SEED
) -> DataFrame:
    """Add each row's zero-based position in a reproducible random permutation."""
    keyed = frame.withColumn("_key", xxhash64(lit(seed), row_id))
    return with_rank(keyed, ["_key", row_id], position_col).drop("_key")


def assign_epoch_batches(
    frame: DataFrame, row_id: str, batch_size: int, epochs: int, seed: int = SEED
) -> DataFrame:
    """Replicate each row once per ``epoch`` and assign its evaluation and training batches.

    ``eval_batch`` follows row ID order. ``train_batch`` follows ``position``, the row's index in a
    permutation that is reshuffled every epoch.
    """

    def get_batch_index(position_col: str) -> Column:
        return expr(f"{position_col} DIV {int(batch_size)}")

    ranked = with_rank(frame, [row_id], "_rank").withColumn(
        "eval_batch", get_batch_index("_rank")
    )
    replicated = ranked.withColumn("epoch", explode(lit(list(range(epochs)))))
    keyed = replicated.withColumn("_key", xxhash64(lit(seed), "epoch", row_id))
    shuffled = with_rank(keyed.drop("_rank"), ["_key", row_id], "position", ["epoch"])
    return shuffled.withColumn("train_batch", get_batch_index("position")).drop("_key")
