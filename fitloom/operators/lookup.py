"""Left joins against lookup tables of any size, using a broadcast or a salted sort-merge join."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fitloom.runtime.workspace import checkpoint_with_metrics

# Keys that account for this fraction of the rows are salted to avoid skew in a shuffle join.
HOT_KEY_SHARE = 0.001

_ROW_OVERHEAD_BYTES = 32
_FIELD_OVERHEAD_BYTES = 8


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the in-memory size of ``columns`` in bytes per row, erring on the high side."""
    concatenated = concat_ws("", *[col(name).cast("string") for name in columns])
    return (
        octet_length(concatenated)
        + _ROW_OVERHEAD_BYTES
        + _FIELD_OVERHEAD_BYTES * len(columns)
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and its estimated size in bytes.

    Tables within ``spark.sql.autoBroadcastJoinThreshold`` are broadcast. Larger tables use a
    sort-merge join that salts the left side's hot keys. Key comparison is null-safe.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def store(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Checkpoint a derived table and estimate its size in the same pass."""
        table, metrics = checkpoint_with_metrics(
            table, n_bytes=F.sum(estimate_row_bytes(table.columns))
        )
        return cls(table, list(keys), metrics["n_bytes"] or 0)

    @classmethod
    def measure(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup from an already materialized table, estimating its size."""
        (n_bytes,) = table.agg(F.sum(estimate_row_bytes(table.columns))).first()
        return cls(table, list(keys), n_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.n_bytes <= _get_broadcast_threshold(self.table.sparkSession)

    def attach(self, frame: DataFrame) -> DataFrame:
        """Left join the lookup table to ``frame``; added columns are null for unmatched rows."""
        return join_lookups(frame, [self])


def join_lookups(frame: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left join multiple lookups, detecting hot keys for all shuffle joins in a single pass."""
    broadcast_lookups = [lookup for lookup in lookups if lookup.is_small]
    shuffle_lookups = [lookup for lookup in lookups if not lookup.is_small]
    for lookup, hot_hashes in zip(
        shuffle_lookups, _find_hot_key_hashes(frame, shuffle_lookups)
    ):
        frame = _salted_join(frame, lookup, hot_hashes)
    for lookup in broadcast_lookups:
        frame = _left_join(frame, broadcast(lookup.table), lookup.keys)
    return frame


def _find_hot_key_hashes(
    frame: DataFrame, lookups: Sequence[Lookup]
) -> Sequence[list[int]]:
    if not lookups:
        return []
    hashes = frame.select(
        *[
            xxhash64(*lookup.keys).alias(f"key_{index}")
            for index, lookup in enumerate(lookups)
        ]
    )
    return hashes.freqItems(hashes.columns, HOT_KEY_SHARE).first()


def _salted_join(left: DataFrame, lookup: Lookup, hot_hashes: list[int]) -> DataFrame:
    n_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = expr(f"_key_hash IN ({', '.join(map(str, hot_hashes)) or 'NULL'})")
    # Salting by input partition ID spreads even duplicate rows and is stable across task retries.
    left_salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    right_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        hashed = frame.withColumn("_key_hash", xxhash64(*lookup.keys))
        return hashed.withColumn("_salt", salt).drop("_key_hash")

    # Force a sort-merge join so Spark does not broadcast the table if it underestimates its size.
    right = add_salt(lookup.table, right_salts).hint("merge")
    return _left_join(add_salt(left, left_salt), right, [*lookup.keys, "_salt"]).drop(
        "_salt"
    )


def _left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )
