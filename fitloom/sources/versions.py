"""Idempotent Parquet writes that can be retried after a crash without losing or duplicating rows.

Each write goes to a new directory and is committed by creating a marker file. Nothing is
overwritten or deleted, so readers never see a partial write on any file system.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from fitloom.operators.layout import empty_dataframe, filter_to_key_range
from fitloom.operators.lookup import Lookup
from fitloom.runtime import filesystem

# Batches between full snapshots of a keyed table. This bounds how many versions a read must merge.
SNAPSHOT_INTERVAL = 16


@dataclass(frozen=True)
class VersionedFolder:
    """Numbered versions under ``root``, each committed at most once. Assumes a single writer."""

    spark: SparkSession
    root: str

    def committed(self) -> dict[int, str]:
        """Map each committed version to its directory, in ascending version order."""
        markers = filesystem.list_names(self.spark, f"{self.root}/_commits")
        commits = (marker.split("-") for marker in markers)
        return {
            int(version): self._folder(int(version), attempt)
            for version, attempt in commits
        }

    def latest(self) -> str | None:
        """Return the directory of the latest committed version, if any."""
        return next(reversed(self.committed().values()), None)

    def commit(
        self, write_fn: Callable[[str], None], version: int | None = None
    ) -> None:
        """Write ``version`` (default: the next one) with ``write_fn``, unless already committed."""
        commits = self.committed()
        if version is None:
            version = max(commits, default=-1) + 1
        if version not in commits:
            attempt = uuid.uuid4().hex
            write_fn(self._folder(version, attempt))
            filesystem.write_bytes(
                self.spark, f"{self.root}/_commits/{version:012d}-{attempt}", b""
            )

    def _folder(self, version: int, attempt: str) -> str:
        return f"{self.root}/version={version}/attempt=a{attempt}"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that commits each batch ID exactly once."""

    folder: VersionedFolder
    schema: StructType
    partition_by: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, unless this batch is already committed."""
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        self.folder.commit(writer.parquet, batch_id)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(list(self.folder.committed().values())).drop("version")

    def read_batches(self, paths: Sequence[str]) -> DataFrame:
        """Read the given batch directories, with the batch ID as the ``version`` column."""
        schema = StructType([*self.schema]).add("version", "long")
        if not paths:
            return empty_dataframe(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.root
        )
        return reader.parquet(*paths).select(*schema.names)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Batches between snapshots store only changes."""

    folder: VersionedFolder
    schema: StructType
    keys: Sequence[str]

    @property
    def _log(self) -> AppendTable:
        return AppendTable(self.folder, self.schema)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace one row per key, unless this batch is already committed."""
        if batch_id and batch_id % SNAPSHOT_INTERVAL == 0:
            versioned_changes = changes.select(
                *self.schema.names, lit(batch_id).alias("version")
            )
            changes = self._merged(
                versioned_changes.unionByName(self._since_snapshot())
            )
        self._log.append(changes.sortWithinPartitions(*self.keys), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(self._since_snapshot())

    def groups_touched_by(self, batch_id: int, group_keys: Sequence[str]) -> DataFrame:
        """Return the latest rows of every group that the batch wrote to.

        ``group_keys`` is a subset of the table's keys, and its first column must never be null.
        Files are sorted by key, so older groups are skipped when a batch affects only recent ones.
        """
        changes = self._log.read_batches([self.folder.committed()[batch_id]])
        pruned_log = filter_to_key_range(self._since_snapshot(), changes, group_keys[0])
        return self._matching(pruned_log, changes, group_keys)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the keys in ``keys_df``."""
        return self._matching(self._since_snapshot(), keys_df, self.keys)

    def _matching(
        self, log: DataFrame, keys_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        key_lookup = Lookup.store(
            keys_df.groupBy(*keys).agg(lit(True).alias("_touched")), keys
        )
        return self._merged(key_lookup.attach(log).where("_touched"))

    def _since_snapshot(self) -> DataFrame:
        commits = self.folder.committed()
        last_snapshot = max(
            (v for v in commits if v % SNAPSHOT_INTERVAL == 0), default=0
        )
        return self._log.read_batches(
            [path for v, path in commits.items() if v >= last_snapshot]
        )

    def _merged(self, log: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest_row = max_by(struct(*value_cols), "version").alias("_row")
        columns = [
            name if name in self.keys else f"_row.{name}" for name in self.schema.names
        ]
        return log.groupBy(*self.keys).agg(latest_row).select(*columns)
