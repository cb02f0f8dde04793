"""Versioned, keyed Parquet tables that remain readable during inserts, updates and deletes."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.drift import union_all
from starmill.session import shuffle_partitions
from starmill.sources import filesystem
from starmill.sources.parquet import (
    VERSIONS_DIR,
    scan_bucketed,
    scan_parquet,
    scan_table,
    write_bucketed,
    write_table,
)

# Version number of a plain table written by a batch job.
PLAIN_TABLE_VERSION = 0

# Boolean column that flags the changed rows in a rewrite.
CHANGED = "_changed"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMMITTED = "_COMMITTED"
_LOADS = "_LOADS"

# Internal columns stored alongside the data. Wrapping the key in a struct makes hashing and joins null-safe.
_KEY = "_key"
_DELETED = "_deleted"

# Each bucket is sorted by a single task, and its rows take about ten times their on-disk size in memory.
_BUCKET_BYTES = 16 * 1024 * 1024

# Maps rows already partitioned by key to the rows to write. Its windows over the key need no extra shuffle.
ConflictResolver = Callable[[DataFrame], DataFrame]


class _Commit(NamedTuple):
    """A committed snapshot or change set. A snapshot sorts after, and includes, the changes of the same version."""

    version: int
    kind: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table that is upserted by ``key`` and stored as a full snapshot plus later change sets.

    An upsert writes only its own rows, to a new numbered directory that becomes visible once its commit marker
    exists. An interrupted write therefore leaves the previous version current. Concurrent writers are not supported.

    A plain table at ``path`` is the initial snapshot, and a batch job that overwrites it discards all versions.
    Later snapshots are bucketed by key, so a read shuffles only the changed or requested keys.

    Every ``fold_every`` upserts, the change sets are compacted into a new snapshot if they have reached
    ``fold_share`` of its size or number at least ``max_changes``. This avoids rewriting a large table for a few rows.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    fold_every: int = 8
    fold_share: float = 0.2
    max_changes: int = 512

    def exists(self) -> bool:
        """Return whether a plain table or a committed version exists."""
        return bool(self._parts())

    def latest_version(self) -> int:
        """Return the latest committed version (1-based), or ``PLAIN_TABLE_VERSION`` if there is none."""
        return max(
            (commit.version for commit in self._committed()),
            default=PLAIN_TABLE_VERSION,
        )

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to the keys in ``keys``."""

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else rows.join(
                    self._keyed(keys).select(_KEY).distinct(), _KEY, "left_semi"
                )
            )

        commits = self._parts(version)
        if not commits:
            raise FileNotFoundError(f"{self.path} holds no table")
        snapshot = filter_by_keys(self._read_snapshot(commits[0]))
        if len(commits) > 1:
            changes = self._read_changes(commits[1:])
            latest = (
                filter_by_keys(changes)
                if len(commits) == 2
                else filter_by_keys(self._last_of_each_key(changes))
            )
            unchanged = snapshot.join(changes.select(_KEY), _KEY, "left_anti")
            snapshot = union_all(
                unchanged, latest.filter(~F.col(_DELETED)).drop(_DELETED)
            )
        return snapshot.drop(_KEY)

    def snapshot(self) -> DataFrame:
        """Read the latest full snapshot without applying later changes, which is enough to inspect the schema."""
        commit = self._parts()[0]
        return (
            scan_table(self.spark, self.path)
            if commit.version == PLAIN_TABLE_VERSION
            else self._read_snapshot(commit).drop(_KEY)
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return all rows written by upserts after ``version``, even superseded ones. Such an upsert must exist."""
        later_commits = [
            commit
            for commit in self._committed()
            if commit.version > version and commit.kind == _CHANGES
        ]
        return self._read_changes(later_commits).drop(_KEY, _DELETED)

    def loads(self, version: int | None = None) -> list[int]:
        """Return the IDs of the Bronze loads recorded as included in the table."""
        commits = self._parts(version)
        return json.loads(
            commits
            and filesystem.read_marker(
                self.spark, f"{self._folder(commits[-1])}/{_LOADS}"
            )
            or "[]"
        )

    def declare_loads(self, loads: Iterable[int]) -> None:
        """Record the IDs of the loads included in the plain table."""
        filesystem.write_marker(
            self.spark, f"{self.path}/{_LOADS}", json.dumps(sorted(loads))
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
        loads: Iterable[int] = (),
        settle: ConflictResolver | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by key, after applying the optional conflict resolver ``settle``; return the written rows.

        The same commit deletes the keys in ``deleted`` and records ``loads`` as included. Passing an explicit
        ``version`` makes a retry of the last upsert idempotent.
        """
        version = version or self.latest_version() + 1
        loads = sorted({*self.loads(version - 1), *loads})
        if not self._parts(version - 1):
            return self._write_snapshot(rows, version, loads, settle).drop(_KEY)
        if settle:
            rows = settle(rows.repartition(*self.key))

        commit = _Commit(version, _CHANGES)
        changes = rows.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            changes = union_all(
                changes, deleted.select(*self.key, F.lit(True).alias(_DELETED))
            )
        written_df = write_table(self._keyed(changes), self._folder(commit))
        self._commit(commit, loads)
        if self._is_worth_folding(*self._parts(version)):
            self.fold()
        return written_df.filter(~F.col(_DELETED)).drop(_KEY, _DELETED)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` as a new version. They may be derived from the current version."""
        self._write_snapshot(rows, self.latest_version() + 1, self.loads())

    def rewrite(
        self, rows: DataFrame, settle: ConflictResolver, loads: Iterable[int]
    ) -> None:
        """Apply the conflict resolver ``settle`` to ``rows`` and write the next version as a bucketed snapshot.

        This is equivalent to upserting the rows flagged as ``CHANGED`` and compacting, but shuffles ``rows`` only once.
        The snapshot is partitioned by that flag, so writing the change set reads only the changed rows.
        """
        version = self.latest_version() + 1
        loads = sorted({*self.loads(), *loads})
        snapshot = _Commit(version, _SNAPSHOT)
        changes = _Commit(version, _CHANGES)
        changed_df = (
            self._fill_buckets(rows, snapshot, settle, CHANGED)
            .filter(F.col(CHANGED))
            .drop(_KEY, CHANGED)
        )
        write_table(
            self._keyed(changed_df.withColumn(_DELETED, F.lit(False))),
            self._folder(changes),
        )
        # Commit the change set first so that the version is never visible without it.
        self._commit(changes, loads)
        self._commit(snapshot, loads)

    def fold(self) -> None:
        """Compact the latest version into a bucketed snapshot if it has uncompacted changes."""
        if len(self._parts()) > 1:
            self._write_snapshot(self.read(), self.latest_version(), self.loads())

    def is_bucketed(self) -> bool:
        """Return whether a bucketed snapshot has superseded the plain table."""
        return any(commit.kind == _SNAPSHOT for commit in self._committed())

    def superseded_folders(self) -> list[str]:
        """List the directories that the latest version no longer needs, for storage retention policies to expire."""
        active_commits = self._parts()
        return [
            self._folder(commit)
            for commit in self._committed()
            if commit not in active_commits
        ]

    def _folder(self, part: _Commit) -> str:
        return (
            self.path
            if part.version == PLAIN_TABLE_VERSION
            else f"{self.path}/{VERSIONS_DIR}/{part.kind}-{part.version:09d}"
        )

    def _committed(self) -> list[_Commit]:
        markers = filesystem.glob(
            self.spark, f"{self.path}/{VERSIONS_DIR}/*/{_COMMITTED}"
        )
        name_parts = (marker.split("/")[-2].split("-") for marker in markers)
        return sorted(_Commit(int(version), kind) for kind, version in name_parts)

    def _parts(self, version: int | None = None) -> list[_Commit]:
        """Return the commits that make up a version: its snapshot, then later change sets, oldest first."""
        commits = [
            commit
            for commit in self._committed()
            if version is None or commit.version <= version
        ]
        if snapshot_indices := [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]:
            return commits[snapshot_indices[-1] :]
        return (
            [_Commit(PLAIN_TABLE_VERSION, _SNAPSHOT), *commits]
            if filesystem.find_first_data_file(self.spark, self.path)
            else []
        )

    def _sizes(self, commits: Iterable[_Commit]) -> list[int]:
        sizes = {
            commit: filesystem.get_size_bytes(self.spark, self._folder(commit))
            for commit in commits
        }
        # A plain table's directory also contains its change sets, so subtract their size.
        return [
            (
                2 * size - sum(sizes.values())
                if commit.version == PLAIN_TABLE_VERSION
                else size
            )
            for commit, size in sizes.items()
        ]

    def _buckets(self) -> int:
        return max(
            math.ceil(sum(self._sizes(self._parts())) / _BUCKET_BYTES),
            shuffle_partitions(self.spark),
        )

    def _is_worth_folding(self, snapshot: _Commit, *changes: _Commit) -> bool:
        if not changes or len(changes) % self.fold_every:
            return False
        snapshot_size, *change_sizes = self._sizes([snapshot, *changes])
        return (
            sum(change_sizes) >= self.fold_share * snapshot_size
            or len(changes) >= self.max_changes
        )

    def _keyed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_KEY, F.struct(*self.key))

    def _read_snapshot(self, part: _Commit) -> DataFrame:
        if part.version == PLAIN_TABLE_VERSION:
            return self._keyed(scan_table(self.spark, self.path))
        return scan_bucketed(self.spark, self._folder(part), _KEY)

    def _read_changes(self, commits: Iterable[_Commit]) -> DataFrame:
        return self.spark.read.parquet(*map(self._folder, commits))

    def _last_of_each_key(self, changes: DataFrame) -> DataFrame:
        commit_dir = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        newest_first = Window.partitionBy(_KEY).orderBy(F.desc("_folder"))
        ranked_df = changes.withColumn("_folder", commit_dir).withColumn(
            "_age", F.rank().over(newest_first)
        )
        return ranked_df.filter(F.col("_age") == 1).drop("_folder", "_age")

    def _fill_buckets(
        self,
        rows: DataFrame,
        part: _Commit,
        settle: ConflictResolver | None,
        *folders: str,
    ) -> DataFrame:
        num_buckets = self._buckets()
        # A struct hashes like its fields, so each task gets one bucket even though the key struct is added later.
        repartitioned_df = rows.repartition(num_buckets, *self.key)
        resolved_df = settle(repartitioned_df) if settle else repartitioned_df
        return write_bucketed(
            self._keyed(resolved_df), self._folder(part), _KEY, num_buckets, folders
        )

    def _write_snapshot(
        self,
        rows: DataFrame,
        version: int,
        loads: list[int],
        settle: ConflictResolver | None = None,
    ) -> DataFrame:
        commit = _Commit(version, _SNAPSHOT)
        written_df = self._fill_buckets(rows, commit, settle)
        self._commit(commit, loads)
        return written_df

    def _commit(self, part: _Commit, loads: list[int]) -> None:
        if loads:
            filesystem.write_marker(
                self.spark, f"{self._folder(part)}/{_LOADS}", json.dumps(loads)
            )
        filesystem.write_marker(self.spark, f"{self._folder(part)}/{_COMMITTED}")


def read_current(
    spark: SparkSession, path: str, key: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read the current state of a table, whether it is plain (batch jobs) or versioned (incremental jobs)."""
    table = VersionedTable(spark, path, key)
    if table.latest_version():
        return table.read()
    return scan_parquet(spark, path, schema) if schema else scan_table(spark, path)
