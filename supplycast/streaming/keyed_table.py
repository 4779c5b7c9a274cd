"""A Parquet table with exactly-once upserts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from supplycast.errors import InputError
from supplycast.functions.columns import with_columns
from supplycast.sources.storage import Storage

# Number of delta commits after which the table is compacted into a new snapshot.
COMPACTION_THRESHOLD = 16

# Number of superseded snapshots, each with its deltas, retained for in-flight readers.
SUPERSEDED_VERSIONS_TO_KEEP = 1

# Label prefix for compaction commits.
COMPACTED_PREFIX = "compacted-"

_WHOLE, _CHANGES = "whole", "changes"

_Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class _Commit(NamedTuple):
    number: str
    kind: str
    folder: str
    label: str


class KeyedTable:
    """A keyed merge-on-read table, stored as a full snapshot plus subsequent deltas.

    Writes are atomic: each writes to a new directory and then creates an empty commit marker. The
    marker's name includes the write's label, such as a batch ID, which makes writes idempotent:
    repeating a label is a no-op, and a write that failed before creating its marker can be retried.
    Only one writer may be active at a time.

    A writer deletes its own superseded data, retaining the latest ``keep_superseded`` snapshots and
    their deltas for slow readers. Markers are deleted with their data unless ``remember_labels``
    is set. Files left by a previous writer are never deleted here; see :meth:`unused_folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: list[str],
        compact_after: int = COMPACTION_THRESHOLD,
        keep_superseded: int = SUPERSEDED_VERSIONS_TO_KEEP,
        remember_labels: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.key = key
        self.compact_after = compact_after
        self.keep_superseded = keep_superseded
        self.remember_labels = remember_labels
        self._storage = Storage(spark)
        # After its first write, this instance is the sole writer and can cache commits instead of relisting markers.
        self._known: list[_Commit] = []
        self._written: list[_Commit] = []

    def _commits(self) -> list[_Commit]:
        return self._known or [
            _Commit(*name.split(".", 3))
            for name in self._storage.names(f"{self.path}/commits")
        ]

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        snapshot_indices = [
            index for index, commit in enumerate(commits) if commit.kind == _WHOLE
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/data/{commit.folder}"

    def labels(self) -> list[str]:
        """Return the labels of commits that still have a marker, oldest first."""
        return [unquote(commit.label) for commit in self._commits()]

    def read(self, pre_filter: _Transform = _identity) -> DataFrame:
        """Return the current rows. ``pre_filter`` runs before the merge and must filter only on immutable columns."""
        commits = self._live_commits()
        if not commits:
            raise InputError(f"Nothing has been written to {self.path} yet.")
        base_df = self.spark.read.parquet(self._folder(commits[0]))
        deltas = [
            self.spark.read.schema(base_df.schema).parquet(self._folder(commit))
            for commit in commits[1:]
        ]
        if not deltas:
            return pre_filter(base_df)
        updates_df = pre_filter(
            reduce(
                DataFrame.union,
                (with_columns(d, _write=str(i)) for i, d in enumerate(deltas)),
            )
        )
        ranked_df = with_columns(
            updates_df,
            _age=f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _write DESC)",
        )
        unchanged_df = (
            pre_filter(base_df)
            .join(updates_df, self.key, "anti")
            .select(base_df.columns)
        )
        return unchanged_df.union(ranked_df.filter("_age = 1").select(base_df.columns))

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot if the table has no commits."""
        if not self._commits():
            self._commit(rows, _WHOLE, "start")

    def replace(self, rows: DataFrame, label: str) -> None:
        """Overwrite the table with ``rows``, unless this label has already been committed."""
        self._commit(rows, _WHOLE, label)

    def upsert(
        self, rows: DataFrame, label: str, compaction_transform: _Transform = _identity
    ) -> None:
        """Upsert ``rows``, which must have unique keys, unless this label has already been committed.

        When compaction is due, ``compaction_transform`` is applied to the merged rows and may shrink the table.
        """
        self._commit(rows, _CHANGES if self._commits() else _WHOLE, label)
        if len(live_commits := self._live_commits()) > self.compact_after:
            self._commit(
                compaction_transform(self.read()),
                _WHOLE,
                f"{COMPACTED_PREFIX}{live_commits[-1].number}",
            )

    def _marker(self, commit: _Commit) -> str:
        return f"{self.path}/commits/{'.'.join(commit)}"

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        prior_commits = self._commits()
        commit_number = int(prior_commits[-1].number) + 1 if prior_commits else 0
        commit = _Commit(
            f"{commit_number:012}", kind, uuid.uuid4().hex, quote(label, safe="")
        )
        if any(prior.label == commit.label for prior in prior_commits):
            return
        rows.write.parquet(self._folder(commit))
        self._known = []
        self._storage.write_text(self._marker(commit), "")
        self._known = [*prior_commits, commit]
        self._written.append(commit)
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        oldest_retained = [commit for commit in self._known if commit.kind == _WHOLE][
            -1 - self.keep_superseded :
        ][0]
        # The latest write may still be retried, so keep its marker even if it has just been compacted.
        latest = next(
            commit
            for commit in reversed(self._known)
            if not commit.label.startswith(COMPACTED_PREFIX)
        )
        while self._written and self._written[0].number < min(
            oldest_retained.number, latest.number
        ):
            commit = self._written.pop(0)
            self._storage.discard(self._folder(commit))
            if not self.remember_labels:
                self._storage.discard(self._marker(commit))
                self._known.remove(commit)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data directories, which are safe to delete while no jobs are running."""
        live_dirs = {commit.folder for commit in self._live_commits()}
        return [
            f"{self.path}/data/{d}"
            for d in self._storage.names(f"{self.path}/data")
            if d not in live_dirs
        ]
