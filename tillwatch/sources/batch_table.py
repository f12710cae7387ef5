"""A Parquet table with exactly-once batch writes, for streaming and incremental jobs.

Each batch is written to its own folder and committed with an empty marker file. A failure before
the commit leaves the table unchanged, and an already committed batch is skipped. Committed files
are immutable, so concurrent reads are safe. Only one writer may run at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tillwatch.functions.sql_text import number, quote
from tillwatch.operators.lookups import Lookup, inner_join_lookup
from tillwatch.sources import storage
from tillwatch.sources.workspace import create_small_dataframe

_COMMITS_DIR = "_commits"

# For predicate pushdown, lookup keys are bucketed on a grid of _GRID_CELLS cells,
# then merged into at most _MAX_RANGES ranges.
_GRID_CELLS = 4_096
_MAX_RANGES = 32


class _Commit(NamedTuple):
    """A commit whose folder holds the last ``span`` batches, up to and including its own."""

    number: int
    span: int
    batch: str

    @classmethod
    def parse(cls, name: str) -> _Commit:
        number, span, batch_id = name.split("-", 2)
        return cls(int(number), int(span), batch_id)

    @property
    def name(self) -> str:
        return f"{self.number:010}-{self.span}-{self.batch}"


@dataclass(frozen=True)
class BatchTable:
    """A table of committed batches: append-only by default, merge-on-read with ``fold``.

    ``fold`` reduces rows of the table's schema to one per key, such as the latest row or the sum,
    which makes each batch an upsert. It must give the same result when applied incrementally. A
    merge then writes only the batch's own rows, and readers combine them with the existing rows.

    Once ``rewrite_every`` folders hold the same number of batches, they are compacted into one.
    This keeps both the folders per read and the rewrites per row logarithmic. Files are sorted by
    the integer key column ``sorted_by``, if given, to enable data skipping on key lookups.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    fold: Callable[[DataFrame], DataFrame] | None = None
    rewrite_every: int = 16
    sorted_by: str | None = None

    def __post_init__(self) -> None:
        if self.rewrite_every < 2:
            raise ValueError("it takes two folders at least to rewrite them as one")

    def has(self, batch_id: int | str) -> bool:
        """Return whether the batch has been committed."""
        return any(commit.batch == str(batch_id) for commit in self._commits())

    def merge(
        self, rows: DataFrame, batch_id: int | str, *, folded: bool = False
    ) -> bool:
        """Write a batch unless ``batch_id`` is already committed; return whether it was written.

        Set ``folded`` to avoid a shuffle when ``rows`` is known to have one row per key.
        """
        commits = self._commits()
        if any(commit.batch == str(batch_id) for commit in commits):
            return False
        span = 1
        while (len(commits) + 1) % (span * self.rewrite_every) == 0:
            span *= self.rewrite_every
        commit = _Commit(len(commits), span, str(batch_id))

        rows_to_compact = self._read(
            [c for c in _get_active_commits(commits) if c.number > commit.number - span]
        )
        rows = rows.select(*rows_to_compact.columns)
        if span > 1:
            rows = rows_to_compact.unionByName(rows)
        if self.fold is not None and (span > 1 or not folded):
            rows = self.fold(rows)
        if self.sorted_by is not None:
            rows = rows.repartitionByRange(self.sorted_by) if span > 1 else rows
            rows = rows.sortWithinPartitions(self.sorted_by)
        rows.write.mode("overwrite").parquet(
            storage.join_path(self.folder, commit.name)
        )
        storage.create_marker(
            self.spark, storage.join_path(self.folder, _COMMITS_DIR, commit.name)
        )
        return True

    def read(self, *, keys: Lookup | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to ``keys`` before applying ``fold``."""
        active_commits = _get_active_commits(self._commits())
        rows = self._read(active_commits)
        if keys is not None and active_commits:
            if self.sorted_by is not None:
                rows = rows.filter(_build_range_predicate(keys.table, self.sorted_by))
            rows = inner_join_lookup(
                rows, replace(keys, table=keys.table.select(*keys.keys))
            )
        return (
            self.fold(rows)
            if self.fold is not None and len(active_commits) > 1
            else rows
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by compaction, for a retention job to delete."""
        commits = self._commits()
        superseded = sorted(set(commits) - set(_get_active_commits(commits)))
        return [storage.join_path(self.folder, commit.name) for commit in superseded]

    def _commits(self) -> list[_Commit]:
        names = storage.list_names(
            self.spark, storage.join_path(self.folder, _COMMITS_DIR)
        )
        return [_Commit.parse(name) for name in names]

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_small_dataframe(self.spark, [], self.schema)
        folders = [storage.join_path(self.folder, commit.name) for commit in commits]
        return self.spark.read.schema(self.schema).parquet(*folders)


def _get_active_commits(commits: list[_Commit]) -> list[_Commit]:
    """Return the commits that have not been compacted into a later commit."""
    active_commits, end = [], len(commits)
    while end:
        active_commits.append(commits[end - 1])
        end -= active_commits[-1].span
    return active_commits[::-1]


def _build_range_predicate(keys: DataFrame, column: str) -> str:
    """Build a pushdown predicate of a few ranges covering every ``column`` value in ``keys``."""
    min_key, max_key = keys.agg(F.min(column), F.max(column)).first()
    conditions = [f"{quote(column)} IS NULL"]
    if min_key is not None:
        bucket_id = expr(
            f"{quote(column)} div {(max_key - min_key) // _GRID_CELLS + 1}"
        )
        bounds = keys.groupBy(bucket_id).agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        )
        buckets = sorted(bounds.collect())
        splits_by_gap = sorted(
            range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
        )
        for start, end in pairwise(
            [0, *sorted(splits_by_gap[: _MAX_RANGES - 1]), len(buckets)]
        ):
            low = number(buckets[start].low)
            high = number(buckets[end - 1].high)
            conditions.append(f"{quote(column)} >= {low} AND {quote(column)} <= {high}")
    return " OR ".join(conditions)
