"""Tables stored as Parquet or text files, with each commit published by one atomic rename.

    <root>/commit-0000000007/<table>/part-*      the rows that commit 7 wrote to the table
    <root>/commit-0000000007/_manifest.json      active commits and committed batch IDs

Upserts are merge-on-read: only changed rows are written, and reads return the latest row per key.
Once a keyed table's delta parts cost as much to read as its base part, the table is compacted and
sorted by key. This keeps read and write amplification within a small factor.

A store supports one writer at a time and, like a streaming checkpoint, requires atomic renames.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rillwork.plans.concurrency import run_concurrently
from rillwork.plans.files import OwnedFolder, SharedPath
from rillwork.plans.joins import anti_join, semi_join
from rillwork.sinks.store import (
    DEFAULT_RETRIES,
    BatchId,
    WriteMode,
    Store,
    Table,
    Write,
)
from rillwork.sources.bounded import empty_dataframe

# Minimum number of parts before a table is compacted.
DEFAULT_MIN_PARTS = 16

# Opening a part costs about as much as reading this many bytes.
_PART_OVERHEAD_BYTES = 4 * 2**20

# Maximum number of keys pushed down to a table scan so that Parquet can skip non-matching pages.
# Collecting the keys takes an extra Spark job, which is not worthwhile for small tables.
_MAX_LOOKUP_KEYS = 10_000
DEFAULT_MIN_SEEK_BYTES = 256 * 2**20

_COMMIT = "_commit"
_MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class _Extent:
    """Metadata for a table's parts. `runs` lists their commit numbers as `[start, stop)` ranges."""

    runs: Sequence[Sequence[int]] = ()
    has_revisions: bool = False
    first_bytes: int = 0
    later_bytes: int = 0

    @property
    def commits(self) -> list[int]:
        return [commit_id for bounds in self.runs for commit_id in range(*bounds)]

    def extended(self, commit_id: int, size_bytes: int, revises: bool) -> "_Extent":
        if not self.runs:
            return _Extent([(commit_id, commit_id + 1)], first_bytes=size_bytes)
        *previous_ranges, (start, stop) = self.runs
        if stop != commit_id:
            previous_ranges, start = self.runs, commit_id
        return replace(
            self,
            runs=[*previous_ranges, (start, commit_id + 1)],
            has_revisions=self.has_revisions or revises,
            later_bytes=self.later_bytes + size_bytes + _PART_OVERHEAD_BYTES,
        )


@dataclass(frozen=True)
class _Manifest:
    """The state of the store after commit `number`."""

    number: int = -1
    tables: dict[str, _Extent] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "_Manifest":
        data = json.loads(text)
        tables = {
            name: _Extent(**extent) for name, extent in data.pop("tables").items()
        }
        return cls(tables=tables, **data)


@dataclass(frozen=True)
class StagedCommit:
    """An unpublished commit whose files are in a hidden staging folder."""

    folder: OwnedFolder
    manifest: _Manifest

    def with_notes(self, metadata: dict[str, Any]) -> "StagedCommit":
        """Attach a small amount of JSON metadata to publish together with the rows."""
        return replace(self, manifest=replace(self.manifest, notes=metadata))


class FolderStore(Store):
    """A store backed by a folder on any file system that Spark can write to."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retries: int = DEFAULT_RETRIES,
        min_parts: int = DEFAULT_MIN_PARTS,
        min_seek_bytes: int = DEFAULT_MIN_SEEK_BYTES,
    ):
        super().__init__(spark, retries)
        self._root = SharedPath(spark, path)
        self._min_parts = min_parts
        self._min_seek_bytes = min_seek_bytes
        self._known: _Manifest | None = None
        self._own_commits: dict[int, OwnedFolder] = {}

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Return committed rows, optionally semi-joined to `matching` on the key columns it has."""
        extent = self._head().tables.get(table.name)
        if extent is None:
            return empty_dataframe(self.spark, table.schema)
        paths = [f"{self._root}/{_commit_name(n)}/{table.name}" for n in extent.commits]
        if table.text:
            return self.spark.read.text(paths, lineSep="\n").toDF(*table.schema.names)

        stored_schema = StructType([*table.schema, StructField(_COMMIT, LongType())])
        df = self.spark.read.schema(stored_schema).parquet(*paths)
        if matching is not None:
            join_keys = [key for key in table.key if key in matching.columns]
            df = semi_join(self._seek(df, table, matching), matching, join_keys)
        if extent.has_revisions:
            latest = F.max_by(F.struct(*table.schema.names), _COMMIT).alias("_latest")
            # Keys are unique within a part, so map-side aggregation would only add a sort.
            grouped = df.repartition(*table.key).groupBy(*table.key)
            return grouped.agg(latest).select("_latest.*")
        return df.select(*table.schema.names)

    def read_near(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        return self._seek(self.read(table), table, lookup_df)

    def holds(self, batch: BatchId) -> bool:
        return batch.number <= self._head().last_batches.get(batch.writer, -1)

    def notes(self) -> dict[str, Any]:
        """Return the metadata most recently attached to a commit."""
        return dict(self._head().notes)

    def stage(self, writes: Sequence[Write]) -> StagedCommit:
        head = self._head()
        staging_dir = OwnedFolder.create(self._root / f"_staging-{uuid.uuid4().hex}")
        actions = [
            partial(self._stage_table, write, head, staging_dir) for write in writes
        ]
        try:
            extents = run_concurrently(self.spark, actions)
        except Exception:
            staging_dir.remove()
            raise
        updated_extents = {
            write.table.name: extent for write, extent in zip(writes, extents)
        }
        tables = {**head.tables, **updated_extents}
        return StagedCommit(
            staging_dir, replace(head, number=head.number + 1, tables=tables)
        )

    def publish(self, staged: StagedCommit, batch: BatchId | None) -> None:
        manifest = staged.manifest
        if batch:
            batches = {**manifest.last_batches, batch.writer: batch.number}
            manifest = replace(manifest, last_batches=batches)
        (staged.folder / _MANIFEST).write_text(json.dumps(asdict(manifest)))
        commit_dir = staged.folder.renamed(self._root / _commit_name(manifest.number))
        self._own_commits[manifest.number] = commit_dir
        self._known = manifest

    def release(self, staged: StagedCommit) -> None:
        staged.folder.remove()

    def refresh(self) -> None:
        """Invalidate the cached manifest, in case another writer deleted the commits after it."""
        self._known = None

    def drop_superseded(self) -> None:
        """Delete commits made by this instance that no table references any more.

        This invalidates DataFrames read from those commits, so use it only when the store has
        no other readers.
        """
        head = self._head()
        oldest_active = min(
            [head.number, *(extent.runs[0][0] for extent in head.tables.values())]
        )
        for commit_id in [n for n in self._own_commits if n < oldest_active]:
            self._own_commits.pop(commit_id).remove()

    def _seek(self, df: DataFrame, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Push down a filter on a large table's first key column if `lookup_df` has few keys."""
        extent = self._head().tables.get(table.name, _Extent())
        key = table.key[0]
        supports_pushdown = dict(lookup_df.dtypes).get(key) in (
            "bigint",
            "int",
            "string",
        )
        if not supports_pushdown or extent.first_bytes < self._min_seek_bytes:
            return df
        lookup_keys = (
            lookup_df.select(key).dropna().distinct().take(_MAX_LOOKUP_KEYS + 1)
        )
        if len(lookup_keys) > _MAX_LOOKUP_KEYS:
            return df
        return df.where(
            F.col(key).isNull() | F.col(key).isin([value for [value] in lookup_keys])
        )

    def _head(self) -> _Manifest:
        """Return the latest manifest, listing the folder only if the cache is empty or stale."""
        manifest = self._known
        if (
            manifest is None
            or (self._root / _commit_name(manifest.number + 1)).exists()
        ):
            latest_commit = self._root.last_child("commit-*")
            if latest_commit is None:
                return _Manifest()
            manifest = _Manifest.from_json(
                (self._root / latest_commit / _MANIFEST).read_text()
            )
            self._known = manifest
        return manifest

    def _stage_table(
        self, write: Write, head: _Manifest, staging_dir: SharedPath
    ) -> _Extent:
        """Stage the rows of one write and return the table's post-commit extent."""
        table = write.table
        df = write.rows
        commit_id = head.number + 1
        extent = head.tables.get(table.name, _Extent())
        if write.mode is WriteMode.INSERT_NEW:
            df = anti_join(df, self.read_near(table, df), table.key)
        if write.mode is WriteMode.REPLACE:
            extent = _Extent()
        elif self._is_worth_rewriting(write, extent):
            df = self._whole_table_after(replace(write, rows=df))
            extent = _Extent()

        if table.key:
            df = df.withColumn(_COMMIT, F.expr(f"{commit_id}L"))
        part_dir = staging_dir / table.name
        df.write.save(str(part_dir), "text" if table.text else "parquet")
        return extent.extended(
            commit_id, part_dir.size(), revises=write.mode is WriteMode.UPSERT
        )

    def _is_worth_rewriting(self, write: Write, extent: _Extent) -> bool:
        is_compactable = bool(write.table.key) or write.retain is not None
        has_doubled = extent.later_bytes >= extent.first_bytes
        return is_compactable and has_doubled and len(extent.commits) >= self._min_parts

    def _whole_table_after(self, write: Write) -> DataFrame:
        existing_df = self.read(write.table)
        if write.mode is WriteMode.UPSERT:
            existing_df = anti_join(existing_df, write.rows, write.table.key)
        df = existing_df.unionByName(write.rows, allowMissingColumns=True)
        df = df if write.retain is None else df.where(write.retain)
        return df.orderBy(*write.table.key) if write.table.key else df


def _commit_name(commit_id: int) -> str:
    return f"commit-{commit_id:010d}"
