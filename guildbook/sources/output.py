"""Atomic commits of changes to multiple tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.workspace import run_concurrently, new_scratch_path
from guildbook.sources.folders import Folder
from guildbook.sources.manifest import Manifest, TableFiles
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.sources.tables import upsert_rows

# Number of small writes that accumulate before they are compacted into one.
WRITES_PER_MERGE = 8

_WriteFn = Callable[[TableFiles | None], TableFiles]


class Output:
    """The directory where a job publishes versioned tables.

    ``replace``, ``append`` and ``upsert`` queue writes; ``publish`` runs them and commits them
    atomically. Every write goes to a new subdirectory, so an interrupted job leaves the latest
    version intact. Unmodified tables stay in ``source`` and are not copied. If the output already
    has a version, the job resumes from it, using the request logs from ``source``.
    Concurrent jobs must not write to the same directory.
    """

    def __init__(
        self, spark: SparkSession, source: Source | None, path: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "output"))
        manifest = Manifest.latest(self.folder)
        self.version = manifest.version
        self.batches = dict(manifest.batches)
        source_snapshot = Snapshot.open(spark, source or Snapshot(spark))
        self.snapshot = source_snapshot.with_files(manifest.tables).with_requests(
            source_snapshot
        )
        self._queued: dict[str, list[_WriteFn]] = {}

    def replace(self, name: str, df: DataFrame, split_by: str | None = None) -> Output:
        """Queue a full overwrite of a table, optionally partitioned by ``split_by``."""
        return self._queue(name, lambda _: self._write(name, df, split_by))

    def append(self, name: str, df: DataFrame) -> Output:
        """Queue an append. New IDs must be greater than all existing IDs."""
        return self._queue(name, partial(self._append, name, df))

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> Output:
        """Queue an upsert on ``key`` without rewriting the table."""
        return self._queue(name, partial(self._upsert, name, df, tuple(key)))

    def link(self, name: str, files: TableFiles) -> Output:
        """Queue the registration of a table whose files the caller has already written."""
        return self._queue(name, lambda _: files)

    def flush(self) -> Snapshot:
        """Run queued writes in parallel by table. Only this object sees them until ``publish``."""
        queued, self._queued = self._queued, {}

        def run_writes(name: str) -> TableFiles:
            files = self.snapshot.files.get(name)
            for write_fn in queued[name]:
                files = write_fn(files)
            return files

        written = dict(
            zip(
                queued,
                run_concurrently(self.spark, *((run_writes, name) for name in queued)),
            )
        )
        self.snapshot = self.snapshot.with_files(written)
        return self.snapshot

    def publish(self) -> Snapshot:
        """Flush all queued writes and commit them as the next version."""
        Manifest(self.version + 1, self.flush().files, self.batches).publish(
            self.folder
        )
        self.version += 1
        return self.snapshot

    def new_entry(self, name: str) -> str:
        """Return a unique subdirectory path for a new write to a table."""
        return f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _queue(self, name: str, write_fn: _WriteFn) -> Output:
        self._queued.setdefault(name, []).append(write_fn)
        return self

    def _write(
        self, name: str, df: DataFrame, split_by: str | None = None
    ) -> TableFiles:
        path = self.folder / self.new_entry(name)
        df.write.parquet(path, partitionBy=split_by)
        return TableFiles(
            ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes), [path]
        )

    def _append(self, name: str, df: DataFrame, files: TableFiles | None) -> TableFiles:
        if files is None:
            existing_df = self.snapshot.get(name)
            return self._write(
                name, df if existing_df is None else existing_df.unionByName(df)
            )
        to_keep, to_compact = _split_for_compaction(files.parts, files.n_appends + 1)
        if to_compact:
            df = files.scan(self.spark, *to_compact).unionByName(df)
        parts = [*to_keep, *self._write(name, df).parts]
        return replace(files, parts=parts, n_appends=files.n_appends + 1)

    def _upsert(
        self, name: str, df: DataFrame, key: tuple[str, ...], files: TableFiles | None
    ) -> TableFiles:
        if files is None:
            existing_df = self.snapshot.get(name)
            return self._write(
                name, df if existing_df is None else upsert_rows(existing_df, df, key)
            )
        files = replace(files, key=key, n_upserts=files.n_upserts + 1)
        to_keep, to_compact = _split_for_compaction(files.patches, files.n_upserts)
        df = files.newest(
            [*(files.scan(self.spark, patch) for patch in to_compact), df]
        )
        return replace(files, patches=[*to_keep, *self._write(name, df).parts])


def _split_for_compaction(
    paths: Sequence[str], write_number: int
) -> tuple[Sequence[str], Sequence[str]]:
    """Split ``paths`` into those to keep and the recent ones to compact into this write.

    Compaction is tiered, so both the number of directories and the number of rewrites per row grow
    logarithmically with the number of writes. The table's original files are never compacted.
    """
    n_keep = len(paths)
    while write_number % WRITES_PER_MERGE == 0:
        n_keep -= WRITES_PER_MERGE - 1
        write_number //= WRITES_PER_MERGE
    return paths[:n_keep], paths[n_keep:]


def publish_table(df: DataFrame, name: str, path: str | None) -> DataFrame:
    """Publish a single result table and return a DataFrame over the written files."""
    return Output(df.sparkSession, None, path).replace(name, df).publish()[name]
