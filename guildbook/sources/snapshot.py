"""A point-in-time view of the service's tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import REQUEST_LOGS
from guildbook.distributed.sieve import SMALL_BITMAP_WORDS, prefilter_by_bitmap
from guildbook.distributed.workspace import collect_aggregates
from guildbook.sources.folders import Folder
from guildbook.sources.manifest import Manifest, TableFiles, get_export_layout
from guildbook.sources.tables import seed_gifts, seed_roles

_SEEDS = {"roles": seed_roles, "gift_inventory": seed_gifts}


class Snapshot:
    """Lazily loaded tables, keyed by name: ``snapshot["users"]`` returns a DataFrame.

    Entries in ``frames`` override ``files`` of the same name, so a snapshot can also be built
    from arbitrary DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Mapping[str, TableFiles] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.frames = dict(frames or {})
        self.files = {
            name: entry
            for name, entry in (files or {}).items()
            if name not in self.frames
        }
        self._scans: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Snapshot:
        """Open a directory's latest published version, falling back to the plain export layout."""
        if isinstance(source, Snapshot):
            return source
        folder = Folder(spark, source)
        return cls(spark, Manifest.latest(folder).tables or get_export_layout(folder))

    def __contains__(self, name: str) -> bool:
        return name in self.frames or name in self.files or name in _SEEDS

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if name not in self._scans:
            read_fn = _SEEDS[name] if name in _SEEDS else self.files[name].read
            self._scans[name] = read_fn(self.spark)
        return self._scans[name]

    def get(self, name: str) -> DataFrame | None:
        """Return a table, or None if no job has written it yet."""
        return self[name] if name in self else None

    def with_requests(self, source: Source | None) -> Snapshot:
        """Return a copy that uses the request logs from ``source``, if given."""
        log_snapshot = Snapshot.open(self.spark, source or self)
        files = {
            log: log_snapshot.files[log]
            for log in REQUEST_LOGS
            if log in log_snapshot.files
        }
        frames = {
            log: log_snapshot.frames[log]
            for log in REQUEST_LOGS
            if log in log_snapshot.frames
        }
        return self.with_files(files).with_tables(frames)

    def with_tables(self, frames: Mapping[str, DataFrame]) -> Snapshot:
        """Return a copy with tables overridden by the given DataFrames. Nothing is written."""
        return Snapshot(self.spark, self.files, {**self.frames, **frames})

    def with_files(self, files: Mapping[str, TableFiles]) -> Snapshot:
        """Return a copy that reads the named tables from the given files."""
        frames = {name: df for name, df in self.frames.items() if name not in files}
        snapshot = Snapshot(self.spark, {**self.files, **files}, frames)
        snapshot._scans = {
            name: scan for name, scan in self._scans.items() if name not in files
        }
        return snapshot

    def last_id(self, name: str) -> int:
        """Return a table's maximum ID, or 0. If the latest append has rows, only it is scanned."""
        files = self.files.get(name)
        latest_append = (
            [files.scan(self.spark, files.parts[-1])]
            if files and files.n_appends
            else []
        )
        for df in (*latest_append, self[name]):
            if (max_id := collect_aggregates(df, id="max(id)")["id"]) is not None:
                return max_id
        return 0

    def sieved(self, name: str, ids_df: DataFrame) -> DataFrame:
        """Prefilter a table by ``id`` without shuffling it. May include false positives."""
        return prefilter_by_bitmap(self[name], ids_df, "bigint(id)", SMALL_BITMAP_WORDS)

    def lookup(
        self,
        df: DataFrame,
        table_name: str,
        join_keys: Mapping[str, str],
        /,
        **columns: str,
    ) -> DataFrame:
        """Left join columns from a stored table onto ``df``; unmatched rows get nulls.

        ``join_keys`` maps columns of ``df`` to a unique key of the table, and ``columns`` maps
        output names to columns of the table.
        """
        select_exprs = (
            f"{column} AS {alias}" for alias, column in {**join_keys, **columns}.items()
        )
        return df.join(
            self[table_name].selectExpr(*select_exprs), list(join_keys), "left"
        )


Source = str | Snapshot
