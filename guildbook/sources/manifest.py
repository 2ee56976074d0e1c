"""Manifest listing the Parquet directories that make up each table in a published version.

Parquet has no atomic multi-table commit. Jobs therefore write new directories and then commit a
small JSON manifest that references them; readers see no changes until the manifest exists.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import REQUEST_LOGS, STORED_TABLES
from guildbook.distributed.workspace import disable_broadcast_if_large
from guildbook.functions.expressions import named_columns, union_all
from guildbook.sources.folders import Folder
from guildbook.sources.schema_check import verify_schema


@dataclass(frozen=True)
class TableFiles:
    """The schema and data file locations of a table.

    ``patches`` are merged on read: their rows supersede all older rows with the same ``key``. If
    ``parts[0]`` comes from an export, ``exported_as`` names the table whose schema it must match.
    """

    ddl: str
    parts: Sequence[str] = ()
    patches: Sequence[str] = ()
    key: Sequence[str] = ()
    n_appends: int = 0
    n_upserts: int = 0
    exported_as: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.exported_as:
            verify_schema(spark, self.parts[0], self.exported_as)
        base_df = self.scan(spark, *self.parts)
        if not self.patches:
            return base_df
        patches_df = disable_broadcast_if_large(self.scan(spark, *self.patches))
        unpatched_df = base_df.join(patches_df, list(self.key), "left_anti")
        patched_df = self.newest([self.scan(spark, path) for path in self.patches])
        return unpatched_df.unionByName(patched_df).selectExpr(*base_df.columns)

    def scan(self, spark: SparkSession, *paths: str) -> DataFrame:
        return spark.read.schema(self.ddl).parquet(*paths)

    def newest(self, patches: Sequence[DataFrame]) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest patch that contains it."""
        if len(patches) == 1:
            return patches[0]
        df = union_all(
            patch.selectExpr("*", f"{i} AS _patch") for i, patch in enumerate(patches)
        )
        latest_row = named_columns(
            row=f"max_by(struct({', '.join(patches[0].columns)}), _patch)"
        )
        # Select keys from the grouping columns so that filters on them are pushed down to the scans.
        columns = (
            name if name in self.key else f"row.{name}" for name in patches[0].columns
        )
        return df.groupBy(*self.key).agg(*latest_row).select(*columns)

    def rebased(self, old_root: str, new_root: str) -> TableFiles:
        """Return a copy with the path prefix ``old_root`` replaced by ``new_root``."""

        def rebase(paths: Sequence[str]) -> list[str]:
            return [
                new_root + p[len(old_root) :] if p.startswith(old_root) else p
                for p in paths
            ]

        return replace(self, parts=rebase(self.parts), patches=rebase(self.patches))


@dataclass(frozen=True)
class Manifest:
    """One version of a directory: its tables and the last committed batch ID of each stream."""

    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, folder: Folder) -> Manifest:
        """Load the latest published manifest, or return an empty version 0 if none exists."""
        version = _find_latest_version(folder)
        if not version:
            return cls()
        payload = json.loads(folder.read_text(_get_version_path(version)))
        tables = {
            name: TableFiles(**entry) for name, entry in payload["tables"].items()
        }
        return cls(
            version, _rebase_tables(tables, "./", folder / ""), payload["batches"]
        )

    def publish(self, folder: Folder) -> None:
        """Write the manifest, failing if this version already exists.

        Paths inside ``folder`` are stored as relative paths so that the directory can be copied.
        """
        manifest = replace(self, tables=_rebase_tables(self.tables, folder / "", "./"))
        folder.create_text(
            _get_version_path(self.version), json.dumps(asdict(manifest), indent=1)
        )


def get_export_layout(folder: Folder) -> dict[str, TableFiles]:
    """Return the layout of a plain export: one ``<table>.parquet`` per table."""
    return {
        name: TableFiles(table.ddl, [folder / f"{name}.parquet"], exported_as=name)
        for name, table in (STORED_TABLES | REQUEST_LOGS).items()
    }


def _rebase_tables(
    tables: dict[str, TableFiles], old_root: str, new_root: str
) -> dict[str, TableFiles]:
    return {name: files.rebased(old_root, new_root) for name, files in tables.items()}


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by exponential search, relying on versions being consecutive.

    This avoids listing the many manifests that a streaming job produces.
    """
    low, high = 0, 1
    while folder.exists(_get_version_path(high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (mid, high) if folder.exists(_get_version_path(mid)) else (low, mid)
    return low


def _get_version_path(version: int) -> str:
    return f"_versions/{version:010d}.json"
