"""Table changes produced by a batch of requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from guildbook.catalog import TABLES
from guildbook.sources.snapshot import Snapshot
from guildbook.sources.tables import merge_and_cluster, upsert_rows


@dataclass(frozen=True)
class Change:
    """Request outcomes and the changed rows of each table.

    ``outcomes`` has one row per request, with ``seq``, ``outcome`` and ``reason``.
    ``inserted`` holds new rows, each with the ``seq`` that created it.
    ``updated`` holds the new versions of existing rows.
    ``edits`` holds the accepted edits, for callers that need a row's intermediate states.
    """

    outcomes: DataFrame
    inserted: Mapping[str, DataFrame] = field(default_factory=dict)
    updated: Mapping[str, DataFrame] = field(default_factory=dict)
    edits: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def tables(self) -> list[str]:
        return list({**self.inserted, **self.updated})

    def new_rows(self, table: str) -> DataFrame:
        return self.inserted[table].selectExpr(*TABLES[table].columns)

    def table_after(self, snapshot: Snapshot, table: str) -> DataFrame:
        df = snapshot[table]
        if table in self.updated:
            df = upsert_rows(df, self.updated[table], TABLES[table].key)
        if table in self.inserted:
            df = df.unionByName(self.new_rows(table))
        return df

    def applied_to(self, snapshot: Snapshot) -> Snapshot:
        """Return the updated snapshot for the next operator, without writing to storage."""
        return _ChangedSnapshot(snapshot, self)


class _ChangedSnapshot(Snapshot):
    """A snapshot with a change set applied. Filters existing rows before joining their updates."""

    def __init__(self, base_snapshot: Snapshot, change: Change):
        changed_tables = {
            table: change.table_after(base_snapshot, table) for table in change.tables
        }
        super().__init__(
            base_snapshot.spark,
            base_snapshot.files,
            {**base_snapshot.frames, **changed_tables},
        )
        self._before, self._change = base_snapshot, change

    def sieved(self, name: str, keys_df: DataFrame) -> DataFrame:
        df = self._before.sieved(name, keys_df)
        if name not in self._change.tables:
            return df
        df = self._change.table_after(self.with_tables({name: df}), name)
        return self.with_tables({name: df}).sieved(name, keys_df)


def rewrite_table(
    snapshot: Snapshot, table: str, changes: Sequence[Change]
) -> DataFrame:
    """Return the full, clustered table with all change sets applied in a single shuffle."""
    df = snapshot[table]
    for change in changes:
        if table in change.inserted:
            df = df.unionByName(change.new_rows(table))
    updates = [change.updated[table] for change in changes if table in change.updated]
    return merge_and_cluster([df, *updates], table)
