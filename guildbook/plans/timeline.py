"""A snapshot with point-in-time lookups as of each request's seq."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from guildbook.catalog import TABLES
from guildbook.distributed.ordered import running
from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import union_all, with_columns
from guildbook.functions.rules import listed
from guildbook.operators.change import Change
from guildbook.sources.snapshot import Snapshot


class Timeline(Snapshot):
    """The stored tables plus the changes recorded so far, with their sequence numbers.

    Operators read other tables only through ``lookup``, which this class overrides to hide inserts
    and edits made after each request. Each operator can therefore process its requests as one
    batch and still match serial execution, provided that it runs after the operators whose tables
    it reads.
    """

    def __init__(
        self,
        stored: Snapshot,
        changes: Sequence[Change] = (),
        final: Snapshot | None = None,
    ):
        final = final or stored
        super().__init__(final.spark, final.files, final.frames)
        self._stored = stored
        self._changes = changes
        self._final = final
        self._created = {
            t: df for change in changes for t, df in change.inserted.items()
        }
        self._edits = {t: df for change in changes for t, df in change.edits.items()}

    def after(self, change: Change) -> Timeline:
        """Return a timeline with the change added. Per table, one change may insert, one edit."""
        return Timeline(self._stored, [*self._changes, change], change.applied_to(self))

    def sieved(self, name: str, keys: DataFrame) -> DataFrame:
        return self._final.sieved(name, keys)

    def lookup(
        self, df: DataFrame, table: str, on: Mapping[str, str], /, **columns: str
    ) -> DataFrame:
        edited_cols = {
            alias: source_col
            for alias, source_col in columns.items()
            if table in self._edits and source_col in TABLES[table].editable
        }
        if not edited_cols:
            return self._lookup_as_created(df, table, on, columns)
        df = self._lookup_as_created(df, table, on, {**columns, "_row": "id"})
        return self._apply_earlier_edits(df, self._edits[table], edited_cols).drop(
            "_row"
        )

    def _lookup_as_created(
        self,
        df: DataFrame,
        table: str,
        on: Mapping[str, str],
        columns: Mapping[str, str],
    ) -> DataFrame:
        """Look up each row's initial values, or nulls if it was inserted after the request."""
        if table not in self._created:
            return self._stored.lookup(df, table, on, **columns)
        inserted = self._created[table].selectExpr(*TABLES[table].columns, "seq")
        snapshot = self._stored.with_tables(
            {table: union_all([self._stored[table], inserted])}
        )
        joined = snapshot.lookup(df, table, on, **columns, _created_at="seq")
        masked_cols = {name: f"if(_created_at > seq, NULL, {name})" for name in columns}
        return with_columns(joined, **masked_cols).drop("_created_at")

    @staticmethod
    def _apply_earlier_edits(
        df: DataFrame, edits: DataFrame, columns: Mapping[str, str]
    ) -> DataFrame:
        """As-of join requests to edits by ordering on seq and forward-filling the latest write."""
        writes = edits.filter(" OR ".join(map(listed, columns.values()))).selectExpr(
            "id AS _row",
            "seq",
            "true AS _is_edit",
            *(
                f"if({listed(source_col)}, struct(seq, {source_col} AS value), NULL) AS _set_{alias}"
                for alias, source_col in columns.items()
            ),
        )
        events = materialize(union_all([df, writes]))
        last_writes = {f"_last_{name}": ("max", f"_set_{name}") for name in columns}
        order_by = ["seq", "int(_is_edit IS NULL)"]
        filled = running(
            events.filter("_row IS NOT NULL"), ["_row"], order_by, **last_writes
        )
        as_of_cols = {
            c: f"if(_last_{c} IS NULL, {c}, _last_{c}.value)" for c in columns
        }
        matched = with_columns(filled.filter("_is_edit IS NULL"), **as_of_cols)
        return union_all([matched, events.filter("_row IS NULL")]).selectExpr(
            *df.columns
        )
