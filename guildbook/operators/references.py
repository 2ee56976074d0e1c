"""Referential integrity checks that find orphaned rows in stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from guildbook.catalog import LOOKUP_KEYS, STORED_TABLES
from guildbook.distributed.workspace import run_concurrently, materialize
from guildbook.functions.expressions import explode_rows, is_in, union_all
from guildbook.sources.snapshot import Snapshot

REFERENCING_TABLES = tuple(
    name for name, table in STORED_TABLES.items() if table.references
)


def count_references(snapshot: Snapshot) -> DataFrame:
    """Count the rows that reference each ``id`` of a ``parent``, scanning each table once.

    Returns a ``count`` per ``table_name``, ``column_name``, ``parent`` and ``id``. Null foreign
    keys are counted under a null id. References to lookup tables are validated without a join, so
    all their non-null values are counted under id 0.
    """

    def explode_foreign_keys(table: str) -> DataFrame:
        reference_exprs = []
        for field in STORED_TABLES[table].references:
            key_expr = (
                f"nvl2({field.name}, 0, NULL)"
                if field.references in LOOKUP_KEYS
                else field.name
            )
            reference_exprs.append(
                f"'{field.name}', '{field.references}', bigint({key_expr})"
            )
        return snapshot[table].selectExpr(
            f"'{table}' AS table_name",
            explode_rows("column_name, parent, id", *reference_exprs),
        )

    rows = union_all(map(explode_foreign_keys, REFERENCING_TABLES))
    return rows.groupBy(rows.columns).count()


def find_missing_parent_ids(
    snapshot: Snapshot, *parents: str, counted: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the distinct referenced ids that are missing from each parent table.

    Only key columns are shuffled. There are usually few missing ids, so the wide tables can then
    be checked against them without a shuffle. Pass the result of ``count_references`` as
    ``counted`` to avoid reading the child tables.
    """

    def get_referenced_ids(parent: str) -> DataFrame:
        if counted is not None:
            return counted.filter(f"parent = '{parent}'").select("id")
        return union_all(
            snapshot[name].selectExpr(f"explode(array({', '.join(columns)})) AS id")
            for name, table in STORED_TABLES.items()
            if (columns := [f.name for f in table.references if f.references == parent])
        )

    def find_missing_ids(parent: str) -> DataFrame:
        referenced_ids = get_referenced_ids(parent).filter("id IS NOT NULL").distinct()
        return materialize(referenced_ids.join(snapshot[parent], "id", "left_anti"))

    return dict(
        zip(
            parents,
            run_concurrently(snapshot.spark, *((find_missing_ids, p) for p in parents)),
        )
    )


def flag_broken_references(
    snapshot: Snapshot, table: str, missing_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the table with a ``broken`` array of invalid foreign key columns (null if none)."""
    rows, violation_exprs = snapshot[table], []
    for field in STORED_TABLES[table].references:
        if field.references in LOOKUP_KEYS:
            is_missing = f"NOT {is_in(field.name, LOOKUP_KEYS[field.references])}"
        else:
            is_missing = f"{field.name}_is_missing"
            ids = missing_ids[field.references].selectExpr(
                f"id AS {field.name}", f"true AS {is_missing}"
            )
            rows = rows.join(ids, field.name, "left")
        violation_exprs.append(f"if({is_missing}, '{field.name}', NULL)")
    broken_expr = f"split(nullif(concat_ws(',', {', '.join(violation_exprs) or 'NULL'}), ''), ',') AS broken"
    return rows.selectExpr(*STORED_TABLES[table].columns, broken_expr)


def orphans(flagged_rows: DataFrame, table: str) -> DataFrame:
    """Return orphaned rows in a schema common to all tables, so they can share one directory.

    ``broken`` maps each invalid foreign key column to its value; ``row`` is the full row as JSON.
    """
    spec = STORED_TABLES[table]
    map_entries = ", ".join(
        f"'{field.name}', string({field.name})" for field in spec.references
    )
    json_options = """map('ignoreNullFields', 'false', 'timeZone', 'UTC',
                     'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"""
    return flagged_rows.filter("broken IS NOT NULL").selectExpr(
        f"'{table}' AS table_name",
        f"map_filter(map({map_entries}), (name, value) -> array_contains(broken, name)) AS broken",
        f"to_json(struct({', '.join(spec.columns)}), {json_options}) AS row",
    )
