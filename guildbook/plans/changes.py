"""Snapshot-based change data capture: diff two snapshots and apply the changes to a replica.

A changes directory contains two tables per stored table: ``<table>_upserts`` with the full
inserted and updated rows, and ``<table>_deletes`` with the keys of deleted rows. The ``changes``
table lists every change, partitioned by table name and change type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import STORED_TABLES, Field, Table
from guildbook.distributed.sieve import SMALL_BITMAP_WORDS, prefilter_by_bitmap
from guildbook.distributed.workspace import run_concurrently
from guildbook.functions.expressions import named_columns, is_in, union_all
from guildbook.sources.manifest import TableFiles
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.sources.tables import cluster_table

# Added by the export; not present in the database.
_IGNORED_COLUMNS = ("opened_with",)
_DIGEST_BYTES = 32
_CHANGES_DDL = "key_1 bigint, key_2 bigint, changed_columns array<string>, table_name string, change string"


def diff_snapshots(
    spark: SparkSession, source: Source, newer: Source, output: str | None = None
) -> DataFrame:
    """Write the inserts, updates and deletes that turn the source into the ``newer`` snapshot.

    Returns one row per table and changed primary key: the key as ``key_1`` and ``key_2`` (null for
    single-column keys), the ``change`` type and, for updates, the ``changed_columns`` in
    alphabetical order. Comparisons are null-safe and text is compared byte for byte.
    ``opened_with`` is ignored. Neither snapshot is modified.

    Long strings are compared by SHA-256 digest to keep shuffled rows narrow. A table without
    free-text columns is scanned a second time only if it has updates.
    """
    old = Snapshot.open(spark, source)
    new = Snapshot.open(spark, newer)
    target = Output(spark, None, output)
    changes_dir = target.folder / target.new_entry("changes")

    def write_changes(table: Table) -> DataFrame:
        diff = _diff_table(table, old, new)
        path = f"{changes_dir}/table_name={table.name}"
        diff.write.parquet(path, partitionBy="change")
        return spark.read.schema(diff.schema).parquet(path)

    diffs = run_concurrently(
        spark, *((write_changes, table) for table in STORED_TABLES.values())
    )
    changes = target.link("changes", TableFiles(_CHANGES_DDL, [changes_dir])).flush()[
        "changes"
    ]
    for (name, table), diff in zip(STORED_TABLES.items(), diffs):
        target.replace(f"{name}_upserts", _upserts(new[name], changes, diff, table))
        target.replace(f"{name}_deletes", _keys(changes, table, "delete"))
    target.publish()
    return changes.select("table_name", "key_1", "key_2", "change", "changed_columns")


def apply_changes(
    spark: SparkSession, source: Source, changes: Source, output: str | None = None
) -> DataFrame:
    """Apply the upserts and deletes written by ``diff_snapshots`` to a snapshot.

    The operation is idempotent, and all tables are published atomically. Returns each table's row
    count.
    """
    target = Output(spark, source, output)
    changes = Snapshot.open(spark, changes)
    for name, table in STORED_TABLES.items():
        upserts = changes[f"{name}_upserts"]
        changed_keys = upserts.select(*table.key).unionByName(
            changes[f"{name}_deletes"]
        )
        unchanged_rows = target.snapshot[name].join(
            changed_keys, [*table.key], "left_anti"
        )
        target.replace(name, cluster_table(upserts.unionByName(unchanged_rows), name))
    snapshot = target.publish()
    return union_all(
        snapshot[name].selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name in STORED_TABLES
    )


def _diff_table(table: Table, old: Snapshot, new: Snapshot) -> DataFrame:
    """Diff one table. If it has no free-text columns, include new rows' values in ``inserted``."""
    value_columns = sorted({*table.columns} - {*table.key})
    struct_expr = f"struct({', '.join(f'{_comparison_expr(table[name])} AS {name}' for name in value_columns)})"
    before = old[table.name].select(*table.key, *named_columns(old=struct_expr))
    after = new[table.name].select(*table.key, *named_columns(new=struct_expr))
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in value_columns
        if name not in _IGNORED_COLUMNS
    )
    key_1, key_2, *_ = *table.key, "bigint(NULL)"
    compared = before.join(after, [*table.key], "full").select(
        *named_columns(
            key_1=key_1,
            key_2=key_2,
            change="nvl2(old, nvl2(new, 'update', 'delete'), 'insert')",
            changed_columns=f"""if(old IS NULL OR new IS NULL,
                array(), array_compact(array({changed_columns_sql})))""",
            inserted="if(old IS NULL, new, NULL)",
        )
    )
    diff = compared.filter("change <> 'update' OR size(changed_columns) > 0")
    return diff.drop("inserted") if _has_free_text(table) else diff


def _has_free_text(table: Table) -> bool:
    return any(field.max_length for field in table.fields)


def _comparison_expr(field: Field) -> str:
    """Return the SQL expression to compare, hashing free text at least as long as a digest."""
    if not field.max_length:
        return field.name
    is_short = f"octet_length({field.name}) < {_DIGEST_BYTES}"
    return f"if({is_short}, binary({field.name}), unhex(sha2({field.name}, 256)))"


def _upserts(
    rows: DataFrame, changes: DataFrame, diff: DataFrame, table: Table
) -> DataFrame:
    """Return full inserted and updated rows, read from ``rows`` unless available in ``diff``.

    For free-text tables, most unchanged rows are filtered out before the join. Updates are always
    read from ``rows``, because duplicate keys make the diff emit one row per old/new pair rather
    than one per new row.
    """
    if _has_free_text(table):
        upsert_keys = _keys(changes, table, "insert", "update")
        key_expr = ", ".join(f"bigint({name})" for name in table.key)
        rows = prefilter_by_bitmap(rows, upsert_keys, key_expr, SMALL_BITMAP_WORDS)
        return rows.join(upsert_keys, [*table.key], "left_semi").select(*table.columns)
    inserts = diff.filter("change = 'insert'").selectExpr(
        *_key_columns(table), "inserted.*"
    )
    upserts = inserts.dropna(subset=table.key)
    updated_keys = _keys(changes, table, "update")
    if not updated_keys.isEmpty():
        upserts = upserts.unionByName(
            rows.join(updated_keys, [*table.key], "left_semi")
        )
    return upserts.select(*table.columns)


def _keys(changes: DataFrame, table: Table, *kinds: str) -> DataFrame:
    """Return a table's keys for the given change types, aliased to its key column names."""
    rows = changes.filter(f"table_name = '{table.name}' AND {is_in('change', kinds)}")
    return rows.selectExpr(*_key_columns(table))


def _key_columns(table: Table) -> list[str]:
    return [f"key_{n} AS {name}" for n, name in enumerate(table.key, 1)]
