"""Jobs that load, repair, compact and archive the stored tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from guildbook.audits.integrity import audit_one_way_friends
from guildbook.catalog import LOOKUP_TABLES, REQUEST_LOGS, STORED_TABLES
from guildbook.distributed.ordered import number_rows
from guildbook.distributed.workspace import run_concurrently
from guildbook.functions.expressions import (
    literal,
    named_columns,
    is_in,
    union_all,
    with_columns,
)
from guildbook.functions.times import utc_month
from guildbook.operators.references import (
    REFERENCING_TABLES,
    flag_broken_references,
    find_missing_parent_ids,
    orphans,
)
from guildbook.sources.manifest import TableFiles
from guildbook.sources.output import Output
from guildbook.sources.snapshot import Snapshot, Source
from guildbook.sources.tables import cluster_table

_MESSAGES = "messages_in_servers"
_UNKNOWN_MONTH = "unknown"


def load_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load a database export into a consistent snapshot, clustered for lookups.

    Tables are exported one at a time, so referential integrity is not guaranteed. Rows with broken
    foreign keys go to the ``quarantine`` table, as do audit rows for quarantined messages. Returns
    per-table counts of rows read, quarantined and found in the written files.
    """
    export = Snapshot.open(spark, source)
    # Reading a table validates its schema, so read them all up front to fail fast.
    run_concurrently(spark, *((export.get, table) for table in STORED_TABLES))

    missing_ids = find_missing_parent_ids(export, "users", "servers")
    valid_messages = flag_broken_references(export, _MESSAGES, missing_ids).filter(
        "broken IS NULL"
    )
    missing_ids |= find_missing_parent_ids(
        export.with_tables({_MESSAGES: valid_messages}), _MESSAGES
    )
    flagged = {
        table: flag_broken_references(export, table, missing_ids)
        for table in STORED_TABLES
    }

    target = Output(spark, export, output)
    target.replace(
        "quarantine", union_all(orphans(flagged[t], t) for t in REFERENCING_TABLES)
    )
    for table, df in flagged.items():
        target.replace(
            table, cluster_table(df.filter("broken IS NULL").drop("broken"), table)
        )
    for table in LOOKUP_TABLES:
        target.replace(table, export[table].coalesce(1))
    snapshot = target.publish()

    stage_dfs = [
        tables[table].selectExpr(f"'{table}' AS table_name", f"'{stage}' AS stage")
        for stage, tables in (("read", export), ("written", snapshot))
        for table in STORED_TABLES | LOOKUP_TABLES
    ]
    stage_dfs.append(
        snapshot["quarantine"].selectExpr("table_name", "'quarantined' AS stage")
    )
    count_exprs = {
        f"n_{s}": f"count_if(stage = '{s}')" for s in ("read", "quarantined", "written")
    }
    row_counts = (
        union_all(stage_dfs).groupBy("table_name").agg(*named_columns(**count_exprs))
    )
    table_names = spark.sql(
        f"SELECT explode({literal((*STORED_TABLES, *LOOKUP_TABLES))}) AS table_name"
    )
    return table_names.join(row_counts, "table_name", "left").fillna(0)


def compact_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compact the appends and patches from streaming jobs into one clustered directory per table.

    Afterwards, only the request logs still point to the source. Returns each stored table's row
    count. Pass the same directory as source and output to compact in place.
    """
    target = Output(spark, source, output)
    for table in (
        target.snapshot.files.keys() | STORED_TABLES.keys()
    ) - REQUEST_LOGS.keys():
        df = target.snapshot[table]
        target.replace(
            table, cluster_table(df, table) if table in STORED_TABLES else df
        )
    snapshot = target.publish()
    return union_all(
        snapshot[table].selectExpr(f"'{table}' AS table_name", "count(*) AS n_rows")
        for table in STORED_TABLES
    )


def repair_friendships(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Insert the missing reverse edge for every one-way friendship between existing users.

    A one-way edge blocks the friend request that would repair it. Returns the inserted edges.
    """
    target = Output(spark, source, output)
    one_way_edges = audit_one_way_friends(spark, target.snapshot).filter("repairable")
    reverse_edges = one_way_edges.selectExpr(
        "user_2_id AS user_1_id", "user_1_id AS user_2_id"
    )
    new_edges = number_rows(
        reverse_edges, series="0", order=reverse_edges.columns
    ).selectExpr(
        f"{target.snapshot.last_id('friends')}L + 1 + number AS id",
        *reverse_edges.columns,
    )
    target.append("friends", new_edges).publish()
    return new_edges


def archive_messages(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    months: Collection[date | None] | None = None,
) -> DataFrame:
    """Archive messages, partitioned by UTC month and clustered by server and time.

    If ``months`` is given, only those partitions are rewritten and the rest are retained. A None
    entry selects messages with a null timestamp. Returns totals per month and server for the
    entire archive.
    """
    month_expr = f"coalesce(string({utc_month('sent_at')}), '{_UNKNOWN_MONTH}')"
    messages = with_columns(Snapshot.open(spark, source)[_MESSAGES], month=month_expr)
    target = Output(spark, None, output)
    retained_paths: list[str] = []
    if months is not None:
        month_keys = [
            str(day.replace(day=1)) if day else _UNKNOWN_MONTH for day in months
        ]
        messages = messages.filter(is_in("month", month_keys))
        existing_paths = (
            target.snapshot.files[_MESSAGES].parts if target.version else ()
        )
        retained_paths = [
            p for p in existing_paths if p.rpartition("month=")[2] not in month_keys
        ]

    entry = target.new_entry(_MESSAGES)
    writer = cluster_table(messages, _MESSAGES, first=["month"]).write.partitionBy(
        "month"
    )
    writer.parquet(target.folder / entry)
    new_paths = [
        target.folder / f"{entry}/{name}" for name in target.folder.list(entry)
    ]
    files = TableFiles(STORED_TABLES[_MESSAGES].ddl, (*retained_paths, *new_paths))
    archive = target.link(_MESSAGES, files).publish()[_MESSAGES]
    return archive.groupBy(*named_columns(month=utc_month("sent_at")), "server_id").agg(
        *named_columns(
            n_messages="count(*)",
            n_deleted="count_if(is_deleted)",
            n_chars="sum(length(message))",
            min_id="min(id)",
            max_id="max(id)",
        )
    )
