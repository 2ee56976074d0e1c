"""Report on the images and attachments referenced by the database, which stores only paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from guildbook.functions.expressions import explode_rows, named_columns, union_all
from guildbook.sources.snapshot import Snapshot, Source

# Usage type -> (table, path columns, soft-delete predicate).
_MEDIA_SOURCES = {
    "profile": ("users", ["pfp"], "false"),
    "server": ("servers", ["banner", "icon"], "false"),
    "message": ("messages_in_servers", ["attachment"], "is_deleted"),
    "dm": ("messages_in_dms", ["attachment"], "false"),
}


def media_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return reference counts for each media path, for auditing and cleaning up the file store.

    ``only_deleted`` flags files that are referenced only by deleted messages.
    """
    snapshot = Snapshot.open(spark, source)
    references = union_all(
        snapshot[table].selectExpr(
            explode_rows("path", *path_cols),
            f"'{usage}' AS use",
            f"{deleted_expr} AS deleted",
        )
        for usage, (table, path_cols, deleted_expr) in _MEDIA_SOURCES.items()
    )
    count_exprs = {
        f"n_{usage}_uses": f"count_if(use = '{usage}')" for usage in _MEDIA_SOURCES
    }
    return (
        references.filter("path <> ''")
        .groupBy("path")
        .agg(*named_columns(**count_exprs, only_deleted="bool_and(deleted)"))
    )
