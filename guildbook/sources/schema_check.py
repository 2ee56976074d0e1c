"""Schema validation for externally produced Parquet files.

Reading with an explicit schema fills missing columns with nulls, which could let an unverified user
pass the access check. Every file in an export is therefore validated when its table is first read.
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from guildbook.catalog import TABLES, Table
from guildbook.functions.expressions import union_all
from guildbook.sources.folders import Folder

# Per-type sentinels, extreme enough that Parquet min/max statistics skip nearly all row groups.
_SENTINEL_DEFAULTS = {
    "bigint": "-9223372036854775807L",
    "int": "-2147483647",
    "string": r"'\U0010FFFF'",
    "timestamp": "TIMESTAMP '9999-12-31 00:00:00Z'",
    "decimal(8,2)": "-999999.99BD",
    "decimal(14,3)": "-99999999999.999BD",
}
_verified_cache: set[tuple] = set()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a file or has a different type."""


def verify_schema(spark: SparkSession, path: str, table_name: str) -> None:
    """Raise if any file has a missing or mistyped column. Unchanged files are checked only once."""
    table = TABLES[table_name]
    is_file, modified_at = Folder(spark, path).status()
    files = (
        [path] if is_file else spark.read.schema(table.ddl).parquet(path).inputFiles()
    )
    cache_key = (table_name, modified_at, hash(frozenset(files)))
    if not files or cache_key in _verified_cache:
        return
    _check_column_types(spark, path, table)
    if len(files) > 1:
        for (file_uri,) in _find_suspect_files(spark, path, table).toLocalIterator():
            _check_column_types(spark, unquote(file_uri), table)
    _verified_cache.add(cache_key)


def _check_column_types(spark: SparkSession, path: str, table: Table) -> None:
    """Compare the declared schema with the merged schema of all footers, read on the executors.

    This detects every type mismatch, but not a column that is missing from only some files.
    """
    try:
        actual_types = dict(spark.read.option("mergeSchema", True).parquet(path).dtypes)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(
            f"{table.name} at {path}: the files differ in a type"
        ) from error
    mismatches = [
        f"{field.name} should be {field.type} but is {actual_types.get(field.name, 'missing')}"
        for field in table.fields
        if actual_types.get(field.name) != field.type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table.name} at {path}: {'; '.join(mismatches)}")


def _find_suspect_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Return the paths of non-empty files that may be missing a column.

    Each column defaults to a sentinel, or to null if its type has none. Filtering on those values
    lets predicate pushdown skip most of the other files.
    """
    schema = StructType.fromDDL(table.ddl)
    predicates_by_scan = {}
    for column, field in zip(schema, table.fields):
        if sentinel := _SENTINEL_DEFAULTS.get(field.type):
            column.metadata = {"EXISTS_DEFAULT": sentinel, "CURRENT_DEFAULT": sentinel}
        # A predicate that cannot be pushed down gets its own scan, so the others still can be.
        scan_key = field.name if field.type.startswith(("timestamp", "array")) else None
        predicate = (
            f"{field.name} = {sentinel}" if sentinel else f"{field.name} IS NULL"
        )
        predicates_by_scan.setdefault(scan_key, []).append(predicate)
    df = spark.read.schema(schema).parquet(path)
    scans = (
        df.filter(" OR ".join(group)).select("_metadata.file_path")
        for group in predicates_by_scan.values()
    )
    return union_all(scans).distinct()
