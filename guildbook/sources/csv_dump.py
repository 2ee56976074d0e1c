"""Lossless CSV import and export for moving tables between a database and the cluster.

A dump is a directory of UTF-8 files with headers. Nulls are encoded as ``\\N``. In strings, a
backslash, line feed, carriage return or NUL is escaped as ``\\\\``, ``\\n``, ``\\r`` or ``\\0``,
and quotes are doubled. No string can collide with the null marker, and each record is one line,
so Spark can split large files across tasks. Multiline files must each be read by a single task.

That limitation applies to ``plain`` CSV as exported by databases: nulls are unquoted empty fields,
backslashes are literal, strings may span lines, and booleans may be ``t`` and ``f``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from guildbook.catalog import TABLES
from guildbook.distributed.workspace import materialize
from guildbook.functions.expressions import named_columns
from guildbook.operators.validation import check_not_null, apply_rejection_rules
from guildbook.sources.output import Output

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_STRICT_READ_OPTIONS = {"columnNameOfCorruptRecord": "raw", "enforceSchema": False}
# Maps each escaped character code to the character that follows the backslash.
_ESCAPES = {10: "n", 13: "r", 0: "0"}


def export_dump(df: DataFrame, path: str, table: str) -> None:
    """Write a table to a new dump directory."""
    _transform_text_columns(df, table, _escape_text).write.options(
        **_CSV_OPTIONS, quoteAll=True
    ).csv(path)


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a dump with the declared schema, capturing malformed records in ``raw``."""
    reader = spark.read.schema(f"{TABLES[table].ddl}, raw string")
    return _transform_text_columns(
        reader.options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS).csv(path),
        table,
        _unescape_text,
        "raw",
    )


def read_plain_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read plain CSV with the declared schema, capturing malformed records in ``raw``."""
    fields = TABLES[table].fields
    reader = spark.read.schema(
        "".join(f"{field.name} string, " for field in fields) + "raw string"
    )
    # Use a null marker that cannot occur in database text, so quoted empty strings are preserved.
    raw_df = reader.options(
        **_CSV_OPTIONS | _STRICT_READ_OPTIONS | {"multiLine": True, "nullValue": "\0"}
    ).csv(path)
    casts = {field.name: _parse_field(field.name, field.type) for field in fields}
    cast_failed = " OR ".join(
        f"{name} IS NOT NULL AND {expr} IS NULL" for name, expr in casts.items()
    )
    raw_expr = (
        f"coalesce(raw, if({cast_failed}, to_json(struct({', '.join(casts)})), NULL))"
    )
    return raw_df.select(*named_columns(**casts, raw=raw_expr))


def import_dump(
    spark: SparkSession,
    path: str,
    table: str,
    output: str | None = None,
    plain: bool = False,
) -> DataFrame:
    """Publish a dump or ``plain`` CSV as a Parquet table and return that table.

    Records that are malformed or missing a required value go to ``<table>_quarantine``.
    """
    read_csv = read_plain_csv if plain else read_dump
    parsed = apply_rejection_rules(
        read_csv(spark, path, table), ("malformed", "raw IS NOT NULL")
    )
    # Materialize to parse all columns once: Spark only detects malformed fields in columns it reads.
    records = materialize(check_not_null(parsed, table))
    target = Output(spark, None, output)
    target.replace(table, records.filter("reason IS NULL").drop("raw", "reason"))
    target.replace(f"{table}_quarantine", records.filter("reason IS NOT NULL"))
    return target.publish()[table]


def _parse_field(text: str, data_type: str) -> str:
    """Build a SQL cast that returns null on failure. Timestamps without a time zone use UTC."""
    if data_type == "timestamp":
        text = f"if({text} RLIKE '[ T][0-9:.]+$', concat({text}, 'Z'), {text})"
    return f"try_cast({text} AS {data_type})"


def _transform_text_columns(
    df: DataFrame, table: str, transform: Callable, *extra_cols: str
) -> DataFrame:
    fields = TABLES[table].fields
    columns = (
        f"{transform(f.name)} AS {f.name}" if f.type == "string" else f.name
        for f in fields
    )
    return df.selectExpr(*columns, *extra_cols)


def _escape_text(text: str) -> str:
    text = rf"replace({text}, '\\', '\\\\')"
    for code, letter in _ESCAPES.items():
        text = rf"replace({text}, char({code}), '\\{letter}')"
    return text


def _unescape_text(text: str) -> str:
    # Swap escaped backslashes for the placeholder \b (never in a dump) so they can't start an escape.
    text = rf"replace({text}, '\\\\', '\\b')"
    for code, letter in _ESCAPES.items():
        text = rf"replace({text}, '\\{letter}', char({code}))"
    return rf"replace({text}, '\\b', '\\')"
