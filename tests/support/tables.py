"""Build small test tables and convert them between Python rows, Parquet, Spark and DuckDB."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from guildbook.catalog import REQUEST_LOGS, STORED_TABLES

EXPORTED_TABLES = STORED_TABLES | REQUEST_LOGS
START = datetime(2024, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(8,2)": pa.decimal128(8, 2),
    "decimal(14,3)": pa.decimal128(14, 3),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def user(id, verified=True, **more):
    # The password hash is a dummy test value.
    return {
        "id": id,
        "username": f"u{id}",
        "password_hash": "x",
        "verified": verified,
        **more,
    }


def server(id, **more):
    return {"id": id, "server_name": f"s{id}", "display_name": f"Hall {id}", **more}


def member(user_id, server_id, role_id=2):
    return {"user_id": user_id, "server_id": server_id, "role_id": role_id}


def message(id, user_id, server_id, seconds=0, **more):
    row = {"id": id, "user_id": user_id, "server_id": server_id, "message": f"m{id}"}
    return {**row, "sent_at": at(seconds), "is_deleted": False, **more}


def make_balances(*rows):
    """Build balance rows from (user_id, amount) pairs, with ids starting at 1."""
    return [
        {"id": n, "user_id": u, "balance": amount}
        for n, (u, amount) in enumerate(rows, 1)
    ]


def edges(pairs):
    return [
        {"id": n, "user_1_id": a, "user_2_id": b} for n, (a, b) in enumerate(pairs, 1)
    ]


def make_transfers(rows):
    """Build transfer rows from (sender_id, receiver_id, amount) tuples, with ids starting at 1."""
    columns = ("sender_id", "receiver_id", "amount_sent")
    return [{"id": n, **dict(zip(columns, row))} for n, row in enumerate(rows, 1)]


def make_request(kind, **columns):
    """Build a row_writes or procedure_calls request that sets exactly the given columns."""
    return {"kind": kind, "column_list": list(columns), **columns}


def sequence_requests(*requests, first=1):
    return [
        {"seq": n, "received_at": at(n), **row} for n, row in enumerate(requests, first)
    ]


def write_rows(path: Path, table: str, rows) -> None:
    columns = {}
    for field in EXPORTED_TABLES[table].fields:
        values = [row.get(field.name) for row in rows]
        if field.type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_export(export_dir: Path, tables) -> str:
    for name in EXPORTED_TABLES:
        write_rows(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)


def read_export(export_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{export_dir}/{name}.parquet").to_pylist()
        for name in EXPORTED_TABLES
    }


def query_duckdb(export_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for name in EXPORTED_TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_records(rows) -> list[dict]:
    """Convert a DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    rows = rows.toArrow() if hasattr(rows, "toArrow") else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def to_multiset(rows, *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""

    def normalize(value):
        if isinstance(value, float):
            return round(value, 10)
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(normalize(row.get(c)) for c in columns or row) for row in to_records(rows)
    )


def column_by_key(rows, key: str, column: str) -> dict:
    return {row[key]: row[column] for row in to_records(rows)}


def collect_reasons(outcomes) -> list:
    """Return the outcome reasons in seq order, with None for accepted requests."""
    return [
        reason for _, reason in sorted(column_by_key(outcomes, "seq", "reason").items())
    ]
