"""Incremental secret scanning using only built-in Spark functions.

Each file version is a *blob*, identified by the SHA-256 of its content. The *ledger* records which
rule versions each blob was scanned with and where they matched, so a run scans only new
(blob, rule version) pairs. It stores offsets, never the secrets themselves.

The ledger is append-only and each row is self-contained. An interrupted or repeated run can
therefore leave missing or duplicate entries, but never incorrect ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.workspace import (
    materialize,
    new_scratch_path,
    temporary_steps,
)
from guildbook.functions.expressions import literal, map_lookup, named_columns, is_in
from guildbook.llm.frames import unpack_row
from guildbook.llm.secret_rules import RULES, Rule
from guildbook.sources.folders import Folder

LEDGER_SCHEMA = """blob binary, scanned array<string>,
    spans array<struct<rule string, start bigint, end bigint>>"""
_CONTENT = "coalesce(string(text), '')"
_BLOB_HASH = f"unhex(sha2({_CONTENT}, 256))"


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[Rule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan each row's ``text`` for secrets, returning ``path_columns``, ``blob`` and ``findings``.

    ``path_columns`` locate a file version, for example by repository, commit and path. A finding
    has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by
    start, with ties broken by the order of ``rules``. ``ledger_path`` is a folder reused across
    runs; if omitted, everything is scanned.

    Returns one row per input row, including duplicates and rows with a null path. Null texts are
    treated as empty and have no findings. Long texts are not truncated. Other columns are ignored.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    spark = file_versions.sparkSession
    rules = tuple(dict.fromkeys(rules))
    ledger_path = ledger_path or new_scratch_path(spark, "ledger")
    path_fields = ", ".join(f"`{name}`" for name in path_columns)
    paths = materialize(
        file_versions.selectExpr(
            f"struct({path_fields}) AS row", f"{_BLOB_HASH} AS blob"
        )
    )
    with temporary_steps(spark):
        pending_scans = materialize(
            _find_pending_scans(paths, read_ledger(spark, ledger_path), rules)
        )
        if not pending_scans.isEmpty():
            _scan_blobs(file_versions, pending_scans, rules).write.mode(
                "append"
            ).parquet(ledger_path)
    findings = materialize(
        _get_current_findings(read_ledger(spark, ledger_path), rules)
    )
    return unpack_row(
        paths.join(findings, "blob", "left"),
        blob="lower(hex(blob))",
        findings="coalesce(findings, array())",
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the rule versions applied and their matches."""
    if Folder(spark, ledger_path).exists(""):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.sql(
        f"SELECT inline(CAST(NULL AS array<struct<{LEDGER_SCHEMA}>>)) LIMIT 0"
    )


def _find_pending_scans(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that need scanning, with their pending rule versions in ``due``."""
    current_versions = literal(tuple(rule.version for rule in rules))
    completed_scans = ledger.groupBy("blob").agg(
        *named_columns(seen="flatten(collect_set(scanned))")
    )
    return (
        paths.select("blob")
        .distinct()
        .join(completed_scans, "blob", "left")
        .selectExpr(
            "blob", f"array_except({current_versions}, coalesce(seen, array())) AS due"
        )
        .filter("size(due) > 0")
    )


def _scan_blobs(
    file_versions: DataFrame, pending_scans: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan the pending blobs and return new ledger rows.

    One copy of each text is shuffled, and all later steps reuse that partitioning.
    """
    texts = file_versions.selectExpr(f"{_BLOB_HASH} AS blob", f"{_CONTENT} AS text")
    blobs = texts.groupBy("blob").agg(*named_columns(text="any_value(text)"))
    # When few blobs are pending, Spark pushes the semi-join below the shuffle of the texts.
    pending_blobs = blobs.join(pending_scans, "blob", "left_semi").join(
        pending_scans, "blob"
    )
    all_matches_expr = f"concat({', '.join(map(_matches, rules))})"
    matches = pending_blobs.selectExpr(
        "blob", "due", f"inline_outer({all_matches_expr})"
    )
    end_offset = "sum(advance) OVER (PARTITION BY blob, rule ORDER BY nth ROWS UNBOUNDED PRECEDING)"
    span = "if(long_enough, struct(rule, `end` - size AS start, `end`), NULL)"
    return (
        matches.selectExpr("*", f"{end_offset} AS `end`")
        .groupBy("blob", *named_columns(scanned="due"))
        .agg(*named_columns(spans=f"collect_list({span})"))
    )


def _matches(rule: Rule) -> str:
    """Build a SQL expression for the matches of a pending rule.

    Each match has its span length and its end offset relative to the end of the previous match.
    Spark does not report match offsets, but splitting on the pattern gives the gaps between them.
    """
    pattern = literal(rule.pattern)
    version = literal(rule.version)
    match_parts = f"""arrays_zip(
        split(text, {pattern}),
        regexp_extract_all(text, {pattern}, 0),
        regexp_extract_all(text, {pattern}, {rule.group}))"""
    match_structs = f"""transform({match_parts}, (piece, nth) -> struct(
        {version} AS rule, nth AS nth, length(piece.`0`) + length(piece.`1`) AS advance,
        length(piece.`{1 if rule.whole_match else 2}`) AS size,
        length(piece.`2`) >= {rule.min_length} AS long_enough))"""
    return f"if(array_contains(due, {version}) AND text RLIKE {pattern}, {match_structs}, array())"


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each blob's findings for the current rule versions, omitting blobs with none."""
    kind_by_version = {rule.version: rule.kind for rule in rules}
    rank = map_lookup(
        "rule", {version: index for index, version in enumerate(kind_by_version)}
    )
    finding = f"struct({map_lookup('rule', kind_by_version)} AS kind, start, `end`)"
    sorted_findings = (
        f"sort_array(collect_set(struct(start, {rank} AS rank, {finding} AS finding)))"
    )
    return (
        ledger.selectExpr("blob", "inline(spans)")
        .filter(is_in("rule", kind_by_version))
        .groupBy("blob")
        .agg(*named_columns(findings=f"{sorted_findings}.finding"))
    )
