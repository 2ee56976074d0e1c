"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

from guildbook.llm import queries
from guildbook.llm.secret_rules import GENERIC_RULES, Rule
from guildbook.llm.secret_scan import read_ledger, scan_secrets
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_scan(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_findings_match_reference_scan(spark, tmp_path, written_plans):
    fragments = ["Token", "api_key", "PASSWD", "=", " : ", '"', " ", "\n", "é😀"]
    fragments += ["AKIA", "X" * 8, "0f" * 6]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        "token=token =abcdefg",
        "secret=" + "ab" * 12,
        "to\N{KELVIN SIGN}en=abcdef",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_id(queries.secret_scan(spark, str(tmp_path)))
    for n, text in enumerate(texts):
        spans = reference_scan(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        assert results[n][1:] == (
            *(counts[kind] for kind in REFERENCE_RULES),
            digest,
            serialized,
        )
    assert all(sum(row[column] for row in results.values()) > 3 for column in (1, 2, 3))
    assert not re.search("Python|Pandas|Arrow", "".join(written_plans))


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    texts = ["😀 password=abcde token = '" + "0f" * 12 + "'"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = queries.secret_scan(spark, str(tmp_path)).collect()
    spans = "assign:17:50,hex:26:50"
    assert row[1:] == (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_detects_known_secret_formats(spark):
    secrets = {
        "private_key": "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
        "jwt": ".".join(["eyJ" + "x" * 10] * 3),
        "bearer": "z" * 24,
        "url_password": "made-up",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "google_api_key": "AIza" + "X" * 35,
    }
    templates = {"bearer": "Bearer {}", "url_password": "ftp://me:{}@example.com"}
    text = " ".join(
        templates.get(kind, "{}").format(secret) for kind, secret in secrets.items()
    )
    (row,) = scan_secrets(documents(spark, [text])).collect()
    assert {
        finding.kind: text[finding.start : finding.end] for finding in row.findings
    } == secrets


def test_incremental_scan_only_processes_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    secret_text = "password = made-up"

    def run_scan(history, rules):
        versions_df = spark.createDataFrame(
            history, "commit int, path string, text string"
        )
        result = scan_secrets(
            versions_df, ledger_path, rules, ["commit", "path"]
        ).collect()
        pairs = (
            read_ledger(spark, ledger_path)
            .selectExpr("blob", "explode(scanned)")
            .collect()
        )
        assert len({(bytes(blob), rule) for blob, rule in pairs}) == len(pairs)
        return {
            row[:2]: [finding.kind for finding in row.findings] for row in result
        }, len(pairs)

    history = [(1, "a", secret_text), (1, "b", secret_text), (2, "a", "pin 1234")]
    expected = {(1, "a"): ["assign"], (1, "b"): ["assign"], (2, "a"): []}
    assert (
        run_scan(history, GENERIC_RULES)
        == run_scan(history, GENERIC_RULES)
        == (expected, 2 * 3)
    )

    history += [(3, "moved", secret_text), (3, "c", "new")]
    expected |= {(3, "moved"): ["assign"], (3, "c"): [], (2, "a"): ["pin"]}
    assert run_scan(history, [*GENERIC_RULES, Rule("pin", r"\d{4}")]) == (
        expected,
        3 * 4,
    )

    updated_rules = [*GENERIC_RULES, Rule("pin", r"\d{6}")]
    assert run_scan(history, updated_rules) == (expected | {(2, "a"): []}, 3 * 5)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(100_000, 1) + " token=made-up" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "secret:abcdef", None, None),
        (3, long_text),
        (3, long_text),
    ]
    result = scan_secrets(with_clashing_columns(documents(spark, rows))).collect()
    assert Counter(
        (row.doc_id, *map(tuple, row.findings)) for row in result
    ) == Counter((row[0], *reference_scan(row[1])) for row in rows)
    assert scan_secrets(documents(spark, [])).collect() == []
