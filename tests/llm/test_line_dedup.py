import random
import re
from collections import Counter

import pytest

from guildbook.llm import line_dedup
from guildbook.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)


def within(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return False
    pos = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), None)
    offsets = ((1, 1), (1, 0), (0, 1))
    return pos is None or any(
        within(a[pos + i :], b[pos + j :], max_edits - 1) for i, j in offsets
    )


def brute_force(texts, max_edits):
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not (
                line.strip()
                and any(within(line, seen_line, max_edits) for seen_line in seen)
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        results.append("\n".join(retained_lines))
    return results


def add_typos(line, n_edits, rng):
    """Apply up to ``n_edits`` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(("edits", "most_words"), [(0, 30), (1, 30), (2, 8)])
def test_deduplicated_texts_match_brute_force(spark, edits, most_words, written_plans):
    rng = random.Random(edits)
    originals = ["", "a", "ab", "aaa" * most_words]
    originals += [generate_text(1 + n % most_words, n, "abé") for n in range(30)]
    lines = [
        add_typos(rng.choice(originals), rng.randint(0, 3), rng) for _ in range(600)
    ]
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = dedup_lines(documents(spark, texts), edits).sort("doc_id").collect()
    assert [row.text for row in result] == brute_force(texts, edits)
    assert not re.search("Python|Pandas|Arrow", "".join(written_plans))


def test_detects_single_insertion_at_every_line_length(spark):
    lines = [
        generate_text(200, size)[:size]
        for size in range(20, 5 * line_dedup.MAX_REMAINDER_LENGTH)
    ]
    texts = [f"{line}\n{line}#\n#{line}" for line in lines]
    result = dedup_lines(documents(spark, texts)).sort("doc_id").collect()
    assert [row.text for row in result] == lines


def test_verifies_candidates_and_matches_against_removed_lines(spark):
    texts = ["0123456789ab", "0123456789ba\n0123456789bc", "0123456789dc\n\n \nok\nok"]
    result = dedup_lines(documents(spark, texts), min_chars=3).sort("doc_id").collect()
    assert [(row.n_lines, row.removed_lines) for row in result] == [
        (1, []),
        (2, [1]),
        (5, [0]),
    ]


def test_frequent_variant_avoids_all_pairs_comparison(spark, monkeypatch):
    texts = [f"the same but for {chr(0x4E00 + n)} here" for n in range(2000)]
    original_within = line_dedup._within
    pair_counts = []

    def within_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_within(pairs, *args)

    monkeypatch.setattr(line_dedup, "_within", within_spy)
    assert dedup_lines(documents(spark, texts)).where("text <> ''").first().doc_id == 0
    assert pair_counts == [1999]


def test_handles_edge_cases(spark):
    long_text = generate_text(20_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, "nameless", None, None),
        (3, "nameless\nown"),
        (4, long_text),
    ]
    rows += [
        (5, f"{long_text[:70_000]}!{long_text[70_000:]}\nend"),
        *[(6, "twice\ntwice")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS n_lines"
    )
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert Counter(
        (row.doc_id, row.text, row.n_lines) for row in result.collect()
    ) == Counter(
        [
            (1, None, 0),
            (2, "", 1),
            (None, "nameless", 1),
            (3, "own", 2),
            (4, long_text, 1),
        ]
        + [(5, "end", 2), *[(6, "twice", 2)] * 2]
    )
    assert collect_by_id(dedup_lines(documents(spark, []))) == {}
