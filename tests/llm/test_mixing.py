import re
from collections import Counter, defaultdict

import pytest

from guildbook.llm import queries
from guildbook.llm.mixing import cyclic_weights, mix_sources
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def water_fill(sizes, weights, word_budget, epochs):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (word_budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if level * weights[source] > epochs * sizes[source]
        }
        if not capped:
            return targets | {source: level * weights[source] for source in uncapped}
        targets |= {source: epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def make_weight_table(spark, rows):
    return table(spark, rows, "source string, weight double")


@pytest.mark.parametrize(("budget", "epochs"), [(1, 3), (0.3, 1.5), (5, 2)])
def test_targets_and_sample_sizes_match_water_filling(
    spark, budget, epochs, written_plans
):
    counts = {"huge": 900, "middle": 70, None: 45, "tiny": 3}
    weights = {"huge": 1.0, "middle": 2.0, None: 0.5, "tiny": 4.0}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [(n, generate_text(1 + n % 9, n), "en", s) for n, s in enumerate(sources)],
    )
    mixture = mix_sources(
        docs, make_weight_table(spark, list(weights.items())), budget, epochs
    )
    by_source = defaultdict(list)
    for row in mixture.allotments().collect():
        by_source[row.source].append(row)
    sizes = {
        source: sum(1 + row.doc_id % 9 for row in rows)
        for source, rows in by_source.items()
    }
    targets = water_fill(sizes, weights, budget * sum(sizes.values()), epochs)
    for source, rows in by_source.items():
        assert rows[0].source_size == sizes[source]
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.size * row.copies for row in rows) - targets[source]) <= 9 / 2
        )
        assert all(
            abs(row.copies - targets[source] / sizes[source]) < 1 for row in rows
        )
    copies = Counter(
        {row.doc_id: row.copies for rows in by_source.values() for row in rows}
    )
    assert Counter(row.doc_id for row in mixture.documents().collect()) == copies
    assert not re.search("Python|Pandas|Arrow", "".join(written_plans))


def test_mixing_is_deterministic_across_partition_counts(spark, sample_export):
    baseline = collect_by_id(queries.source_mixing(spark, sample_export))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "1")
    assert (
        collect_by_id(queries.source_mixing(other_session, sample_export)) == baseline
    )
    assert all(0 <= row.taken <= 3 * row.size for row in baseline.values())


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sorted_sources = ["", "B", "a", "a10", "a2", "\uffff", "😀", None]
    docs = documents(
        spark, [(1, "x", "en", source) for source in reversed(sorted_sources * 2)]
    )
    assert dict(cyclic_weights(docs).collect()) == dict(
        zip(sorted_sources, [1, 2, 3] * 3)
    )


def test_handles_edge_cases(spark):
    rows = [
        (1, None, "en", "void"),
        (2, " \t", "en", "void"),
        (3, "a b", "en", "unweighted"),
    ]
    rows += [(None, "a\xa0b\vc", None, None), *[(4, "again", "en", None)] * 2]
    docs = with_clashing_columns(
        documents(spark, [*rows, (5, generate_text(200_000, 1))])
    )
    weights = [
        ("void", 1.0),
        (None, 1.0),
        (None, 1.0),
        ("web", 1.0),
        ("unweighted", None),
    ]
    mixture = mix_sources(docs, make_weight_table(spark, weights))
    actual = Counter(
        (row.doc_id, row.size, row.copies) for row in mixture.allotments().collect()
    )
    assert actual == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (3, 2, 0),
            (None, 2, 3),
            (4, 1, 3),
            (4, 1, 3),
            (5, 200_000, 1),
        ]
    )
    assert (mixture.documents().columns, mixture.documents().count()) == (
        docs.columns,
        10,
    )

    empty_docs = documents(spark, [])
    assert (
        mix_sources(empty_docs, cyclic_weights(empty_docs)).documents().collect() == []
    )
