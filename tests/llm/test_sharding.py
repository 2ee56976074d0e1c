import zlib
from collections import Counter

import pyarrow.parquet as pq

from guildbook.llm import queries
from guildbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

SOURCES = {"hot": 700, "books": 210, None: 70, "tiny": 23}


def mixed_source_documents(spark):
    sources = [source for source, size in SOURCES.items() for _ in range(size)]
    return documents(
        spark, [(n, "text", "en", source) for n, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_shards_and_shard_halves_are_stratified_by_source(spark):
    rows = assign_shards(mixed_source_documents(spark), 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    half_counts = Counter((row.shard, row.slot >= 72, row.source) for row in rows)
    for source, size in SOURCES.items():
        for shard in range(7):
            first = half_counts[shard, False, source]
            second = half_counts[shard, True, source]
            assert abs(first + second - size / 7) <= 2 and abs(first - size / 14) <= 2


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    baseline = collect_by_id(assign_shards(mixed_source_documents(spark), 7))
    assert (
        collect_by_id(assign_shards(mixed_source_documents(spark).repartition(5), 7))
        == baseline
    )
    reseeded = collect_by_id(assign_shards(mixed_source_documents(spark), 7, seed=1))
    assert (
        sum(reseeded[n].shard == row.shard for n, row in baseline.items())
        < len(baseline) / 4
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(mixed_source_documents(spark), 2), str(tmp_path / "shards")
    )
    for shard, size in enumerate((502, 501)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            n for file in files for n in pq.read_table(file)["slot"].to_pylist()
        ] == [*range(size)]


def test_rows_and_assignments_are_each_shuffled_once(spark, late_broadcasts, capsys):
    assign_shards(mixed_source_documents(spark), 7).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_assignments_are_unchanged_when_duplicates_exceed_task_row_limit(
    spark, limit_task_rows
):
    docs = documents(
        spark, [(None, "hot")] * 23 + [(1, "five")] * 5 + [(2, "six")] * 6 + ["once"]
    )
    baseline = Counter(assign_shards(docs, 4).collect())
    limit_task_rows(5)
    assert Counter(assign_shards(docs, 4).collect()) == baseline and len(baseline) == 35


def test_manifest_is_balanced_and_matches_documents(spark, sample_export):
    manifest = queries.stratified_shards(spark, sample_export).collect()
    assert_balanced_and_contiguous(manifest, 40)
    docs = queries.read_table(spark, sample_export, "documents").collect()
    assert sorted((*row[:4], row.grown_shard) for row in manifest) == sorted(
        (
            doc.doc_id,
            len(doc.text.encode()) + 16,
            zlib.crc32(doc.text.encode()),
            "rows",
            None,
        )
        for doc in docs
    )


def test_handles_edge_case_rows(spark):
    rows = [(None, None, None, None), (1, "x", None, "s"), (1, None, "x", "s"), (2, "")]
    rows += [(3, generate_text(200_000, 1)), *[(4, "again")] * 4]
    docs = with_clashing_columns(documents(spark, rows))
    result = assign_shards(docs.selectExpr("*", "'old' AS Shard"), 12)
    assert result.columns == [*docs.columns, "shard", "slot"]
    sharded = result.collect()
    assert_balanced_and_contiguous(sharded, 12)
    assert Counter(str(row[:-2]) for row in sharded) == Counter(
        str(r[:]) for r in docs.collect()
    )
    assert assign_shards(documents(spark, []), 3).collect() == []
