import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)

VOCABULARY = generate_text(40, 1).split()


def make_valid_text(seed, n_words=150):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 40), 0) for n in (*range(20), 40, 41)]
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    spark.createDataFrame(
        [(1, make_valid_text(999, 30))], "item_id bigint, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    clean = [
        (n, make_valid_text(n), "en", ["web", "web", "books", None][n % 4])
        for n in range(40)
    ]
    clean += [
        (None, make_valid_text(100), None, None),
        (70, make_valid_text(70, 60_000)),
    ]
    # Synthetic spam.
    low_quality = [
        *((n, f"BUY!! NOW!! {n} " * 30) for n in range(40, 45)),
        (45, None),
        (46, ""),
    ]
    duplicates = [
        (50, make_valid_text(1)),
        (51, replace_random_words(make_valid_text(2), 1, 0)),
        clean[30],
    ]
    contaminated = [(60, f"{make_valid_text(60)} {make_valid_text(999, 30)}")]
    docs = with_clashing_columns(
        documents(spark, clean + low_quality + duplicates + contaminated)
    )
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert ids["quality"] == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert ids["near_dedup"] == Counter(row[0] for row in clean + contaminated)
    assert ids["decontamination"] == Counter(row[0] for row in clean)
    assert ids["mixing"].keys() <= ids["decontamination"].keys()
    assert max(ids["mixing"].values()) == 3
    assert ids["sharding"] == ids["mixing"] and docs.columns == [
        *columns,
        "shard",
        "slot",
    ]


def test_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
