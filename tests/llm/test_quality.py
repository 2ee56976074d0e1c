import random
from collections import Counter

import numpy as np
import pytest

from guildbook.llm import queries
from guildbook.llm.quality import NEUTRAL_NGRAMS, PASSAGE_NGRAMS, resample_by_quality
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

# Synthetic vocabularies for high-quality text and spam.
GOOD = generate_text(30, 1).split()
SPAM = "BUY!! NOW!! $$$ FREE!! click".split()


def text_of(vocabulary, seed, n_words=60):
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int, toxic int")


def test_accuracy_on_held_out_labels(spark, larger_export):
    docs, labels_df = (
        queries.read_table(spark, larger_export, t) for t in ("documents", "labels")
    )
    result = resample_by_quality(docs, labels_df.filter("doc_id % 3 > 0"))
    decisions = collect_by_id(result.decisions())
    held_out = labels_df.filter("doc_id % 3 = 0").collect()
    clean = [decisions[row.doc_id] for row in held_out if row.quality and not row.toxic]
    assert np.mean([row.kept for row in clean]) >= 0.97
    assert not any(row.toxic for row in clean)
    assert np.mean([decisions[row.doc_id].kept for row in held_out if row.toxic]) <= 0.5
    assert (
        np.mean([decisions[row.doc_id].kept for row in held_out if not row.quality])
        <= 0.2
    )
    assert collect_by_id(result.documents()).keys() == {
        n for n, row in decisions.items() if row.kept
    }


def test_log_weights_match_target_to_raw_likelihood_ratio(spark):
    texts = [text_of(GOOD, 0), text_of(GOOD + SPAM, 1), text_of(SPAM, 2), "click"]
    ngrams = [[*words, *zip(words, words[1:])] for words in map(str.split, texts)]
    target = Counter(ngrams[0])
    raw = Counter(sum(ngrams, []))
    scale = target.total() / raw.total()
    result = resample_by_quality(
        documents(spark, texts), labels(spark, [(0, 1, 0)]), k=2
    )
    decisions = result.decisions().sort("rank").collect()
    for row in decisions:
        doc_ngrams = ngrams[row.doc_id]
        log_ratio = sum(
            np.log((target[gram] + 1) / (raw[gram] * scale + 1)) for gram in doc_ngrams
        )
        expected = log_ratio * PASSAGE_NGRAMS / (len(doc_ngrams) + NEUTRAL_NGRAMS)
        assert row.log_weight == pytest.approx(expected, abs=0.01)
    assert [(row.rank, row.kept) for row in decisions] == [
        (n, n <= 2) for n in (1, 2, 3, 4)
    ]
    assert decisions == sorted(decisions, key=lambda row: -row.gumbel_key)


@pytest.mark.parametrize("k", [None, 1000])
def test_fluent_text_with_a_few_toxic_words_is_never_sampled(spark, k):
    # Synthetic insults with varying case and punctuation.
    insults = ["blorp snarg", "Blorp, SNARG!", "snarg. (blorp)"]
    rows = [(n, text_of(GOOD, n, 150)) for n in range(80)]
    rows += [(n, f"{text_of(GOOD, n, 150)} {insults[n % 3]}") for n in range(80, 100)]
    rows += [(100, f"{text_of(GOOD, 100, 20)} blorp")]
    rows += [(101, f"blorp {text_of(GOOD, 101, 20_000)} snarg")]
    rows += [(102, text_of(GOOD, 102, 20_000) + " snarg" * 300)]
    label_rows = [*((n, 1, 0) for n in range(60)), *((n, 1, 1) for n in range(80, 90))]
    result = resample_by_quality(documents(spark, rows), labels(spark, label_rows), k)
    decisions = collect_by_id(result.decisions())
    assert {n for n, row in decisions.items() if row.toxic} == {*range(80, 100), 102}
    assert all(
        row.toxic == (row.rank is None) != row.kept for row in decisions.values()
    )
    assert collect_by_id(result.documents()).keys() == {*range(80), 100, 101}


def test_sampling_noise_is_gumbel_distributed_and_seeded(spark):
    docs = documents(spark, ["same text"] * 3000)
    labels_df = labels(spark, [(0, 1, 0)])
    baseline, repartitioned, reseeded = (
        collect_by_id(resample_by_quality(df, labels_df, k=100, seed=seed).decisions())
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    noise = [row.gumbel_key - row.log_weight for row in baseline.values()]
    assert (np.mean(noise), np.std(noise)) == pytest.approx(
        (np.euler_gamma, 1.2825), abs=0.08
    )
    assert (
        baseline == repartitioned and sum(row.kept for row in baseline.values()) == 100
    )
    assert sum(row.kept and reseeded[n].kept for n, row in baseline.items()) < 20


def test_handles_edge_case_rows(spark):
    rows = [(n, text_of(GOOD if n < 20 else SPAM, n)) for n in range(30)]
    rows += [(30, None), (31, " "), (None, text_of(GOOD, 31), None, None), rows[15]]
    rows += [
        (32, text_of(GOOD, 32, 100_000)),
        (33, f"{rows[0][1]} {text_of(SPAM, 33, 5000)}"),
    ]
    label_rows = [
        *((n, 1, None) for n in range(12)),
        *((n, 0, 0) for n in range(20, 25)),
    ]
    label_rows += [
        (None, 1, 0),
        (13, None, None),
        (20, 1, 0),
        (26, 1, 1),
        (30, 1, 0),
        (99, 0, 0),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sampled_df = resample_by_quality(
        docs, with_clashing_columns(labels(spark, label_rows))
    ).documents()
    assert sampled_df.columns == docs.columns
    assert Counter(row.doc_id for row in sampled_df.collect()) == Counter(
        [*range(20), None, 15, 32]
    )


def test_handles_empty_tables(spark):
    unlabelled = resample_by_quality(
        documents(spark, ["a", "b c", None]), labels(spark, [])
    )
    assert collect_by_id(unlabelled.documents()).keys() == {0, 1}
    empty = resample_by_quality(documents(spark, []), labels(spark, [(1, 1, 0)]))
    assert empty.decisions().collect() == empty.documents().collect() == []
