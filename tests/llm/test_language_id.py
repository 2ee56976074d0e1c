import zlib
from collections import Counter

import numpy as np
import pytest

from guildbook.llm import queries
from guildbook.llm.language_id import (
    WINDOW_BYTES,
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

# Alphabets of two synthetic languages.
LETTERS = {"north": "ksthua", "south": "lmnéoa"}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, generate_text(60, n, LETTERS[lang]), lang)
        for n in range(30)
        for lang in LETTERS
    ]
    return documents(
        spark, [*rows, (1, None, "none"), (2, "123", "digits"), (None, "lmn", None)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(with_clashing_columns(examples), steps=100)


def test_held_out_accuracy(spark, larger_export):
    predictions = collect_by_id(queries.language_id(spark, larger_export))
    docs = queries.read_table(spark, larger_export, "documents").collect()
    held_out = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 4 == 2]
    assert {doc.doc_id for doc in held_out} == {
        n for n, row in predictions.items() if row.held_out
    }
    assert (
        np.mean([predictions[doc.doc_id].lang_pred == doc.lang for doc in held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    model = LanguageModel(
        model.languages, *(0.5 * p.astype(float) for p in model.parameters())
    )
    windows = rng.integers(257, size=(6, WINDOW_BYTES))
    labels = np.arange(6) % 2

    def compute_loss():
        _, probabilities = model._decide(model._convolve(windows)[1].max(axis=0))
        return -np.log(probabilities[np.arange(6), labels]).mean()

    for param, gradient in zip(model.parameters(), model.gradients(windows, labels)):
        delta = 1e-7 * rng.normal(size=param.shape) * (param != 0)
        loss_before = compute_loss()
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def test_training_sample_is_bounded_balanced_and_order_independent(spark, examples):
    skewed = examples.union(
        documents(spark, [(n, generate_text(9, n), "many") for n in range(2000)])
    )
    first_model, second_model = (
        train_language_model(df, max_examples=24, steps=3)
        for df in (skewed, skewed.repartition(5))
    )
    assert first_model.languages == ("many", "north", "south")
    assert np.array_equal(first_model.filters, second_model.filters)


def test_handles_edge_cases(spark, model):
    north, south = (generate_text(5, 1, alphabet) for alphabet in LETTERS.values())
    mixed_text = f"{generate_text(20_000, 1, LETTERS['north'])} {generate_text(100_000, 1, LETTERS['south'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 😀"),
        (None, north, None, None),
        (4, mixed_text, "north"),
    ]
    docs = with_clashing_columns(documents(spark, [*rows, (5, south), (5, south)]))
    result = identify_languages(docs, model).collect()
    assert Counter((row.doc_id, row.lang_pred) for row in result) == Counter(
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "north"),
            (4, "south"),
            *[(5, "south")] * 2,
        ]
    )
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), (["only one"], ("en", 1))]
)
def test_handles_insufficient_training_data(spark, rows, expected):
    model = train_language_model(documents(spark, rows))
    assert identify_languages(documents(spark, ["text"]), model).first()[1:] == expected
