from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from guildbook.llm import near_dedup
from guildbook.llm.arrays import list_array_to_matrix
from guildbook.llm.minhash import MinHasher
from guildbook.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from guildbook.llm.words import NON_BLANK
from tests.llm.corpus import (
    documents,
    generate_text,
    replace_random_words,
    brute_force_components,
    with_clashing_columns,
    split_words,
)


def shingles(text, size=5):
    words = split_words(text, NON_BLANK)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(texts):
    sets = list(map(shingles, texts))

    def is_similar(a, b):
        return sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])

    components = brute_force_components(range(len(texts)), is_similar)
    return Counter(
        (n, len(sets[n]), min_id, n == min_id) for n, min_id in components.items()
    )


def make_near_duplicate_corpus():
    """Generate texts for near-duplicate detection.

    Includes edited copies above and below the similarity threshold, texts that share a common
    passage, and a transitive chain of overlapping texts.
    """
    original = generate_text(120, 1)
    passage = generate_text(60, 2)
    chain_words = generate_text(400, 3).split()
    return [
        *(replace_random_words(original, n % 5, n) for n in range(120)),
        *(f"{passage} {generate_text(3 + n % 25, 100 + n)}" for n in range(100)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
    ]


@pytest.mark.parametrize("block_rows", [128, 4])
def test_groups_match_brute_force(spark, block_rows):
    texts = make_near_duplicate_corpus()
    result = near_duplicate_groups(documents(spark, texts), block_rows=block_rows)
    assert Counter(map(tuple, result.collect())) == brute_force(texts)


def test_scales_linearly_with_large_group_and_common_passage(spark, monkeypatch):
    original = generate_text(150, 1)
    passage = generate_text(40, 2)
    texts = [replace_random_words(original, 1, n) for n in range(1500)]
    texts += [f"{passage} {generate_text(20, 10_000 + n)}" for n in range(1500)]
    original_link = near_dedup._link
    tile_row_counts = []

    def link_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_link(tiles, *args)

    monkeypatch.setattr(near_dedup, "_link", link_spy)
    result = near_duplicate_groups(documents(spark, texts), block_rows=32)
    assert [row.doc_id for row in result.filter("kept").sort("doc_id").collect()] == [
        0,
        *range(1500, 3000),
    ]
    assert sum(tile_row_counts) < 20 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(104, 1).split()
    other_words = generate_text(104, 2).split()
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    result = near_duplicate_groups(documents(spark, texts)).sort("doc_id").collect()
    assert [row.component_id for row in result] == [0, 0, 2, 3]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    hasher = MinHasher(5, 0.8, bits, 1e-6, 0)
    errors = []
    for seed in range(60):
        pair = generate_text(200, seed), replace_random_words(
            generate_text(200, seed), 1 + 2 * seed, seed
        )
        sketches = list_array_to_matrix(
            pa.chunked_array([hasher.sign(pa.array(pair))["sketch"]])
        )
        assert sketches.shape[1] == -(-hasher.n_minima * bits // 64)
        a, b = map(shingles, pair)
        errors.append(hasher.estimates(sketches)[0, 1] - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2


def test_pairs_at_threshold_are_lsh_candidates():
    hasher = MinHasher(1, 0.8, 2, 1e-6, 0)
    for n in range(300):
        size = 5 * (1 + n % 20)
        words = [f"w{n}x{k}" for k in range(size)]
        signatures = hasher.sign(
            pa.array([" ".join(words), " ".join(words[: size * 4 // 5])])
        )
        assert set.intersection(*map(set, signatures["bands"].to_pylist()))
        sketches = list_array_to_matrix(pa.chunked_array([signatures["sketch"]]))
        assert hasher.estimates(sketches)[0, 1] >= hasher.least_estimate


def test_handles_edge_cases(spark):
    long_text = generate_text(150_000, 1)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n\t"),
            (5, "Two words"),
            (6, "two\nWORDS"),
        ],
        *[
            (None, "two words", None, None),
            (7, "two"),
            (8, long_text),
            (9, replace_random_words(long_text, 100, 1)),
        ],
        *[
            (10, "again"),
            (10, "again"),
            (11, f"{long_text[:100_000]} {generate_text(100_000, 2)}"),
        ],
    ]
    docs = with_clashing_columns(documents(spark, rows))
    groups = Counter(
        (r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()
    )
    duplicate_of = {6: 5, 9: 8}
    assert groups == Counter((row[0], duplicate_of.get(row[0], row[0])) for row in rows)

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [1, 2, 3, 4, 5, None, 7, 8, 10, 11]
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
