import random
from collections import Counter

import pytest

from guildbook.llm.decontamination import drop_contaminated, find_contamination
from guildbook.llm.words import ALPHANUMERIC
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string")


def brute_force(text, items, window):
    words = split_words(text, ALPHANUMERIC)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item, ALPHANUMERIC)
        size = min(window, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return len(words), hit_positions, sorted(matched_ids)


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(13, 1 << 20), (7, 1 << 20), (13, 300)]
)
def test_hits_match_brute_force(spark, window, part_bytes):
    rng = random.Random(window)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B,", "é", "c-a"], k=n_words))

    items = [(5 * n, make_text(n)) for n in (*range(4, 16), 30, 60)] + [
        (3, "rare"),
        (4, "x y"),
    ]
    items.append((1, items[-3][1]))
    texts = [
        f"{make_text(rng.randrange(150))} {item[rng.randrange(3) * 6 :]} {make_text(rng.randrange(3))}"
        for _, item in items * 6
    ] + ["x", "y"]
    options = {"window_words": window, "part_bytes": part_bytes}
    rows_by_id = collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, items), **options)
    )
    for n, text in enumerate(texts):
        row, (n_words, hit_positions, item_ids) = rows_by_id[n], brute_force(
            text, items, window
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {pos for span in row.spans for pos in range(*span)} == hit_positions


def test_flags_contamination_at_five_percent_overlap(spark):
    item = generate_text(13, 1)
    texts = [
        f"{item} {generate_text(247, 2)}",
        f"{item} {generate_text(248, 2)}",
        item.rsplit(" ", 1)[0],
    ]
    rows_by_id = collect_by_id(
        find_contamination(documents(spark, texts), benchmark(spark, [(1, item)]))
    )
    actual = {n: (row.n_hit, row.contaminated) for n, row in rows_by_id.items()}
    assert actual == {0: (13, True), 1: (13, False), 2: (0, False)}


def test_handles_edge_cases(spark):
    item = generate_text(20, 1)
    items = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "nameless item"),
        (4, item),
        (4, item),
    ]
    items = with_clashing_columns(benchmark(spark, items))
    rows = [
        (1, None),
        (2, ""),
        (None, "nameless item", None, None),
        (3, item),
        (3, item),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (4, f"{generate_text(200_000, 2)} {item}")])
    )
    result = find_contamination(docs, items).collect()
    actual = Counter((row.doc_id, row.n_hit, *row.item_ids) for row in result)
    assert actual == Counter(
        [(1, 0), (2, 0), (None, 2), (3, 20, "4"), (3, 20, "4"), (4, 20, "4")]
    )

    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 4]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 6
    assert find_contamination(documents(spark, []), items).collect() == []
