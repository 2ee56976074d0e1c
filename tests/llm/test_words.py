import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from guildbook.llm.arrays import union_components
from guildbook.llm.frames import SLICE_BYTES, text_slices
from guildbook.llm.words import ALPHANUMERIC, NON_BLANK, TokenizedTexts
from tests.llm.corpus import brute_force_components, split_words

TEXTS = st.lists(st.none() | st.text("aB_9 \t\n\x00.éÉ\xa0😀", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([ALPHANUMERIC, NON_BLANK]))
def test_tokenization_matches_regex_reference(texts, word_chars):
    expected = [split_words(text, word_chars) for text in texts]
    tokens = TokenizedTexts.of(pa.array(texts, pa.string()), word_chars)
    decoded = [
        word.decode() for word in tokens.spell(np.arange(len(tokens))).to_pylist()
    ]
    assert decoded == sum(expected, [])
    assert tokens.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(decoded, tokens.hashes())))
        == len(set(decoded))
        == len(set(tokens.hashes()))
    )


def test_every_byte_of_a_long_word_is_hashed():
    words = [
        "a" * n + "b" + "a" * (size - n)
        for size in (15, 63, 64, 99)
        for n in range(size)
    ]
    assert len(set(TokenizedTexts.of(pa.array(words), NON_BLANK).hashes())) == len(
        words
    )


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * SLICE_BYTES * 2, None, "", *["y" * 1000] * 2000])
    slices = list(text_slices(texts))
    assert len(slices) > 3
    assert pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1))
def test_union_find_matches_brute_force_connected_components(edges):
    roots = np.arange(12)
    union_components(roots, *np.array(list(edges)).T)
    expected = brute_force_components(range(12), lambda a, b: {(a, b), (b, a)} & edges)
    assert dict(enumerate(roots)) == expected
