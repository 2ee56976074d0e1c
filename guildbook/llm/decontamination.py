"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

The patterns are sliding windows over the benchmark items (Wu and Manber, "A fast algorithm for
multi-pattern searching", 1994). The block of words ending at the cursor is looked up in the shift
table, which gives how far the cursor can advance without skipping a match. On a zero shift, the
block's bucket holds the patterns that end with it, and those whose prefix hash also matches are
verified word by word. Each task searches its own partition, so the search needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from guildbook.distributed.workspace import collect_aggregates, materialize
from guildbook.functions.expressions import named_columns, union_all, with_columns
from guildbook.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    to_list_array,
    to_struct_array,
)
from guildbook.llm.frames import Columns, fingerprint, scan_texts, unpack_row
from guildbook.llm.words import ALPHANUMERIC, TokenizedTexts

BLOCK_WORDS = 3
# The scan is vectorized over many cursors, each covering a lane of this many words.
_LANE_WORDS = 128
_RESULT_SCHEMA = """n_words bigint, spans array<struct<first_word bigint, end_word bigint>>,
    item_ids array<string>"""
_WORDS_IN_SPANS = """aggregate(spans, struct(0L AS n, 0L AS reach), (so_far, span) -> struct(
    so_far.n + greatest(span.end_word - greatest(span.first_word, so_far.reach), 0) AS n,
    greatest(span.end_word, so_far.reach) AS reach)).n"""


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Report the passages of ``benchmark`` (``item_id``, ``text``) found in each document.

    Words are runs of letters and digits, with ASCII letters lowercased. A window is
    ``window_words`` (default 13) consecutive words of an item, or all words of a shorter item. The
    result has ``doc_id``, ``n_words``, the ``spans`` of words covered by matching windows, the
    matched word count ``n_hit``, the ``item_ids`` as sorted strings, and a ``contaminated`` flag,
    set when the fraction of matched words is nonzero and at least ``min_share`` (default 0.05).

    Tasks hold at most ``part_bytes`` (default 8 MB) of the benchmark plus one item at a time. A
    larger benchmark gives the same result, at the cost of one pass over the corpus per part.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty
    documents and items have no words, and long texts are not truncated. An item with a null id is
    matched but not listed, and items that share an id are listed once. Other columns are ignored.
    """
    flagged_df = _flag_contamination(
        docs.select("doc_id", "text"), benchmark, keep_text=False, **options
    )
    return flagged_df.select(
        "row.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return unpack_row(
        _flag_contamination(docs, benchmark, keep_text=True, **options).filter(
            "NOT contaminated"
        )
    )


def _flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    keep_text: bool,
    window_words: int = 13,
    min_share: float = 0.05,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    if not 1 <= window_words <= 255 or part_bytes < 1:
        raise ValueError(
            "window_words must be from 1 to 255, and part_bytes must be positive"
        )
    search_fns = (
        _BenchmarkMatcher(items, window_words).search
        for items in _split_benchmark(benchmark, part_bytes)
    )
    first_search_fn = next(search_fns)
    extra_hit_dfs = [
        materialize(
            scan_texts(
                docs.select("text", *named_columns(content=fingerprint("text"))),
                search_fn,
                _RESULT_SCHEMA,
            )
            .filter("size(spans) > 0")
            .select("row.content", "spans", "item_ids")
        )
        for search_fn in search_fns
    ]
    scanned_df = scan_texts(
        docs, first_search_fn, _RESULT_SCHEMA, keep_text or bool(extra_hit_dfs)
    )
    if extra_hit_dfs:
        scanned_df = _merge_hits(scanned_df, union_all(extra_hit_dfs))
    threshold = Fraction(str(min_share))
    return with_columns(scanned_df, n_hit=_WORDS_IN_SPANS).selectExpr(
        "*",
        f"n_hit > 0 AND n_hit * {threshold.denominator} >= n_words * {threshold.numerator} AS contaminated",
    )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into as few parts as needed, checking sizes before collecting."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    items_df = materialize(items_df.filter("text <> ''").distinct())
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0)"
    n_parts = 1
    while True:
        partitioned_df = with_columns(
            items_df, part=f"pmod(xxhash64(item_id, text), {n_parts})"
        )
        sizes_df = partitioned_df.groupBy("part").agg(
            *named_columns(size=f"sum({size_expr}) - max({size_expr})")
        )
        if (
            collect_aggregates(sizes_df, largest="max(size)")["largest"] or 0
        ) <= part_bytes:
            return (
                partitioned_df.filter(f"part = {part}").toArrow()
                for part in range(n_parts)
            )
        n_parts *= 2


def _merge_hits(scanned_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    aggregated_df = hits_df.groupBy("content").agg(
        *named_columns(
            more_spans="flatten(collect_set(spans))",
            more_ids="flatten(collect_set(item_ids))",
        )
    )
    union_template = "sort_array(array_union({}, coalesce({}, array())))"
    keyed_df = with_columns(scanned_df, content=fingerprint("row.text"))
    return with_columns(
        keyed_df.join(materialize(aggregated_df), "content", "left"),
        spans=union_template.format("spans", "more_spans"),
        item_ids=union_template.format("item_ids", "more_ids"),
    )


def _hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words at each position in ``starts``."""
    result = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        result = (result + hashes[starts + offset]) * GOLDEN_GAMMA
    return result


class _PatternTable:
    """The Wu-Manber shift table and hash buckets for patterns of one length."""

    def __init__(
        self,
        items: TokenizedTexts,
        starts: np.ndarray,
        length: int,
        item_codes: np.ndarray,
    ):
        self.items, self.length = items, length
        self.block = min(BLOCK_WORDS, (length + 1) // 2)
        hashes = items.hashes()

        token_ids = (
            items.spell(np.arange(len(items))).dictionary_encode().indices.to_numpy()
        )
        windows = np.lib.stride_tricks.sliding_window_view(token_ids, length)[starts]
        _, unique_idx, window_to_pattern = np.unique(
            windows, axis=0, return_index=True, return_inverse=True
        )
        self.firsts = starts[unique_idx]
        pattern_ids, self.holders = np.unique(
            [window_to_pattern, item_codes[items.text_of(starts)]], axis=1
        )
        self.first_holder = np.searchsorted(pattern_ids, np.arange(len(unique_idx) + 1))

        keys = self._keys(hashes, self.firsts)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

        max_shift = length - self.block + 1
        table_bits = (8 * min(len(items), len(unique_idx) * max_shift)).bit_length()
        self.unused_bits = np.uint64(64 - table_bits)
        self.shifts = np.full(1 << table_bits, max_shift, np.uint8)
        for offset in range(max_shift):
            self.shifts[self._slots(hashes, self.firsts + offset)] = (
                max_shift - 1 - offset
            )

    def occurrences(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match."""
        starts = self._stops(hashes)
        starts = starts[starts + self.length <= words.bounds[words.text_of(starts) + 1]]
        keys = self._keys(hashes, starts)
        candidate_idx, entry_idx = expand_ranges(
            self.keys.searchsorted(keys), self.keys.searchsorted(keys, "right")
        )
        starts = starts[candidate_idx]
        pattern_ids = self.by_key[entry_idx]
        for offset in range(self.length if len(starts) else 0):
            expected = self.items.spell(self.firsts[pattern_ids] + offset)
            is_match = pc.equal(words.spell(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table cannot rule out."""
        n_windows = len(hashes) - self.length + 1
        cursors = np.arange(0, n_windows, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, n_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(hashes, cursors + self.length - self.block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return _hash_ngrams(hashes, starts, self.block) >> self.unused_bits

    def _keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (bucket, high bits) and prefix hash (sort order, low bits) into a key."""
        prefix_length = self.length - self.block
        hash_bits = np.uint64(32)
        suffix_hash = (
            _hash_ngrams(hashes, starts + prefix_length, self.block) >> hash_bits
        )
        return (
            suffix_hash << hash_bits
            | _hash_ngrams(hashes, starts, prefix_length) >> hash_bits
        )


class _BenchmarkMatcher:
    """Matcher for one benchmark part. Short items get separate tables to keep other shifts large."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].drop_null().unique().sort()
        item_codes = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        )
        words = TokenizedTexts.of(items["text"], ALPHANUMERIC)
        lengths = np.repeat(np.minimum(words.counts, window_words), words.counts)
        window_fits = words.remaining() >= lengths
        self.tables = [
            _PatternTable(
                words,
                np.flatnonzero(window_fits & (lengths == length)),
                length,
                item_codes,
            )
            for length in np.unique(lengths).tolist()
        ]

    def search(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        hashes = words.hashes()
        hit_mask = np.zeros(len(words), bool)
        doc_item_pairs = [np.zeros((2, 0), np.int64)]
        for table in self.tables:
            starts, pattern_ids = table.occurrences(words, hashes)
            for offset in range(table.length):
                hit_mask[starts + offset] = True
            doc_idx, pattern_ids = np.unique(
                [words.text_of(starts), pattern_ids], axis=1
            )
            match_idx, entry_idx = expand_ranges(
                table.first_holder[pattern_ids], table.first_holder[pattern_ids + 1]
            )
            doc_item_pairs.append(
                np.array([doc_idx[match_idx], table.holders[entry_idx]])
            )
        pairs = np.concatenate(doc_item_pairs, axis=1)
        doc_idx, item_codes = np.unique(pairs[:, pairs[1] >= 0], axis=1)
        return {
            "n_words": words.counts,
            "spans": _build_hit_spans(words, np.flatnonzero(hit_mask)),
            "item_ids": to_list_array(
                doc_idx, len(texts), self.item_ids.take(item_codes)
            ),
        }


def _build_hit_spans(words: TokenizedTexts, hits: np.ndarray) -> pa.ListArray:
    """Merge consecutive matched words into spans for each text."""
    doc_idx = words.text_of(hits)
    _, starts, lengths = np.unique(
        hits - np.arange(len(hits)) + doc_idx, return_index=True, return_counts=True
    )
    first_words = hits[starts] - words.bounds[doc_idx[starts]]
    spans = to_struct_array(first_word=first_words, end_word=first_words + lengths)
    return to_list_array(doc_idx[starts], len(words.counts), spans)
