"""License detection using a positional inverted index of rare words.

The first pass over the corpus computes the inverse document frequency (IDF) of each template word.
The second pass looks up each text's words in an index of the rarest template words. Each posting
holds a template and a word offset, which give a candidate start position in the text. The remaining
template words are matched relative to that position, and key phrases must match exactly.
Neither pass shuffles any text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from guildbook.llm.arrays import (
    expand_ranges,
    to_list_array,
    run_starts,
    to_struct_array,
)
from guildbook.llm.frames import Columns, count_slots, scan_texts
from guildbook.llm.license_templates import TEMPLATES, Template
from guildbook.llm.words import ALPHANUMERIC, TokenizedTexts

_RESULT_SCHEMA = """n_words bigint, matches array<struct<
    template string, label string, first_word bigint, end_word bigint, score double>>"""
_MATCH_DTYPE = np.dtype(
    [(name, np.int64) for name in ("text", "template", "key", "first", "end")]
    + [("score", float)]
)
_COMPARISON_BATCH_SIZE = 1 << 21


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.6,
    max_drift: int = 8,
) -> DataFrame:
    """Find all template matches in each text and return ``doc_id``, ``n_words`` and ``matches``.

    Each match has a ``template``, a ``label``, a word range [``first_word``, ``end_word``) and a
    ``score`` of at least ``min_score``. The score is the IDF-weighted fraction of template words
    matched. Insertions and deletions may shift words by up to ``max_drift`` positions. Matches are
    ordered by the position of their first key phrase.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty texts
    have no words and no matches. Long texts are not truncated. Other columns are ignored.
    """
    if not templates or not 0 < min_score <= 1:
        raise ValueError(
            "there must be a template, and min_score must be above 0 and at most 1"
        )
    template_texts = pa.array([template.text for template in templates])
    vocabulary = np.unique(TokenizedTexts.of(template_texts, ALPHANUMERIC).hashes())
    idf = _inverse_document_frequencies(docs, vocabulary)
    patterns = [
        _TemplatePattern.of(template, vocabulary, idf, max_drift)
        for template in templates
    ]
    index = _InvertedIndex(templates, patterns, vocabulary, min_score)
    results = scan_texts(docs.select("doc_id", "text"), index.search, _RESULT_SCHEMA)
    return results.select("row.doc_id", "n_words", "matches")


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    vocab_size = len(vocabulary)

    def get_frequency_slots(batch: pa.RecordBatch) -> np.ndarray:
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC)
        term_ids = _lookup_term_ids(words, vocabulary)
        known_positions = np.flatnonzero(term_ids >= 0)
        doc_terms = (
            np.unique(
                words.text_of(known_positions) * vocab_size + term_ids[known_positions]
            )
            % vocab_size
        )
        return np.append(doc_terms, np.full(len(batch), vocab_size))

    *doc_frequencies, n_docs = count_slots(
        docs.select("text"), get_frequency_slots, vocab_size + 1
    )
    return 1 + np.log((1 + n_docs) / (1 + np.array(doc_frequencies)))


def _lookup_term_ids(words: TokenizedTexts, vocabulary: np.ndarray) -> np.ndarray:
    """Return each word's vocabulary index, or -1 if it is out of vocabulary."""
    hashes = words.hashes()
    indices = np.searchsorted(vocabulary[:-1], hashes)
    return np.where(vocabulary[indices] == hashes, indices, -1)


@dataclass(frozen=True)
class _TemplatePattern:
    """A compiled template: term ids, normalized IDF weights, key phrases and allowed drifts."""

    terms: np.ndarray
    weights: np.ndarray
    key_phrases: list[slice]
    drifts: np.ndarray

    @classmethod
    def of(
        cls, template: Template, vocabulary: np.ndarray, idf: np.ndarray, max_drift: int
    ) -> _TemplatePattern:
        segments = TokenizedTexts.of(
            pa.array(re.split(r"\[(.*?)\]", template.text)), ALPHANUMERIC
        )
        phrases = [
            slice(*bounds)
            for bounds in zip(segments.bounds[1::2], segments.bounds[2::2])
        ]
        if not phrases or not segments.counts[1::2].all():
            raise ValueError(
                f"template {template.name} needs key phrases in square brackets"
            )
        term_ids = _lookup_term_ids(segments, vocabulary)
        drift_limit = 0 if segments.counts[1] == len(term_ids) else max_drift
        drifts = np.array(sorted(range(-drift_limit, drift_limit + 1), key=abs))
        return cls(term_ids, idf[term_ids] / idf[term_ids].sum(), phrases, drifts)

    def rarest(self, min_score: float) -> np.ndarray:
        """Return the offsets of just enough of the rarest words that every match contains one."""
        order = np.argsort(-self.weights, kind="stable")
        suffix_sums = np.cumsum(self.weights[order][::-1])[::-1]
        return order[suffix_sums >= min_score - 1e-9]

    def align(
        self,
        words: TokenizedTexts,
        term_ids: np.ndarray,
        text_ids: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Align the template at each candidate start and return matches with all key phrases."""
        starts = words.bounds[text_ids, None, None]
        ends = words.bounds[text_ids + 1, None, None]
        expected = origins[:, None] + np.arange(len(self.terms))
        positions = expected[:, None, :] + self.drifts[:, None]
        is_match = term_ids.take(positions, mode="clip") == self.terms
        is_match &= (positions >= starts) & (positions < ends)
        phrase_hits = np.array(
            [is_match[:, :, phrase].all(axis=2) for phrase in self.key_phrases]
        )
        term_hits = is_match.any(axis=1)
        nearest_positions = (
            expected + self.drifts[is_match.argmax(axis=1)] - starts[:, 0]
        )

        matches = np.zeros(len(text_ids), _MATCH_DTYPE)
        matches["text"] = text_ids
        matches["key"] = (
            expected[:, self.key_phrases[0].start]
            + self.drifts[phrase_hits[0].argmax(1)]
        )
        matches["first"] = nearest_positions.min(
            axis=1, where=term_hits, initial=len(words)
        )
        matches["end"] = nearest_positions.max(axis=1, where=term_hits, initial=0) + 1
        matches["score"] = (term_hits * self.weights).sum(axis=1).round(9)
        return matches[phrase_hits.any(axis=2).all(axis=0)]


class _InvertedIndex:
    """Maps each rare word to its postings, which are (template, word offset) pairs."""

    def __init__(
        self,
        templates: Sequence[Template],
        patterns: list[_TemplatePattern],
        vocabulary: np.ndarray,
        min_score: float,
    ):
        self.patterns = patterns
        self.vocabulary = vocabulary
        self.min_score = min_score
        self.names = pa.array([template.name for template in templates])
        self.labels = pa.array([template.label for template in templates])
        postings = sorted(
            (pattern.terms[offset], template_id, offset)
            for template_id, pattern in enumerate(patterns)
            for offset in pattern.rarest(min_score)
        )
        term_ids, self.templates, self.offsets = np.array(postings).T
        self.first_posting = np.searchsorted(term_ids, np.arange(len(vocabulary) + 1))

    def search(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        matches = self._matches(words)
        # Different drifts can hit the same key phrase, so keep only the highest-scoring alignment.
        order = np.lexsort((-matches["score"], matches["template"], matches["key"]))
        matches = matches[order][
            run_starts(matches["key"][order], matches["template"][order])
        ]
        match_structs = to_struct_array(
            template=self.names.take(matches["template"]),
            label=self.labels.take(matches["template"]),
            first_word=matches["first"],
            end_word=matches["end"],
            score=matches["score"],
        )
        return {
            "n_words": words.counts,
            "matches": to_list_array(matches["text"], len(texts), match_structs),
        }

    def _matches(self, words: TokenizedTexts) -> np.ndarray:
        term_ids = _lookup_term_ids(words, self.vocabulary)
        known_positions = np.flatnonzero(term_ids >= 0)
        known_terms = term_ids[known_positions]
        hit_indices, postings = expand_ranges(
            self.first_posting[known_terms], self.first_posting[known_terms + 1]
        )
        positions = known_positions[hit_indices]
        template_ids = self.templates[postings]
        candidates = np.column_stack(
            [words.text_of(positions), positions - self.offsets[postings]]
        )
        match_batches = [np.zeros(0, _MATCH_DTYPE)]
        for template_id in np.unique(template_ids):
            pattern = self.patterns[template_id]
            template_candidates = np.unique(
                candidates[template_ids == template_id], axis=0
            )
            n_comparisons = (
                len(template_candidates) * len(pattern.terms) * len(pattern.drifts)
            )
            for batch in np.array_split(
                template_candidates, n_comparisons // _COMPARISON_BATCH_SIZE + 1
            ):
                matches = pattern.align(words, term_ids, *batch.T)
                matches["template"] = template_id
                match_batches.append(matches[matches["score"] >= self.min_score])
        return np.concatenate(match_batches)
