"""Quality selection by importance resampling.

Fits two bag-of-n-grams models over hashed unigrams and bigrams, one on the target text and one on
the whole raw corpus (Xie, Santurkar, Ma and Liang, "Data selection for language models via
importance resampling", 2023). A document's importance weight is its likelihood ratio under the two
models. Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights. The text column is never shuffled.

A few insults barely affect the likelihood of a long, fluent text, so toxicity is a hard filter:
a document is never selected if it has a high density of hashed words that, in the labelled data,
occur almost exclusively in toxic documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.distributed.ordered import number_rows
from guildbook.distributed.workspace import (
    collect_aggregates,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from guildbook.functions.expressions import named_columns, with_columns
from guildbook.llm.arrays import GOLDEN_GAMMA, run_starts, mix64
from guildbook.llm.frames import (
    Columns,
    count_slots,
    bottom_k_sample,
    scan_texts,
    uniform,
    unpack_row,
)
from guildbook.llm.words import ALPHANUMERIC, NON_BLANK, TokenizedTexts

# Weights are normalized to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256
# Smoothing for very short texts: the number of n-grams with a ratio of 1 added to each text.
NEUTRAL_NGRAMS = 8
# Log ratios are quantized to this step, so their sums are exact regardless of batching and order.
_RESOLUTION = 2.0**-16
_HOLD_OUT_EVERY = 4
# A word is toxic if it is at least this many times as frequent in toxic documents as in the rest,
# and the log-likelihood ratio against equal frequency reaches the evidence threshold.
MIN_TOXIC_WORD_RATIO = 16
MIN_TOXIC_WORD_EVIDENCE = 8
# Smoothing: the number of non-toxic words added to each text before computing its toxic fraction.
NEUTRAL_WORDS = 64


@dataclass(frozen=True)
class QualityModels:
    """N-gram log ratios and toxic-word flags, indexed by hash slot."""

    log_ratios: np.ndarray
    toxic_words: np.ndarray


@dataclass(frozen=True)
class ResamplingResult:
    """The document selection returned by ``resample_by_quality``."""

    docs: DataFrame
    ranked: DataFrame
    models: QualityModels
    seed: int
    lowest_key: float
    max_toxicity: float

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``gumbel_key``, ``rank``, ``kept`` and ``toxic``.

        There is one row per input row. Ranks start at 1 and are null for ineligible rows.
        """
        decision_columns = named_columns(
            rank="number + 1", kept=self._drawn(), toxic=_is_toxic(self.max_toxicity)
        )
        return self.ranked.select(
            "doc_id", "log_weight", "gumbel_key", *decision_columns
        )

    def documents(self) -> DataFrame:
        """Return the selected rows with all their columns. Rescoring is cheaper than a join."""
        scored = _score_documents(self.docs, self.models, self.seed, keep_text=True)
        return unpack_row(scored.filter(self._drawn()))

    def _drawn(self) -> str:
        meets_cutoff = f"coalesce(gumbel_key >= double('{self.lowest_key!r}'), false)"
        return f"({meets_cutoff} AND NOT {_is_toxic(self.max_toxicity)})"


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    *,
    max_labels: int = 200_000,
    hash_bits: int = 20,
    seed: int = 0,
) -> ResamplingResult:
    """Sample the ``k`` documents that most resemble those labelled as high quality.

    ``labels`` has ``doc_id`` and the 0/1 columns ``quality`` and ``toxic``. At most ``max_labels``
    labels are sampled. The target set is the non-toxic text with quality 1, minus a 25% holdout.
    ``k`` defaults to the number of documents above the weight threshold that best separates the
    holdout from documents with quality 0. If either class is missing, no weight threshold applies.
    Documents whose toxic-word fraction exceeds the threshold that best separates the holdout from
    toxic documents are never selected, regardless of ``k``. A single toxic word never flags a text.

    Null or blank texts get a null weight and are never selected. Long texts are not truncated. Rows
    tied with the last selected row, such as duplicates, are all kept. Rows with a null id are
    unlabelled. Labels with a null id or quality are ignored, a null ``toxic`` is treated as 0, and
    the worst label is used when an id has several. Other columns pass through unchanged.
    """
    texts = docs.select("doc_id", "text")
    label_sample = F.broadcast(_sample_labelled_docs(texts, labels, max_labels, seed))
    models = _fit_models(texts.join(label_sample, "doc_id", "left"), hash_bits)
    scored = materialize(
        _score_documents(texts, models, seed).select(
            "row.doc_id", "log_weight", "gumbel_key", "toxicity"
        )
    )
    min_weight, max_toxicity = _calibrate_thresholds(
        scored.join(label_sample, "doc_id")
    )
    is_toxic = _is_toxic(max_toxicity)
    if k is None:
        k = (
            scored.filter(F.col("log_weight") > min_weight)
            .filter(f"NOT {is_toxic}")
            .count()
        )
    ranked = number_rows(
        with_columns(scored, descending="-gumbel_key"),
        f"if(gumbel_key IS NULL OR {is_toxic}, NULL, 0)",
        ["descending", "doc_id"],
    )
    cutoff = collect_aggregates(
        ranked.filter(f"number < {int(k)}"), key="nvl(min(gumbel_key), double('inf'))"
    )
    return ResamplingResult(docs, ranked, models, seed, cutoff["key"], max_toxicity)


def _is_toxic(max_toxicity: float) -> str:
    return f"(toxicity > double('{max_toxicity!r}'))"


@keeps_only_result
def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample up to ``limit`` ids, with ``toxic`` and a ``role`` (target, held_out, poor, toxic)."""
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            *named_columns(
                good="min(int(quality)) > 0", toxic="coalesce(max(int(toxic)), 0) > 0"
            )
        )
        .join(docs, "doc_id", "left_semi")
    )
    candidates, metrics = materialize_with_metrics(
        with_columns(doc_labels, draw=uniform(seed, 1, "doc_id")), n="count(*)"
    )
    row_number = "row_number() OVER (PARTITION BY good, toxic ORDER BY draw, doc_id)"
    role = f"""CASE WHEN NOT good THEN 'poor' WHEN toxic THEN 'toxic'
        WHEN {row_number} % {_HOLD_OUT_EVERY} = 2 THEN 'held_out' ELSE 'target' END"""
    return bottom_k_sample(candidates, metrics["n"], limit).select(
        "doc_id", "toxic", *named_columns(role=role)
    )


def _ngram_slots(
    words: TokenizedTexts, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of all unigrams and bigrams in text order, and their count per text."""
    ngrams = np.repeat(words.hashes(), 2).reshape(-1, 2)
    ngrams[:-1, 1] = ngrams[:-1, 0] * GOLDEN_GAMMA + ngrams[1:, 0]
    valid_ngrams = np.delete(ngrams.ravel(), 2 * words.bounds[1:][words.counts > 0] - 1)
    slots = mix64(valid_ngrams) >> np.uint64(64 - hash_bits)
    return slots.view(np.int64), np.maximum(2 * words.counts - 1, 0)


def _word_slots(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash slot of every word, ignoring case and punctuation."""
    words = TokenizedTexts.of(texts, ALPHANUMERIC)
    slots = mix64(words.hashes()) >> np.uint64(64 - hash_bits)
    return np.repeat(np.arange(len(texts)), words.counts), slots.view(np.int64)


def _fit_models(docs: DataFrame, hash_bits: int) -> QualityModels:
    """Fit the models in one pass, counting all n-grams and the labelled documents per word."""
    n_slots = 1 << hash_bits

    def extract_slots(batch: pa.RecordBatch) -> np.ndarray:
        # Preserve case and punctuation because they are strong quality signals.
        slots, ngram_counts = _ngram_slots(
            TokenizedTexts.of(batch["text"], NON_BLANK, lower=False), hash_bits
        )
        ngram_slots = 2 * slots + np.repeat(batch["in_target"].to_numpy(), ngram_counts)
        labelled = batch.filter(batch["toxic"].is_valid())
        text_indices, word_slots = _word_slots(labelled["text"], hash_bits)
        pair_keys = np.sort(text_indices * n_slots + word_slots)
        text_indices, word_slots = np.divmod(pair_keys[run_starts(pair_keys)], n_slots)
        return np.append(
            ngram_slots,
            2 * (n_slots + word_slots) + labelled["toxic"].to_numpy()[text_indices],
        )

    training_docs = docs.select(
        "text",
        *named_columns(
            in_target="int(role <=> 'target')",
            toxic="if(role = 'held_out', NULL, int(toxic))",
        ),
    )
    ngram_freqs, doc_freqs = count_slots(
        training_docs, extract_slots, 4 * n_slots
    ).reshape(2, n_slots, 2)
    return QualityModels(_log_ratios(*ngram_freqs.T), _flag_toxic_slots(*doc_freqs.T))


def _log_ratios(other_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return each slot's quantized log ratio of target probability to raw corpus probability."""
    raw_counts = other_counts + target_counts
    # Scale to the same total so both models are smoothed equally and unseen n-grams get ratio 1.
    scaled_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.rint(
        np.log((target_counts + 1) / (scaled_counts + 1)) / _RESOLUTION
    ).astype(np.int32)


def _flag_toxic_slots(
    non_toxic_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Flag slots that are strongly and significantly overrepresented in toxic documents."""
    total_counts = non_toxic_counts + toxic_counts
    toxic_share = toxic_counts.sum() / max(total_counts.sum(), 1)
    if not 0 < toxic_share < 1:
        return np.zeros(len(toxic_counts), bool)
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / (np.maximum(total_counts, 1) * expected_share)
        )
        for observed, expected_share in (
            (toxic_counts, toxic_share),
            (non_toxic_counts, 1 - toxic_share),
        )
    )
    overrepresented = (
        toxic_counts / toxic_share
        >= MIN_TOXIC_WORD_RATIO * non_toxic_counts / (1 - toxic_share)
    )
    return overrepresented & (log_likelihood_ratio >= MIN_TOXIC_WORD_EVIDENCE)


def _score_documents(
    docs: DataFrame, models: QualityModels, seed: int, keep_text: bool = False
) -> DataFrame:
    hash_bits = len(models.log_ratios).bit_length() - 1

    def score_batch(texts: pa.Array) -> Columns:
        slots, ngram_counts = _ngram_slots(
            TokenizedTexts.of(texts, NON_BLANK, lower=False), hash_bits
        )
        prefix_sums = np.append(
            0, np.cumsum(models.log_ratios.take(slots), dtype=np.int64)
        )
        totals = np.diff(prefix_sums[np.cumsum(ngram_counts)], prepend=0) * _RESOLUTION
        log_weights = totals * PASSAGE_NGRAMS / (ngram_counts + NEUTRAL_NGRAMS)
        text_indices, word_slots = _word_slots(texts, hash_bits)
        n_words = np.bincount(text_indices, minlength=len(texts))
        n_toxic = np.bincount(
            text_indices[models.toxic_words.take(word_slots)], minlength=len(texts)
        )
        return {
            "log_weight": pa.array(log_weights, mask=ngram_counts == 0),
            "toxicity": np.maximum(n_toxic - 1, 0) / (n_words + NEUTRAL_WORDS),
        }

    gumbel_noise = f"-ln(-ln({uniform(seed, 2, 'row.doc_id', 'log_weight')}))"
    scored = scan_texts(
        docs, score_batch, "log_weight double, toxicity double", keep_text
    )
    return with_columns(scored, gumbel_key=f"log_weight + {gumbel_noise}")


def _calibrate_thresholds(labelled: DataFrame) -> tuple[float, float]:
    """Calibrate the minimum log weight and maximum toxicity on labelled non-target documents."""
    calibration_docs = labelled.filter("role <> 'target' AND log_weight IS NOT NULL")
    role_flags = named_columns(held_out="role = 'held_out'", poor="role = 'poor'")
    worst_scores = named_columns(weight="min(log_weight)", toxicity="max(toxicity)")
    scores = (
        calibration_docs.groupBy("doc_id", "toxic", *role_flags)
        .agg(*worst_scores)
        .drop("doc_id")
        .toArrow()
    )
    toxic, held_out, poor, weight, toxicity = (
        column.to_numpy() for column in scores.columns
    )
    min_weight = _find_best_threshold(weight[poor], weight[held_out])
    return min_weight, -_find_best_threshold(-toxicity[toxic], -toxicity[held_out])


def _find_best_threshold(negatives: np.ndarray, held_out: np.ndarray) -> float:
    """Find the threshold that minimizes errors: negatives above it and held-out positives below."""
    if not len(negatives) or not len(held_out):
        return -np.inf
    scores, score_indices = np.unique(
        np.append(negatives, held_out), return_inverse=True
    )
    # Upweight held-out documents because they also represent the positives in the target set.
    sample_weights = np.repeat([1, -_HOLD_OUT_EVERY], [len(negatives), len(held_out)])
    gains = np.cumsum(np.bincount(score_indices, sample_weights))[:-1]
    if not len(gains) or gains.max() <= 0:
        return -np.inf
    return float(scores[gains.argmax() :][:2].mean())
