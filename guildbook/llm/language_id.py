"""Language identification with a small byte-level convolutional network.

The network has a byte embedding, convolution filters of several widths, max pooling over each
window, and a softmax output layer (after Kim, "Convolutional neural networks for sentence
classification", 2014). It is trained in NumPy on a bounded sample. For inference, tasks split each
text into fixed-length windows and classify them in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from guildbook.distributed.workspace import materialize_with_metrics, temporary_steps
from guildbook.llm.arrays import expand_ranges
from guildbook.llm.frames import Columns, bottom_k_sample, scan_texts, uniform
from guildbook.llm.words import encode_utf8

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_SIZE = 8

_WIDEST = max(FILTER_WIDTHS)
_PADDING = 256
_BATCH_WINDOWS = 64


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and parameters of a trained network.

    Filters are the columns of one matrix sized for the widest filter; narrower ones are zero-padded.
    """

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def classify(self, texts: pa.Array) -> Columns:
        """Predict each text's language from the byte-weighted mean of its window probabilities."""
        data, starts, ends = _concatenate(texts)
        # Windows overlap so that every filter-width byte n-gram is fully contained in one of them.
        stride = WINDOW_BYTES - _WIDEST + 1
        doc_idx, window_idx = expand_ranges(
            np.zeros_like(starts), -((starts - ends) // stride)
        )
        window_starts = starts[doc_idx] + window_idx * stride
        doc_ends = ends[doc_idx]
        weights = (
            np.minimum(doc_ends - window_starts, stride) / (ends - starts)[doc_idx]
        )
        mean_probs = np.zeros((len(texts), 1 + len(self.languages)))
        for batch_start in range(
            0, len(doc_idx) if self.languages else 0, _BATCH_WINDOWS
        ):
            batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
            _, feature_maps = self._convolve(
                _extract_windows(data, window_starts[batch], doc_ends[batch])
            )
            _, probs = self._decide(feature_maps.max(axis=0))
            np.add.at(mean_probs[:, 1:], doc_idx[batch], probs * weights[batch, None])
        has_letter = pc.match_substring_regex(
            texts.cast(pa.large_string()), r"\pL"
        ).fill_null(False)
        mean_probs[~has_letter.to_numpy(zero_copy_only=False)] = 0
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                mean_probs.argmax(axis=1)
            ),
            "score": mean_probs.max(axis=1).round(4),
        }

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each of ``parameters``."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        window_idx = np.arange(len(labels))[:, None]
        features, probs = self._decide(feature_maps.max(axis=0))
        d_logits = (
            probs - np.eye(len(self.languages), dtype=np.float32)[labels]
        ) / len(labels)
        d_pooled = d_logits @ self.output.T * (features > 0)
        # Max pooling backpropagates only through each filter's argmax patch.
        d_filters = np.einsum(
            "wfp,wf->pf", patches[max_positions, window_idx], d_pooled
        )
        d_patches = (d_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_SIZE)
        token_ids = windows[
            window_idx[:, :, None], max_positions[:, :, None] + np.arange(_WIDEST)
        ].ravel()
        d_embedding = np.transpose(
            [np.bincount(token_ids, d, _PADDING + 1) for d in d_patches.T]
        )
        return [
            d_embedding,
            d_filters * _build_filter_mask(len(self.filter_bias) // len(FILTER_WIDTHS)),
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and feature maps, both indexed by (position, window)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = patches.transpose(1, 0, 2)
        return patches, patches @ self.filters

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 20_000,
    example_bytes: int = 1_024,
    filters_per_width: int = 16,
    steps: int = 1_200,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier using only the ``text`` and ``lang`` columns.

    The sample has at most ``max_examples`` texts, balanced across languages. Each contributes an
    excerpt of at most ``example_bytes`` from a random offset. Duplicates count once. Rows with a
    null ``lang`` or no letters are dropped; if none remain, the model has no languages. Training is
    deterministic for the same rows and seed, regardless of row order.
    """
    examples = _sample_by_language(labelled_df, max_examples, example_bytes, seed)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    filter_mask = _build_filter_mask(filters_per_width)
    n_filters = filter_mask.shape[1]
    initial_params = (
        rng.normal(size=(_PADDING + 1, EMBEDDING_SIZE)),
        rng.normal(size=filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(n_filters),
        rng.normal(size=(n_filters, len(languages))) / n_filters,
        np.zeros(len(languages)),
    )
    model = LanguageModel(
        tuple(languages), *(param.astype(np.float32) for param in initial_params)
    )
    if len(languages) > 1:
        _fit(model, examples["excerpt"], labels, steps, rng)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its probability ``score``, based only on the full text.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no
    languages. Ties go to the first language in code point order. Returns one row per input row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    result_schema = "lang_pred string, score double"
    predictions_df = scan_texts(
        docs.select("doc_id", "text"), model.classify, result_schema
    )
    return predictions_df.select("row.doc_id", "lang_pred", "score")


def _sample_by_language(
    labelled_df: DataFrame, max_examples: int, example_bytes: int, seed: int
) -> pa.Table:
    texts_df = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna(subset="lang")
    max_offset_expr = f"greatest(octet_length(text) - {example_bytes}, 0)"
    start_expr = f"1 + int({uniform(seed, 1, 'text')} * ({max_offset_expr} + 1))"
    with temporary_steps(labelled_df.sparkSession):
        counts_df, metrics = materialize_with_metrics(
            texts_df.groupBy("lang").count(), n_languages="count(*)"
        )
        # A draw scaled by its language's row count approximates the row's rank within that language.
        draws_df = (
            texts_df.filter(r"text RLIKE '\\p{L}'")
            .selectExpr(
                "lang",
                f"substring(binary(text), {start_expr}, {example_bytes}) AS excerpt",
                f"{uniform(seed, 'text')} AS draw",
            )
            .join(counts_df, "lang")
            .selectExpr("lang", "excerpt", "draw * count AS draw")
            .distinct()
        )
        return bottom_k_sample(draws_df, metrics["n_languages"], max_examples).toArrow()


def _fit(
    model: LanguageModel,
    excerpts: pa.ChunkedArray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train with Adam on random windows. Most are truncated so the model can handle short texts."""
    data, starts, ends = _concatenate(excerpts)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in model.parameters()
    ]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_WINDOWS)
        excerpt_lengths = ends[batch_idx] - starts[batch_idx]
        target_lengths = (
            WINDOW_BYTES * 0.5 ** rng.uniform(-1, 4, _BATCH_WINDOWS)
        ).astype(int)
        lengths = np.minimum(np.minimum(target_lengths, WINDOW_BYTES), excerpt_lengths)
        window_starts = starts[batch_idx] + rng.integers(excerpt_lengths - lengths + 1)
        gradients = model.gradients(
            _extract_windows(data, window_starts, window_starts + lengths),
            labels[batch_idx],
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            model.parameters(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _build_filter_mask(filters_per_width: int) -> np.ndarray:
    """Return a mask of the filter matrix entries that lie within each filter's width."""
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    return np.repeat(np.arange(_WIDEST), EMBEDDING_SIZE)[:, None] < widths


def _concatenate(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated, ASCII-lowercased bytes and each text's start and end offsets."""
    encoded = encode_utf8(texts)
    offsets = np.cumsum([0, *map(len, encoded)])
    return np.frombuffer(b"".join(encoded).lower(), np.uint8), offsets[:-1], offsets[1:]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of ``WINDOW_BYTES`` token ids per start offset, padded from its end offset."""
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int64(_PADDING)
    )
