"""A convolutional text classifier based on Kim (2014), using hashed word embeddings.

A word's embedding is the sum of the hashed embeddings of the full word and its prefixes, so
inflected forms share parameters. Filters of several widths are convolved over the full text,
followed by global max pooling and a logistic output layer.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.arrays import (
    Ragged,
    sliding_uint64,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
)
from tillbook.llm.optimizer import Adam
from tillbook.llm.tokens import tokenize

BUCKETS = 1 << 20
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
STEM_BYTES = (4, 5, 6, 7)

_MAX_WIDTH = max(WIDTHS)
# All filters are padded to the maximum width. This mask selects the inputs each filter uses.
_FILTER_MASK = (
    np.arange(_MAX_WIDTH * DIMENSIONS)
    < DIMENSIONS * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_BATCH_SIZE = 32
_MIN_STEPS = 400
_MIN_DOCUMENT_FREQUENCY = 3
_LEADING_SHARE = 0.7
_WORD_DROPOUT = 0.2
_EMBEDDING_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class TextCnn:
    """Text CNN classifier. Row 0 of ``embeddings`` is reserved for padding and stays zero."""

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each full text. Null is treated as empty."""
        buckets, token_ids, offsets = _hash_words(texts)
        embedded = sum(self.embeddings.take(column, axis=0) for column in buckets.T)
        feature_maps = (
            self.filters @ _sliding_windows(embedded.take(token_ids, axis=0)).T
        )
        return self._head(np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T)[1]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.biases, 0)
        logits = (hidden * self.weights).sum(1, dtype=np.float64) + self.intercept
        return hidden, np.exp(-np.logaddexp(0, -logits))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's hash buckets (plus a final padding row), token ids and text offsets."""
    tokens = tokenize(Ragged.of_bytes(texts), gap=_MAX_WIDTH, punctuation=False)
    words = Ragged.of_bytes(
        pc.utf8_lower(tokens.spellings.to_binary().view(pa.large_string()))
    )
    prefixes = sliding_uint64(words.values)[words.offsets[:-1]]
    buckets = np.zeros((words.size + 1, 1 + len(STEM_BYTES)), np.int32)
    buckets[:-1, 0] = 1 + hash_strings(words) % (BUCKETS - 1)
    for column, length in enumerate(STEM_BYTES, 1):
        unused_bits = (64 - 8 * np.minimum(words.lengths, length)).astype(np.uint64)
        buckets[:-1, column] = 1 + splitmix64(prefixes << unused_bits | length) % (
            BUCKETS - 1
        )
    return buckets, tokens.slots, tokens.offsets


def _sliding_windows(embedded: np.ndarray) -> np.ndarray:
    return sliding_window_view(embedded.ravel(), _MAX_WIDTH * DIMENSIONS)[
        ::DIMENSIONS
    ].copy()


def train_text_cnn(
    text_chunks: Iterable[pa.Array], labels: np.ndarray, epochs: int = 3, seed: int = 0
) -> TextCnn:
    """Fit all weights to ``labels`` (0 or 1) by backpropagation of the logistic loss."""
    rng, examples = np.random.default_rng(seed), []
    for buckets, token_ids, offsets in map(_hash_words, text_chunks):
        examples += [
            (buckets, token_ids[start:end]) for start, end in pairwise(offsets)
        ]
    model, trainable = _initialize_model(examples, labels, rng)
    if len(set(labels)) < 2:
        return model

    optimizer = Adam(
        [model.filters, model.biases, model.weights, model.intercept], rate=0.01
    )
    squared_grad_sums = np.full(BUCKETS, 1e-2, np.float32)
    for _ in range(max(_MIN_STEPS, epochs * len(labels) // _BATCH_SIZE)):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        texts = [
            buckets.take(token_ids, axis=0)
            for buckets, token_ids in (examples[i] for i in batch_idx)
        ]
        words = np.concatenate([*texts, np.zeros_like(texts[0][:_MAX_WIDTH])])
        words[rng.random(len(words)) < _WORD_DROPOUT] = 0
        offsets = lengths_to_offsets([len(text) for text in texts])
        dense_grads, bucket_ids, embedding_grads = _compute_gradients(
            model, words, offsets, labels[batch_idx]
        )
        optimizer.step(dense_grads)
        squared_grad_sums[bucket_ids] += np.square(embedding_grads).sum(1)
        learning_rates = (
            _EMBEDDING_LEARNING_RATE
            * trainable[bucket_ids]
            / np.sqrt(squared_grad_sums[bucket_ids])
        )
        model.embeddings[bucket_ids] -= learning_rates[:, None] * embedding_grads
    return model


def _initialize_model(
    examples: list, labels: np.ndarray, rng: np.random.Generator
) -> tuple[TextCnn, np.ndarray]:
    """Return a model initialized from word statistics and a mask of rows frequent enough to train.

    Max pooling propagates gradients to only a few words of a long text. To select informative words
    from the start, two embedding dimensions are initialized with scores based on document and term
    frequency, and one filter of each width is initialized to read them (Li et al., 2017). A row
    that is never among the top scorers in a positive example is treated as noise and starts with
    zero scores.
    """
    doc_freq, term_freq, top_score_counts = np.zeros((3, 2, BUCKETS), np.float32)
    for (buckets, token_ids), label in zip(examples, labels, strict=True):
        bucket_ids, counts = np.unique(
            buckets.take(token_ids, axis=0), return_counts=True
        )
        doc_freq[label, bucket_ids] += 1
        term_freq[label, bucket_ids] += counts
    trainable = doc_freq.sum(0) >= _MIN_DOCUMENT_FREQUENCY
    trainable[0] = False
    scores = (
        np.stack([_wilson_excess_rate(doc_freq), _wilson_excess_rate(term_freq)])
        * trainable
    )
    for buckets, token_ids in compress(examples, labels):
        bucket_ids = np.unique(buckets.take(token_ids, axis=0))
        doc_scores = scores[:, bucket_ids]
        top_score_counts[
            :, bucket_ids
        ] += doc_scores >= _LEADING_SHARE * doc_scores.max(1, keepdims=True)

    embeddings = 0.02 * rng.standard_normal((BUCKETS, DIMENSIONS), np.float32)
    embeddings[:, :2] = (scores * top_score_counts / np.maximum(doc_freq[1], 1)).T
    embeddings *= trainable[:, None]
    filters = 0.1 * rng.standard_normal(_FILTER_MASK.shape, np.float32) * _FILTER_MASK
    filters[::FILTERS_PER_WIDTH, :2] = 1
    weights = 0.1 * rng.standard_normal(len(filters), np.float32)
    weights[::FILTERS_PER_WIDTH] = 0.3
    prior_odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 1)
    return (
        TextCnn(
            embeddings, filters, np.zeros_like(weights), weights, np.log([prior_odds])
        ),
        trainable,
    )


def _wilson_excess_rate(counts: np.ndarray) -> np.ndarray:
    """Return how far the Wilson lower bound of each bucket's positive rate exceeds the base rate."""
    total, z = counts.sum(0), 2.0
    margin = z * np.sqrt(counts[0] * counts[1] / np.maximum(total, 1) + z * z / 4)
    lower_bound = (counts[1] + z * z / 2 - margin) / (total + z * z)
    return np.maximum(lower_bound - counts[1].sum() / max(total.sum(), 1), 0)


def _compute_gradients(
    model: TextCnn, words: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the mean loss's dense gradients, the affected embedding rows and their gradients."""
    windows = _sliding_windows(
        sum(model.embeddings.take(column, axis=0) for column in words.T)
    )
    feature_maps = model.filters @ windows.T
    max_idx = np.array(
        [
            start + feature_maps[:, start:end].argmax(1)
            for start, end in pairwise(offsets)
        ]
    )
    hidden, probabilities = model._head(
        feature_maps[np.arange(len(feature_maps)), max_idx]
    )

    logit_grads = (probabilities - labels) / len(labels)
    pooled_grads = logit_grads[:, None] * model.weights * (hidden > 0)
    filter_grads = (
        np.einsum("tf,tfi->fi", pooled_grads, windows[max_idx]) * _FILTER_MASK
    )
    word_grads = (pooled_grads[:, :, None] * model.filters).reshape(-1, 1, DIMENSIONS)
    pooled_words = words[(max_idx[:, :, None] + np.arange(_MAX_WIDTH)).ravel()]
    bucket_ids, inverse_idx = np.unique(pooled_words, return_inverse=True)
    embedding_grads = np.zeros((len(bucket_ids), DIMENSIONS))
    np.add.at(embedding_grads, inverse_idx.reshape(pooled_words.shape), word_grads)
    return (
        [filter_grads, pooled_grads.sum(0), logit_grads @ hidden, logit_grads.sum()],
        bucket_ids,
        embedding_grads,
    )
