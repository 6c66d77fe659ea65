"""A convolutional text classifier implemented in NumPy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters of several
widths are convolved with the word embeddings, max-pooled, and fed to a logistic output layer.
The model uses k-max pooling to distinguish an isolated match from repeated matches.
A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so that an
unseen inflection inherits what was learnt about its stem.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.random import Generator

from tradehouse.llm.batches import hash_words, splitmix64, split_words

PREFIX_LENGTHS = (3, 4, 5, 6, 7)

_WINDOWS_PER_CHUNK = 2**15
_BATCH_SIZE = 16
_INIT_NOISE_SCALE = 0.003
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class NetSettings:
    """Network architecture and training hyperparameters."""

    buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    epochs: int = 3
    min_steps: int = 400
    learning_rate: float = 0.01
    embedding_rate: float = 0.01
    bias_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class HashedTexts:
    """Texts encoded as word IDs, with the embedding ``rows`` of each distinct word.

    Each feature (a word or prefix) has a 64-bit mask in ``bits`` with up to three bits set, which
    distinguishes features that hash to the same row.
    """

    texts: list[np.ndarray]
    rows: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, num_buckets: int) -> "HashedTexts":
        """Tokenise and hash texts, lowercasing words and keeping only letters, marks and digits."""
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(words.dictionary), r"[^\pL\pM\pN]+", ""
        )
        features = [
            cleaned,
            *(pc.utf8_slice_codeunits(cleaned, 0, length) for length in PREFIX_LENGTHS),
        ]
        hashes = np.column_stack(
            [splitmix64(hash_words(feature) + i) for i, feature in enumerate(features)]
        )
        bits = 1 << (hashes >> 58) | 1 << (hashes >> 52 & 63) | 1 << (hashes >> 46 & 63)
        rows = (hashes % num_buckets).astype(np.int32)
        word_ids = words.indices.to_numpy()
        return cls(
            [word_ids[start:end] for start, end in pairwise(offsets)], rows, bits
        )


class ConvNet:
    """A binary CNN classifier that maps unseen features to a final, all-zero embedding row.

    Otherwise, some of the many unseen words in a long text would collide with positive-class words.
    """

    def __init__(self, settings: NetSettings):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.span = max(settings.widths)
        # All filters share one matrix, with the narrower ones zero-padded on the right.
        self.reach = np.arange(self.span).repeat(settings.dimensions) < widths[:, None]
        self.filters = (rng.normal(0, 0.1, self.reach.shape) * self.reach).astype(
            np.float32
        )
        self.embeddings = np.zeros(
            (settings.buckets + 1, settings.dimensions), np.float32
        )
        # One Bloom filter per embedding row, recording the features seen in training.
        self.bits_met = np.zeros(settings.buckets, np.uint64)
        self.weights = np.zeros((settings.maxima, len(widths)))
        self.bias = np.zeros(1)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        hashed = HashedTexts.of(texts, self.settings.buckets)
        vectors = self._embed(
            np.where(hashed.bits & ~self.bits_met[hashed.rows], -1, hashed.rows)
        )
        pooled = [
            self._pool(vectors.take(word_ids, axis=0))[0] for word_ids in hashed.texts
        ]
        return _sigmoid(np.tensordot(pooled, self.weights) + self.bias)

    def fit(
        self, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> "ConvNet":
        """Minimise the weighted log loss, using Adam for dense weights and SGD for embeddings.

        Output weights are kept non-negative, so benign text cannot mask a positive passage, and
        non-increasing by rank, so a filter's lower activations never outweigh its higher ones.
        If either class is missing from the training data, only the bias is fitted.
        """
        self.bias[:] = np.log(
            (sample_weights @ labels + 1) / (sample_weights @ (1 - labels) + 2)
        )
        if len(set(labels)) < 2:
            return self
        settings = self.settings
        hashed = HashedTexts.of(texts, self.settings.buckets)
        rng = np.random.default_rng(settings.seed + 1)
        sample_weights = sample_weights / sample_weights.mean()
        np.bitwise_or.at(self.bits_met, hashed.rows, hashed.bits)
        self._seed_from_counts(hashed, labels, rng)
        learning_rates = [
            settings.learning_rate,
            settings.learning_rate,
            settings.bias_rate,
        ]
        optimisers = [
            *map(_Adam, [self.filters, self.weights, self.bias], learning_rates)
        ]
        num_steps = max(
            settings.min_steps, settings.epochs * len(labels) // _BATCH_SIZE
        )
        for step in range(num_steps):
            lr_scale = 1 - step / num_steps
            batch_grads = []
            for idx in rng.integers(len(labels), size=_BATCH_SIZE):
                rows = hashed.rows[hashed.texts[idx]]
                *dense_grads, positions, embedding_grads = self.gradients(
                    rows, labels[idx]
                )
                batch_grads.append([sample_weights[idx] * grad for grad in dense_grads])
                update = (
                    lr_scale
                    * settings.embedding_rate
                    * sample_weights[idx]
                    * embedding_grads
                )
                np.subtract.at(
                    self.embeddings, rows[positions], update[:, None].astype(np.float32)
                )
            for optimiser, *sample_grads in zip(optimisers, *batch_grads, strict=True):
                optimiser.step(sum(sample_grads), lr_scale)
            np.minimum.accumulate(self.weights.clip(0), out=self.weights)
        return self

    def gradients(self, rows: np.ndarray, label: int) -> tuple[np.ndarray, ...]:
        """Backpropagate the loss for one text.

        Return the filter, weight and bias gradients, followed by the affected word positions and
        their embedding gradients.
        """
        vectors = self._embed(rows)
        pooled, peak_positions = self._pool(vectors)
        error = _sigmoid(np.vdot(pooled, self.weights) + self.bias) - label
        pooled_grads = (error * self.weights)[..., None]
        positions = (peak_positions[..., None] + np.arange(self.span)).ravel()
        windows = self._padded(vectors)[positions].reshape(-1, *self.filters.shape)
        word_grads = (pooled_grads * self.filters).reshape(len(positions), -1)
        is_word = positions < len(rows)
        filter_grads = (pooled_grads * windows).sum(axis=0) * self.reach
        positions, inverse = np.unique(positions[is_word], return_inverse=True)
        embedding_grads = (np.arange(len(positions))[:, None] == inverse) @ word_grads[
            is_word
        ]
        return filter_grads, error * pooled, error, positions, embedding_grads

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [vectors, np.zeros((self.span, vectors.shape[1]), vectors.dtype)]
        )

    def _pool(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k positive activations and their positions.

        Unfilled slots get activation 0 and the end-of-text position. Non-maximum suppression of
        overlapping windows prevents one word from being counted several times.
        """
        num_words = len(vectors)
        k = self.settings.maxima
        filter_ids = np.arange(len(self.filters))
        padded = self._padded(vectors)
        overlap_offsets = np.arange(1 - self.span, self.span)[:, None]
        pooled = [np.zeros(len(filter_ids))] * k
        peak_positions = [np.full(len(filter_ids), num_words)] * k
        for start in range(0, num_words, _WINDOWS_PER_CHUNK):
            end = min(start + _WINDOWS_PER_CHUNK, num_words)
            windows = np.hstack(
                [padded[start + shift : end + shift] for shift in range(self.span)]
            )
            activations = self.filters @ windows.T
            for _ in range(k):
                max_idx = activations.argmax(axis=1)
                pooled.append(activations[filter_ids, max_idx])
                peak_positions.append(start + max_idx)
                activations[
                    filter_ids, (max_idx + overlap_offsets).clip(0, end - start - 1)
                ] = -1
        top_k = np.argsort(np.negative(pooled), axis=0, kind="stable")[:k], filter_ids
        return np.array(pooled)[top_k], np.array(peak_positions)[top_k]

    def _seed_from_counts(
        self, hashed: HashedTexts, labels: np.ndarray, rng: Generator
    ) -> None:
        """Initialise embedding dimension 0 to a lower confidence bound on each row's log odds ratio.

        Every filter starts with weight 1 on that dimension. Max pooling passes gradients only to
        the highest-activating words, so random initialisation would be very slow to find the few
        predictive words in long texts. The other dimensions of recurring rows are initialised
        randomly, so that the model can learn phrases whose individual words are not predictive.
        """
        doc_counts = np.zeros((2, len(self.embeddings)))
        for word_ids, label in zip(hashed.texts, labels, strict=True):
            doc_counts[label, hashed.rows[word_ids]] += 1
        is_recurring = doc_counts.sum(axis=0) > 2
        self.embeddings[is_recurring] = rng.normal(
            self.embeddings[is_recurring], _INIT_NOISE_SCALE
        )
        class_totals = doc_counts.sum(axis=1, keepdims=True) + 1
        doc_counts += 2 * class_totals / class_totals.sum()
        log_rates = np.log(doc_counts / class_totals)
        std_error = np.sqrt((1 / doc_counts).sum(axis=0))
        self.embeddings[:, 0] = np.maximum(
            log_rates[1] - log_rates[0] - _STANDARD_ERRORS * std_error, 0
        )
        self.filters[:, 0] = 1
        self.weights[:] = 1 / self.weights.size


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates its parameter array in place."""

    def __init__(self, params: np.ndarray, learning_rate: float):
        self.array = params
        self.rate = learning_rate
        self.steps = 0
        self.mean, self.square = np.zeros((2, *params.shape))

    def step(self, gradient: np.ndarray, lr_scale: float) -> None:
        self.steps += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.001 * (gradient**2 - self.square)
        step_size = (
            lr_scale
            * self.rate
            * np.sqrt(1 - 0.999**self.steps)
            / (1 - 0.9**self.steps)
        )
        self.array -= step_size * self.mean / (np.sqrt(self.square) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
