"""A convolutional text classifier over hashed word embeddings (Kim, 2014), trained by backpropagation.

A word's embedding is the sum of three rows of one table. Two are indexed by independent hashes of the word, so a single
collision cannot make two words identical. The third is indexed by its stem, a prefix that inflected forms share.

Max pooling propagates gradients to only one window per filter, so training would seldom discover a rare predictive
word. The first two dimensions are therefore count-based instead of learned: the log-likelihood ratios of the stem and
the word for class 1.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    sigmoid,
    iter_row_slices,
)
from tillroll.llm.characters import LETTER, NUMBER, classify_characters
from tillroll.llm.texts import Texts, find_spans, hash_spans, count_distinct_hashes

TABLE_BITS = 19
STEM_BYTES = 5

_WORDS_AT_ONCE = 1 << 15
_PRIOR_DOCUMENTS = 4
_LEAST_DOCUMENTS_TO_TRAIN_A_ROW = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. ``filters`` is the number of filters per kernel width."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    steps: int = 1000
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.02


@dataclass(frozen=True)
class TextCNN:
    """Model weights and forward pass.

    ``kernels[p, f]`` holds the weights of filter ``f`` at window position ``p``, and is 0 beyond the filter's width.
    ``usage[r, c]`` is the smoothed log document frequency of table row ``r`` in class ``c``.
    """

    embeddings: np.ndarray
    usage: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray

    def probabilities(self, codes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each text, without truncation. Texts with no words score 0."""
        offsets = lengths_to_offsets(word_counts)
        pooled = np.zeros((len(word_counts), len(self.biases)))
        for batch in iter_row_slices(offsets, _WORDS_AT_ONCE):
            batch_codes = codes[offsets[batch.start] : offsets[batch.stop]]
            if len(batch_codes) <= _WORDS_AT_ONCE:
                pooled[batch] = self.pool(
                    *self._respond(batch_codes, word_counts[batch])
                )
            else:
                pooled[batch] = self._pool_in_stretches(batch_codes)
        return sigmoid(pooled @ self.output + self.intercept) * (word_counts > 0)

    def embed(self, table_indices: np.ndarray, log_doc_freq: np.ndarray) -> np.ndarray:
        """Embed each word. Hash collisions only inflate counts, so the lower of a word's two frequencies is used."""
        vectors = sum(
            self.embeddings.take(indices, axis=0) for indices in table_indices
        )
        for dimension, log_freq in enumerate(
            [log_doc_freq[0], np.minimum(log_doc_freq[1], log_doc_freq[2])]
        ):
            vectors[:, dimension] = log_freq[:, 1] - log_freq[:, 0]
        return vectors

    def convolve(
        self, vectors: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word vectors zero-padded after each text, the feature maps, and each text's start offset."""
        max_width = len(self.kernels)
        starts = lengths_to_offsets(word_counts + max_width)
        padded = np.zeros((starts[-1] + max_width, vectors.shape[1]), np.float32)
        padded[concat_ranges(starts[:-1], word_counts)] = vectors
        feature_maps = sum(
            kernel @ padded[pos : pos + starts[-1]].T
            for pos, kernel in enumerate(self.kernels)
        )
        return padded, feature_maps, starts[:-1]

    def pool(self, feature_maps: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Max-pool each feature map per text, then apply the bias and ReLU."""
        return np.maximum(
            np.maximum.reduceat(feature_maps, starts, axis=1).T + self.biases, 0
        )

    def _respond(
        self, codes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        table_indices = _unpack_table_indices(codes)
        return self.convolve(
            self.embed(table_indices, self.usage.take(table_indices, axis=0)),
            word_counts,
        )[1:]

    def _pool_in_stretches(self, codes: np.ndarray) -> np.ndarray:
        """Pool one very long text in chunks to bound memory. Chunks overlap so that no window is truncated."""
        pooled = []
        for start in range(0, len(codes) + 1, _WORDS_AT_ONCE):
            chunk = codes[start : start + _WORDS_AT_ONCE + len(self.kernels)]
            feature_maps, starts = self._respond(chunk, np.array([len(chunk)]))
            pooled.append(self.pool(feature_maps[:, :_WORDS_AT_ONCE], starts))
        return np.max(pooled, axis=0)


def encode_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's three table indices packed into one integer, and the word count of each text.

    Case and punctuation are ignored.
    """
    lowercased = Texts.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    char_classes = classify_characters(lowercased.data)
    words = find_spans(lowercased, (char_classes == LETTER) | (char_classes == NUMBER))
    word_hashes = splitmix64(hash_spans(lowercased.data, words.starts, words.lengths))
    stem_hashes = hash_spans(
        lowercased.data, words.starts, np.minimum(words.lengths, STEM_BYTES)
    )
    codes = (word_hashes >> (64 - 2 * TABLE_BITS) << TABLE_BITS) | (
        stem_hashes >> (64 - TABLE_BITS)
    )
    return codes.view(np.int64), words.counts


def fit_network(
    codes: np.ndarray,
    word_counts: np.ndarray,
    labels: np.ndarray,
    settings: TrainingConfig,
    seed: int,
) -> TextCNN:
    """Train on texts with at least one word each. If either class is missing, the model always predicts 0.

    Training uses leave-one-out document frequencies; otherwise a text's own rare words would leak its label. Output
    weights are clipped to be non-negative, so no amount of other text can cancel out a predictive passage.
    """
    rng = np.random.default_rng(seed)
    network, kernel_mask = _init_network(settings, rng)
    if len(np.unique(labels)) < 2:
        network.intercept[:] = -np.inf
        return network

    doc_freq = _count_doc_frequency_by_class(codes, word_counts, labels)
    prior = _PRIOR_DOCUMENTS * doc_freq.sum(axis=0) / doc_freq.sum()
    network.usage[:] = np.log1p(doc_freq / prior)
    is_trainable = doc_freq.sum(axis=1) >= _LEAST_DOCUMENTS_TO_TRAIN_A_ROW
    network.embeddings[is_trainable] = rng.normal(
        0, 0.05, (is_trainable.sum(), settings.dimensions)
    )

    optimiser = _Adam(
        [network.kernels, network.biases, network.output, network.intercept]
    )
    offsets = lengths_to_offsets(word_counts)
    for step in range(settings.steps):
        if not len(batch := sample_batch(word_counts, settings.batch_size, rng)):
            continue
        table_indices = _unpack_table_indices(
            codes[concat_ranges(offsets[batch], word_counts[batch])]
        )
        self_counts = np.repeat(
            np.eye(2, dtype=np.float32)[labels[batch]], word_counts[batch], axis=0
        )
        vectors = network.embed(
            table_indices,
            np.log1p((doc_freq.take(table_indices, axis=0) - self_counts) / prior),
        )
        (kernel_grads, *other_grads), word_indices, word_grads = compute_gradients(
            network, vectors, word_counts[batch], labels[batch]
        )

        lr_decay = 1 - step / settings.steps
        optimiser.step(
            [kernel_grads * kernel_mask, *other_grads],
            lr_decay * settings.learning_rate,
        )
        np.maximum(network.output, 0, out=network.output)
        updates = -lr_decay * settings.embedding_rate * word_grads
        for rows in table_indices[:, word_indices]:
            np.add.at(
                network.embeddings,
                rows[is_trainable[rows]],
                updates[is_trainable[rows]].astype(np.float32),
            )
    return network


def sample_batch(
    word_counts: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the indices of up to ``size`` texts, given their word counts.

    Texts are not truncated for training. To limit time and memory, very long texts are downsampled in proportion to
    their length, and each batch contains at most one.
    """
    batch = rng.integers(len(word_counts), size=size)
    is_long = word_counts[batch] > _WORDS_AT_ONCE
    long_indices = batch[is_long]
    return np.append(
        batch[~is_long],
        long_indices[
            rng.random(len(long_indices)) * word_counts[long_indices] < _WORDS_AT_ONCE
        ][:1],
    )


def compute_gradients(
    network: TextCNN, vectors: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute the gradients of the summed log loss.

    Return the dense gradients (kernels, biases, output and intercept), the indices of the words in the windows selected
    by max pooling, and the gradients of those words' vectors.
    """
    padded, feature_maps, starts = network.convolve(vectors, word_counts)
    pooled = network.pool(feature_maps, starts)
    logit_grads = sigmoid(pooled @ network.output + network.intercept) - labels
    pooled_grads = logit_grads[:, None] * network.output * (pooled > 0)

    max_positions = starts[:, None] + [
        text_maps.argmax(axis=1)
        for text_maps in np.split(feature_maps, starts[1:], axis=1)
    ]
    windows = max_positions[:, :, None] + np.arange(len(network.kernels))
    kernel_grads = np.einsum("tf,tfpd->pfd", pooled_grads, padded[windows])
    window_grads = np.einsum("tf,pfd->tfpd", pooled_grads, network.kernels)
    position_to_word = np.full(len(padded), -1)
    position_to_word[concat_ranges(starts, word_counts)] = np.arange(len(vectors))
    word_indices = position_to_word[windows]
    dense_grads = [
        kernel_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    ]
    return dense_grads, word_indices[word_indices >= 0], window_grads[word_indices >= 0]


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weight arrays in place."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        self.weights, self.steps = weights, 0
        self.moments = [np.zeros((2, *param.shape)) for param in weights]

    def step(self, grads: list[np.ndarray], lr: float) -> None:
        self.steps += 1
        for param, (mean, mean_square), grad in zip(
            self.weights, self.moments, grads, strict=True
        ):
            mean += 0.1 * (grad - mean)
            mean_square += 0.001 * (grad**2 - mean_square)
            param -= (
                lr
                * mean
                / (1 - 0.9**self.steps)
                / (np.sqrt(mean_square / (1 - 0.999**self.steps)) + 1e-8)
            )


def _init_network(
    settings: TrainingConfig, rng: np.random.Generator
) -> tuple[TextCNN, np.ndarray]:
    """Return a network with randomly initialised filters, and a mask of kernel entries within each filter's width."""
    widths = np.repeat(settings.widths, settings.filters)
    kernel_mask = (np.arange(widths.max())[:, None] < widths)[:, :, None]
    kernels = (
        rng.normal(0, 0.3, (widths.max(), len(widths), settings.dimensions))
        * kernel_mask
    )
    tables = (
        np.zeros((1 << TABLE_BITS, num_columns), np.float32)
        for num_columns in (settings.dimensions, 2)
    )
    output = rng.uniform(0, 0.2, len(widths))
    return (
        TextCNN(
            *tables,
            kernels.astype(np.float32),
            np.zeros(len(widths)),
            output,
            np.zeros(1),
        ),
        kernel_mask,
    )


def _unpack_table_indices(codes: np.ndarray) -> np.ndarray:
    return (codes >> TABLE_BITS * np.arange(3)[:, None]) & ((1 << TABLE_BITS) - 1)


def _count_doc_frequency_by_class(
    codes: np.ndarray, word_counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count the texts that use each embedding table row, per class."""
    offsets = lengths_to_offsets(word_counts)
    doc_freq = np.zeros(2 << TABLE_BITS, np.int64)
    for batch in iter_row_slices(offsets, _WORDS_AT_ONCE):
        table_indices = _unpack_table_indices(
            codes[offsets[batch.start] : offsets[batch.stop]]
        ).T.ravel()
        distinct_indices, _, distinct_counts = count_distinct_hashes(
            table_indices, 3 * word_counts[batch]
        )
        np.add.at(
            doc_freq,
            (np.repeat(labels[batch], distinct_counts) << TABLE_BITS)
            + distinct_indices,
            1,
        )
    return np.ascontiguousarray(doc_freq.reshape(2, -1).T, np.float32)
