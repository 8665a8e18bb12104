"""A small convolutional text classifier (Kim, EMNLP 2014) on hashed word embeddings, in NumPy."""

from collections.abc import Sequence
from itertools import batched, compress, pairwise

import numpy as np
import pandas as pd

from lendlens.llm.learning import Adam, sigmoid
from lendlens.llm.words import RangeHasher, Words

WIDTHS = (1, 2, 3)

_FILTERS_PER_WIDTH = 8
_POOLING_TOP_K = 2
_EMBEDDING_DIM = 8
_STEM_LENGTHS = (4, 6)
_PADDING = max(WIDTHS)

# Minimum document frequency for a hash bucket to get an embedding. The rest map to the zero vector.
_MIN_DOC_FREQUENCY = 2
_MAX_EMBEDDINGS = 1 << 18

# Near-duplicates are detected with a bottom-k MinHash sketch of each text's word shingles.
_PHRASE_WORDS = 4
_SKETCH_SIZE = 16

# Priors for embedding initialisation: the fraction of buckets indicating label 1, and their precision.
_INDICATIVE_PRIOR = 1e-4
_INDICATIVE_PRECISION = 0.95

_BATCH_SIZE = 32
_LEARNING_RATE = 0.01
_EMBEDDING_LEARNING_RATE = 0.1
_POSITIONS_AT_ONCE = 1 << 16


def hash_buckets(words: Words) -> np.ndarray:
    """Return the hash buckets of each word and of its stems, which its inflected forms share."""
    stems = [
        words.stem_hashes(stem_length) + stem_length for stem_length in _STEM_LENGTHS
    ]
    return np.stack([words.hashes, *stems], axis=1).astype(np.int32)


class TextCnn:
    """A CNN with word embeddings, multi-width convolutions, k-max pooling and a logistic output.

    Pooling lets a few indicative words determine the score regardless of text length. Each filter's
    second-highest activation is also pooled (Kalchbrenner et al., ACL 2014), so the model can learn
    whether a single mention is enough.
    """

    def __init__(
        self, buckets: np.ndarray, posteriors: np.ndarray, rng: np.random.Generator
    ):
        n_filters = len(WIDTHS) * _FILTERS_PER_WIDTH
        self.buckets = pd.Index(buckets)
        self.embeddings = rng.normal(
            0, 0.01, (len(buckets) + 1, _EMBEDDING_DIM)
        ).astype(np.float32)
        self.embeddings[:-1, 0] = posteriors
        self.embeddings[-1] = 0
        widths = np.repeat(WIDTHS, _FILTERS_PER_WIDTH)
        self._taps = (np.arange(_PADDING)[:, None] < widths)[:, :, None]
        self.filters = rng.normal(0, 0.1, (_PADDING, n_filters, _EMBEDDING_DIM)).astype(
            np.float32
        )
        self.filters[:, :, 0] += 1 / widths
        self.filters *= self._taps
        self.filter_biases = np.zeros((_POOLING_TOP_K, n_filters), np.float32)
        self.weights = np.full((_POOLING_TOP_K, n_filters), 1 / n_filters, np.float32)
        self.bias = np.full(1, -1, np.float32)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""
        words = Words(texts)
        inputs, starts = self._embed(
            self.rows_of(hash_buckets(words)), np.diff(words.bounds)
        )
        pooled = np.full((len(texts), *self.weights.shape), -np.inf, np.float32)
        for start, end in pairwise(
            [*range(0, starts[-1], _POSITIONS_AT_ONCE), starts[-1]]
        ):
            activations = self._convolve(inputs[start : end + _PADDING - 1])
            low = np.searchsorted(starts, start, "right") - 1
            high = np.searchsorted(starts, end)
            top_k, _ = _pop_top_k_activations(
                activations, starts[low : high + 1].clip(start, end) - start
            )
            candidates = np.concatenate([pooled[low:high], top_k], axis=1)
            pooled[low:high] = -np.sort(-candidates, axis=1)[:, :_POOLING_TOP_K]
        return self._chances(self._hidden(pooled))

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Map hash buckets to embedding IDs. Out-of-vocabulary buckets map to -1, the zero row."""
        return self.buckets.get_indexer(buckets.ravel()).reshape(buckets.shape)

    def _padded(
        self, embedding_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so no filter spans two texts. Return the padded IDs and start offsets."""
        bounds = np.append(0, np.cumsum(lengths))
        padded = np.insert(embedding_ids, np.repeat(bounds, _PADDING), -1, axis=0)
        return padded, bounds + _PADDING * np.arange(len(bounds))

    def _embed(
        self, embedding_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        padded, starts = self._padded(embedding_ids, lengths)
        return (
            sum(
                self.embeddings.take(column, axis=0, mode="wrap") for column in padded.T
            ),
            starts,
        )

    def _convolve(self, inputs: np.ndarray) -> np.ndarray:
        """Compute each filter's activation at each position."""
        n_positions = len(inputs) - _PADDING + 1
        stacked = np.hstack(
            [inputs[tap : tap + n_positions] for tap in range(_PADDING)]
        )
        return np.hstack(self.filters) @ stacked.T

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_biases, 0)

    def _chances(self, hidden: np.ndarray) -> np.ndarray:
        return sigmoid(
            (hidden.astype(float) * self.weights).sum(axis=(1, 2)) + self.bias
        )

    def dense_parameters(self) -> list[np.ndarray]:
        """Return all trainable parameters except the embeddings."""
        return [self.filters, self.filter_biases, self.weights, self.bias]

    def gradients(
        self, embedding_ids: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of a batch's mean log loss.

        Returns the gradients of the `dense_parameters`, the embedding IDs of the active words, and
        one gradient per active word. Only words in a window selected by pooling are active.
        """
        inputs, starts = self._embed(embedding_ids, lengths)
        pooled, positions = _pop_top_k_activations(self._convolve(inputs), starts)
        hidden = self._hidden(pooled)
        logit_grads = (self._chances(hidden) - labels) / len(labels)
        pooled_grads = np.multiply.outer(logit_grads, self.weights) * (hidden > 0)

        receptive_fields = np.add.outer(np.arange(_PADDING), positions)
        filter_grads = (
            np.einsum("bpf,tbpfd->tfd", pooled_grads, inputs[receptive_fields])
            * self._taps
        )
        input_grads = np.einsum("bpf,tfd->tbpfd", pooled_grads, self.filters)
        weight_grads = np.tensordot(logit_grads, hidden, 1)
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            weight_grads,
            logit_grads.sum(keepdims=True),
        ]
        active_ids = self._padded(embedding_ids, lengths)[0][receptive_fields.ravel()]
        return dense_grads, active_ids, input_grads.reshape(-1, _EMBEDDING_DIM)


def _pop_top_k_activations(
    activations: np.ndarray, bounds: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Find each filter's top-k activations between consecutive bounds and set them to -inf in place.

    Returns their original values and their positions, both indexed by text, rank and filter.
    """
    filters = np.arange(len(activations))
    spans = list(pairwise(bounds))
    values, positions = [], []
    for _ in range(_POOLING_TOP_K):
        argmax = np.array(
            [start + activations[:, start:end].argmax(axis=1) for start, end in spans]
        )
        values.append(activations[filters, argmax])
        positions.append(argmax)
        activations[filters, argmax] = -np.inf
    return np.stack(values, axis=1), np.stack(positions, axis=1)


def train(
    texts: Sequence[bytes], labels: Sequence[int], steps: int, seed: int = 0
) -> TextCnn:
    """Train a model on UTF-8 texts of both labels, using class-balanced batches.

    One embedding dimension is initialised from word counts to the posterior that the word indicates
    label 1, because a randomly initialised model memorises rare words on small datasets.
    Near-duplicates are dropped; otherwise every word of a heavily duplicated text would look as
    indicative as its toxic words.
    """
    rng, features = np.random.default_rng(seed), _hash_texts(texts)
    keep_mask = _near_dedup_mask(features, labels)
    features, labels = (
        list(compress(features, keep_mask)),
        np.asarray(labels)[keep_mask],
    )
    model = TextCnn(*_build_vocabulary(features, labels), rng)
    for text_features in features:
        text_features[:] = model.rows_of(text_features)

    optimiser = Adam(model.dense_parameters(), _LEARNING_RATE)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for step in range(steps):
        batch = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        embedding_ids = np.concatenate([features[index] for index in batch])
        lengths = np.array([len(features[index]) for index in batch])
        dense_grads, active_ids, embedding_grads = model.gradients(
            embedding_ids, lengths, labels[batch]
        )
        lr_scale = min(1.0, 2 * (1 - step / steps))
        optimiser.step(dense_grads, lr_scale)
        for column in active_ids.T:
            np.subtract.at(
                model.embeddings,
                column,
                lr_scale * _EMBEDDING_LEARNING_RATE * embedding_grads,
            )
        model.embeddings[-1] = 0
    return model


def _hash_texts(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return each text's `hash_buckets` as views of one array, so the memory is freed at once."""
    max_words = sum(len(text) // 2 + 1 for text in texts)
    buckets, bounds = np.empty((max_words, 1 + len(_STEM_LENGTHS)), np.int32), [0]
    for words in map(Words, batched(texts, _BATCH_SIZE)):
        buckets[bounds[-1] :][: len(words.hashes)] = hash_buckets(words)
        bounds += (bounds[-1] + words.bounds[1:]).tolist()
    return [buckets[start:end] for start, end in pairwise(bounds)]


def _near_dedup_mask(
    buckets: Sequence[np.ndarray], labels: Sequence[int]
) -> list[bool]:
    """Return True for texts that share at most half their sketch with earlier same-label texts."""
    seen, keep_mask = {0: set(), 1: set()}, []
    for text_buckets, label in zip(buckets, labels, strict=True):
        starts = np.arange(len(text_buckets) - _PHRASE_WORDS + 1)
        shingles = RangeHasher(text_buckets[:, 0].astype(np.uint64))(
            starts, starts + _PHRASE_WORDS
        )
        sketch = set(np.unique(shingles)[:_SKETCH_SIZE].tolist())
        keep_mask.append(2 * len(sketch & seen[label]) <= len(sketch))
        seen[label] |= sketch
    return keep_mask


def _document_frequencies(buckets: Sequence[np.ndarray]) -> pd.Series:
    """Return the document frequency of each bucket that meets `_MIN_DOC_FREQUENCY`."""
    occurrences = np.empty(sum(text_buckets.size for text_buckets in buckets), np.int32)
    end = 0
    for text_buckets in map(np.unique, buckets):
        occurrences[end : end + len(text_buckets)] = text_buckets
        end += len(text_buckets)
    occurrences = occurrences[:end]
    occurrences.sort()
    shifted = occurrences[_MIN_DOC_FREQUENCY - 1 :]
    vocab = np.unique(shifted[shifted == occurrences[: len(shifted)]])
    return pd.Series(
        occurrences.searchsorted(vocab, "right") - occurrences.searchsorted(vocab),
        vocab,
    )


def _build_vocabulary(
    buckets: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that get an embedding and the posterior that each indicates label 1.

    Bayes' rule compares a bucket's counts under the indicative rate and the base rate. Buckets are
    scored independently, so a word is learnt even if it always co-occurs with a more common one.
    """
    doc_freqs = _document_frequencies(buckets)
    positives = _document_frequencies(list(compress(buckets, labels))).reindex(
        doc_freqs.index, fill_value=0
    )
    counts = doc_freqs.to_numpy()
    positives = positives.to_numpy()
    sizes = np.array([len(np.unique(text_buckets)) + 1 for text_buckets in buckets])
    base_rate = np.average(labels, weights=sizes)
    indicative_rate = 1 - (1 - _INDICATIVE_PRECISION) * (1 - base_rate)
    posteriors = sigmoid(
        np.log(_INDICATIVE_PRIOR)
        + positives * np.log(indicative_rate / base_rate)
        + (counts - positives) * np.log((1 - indicative_rate) / (1 - base_rate))
    )
    top_indices = np.lexsort([-counts, posteriors < 0.5])[:_MAX_EMBEDDINGS]
    return doc_freqs.index.to_numpy()[top_indices], posteriors[top_indices]
