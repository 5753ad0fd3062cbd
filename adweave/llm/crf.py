"""A linear-chain conditional random field over sequences of small integers, in NumPy batches.

The features of a position are the symbol unigrams and bigrams in its context window. Sequences of
similar length are batched as the columns of a matrix, so each time step is vectorized across the
batch. Symbol 0 is padding and always has tag 0, so no masking is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

CONTEXT_RADIUS = 3
"""Number of context symbols on each side of a position."""

INITIAL_BIAS = 4.0
"""Added to every emission score of tag 0, so that inputs unlike the training data default to it."""

_DECODE_BATCH_SIZE = 1 << 18
_TRAIN_BATCH_SIZE = 1 << 12
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.002


@dataclass(frozen=True)
class ChainCrf:
    """A linear-chain CRF with per-tag feature weights and tag-to-tag transition scores."""

    n_symbols: int
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        symbols: np.ndarray,
        tags: np.ndarray,
        offsets: np.ndarray,
        n_symbols: int,
        n_tags: int,
        epochs: int = 8,
    ) -> "ChainCrf":
        """Fit a model by maximum likelihood to the tagged sequences delimited by ``offsets``."""
        n_features = (2 * CONTEXT_RADIUS + 1) * n_symbols + 2 * (
            CONTEXT_RADIUS - 1
        ) * n_symbols**2
        model = cls(
            n_symbols,
            *(np.zeros((n, n_tags), np.float32) for n in (n_features, n_tags))
        )
        parameters = (model.weights, model.transitions)
        accumulators = [np.full_like(param, 0.1) for param in parameters]
        symbols = np.append(symbols, 0)
        tags = np.append(tags, 0)
        batches = list(_iter_padded_batches(offsets, _TRAIN_BATCH_SIZE)) * epochs
        for batch_index in np.random.default_rng(0).permutation(len(batches)):
            indices = batches[batch_index]
            gradients = model.gradients(symbols[indices], tags[indices])
            # AdaGrad: each weight's step size shrinks as its squared gradients accumulate.
            for param, gradient, accumulator in zip(
                parameters, gradients, accumulators
            ):
                gradient += _WEIGHT_DECAY * param
                accumulator += gradient**2
                param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def decode(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags of each sequence using Viterbi. Ties go to the lower tag."""
        symbols = np.append(symbols, 0)
        tags = np.zeros(len(symbols), np.int8)
        for indices in _iter_padded_batches(offsets, _DECODE_BATCH_SIZE):
            scores = self.emissions(symbols[indices]).transpose(0, 2, 1).copy()
            scores[0] += self.transitions[0][:, None]
            for previous, current in zip(scores, scores[1:]):
                current += (previous[:, None] + self.transitions[:, :, None]).max(
                    axis=0
                )
            path = np.zeros(indices.shape, np.int8)
            for step in range(len(indices) - 2, -1, -1):
                path[step] = (
                    scores[step] + self.transitions[:, path[step + 1]]
                ).argmax(axis=0)
            tags[indices] = path
        return tags[:-1]

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission scores of a padded batch, with shape (steps, sequences, tags)."""
        scores = np.zeros((*symbols.shape, len(self.transitions)), np.float32)
        scores[..., 0] = INITIAL_BIAS
        for feature in self._features(symbols):
            scores += self.weights.take(feature, axis=0)
        scores[symbols == 0] = [0] + [-np.inf] * (len(self.transitions) - 1)
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradients with the forward-backward algorithm."""
        scores = self.emissions(symbols).astype(np.float64)
        exp_emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        n_steps, n_sequences, n_tags = exp_emissions.shape
        one_hot_tags = np.eye(n_tags)[np.vstack([np.zeros(n_sequences, int), tags])]

        forward = one_hot_tags.copy()
        for step in range(n_steps):
            propagated = forward[step] @ exp_transitions
            exp_emissions[step] /= (propagated * exp_emissions[step]).sum(
                axis=1, keepdims=True
            )
            forward[step + 1] = propagated * exp_emissions[step]
        backward = np.ones_like(exp_emissions)
        for step in range(n_steps - 1, 0, -1):
            backward[step - 1] = (
                exp_emissions[step] * backward[step]
            ) @ exp_transitions.T

        residuals = (forward[1:] * backward - one_hot_tags[1:]).ravel()
        features = np.stack(list(self._features(symbols)))
        flat_indices = (features[..., None] * n_tags + np.arange(n_tags)).ravel()
        weight_grad = np.bincount(
            flat_indices, np.tile(residuals, len(features)), self.weights.size
        )
        sum_axes = ((0, 1), (0, 1))
        expected = exp_transitions * np.tensordot(
            forward[:-1], exp_emissions * backward, sum_axes
        )
        observed = np.tensordot(one_hot_tags[:-1], one_hot_tags[1:], sum_axes)
        return weight_grad.reshape(self.weights.shape), expected - observed

    def _features(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        n = self.n_symbols
        padded = np.pad(
            symbols.astype(np.intp), ((CONTEXT_RADIUS, CONTEXT_RADIUS), (0, 0))
        )
        bigrams = padded[1:-2] * n + padded[2:-1]
        feature_offset = 0
        for values, n_values in ((padded, n), (bigrams, n * n)):
            for shift in range(len(values) - len(symbols) + 1):
                yield feature_offset + values[shift : shift + len(symbols)]
                feature_offset += n_values


def _iter_padded_batches(offsets: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield index matrices of about ``batch_size`` elements, with one sequence per column.

    Every column is padded with at least one trailing -1.
    """
    lengths = np.diff(offsets)
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        steps = np.arange(lengths[remaining[0]] + 1)[:, None]
        batch, remaining = np.split(remaining, [max(1, batch_size // len(steps))])
        yield np.where(steps < lengths[batch], offsets[batch] + steps, -1)
