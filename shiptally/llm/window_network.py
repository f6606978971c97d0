"""A small neural network that predicts a token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. A full-vocabulary softmax
would dominate the cost, so the output is a hierarchical softmax: each token ID is decomposed into
four digits and predicted by the chain rule, with one small softmax per digit. Each softmax is
biased by the corpus frequency of the digit given the preceding digits, so the untrained network
equals the unigram model and training only has to learn the effect of the context.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import prod
from typing import NamedTuple

import numpy as np

NUM_ID_DIGITS = 4
# Clip logits to this magnitude to keep exp() and the probabilities within float32 range.
MAX_LOGIT = 25.0
SCORING_BATCH_SIZE = 1024


class NetworkShape(NamedTuple):
    """Network dimensions.

    `reach` is the number of context tokens on each side. The vocabulary has `radix` ** 4 token IDs,
    and `words` is the number of words that get a dedicated ID.
    """

    reach: int = 2
    radix: int = 16
    embedding: int = 16
    hidden: int = 32
    words: int = 8000

    @property
    def vocabulary(self) -> int:
        return self.radix**NUM_ID_DIGITS

    @property
    def layers(self) -> list[tuple[int, int]]:
        return [
            (self.vocabulary, self.embedding),
            (2 * self.reach * self.embedding, self.hidden),
            (1, self.hidden),
            (self.hidden, NUM_ID_DIGITS * self.radix),
        ]

    def views(self, flat_weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views: embeddings, hidden weights, hidden bias, output weights."""
        layer_shapes = self.layers
        bounds = pairwise(accumulate(map(prod, layer_shapes), initial=0))
        return [
            flat_weights[start:end].reshape(shape)
            for shape, (start, end) in zip(layer_shapes, bounds)
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        weights = np.zeros(
            sum(rows * columns for rows, columns in self.layers), np.float32
        )
        embeddings, hidden_weights, _, _ = self.views(weights)
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        return weights


class WindowNetwork:
    """A network initialized with a copy of `weights`. `counts` holds each token ID's frequency."""

    def __init__(self, shape: NetworkShape, counts: np.ndarray, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._layers = shape.views(self.weights)
        self._squared_gradients = shape.views(np.ones_like(self.weights))
        self._neighbours = np.delete(
            np.arange(-shape.reach, shape.reach + 1), shape.reach
        )
        self._places = np.zeros(shape.vocabulary, np.int32)
        ids = np.arange(shape.vocabulary, dtype=np.int32)
        radix = shape.radix
        # Predict the least significant digit first, so frequent tokens diverge at the first level.
        self._outputs = np.stack(
            [
                ids // radix**digit_index % radix + digit_index * radix
                for digit_index in range(NUM_ID_DIGITS)
            ],
            axis=1,
        ).astype(np.int16)
        # Priors depend only on the lower-order digits, so one row per combination is enough.
        priors = [
            _conditional_digit_probs(counts + 0.5, radix, digit_index)
            for digit_index in range(NUM_ID_DIGITS)
        ]
        self._priors = np.hstack(priors).astype(np.float32)
        self._prior_of = ids % len(self._priors)

    def log_probabilities(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the log-probability of the token at each of `positions`, given its context."""
        log_probs = [np.zeros(0)]
        for batch in iter_batches(positions, SCORING_BATCH_SIZE):
            *_, scores, normalizers, target_indices = self._forward(ids, batch)
            log_probs.append(
                np.log(scores.take(target_indices) / normalizers)
                @ np.ones(NUM_ID_DIGITS)
            )
        return np.concatenate(log_probs)

    def gradient(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the gradient of the total negative log-likelihood, flattened like the weights."""
        row_ids, embedding_grad, dense_grads = self._backward(ids, positions)
        gradient = np.zeros_like(self._layers[0])
        gradient[row_ids] = embedding_grad
        return np.concatenate([gradient, *dense_grads], axis=None)

    def learn(
        self, ids: np.ndarray, positions: np.ndarray, learning_rate: float
    ) -> None:
        """Apply one Adagrad step. Only the embeddings of the context tokens are updated."""
        row_ids, embedding_grad, dense_grads = self._backward(ids, positions)
        embedding_state, *dense_states = zip(
            self._layers, self._squared_gradients, strict=True
        )
        active_rows = [table.take(row_ids, axis=0) for table in embedding_state]
        for (weights, squared_grads), gradient in zip(
            [active_rows, *dense_states], [embedding_grad, *dense_grads]
        ):
            squared_grads += gradient * gradient
            gradient *= learning_rate
            gradient /= np.sqrt(squared_grads)
            weights -= gradient
        for table, updated_rows in zip(embedding_state, active_rows, strict=True):
            _view_rows_as_items(table).put(row_ids, _view_rows_as_items(updated_rows))

    def _backward(self, ids: np.ndarray, positions: np.ndarray) -> tuple:
        """Return the active embedding row IDs, their gradients and the dense layer gradients."""
        _, hidden_weights, _, output_weights = self._layers
        context, inputs, hidden, logit_grad, normalizers, target_indices = (
            self._forward(ids, positions)
        )
        logit_grad *= np.reciprocal(normalizers).repeat(self.shape.radix, axis=1)
        logit_grad.ravel()[target_indices] -= 1
        hidden_grad = logit_grad @ output_weights.T
        hidden_grad *= 1 - hidden * hidden
        bias_grad = np.ones((1, len(positions)), np.float32) @ hidden_grad
        dense_grads = inputs.T @ hidden_grad, bias_grad, hidden.T @ logit_grad
        input_grad = (hidden_grad @ hidden_weights.T).reshape(-1, self.shape.embedding)
        return *_sum_by_id(context.ravel(), input_grad, self._places), dense_grads

    def _forward(
        self, ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        embeddings, hidden_weights, hidden_bias, output_weights = self._layers
        targets = ids.take(positions)
        context = ids.take(self._neighbours[:, None] + positions).T
        inputs = embeddings.take(context, axis=0).reshape(len(positions), -1)
        hidden = inputs @ hidden_weights
        hidden += hidden_bias
        np.tanh(hidden, out=hidden)
        scores = hidden @ output_weights
        np.exp(np.clip(scores, -MAX_LOGIT, MAX_LOGIT, out=scores), out=scores)
        scores *= self._priors.take(self._prior_of.take(targets), axis=0)
        # einsum is several times faster than sum over an axis this short.
        normalizers = np.einsum(
            "pdv->pd", scores.reshape(len(positions), NUM_ID_DIGITS, -1)
        )
        row_starts = np.arange(0, scores.size, scores.shape[1])[:, None]
        target_indices = self._outputs.take(targets, axis=0) + row_starts
        return context, inputs, hidden, scores, normalizers, target_indices


def iter_batches(values: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        values[start : start + batch_size]
        for start in range(0, len(values), batch_size)
    )


def _sum_by_id(ids: np.ndarray, values: np.ndarray, index_buffer: np.ndarray) -> tuple:
    """Sum the rows of `values` by ID without sorting, and return the unique IDs and their sums.

    Each occurrence of an ID writes its index to the scratch array `index_buffer`. The occurrence
    whose write survives becomes the representative row for that ID.
    """
    index_buffer[ids] = np.arange(len(ids))
    is_representative = index_buffer.take(ids) == np.arange(len(ids))
    unique_ids = ids[is_representative]
    sums = values.compress(is_representative, axis=0)
    index_buffer[unique_ids] = np.arange(0, sums.size, sums.shape[1])
    flat_indices = index_buffer.take(ids[~is_representative])[:, None] + np.arange(
        sums.shape[1]
    )
    np.add.at(
        sums.ravel(),
        flat_indices.ravel(),
        values.compress(~is_representative, axis=0).ravel(),
    )
    return unique_ids, sums


def _view_rows_as_items(matrix: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one element per row, which NumPy copies much faster than 2-D rows."""
    return matrix.view(f"V{matrix.strides[0]}").ravel()


def _conditional_digit_probs(
    counts: np.ndarray, radix: int, digit_index: int
) -> np.ndarray:
    """Return the distribution of the digit at `digit_index`, given the lower-order digits.

    The result has one row per token ID with its most significant digit removed.
    """
    place_value = radix**digit_index
    joint_counts = counts.reshape(-1, radix, place_value).sum(axis=0).T
    return (joint_counts / joint_counts.sum(axis=1, keepdims=True))[
        np.arange(len(counts) // radix) % place_value
    ]
