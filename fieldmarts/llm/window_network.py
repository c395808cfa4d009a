"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed one tanh layer. The output is factored as P(class) * P(token | class), so a
prediction costs about twice the square root of the vocabulary size (Goodman, "Classes for fast maximum entropy
training", 2001). All activations have one row per example. Each bias is stored as an extra row of its layer's
weights, so a single matrix multiplication applies both.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

ADAM_DECAYS = (0.9, 0.999)
SCORING_BATCH_SIZE = 4096
# Sized so that a chunk's weights, gradients and moments stay in the CPU cache throughout an Adam step.
WEIGHT_CHUNK_SIZE = 40_960
# BLAS multiplies tiles this small without copying them. For narrow layers, the copy costs as much as the matmul.
ROWS_PER_TILE = 128
ODDS_CHUNK_SIZE = 1024
CACHE_LINE_BYTES = 64

# Softmax denominators in this range are safe from float32 underflow and overflow.
_SAFE_TOTALS = (1e-6, 1e18)
_MIN_PROBABILITY = np.finfo(np.float32).tiny
# Use base-2 logits on CPUs where NumPy has a SIMD exp2; elsewhere base e is faster.
_EXP2_CODE = (
    opt_func_info("^exp2$", "float32")
    .get("exp2", {})
    .get("ff", {})
    .get("current", "baseline")
)
_POWER, _LOG_OF_E = (
    (np.exp, 1.0) if _EXP2_CODE.startswith("baseline") else (np.exp2, math.log2(math.e))
)


class Layers(NamedTuple):
    """Views into one flat vector of weights or gradients."""

    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture: `classes` classes of `classes` ids each for common tokens, and the same for hashed tokens.

    The next id, `edge`, is the padding token that marks text boundaries.
    """

    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    classes: int = 64

    @property
    def common_ids(self) -> int:
        return self.classes**2

    @property
    def hashed_ids(self) -> int:
        return self.classes**2

    @property
    def edge(self) -> int:
        return self.common_ids + self.hashed_ids

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.edge)

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        num_classes = self.edge // self.classes
        class_size = self.classes
        hidden_size = self.hidden_size
        return [
            (self.edge + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size + 1, hidden_size),
            (hidden_size + 1, num_classes),
            (num_classes, hidden_size + 1, class_size),
        ]

    def blocks(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the embedding and of the hidden, class and member layers, including their biases."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self.shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self.shapes)]

    def layers(self, flat: np.ndarray) -> Layers:
        embedding, *dense = self.blocks(flat)
        return Layers(
            embedding,
            *[part for block in dense for part in np.split(block.mT, [-1], axis=-1)],
        )

    def initial_weights(
        self, counts: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Initialize weights to ignore the context and predict the unigram distribution with add-0.5 smoothing."""
        weights = np.zeros(sum(map(math.prod, self.shapes)), np.float32)
        layers = self.layers(weights)
        layers.embedding[:] = rng.normal(0, 0.3, layers.embedding.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        smoothed = (np.pad(counts, (0, self.edge - len(counts))) + 0.5).reshape(
            layers.member_bias.shape
        )
        layers.member_bias[:] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        layers.class_bias[:] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        return weights

    def lay_out(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack texts into one sequence, padded so no window spans two texts. Return it and each token's position."""
        positions = np.arange(len(ids)) + self.reach * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        sequence = np.full(
            len(ids) + self.reach * (len(lengths) + 1), self.edge, self.id_type
        )
        sequence[positions] = ids
        return sequence, positions

    def log_probabilities(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return log P(token | context) for the tokens at the given positions of a packed sequence."""
        model = _ForwardBackward(self, weights)
        result = np.empty(len(positions))
        for start in range(0, len(positions), SCORING_BATCH_SIZE):
            model.forward(sequence, positions[start : start + SCORING_BATCH_SIZE])
            result[start + model.order] = model.log_probabilities()
        return result

    def gradient(
        self, weights: np.ndarray, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the tokens at the given positions."""
        model = _ForwardBackward(self, weights)
        model.forward(sequence, positions)
        model.backward()
        return model.gradient

    def train(
        self,
        weights: np.ndarray,
        sequence: np.ndarray,
        batches: Iterable[np.ndarray],
        lr: float,
    ) -> np.ndarray:
        """Run one Adam step per batch of positions and return the updated weights.

        Moments are stored as exponentially decayed sums. Their normalization factors are folded into the step size.
        """
        model, (beta1, beta2) = _ForwardBackward(self, weights), ADAM_DECAYS
        moments = (_aligned_zeros(weights.shape, weights.dtype) for _ in ADAM_DECAYS)
        vectors = model.flat_weights, model.gradient, *moments
        split_points = range(WEIGHT_CHUNK_SIZE, len(weights), WEIGHT_CHUNK_SIZE)
        chunks = list(zip(*[np.split(vector, split_points) for vector in vectors]))
        constants = beta1, beta2, 1e-6 / math.sqrt(1 - beta2)
        sum_decay, square_decay, epsilon = (
            np.array(value, weights.dtype) for value in constants
        )
        for step, positions in enumerate(batches, start=1):
            model.forward(sequence, positions)
            model.backward()
            step_size = (
                lr
                * math.sqrt((1 - beta2**step) / (1 - beta2))
                * (1 - beta1)
                / (1 - beta1**step)
            )
            step_size = np.array(step_size, weights.dtype)
            for params, update, first_moment, second_moment in chunks:
                first_moment *= sum_decay
                first_moment += update
                second_moment *= square_decay
                second_moment += np.square(update, update)
                np.sqrt(second_moment, update)
                update += epsilon
                np.divide(first_moment, update, update)
                update *= step_size
                params -= update
        return model.flat_weights


class _ForwardBackward:
    """Runs forward and backward passes, reusing the same buffers across batches."""

    def __init__(self, network: WindowNetwork, weights: np.ndarray) -> None:
        self.network, self._arrays = network, {}
        self.flat_weights, self.gradient = (
            _aligned_zeros(weights.shape, weights.dtype) for _ in range(2)
        )
        self.flat_weights[:] = weights
        self.weights, self.gradients = network.blocks(
            self.flat_weights
        ), network.blocks(self.gradient)
        self.members = _WithinClassLayer(self.weights[-1])
        self.offsets = [
            offset for offset in range(-network.reach, network.reach + 1) if offset
        ]
        self.ones = np.ones(len(self.weights[-1]), weights.dtype)

    def forward(self, sequence: np.ndarray, positions: np.ndarray) -> None:
        """Compute the hidden-layer activations for a batch."""
        embedding, hidden_weights, class_weights, _ = self.weights
        targets = sequence.take(positions)
        classes = targets // self.network.classes
        self.order = self.members.arrange(classes)
        self.true_classes = classes.take(self.order)
        self.true_members = (
            targets.take(self.order) - self.true_classes * self.network.classes
        )

        positions, context_ids = positions.take(self.order), np.empty(
            (len(positions), len(self.offsets)), np.intp
        )
        for column, offset in enumerate(self.offsets):
            context_ids[:, column] = sequence.take(positions + offset)
        self.neighbours = context_ids.ravel()
        self.inputs = self._array("inputs", len(hidden_weights) - 1)
        embedding.take(
            self.neighbours,
            axis=0,
            out=self.inputs.reshape(len(self.neighbours), -1),
            mode="clip",
        )
        self.units = _tiled_matmul(
            self.inputs,
            hidden_weights[:-1],
            self._array("units", hidden_weights.shape[1]),
        )
        self.units += hidden_weights[-1]
        self.hidden = self._array("hidden", len(class_weights))
        self.hidden[:, :-1], self.hidden[:, -1] = np.tanh(self.units, out=self.units), 1
        self.hidden *= _LOG_OF_E

    def log_probabilities(self) -> np.ndarray:
        """Return the target log-probabilities for the last batch, permuted by `order`."""
        result = self._among_members().log_probabilities().astype(np.float64)
        for rows, softmax in self._among_classes():
            result[rows] += softmax.log_probabilities()
        return result

    def backward(self) -> None:
        """Backpropagate the last batch, overwriting `gradient`."""
        (_, hidden_weights, class_weights, _), (
            _,
            hidden_grad,
            class_grad,
            member_grad,
        ) = (self.weights, self.gradients)
        batch_size, width = self.units.shape
        error = self._array("error", width)
        error_from_members = self._array("by_members", width)

        class_grad.fill(0)
        class_weights_t = class_weights[:-1].T.copy()
        chunk_grad = np.empty_like(class_grad)
        for rows, softmax in self._among_classes():
            class_error, scale = softmax.error(batch_size)
            class_grad += _outer_sum(
                self.hidden[rows] * (scale / _LOG_OF_E), class_error, chunk_grad
            )
            np.multiply(
                _tiled_matmul(class_error, class_weights_t, error[rows]),
                scale,
                out=error[rows],
            )

        member_error, scale = self._among_members().error(batch_size)
        self.hidden *= scale / _LOG_OF_E
        self.members.backward(
            self.hidden, member_error, member_grad, error_from_members
        )
        error_from_members *= scale
        error += error_from_members

        error *= np.subtract(1, np.square(self.units, self.units), self.units)
        _outer_sum(self.inputs, error, hidden_grad[:-1])
        np.matmul(np.ones(len(error), error.dtype), error, out=hidden_grad[-1])
        self._sum_by_neighbour(_tiled_matmul(error, hidden_weights[:-1].T, self.inputs))

    def _among_classes(self) -> Iterator[tuple[slice, _Softmax]]:
        """Yield the softmax over classes in row chunks small enough to stay in the CPU cache."""
        class_weights = self.weights[2]
        buffer = self._array("odds", class_weights.shape[1])
        for start in range(0, len(self.order), ODDS_CHUNK_SIZE):
            rows = slice(start, start + ODDS_CHUNK_SIZE)
            targets = self.true_classes[rows]
            yield rows, _Softmax(
                partial(
                    _tiled_matmul,
                    self.hidden[rows],
                    class_weights,
                    buffer[: len(targets)],
                ),
                targets,
                self.ones,
            )

    def _among_members(self) -> _Softmax:
        buffer = self._array("odds", self.network.classes)
        return _Softmax(
            partial(self.members.forward, self.hidden, buffer),
            self.true_members,
            self.ones,
        )

    def _sum_by_neighbour(self, errors: np.ndarray) -> None:
        """Compute the embedding gradient by scatter-add. A complex view sums two columns at once."""
        embedding_grad = self.gradients[0]
        errors = errors.reshape(len(self.neighbours), -1)
        embedding_grad.view(np.uint8).fill(0)
        dtype = (
            embedding_grad.dtype
            if embedding_grad.shape[1] % 2
            else np.result_type(embedding_grad, np.complex64)
        )
        for column, values in zip(embedding_grad.view(dtype).T, errors.view(dtype).T):
            np.add.at(column, self.neighbours, values)

    def _array(self, name: str, width: int) -> np.ndarray:
        """Return a reusable buffer with one row per example, reallocating only when it is too small."""
        size = len(self.order) * width
        if len(self._arrays.get(name, ())) < size:
            self._arrays[name] = _aligned_zeros((size,), self.gradient.dtype)
        return self._arrays[name][:size].reshape(-1, width)


class _WithinClassLayer:
    """Output layer with a separate weight matrix for each class.

    A class with more than an even share of the batch gets its own matmul. For the many smaller classes, call
    overhead would exceed the compute cost, so they are padded to that share and run as one batched matmul.
    """

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.share = weights, 0

    def arrange(self, classes: np.ndarray) -> np.ndarray:
        """Prepare for a batch and return its required row order: by class, with the small, stacked classes first."""
        num_classes, input_size, output_size = self.weights.shape
        if self.share * num_classes < len(classes):
            self.share = math.ceil(len(classes) / num_classes)
            widths = input_size, output_size, input_size - 1
            self._stacks = [
                _aligned_zeros((num_classes, self.share, width), self.weights.dtype)
                for width in widths
            ]
        counts = np.bincount(classes, minlength=num_classes)
        is_large = counts > self.share
        is_filled = np.arange(self.share) < (counts * ~is_large)[:, None]
        (self._slots,), (large_classes,) = (
            is_filled.ravel().nonzero(),
            is_large.nonzero(),
        )
        bounds = accumulate(counts[large_classes].tolist(), initial=len(self._slots))
        self._runs = [
            (class_id, slice(*span))
            for class_id, span in zip(large_classes.tolist(), pairwise(bounds))
        ]
        ranks = (np.arange(num_classes) + num_classes * is_large).astype(
            np.min_scalar_type(2 * num_classes - 1)
        )
        return ranks.take(classes).argsort(kind="stable")

    def forward(self, hidden: np.ndarray, logits: np.ndarray) -> np.ndarray:
        inputs, outputs, _ = self._stacks
        self._unstack(
            np.matmul(self._stack(hidden, inputs), self.weights, out=outputs), logits
        )
        for class_id, rows in self._runs:
            _tiled_matmul(hidden[rows], self.weights[class_id], logits[rows])
        return logits

    def backward(
        self,
        hidden: np.ndarray,
        error: np.ndarray,
        gradient: np.ndarray,
        hidden_error: np.ndarray,
    ) -> None:
        """Overwrite `gradient` with the weight gradient and `hidden_error` with the backpropagated error."""
        inputs, outputs, error_buffer = self._stacks
        inputs.view(np.uint8).fill(0)
        np.matmul(
            self._stack(hidden, inputs).mT, self._stack(error, outputs), out=gradient
        )
        self._unstack(
            np.matmul(outputs, self.weights[:, :-1].mT, out=error_buffer), hidden_error
        )
        for class_id, rows in self._runs:
            run_error = error[rows]
            _outer_sum(hidden[rows], run_error, gradient[class_id])
            _tiled_matmul(run_error, self.weights[class_id, :-1].T, hidden_error[rows])

    def _stack(self, rows: np.ndarray, stack: np.ndarray) -> np.ndarray:
        row_dtype = f"V{rows.shape[1] * rows.itemsize}"
        stack.view(row_dtype).put(
            self._slots, rows[: len(self._slots)].view(row_dtype), mode="clip"
        )
        return stack

    def _unstack(self, stack: np.ndarray, rows: np.ndarray) -> None:
        stack.reshape(-1, rows.shape[1]).take(
            self._slots, axis=0, out=rows[: len(self._slots)], mode="clip"
        )


class _Softmax:
    """In-place row-wise softmax, stored as unnormalized probabilities (`odds`) and their row sums (`totals`).

    Logits are recomputed and shifted by their maximum only if the sums risk underflow or overflow.
    """

    @np.errstate(over="ignore", invalid="ignore")
    def __init__(
        self,
        compute_logits: Callable[[], np.ndarray],
        targets: np.ndarray,
        ones: np.ndarray,
    ) -> None:
        scores = compute_logits()
        totals = _POWER(scores, scores).dot(ones[: scores.shape[1]])
        if (
            not _SAFE_TOTALS[0]
            < totals[totals.argmin()]
            <= totals[totals.argmax()]
            < _SAFE_TOTALS[1]
        ):
            scores = compute_logits()
            scores -= scores.max(axis=1, keepdims=True)
            totals = _POWER(scores, scores).dot(ones[: scores.shape[1]])
        self.odds = scores
        self.totals = totals
        self._true_cells = np.arange(0, scores.size, scores.shape[1]) + targets

    def log_probabilities(self) -> np.ndarray:
        return np.log(
            np.maximum(self.odds.take(self._true_cells) / self.totals, _MIN_PROBABILITY)
        )

    def error(self, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the unscaled logit gradient (overwriting `odds`) and a per-row scale that is cheaper to apply later."""
        self.odds.put(self._true_cells, self.odds.take(self._true_cells) - self.totals)
        return self.odds, (1 / (self.totals * batch_size))[:, None]


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array so that SIMD accesses never span two cache lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.zeros(num_bytes + CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def _tiles(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(-1, ROWS_PER_TILE, rows.shape[1])


def _tiled_matmul(rows: np.ndarray, weights: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute `rows @ weights` into `out`, tile by tile."""
    if len(rows) < 2 * ROWS_PER_TILE:
        return rows.dot(weights, out)
    weights = np.ascontiguousarray(weights)
    if remainder := len(rows) % ROWS_PER_TILE:
        rows[:remainder].dot(weights, out[:remainder])
    np.matmul(_tiles(rows[remainder:]), weights, out=_tiles(out[remainder:]))
    return out


def _outer_sum(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` into `out`, tile by tile."""
    if len(left) < 2 * ROWS_PER_TILE:
        return left.T.dot(right, out)
    remainder = len(left) % ROWS_PER_TILE
    np.add.reduce(_tiles(left[remainder:]).mT @ _tiles(right[remainder:]), out=out)
    if remainder:
        out += left[:remainder].T @ right[:remainder]
    return out
