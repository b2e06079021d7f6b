"""A small causal self-attention language model over subword token ids, in NumPy.

The model applies single-head attention with learned positional embeddings and a residual
connection to a window of tokens. It uses a class-factored softmax: the network predicts the next
token's class, and corpus counts give the token's probability within that class. Windows overlap,
and each scores only its last ``stride`` tokens, so every token is scored once with left context.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from regionflow.llm.arrays import Ragged, ranges

# Softmax uses exp2 because it is cheaper than exp. Scores are clipped to stay in float32 range.
_LOG2_E = math.log2(math.e)
_MAX_SCORE = 30 * _LOG2_E


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. ``width`` must be even, and ``stride`` less than ``context``."""

    width: int = 16
    context: int = 16
    stride: int = 12
    classes: int = 32
    windows_per_step: int = 256

    def __post_init__(self) -> None:
        if self.width % 2 or not 0 < self.stride < self.context:
            raise ValueError("width must be even, and stride between 0 and context")


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``context`` tokens, at offsets ``starts`` in a concatenated ``stream``."""

    stream: np.ndarray
    is_text: np.ndarray
    starts: Ragged

    @classmethod
    def of(cls, texts: Ragged, arch: Architecture, padding_id: int) -> "Windows":
        """Left-pad each text so its first token has a window; right-pad to a stride multiple."""
        left_pad = arch.context - arch.stride + 1
        counts = -(-texts.sizes // arch.stride)
        lengths = left_pad + counts * arch.stride
        offsets = np.cumsum(lengths) - lengths
        stream = np.full(lengths.sum(), padding_id)
        is_text = np.zeros(lengths.sum(), np.float32)
        positions = ranges(offsets + left_pad, texts.sizes).values
        stream[positions], is_text[positions] = texts.values, 1
        steps = ranges(np.zeros_like(counts), counts)
        starts = Ragged(
            steps.spread(offsets) + steps.values * arch.stride, steps.offsets
        )
        return cls(stream, is_text, starts)

    def batches(
        self, starts: np.ndarray, arch: Architecture
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the inputs, targets and non-padding target mask for each batch of windows."""
        ids = sliding_window_view(self.stream, arch.context + 1)
        is_text = sliding_window_view(self.is_text, arch.context + 1)[:, -arch.stride :]
        for offset in range(0, len(starts), arch.windows_per_step):
            batch_starts = starts[offset : offset + arch.windows_per_step]
            batch = ids[batch_starts]
            yield batch[:, :-1], batch[:, -arch.stride :].ravel(), is_text[
                batch_starts
            ].ravel()


@dataclass(frozen=True)
class AttentionModel:
    """A flat ``weights`` vector, plus each token's class and within-class log probability."""

    shape: Architecture
    weights: np.ndarray
    piece_class: np.ndarray
    in_class: np.ndarray
    padding_id: int

    @classmethod
    def initial(
        cls,
        counts: np.ndarray,
        starts_word: np.ndarray,
        padding_id: int,
        arch: Architecture,
    ) -> "AttentionModel":
        """Initialize the model to the unigram distribution of the smoothed token ``counts``.

        Tokens are sorted by word-start flag and count, then bucketed into classes of equal
        probability mass, so a frequent token gets its own class.
        """
        mass = counts + 0.5
        order = np.lexsort((-mass, starts_word))
        cdf = (np.cumsum(mass[order]) - mass[order] / 2) / mass.sum()
        piece_class = np.empty(len(counts), np.intp)
        piece_class[order] = np.unique(
            (cdf * arch.classes).astype(int), return_inverse=True
        )[1]
        class_mass = np.bincount(piece_class, mass)
        arch = replace(arch, classes=len(class_mass))

        n_rows = len(counts) + arch.context + 2 * arch.width + arch.classes
        weights = np.random.default_rng(0).normal(
            0, 0.2, n_rows * arch.width + arch.classes
        )
        in_class_log_probs = np.log(mass / class_mass[piece_class])
        model = cls(
            arch,
            weights.astype(np.float32),
            piece_class,
            in_class_log_probs,
            padding_id,
        )
        *_, output, bias = model.layers(model.weights)
        output[:], bias[:] = 0, np.log(class_mass / mass.sum())
        return model

    def layers(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into embedding, position, query, value, output and bias views."""
        arch = self.shape
        boundaries = np.cumsum(
            [len(self.piece_class), arch.context, arch.width, arch.width]
        )
        matrices = np.split(vector[: -arch.classes].reshape(-1, arch.width), boundaries)
        return [*matrices, vector[-arch.classes :]]

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log probability of each non-empty row of token ids."""
        windows = Windows.of(texts, self.shape, self.padding_id)
        network = Network(self)
        window_log_probs = [
            network.forward(*batch)
            .reshape(-1, self.shape.stride)
            .sum(axis=1, dtype=np.float64)
            for batch in windows.batches(windows.starts.values, self.shape)
        ]
        class_log_probs = windows.starts.sums(np.concatenate(window_log_probs))
        return class_log_probs + texts.sums(self.in_class[texts.values])


class Network:
    """A mutable copy of a model's weights, with forward and backward passes and RMSprop updates."""

    def __init__(self, model: AttentionModel) -> None:
        arch = model.shape
        self.model = model
        self.weights = model.weights.copy()
        self.gradient, self.mean_square = np.zeros_like(self.weights), np.zeros_like(
            self.weights
        )
        self.layers, self.slopes = model.layers(self.weights), model.layers(
            self.gradient
        )
        self.causal = np.tri(arch.context, dtype=self.weights.dtype)[-arch.stride :]
        # NumPy sums short rows slowly. A matmul with ones computes and broadcasts each row's sum.
        self.ones = np.ones((arch.context, arch.context), self.weights.dtype)

    def forward(
        self, inputs: np.ndarray, targets: np.ndarray, is_text: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each target's class, or 0 for padding."""
        embeddings, positions, query, value, output, bias = self.layers
        width = self.model.shape.width
        stride = self.model.shape.stride
        states = embeddings.take(inputs, axis=0)
        states += positions
        residual = states[:, -stride:].reshape(-1, width)
        # With one head the key matrix folds into the query matrix, so the states serve as keys.
        queries = (residual @ query).reshape(-1, stride, width)
        # Small matmuls are several times faster with a contiguous right operand, and multiplying
        # by the identity is the fastest way to make it contiguous.
        keys = states.transpose(0, 2, 1) @ np.eye(width, dtype=states.dtype)
        attention = _exp2_in_place((queries * _LOG2_E) @ keys)
        attention *= self.causal
        attention /= self._row_sums(attention)
        attended = (attention @ states).reshape(-1, width)
        hidden = attended @ value
        hidden += residual
        logits = hidden.reshape(queries.shape) @ (output.T * _LOG2_E).copy()
        logits += np.tile(bias * _LOG2_E, (stride, 1))
        exps = _exp2_in_place(logits).reshape(len(targets), -1)
        sums = exps @ np.ones_like(bias)
        idx = np.arange(0, exps.size, len(bias)) + self.model.piece_class.take(targets)
        self.kept = (
            states,
            keys,
            residual,
            queries,
            attention,
            attended,
            hidden,
            exps,
            sums,
            idx,
        )
        return np.log(exps.take(idx) / sums) * is_text

    def backward(self, inputs: np.ndarray, is_text: np.ndarray) -> None:
        """Backpropagate the last forward pass's negative log-likelihood into ``gradient``."""
        (
            states,
            keys,
            residual,
            queries,
            attention,
            attended,
            hidden,
            errors,
            sums,
            idx,
        ) = self.kept
        _, _, query, value, output, _ = self.layers
        (
            grad_embeddings,
            grad_positions,
            grad_query,
            grad_value,
            grad_output,
            grad_bias,
        ) = self.slopes
        errors *= (is_text / sums)[:, None]
        errors.ravel()[idx] -= is_text
        grad_output[:], grad_bias[:] = (hidden.T @ errors).T, is_text @ errors
        grad_hidden = errors @ output
        grad_value[:] = attended.T @ grad_hidden
        grad_attended = (grad_hidden @ value.T.copy()).reshape(queries.shape)
        grad_scores = grad_attended @ keys
        grad_scores -= self._row_sums(grad_scores * attention)
        grad_scores *= attention
        grad_queries = (grad_scores @ states).reshape(residual.shape)
        grad_query[:] = residual.T @ grad_queries
        grad_states = attention.transpose(0, 2, 1) @ grad_attended
        grad_states += grad_scores.transpose(0, 2, 1) @ queries
        grad_hidden += grad_queries @ query.T.copy()
        grad_states[:, -queries.shape[1] :] += grad_hidden.reshape(queries.shape)
        grad_positions[:] = grad_states.sum(axis=0)
        _scatter_add_rows(grad_embeddings, inputs.ravel(), grad_states)

    def learn(self, texts: Ragged, lr: float) -> None:
        """Train for one epoch over the windows of ``texts``, shuffled with a fixed seed."""
        arch = self.model.shape
        vocab_size = len(self.model.piece_class)
        windows = Windows.of(texts, arch, self.model.padding_id)
        order = np.random.default_rng(0).permutation(windows.starts.values)
        vectors = self.weights, self.gradient, self.mean_square
        tables = [
            vector[: vocab_size * arch.width].reshape(vocab_size, -1)
            for vector in vectors
        ]
        for inputs, targets, is_text in windows.batches(order, arch):
            self.forward(inputs, targets, is_text)
            self.backward(inputs, is_text)
            _rmsprop_step(
                *[vector[vocab_size * arch.width :] for vector in vectors], lr
            )
            is_seen = np.zeros(vocab_size, bool)
            is_seen[inputs] = True
            seen_ids = np.flatnonzero(is_seen)
            rows = [table.take(seen_ids, axis=0) for table in tables]
            _rmsprop_step(*rows, lr)
            for table, updated in zip(tables, rows, strict=True):
                table[seen_ids] = updated

    def _row_sums(self, values: np.ndarray) -> np.ndarray:
        return (values.reshape(-1, len(self.ones)) @ self.ones).reshape(values.shape)


def _exp2_in_place(scores: np.ndarray) -> np.ndarray:
    if max(scores.max(), -scores.min()) > _MAX_SCORE:
        scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
    return np.exp2(scores, out=scores)


def _rmsprop_step(
    weights: np.ndarray, grad: np.ndarray, mean_sq: np.ndarray, lr: float
) -> None:
    """Apply one RMSprop step in place and zero ``grad``. No weight changes by more than ``lr``."""
    grad_sq = grad * grad
    mean_sq += 0.05 * (grad_sq - mean_sq)
    weights -= lr * grad / np.sqrt(np.maximum(mean_sq, grad_sq) + 1e-4)
    grad[:] = 0


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to ``table[rows]``, accumulating over duplicate indices.

    Viewing the arrays as complex numbers adds two columns per operation.
    """
    complex_dtype = np.result_type(table, np.complex64)
    sums = table.view(complex_dtype)
    for column, values in enumerate(
        updates.reshape(len(rows), -1).view(complex_dtype).T
    ):
        np.add.at(sums[:, column], rows, values)
