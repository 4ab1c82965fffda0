"""Single-layer causal self-attention in NumPy, with backpropagation.

Each text is split into windows with 50% overlap. Only the second half of a window is predicted, so every token is
scored exactly once, with up to a full window of preceding context.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from metrolens.llm.arrays import lengths_to_offsets, concat_ranges

STRIDE = 16
EMBEDDING_DIM = 16
HIDDEN_DIM = 32
Weights = dict[str, np.ndarray]

# Clipping logits keeps the softmax finite without having to compute each row's maximum.
_MAX_LOGIT = 30


class Windows(NamedTuple):
    """Context windows: two strides of ``inputs`` each, with next-token ``targets`` for the second stride."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Build padded windows. Every text must end with the same EOS token, which also serves as the BOS token."""
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(-(-lengths // STRIDE))
        positions = concat_ranges(window_offsets[:-1] * STRIDE, lengths)
        inputs, targets = np.zeros((2, window_offsets[-1], STRIDE), token_ids.dtype)
        target_mask = np.zeros(targets.shape, bool)
        is_first_window = np.zeros(window_offsets[-1], bool)
        inputs.ravel()[positions], targets.ravel()[positions] = (
            np.roll(token_ids, 1),
            token_ids,
        )
        target_mask.ravel()[positions] = is_first_window[window_offsets[:-1]] = True
        return cls(
            np.hstack([np.roll(inputs, 1, axis=0), inputs]),
            targets,
            target_mask,
            is_first_window,
        )

    def take(self, indices: np.ndarray | slice) -> Windows:
        return Windows(*(field[indices] for field in self))

    def batches(self, batch_size: int) -> Iterator[Windows]:
        return (
            self.take(slice(start, start + batch_size))
            for start in range(0, len(self.inputs), batch_size)
        )


def _causal_mask() -> np.ndarray:
    """Build a multiplicative attention mask that is zero for future positions and decays with distance."""
    distance = np.arange(STRIDE, 2 * STRIDE)[:, None] - np.arange(2 * STRIDE)
    return np.where(distance >= 0, np.exp(-distance / 8), 0).astype(np.float32)


_MASK = _causal_mask()


def init_weights(vocab_size: int, n_classes: int, seed: int) -> Weights:
    """Initialise random weights. The output layer starts at zero, so initial predictions depend only on its bias."""
    rng = np.random.default_rng(seed)
    projections = dict.fromkeys(
        ("query", "key", "value"), (EMBEDDING_DIM, EMBEDDING_DIM)
    )
    shapes = {
        "embedding": (vocab_size, EMBEDDING_DIM),
        **projections,
        "hidden": (EMBEDDING_DIM, HIDDEN_DIM),
    }
    weights = {
        name: rng.normal(0, EMBEDDING_DIM**-0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return {**weights, "output": np.zeros((HIDDEN_DIM, n_classes), np.float32)}


class Pass:
    """A forward pass over a batch of windows. ``bias`` is the output bias, indexed by the most recent input token.

    Token IDs beyond the embedding table share its last row, but keep their own bias.
    """

    def __init__(self, weights: Weights, bias: np.ndarray, windows: Windows):
        self._weights, self._windows = weights, windows
        embedding = weights["embedding"]
        self._symbols = np.minimum(windows.inputs, len(embedding) - 1)
        query_ids = self._symbols[:, STRIDE:]
        # There are fewer embeddings than positions, so it is cheaper to project the table before the lookup.
        self._query = (embedding @ weights["query"]).take(query_ids, axis=0)
        self._key = (embedding @ weights["key"]).take(self._symbols, axis=0)
        self._value = (embedding @ weights["value"]).take(self._symbols, axis=0)
        self._attention = _clipped_exp(self._query @ self._key.mT)
        self._attention *= _MASK
        self._attention[windows.opens_text, :, :STRIDE] = 0
        self._attention_sums = _row_sums(self._attention)
        self._read = self._attention @ self._value
        self._read /= self._attention_sums
        self._state = embedding.take(query_ids.ravel(), axis=0)
        self._state += self._read.reshape(-1, EMBEDDING_DIM)
        self._hidden = self._state @ weights["hidden"]
        self._hidden.clip(0, np.inf, out=self._hidden)
        logits = self._hidden @ weights["output"]
        logits += bias.take(windows.inputs[:, STRIDE:].ravel(), axis=0)
        self._odds = _clipped_exp(logits)

    def log_probabilities(self, labels: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the label at each predicted position, as a flat array."""
        label_scores = self._odds.take(
            np.arange(0, self._odds.size, self._odds.shape[1]) + labels.ravel()
        )
        return np.log(label_scores / _row_sums(self._odds).ravel())

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy over non-padding positions by backpropagation."""
        weights, windows = self._weights, self._windows
        d_logits = self._odds / _row_sums(self._odds)
        d_logits[np.arange(len(d_logits)), labels.ravel()] -= 1
        d_logits *= windows.is_real.reshape(-1, 1) / np.float32(windows.is_real.sum())
        d_hidden = d_logits @ weights["output"].T
        d_hidden *= self._hidden > 0
        dense_grads = {
            "hidden": self._state.T @ d_hidden,
            "output": self._hidden.T @ d_logits,
        }
        d_state = (d_hidden @ weights["hidden"].T).reshape(self._read.shape)
        # Reuse arrays or free them early so that a step's working set fits in the CPU cache.
        del d_logits, d_hidden
        attention = self._attention / self._attention_sums
        d_scores = d_state @ self._value.mT
        d_scores -= _row_sums(d_state * self._read)
        d_scores *= attention

        pair_idx = np.arange(weights["embedding"].size // 2).reshape(
            -1, EMBEDDING_DIM // 2
        )
        kv_idx, q_idx = (
            pair_idx.take(ids, axis=0).ravel()
            for ids in (self._symbols, self._symbols[:, STRIDE:])
        )

        def scatter_add(indices: np.ndarray, grads: np.ndarray) -> np.ndarray:
            """Sum gradients by token ID, using a complex view to add two columns per operation."""
            sums = np.zeros(pair_idx.size, complex)
            np.add.at(sums, indices, grads.astype(float).ravel().view(complex))
            return sums.view(float).reshape(-1, EMBEDDING_DIM).astype(grads.dtype)

        qkv_grads = {
            "query": scatter_add(q_idx, d_scores @ self._key),
            "key": scatter_add(kv_idx, d_scores.mT @ self._query),
            "value": scatter_add(kv_idx, attention.mT @ d_state),
        }
        return {
            "embedding": scatter_add(q_idx, d_state)
            + sum(grad @ weights[name].T for name, grad in qkv_grads.items()),
            **{name: weights["embedding"].T @ grad for name, grad in qkv_grads.items()},
            **dense_grads,
        }


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates a copy of the weights."""

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.steps = 0
        self._rate = learning_rate
        self._moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in weights.items()
        }

    def step(self, grads: Weights) -> None:
        self.steps += 1
        step_size = self._rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, grad in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad + 1e-16 - second_moment)
            self.weights[name] -= step_size * first_moment / np.sqrt(second_moment)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matrix product, which is several times faster than ``sum`` on short rows."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        *values.shape[:-1], 1
    )
