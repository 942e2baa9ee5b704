"""A GRU language model over token ids, trained with truncated backpropagation through time.

The softmax is factored over equal-sized classes, P(token) = P(class) P(token | class), so a step costs
O(sqrt(vocabulary size)). A token stream is split into a batch of sequences, processed one window at a time.
Per-step arrays have shape (feature, batch), which keeps each gate contiguous in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np

# End-of-document token id. The hidden state is reset whenever it is the input.
END = 0

_WINDOW = 16
_TRAINING_LANES = 256
_SCORING_LANES = 512
_MIN_UPDATES = 100

Weights = dict[str, np.ndarray]


@dataclass
class GatedNetwork:
    weights: Weights

    @classmethod
    def untrained(
        cls, token_counts: np.ndarray, embedding: int, hidden: int
    ) -> "GatedNetwork":
        """Initialize a network to predict the unigram distribution. The vocabulary size must be a perfect square."""
        n_classes = isqrt(len(token_counts))
        rng = np.random.default_rng(0)
        unigram_probs = (token_counts / token_counts.sum()).reshape(
            n_classes, n_classes, 1
        )
        gate_bias = np.zeros((3 * hidden, 1))
        gate_bias[:hidden, 0] = np.linspace(
            -1, 3, hidden
        )  # Update gate biases span short to long timescales
        weights = {
            "embedding": rng.normal(0, 0.3, (len(token_counts), embedding)),
            "input": rng.normal(0, embedding**-0.5, (3 * hidden, embedding)),
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
            "gate_bias": gate_bias,
            "class": np.zeros((n_classes, hidden)),
            "class_bias": np.log(unigram_probs.sum(axis=1)),
            "member": np.zeros((n_classes, n_classes, hidden)),
            "member_bias": np.log(
                unigram_probs / unigram_probs.sum(axis=1, keepdims=True)
            ),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat(self, params: np.ndarray) -> "GatedNetwork":
        """Return a network of the same shape whose weights are views into the flat `params` vector."""
        parts = np.split(
            params, np.cumsum([values.size for values in self.weights.values()])[:-1]
        )
        return GatedNetwork(
            {
                name: part.reshape(old.shape)
                for (name, old), part in zip(self.weights.items(), parts)
            }
        )

    def trained(
        self, streams: Iterator[np.ndarray], lr: float
    ) -> tuple["GatedNetwork", int]:
        """Train a copy with Adam for one epoch on `END`-terminated documents. Return it and the token count."""
        params = self.flat()
        network = self.with_flat(params)
        m = np.zeros_like(params)
        v = np.zeros_like(params)
        updates = 0
        n_tokens = 0
        for tokens in streams:
            batch_size = int(
                np.clip(len(tokens) // (_WINDOW * _MIN_UPDATES), 1, _TRAINING_LANES)
            )
            state = self._blank(batch_size)
            for positions, valid in _iter_windows(
                np.linspace(0, len(tokens), batch_size + 1).astype(np.int64)
            ):
                gradients, state = network.gradients(
                    tokens[positions - 1], tokens[positions], valid, state
                )
                # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormal floats.
                gradient = (
                    np.concatenate([gradients[name].ravel() for name in self.weights])
                    + 1e-15
                )
                updates += 1
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient * gradient - v)
                params -= (
                    lr
                    * (1 - 0.99**updates) ** 0.5
                    / (1 - 0.9**updates)
                    * m
                    / (np.sqrt(v) + 1e-6)
                )
            n_tokens += len(tokens)
        return network, n_tokens

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability given its document prefix. `offsets` delimit the documents."""
        seq_offsets = np.unique(
            offsets[
                np.searchsorted(
                    offsets, np.linspace(0, len(tokens), _SCORING_LANES + 1)
                )
            ]
        )
        log_probs = np.zeros(len(tokens), np.float32)
        state = self._blank(len(seq_offsets) - 1)
        for positions, valid in _iter_windows(seq_offsets, _WINDOW * _SCORING_LANES):
            outputs, state = self._recur(tokens[positions - 1], state)
            order, targets = self._by_class(tokens[positions], valid)
            p_class, p_member = self._predict(outputs.take(order, axis=0), targets)
            rows = np.arange(len(order))
            probs = (
                p_class[targets // self._side, rows].astype(np.float64)
                * p_member[targets % self._side, rows]
            )
            log_probs[positions.ravel()[order]] = np.log(np.maximum(probs, 1e-300))
        return log_probs

    def gradients(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        valid: np.ndarray,
        state: np.ndarray,
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean loss over a window's `valid` positions, and the final hidden state."""
        w, n_classes, cache = self.weights, self._side, []
        outputs, last_state = self._recur(inputs, state, cache)
        order, targets = self._by_class(targets, valid)
        features = outputs.take(order, axis=0)
        rows = np.arange(len(order))
        d_class, d_member = self._predict(features, targets)
        d_class[targets // n_classes, rows] -= 1
        d_member[targets % n_classes, rows] -= 1

        grads = {name: np.zeros_like(values) for name, values in w.items()}
        grads["class"], grads["class_bias"] = d_class @ features, d_class.sum(
            axis=1, keepdims=True
        )
        d_features = d_class.T @ w["class"]
        for class_id, span in self._class_slices(targets):
            grads["member"][class_id] = d_member[:, span] @ features[span]
            grads["member_bias"][class_id, :, 0] = d_member[:, span].sum(axis=1)
            d_features[span] += d_member[:, span].T @ w["member"][class_id]
        d_outputs = np.zeros_like(outputs)
        d_outputs[order] = d_features
        self._back_through_time(
            inputs, cache, d_outputs.reshape(*inputs.shape, -1), grads
        )
        return {name: values / len(order) for name, values in grads.items()}, last_state

    @property
    def _side(self) -> int:
        return len(self.weights["class"])

    def _blank(self, batch_size: int) -> np.ndarray:
        return np.zeros(
            (self.weights["class"].shape[1], batch_size), self.weights["class"].dtype
        )

    def _recur(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's hidden states (one row per input) and final state. Save activations to `cache` if given."""
        w = self.weights
        size = len(state)
        state = state[:, : inputs.shape[1]]
        outputs = np.empty((*inputs.shape, size), state.dtype)
        embedded = w["embedding"].take(inputs, axis=0)
        state_mask = (inputs != END).astype(state.dtype)
        for step in range(len(inputs)):
            prev_state = state * state_mask[step]
            input_proj = w["input"] @ embedded[step].T
            hidden_proj = w["recurrent"] @ prev_state
            input_proj += w["gate_bias"]
            gates = _sigmoid(input_proj[: 2 * size] + hidden_proj[: 2 * size])
            reset_proj = gates[size:] * hidden_proj[2 * size :]
            candidate = np.tanh(input_proj[2 * size :] + reset_proj)
            carry = gates[:size] * (prev_state - candidate)
            state = candidate + carry
            outputs[step] = state.T
            if cache is not None:
                cache.append(
                    (
                        embedded[step],
                        state_mask[step],
                        prev_state,
                        gates,
                        reset_proj,
                        candidate,
                        carry,
                    )
                )
        return outputs.reshape(-1, size), state

    def _back_through_time(
        self, inputs: np.ndarray, cache: list, d_outputs: np.ndarray, grads: Weights
    ) -> None:
        """Add the recurrent layer's gradients to `grads`, truncating backpropagation at the start of the window."""
        w = self.weights
        size = d_outputs.shape[2]
        d_state = 0
        d_embedded = []
        ones = np.ones((inputs.shape[1], 1), d_outputs.dtype)
        for d_output, activations in zip(d_outputs[::-1], cache[::-1]):
            embedded, state_mask, prev_state, gates, reset_proj, candidate, carry = (
                activations
            )
            d_state = np.ascontiguousarray(d_output.T) + d_state
            one_minus_gates = 1 - gates
            d_candidate = d_state * one_minus_gates[:size]
            d_tanh = d_candidate * (1 - candidate * candidate)
            d_proj = np.concatenate(
                [
                    d_candidate * carry,
                    d_tanh * reset_proj * one_minus_gates[size:],
                    d_tanh,
                ]
            )
            grads["input"] += d_proj @ embedded
            grads["gate_bias"] += d_proj @ ones
            d_embedded.append(w["input"].T @ d_proj)
            d_proj[2 * size :] *= gates[size:]
            grads["recurrent"] += d_proj @ prev_state.T
            d_state = (d_state * gates[:size] + w["recurrent"].T @ d_proj) * state_mask
        input_ids = inputs[::-1].ravel().astype(np.intp)
        for feature, d_feature in enumerate(np.concatenate(d_embedded, axis=1)):
            grads["embedding"][:, feature] = np.bincount(
                input_ids, d_feature, len(w["embedding"])
            )

    def _by_class(
        self, targets: np.ndarray, valid: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the valid positions of a flattened window and their targets, sorted by target id."""
        positions = np.flatnonzero(valid)
        order = positions[np.argsort(targets.ravel()[positions], kind="stable")]
        return order, targets.ravel()[order]

    def _class_slices(self, targets: np.ndarray) -> Iterator[tuple[int, slice]]:
        offsets = np.searchsorted(
            targets // self._side, np.arange(self._side + 1)
        ).tolist()
        return (
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(pairwise(offsets))
            if start < end
        )

    def _predict(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities over the classes and within each target's class, one column per row of `features`."""
        w = self.weights
        class_logits = w["class"] @ features.T
        class_logits += w["class_bias"]
        member_logits = np.empty_like(class_logits)
        for class_id, span in self._class_slices(targets):
            np.add(
                w["member"][class_id] @ features[span].T,
                w["member_bias"][class_id],
                out=member_logits[:, span],
            )
        return _softmax(class_logits), _softmax(member_logits)


def _iter_windows(
    offsets: np.ndarray, target_size: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (step, batch) positions and a validity mask for each window over the sequences delimited by `offsets`.

    Sequences are sorted longest first, so finished ones drop off the end of the batch. Windows are extended to
    about `target_size` positions when enough tokens remain.
    """
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][order]
    ends = offsets[1:][order]
    while n_active := np.count_nonzero(starts < ends):
        steps = min(max(_WINDOW, target_size // n_active), ends[0] - starts[0])
        positions = starts[:n_active] + np.arange(steps)[:, None]
        yield np.minimum(positions, ends[:n_active] - 1), positions < ends[:n_active]
        starts = starts + steps


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
