"""A bidirectional LSTM (Hochreiter and Schmidhuber, 1997) that outputs one logit per sequence element.

Inputs first pass through a dense layer. The output layer takes those activations and the hidden states of both
directions. Sequences are concatenated along the rows of one matrix, and each time step processes both directions
of the whole batch in a single matrix multiplication.
"""

import numpy as np

from labelwright.llm.arrays import expand_runs
from labelwright.llm.learning import Weights, random_weights, sigmoid

DENSE_SIZE = 32
STATE_SIZE = 24


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. The four gates are concatenated in the order input, forget, output, candidate."""
    return {
        "dense": random_weights(rng, 0.05, num_features, DENSE_SIZE),
        "dense_bias": np.zeros(DENSE_SIZE, np.float32),
        "gates": random_weights(rng, DENSE_SIZE**-0.5, 2, DENSE_SIZE, 4 * STATE_SIZE),
        "recurrent": random_weights(
            rng, STATE_SIZE**-0.5, 2, STATE_SIZE, 4 * STATE_SIZE
        ),
        "gate_bias": np.tile(
            np.repeat(np.float32([0, 1, 0, 0]), STATE_SIZE), (2, 1, 1)
        ),
        "output": random_weights(rng, 0.1, DENSE_SIZE + 2 * STATE_SIZE),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Forward pass over a batch of sequences with the given ``lengths``. ``logits`` has one value per input row."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.weights, self.items = weights, inputs
        sequence_ids, positions = expand_runs(lengths)
        # Index of each input in arrays of shape (step, direction, sequence); both directions are padded at the end.
        self.slots = (
            np.stack([positions, lengths[sequence_ids] - 1 - positions]),
            np.arange(2)[:, None],
            sequence_ids,
        )
        num_steps = lengths.max(initial=0)
        batch_shape = (2, len(lengths))

        self.dense = np.tanh(inputs @ weights["dense"] + weights["dense_bias"])
        self.gates = np.zeros(
            (num_steps, *batch_shape, 4 * STATE_SIZE), self.dense.dtype
        )
        self.gates[self.slots] = self.dense @ weights["gates"] + weights["gate_bias"]
        self.states, self.cells = np.zeros(
            (2, num_steps + 1, *batch_shape, STATE_SIZE), self.dense.dtype
        )
        for step, gates in enumerate(self.gates):
            gates += self.states[step] @ weights["recurrent"]
            gates[..., :-STATE_SIZE] = sigmoid(gates[..., :-STATE_SIZE])
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            np.tanh(candidate, out=candidate)
            self.cells[step + 1] = (
                forget_gate * self.cells[step] + input_gate * candidate
            )
            self.states[step + 1] = output_gate * np.tanh(self.cells[step + 1])
        self.summary = np.concatenate(
            [self.dense, *self.states[1:][self.slots]], axis=1
        )
        self.logits = self.summary @ weights["output"] + weights["output_bias"]

    def gradients(self, labels: np.ndarray) -> Weights:
        """Backpropagate the mean cross-entropy loss through time. ``labels`` are 0 or 1, or NaN if unknown."""
        weights = self.weights
        logit_grad = np.nan_to_num(sigmoid(self.logits) - labels) / len(labels)
        summary_grad = logit_grad[:, None] * weights["output"]
        upstream_grad = np.zeros_like(self.states[1:])
        upstream_grad[self.slots] = np.split(summary_grad[:, DENSE_SIZE:], 2, axis=1)

        gate_grad = np.zeros_like(self.gates)
        state_grad = 0
        cell_grad = 0
        for step in reversed(range(len(self.gates))):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self.gates[step]
            )
            state_grad = state_grad + upstream_grad[step]
            cell_tanh = np.tanh(self.cells[step + 1])
            cell_grad = cell_grad + state_grad * output_gate * (1 - cell_tanh**2)
            grads_by_gate = [
                cell_grad * candidate * input_gate * (1 - input_gate),
                cell_grad * self.cells[step] * forget_gate * (1 - forget_gate),
                state_grad * cell_tanh * output_gate * (1 - output_gate),
                cell_grad * input_gate * (1 - candidate**2),
            ]
            np.concatenate(grads_by_gate, axis=-1, out=gate_grad[step])
            state_grad = gate_grad[step] @ weights["recurrent"].mT
            cell_grad = cell_grad * forget_gate

        item_gate_grad = gate_grad[self.slots]
        dense_grad = summary_grad[:, :DENSE_SIZE] + (
            item_gate_grad @ weights["gates"].mT
        ).sum(axis=0)
        dense_grad *= 1 - self.dense**2
        return {
            "dense": self.items.T @ dense_grad,
            "dense_bias": dense_grad.sum(axis=0),
            "gates": self.dense.T @ item_gate_grad,
            "recurrent": self.states[self.slots].mT @ item_gate_grad,
            "gate_bias": item_gate_grad.sum(axis=1, keepdims=True),
            "output": logit_grad @ self.summary,
            "output_bias": logit_grad.sum(keepdims=True),
        }


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + STATE_SIZE]
        for start in range(0, 4 * STATE_SIZE, STATE_SIZE)
    ]
