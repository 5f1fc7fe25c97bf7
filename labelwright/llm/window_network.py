"""A neural network that predicts a token's class from the two tokens on each side, excluding the token itself.

The output is a two-level hierarchical softmax (Goodman, 2001) that predicts the class's group, then its index within
that group. The second level shares one output matrix, and each group has its own hidden-layer gates and biases.
Texts are packed into fixed-length sequences with extra context tokens on both sides.
"""

from typing import NamedTuple

import numpy as np

from labelwright.llm.arrays import counts_to_offsets
from labelwright.llm.learning import Adam, Weights, random_weights

WINDOW_RADIUS = 2
CONTEXT_POSITIONS = [
    position for position in range(2 * WINDOW_RADIUS + 1) if position != WINDOW_RADIUS
]
SEQUENCE_LENGTH = 32
SEQUENCES_PER_BATCH = 32
# BLAS has faster routines for small matrices, so each batch is multiplied in this many chunks.
CHUNKS_PER_BATCH = 4
_CONTEXT_INDICES = np.add.outer(np.arange(SEQUENCE_LENGTH), CONTEXT_POSITIONS)

# The input id for positions outside a text, and the target for padding positions.
BOUNDARY = 0
PADDING = -1


class ForwardPass(NamedTuple):
    """Activations for each position in a batch of sequences.

    ``odds`` and ``totals`` hold the unnormalized probabilities and their sums for both softmax levels.
    """

    context: np.ndarray
    hidden: np.ndarray
    gates: np.ndarray
    gated: np.ndarray
    odds: list[np.ndarray]
    totals: list[np.ndarray]


def init_weights(
    log_class_counts: np.ndarray,
    vocab_size: int,
    embedding_size: int,
    hidden_size: int,
    seed: int,
) -> Weights:
    """Initialize weights to predict the class priors. ``log_class_counts`` has one row per group."""
    rng, (num_groups, group_size) = np.random.default_rng(seed), log_class_counts.shape
    log_group_counts = np.logaddexp.reduce(log_class_counts, axis=1)
    return {
        "vectors": random_weights(rng, 0.1, vocab_size, embedding_size),
        "hidden": random_weights(
            rng, 0.1, len(CONTEXT_POSITIONS) * embedding_size, hidden_size
        ),
        "hidden_bias": np.zeros(hidden_size, np.float32),
        "group": np.zeros((hidden_size, num_groups), np.float32),
        "group_bias": (log_group_counts - log_group_counts.max()).astype(np.float32),
        "gates": random_weights(rng, 1.0, num_groups, hidden_size),
        "member": np.zeros((hidden_size, group_size), np.float32),
        "member_bias": (log_class_counts - log_group_counts[:, None]).astype(
            np.float32
        ),
    }


def flatten_weights(weights: Weights) -> np.ndarray:
    """Concatenate all weights into a single 1-D array."""
    return np.concatenate([values.ravel() for values in weights.values()])


def unflatten_weights(weights: Weights, flat: np.ndarray) -> Weights:
    """Split ``flat`` into views shaped like ``weights``. This is the inverse of ``flatten_weights``."""
    parts = np.split(
        flat, counts_to_offsets([values.size for values in weights.values()])[1:]
    )
    return {
        name: part.reshape(values.shape)
        for (name, values), part in zip(weights.items(), parts)
    }


def pack_sequences(
    text_indices: np.ndarray, input_ids: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Concatenate texts, separated by boundary tokens, and split the stream into fixed-length sequences.

    Token k belongs to text ``text_indices[k]``. Returns the input sequences, their target classes, and each token's
    position in the stream.
    """
    positions = np.arange(len(text_indices)) + WINDOW_RADIUS * text_indices
    length = (positions.max(initial=0) // SEQUENCE_LENGTH + 1) * SEQUENCE_LENGTH
    stream = np.full(length + 2 * WINDOW_RADIUS, BOUNDARY)
    targets = np.full(length, PADDING)
    stream[positions + WINDOW_RADIUS], targets[positions] = input_ids, classes
    inputs = np.lib.stride_tricks.sliding_window_view(
        stream, SEQUENCE_LENGTH + 2 * WINDOW_RADIUS
    )[::SEQUENCE_LENGTH]
    return inputs, targets.reshape(-1, SEQUENCE_LENGTH), positions


def forward(weights: Weights, inputs: np.ndarray, groups: np.ndarray) -> ForwardPass:
    """Compute each position's unnormalized probabilities over all groups and over the members of its given group."""
    context = (
        weights["vectors"]
        .take(inputs.take(_CONTEXT_INDICES, axis=1), axis=0)
        .reshape(len(groups), -1)
    )
    hidden = _chunked_matmul(context, weights["hidden"])
    gates = weights["gates"].take(groups, axis=0)
    hidden += weights["hidden_bias"]
    gated = np.tanh(hidden, out=hidden) * gates
    scores = [
        _chunked_matmul(hidden, weights["group"]),
        _chunked_matmul(gated, weights["member"]),
    ]
    for logits, bias in zip(
        scores, (weights["group_bias"], weights["member_bias"].take(groups, axis=0))
    ):
        logits += bias
        np.exp(logits.clip(-40, 40, out=logits), out=logits)
    return ForwardPass(
        context,
        hidden,
        gates,
        gated,
        scores,
        [level @ np.ones(level.shape[1], level.dtype) for level in scores],
    )


def compute_log_probs(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute the log-probability of the target class at each position, processing the sequences in batches."""
    level_targets = np.divmod(targets.ravel(), weights["member"].shape[1])
    probs = np.ones(targets.size)
    for start in range(0, len(inputs), SEQUENCES_PER_BATCH):
        batch = slice(
            start * SEQUENCE_LENGTH, (start + SEQUENCES_PER_BATCH) * SEQUENCE_LENGTH
        )
        activations = forward(
            weights,
            inputs[start : start + SEQUENCES_PER_BATCH],
            level_targets[0][batch],
        )
        for scores, totals, labels in zip(
            activations.odds, activations.totals, level_targets
        ):
            probs[batch] *= scores.take(_flat_indices(scores, labels[batch])) / totals
    return np.log(probs).reshape(targets.shape)


def gradients(weights: Weights, inputs: np.ndarray, targets: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over a batch of sequences."""
    groups, members = np.divmod(targets.ravel(), weights["member"].shape[1])
    context, hidden, gates, gated, logit_grads, level_totals = forward(
        weights, inputs, groups
    )
    loss_weights = (groups >= 0).astype(hidden.dtype) / max(
        int(np.count_nonzero(groups >= 0)), 1
    )
    for grad, totals, labels in zip(logit_grads, level_totals, (groups, members)):
        grad *= (loss_weights / totals)[:, None]
        grad.ravel()[_flat_indices(grad, labels)] -= loss_weights
    (group_grad, member_grad), ones = logit_grads, np.ones(len(groups), hidden.dtype)
    gated_grad = _chunked_matmul(member_grad, weights["member"].T)
    hidden_grad = _chunked_matmul(group_grad, weights["group"].T)
    hidden_grad += gated_grad * gates
    hidden_grad *= 1 - hidden * hidden
    gated_grad *= hidden

    embedding_size = weights["vectors"].shape[1]
    input_grad = np.zeros((*inputs.shape, embedding_size), hidden.dtype)
    for position, kernel in zip(
        CONTEXT_POSITIONS,
        weights["hidden"].reshape(len(CONTEXT_POSITIONS), embedding_size, -1),
    ):
        input_grad[:, position : position + SEQUENCE_LENGTH] += _chunked_matmul(
            hidden_grad, kernel.T
        ).reshape(len(inputs), -1, embedding_size)
    weight_indices = (
        np.arange(weights["vectors"].size)
        .reshape(-1, embedding_size)
        .take(inputs, axis=0)
        .ravel()
    )
    embedding_grad = np.bincount(
        weight_indices, input_grad.ravel(), weights["vectors"].size
    ).astype(hidden.dtype)
    gates_grad, member_bias_grad = sum_by_group(
        np.maximum(groups, 0), len(weights["gates"]), gated_grad, member_grad
    )
    return {
        "vectors": embedding_grad.reshape(-1, embedding_size),
        "hidden": _chunked_transpose_matmul(context, hidden_grad),
        "hidden_bias": ones @ hidden_grad,
        "group": _chunked_transpose_matmul(hidden, group_grad),
        "group_bias": ones @ group_grad,
        "gates": gates_grad,
        "member": _chunked_transpose_matmul(gated, member_grad),
        "member_bias": member_bias_grad,
    }


def sum_by_group(
    groups: np.ndarray, count: int, *matrices: np.ndarray
) -> list[np.ndarray]:
    """Sum the rows of each matrix by group, returning ``count`` rows per matrix."""
    order = groups.astype(np.uint16).argsort(kind="stable")
    sizes = np.bincount(groups, minlength=count)
    non_empty = np.flatnonzero(sizes)
    starts = (sizes.cumsum() - sizes)[non_empty]
    sums = [np.zeros((count, m.shape[1]), m.dtype) for m in matrices]
    for matrix, totals in zip(matrices, sums):
        totals[non_empty] = np.add.reduceat(matrix.take(order, axis=0), starts)
    return sums


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the flat index of ``matrix[i, columns[i]]`` for each row i."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _split_into_chunks(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(CHUNKS_PER_BATCH, -1, matrix.shape[1])


def _chunked_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` in chunks of rows."""
    return (_split_into_chunks(left) @ np.ascontiguousarray(right)).reshape(
        len(left), -1
    )


def _chunked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in chunks of rows."""
    return (_split_into_chunks(left).swapaxes(1, 2) @ _split_into_chunks(right)).sum(
        axis=0
    )


class Optimizer:
    """Trains a copy of the weights, using Adam for dense layers and sparse AdaGrad for each batch's embeddings."""

    def __init__(self, start: Weights, learning_rate: float, seed: int) -> None:
        layers = {name: values for name, values in start.items() if name != "vectors"}
        # The dense layers are views of one array, so Adam updates them all in a single pass.
        self._names = list(layers)
        self._layers = Adam({"all": flatten_weights(layers)}, learning_rate)
        self.weights = (
            start
            | unflatten_weights(layers, self._layers.weights["all"])
            | {"vectors": start["vectors"].copy()}
        )
        self._squares = np.full(len(start["vectors"]), 1e-8, np.float32)
        self._rng = np.random.default_rng(seed)

    def learn(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the sequences in shuffled mini-batches."""
        embeddings = self.weights["vectors"]
        learning_rate = 20 * self._layers.rate
        local_ids = np.empty(len(embeddings), np.intp)
        for batch in np.array_split(
            self._rng.permutation(len(inputs)), -(-len(inputs) // SEQUENCES_PER_BATCH)
        ):
            sequences = inputs[batch]
            is_used = np.zeros(len(embeddings), bool)
            is_used[sequences] = True
            used_ids = np.flatnonzero(is_used)
            local_ids[used_ids], batch_embeddings = np.arange(
                len(used_ids)
            ), embeddings.take(used_ids, axis=0)
            grads = gradients(
                self.weights | {"vectors": batch_embeddings},
                local_ids.take(sequences),
                targets[batch],
            )
            embedding_grad = grads["vectors"]
            self._layers.step(
                {"all": flatten_weights({name: grads[name] for name in self._names})}
            )
            sum_squares = (
                self._squares.take(used_ids)
                + np.einsum("ij,ij->i", embedding_grad, embedding_grad)
                / embedding_grad.shape[1]
            )
            self._squares[used_ids], embeddings[used_ids] = (
                sum_squares,
                batch_embeddings
                - embedding_grad * (learning_rate / np.sqrt(sum_squares))[:, None],
            )
