"""Training utilities shared by the small NumPy models."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Initialize weights from a normal distribution."""
    return (scale * rng.standard_normal(shape)).astype(np.float32)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Update the weights using the gradients of one mini-batch."""
        self.steps += 1
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            # Add an epsilon so the moments of unused weights don't decay into subnormal floats, which are slow.
            gradient = gradient + 1e-15
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
