"""Check analytical gradients against finite differences."""

import numpy as np
import pytest


def assert_gradients_match(loss_fn, weights: dict, gradients: dict) -> None:
    rng = np.random.default_rng(0)
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        delta = 1e-6 * rng.standard_normal(values.shape)
        central_diff = (
            loss_fn(weights | {name: values + delta})
            - loss_fn(weights | {name: values - delta})
        ) / 2
        assert (gradients[name] * delta).sum() == pytest.approx(
            central_diff, rel=1e-4
        ), name
