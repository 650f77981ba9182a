"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 2_000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999

# Every nth example of each class is held out from training to fit the temperature.
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 61)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class Network:
    """A classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    # Hidden weights, hidden bias, output weights and output bias, in that order.
    parameters: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.parameters, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    """Train and calibrate a network deterministically. With no examples, it always predicts 0.5."""
    rng = np.random.default_rng(0)
    n_inputs = features.shape[1]
    parameters = [
        rng.normal(0, n_inputs**-0.5, (n_inputs, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_inputs), np.ones(n_inputs), parameters)

    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-3, parameters)
    _train(
        parameters,
        (features[~is_holdout] - network.centre) / network.scale,
        labels[~is_holdout],
        rng,
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss, or 1 if there are no labels.

    Targets are smoothed as in Platt scaling. Otherwise a small sample that happens to be
    classified perfectly would push the probabilities towards 0 and 1.
    """
    if not len(labels):
        return 1.0
    n_negative, n_positive = np.bincount(labels, minlength=2)
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _forward(
    parameters: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _train(
    parameters: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise the log loss with Adam, updating ``parameters`` in place.

    The learning rate decays linearly to zero.
    """
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        hidden, logits = _forward(parameters, inputs[batch_indices])
        logit_grad = (sigmoid(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_grad = np.outer(logit_grad, parameters[2]) * (hidden > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_grad + _WEIGHT_DECAY * parameters[0],
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * parameters[2],
            logit_grad.sum(),
        ]
        step_size = _LEARNING_RATE * (1 - step / _STEPS)
        step_size *= (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
