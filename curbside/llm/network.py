"""A two-layer NumPy classifier with probabilities calibrated by temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_STEPS = 1500
_BATCH = 128
_LEARNING_RATE = 0.01
_FOLDS = 3
_TEMPERATURES = np.geomspace(0.2, 10, 120)


@dataclass(frozen=True)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and one output logit."""

    centre: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        hidden_size: int = 32,
        seed: int = 0,
    ) -> MLPClassifier:
        """Fit the classifier to 0/1 labels. With no training rows, every probability is 0.5.

        The temperature (Guo et al., 2017) is fitted to out-of-fold logits from cross-validation.
        The final network is then trained on all rows.
        """
        folds = np.arange(len(labels)) % _FOLDS
        oof_logits = np.zeros(len(labels))
        for fold in range(_FOLDS):
            held_out = folds == fold
            oof_logits[held_out] = _train_network(
                features[~held_out], labels[~held_out], hidden_size, seed
            ).logits(features[held_out])
        network = _train_network(features, labels, hidden_size, seed)
        return replace(network, temperature=fit_temperature(oof_logits, labels))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.layers, (features - self.centre) / self.spread)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises the log loss of ``logits``.

    Labels are smoothed with one pseudo-error per class, since a perfectly classified sample would
    otherwise push the probabilities towards 0 and 1.
    """
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _train_network(
    features: np.ndarray, labels: np.ndarray, hidden_size: int, seed: int
) -> MLPClassifier:
    """Minimise log loss with Adam, using less weight decay for larger training sets."""
    rng, (num_rows, num_features) = np.random.default_rng(seed), features.shape
    w1 = rng.normal(0, 0.05, (num_features, hidden_size))
    layers = (w1, np.zeros(hidden_size), np.zeros(hidden_size), np.zeros(1))
    if not num_rows:
        return MLPClassifier(np.zeros(num_features), np.ones(num_features), layers)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    inputs = (features - mean) / scale
    weight_decay = 1e-4 + 1 / num_rows
    first_moments, second_moments = (
        [np.zeros_like(param) for param in layers] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(num_rows, size=_BATCH)
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = _gradients(
            layers, inputs[batch_indices], labels[batch_indices], weight_decay
        )
        for param, gradient, m, v in zip(
            layers, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return MLPClassifier(mean, scale, layers)


def _forward(
    layers: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    activations = np.maximum(inputs @ w1 + b1, 0)
    return activations, activations @ w2 + b2


def _gradients(
    layers: tuple[np.ndarray, ...],
    inputs: np.ndarray,
    labels: np.ndarray,
    weight_decay: float,
) -> tuple[np.ndarray, ...]:
    w1, _, w2, _ = layers
    activations, logits = _forward(layers, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (activations > 0)
    return (
        inputs.T @ grad_hidden + weight_decay * w1,
        grad_hidden.sum(axis=0),
        activations.T @ grad_logits + weight_decay * w2,
        grad_logits.sum(keepdims=True),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-50, 50)))
