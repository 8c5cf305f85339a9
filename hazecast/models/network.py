"""A neural network that predicts the AQI change at every horizon from a window of feature rows.

A tanh layer shared across time steps encodes each step's features. A ReLU layer takes all encoded steps concatenated
with the last step's features, and a linear output layer predicts the changes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np

from hazecast.functions.names import window_feature_names
from hazecast.models.stored import StoredModel

# Standardized inputs are clipped to this many standard deviations to limit the impact of a faulty sensor.
INPUT_LIMIT = 8.0

_WINDOW_BATCH_SIZE = 1024


def standardized(
    values: np.ndarray, center: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return np.clip((values - center) / scale, -INPUT_LIMIT, INPUT_LIMIT)


class Architecture(NamedTuple):
    """Layer sizes of a network. Weights are stored as one flat vector, the form used for transfer and averaging."""

    steps: int
    inputs: int
    outputs: int
    step_units: int = 16
    hidden_units: int = 64

    @property
    def shapes(self) -> list[tuple[int, int]]:
        """The shape of each layer's weight matrix, whose last row holds the biases."""
        concat_size = self.steps * self.step_units + self.inputs
        sizes = (
            (self.inputs, self.step_units),
            (concat_size, self.hidden_units),
            (self.hidden_units, self.outputs),
        )
        return [(inputs + 1, units) for inputs, units in sizes]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize hidden layers randomly and the output layer to zero, so the initial forecast is no change."""
        weights = np.zeros(sum(map(math.prod, self.shapes)))
        rng = np.random.default_rng(seed)
        for layer in self._layers(weights)[:-1]:
            layer[:-1] = rng.normal(0, len(layer) ** -0.5, layer[:-1].shape)
        return weights

    def forward(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Run a forward pass on standardized `windows` of shape (windows, steps, features)."""
        return self._activations(weights, windows, 1)[-1]

    def gradient(
        self,
        weights: np.ndarray,
        windows: np.ndarray,
        labels: np.ndarray,
        dropout: np.ndarray | int = 1,
    ) -> tuple[float, np.ndarray]:
        """Return the mean squared error and its gradient, with the `dropout` mask applied to the hidden units."""
        _, hidden_layer, output_layer = self._layers(weights)
        encoded, concat, hidden, outputs = self._activations(weights, windows, dropout)
        grad_output = (outputs - labels) * (2 / labels.size)
        grad_hidden = grad_output @ output_layer[:-1].T * (hidden > 0) * dropout
        grad_encoded = (
            grad_hidden @ hidden_layer[: self.steps * self.step_units].T
        ).reshape(encoded.shape)
        grad_encoded *= 1 - encoded**2
        layers = (
            (windows.reshape(-1, self.inputs), grad_encoded),
            (concat, grad_hidden),
            (hidden, grad_output),
        )
        grads = [
            grad.ravel()
            for inputs, grad_units in layers
            for grad in (inputs.T @ grad_units, grad_units.sum(axis=0))
        ]
        return float(np.mean((outputs - labels) ** 2)), np.concatenate(grads)

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        chunks = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self.shapes[:-1]])
        )
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, self.shapes)]

    def _activations(
        self, weights: np.ndarray, windows: np.ndarray, dropout: np.ndarray | int
    ) -> tuple:
        step_layer, hidden_layer, output_layer = self._layers(weights)
        encoded = np.tanh(
            windows.reshape(-1, self.inputs) @ step_layer[:-1] + step_layer[-1]
        )
        concat = np.hstack([encoded.reshape(len(windows), -1), windows[:, -1]])
        hidden = np.maximum(concat @ hidden_layer[:-1] + hidden_layer[-1], 0) * dropout
        return encoded, concat, hidden, hidden @ output_layer[:-1] + output_layer[-1]


class EpochMetrics(NamedTuple):
    """MSE of the predicted changes, on the training set during the epoch and on the validation set after it."""

    epoch: int
    learning_rate: float
    train_error: float
    val_error: float


@dataclass(frozen=True)
class SequenceNetwork:
    """Trained `weights` with their input and output scaling. `epochs` is only populated on a freshly fitted model."""

    features: tuple[str, ...]
    horizons: tuple[int, ...]
    center: np.ndarray
    spread: np.ndarray
    label_scale: float
    architecture: Architecture
    weights: np.ndarray
    epochs: tuple[EpochMetrics, ...] = ()

    TABLE = "network_artifacts"

    @property
    def window_length(self) -> int:
        return self.architecture.steps

    @property
    def params(self) -> dict[str, int]:
        return {
            "best_epoch": min(self.epochs, key=lambda metrics: metrics.val_error).epoch,
            "n_epochs": len(self.epochs),
        }

    def predict(
        self, windows: np.ndarray, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Predict the change at each horizon for `windows[indices]`. `windows` has shape (windows, steps, features)."""
        indices = np.arange(len(windows))[indices]
        deltas = np.empty((len(indices), len(self.horizons)))
        for start in range(0, len(indices), _WINDOW_BATCH_SIZE):
            inputs = standardized(
                windows[indices[start : start + _WINDOW_BATCH_SIZE]],
                self.center,
                self.spread,
            )
            deltas[start : start + len(inputs)] = (
                self.architecture.forward(self.weights, inputs) * self.label_scale
            )
        return deltas

    def flattened(self, horizon: int) -> StoredModel:
        """Return a single-horizon model over the flattened features given by `window_feature_names`."""
        return _SingleOutputPart(self, self.horizons.index(horizon))

    def as_artifact(self, hours_per_step: int = 1) -> dict[str, Any]:
        """Serialize this model as a row of its `TABLE`, with horizons converted to hours."""
        return {
            "scaling": list(zip(self.features, self.center, self.spread)),
            "horizons": [horizon * hours_per_step for horizon in self.horizons],
            "label_scale": self.label_scale,
            "architecture": self.architecture._asdict(),
            "weights": self.weights,
        }

    @staticmethod
    def from_artifact(artifact: Mapping[str, Any]) -> "SequenceNetwork":
        features, *scaling = zip(
            *map(itemgetter("feature", "center", "spread"), artifact["scaling"])
        )
        architecture = Architecture(**artifact["architecture"])
        weights = np.array(artifact["weights"], float).reshape(
            sum(map(math.prod, architecture.shapes))
        )
        metadata = (
            features,
            tuple(artifact["horizons"]),
            *np.array(scaling, float),
            artifact["label_scale"],
        )
        return SequenceNetwork(*metadata, architecture, weights)


class _SingleOutputPart(StoredModel):
    """Adapter for one network output. A network is not additive, so it is a single part that uses every input."""

    def __init__(self, network: SequenceNetwork, output: int):
        super().__init__(
            {
                "intercept": 0.0,
                "features": window_feature_names(
                    network.features, network.window_length
                ),
            },
            1,
        )
        self._network, self._output = network, output

    def parts(
        self, x: np.ndarray, part_indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        windows = x.reshape(len(x), self._network.window_length, -1)
        return self._network.predict(windows).T[[self._output]][part_indices]

    def parts_using(self, columns: Sequence[int]) -> np.ndarray:
        return np.arange(min(len(columns), 1))
