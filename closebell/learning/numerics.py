"""NumPy routines that run on one stock's rows within a task: scaling, ridge regression and a small dense network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from closebell.learning.spec import ModelSpec

Layers = list[tuple[np.ndarray, np.ndarray]]

# Singular values at or below this fraction of the largest are treated as rounding noise from collinear inputs.
RANK_TOLERANCE = 1e-10

# Adam's beta1, beta2 and epsilon (Kingma and Ba, 2015).
ADAM_DECAY = 0.9
ADAM_SQUARE_DECAY = 0.999
ADAM_GUARD = 1e-8


@dataclass
class DenseModel:
    """Z-score scaling followed by dense layers with ReLU in between. A single-layer model is linear."""

    features: Sequence[str]
    centers: np.ndarray
    spreads: np.ndarray
    layers: Layers

    @classmethod
    def scaled_to(cls, features: Sequence[str], values: np.ndarray) -> "DenseModel":
        """Create a model with no layers and with scaling statistics computed from ``values``.

        A feature that is constant, or whose standard deviation overflows, gets a spread of 0 and is ignored.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            means = values.mean(axis=0)
            stddevs = values.std(axis=0, ddof=min(1, len(values) - 1))
        is_usable = (values.min(axis=0) < values.max(axis=0)) & np.isfinite(stddevs)
        return cls(
            features,
            np.where(np.isfinite(means), means, 0),
            np.where(is_usable, stddevs, 0),
            [],
        )

    @classmethod
    def from_arrow(cls, inputs: pa.ListScalar, layers: pa.ListScalar) -> "DenseModel":
        """Deserialize a model from a well-formed model store row."""
        features, means, stddevs = inputs.values.flatten()
        layer_arrays = [
            (
                weights.values.flatten().to_numpy().reshape(len(biases), -1),
                biases.values.to_numpy(),
            )
            for weights, biases in zip(*layers.values.flatten())
        ]
        return cls(
            features.tolist(), means.to_numpy(), stddevs.to_numpy(), layer_arrays
        )

    def as_row(self) -> dict:
        """Serialize the model to the ``inputs`` and ``layers`` fields of a model store row."""
        feature_stats = zip(self.features, self.centers, self.spreads)
        return {
            "inputs": [
                {"feature": name, "center": mean, "spread": stddev}
                for name, mean, stddev in feature_stats
            ],
            "layers": [
                {"weights": list(weights), "biases": biases}
                for weights, biases in self.layers
            ],
        }

    def scale(self, values: np.ndarray) -> np.ndarray:
        return np.divide(
            values - self.centers,
            self.spreads,
            out=np.zeros(values.shape),
            where=self.spreads != 0,
        )

    def predict(self, values: np.ndarray) -> np.ndarray:
        return forward(self.layers, self.scale(values))


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack columns of an Arrow table into a 2-D array."""
    return np.column_stack([table[name].to_numpy() for name in columns])


def forward(layers: Layers, inputs: np.ndarray) -> np.ndarray:
    """Run a forward pass and return one output per row of scaled inputs."""
    *hidden, (weights, biases) = layers
    for hidden_weights, hidden_biases in hidden:
        inputs = np.maximum(inputs @ hidden_weights.T + hidden_biases, 0)
    return inputs @ weights[0] + biases[0]


def fit_ridge(
    features: Sequence[str], values: np.ndarray, labels: np.ndarray, *penalties: float
) -> list[DenseModel]:
    """Fit one ridge model per penalty, minimizing ``MSE + penalty * sum(weights ** 2)``.

    A single singular value decomposition is reused for all penalties and handles constant and collinear inputs.
    """
    scaler = DenseModel.scaled_to(features, values)
    u, sigma, vt = np.linalg.svd(scaler.scale(values), full_matrices=False)
    rank_mask = sigma > RANK_TOLERANCE * sigma.max()
    sigma, vt, projected_labels = (
        sigma[rank_mask],
        vt[rank_mask],
        (labels - labels.mean()) @ u[:, rank_mask],
    )
    solutions = (
        (projected_labels * sigma / (sigma**2 + len(labels) * penalty)) @ vt
        for penalty in penalties
    )
    intercept = labels.mean(keepdims=True)
    return [
        DenseModel(
            features, scaler.centers, scaler.spreads, [(weights[None], intercept)]
        )
        for weights in solutions
    ]


def train_epochs(
    inputs: np.ndarray, targets: np.ndarray, spec: ModelSpec, rng: np.random.Generator
) -> Iterator[Layers]:
    """Train the spec's network with Adam on shuffled mini-batches of scaled inputs, yielding layers after each epoch.

    The yielded layers are views that later epochs update in place.
    """
    shapes = [
        (fan_out, fan_in)
        for fan_in, fan_out in pairwise([inputs.shape[1], *spec.hidden_sizes, 1])
    ]
    # Store all parameters in one flat vector, so an update takes only a few in-place vector operations.
    params, gradient, first_moment, second_moment, step = np.zeros(
        (5, sum(m * n + m for m, n in shapes)), inputs.dtype
    )
    layers = _layer_views(params, shapes)
    layer_gradients = _layer_views(gradient, shapes)
    for weights, _ in layers:
        weights[:] = rng.uniform(-1, 1, weights.shape) * np.sqrt(6 / sum(weights.shape))
    num_updates = 0
    for _ in range(spec.epochs):
        indices = rng.permutation(len(targets))
        for batch in np.split(
            indices, range(spec.batch_size, len(indices), spec.batch_size)
        ):
            backpropagate(
                layers, layer_gradients, inputs[batch], targets[batch], spec, rng
            )
            gradient *= spec.gradient_limit / max(
                float(np.linalg.norm(gradient)), spec.gradient_limit
            )
            num_updates += 1
            first_moment *= ADAM_DECAY
            first_moment += gradient
            second_moment *= ADAM_SQUARE_DECAY
            second_moment += np.square(gradient, out=gradient)
            mean_correction = (1 - ADAM_DECAY) / (1 - ADAM_DECAY**num_updates)
            rms_correction = (
                (1 - ADAM_SQUARE_DECAY) / (1 - ADAM_SQUARE_DECAY**num_updates)
            ) ** 0.5
            np.sqrt(second_moment, out=step)
            step += ADAM_GUARD / rms_correction
            np.divide(first_moment, step, out=step)
            step *= spec.learning_rate * mean_correction / rms_correction
            params -= step
        yield layers


def backpropagate(
    layers: Layers,
    gradients: Layers,
    inputs: np.ndarray,
    targets: np.ndarray,
    spec: ModelSpec,
    rng: np.random.Generator,
) -> None:
    """Write the gradients of the batch's L2-regularized MSE into ``gradients``, using a new dropout mask."""
    activations, masks = [inputs], []
    for (weights, biases), dropout in zip(layers, spec.dropouts):
        pre_activations = activations[-1] @ weights.T + biases
        is_active = (pre_activations > 0) & (
            rng.random(pre_activations.shape, np.float32) >= dropout
        )
        masks.append(is_active * pre_activations.dtype.type(1 / (1 - dropout)))
        activations.append(pre_activations * masks[-1])
    output_gradient = (forward(layers[-1:], activations[-1]) - targets)[:, None] * (
        2 / len(targets)
    )
    for (weights, _), (weight_gradient, bias_gradient) in zip(
        reversed(layers), reversed(gradients)
    ):
        np.matmul(output_gradient.T, activations.pop(), out=weight_gradient)
        output_gradient.sum(axis=0, out=bias_gradient)
        if spec.penalty:
            weight_gradient += 2 * spec.penalty * weights
        if masks:
            output_gradient = (output_gradient @ weights) * masks.pop()


def _layer_views(vector: np.ndarray, shapes: list[tuple[int, int]]) -> Layers:
    parts = np.split(
        vector, np.cumsum([size for m, n in shapes for size in (m * n, m)])
    )
    return [
        (weights.reshape(shape), biases)
        for shape, weights, biases in zip(shapes, parts[::2], parts[1::2])
    ]
