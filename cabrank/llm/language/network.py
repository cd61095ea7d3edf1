"""Byte-level CNN text classifier with multiple filter widths, max pooling and a softmax output (Kim, 2014)."""

from collections.abc import Sequence

import numpy as np

from cabrank.llm.common.adam import Adam

PADDING = 0
# Batch size, chosen so that the feature maps fit in the CPU cache.
WINDOWS_PER_STEP = 64
LEARNING_RATE = 0.03
WEIGHT_DECAY = 1e-5


class ByteNetwork:
    """CNN that classifies a byte matrix with one right-padded window per row.

    Convolution over one-hot bytes is computed as a sum of table lookups, one per filter offset.
    """

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ):
        def init_weights(*shape: int) -> np.ndarray:
            return 0.1 * rng.standard_normal(shape, np.float32)

        self.filters = [init_weights(width, 256, filters_per_width) for width in widths]
        self.filter_bias = np.zeros(len(widths) * filters_per_width, np.float32)
        self.output = init_weights(len(self.filter_bias), num_classes)
        self.output_bias = np.zeros(num_classes, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.output, self.output_bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), WINDOWS_PER_STEP):
            batch = slice(start, start + WINDOWS_PER_STEP)
            pooled[batch] = np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._responses(windows[batch])
                ]
            )
        return self._top_layers(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the same order as `parameters`.

        Gradients only flow through the positions selected by max pooling.
        """
        feature_maps = self._responses(windows)
        hidden, logit_grads = self._top_layers(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        )
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = logit_grads @ self.output.T * (hidden > 0)

        filter_grads = []
        grads_by_width = np.hsplit(pooled_grads, len(self.filters))
        for weights, feature_map, width_grads in zip(
            self.filters, feature_maps, grads_by_width, strict=True
        ):
            width, vocab_size, num_filters = weights.shape
            offsets = np.arange(width)[:, None, None]
            selected_bytes = windows[
                np.arange(len(windows))[:, None], feature_map.argmax(axis=0) + offsets
            ]
            indices = (offsets * vocab_size + selected_bytes) * num_filters + np.arange(
                num_filters
            )
            sums = np.bincount(
                indices.ravel(),
                np.broadcast_to(width_grads, indices.shape).ravel(),
                weights.size,
            )
            filter_grads.append(sums.reshape(weights.shape).astype(weights.dtype))
        return [
            *filter_grads,
            pooled_grads.sum(axis=0),
            hidden.T @ logit_grads,
            logit_grads.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, each of shape (positions, windows, filters)."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for weights in self.filters:
            num_positions = len(bytes_by_position) - len(weights) + 1
            feature_map = weights[0].take(bytes_by_position[:num_positions], axis=0)
            for offset in range(1, len(weights)):
                feature_map += weights[offset].take(
                    bytes_by_position[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _top_layers(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0).astype(np.float64)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: ByteNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
):
    """Train on random mini-batches, truncating about half of the windows so the network also learns short texts."""
    optimizer = Adam(network.parameters())
    window_length = windows.shape[1]
    for step in range(num_steps):
        batch_indices = rng.integers(len(windows), size=WINDOWS_PER_STEP)
        max_lengths = window_length ** rng.uniform(0.4, 1.6, (len(batch_indices), 1))
        batch = np.where(
            np.arange(window_length) < max_lengths, windows[batch_indices], PADDING
        )
        grads_and_params = zip(
            network.gradients(batch, labels[batch_indices]),
            network.parameters(),
            strict=True,
        )
        grads = [grad + WEIGHT_DECAY * param for grad, param in grads_and_params]
        optimizer.step(grads, LEARNING_RATE * (1 - step / num_steps))
