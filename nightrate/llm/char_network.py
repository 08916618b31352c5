"""A small character-level CNN in NumPy that scores a value together with its context.

Bytes are embedded, convolved and pooled separately over the left context, the value and the
right context. One hidden layer maps the pooled features to a logit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from nightrate.llm.arrays import counts_to_offsets
from nightrate.llm.fitting import sigmoid

BEFORE, VALUE, AFTER = 24, 40, 8
_INPUT_LENGTH = BEFORE + VALUE + AFTER
_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, _INPUT_LENGTH),
)
_DIMENSIONS = 8
_KERNEL = 5
_FILTERS = 24
_HIDDEN = 32
_BATCH, _LEAST_STEPS = 128, 130
_LEARNING_RATE = 0.01


def encode(findings: Sequence[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, value, after) findings as byte rows, with the row count for each finding.

    Long values are chunked rather than truncated; the last chunk is aligned to the value's end.
    """
    rows, counts = [], []
    for before, value, after in findings:
        prefix = before.encode()[-BEFORE:].rjust(BEFORE, b"\0")
        suffix = after.encode()[:AFTER].ljust(AFTER, b"\0")
        value_bytes = value.encode().ljust(VALUE, b"\0")
        starts = [
            min(start, len(value_bytes) - VALUE)
            for start in range(0, len(value_bytes), VALUE)
        ]
        rows.extend(
            prefix + value_bytes[start : start + VALUE] + suffix for start in starts
        )
        counts.append(len(starts))
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, _INPUT_LENGTH), np.array(
        counts, np.int64
    )


@dataclass(frozen=True)
class CharNetwork:
    parameters: dict[str, np.ndarray]

    @classmethod
    def initial(cls, rng: np.random.Generator) -> CharNetwork:
        layer_shapes = {
            "filters": (_KERNEL * _DIMENSIONS, _FILTERS),
            "hidden": (2 * len(_REGIONS) * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        params = {"embedding": rng.normal(0, 0.1, (256, _DIMENSIONS))}
        # Initialize the first dimensions with character-class indicators to speed up convergence.
        for byte, row in zip(
            (bytes([n]) for n in range(1, 256)), params["embedding"][1:]
        ):
            row[:4] = byte.islower(), byte.isupper(), byte.isdigit(), not byte.isalnum()
        for name, (n_in, n_out) in layer_shapes.items():
            params[name] = rng.normal(0, (2 / n_in) ** 0.5, (n_in, n_out))
            params[f"{name}_bias"] = np.zeros(n_out)
        return cls({name: value.astype(np.float32) for name, value in params.items()})

    def trained(self, rows: np.ndarray, labels: np.ndarray, epoch: int, n_epochs: int):
        """Return a copy trained for one epoch on all ``rows``, using Adam and cross-entropy loss.

        Small inputs are repeated. The learning rate decays linearly to zero over all epochs.
        """
        rng = np.random.default_rng(epoch)
        targets = labels.astype(np.float32)
        network = CharNetwork(
            {name: value.copy() for name, value in self.parameters.items()}
        )
        n_steps = max(math.ceil(len(rows) / _BATCH), _LEAST_STEPS)
        batches = np.resize(rng.permutation(len(rows)), (n_steps, _BATCH))
        moments = {
            name: np.zeros((2, *p.shape), p.dtype)
            for name, p in network.parameters.items()
        }
        for step, batch in enumerate(batches, start=1):
            decay = 1 - (epoch + step / (n_steps + 1)) / n_epochs
            step_size = (
                _LEARNING_RATE * decay * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            )
            for name, gradient in network.gradients(
                rows[batch], targets[batch]
            ).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                network.parameters[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return network

    def logits(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the maximum logit across each finding's encoded rows."""
        rows, counts = encode(findings)
        logits = np.empty(len(rows))
        for start in range(0, len(rows), _BATCH):
            logits[start : start + _BATCH] = self.forward(rows[start : start + _BATCH])[
                -1
            ].ravel()
        return np.maximum.reduceat(logits, counts_to_offsets(counts)[:-1])

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return every layer's activations. The sequence axis precedes the batch axis."""
        params = self.parameters
        padded = np.pad(rows.T, ((_KERNEL // 2, _KERNEL // 2), (0, 0)))
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, _KERNEL, axis=0
        ).ravel()
        embedded = (
            params["embedding"].take(windows, axis=0).reshape(-1, _KERNEL * _DIMENSIONS)
        )
        feature_maps = np.maximum(
            embedded @ params["filters"] + params["filters_bias"], 0
        )
        feature_maps = feature_maps.reshape(_INPUT_LENGTH, len(rows), _FILTERS)
        pooled = np.hstack(
            [
                pool(feature_maps[r], axis=0)
                for r in _REGIONS
                for pool in (np.max, np.mean)
            ]
        )
        hidden = np.maximum(pooled @ params["hidden"] + params["hidden_bias"], 0)
        return (
            windows,
            embedded,
            feature_maps,
            pooled,
            hidden,
            hidden @ params["output"] + params["output_bias"],
        )

    def gradients(self, rows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation."""
        params = self.parameters
        windows, embedded, feature_maps, pooled, hidden, logits = self.forward(rows)
        d_logits = (sigmoid(logits) - targets[:, None]) / len(rows)
        d_hidden = d_logits @ params["output"].T * (hidden > 0)
        d_pools = np.split(d_hidden @ params["hidden"].T, 2 * len(_REGIONS), axis=1)
        d_maps = np.zeros_like(feature_maps)
        for region, d_max, d_mean in zip(
            _REGIONS, d_pools[::2], d_pools[1::2], strict=True
        ):
            np.put_along_axis(
                d_maps[region],
                feature_maps[region].argmax(axis=0)[None],
                d_max[None],
                0,
            )
            d_maps[region] += d_mean / (region.stop - region.start)
        d_maps = (d_maps * (feature_maps > 0)).reshape(-1, _FILTERS)
        d_embedded = (d_maps @ params["filters"].T).reshape(-1, _DIMENSIONS)

        grads = {
            "embedding": np.stack(
                [np.bincount(windows, d, 256) for d in d_embedded.T], 1
            )
        }
        for name, inputs, d_outputs in (
            ("filters", embedded, d_maps),
            ("hidden", pooled, d_hidden),
            ("output", hidden, d_logits),
        ):
            grads |= {name: inputs.T @ d_outputs, f"{name}_bias": d_outputs.sum(axis=0)}
        return grads
