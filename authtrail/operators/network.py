"""The 6-16-8-16-6 autoencoder: forward pass, gradients and scoring on Spark.

The network is small (494 numbers), so its weights travel with each task. The
per-address table is not: scoring and every training step run as Arrow
batches inside tasks (``mapInArrow`` with NumPy matrix products), and only
per-partition gradient sums come back, reduced by a Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.config import LAYER_WIDTHS, RELU_AFTER
from authtrail.sources.params import Network

N_PARAMS = sum(o * (i + 1) for i, o in zip(LAYER_WIDTHS, LAYER_WIDTHS[1:]))


def init_network(seed: int) -> Network:
    """Weights and biases drawn uniformly from +-1/sqrt(fan_in), seeded."""
    rng = np.random.default_rng(seed)
    weights, biases = [], []
    for fan_in, fan_out in zip(LAYER_WIDTHS, LAYER_WIDTHS[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        weights.append(rng.uniform(-bound, bound, size=(fan_out, fan_in)))
        biases.append(rng.uniform(-bound, bound, size=fan_out))
    return Network(weights, biases)


def forward(net: Network, z: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Output of the network for rows ``z``, with each layer's inputs and pre-activations."""
    inputs, pre = [], []
    h = z
    for layer, (w, b) in enumerate(zip(net.weights, net.biases)):
        inputs.append(h)
        a = h @ w.T + b
        pre.append(a)
        h = np.maximum(a, 0.0) if layer in RELU_AFTER else a
    return h, inputs, pre


def row_errors(net: Network, z: np.ndarray) -> np.ndarray:
    """Mean squared reconstruction error of each row; NaN input gives NaN."""
    out, _, _ = forward(net, z)
    return np.mean((out - z) ** 2, axis=1)


def gradient_sums(net: Network, z: np.ndarray) -> tuple[float, np.ndarray]:
    """Sum of squared errors over all cells of ``z`` and its gradient, flattened.

    Sums, not means: partial sums from many partitions add up to the
    full-batch value, which the caller divides by the number of cells.
    """
    out, inputs, pre = forward(net, z)
    diff = out - z
    loss = float(np.sum(diff * diff))
    g = 2.0 * diff
    gw: list[np.ndarray] = [None] * len(net.weights)
    gb: list[np.ndarray] = [None] * len(net.weights)
    for layer in reversed(range(len(net.weights))):
        if layer in RELU_AFTER:
            g = g * (pre[layer] > 0.0)
        gw[layer] = g.T @ inputs[layer]
        gb[layer] = g.sum(axis=0)
        if layer:
            g = g @ net.weights[layer]
    return loss, Network(gw, gb).flat()


def _matrix(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    cols = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in columns]
    if not cols or len(cols[0]) == 0:
        return np.empty((0, len(columns)))
    return np.column_stack(cols)


def reconstruction_error(
    z: DataFrame, net: Network, z_columns: list[str], keep: tuple[str, ...] = ("source_ip",)
) -> DataFrame:
    """Each row's mean squared reconstruction error under ``net``, as ``error``."""
    fields = [z.schema[c] for c in keep]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", error DOUBLE"
    weights = net.flat()
    inputs = list(keep) + [c for c in z_columns if c not in keep]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = Network.from_flat(weights)
        for batch in batches:
            err = row_errors(local, _matrix(batch, z_columns))
            arrays = [batch.column(c) for c in keep] + [pa.array(err, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + ["error"])

    return z.select(*inputs).mapInArrow(score, schema)


def partition_gradients(z: DataFrame, net: Network, z_columns: list[str]) -> DataFrame:
    """One row per partition: its index ``part`` and ``g`` = [rows, loss sum, gradient sums...]."""
    weights = net.flat()

    def grads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        local = Network.from_flat(weights)
        acc = np.zeros(N_PARAMS + 2)
        for batch in batches:
            m = _matrix(batch, z_columns)
            # A row with a NaN feature has no gradient; it is left out of the fit.
            m = m[np.isfinite(m).all(axis=1)]
            if len(m) == 0:
                continue
            part_loss, part_g = gradient_sums(local, m)
            acc[0] += len(m)
            acc[1] += part_loss
            acc[2:] += part_g
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([acc.tolist()], pa.list_(pa.float64()))],
            names=["part", "g"],
        )

    return z.select(*z_columns).mapInArrow(grads, "part INT, g ARRAY<DOUBLE>")


def full_batch_gradient(z: DataFrame, net: Network, z_columns: list[str]) -> tuple[int, float, np.ndarray]:
    """Row count, loss sum and gradient sum over the whole table, in one job.

    Each partition sends back one row of N_PARAMS + 2 partial sums, so the
    driver receives one small vector per partition, never the addresses. The
    partial sums are added in partition order, so the result does not depend
    on which task finishes first.
    """
    acc = np.zeros(N_PARAMS + 2)
    for row in sorted(partition_gradients(z, net, z_columns).collect(), key=lambda r: r.part):
        acc += np.asarray(row.g, dtype=np.float64)
    return int(round(acc[0])), float(acc[1]), acc[2:]
