"""Full-batch Adam training of the autoencoder on a distributed address table.

The mean squared error over all cells is a sum over rows, so each step is one
Spark job: every partition returns its row count, loss sum and gradient sums,
Spark adds them up, and the driver applies one Adam update to the 494
parameters. The address table itself never leaves the executors, and the
result does not depend on how the table is partitioned (up to float
summation order).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from authtrail.config import DEFAULT, FEATURES, DetectorConfig
from authtrail.operators.network import full_batch_gradient, init_network
from authtrail.sources.params import Network


@dataclass
class AdamState:
    """First and second moment estimates and the step count of Adam."""

    m: np.ndarray
    v: np.ndarray
    t: int = 0

    @staticmethod
    def zeros(size: int) -> "AdamState":
        return AdamState(np.zeros(size), np.zeros(size), 0)


def adam_step(params: np.ndarray, grad: np.ndarray, state: AdamState, cfg: DetectorConfig) -> np.ndarray:
    """One bias-corrected Adam update, no weight decay."""
    state.t += 1
    state.m = cfg.beta1 * state.m + (1.0 - cfg.beta1) * grad
    state.v = cfg.beta2 * state.v + (1.0 - cfg.beta2) * grad * grad
    m_hat = state.m / (1.0 - cfg.beta1**state.t)
    v_hat = state.v / (1.0 - cfg.beta2**state.t)
    return params - cfg.learning_rate * m_hat / (np.sqrt(v_hat) + cfg.eps)


@dataclass
class TrainResult:
    network: Network
    losses: list[float] = field(default_factory=list)
    rows: int = 0


def train_autoencoder(
    z: DataFrame,
    z_columns: list[str],
    cfg: DetectorConfig = DEFAULT,
    start: Network | None = None,
    steps: int | None = None,
) -> TrainResult:
    """Fit the network to every row of ``z`` with full-batch Adam on mean squared error.

    ``start`` continues from given weights (fine-tuning); otherwise weights are
    drawn from ``cfg.seed``. ``z`` should be persisted and sized into
    partitions beforehand, since it is scanned once per step. ``losses`` holds
    the mean squared error before each step.
    """
    net = start if start is not None else init_network(cfg.seed)
    n_steps = cfg.steps if steps is None else steps
    params = net.flat()
    state = AdamState.zeros(params.size)
    losses: list[float] = []
    rows = 0
    for _ in range(n_steps):
        rows, loss_sum, grad_sum = full_batch_gradient(z, Network.from_flat(params), z_columns)
        if rows == 0:
            break
        cells = rows * len(FEATURES)
        losses.append(loss_sum / cells)
        params = adam_step(params, grad_sum / cells, state, cfg)
    return TrainResult(Network.from_flat(params), losses, rows)

