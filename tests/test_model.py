"""The autoencoder: gradients, Adam, distributed training and scoring."""

from __future__ import annotations

import numpy as np
import pytest

from authtrail.config import DEFAULT, FEATURES
from authtrail.operators import network as nw
from authtrail.operators.scaling import z_names
from authtrail.operators.training import AdamState, adam_step, train_autoencoder
from authtrail.sources.params import Network


def _z(rows: int, seed: int = 3) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(rows, len(FEATURES)))


def test_gradient_matches_finite_differences():
    net = nw.init_network(7)
    z = _z(20)
    _, grad = nw.gradient_sums(net, z)
    flat = net.flat()
    rng = np.random.default_rng(1)
    for k in rng.choice(flat.size, size=40, replace=False):
        eps = 1e-6
        up, down = flat.copy(), flat.copy()
        up[k] += eps
        down[k] -= eps
        numeric = (nw.gradient_sums(Network.from_flat(up), z)[0] - nw.gradient_sums(Network.from_flat(down), z)[0]) / (2 * eps)
        assert grad[k] == pytest.approx(numeric, rel=1e-4, abs=1e-6)


def test_adam_first_step_by_hand():
    params = np.array([1.0, -2.0])
    grad = np.array([0.5, -4.0])
    state = AdamState.zeros(2)
    out = adam_step(params, grad, state, DEFAULT)
    # After one bias-corrected step every parameter moves by lr * sign(grad) (up to eps).
    assert out == pytest.approx(params - DEFAULT.learning_rate * np.sign(grad), abs=1e-9)


def test_parameter_count():
    assert nw.N_PARAMS == 494
    assert nw.init_network(0).flat().size == 494


def _frame(spark, z: np.ndarray, parts: int):
    rows = [(f"10.0.{i // 256}.{i % 256}", *map(float, r)) for i, r in enumerate(z)]
    schema = "source_ip STRING, " + ", ".join(f"{c} DOUBLE" for c in z_names())
    return spark.createDataFrame(rows, schema).repartition(parts).cache()


def test_one_and_many_partitions_train_alike(spark):
    z = _z(300)
    one = train_autoencoder(_frame(spark, z, 1), z_names(), DEFAULT, steps=12)
    many = train_autoencoder(_frame(spark, z, 4), z_names(), DEFAULT, steps=12)
    assert one.rows == many.rows == 300
    assert np.allclose(one.network.flat(), many.network.flat(), atol=1e-9)
    assert one.losses == pytest.approx(many.losses, rel=1e-9)


def test_loss_falls(spark):
    result = train_autoencoder(_frame(spark, _z(200), 1), z_names(), DEFAULT)
    assert len(result.losses) == DEFAULT.steps
    assert result.losses[-1] < result.losses[0]


def test_nan_rows_are_left_out_of_training(spark):
    z = _z(50)
    z[3, 4] = np.nan
    result = train_autoencoder(_frame(spark, z, 2), z_names(), DEFAULT, steps=2)
    assert result.rows == 49


def test_reconstruction_error_matches_numpy(spark):
    net = nw.init_network(11)
    z = _z(64)
    df = _frame(spark, z, 3)
    got = {r.source_ip: r.error for r in nw.reconstruction_error(df, net, z_names()).collect()}
    h = z
    for layer, (w, b) in enumerate(zip(net.weights, net.biases)):
        h = h @ w.T + b
        if layer in (0, 2):
            h = np.maximum(h, 0)
    expected = ((h - z) ** 2).mean(axis=1)
    for i, e in enumerate(expected):
        assert got[f"10.0.{i // 256}.{i % 256}"] == pytest.approx(e, rel=1e-12)
