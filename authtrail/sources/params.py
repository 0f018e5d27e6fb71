"""Saved detector parameters: one row per stored number, several versions per table.

A version holds the network's weights and biases, the feature scaler, the
reconstruction-error range and the flagging cutoff. A version is a fixed,
small set of numbers (494 network parameters plus 15 others), so it is read
to the driver and shipped to tasks with the job.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.config import FEATURES, LAYER_WIDTHS

PARAM_SCHEMA = (
    "param_id BIGINT, model_version STRING, saved_at TIMESTAMP, kind STRING, layer INT, "
    "out_index INT, in_index INT, feature STRING, value DOUBLE"
)
# Upper bound on the rows of one version, checked before reading it.
MAX_VERSION_ROWS = 2 * sum(o * (i + 1) for i, o in zip(LAYER_WIDTHS, LAYER_WIDTHS[1:])) + 64


@dataclass
class Network:
    """Weights ``W[l]`` of shape (out, in) and biases ``b[l]`` of shape (out,)."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]

    def flat(self) -> np.ndarray:
        parts = []
        for w, b in zip(self.weights, self.biases):
            parts.append(w.ravel())
            parts.append(b.ravel())
        return np.concatenate(parts)

    @staticmethod
    def from_flat(values: np.ndarray) -> "Network":
        weights, biases, pos = [], [], 0
        for fan_in, fan_out in zip(LAYER_WIDTHS, LAYER_WIDTHS[1:]):
            w = values[pos : pos + fan_in * fan_out].reshape(fan_out, fan_in)
            pos += fan_in * fan_out
            b = values[pos : pos + fan_out]
            pos += fan_out
            weights.append(np.array(w, dtype=np.float64))
            biases.append(np.array(b, dtype=np.float64))
        return Network(weights, biases)


@dataclass
class SavedModel:
    version: str
    network: Network
    feature_mean: np.ndarray | None = None
    feature_std: np.ndarray | None = None
    error_min: float | None = None
    error_max: float | None = None
    cutoff: float | None = None


def read_model(params: DataFrame, version: str) -> SavedModel:
    """Read one version of the parameter table; raises if it is incomplete."""
    rows_df = params.where(F.col("model_version") == version).select(
        "kind", "layer", "out_index", "in_index", "value"
    ).distinct()
    rows = rows_df.limit(MAX_VERSION_ROWS + 1).collect()
    if len(rows) > MAX_VERSION_ROWS:
        raise ValueError(f"model version {version!r} has more rows than a model can hold")
    if not rows:
        raise ValueError(f"model version {version!r} not found")
    weights = [np.full((o, i), np.nan) for i, o in zip(LAYER_WIDTHS, LAYER_WIDTHS[1:])]
    biases = [np.full(o, np.nan) for o in LAYER_WIDTHS[1:]]
    mean = np.full(len(FEATURES), np.nan)
    std = np.full(len(FEATURES), np.nan)
    scalars: dict[str, float] = {}
    seen: dict[tuple, float] = {}
    for r in rows:
        key = (r.kind, r.layer, r.out_index, r.in_index)
        if key in seen and seen[key] != r.value:
            raise ValueError(f"model version {version!r} holds two values for {key}")
        seen[key] = r.value
        if r.kind in ("weight", "bias") and (r.layer is None or r.out_index is None):
            continue  # a row that names no place in the network fills none
        if r.kind == "weight" and r.in_index is None:
            continue
        if r.kind in ("feature_mean", "feature_std") and r.in_index is None:
            continue
        if r.kind == "weight":
            weights[r.layer][r.out_index, r.in_index] = r.value
        elif r.kind == "bias":
            biases[r.layer][r.out_index] = r.value
        elif r.kind == "feature_mean":
            mean[r.in_index] = r.value
        elif r.kind == "feature_std":
            std[r.in_index] = r.value
        else:
            scalars[r.kind] = r.value
    if any(np.isnan(w).any() for w in weights) or any(np.isnan(b).any() for b in biases):
        raise ValueError(f"model version {version!r} lacks some weights or biases")
    has_scaler = not (np.isnan(mean).any() or np.isnan(std).any())
    return SavedModel(
        version=version,
        network=Network(weights, biases),
        feature_mean=mean if has_scaler else None,
        feature_std=std if has_scaler else None,
        error_min=scalars.get("error_min"),
        error_max=scalars.get("error_max"),
        cutoff=scalars.get("cutoff"),
    )


def model_rows(
    spark: SparkSession, model: SavedModel, saved_at: datetime, first_param_id: int
) -> DataFrame:
    """A model version in the parameter-table layout, ids counting from ``first_param_id``."""
    recs: list[tuple] = []

    def add(kind, layer, out_index, in_index, feature, value):
        recs.append((kind, layer, out_index, in_index, feature, float(value)))

    if model.feature_mean is not None:
        for k, name in enumerate(FEATURES):
            add("feature_mean", None, None, k, name, model.feature_mean[k])
            add("feature_std", None, None, k, name, model.feature_std[k])
    for layer, (w, b) in enumerate(zip(model.network.weights, model.network.biases)):
        for o in range(w.shape[0]):
            for i in range(w.shape[1]):
                add("weight", layer, o, i, None, w[o, i])
        for o in range(b.shape[0]):
            add("bias", layer, o, None, None, b[o])
    for kind in ("error_min", "error_max", "cutoff"):
        value = getattr(model, kind)
        if value is not None:
            add(kind, None, None, None, None, value)
    data = [
        (first_param_id + n, model.version, saved_at) + rec for n, rec in enumerate(recs)
    ]
    return spark.createDataFrame(data, PARAM_SCHEMA)


def stored_versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The parameter table in ``table_dir``; None if nothing has been stored there yet."""
    try:
        return spark.read.schema(PARAM_SCHEMA).parquet(table_dir)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_version(rows: DataFrame, table_dir: str, version: str) -> DataFrame:
    """Append one version's rows to the parameter table in ``table_dir`` and return them as stored.

    A label names one version for good: using one that is stored already is an error.
    """
    spark = rows.sparkSession
    existing = stored_versions(spark, table_dir)
    if existing is not None and not existing.where(F.col("model_version") == version).isEmpty():
        raise ValueError(f"model version {version!r} is already stored in {table_dir}")
    rows.write.mode("append").parquet(table_dir)
    return spark.read.schema(PARAM_SCHEMA).parquet(table_dir).where(F.col("model_version") == version)
