"""Feature scaler: mean and population deviation per feature, and z-scores.

The statistics are one global aggregate (partial per task, merged once), so
only 24 numbers reach the driver, whatever the number of addresses. They are
then applied as literals in a narrow projection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.config import FEATURES

NAN = float("nan")


@dataclass(frozen=True)
class Scaler:
    mean: tuple[float, ...]
    std: tuple[float, ...]

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        return np.array(self.mean, dtype=float), np.array(self.std, dtype=float)


def _finite(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))


def fit_scaler(features: DataFrame) -> Scaler:
    """Mean and population deviation of each feature; NaN values are left out.

    A feature whose non-NaN values are all equal gets a deviation of exactly
    0 (decided by min = max), so rounding in the variance cannot turn a
    constant feature into noise.
    """
    aggs = []
    for f in FEATURES:
        v = _finite(f)
        aggs += [
            F.avg(v).alias(f"{f}__mean"),
            F.stddev_pop(v).alias(f"{f}__std"),
            F.min(v).alias(f"{f}__min"),
            F.max(v).alias(f"{f}__max"),
        ]
    row = features.agg(*aggs).first()
    means, stds = [], []
    for f in FEATURES:
        mean = row[f"{f}__mean"]
        std = row[f"{f}__std"]
        if mean is None:
            means.append(NAN)
            stds.append(NAN)
            continue
        means.append(float(mean))
        stds.append(0.0 if row[f"{f}__min"] == row[f"{f}__max"] else float(std))
    return Scaler(tuple(means), tuple(stds))


def scaler_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    rows = [(f, k, scaler.mean[k], scaler.std[k]) for k, f in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "feature STRING, position INT, mean DOUBLE, std DOUBLE")


def z_column(x: Column, mean: float, std: float) -> Column:
    """(x - mean) / std; 0 when std is 0; NaN input stays NaN."""
    xd = x.cast("double")
    if np.isnan(mean) or np.isnan(std):
        return F.lit(NAN)
    if std == 0.0:
        return F.when(F.isnan(xd), F.lit(NAN)).otherwise(F.lit(0.0))
    return (xd - F.lit(mean)) / F.lit(std)


def z_names() -> list[str]:
    return [f"z_{f}" for f in FEATURES]


def standardize(features: DataFrame, scaler: Scaler, keep: tuple[str, ...] = ()) -> DataFrame:
    """The address with its six z-scores (and any ``keep`` columns)."""
    zs = [
        z_column(F.col(f), scaler.mean[k], scaler.std[k]).alias(f"z_{f}")
        for k, f in enumerate(FEATURES)
    ]
    return features.select("source_ip", *keep, *zs)
