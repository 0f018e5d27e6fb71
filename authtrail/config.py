"""Detector settings shared by every job.

One frozen object carries the values that decide what the detector flags, so a
run can be reproduced from its settings alone.
"""

from __future__ import annotations

from dataclasses import dataclass

# Behaviour features of a source address, in the order every model job uses.
FEATURES = (
    "failed_count",
    "success_count",
    "invalid_user_count",
    "unique_users_tried",
    "attempt_rate",
    "failed_ratio",
)

# Layer widths of the autoencoder: 6 -> 16 -> 8 -> 16 -> 6, ReLU after layers 0 and 2.
LAYER_WIDTHS = (6, 16, 8, 16, 6)
RELU_AFTER = (0, 2)


@dataclass(frozen=True)
class DetectorConfig:
    """Thresholds and training settings of the anomaly detector."""

    # Syslog time has no year; this one is assumed for every line.
    year: int = 1900
    # Brute-force rules: any one of them marks an address.
    min_failed: int = 8
    min_invalid: int = 3
    min_failed_ratio: float = 0.9
    # An external address with a rule hit is flagged only above this score.
    score_floor: float = 0.2
    # Percentile of the raw scores that is the model's flagging cutoff.
    percentile: float = 60.0
    # Autoencoder training: full-batch Adam on mean squared error.
    steps: int = 80
    learning_rate: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    seed: int = 0
    # Rows per partition of the per-address table while training and scoring.
    rows_per_partition: int = 500_000
    # Largest per-address table that may be broadcast into a join.
    broadcast_max_rows: int = 2_000_000


DEFAULT = DetectorConfig()
