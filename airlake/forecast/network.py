"""Scoring of a recurrent network that was trained elsewhere, for all cities at once.

The network reads 24 hours of 11 scaled features through two LSTM layers, the second of which passes on only its last
state, and a linear layer gives the six scaled AQI values. Gates are sigmoids, states start at 0, and everything else is
tanh, which is what common training libraries build by default.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas

#: The arrays of a stored network in order. Columns of the LSTM arrays: input gate, forget gate, candidate, output gate.
ARRAYS = ("lstm_1/kernel", "lstm_1/recurrent_kernel", "lstm_1/bias", "lstm_2/kernel", "lstm_2/recurrent_kernel", "lstm_2/bias",
          "dense/kernel", "dense/bias")
_STORED = "name string, shape array<int>, numbers array<double>"


def shapes(first: int = 64, second: int = 32) -> list[tuple[int, ...]]:
    """The arrays' shapes for two layers of so many units."""
    inputs, outputs = len(schemas.FEATURES), schemas.HORIZON_HOURS
    return [(inputs, 4 * first), (first, 4 * first), (4 * first,), (first, 4 * second), (second, 4 * second), (4 * second,), (second, outputs), (outputs,)]


def _checked(weights: list[np.ndarray]) -> list[np.ndarray]:
    units = [weights[i].shape[0] if weights[i].ndim == 2 else 0 for i in (1, 4)]
    found, wanted = [w.shape for w in weights], shapes(*units)
    if found != wanted:
        raise ValueError(f"the stored weights have the shapes {found}; a forecast from {len(schemas.FEATURES)} features to "
                         f"{schemas.HORIZON_HOURS} hours needs {wanted}")
    return weights


def save_weights(spark: SparkSession, weights: list[np.ndarray], path: str) -> None:
    """Store a network's arrays, given in the order of ``ARRAYS``, as a Parquet table with a row for each."""
    rows = [(name, list(w.shape), w.ravel().tolist()) for name, w in zip(ARRAYS, _checked(weights), strict=True)]
    spark.createDataFrame(rows, _STORED).coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Read a stored network; refuse one with missing arrays or other shapes than the forecast needs."""
    stored: DataFrame = spark.read.schema(_STORED).parquet(path)
    found = {r.name: np.array(r.numbers).reshape(r.shape) for r in stored.where(F.col("name").isin(*ARRAYS)).collect()}
    missing = [name for name in ARRAYS if name not in found]
    if missing:
        raise ValueError("the stored network lacks " + ", ".join(missing))
    return _checked([found[name] for name in ARRAYS])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(x: np.ndarray, kernel: np.ndarray, recurrent: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """The layer's state after each step, for a batch of sequences (sequences x steps x inputs)."""
    units = len(recurrent)
    state, cell = np.zeros((len(x), units)), np.zeros((len(x), units))
    given, out = x @ kernel + bias, np.empty((*x.shape[:2], units))
    for step in range(x.shape[1]):
        gates = given[:, step] + state @ recurrent
        take, keep, new, show = (gates[:, i * units:(i + 1) * units] for i in range(4))
        cell = _sigmoid(keep) * cell + _sigmoid(take) * np.tanh(new)
        state = _sigmoid(show) * np.tanh(cell)
        out[:, step] = state
    return out


def outputs(weights: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The network's outputs for a batch of windows."""
    return _lstm(_lstm(x, *weights[:3]), *weights[3:6])[:, -1] @ weights[6] + weights[7]


def forecast(weights: list[np.ndarray]) -> Callable[[str], Column]:
    """A function from a column of windows (array of hours, each an array of features) to the scaled outputs."""
    def score(windows: pa.Array) -> pa.Array:
        numbers = windows.flatten().flatten().to_numpy(zero_copy_only=False)
        found = outputs(weights, numbers.reshape(len(windows), -1, len(schemas.FEATURES)))
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())

    return F.arrow_udf(score, "array<double>")
