"""Ridge regressions for all horizon steps and strengths from one pass over the samples.

A ridge fit needs only the sums of products of the inputs with themselves and with the target. Spark adds these up
once for the inputs, the six targets and a constant together (a matrix of 271 x 271 numbers, whatever the
number of samples). Every fit is then a small linear system, and every validation error a quadratic form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Products:
    """Mean products of all pairs of inputs, targets and 1, over ``n`` samples."""

    n: int
    means: np.ndarray
    targets: int

    @property
    def inputs(self) -> int:
        return len(self.means) - self.targets - 1


def products(samples: DataFrame, labels: list[str]) -> Products:
    """Sum the products over samples with a vector ``features`` and label columns, in one job."""
    assembler = VectorAssembler(inputCols=["features", *labels, "_one"], outputCol="_all")
    rows = assembler.transform(samples.withColumn("_one", F.lit(1.0))).select("_all")
    sums = RowMatrix(MLUtils.convertVectorColumnsFromML(rows, "_all")).computeGramianMatrix().toArray()
    return Products(round(sums[-1, -1]), sums / max(sums[-1, -1], 1.0), len(labels))


def merged(one: Products, other: Products) -> Products:
    """The products over the samples of both."""
    n = one.n + other.n
    return Products(n, (one.n * one.means + other.n * other.means) / max(n, 1), one.targets)


def solve(train: Products, strength: float) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients (targets x inputs) and intercepts of the ridge fits with this strength.

    The penalty is MLlib's: it counts coefficients in units of the inputs' and the target's standard deviations
    and leaves the intercept free. Constant inputs get 0, and a constant target is its own forecast.
    """
    k, means = train.inputs, train.means[-1]
    centred = train.means - np.outer(means, means)
    varying = np.flatnonzero(np.diag(centred)[:k] > 1e-14)
    within = centred[np.ix_(varying, varying)]
    coefficients = np.zeros((train.targets, k))
    for i in range(train.targets):
        deviation = np.sqrt(max(centred[k + i, k + i], 0.0))
        if deviation > 1e-7:
            penalised = within + strength / deviation * np.diag(np.diag(within))
            coefficients[i, varying] = np.linalg.lstsq(penalised, centred[varying, k + i], rcond=None)[0]
    return coefficients, means[k:k + train.targets] - coefficients @ means[:k]


def errors(held: Products, coefficients: np.ndarray, intercepts: np.ndarray) -> list[float | None]:
    """Mean squared error of each target's forecast over other samples; None without any."""
    if not held.n:
        return [None] * held.targets
    weights = np.hstack([coefficients, -np.eye(held.targets), intercepts[:, None]])
    return np.maximum(np.einsum("ij,jk,ik->i", weights, held.means, weights), 0.0).tolist()


def as_model(spark: SparkSession, coefficients: np.ndarray, intercept: float) -> LinearRegressionModel:
    """The fit as an MLlib model, which scores and stores it."""
    java = spark._jvm.org.apache.spark.ml.regression.LinearRegressionModel(
        f"ridge_{abs(hash(coefficients.tobytes())):x}", _py2java(spark.sparkContext, DenseVector(coefficients)), float(intercept))
    return LinearRegressionModel(java)
