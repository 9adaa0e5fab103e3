"""Logistic regression by Newton's method, which needs about ten passes over the rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_shares(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each row's probability of each class; with one row of weights, those of class 1 against 0."""
    scores = x @ weights[:, :-1].T + weights[:, -1]
    if len(weights) == 1:
        scores = np.column_stack([np.zeros(len(x)), scores])
    shares = np.exp(scores - scores.max(1, keepdims=True))
    return shares / shares.sum(1, keepdims=True)


@dataclass(frozen=True)
class LogisticModel:
    weights: np.ndarray  # a row for each class, or one for class 1 of two; intercepts last
    features: str

    @property
    def coefficientMatrix(self) -> DenseMatrix:
        values = self.weights[:, :-1]
        return DenseMatrix(*values.shape, values.ravel(), isTransposed=True)

    def transform(self, df: DataFrame) -> DataFrame:
        weights = self.weights

        @F.pandas_udf("array<double>")
        def shares(x: pd.Series) -> pd.Series:
            return pd.Series(list(class_shares(np.vstack(x.to_numpy()), weights)) if len(x) else [], dtype=object)

        out = df.withColumn("_shares", shares(vector_to_array(self.features)))
        return out.withColumns({"prediction": (F.array_position("_shares", F.array_max("_shares")) - 1).cast("double"),
                                "probability": array_to_vector("_shares")}).drop("_shares")


@dataclass(frozen=True)
class Logistic:
    """Minimises the mean log-loss plus ``penalty`` / 2 times the squared weights, intercepts left out.

    Every partition sums the loss and its first and second derivatives, and only those sums, the
    square of the number of weights, reach the driver. More than two classes have a row of weights each.
    """

    classes: int
    penalty: float
    max_iter: int = 1000
    tolerance: float = 1e-10
    label: str = "label"
    features: str = "features"

    def fit(self, train: DataFrame) -> LogisticModel:
        rows = train.select(vector_to_array(self.features).alias("x"), F.col(self.label).cast("int").alias("label"))
        width = len(rows.first()["x"]) + 1
        weights = before = np.zeros((1 if self.classes <= 2 else self.classes, width))
        penalised = np.tile(np.arange(width) < width - 1, len(weights))
        lowest = np.inf
        for _ in range(self.max_iter):
            n, loss, gradient, curvature = self._sums(rows, weights)
            penalty = self.penalty * n * penalised
            loss += (penalty * weights.ravel()**2).sum() / 2
            if loss > lowest * (1 + self.tolerance):
                weights = (weights + before) / 2  # the step was too long
                continue
            gradient += penalty * weights.ravel()
            # Adding the same to all intercepts changes nothing; the shortest step leaves their sum at 0.
            step = np.linalg.pinv(curvature + np.diag(penalty), hermitian=True) @ gradient
            before, lowest = weights, loss
            weights = weights - step.reshape(weights.shape)
            if gradient @ step <= self.tolerance * loss:
                break
        return LogisticModel(weights, self.features)

    @staticmethod
    def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[float, float, np.ndarray, np.ndarray]:
        """Number of rows, loss, gradient and curvature of the loss at ``weights``."""
        free, size = len(weights), weights.size

        def sums(batches):
            totals, gradient, curvature = np.zeros(2), np.zeros(weights.shape), np.zeros(weights.shape * 2)
            for batch in batches:
                if len(batch):
                    x, at = np.vstack(batch["x"].to_numpy()), (np.arange(len(batch)), batch["label"].to_numpy())
                    shares = class_shares(x, weights)
                    totals += len(batch), -np.log(np.maximum(shares[at], 1e-300)).sum()
                    x, p = np.column_stack([x, np.ones(len(x))]), shares[:, -free:].copy()
                    shares[at] -= 1
                    gradient += shares[:, -free:].T @ x
                    for a in range(free):
                        for b in range(free):
                            curvature[a, :, b] += (x * (p[:, a] * ((a == b) - p[:, b]))[:, None]).T @ x
            values = np.concatenate([totals, gradient.ravel(), curvature.ravel()])
            yield pd.DataFrame({"at": np.arange(len(values)), "x": values})

        found = rows.mapInPandas(sums, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
        values = found.sort_values("at")["x"].to_numpy()
        return values[0], values[1], values[2:2 + size].copy(), values[2 + size:].reshape(size, size)
