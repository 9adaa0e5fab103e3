"""Estimators behind a name-to-factory registry, with prediction and
importance helpers.

Settings follow the classic single-machine defaults the task definitions use:
L2 logistic regression with C = 1 (a penalty of 1 / n_train on already scaled
features), 200-tree forests, 100-stage depth-3 boosting at rate 0.1 and ordinary
least squares.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.boosting import BoostedTrees
from coursepulse.operators.forest import RandomForest
from coursepulse.operators.least_squares import LeastSquares
from coursepulse.operators.logistic import Logistic

DEFAULT_SEED = 42
# Depth cap for the forests; the trees are otherwise grown until pure.
FOREST_MAX_DEPTH = 12

CLASSIFIER_ORDER = ["logistic_regression", "random_forest", "gradient_boosting"]
REGRESSOR_ORDER = ["linear_regression", "random_forest", "gradient_boosting"]


@dataclass(frozen=True)
class ModelSettings:
    seed: int = DEFAULT_SEED
    forest_trees: int = 200
    forest_depth: int = FOREST_MAX_DEPTH
    boosting_stages: int = 100
    logistic_max_iter: int = 1000


def make_classifier(name: str, n_train: int, n_classes: int, settings: ModelSettings,
                    label: str = "label", features: str = "features"):
    common = {"labelCol": label, "featuresCol": features}
    if name == "logistic_regression":
        return Logistic(n_classes, 1.0 / max(1, n_train), settings.logistic_max_iter, label=label, features=features)
    if name == "random_forest":
        return RandomForest(n_classes, settings.forest_trees, settings.forest_depth, "sqrt", seed=settings.seed, label=label, features=features)
    if name == "gradient_boosting":
        gbt = GBTClassifier(maxIter=settings.boosting_stages, maxDepth=3, stepSize=0.1,
                            lossType="logistic", seed=settings.seed, maxBins=64, **common)
        if n_classes <= 2:
            return gbt
        # MLlib boosting is binary; one booster per class, argmax of margins.
        return OneVsRest(classifier=gbt, parallelism=n_classes, **common)
    raise KeyError(name)


def make_regressor(name: str, settings: ModelSettings, label: str = "label",
                   features: str = "features"):
    if name == "linear_regression":
        return LeastSquares(label, features)
    if name == "random_forest":
        return RandomForest(0, settings.forest_trees, settings.forest_depth, "all", seed=settings.seed, label=label, features=features)
    if name == "gradient_boosting":
        return BoostedTrees(label, features, stages=settings.boosting_stages, seed=settings.seed)
    raise KeyError(name)


def predict_classes(model, df: DataFrame, n_classes: int) -> DataFrame:
    """Adds y_pred (int) and p_pos (binary) or p_max (multiclass)."""
    out = model.transform(df).withColumn("y_pred", F.col("prediction").cast("int"))
    if "probability" in out.columns:
        probs = vector_to_array("probability")
        if n_classes <= 2:
            out = out.withColumn("p_pos", probs[1])
        else:
            out = out.withColumn("p_pos", F.lit(None).cast("double"))
        out = out.withColumn("p_max", F.array_max(probs))
    else:
        out = out.withColumn("p_pos", F.lit(None).cast("double")) \
            .withColumn("p_max", F.lit(None).cast("double"))
    return out.drop("prediction", "probability", "rawPrediction")


def predict_values(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("y_pred", F.col("prediction").cast("double")) \
        .drop("prediction")


def importances(model, names: list[str]) -> list[tuple[str, float]]:
    """Tree importances (sum to 1), else absolute coefficients, else nothing.

    Multiclass coefficients are averaged in absolute value over classes; a
    one-booster-per-class model averages its boosters' importances.
    """
    if hasattr(model, "featureImportances"):
        vals = model.featureImportances.toArray()
    elif hasattr(model, "coefficientMatrix"):
        vals = abs(model.coefficientMatrix.toArray()).mean(axis=0)
    elif hasattr(model, "coefficients"):
        vals = abs(model.coefficients.toArray())
    elif hasattr(model, "models"):
        parts = [m.featureImportances.toArray() for m in model.models]
        vals = sum(parts) / len(parts)
        total = vals.sum()
        vals = vals / total if total > 0 else vals
    else:
        return []
    return [(n, float(v)) for n, v in zip(names, vals)]
