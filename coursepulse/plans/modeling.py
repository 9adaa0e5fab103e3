"""Supervised tasks, clustering and scoring over the analytic table.

The feature matrix is built once per task, split exactly by a seeded hash, cut
from its lineage with a checkpoint in the shared folder (iterative learners then
re-read stored rows instead of recomputing the joins, and a lost executor costs
a re-read) and handed to MLlib. Predictions stay distributed; only model
parameters, vocabularies, column statistics and class counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.operators import features as fe
from coursepulse.operators import metrics as mx
from coursepulse.operators import models as md
from coursepulse.operators.kmeans import fit_kmeans
from coursepulse.operators.silhouette import silhouettes
from coursepulse.plans.enrolment import materialized_analytic_table as analytic_table
from coursepulse.plans.enrolment import research_table as research_rows
from coursepulse.schemas import (BINARY_CLASS_NAMES, CATEGORICAL_FEATURES, K,
                                 NUMERIC_FEATURES, OUTCOME_ORDER, RESEARCH_CATEGORICAL,
                                 RESEARCH_NUMERIC_FEATURES, RESEARCH_PREFIX)
from coursepulse.session import at_once, ensure_checkpoint_dir, scratch_path
from coursepulse.sources.sinks import write_predictions

ENROLMENT_SPEC = fe.FeatureSpec(tuple(NUMERIC_FEATURES), tuple(CATEGORICAL_FEATURES))
RESEARCH_SPEC = fe.FeatureSpec(tuple(RESEARCH_NUMERIC_FEATURES), (RESEARCH_CATEGORICAL,),
                               ((RESEARCH_CATEGORICAL, RESEARCH_PREFIX),))

# The classes of each label, whether or not all of them occur in the rows at hand.
CLASS_NAMES = {"target_bin": BINARY_CLASS_NAMES, "target_ord": OUTCOME_ORDER, "y": BINARY_CLASS_NAMES}

TASK_BINARY = "clasificacion_binario"
TASK_ORDINAL = "clasificacion_ordinal"
TASK_REGRESSION = "regresion_score"
TASK_RESEARCH = "research"
TASK_FOLDERS = {TASK_BINARY: "binario", TASK_ORDINAL: "ordinal", TASK_REGRESSION: "regresion",
                TASK_RESEARCH: "research"}


def _cut(df: DataFrame) -> DataFrame:
    """Persist to the shared checkpoint folder and drop the lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _training_copy(df: DataFrame) -> DataFrame:
    """Checkpointed rows kept in executor memory (spilling to disk) while the
    iterative learners pass over them; the checkpoint backs any lost block."""
    return _cut(df).persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Matrix:
    """Rows with keys, labels and a scaled feature vector, plus how it was fitted."""
    rows: DataFrame
    fitted: fe.FittedFeatures

    @property
    def names(self) -> list[str]:
        return self.fitted.names


def enrolment_matrix(table: DataFrame, keep: list[str]) -> Matrix:
    fitted = fe.fit_features(table, ENROLMENT_SPEC)
    return Matrix(fitted.vectors(table, keep), fitted)


@dataclass
class TaskResult:
    tarea: str
    metrics: DataFrame
    predictions: DataFrame
    importances: DataFrame
    n_train: int
    n_test: int
    models: dict = field(default_factory=dict)
    confusion: DataFrame | None = None
    split: DataFrame | None = None
    matrix: Matrix | None = None


def _importances_frame(spark, pairs: dict[str, list[tuple[str, float]]]) -> DataFrame:
    rows = [(m, f, v) for m, lst in pairs.items() for f, v in lst]
    return spark.createDataFrame(rows, "modelo string, feature string, importance double")


def _mark_best(metrics: DataFrame, metric: str, order: list[str]) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("modelo"))
    w = Window.orderBy(F.desc_nulls_last(metric), pos)
    return metrics.withColumn("is_best", F.row_number().over(w) == 1)


def classify(matrix: Matrix, label: str, tarea: str, key: list[str] | None,
             settings: md.ModelSettings = md.ModelSettings(), models=md.CLASSIFIER_ORDER,
             test_fraction: float = 0.25) -> TaskResult:
    """Stratified exact split, then the classifiers, scored on the test rows."""
    base = matrix.rows.withColumn("label", F.col(label).cast("double"))
    split, plan = fe.seeded_split(base, key, label, settings.seed, test_fraction)
    return fit_and_score(split, label, tarea, plan, matrix, settings, models, key or [])


def fit_and_score(rows: DataFrame, label: str, tarea: str, plan: fe.SplitPlan, matrix: Matrix,
                  settings: md.ModelSettings, models=md.CLASSIFIER_ORDER,
                  key: list[str] = ()) -> TaskResult:
    """Fit each classifier on the 'train' rows and score the 'test' rows.

    ``rows`` carry ``side``, ``label`` (double) and ``features``. Binary tasks
    get macro metrics, accuracy, ROC area, positive-class counts and F1, and the
    error of the hard predictions; multiclass tasks macro metrics and accuracy.
    """
    spark = rows.sparkSession
    rows = _training_copy(rows.withColumn("label", F.col(label).cast("double")))
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    n_classes = len(CLASS_NAMES[label])
    binary = n_classes <= 2
    key = list(key)
    learners = [md.make_classifier(name, plan.n - plan.n_test, n_classes, settings) for name in models]
    fitted = dict(zip(models, at_once(spark, *[partial(learner.fit, train) for learner in learners])))
    preds, imps = [], {}
    for name, model in fitted.items():
        imps[name] = md.importances(model, matrix.names)
        p = md.predict_classes(model, test.select(*key, label, "features"), n_classes)
        preds.append(p.select(F.lit(name).alias("modelo"), *key,
                              F.col(label).cast("int").alias("y_test"), "y_pred", "p_pos",
                              "p_max"))
    predictions = _cut(reduce(DataFrame.unionByName, preds))
    rows.unpersist()  # later readers start from its checkpoint
    by = ["modelo"]
    out = (mx.macro_metrics(predictions, "y_test", "y_pred", by)
           .join(mx.accuracy(predictions, "y_test", "y_pred", by).drop("n"), by))
    if binary:
        auc = mx.roc_auc(predictions, "y_test", "p_pos", by).select(
            "modelo", F.col("auc").alias("roc_auc"))
        conf = mx.binary_f1(mx.binary_confusion(predictions, "y_test", "y_pred", by)) \
            .select("modelo", "tp", "fp", "tn", "fn", F.col("f1").alias("f1_manual"))
        errs = mx.label_error_metrics(predictions, "y_test", "y_pred", by)
        out = out.join(auc, by, "left").join(conf, by).join(errs, by)
    else:
        out = out.withColumn("roc_auc", F.lit(None).cast("double"))
    names = dict(enumerate(CLASS_NAMES[label]))
    confusion = mx.confusion_matrix(predictions, "y_test", "y_pred", by, names)
    out = out.select("modelo", F.lit(plan.n - plan.n_test).cast("bigint").alias("n_train"),
                     F.lit(plan.n_test).cast("bigint").alias("n_test"),
                     *[c for c in out.columns if c != "modelo"])
    metrics = _mark_best(out, "f1_macro", list(models))
    return TaskResult(tarea, metrics, predictions, _importances_frame(spark, imps),
                      plan.n - plan.n_test, plan.n_test, fitted, confusion, rows, matrix)


def regress(matrix: Matrix, label: str, tarea: str, key: list[str],
            settings: md.ModelSettings = md.ModelSettings(), models=md.REGRESSOR_ORDER,
            test_fraction: float = 0.25) -> TaskResult:
    """Seeded unstratified holdout, three regressors, scored on the test rows."""
    spark = matrix.rows.sparkSession
    base = matrix.rows.withColumn("label", F.col(label).cast("double"))
    split, plan = fe.seeded_split(base, key, None, settings.seed, test_fraction, stratify=False)
    split = _training_copy(split)
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    fitted = dict(zip(models, at_once(spark, *[partial(md.make_regressor(name, settings).fit, train) for name in models])))
    preds, imps = [], {}
    for name, model in fitted.items():
        imps[name] = md.importances(model, matrix.names)
        p = md.predict_values(model, test.select(*key, label, "features"))
        preds.append(p.select(F.lit(name).alias("modelo"), *key,
                              F.col(label).cast("double").alias("y_test"), "y_pred"))
    predictions = _cut(reduce(DataFrame.unionByName, preds))
    split.unpersist()  # later readers start from its checkpoint
    out = mx.regression_metrics(predictions, "y_test", "y_pred", ["modelo"])
    out = out.select("modelo", F.lit(plan.n - plan.n_test).cast("bigint").alias("n_train"),
                     F.lit(plan.n_test).cast("bigint").alias("n_test"), "mse", "rmse", "r2")
    metrics = _mark_best(out, "r2", list(models))
    return TaskResult(tarea, metrics, predictions, _importances_frame(spark, imps),
                      plan.n - plan.n_test, plan.n_test, fitted, None, split, matrix)


# --- task builders over a source folder ------------------------------------------------

def matrix_of(table: DataFrame, scored_only: bool = False) -> Matrix:
    """Scaled matrix of analytic rows (all, or those with a mean score)."""
    if scored_only:
        table = table.where(F.col("score_medio").isNotNull())
    return enrolment_matrix(table, [*K, "target_bin", "target_ord", "score_medio"])


def _enrolment_matrix(spark: SparkSession, base: str, scored_only: bool = False) -> Matrix:
    return matrix_of(analytic_table(spark, base), scored_only)


def binary_task(spark, base, settings=md.ModelSettings(), matrix: Matrix | None = None) -> TaskResult:
    return classify(matrix or _enrolment_matrix(spark, base), "target_bin", TASK_BINARY, K, settings)


def ordinal_task(spark, base, settings=md.ModelSettings(), matrix: Matrix | None = None) -> TaskResult:
    return classify(matrix or _enrolment_matrix(spark, base), "target_ord", TASK_ORDINAL, K, settings)


def regression_task(spark, base, settings=md.ModelSettings(), table=None) -> TaskResult:
    table = analytic_table(spark, base) if table is None else table
    return regress(matrix_of(table, scored_only=True), "score_medio",
                   TASK_REGRESSION, K, settings)


def research_task(spark, base, settings=md.ModelSettings()) -> TaskResult:
    """Research rows have no key: identical rows are split as interchangeable copies."""
    raw = _cut(research_rows(spark, base))
    fitted = fe.fit_features(raw, RESEARCH_SPEC)
    m = Matrix(fitted.vectors(raw, list(raw.columns)), fitted)
    # The multiset split groups identical rows, so split the raw columns and
    # build the vectors of the split rows.
    split, plan = fe.seeded_split_multiset(raw, "y", settings.seed)
    vec = fitted.vectors(split, [*raw.columns, "side"])
    return fit_and_score(vec, "y", TASK_RESEARCH, plan, m, settings, key=["guid_student_id"])


def supervised_tasks(spark: SparkSession, base: str, settings=md.ModelSettings()) -> list[TaskResult]:
    """All four tasks, trained together on one analytic table and one feature matrix."""
    table = analytic_table(spark, base)
    matrix = matrix_of(table)
    return at_once(spark, partial(binary_task, spark, base, settings, matrix), partial(ordinal_task, spark, base, settings, matrix),
                   partial(regression_task, spark, base, settings, table), partial(research_task, spark, base, settings))


# --- jobs registered as queries ---------------------------------------------------------

def store_task(spark: SparkSession, task: TaskResult, out: str | None = None) -> TaskResult:
    """Write a task's test predictions, confusion matrices and best model's importances.

    They go below ``out``, by default a fresh folder in the shared checkpoint area.
    """
    out, folder = out or scratch_path(spark, "task"), TASK_FOLDERS[task.tarea]
    write_predictions(spark, {folder: task.predictions}, f"{out}/predictions", {folder: [*K, "guid_student_id"]})
    if task.confusion is not None:
        task.confusion.write.mode("overwrite").parquet(f"{out}/{folder}/confusion")
    best = task.metrics.where("is_best").select("modelo")
    task.importances.join(best, "modelo").write.mode("overwrite").parquet(f"{out}/{folder}/importances")
    return task


BINARY_COLUMNS = ["modelo", "n_train", "n_test", "precision_macro", "recall_macro", "f1_macro",
                  "accuracy", "roc_auc", "tp", "fp", "tn", "fn", "f1_manual", "mse", "r2",
                  "is_best"]
ORDINAL_COLUMNS = ["modelo", "n_train", "n_test", "precision_macro", "recall_macro", "f1_macro",
                   "accuracy", "roc_auc", "is_best"]
REGRESSION_COLUMNS = ["modelo", "n_train", "n_test", "mse", "rmse", "r2", "is_best"]


def binary_outcome_models(spark: SparkSession, base: str) -> DataFrame:
    """Pass prediction: three classifiers on a stratified 25% test split."""
    return store_task(spark, binary_task(spark, base)).metrics.select(*BINARY_COLUMNS)


def ordinal_outcome_models(spark: SparkSession, base: str) -> DataFrame:
    """Four-level outcome: three multiclass models, macro metrics."""
    return store_task(spark, ordinal_task(spark, base)).metrics.select(*ORDINAL_COLUMNS)


def score_regression_models(spark: SparkSession, base: str) -> DataFrame:
    """Mean-score regression on a 25% holdout of scored enrolments."""
    return store_task(spark, regression_task(spark, base)).metrics.select(*REGRESSION_COLUMNS)


def research_experiment(spark: SparkSession, base: str) -> DataFrame:
    """Finished-assessment prediction on the research workbook rows."""
    return store_task(spark, research_task(spark, base)).metrics.select(*BINARY_COLUMNS)


def _single_model(spark, base, label, name, settings=md.ModelSettings(), models=None):
    matrix = _enrolment_matrix(spark, base)
    return classify(matrix, label, TASK_BINARY if label == "target_bin" else TASK_ORDINAL,
                    K, settings, models=models or [name])


def logistic_binary(spark: SparkSession, base: str) -> DataFrame:
    r = _single_model(spark, base, "target_bin", "logistic_regression")
    return r.predictions.select(*K, "y_test", "y_pred", "p_pos")


def logistic_multiclass(spark: SparkSession, base: str) -> DataFrame:
    r = _single_model(spark, base, "target_ord", "logistic_regression")
    return r.predictions.select(*K, "y_test", "y_pred", "p_max")


def boosting_binary(spark: SparkSession, base: str) -> DataFrame:
    r = _single_model(spark, base, "target_bin", "gradient_boosting")
    return r.predictions.select(*K, "y_test", "y_pred", "p_pos")


def boosting_multiclass(spark: SparkSession, base: str) -> DataFrame:
    r = _single_model(spark, base, "target_ord", "gradient_boosting")
    return r.predictions.select(*K, "y_test", "y_pred")


def forest_classifier(spark: SparkSession, base: str) -> DataFrame:
    matrix = _enrolment_matrix(spark, base)
    parts = []
    for label in ["target_bin", "target_ord"]:
        r = classify(matrix, label, label, K, md.ModelSettings(), models=["random_forest"])
        parts.append(r.predictions.select(*K, F.lit(label).alias("label_name"), "y_test",
                                          "y_pred", "p_pos"))
    return parts[0].unionByName(parts[1])


def _single_regressor(spark, base, name):
    r = regress(_enrolment_matrix(spark, base, scored_only=True), "score_medio",
                TASK_REGRESSION, K, models=[name])
    return r.predictions.select(*K, "y_test", "y_pred")


def linear_regression(spark: SparkSession, base: str) -> DataFrame:
    return _single_regressor(spark, base, "linear_regression")


def forest_regressor(spark: SparkSession, base: str) -> DataFrame:
    return _single_regressor(spark, base, "random_forest")


def boosting_regressor(spark: SparkSession, base: str) -> DataFrame:
    return _single_regressor(spark, base, "gradient_boosting")


def feature_importances(spark: SparkSession, base: str) -> DataFrame:
    """Importances of the three pass models, in feature-matrix order."""
    return binary_task(spark, base).importances


def importance_ranking_from(task: TaskResult) -> DataFrame:
    best = task.metrics.where("is_best").select("modelo")
    imps = task.importances.join(best, "modelo", "left_semi")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imps.withColumn("rank", F.row_number().over(w).cast("int"))


def importance_ranking(spark: SparkSession, base: str) -> DataFrame:
    return importance_ranking_from(binary_task(spark, base))


def top_features_from(ranking: DataFrame, n: int = 15) -> DataFrame:
    return ranking.where(F.col("rank") <= n).select(
        "rank", "feature", mx.round_half_even(F.col("importance")).alias("importance"))


def top_features(spark: SparkSession, base: str) -> DataFrame:
    return top_features_from(importance_ranking(spark, base))


def score_enrolments(spark: SparkSession, base: str, modelo: str = "logistic_regression"
                     ) -> DataFrame:
    """Apply a fitted pass model to every labelled enrolment, training rows included."""
    task = classify(_enrolment_matrix(spark, base), "target_bin", TASK_BINARY, K,
                    models=[modelo])
    model = task.models[modelo]
    scored = md.predict_classes(model, task.matrix.rows.select(*K, "features"), 2)
    return scored.select(*K, F.lit(modelo).alias("modelo"), "p_pos", "y_pred")


# --- clustering ----------------------------------------------------------------------------

def kmeans_assignments(spark: SparkSession, base: str, k: int = 3, restarts: int = 10
                       ) -> DataFrame:
    """Segment of every labelled enrolment and its distance to the segment centre."""
    matrix = _enrolment_matrix(spark, base)
    rows = _training_copy(matrix.rows.select(*K, "features"))
    return fit_kmeans(rows, [k], restarts)[k].assign(rows).select(*K, "cluster", "distance")


def cluster_sweep_result(spark: SparkSession, base: str, ks=(2, 3, 4), restarts: int = 10,
                         n_anchors: int | None = None, matrix: Matrix | None = None):
    """k-means for each k on all scaled rows: inertia, silhouette and assignments.

    All starts of all k take their steps together, and all k share the silhouettes' distances.
    """
    matrix = matrix or _enrolment_matrix(spark, base)
    rows = _training_copy(matrix.rows.select(*K, "features")
                          .withColumn("row_id", F.xxhash64(*[F.col(c) for c in K])))
    fits = fit_kmeans(rows, list(ks), restarts)
    assigned = rows.withColumn("x", vector_to_array("features"))
    for k, fit in fits.items():
        assigned = fit.assign(assigned, f"k{k}", "distance")
    assigned = _cut(assigned.select(*K, "row_id", "x", *[f"k{k}" for k in ks]))
    rows.unpersist()
    scores = {r["clustering"]: r["silhouette"]
              for r in silhouettes(assigned, "x", [f"k{k}" for k in ks], "row_id", n_anchors).collect()}
    table = spark.createDataFrame([(k, f"k={k}", fits[k].inertia, scores[f"k{k}"]) for k in ks],
                                  "k int, modelo string, inertia double, silhouette double")
    return table, {k: assigned.select(*K, "row_id", "x", F.col(f"k{k}").alias("cluster")) for k in ks}


def cluster_sweep(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Inertia and silhouette for each k; every row's cluster is written below ``out`` by k."""
    table, assignments = cluster_sweep_result(spark, base)
    kept = reduce(DataFrame.unionByName, [a.select(F.lit(k).alias("k"), *K, "cluster") for k, a in assignments.items()])
    kept.write.mode("overwrite").partitionBy("k").parquet(f"{out or scratch_path(spark, 'clusters')}/assignments")
    return table


# --- features and splits as tables ----------------------------------------------------------

def dummy_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Indicator columns of the four categorical features, in matrix order."""
    return fe.level_table(analytic_table(spark, base), list(ENROLMENT_SPEC.categorical), dict(ENROLMENT_SPEC.prefixes) or None,
                          len(ENROLMENT_SPEC.numeric) + 1)


def standardized_features(spark: SparkSession, base: str) -> DataFrame:
    """The scaled feature matrix in long form: one row per enrolment and feature."""
    table = analytic_table(spark, base)
    fitted = fe.fit_features(table, ENROLMENT_SPEC)
    return fe.long_features(fitted.scaled(table, K), K, fitted.names)


def stratified_split(spark: SparkSession, base: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Seeded stratified 75/25 split for the binary and the ordinal target."""
    table = analytic_table(spark, base).select(*K, "target_bin", "target_ord")
    parts = []
    for label in ["target_bin", "target_ord"]:
        split, _ = fe.seeded_split(table, K, label, seed)
        parts.append(split.select(*K, F.lit(label).alias("label_name"), "side"))
    return parts[0].unionByName(parts[1])


def holdout_split(spark: SparkSession, base: str, seed: int = md.DEFAULT_SEED) -> DataFrame:
    """Seeded 75/25 split of the enrolments that have a mean score."""
    table = analytic_table(spark, base).where(F.col("score_medio").isNotNull()).select(*K)
    split, _ = fe.seeded_split(table, K, None, seed, stratify=False)
    return split.select(*K, "side")


def best_model_summary(spark: SparkSession, base: str) -> DataFrame:
    """Winner of each supervised task with its metric, split sizes and counts."""
    from coursepulse.operators.reporting import best_model_summary as summary
    return summary(supervised_tasks(spark, base))
