"""Evaluating and comparing the classifier runs in a prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wryscope.columns import SOURCE
from wryscope.execution import materialize
from wryscope.operators import evaluation, run_log
from wryscope.operators.rounding import round_float_columns
from wryscope.sources.tables import read_table

RUN_KEY = ["run_id"]


def _confusion_counts(spark: SparkSession, folder: str, *within_run: str) -> DataFrame:
    predictions = run_log.deduplicate_predictions(
        read_table(spark, folder, "run_predictions"), "predicted", *within_run
    )
    return evaluation.confusion_counts(predictions, [*RUN_KEY, *within_run])


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return run_log.deduplicate_predictions(
        read_table(spark, folder, "run_predictions"), "score"
    )


def _load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "experiment_runs")


def eval_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each run."""
    return evaluation.with_metrics(_confusion_counts(spark, folder)).select(
        *RUN_KEY, "n", *evaluation.METRICS
    )


def eval_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each run."""
    return evaluation.confusion_matrix(_confusion_counts(spark, folder), RUN_KEY)


def eval_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each run, with macro and weighted averages."""
    return evaluation.class_report(_confusion_counts(spark, folder), RUN_KEY)


def eval_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's accuracy and F1 on headlines, on comments and overall."""
    return evaluation.metrics_by_domain(
        _confusion_counts(spark, folder, SOURCE), RUN_KEY
    ).select(*RUN_KEY, "slice", "n", "accuracy", "f1")


def eval_fold_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean metrics and the standard deviation of F1 across folds for each cross-validated run."""
    return round_float_columns(
        run_log.summarize_runs(_confusion_counts(spark, folder, "fold"))
    )


def eval_roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC curve for each run."""
    return evaluation.roc_points(_scores(spark, folder), RUN_KEY)


def eval_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each run."""
    return evaluation.area_under_roc(_scores(spark, folder), RUN_KEY)


def approx_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each run's ROC AUC to within 0.003 using quantile sketches."""
    return evaluation.sketch_area_under_roc(_scores(spark, folder), RUN_KEY)


def eval_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot cross-validated F1 with feature sets as rows and model families as columns."""
    return run_log.compare_models(
        _load_runs(spark, folder), eval_fold_summary(spark, folder)
    )


def eval_best_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best cross-validated run for each study and stage."""
    return run_log.best_runs(
        _load_runs(spark, folder), eval_fold_summary(spark, folder)
    )


def eval_transfer_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Compare in-domain and cross-domain F1 for each study, feature set and model."""
    fold_counts = materialize(_confusion_counts(spark, folder, "fold"))
    return round_float_columns(
        run_log.transfer_f1_drops(_load_runs(spark, folder), fold_counts)
    )


def feature_set_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each feature set's mean and per-fold F1 against the unigram baseline."""
    fold_counts = materialize(_confusion_counts(spark, folder, "fold"))
    return round_float_columns(
        run_log.gains_over_unigrams(_load_runs(spark, folder), fold_counts)
    )
