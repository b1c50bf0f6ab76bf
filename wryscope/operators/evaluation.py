"""Classifier evaluation metrics as aggregations over new or previously logged predictions.

Predictions contain the true label, a ``predicted`` label and, for ROC curves, a ``score``. All other metrics
are derived from confusion counts, which take only a few values per group regardless of input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import ALL, CLASS_NAMES, FORUM, LABEL, NEWS, SOURCE
from wryscope.functions import metrics
from wryscope.functions.labels import is_binary
from wryscope.functions.literals import array_literal
from wryscope.functions.metrics import CONFUSION_MATRIX_CELLS
from wryscope.functions.numbers import is_finite
from wryscope.operators.ranking import running_totals

METRICS = ("accuracy", "precision", "recall", "f1")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return rows whose true and predicted labels are both 0 or 1."""
    return predictions.filter(is_binary(F.col(LABEL)) & is_binary(F.col("predicted")))


def filter_valid_scores(predictions: DataFrame) -> DataFrame:
    """Return rows with a true label of 0 or 1 and a finite score."""
    return predictions.filter(is_binary(F.col(LABEL)) & is_finite(F.col("score")))


def confusion_counts(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the four confusion counts for each group with valid predictions."""
    cell_counts = (
        F.count_if((F.col(LABEL) == label) & (F.col("predicted") == predicted)).alias(
            name
        )
        for name, (label, predicted) in CONFUSION_MATRIX_CELLS.items()
    )
    return filter_valid_predictions(predictions).groupBy(*groups).agg(*cell_counts)


def sum_confusion_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Roll up confusion counts to coarser groups."""
    return counts.groupBy(*groups).agg(
        *(F.sum(name).alias(name) for name in CONFUSION_MATRIX_CELLS)
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n``, accuracy, precision, recall and F1 to confusion counts."""
    return counts.withColumns(
        {
            "n": metrics.total_count(),
            "accuracy": metrics.accuracy(),
            "precision": metrics.precision(),
            "recall": metrics.recall(),
            "f1": metrics.f1(),
        }
    )


def confusion_matrix(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Reshape confusion counts to one row per true label and one column per predicted label."""
    matrix_rows = F.stack(F.lit(2), F.lit(0), "tn", "fp", F.lit(1), "fn", "tp")
    return counts.select(
        *groups, matrix_rows.alias(LABEL, "predicted_normal", "predicted_sarcastic")
    )


def class_metrics(counts: DataFrame) -> DataFrame:
    """Expand each row of confusion counts into one row of metrics per class, treating that class as positive."""
    class_structs = (
        F.struct(
            F.lit(name).alias("class_name"),
            metrics.support(label).alias("support"),
            metrics.correct_count(label).alias("correct"),
            metrics.precision(label).alias("precision"),
            metrics.recall(label).alias("recall"),
            metrics.f1(label).alias("f1"),
        )
        for label, name in CLASS_NAMES.items()
    )
    return counts.select("*", F.inline(F.array(*class_structs)))


def class_report(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with macro and support-weighted averages."""
    one = F.lit(1).cast("long")
    report_rows = F.stack(
        F.lit(3),
        "class_name",
        one,
        F.lit("macro avg"),
        one,
        F.lit("weighted avg"),
        "support",
    )
    means = (
        (F.sum(F.col(name) * F.col("weight")) / F.sum("weight")).alias(name)
        for name in METRICS[1:]
    )
    return (
        class_metrics(counts)
        .select("*", report_rows.alias("line", "weight"))
        .groupBy(*groups, F.col("line").alias("class_name"))
        .agg(
            F.sum("support").alias("support"),
            *means,
            F.max(metrics.accuracy()).alias("accuracy"),
        )
    )


def metrics_by_domain(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute metrics for each domain ``slice`` and overall ('all') from per-source confusion counts."""
    slices = F.array_compact(
        F.array(F.when(F.col(SOURCE).isin(NEWS, FORUM), F.col(SOURCE)), F.lit(ALL))
    )
    return with_metrics(
        sum_confusion_counts(
            counts.withColumn("slice", F.explode(slices)), [*groups, "slice"]
        )
    )


def summarize_folds(fold_counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute unweighted metric means and the population standard deviation of F1 from per-fold confusion counts."""
    # Decimal sums are order-independent, so identical fold results tie exactly.
    means = (
        F.avg(F.col(name).cast("decimal(24, 20)")).cast("double").alias(name)
        for name in METRICS
    )
    return (
        with_metrics(fold_counts)
        .groupBy(*groups)
        .agg(
            F.count("*").alias("n_folds"),
            F.sum("n").alias("n"),
            *means,
            F.stddev_pop("f1").alias("f1_std"),
        )
    )


def _count_by_score(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*groups, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )


def _cumulative_counts_by_score(
    predictions: DataFrame, groups: Sequence[str]
) -> DataFrame:
    counts = _count_by_score(filter_valid_scores(predictions), groups)
    return running_totals(counts, groups, [F.desc("score")], ["positives", "negatives"])


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    ranked_higher = F.col("running_positives") - F.col("positives") / 2
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("negatives") * ranked_higher), n_pairs)


def roc_points(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve: counts and rates of rows scoring at or above each distinct ``threshold``."""
    return _cumulative_counts_by_score(predictions, groups).select(
        *groups,
        F.col("score").alias("threshold"),
        F.col("running_positives").alias("tp"),
        F.col("running_negatives").alias("fp"),
        F.try_divide("running_positives", "total_positives").alias("tpr"),
        F.try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def area_under_roc(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group. The AUC is null if the group is missing a class."""
    return (
        _cumulative_counts_by_score(predictions, groups)
        .groupBy(*groups)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            _roc_auc().alias("auc"),
        )
    )


def sketch_area_under_roc(
    predictions: DataFrame, groups: Sequence[str], points: int = 400
) -> DataFrame:
    """Approximate the ROC AUC per group to within ``1.2 / points``, without ranking the rows.

    A quantile sketch summarises each class's scores as ``points`` evenly spaced quantiles. Each approximate
    CDF is within ``0.6 / points`` of the true one at every score, including ties, and the AUC error is
    bounded by the sum of the two CDF errors.
    """
    probabilities = array_literal([(i + 0.5) / points for i in range(points)], "double")
    sketches = (
        filter_valid_scores(predictions)
        .groupBy(*groups, LABEL)
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("score", probabilities, 10 * points).alias("scores"),
        )
    )
    window = Window.partitionBy(*groups)
    class_sizes = {
        name: F.sum(F.when(F.col(LABEL) == label, F.col("n")).otherwise(0)).over(window)
        for name, label in (("n_positive", 1), ("n_negative", 0))
    }
    quantiles = sketches.withColumns(class_sizes).withColumn(
        "score", F.explode("scores")
    )
    return (
        _count_by_score(quantiles, [*groups, *class_sizes])
        .withColumn(
            "running_positives",
            F.sum("positives").over(window.orderBy(F.desc("score"))),
        )
        .groupBy(*groups, *class_sizes)
        .agg(_roc_auc().alias("auc"))
    )
