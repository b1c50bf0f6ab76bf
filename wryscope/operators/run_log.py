"""Comparisons across the logged runs of earlier studies.

``runs`` describes each run by study, stage, feature set and model. ``fold_counts`` holds the confusion
counts of each ``run_id`` and ``fold``, where the fold is null outside cross-validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import LABEL
from wryscope.functions import metrics
from wryscope.operators.evaluation import sum_confusion_counts, summarize_folds
from wryscope.operators.ranking import top_n_per_group

EXPERIMENT = ("study_id", "stage", "feature_set", "model")
MODELS = ("LR", "SVM", "RF")


def deduplicate_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate logged predictions. Only the prediction ID, run ID, label and ``columns`` are shuffled."""
    return predictions.select("prediction_id", "run_id", LABEL, *columns).distinct()


def _filter_cv_folds(fold_counts: DataFrame) -> DataFrame:
    return fold_counts.filter(F.col("fold").isNotNull())


def summarize_runs(fold_counts: DataFrame) -> DataFrame:
    """Summarise the fold metrics of each cross-validated run."""
    return summarize_folds(_filter_cv_folds(fold_counts), ["run_id"]).drop("n")


def _earliest_runs_with_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the earliest run with a result for each experiment."""
    return top_n_per_group(
        runs.join(results, "run_id"), EXPERIMENT, ["run_id"], 1
    ).drop("rank")


def pivot_by_model(results: DataFrame, *group_cols: str) -> DataFrame:
    """Pivot ``f1`` and ``f1_std`` to one column per model family, filling missing results with 0."""

    def model_metric(model: str, metric: str) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("model") == model, F.col(metric))), F.lit(0.0)
        )

    return (
        results.filter(F.col("model").isin(*MODELS))
        .groupBy(*group_cols)
        .agg(
            *(
                model_metric(model, "f1").alias(f"{model.lower()}_f1")
                for model in MODELS
            ),
            *(
                model_metric(model, "f1_std").alias(f"{model.lower()}_std")
                for model in MODELS
            ),
        )
    )


def compare_models(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return F1 per study, stage and feature set, pivoted by model family."""
    return pivot_by_model(
        _earliest_runs_with_results(runs, summaries), "study_id", "stage", "feature_set"
    )


def best_runs(runs: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the run with the highest F1 in each study and stage, breaking ties by earliest run."""
    stage_keys = ["study_id", "stage"]
    candidates = runs.join(summaries, "run_id").withColumn(
        "n_candidates", F.count("*").over(Window.partitionBy(stage_keys))
    )
    top_runs = top_n_per_group(candidates, stage_keys, [F.desc("f1"), "run_id"], 1)
    return top_runs.select(
        *stage_keys, "n_candidates", "run_id", "feature_set", "model", "f1", "f1_std"
    )


def transfer_f1_drops(runs: DataFrame, fold_counts: DataFrame) -> DataFrame:
    """Compute the drop from in-domain to cross-domain F1 for each feature set and model."""
    join_keys = ["study_id", "feature_set", "model"]

    def earliest_run_f1(stage: str, results: DataFrame, output_col: str) -> DataFrame:
        return _earliest_runs_with_results(
            runs.filter(F.col("stage") == stage), results
        ).select(*join_keys, F.col("f1").alias(output_col))

    in_domain = earliest_run_f1("news_cv", summarize_runs(fold_counts), "in_domain_f1")
    cross_domain = earliest_run_f1(
        "transfer",
        sum_confusion_counts(fold_counts, ["run_id"]).withColumn("f1", metrics.f1()),
        "cross_domain_f1",
    )
    return in_domain.join(cross_domain, join_keys).withColumn(
        "f1_drop", F.col("in_domain_f1") - F.col("cross_domain_f1")
    )


def gains_over_unigrams(runs: DataFrame, fold_counts: DataFrame) -> DataFrame:
    """Compare each feature set with the same model's unigram baseline, reporting the F1 gain and folds won."""
    group_cols = ["study_id", "stage", "model"]
    earliest_runs = _earliest_runs_with_results(
        runs, summarize_runs(fold_counts)
    ).select("run_id", *EXPERIMENT, "f1")
    fold_scores = earliest_runs.join(
        _filter_cv_folds(fold_counts), "run_id"
    ).withColumn("fold_f1", metrics.f1())
    is_unigram = F.col("feature_set") == "unigram"

    def unigram_metric(metric: str, *partition_cols: str) -> Column:
        return F.max(F.when(is_unigram, F.col(metric))).over(
            Window.partitionBy(*partition_cols)
        )

    with_baseline = fold_scores.withColumn(
        "unigram_f1", unigram_metric("f1", *group_cols)
    ).withColumn("unigram_fold_f1", unigram_metric("fold_f1", *group_cols, "fold"))
    return (
        with_baseline.filter(~is_unigram & F.col("unigram_f1").isNotNull())
        .groupBy(
            *group_cols,
            "feature_set",
            "f1",
            "unigram_f1",
            (F.col("f1") - F.col("unigram_f1")).alias("gain"),
        )
        .agg(
            F.count("unigram_fold_f1").alias("folds_compared"),
            F.count_if(F.col("fold_f1") > F.col("unigram_fold_f1")).alias("folds_won"),
        )
    )
