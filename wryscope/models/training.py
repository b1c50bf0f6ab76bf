"""Training and prediction for the three classifier families with Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.columns import CLASS_NAMES, LABEL
from wryscope.execution import materialize
from wryscope.models.features import FeatureSet
from wryscope.operators.sampling import random_order

# Maximum tree depth supported by Spark ML.
FOREST_DEPTH = 30
# Spark ML's random forest stores rows densely: this many take 4 GB with a 10,000-term vocabulary.
FOREST_ROWS = 100_000
TOLERANCE = 1e-7
MAX_ITERATIONS = 5_000

# Target (minimum, maximum) rows per task.
_ROWS_PER_LINEAR_TASK = (25_000, 1_000_000)
_ROWS_PER_FOREST_TASK = (1_000, 20_000)

# Typical per-row loss curvature of a fitted model. This only affects convergence speed.
_TYPICAL_CURVATURE = {"LR": 0.15, "SVM": 0.3}
_NEGLIGIBLE_WEIGHT = 1e-24


@dataclass(frozen=True)
class Learner:
    """A model family and its hyperparameters.

    ``model`` is 'LR' (logistic regression), 'SVM' (linear support vector machine) or 'RF' (random forest), and
    ``param`` is the inverse regularisation strength C or the number of trees. ``balanced`` applies balanced class
    weights and ``standardize`` scales a style-only feature set, both computed from each fit's own training rows.
    A linear model stops once its relative improvement falls below ``tolerance``. A random forest given more than
    ``forest_rows`` rows trains on a random sample of about that size.
    """

    model: str
    param: float
    balanced: bool = False
    standardize: bool = False
    forest_depth: int = FOREST_DEPTH
    forest_rows: int = FOREST_ROWS
    tolerance: float = TOLERANCE


def count_classes(df: DataFrame, subsets: Sequence[Column]) -> tuple[int, np.ndarray]:
    """Return the row count and the class sizes per subset. Raise ValueError on an invalid label or missing class."""
    membership_counts = df.groupBy(LABEL, F.array(*subsets)).count().collect()
    class_sizes = np.zeros((len(subsets), len(CLASS_NAMES)))
    for label, memberships, count in membership_counts:
        if label not in CLASS_NAMES:
            raise ValueError(
                f"Training rows must be labelled 0 or 1, but some have the label {label}."
            )
        class_sizes[np.flatnonzero(memberships), label] += count
    for label, name in CLASS_NAMES.items():
        if not class_sizes[:, label].all():
            raise ValueError(
                f"Training needs both classes, but no training row has label {label} ({name})."
            )
    return sum(count for _, _, count in membership_counts), class_sizes


def materialize_vectors(
    df: DataFrame, features: FeatureSet, n_rows: int, *extra_cols: Column
) -> DataFrame:
    """Materialize labels and feature vectors so they can be reused across fits and survive executor loss.

    Rows are partitioned and sorted by a hash of their key, so sums and bootstrap samples are reproducible.
    """
    n_partitions = _task_count(df, n_rows, *_ROWS_PER_LINEAR_TASK)
    sort_key = random_order(df, "training")["draw"].alias("draw")
    vectors = features.vectors_in_bulk(df, LABEL, sort_key, *extra_cols)
    return materialize(
        vectors.repartition(n_partitions, "draw")
        .sortWithinPartitions("draw")
        .drop("draw")
    )


def fit_model(
    vectors: DataFrame,
    n_features: int,
    class_sizes: np.ndarray,
    learner: Learner,
    seed: int,
) -> Model:
    """Fit a learner on rows from ``materialize_vectors``. ``class_sizes`` holds their count per class."""
    weight_0, weight_1 = (
        (class_sizes.mean() / class_sizes).tolist() if learner.balanced else (1.0, 1.0)
    )
    train_df = vectors.select(
        LABEL,
        "features",
        F.when(F.col(LABEL) == 0, weight_0).otherwise(weight_1).alias("weight"),
    )
    col_params = {"labelCol": LABEL, "weightCol": "weight"}
    n_rows = float(class_sizes.sum())
    if learner.model == "RF":
        n_used = min(n_rows, learner.forest_rows)
        sample = train_df.sample(n_used / n_rows, seed).repartition(
            _task_count(train_df, n_used, *_ROWS_PER_FOREST_TASK)
        )
        rf_params = {
            "numTrees": int(learner.param),
            "maxDepth": learner.forest_depth,
            "featureSubsetStrategy": "sqrt",
        }
        return RandomForestClassifier(**col_params, **rf_params, seed=seed).fit(
            materialize(sample)
        )

    # Spark ML averages the loss, whereas C scales its sum, and standardises by the sample standard deviation.
    reg_param = (1 - learner.standardize / n_rows) / (learner.param * n_rows)
    params = {
        **col_params,
        "regParam": reg_param,
        "standardization": learner.standardize,
        "maxIter": MAX_ITERATIONS,
    }
    if not learner.standardize:
        train_df = _conditioned(train_df, n_features, learner)
    if learner.model == "LR":
        return LogisticRegression(**params, tol=learner.tolerance).fit(train_df)
    # Near the optimum, hinge loss grows linearly with coefficient error, while log loss grows quadratically.
    return LinearSVC(**params, tol=math.sqrt(learner.tolerance)).fit(train_df)


def with_predictions(vectors: DataFrame, model: Model) -> DataFrame:
    """Add the sarcasm ``score`` (a margin for SVM, otherwise a probability) and the ``predicted`` label."""
    output_col, threshold = (
        ("rawPrediction", 0.0)
        if isinstance(model, LinearSVCModel)
        else ("probability", 0.5)
    )
    scored = model.transform(vectors).select(
        *vectors.columns, vector_to_array(output_col)[1].alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") > threshold).cast("int"))


def _task_count(
    df: DataFrame, n_rows: float, min_rows_per_task: int, max_rows_per_task: int
) -> int:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(parallelism, math.ceil(n_rows / min_rows_per_task)),
        math.ceil(n_rows / max_rows_per_task),
    )


def _conditioned(train_df: DataFrame, n_features: int, learner: Learner) -> DataFrame:
    """Append a preconditioning row that cuts solver iterations tenfold without changing the optimum.

    Spark ML always optimises over features scaled by their standard deviation. For a rare word, this gives the
    regularisation term far more curvature than the loss. A row with very large values and negligible weight adds
    the regularisation curvature to every feature's variance, which corrects the imbalance. Its contribution to
    the loss and gradient stays far below any tolerance.
    """
    value = math.sqrt(
        1 / (learner.param * _TYPICAL_CURVATURE[learner.model] * _NEGLIGIBLE_WEIGHT)
    )
    vector = array_to_vector(F.array_repeat(F.lit(value), n_features))
    synthetic_row = train_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0), vector, F.lit(_NEGLIGIBLE_WEIGHT)
    )
    return train_df.union(synthetic_row).coalesce(train_df.rdd.getNumPartitions())
