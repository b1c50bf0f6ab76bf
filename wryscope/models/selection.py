"""Cross-validation, grid search and nested cross-validation.

``cross_validate`` fits all the models and returns confusion counts. Model selection is
then a plain aggregation over those counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import LABEL
from wryscope.execution import run_concurrently
from wryscope.functions.metrics import CONFUSION_MATRIX_CELLS
from wryscope.models import batched
from wryscope.models.features import FeatureSet
from wryscope.models.training import (
    Learner,
    count_classes,
    fit_model,
    materialize_vectors,
    with_predictions,
)
from wryscope.operators.evaluation import (
    confusion_counts,
    summarize_folds,
    with_metrics,
)

EXPERIMENT = ("feature_set", "model")

_FIT_FIELDS = {
    "feature_set": pa.string(),
    "model": pa.string(),
    "param": pa.float64(),
    "fold": pa.int32(),
    "inner_fold": pa.int32(),
}

# (outer fold, inner fold), where the inner fold is None for the outer split itself.
_FoldKey = tuple[int, int | None]


def cross_validate(
    rows: DataFrame,
    features: FeatureSet,
    learners: Sequence[Learner],
    folds: Sequence[int],
    inner_folds: int,
    seed: int,
) -> DataFrame:
    """Return confusion counts for every learner on each of ``folds``, training on the remaining folds of ``rows``.

    With ``inner_folds``, each training split is itself cross-validated, and only the best candidate per model
    family is refitted on it; ``inner_fold`` is null in the outer fold counts. Fits run concurrently.
    """
    held_out = _validation_masks(folds, inner_folds)
    n_rows, class_counts = count_classes(rows, [~mask for mask in held_out.values()])
    vectors = materialize_vectors(
        rows, features, n_rows, F.array(*held_out.values()).alias("held_out")
    )

    def evaluate_fold(part: _FoldKey, learner: Learner) -> tuple | None:
        split_index = list(held_out).index(part)
        is_held_out = F.col("held_out")[split_index]
        model = fit_model(
            vectors.filter(~is_held_out),
            features.vector_size,
            class_counts[split_index],
            learner,
            seed,
        )
        counts = (
            confusion_counts(with_predictions(vectors.filter(is_held_out), model), [])
            .select(*CONFUSION_MATRIX_CELLS)
            .first()
        )
        return (*_fit_key(features, part, learner), *counts) if any(counts) else None

    def evaluate_fits(fits: Iterable[tuple[_FoldKey, Learner]]) -> DataFrame:
        records = filter(
            None, run_concurrently(partial(evaluate_fold, *fit) for fit in fits)
        )
        return _create_dataframe(
            rows,
            list(records),
            _FIT_FIELDS | dict.fromkeys(CONFUSION_MATRIX_CELLS, pa.int64()),
        )

    if not inner_folds:
        return evaluate_fits(product(held_out, learners))
    inner_df = evaluate_fits(
        (part, learner)
        for part, learner in product(held_out, learners)
        if part[1] is not None
    )
    candidates = {(learner.model, learner.param): learner for learner in learners}
    best_params = _select_inner_cv_params(inner_df).collect()
    return inner_df.union(
        evaluate_fits(
            ((row["fold"], None), candidates[row["model"], row["param"]])
            for row in best_params
        )
    )


def cross_validate_batched(
    rows: DataFrame,
    features: FeatureSet,
    learners: Sequence[Learner],
    folds: Sequence[int],
    inner_folds: int,
    seed: int,
    splits_per_level: int,
) -> DataFrame:
    """Like ``cross_validate``, but using shared passes. Every candidate is also fitted on the outer training splits."""
    held_out = _validation_masks(folds, inner_folds)
    models = batched.train(
        rows,
        features,
        [~mask for mask in held_out.values()],
        learners,
        seed,
        splits_per_level,
    )
    predictions = batched.predict(
        rows, features, list(held_out.values()), models, [LABEL]
    )
    fits = product(enumerate(held_out), enumerate(learners))
    records = [
        (subset, learner_id, *_fit_key(features, part, learner))
        for (subset, part), (learner_id, learner) in fits
    ]
    join_keys = ["subset", "learner"]
    fit_metadata_df = _create_dataframe(
        rows, records, dict.fromkeys(join_keys, pa.int32()) | _FIT_FIELDS
    )
    return fit_metadata_df.join(
        confusion_counts(predictions, join_keys), join_keys
    ).drop(*join_keys)


def _validation_masks(folds: Iterable[int], inner_folds: int) -> dict[_FoldKey, Column]:
    """Build a validation mask per split. It is null for rows an inner split must neither train nor validate on."""
    return {
        (fold, inner): (
            F.col("fold") == fold
            if inner is None
            else F.col("inner_folds")[fold] == inner
        )
        for fold, inner in product(folds, (None, *range(inner_folds)))
    }


def _fit_key(features: FeatureSet, part: _FoldKey, learner: Learner) -> tuple:
    return features.name, learner.model, learner.param, *part


def _create_dataframe(
    df: DataFrame, records: Sequence[tuple], fields: dict[str, pa.DataType]
) -> DataFrame:
    return df.sparkSession.createDataFrame(
        pa.table(list(zip(*records, strict=True)), schema=pa.schema(fields))
    )


def rank_candidates(
    fold_counts: DataFrame, group_cols: Sequence[str] = EXPERIMENT
) -> DataFrame:
    """Summarise each ``param`` across folds and flag the best by F1 as ``chosen``. Ties go to the smallest value."""
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("f1"), "param")
    return summarize_folds(fold_counts, [*group_cols, "param"]).withColumn(
        "chosen", F.row_number().over(rank_window) == 1
    )


def outer_fold_results(nested_counts: DataFrame) -> DataFrame:
    """Return each outer fold's metrics, with the ``param`` selected by inner cross-validation and its ``inner_f1``."""
    outer_df = nested_counts.filter(F.col("inner_fold").isNull())
    return with_metrics(
        outer_df.join(
            _select_inner_cv_params(nested_counts), [*EXPERIMENT, "fold", "param"]
        )
    )


def _select_inner_cv_params(nested_counts: DataFrame) -> DataFrame:
    ranked_df = rank_candidates(
        nested_counts.filter(F.col("inner_fold").isNotNull()), [*EXPERIMENT, "fold"]
    )
    return ranked_df.filter("chosen").select(
        *EXPERIMENT, "fold", "param", F.col("f1").alias("inner_f1")
    )


def summarize_nested(nested_counts: DataFrame) -> DataFrame:
    """Return each experiment's outer-fold F1 mean and standard deviation, and the first fold's selected ``param``."""
    outer_df = outer_fold_results(nested_counts)
    first_fold_param = (
        F.first("param")
        .over(Window.partitionBy(*EXPERIMENT).orderBy("fold"))
        .alias("best_param")
    )
    summary_df = summarize_folds(
        outer_df.select(*EXPERIMENT, first_fold_param, *CONFUSION_MATRIX_CELLS),
        [*EXPERIMENT, "best_param"],
    )
    renamed_df = summary_df.withColumnsRenamed({"f1": "cv_f1", "f1_std": "cv_f1_std"})
    return renamed_df.select(*EXPERIMENT, "n", "cv_f1", "cv_f1_std", "best_param")
