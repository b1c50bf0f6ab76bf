"""Batched training for sweeps: all folds, grid points and model families of a feature set share data passes.

A full nested sweep has 900 fits, which Spark ML runs as tens of thousands of small jobs; batching needs several
hundred. Logistic models match Spark ML's, but the SVM uses squared hinge loss and the random forests are smaller.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wryscope.models.features import FeatureSet
from wryscope.models.forest import SPLITS_PER_LEVEL, build_split_candidates, grow_forest
from wryscope.models.linear import fit_linear, log_loss, squared_hinge
from wryscope.models.passes import Block, Fit, Model, run_batched_fits, vector_columns
from wryscope.models.training import Learner, count_classes
from wryscope.operators.sampling import SEED

_LOSSES = {"LR": log_loss, "SVM": squared_hinge}


def train(
    df: DataFrame,
    features: FeatureSet,
    subsets: Sequence[Column],
    learners: Sequence[Learner],
    seed: int = SEED,
    splits_per_level: int = SPLITS_PER_LEVEL,
) -> list[list[Model]]:
    """Fit every learner on every subset of the labelled ``df``. Return models indexed by ``[subset][learner]``."""
    n_rows, class_counts = count_classes(df, subsets)
    get_split_candidates = cache(lambda: build_split_candidates(df, features, subsets))
    sample_splits = cache(
        lambda n_trees, depth: get_split_candidates()[0].draw(n_trees, depth, seed)
    )
    max_trees = max(
        (learner.param for learner in learners if learner.model == "RF"), default=0
    )

    def resolve_learner(learner: Learner) -> Learner:
        """Return the learner to train. Only the largest forest is trained, as smaller ones are prefixes of it."""
        return replace(learner, param=max_trees) if learner.model == "RF" else learner

    def create_fit(subset: int, learner: Learner) -> Fit:
        counts = class_counts[subset]
        class_weights = (
            counts.mean() / counts if learner.balanced else np.ones(len(counts))
        )
        if learner.model == "RF":
            sampled_splits = sample_splits(int(learner.param), learner.forest_depth)
            return grow_forest(
                get_split_candidates()[subset],
                sampled_splits,
                class_weights,
                seed,
                splits_per_level,
            )
        costs = learner.param * class_weights
        return fit_linear(
            _LOSSES[learner.model],
            costs,
            features.n_terms,
            learner.tolerance,
            learner.standardize,
        )

    fit_keys = list(
        product(range(len(subsets)), dict.fromkeys(map(resolve_learner, learners)))
    )
    # Forests that start together are at the same depth in every pass, so they share split candidate lookups.
    fit_keys.sort(key=lambda fit_key: fit_key[1].model != "RF")
    fits = [(subset, create_fit(subset, learner)) for subset, learner in fit_keys]
    examples = features.vectorize(df, in_bulk=True)
    fitted_models = dict(
        zip(
            fit_keys,
            run_batched_fits(examples, subsets, fits, n_rows, seed),
            strict=True,
        )
    )

    def get_model(subset: int, learner: Learner) -> Model:
        model = fitted_models[subset, resolve_learner(learner)]
        return model.first(int(learner.param)) if learner.model == "RF" else model

    return [
        [get_model(subset, learner) for learner in learners]
        for subset in range(len(subsets))
    ]


def predict(
    df: DataFrame,
    features: FeatureSet,
    subsets: Sequence[Column],
    models: Sequence[Sequence[Model]],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score each subset of ``df`` with its own models, without a shuffle.

    The result contains ``passthrough_cols``, the ``subset`` and ``learner`` indices, the ``score``
    and the ``predicted`` label.
    """
    mask_cols = [f"subset{index}" for index in range(len(subsets))]
    vectors = features.vectorize(df, in_bulk=True)
    examples = vectors.select(
        *passthrough_cols, *vector_columns(), *map(Column.alias, subsets, mask_cols)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subset, mask_col in enumerate(mask_cols):
                block = Block(batch.filter(batch[mask_col]))
                for learner_index, model in enumerate(
                    models[subset] if len(block) else ()
                ):
                    scores = model.scores(block)
                    yield pa.record_batch(
                        {
                            **{
                                column: block.batch[column]
                                for column in passthrough_cols
                            },
                            "subset": np.full(len(block), subset, dtype=np.int32),
                            "learner": np.full(
                                len(block), learner_index, dtype=np.int32
                            ),
                            "score": scores,
                            "predicted": (scores > model.threshold).astype(np.int32),
                        }
                    )

    passthrough_ddl = "".join(
        f"{name} {dtype}, " for name, dtype in examples.dtypes[: len(passthrough_cols)]
    )
    return examples.mapInArrow(
        score_batches,
        f"{passthrough_ddl}subset int, learner int, score double, predicted int",
    )
