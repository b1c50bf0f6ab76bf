"""Test end-to-end experiments on a small synthetic corpus against brute-force reference implementations."""

import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    compute_reference_f1,
    compute_reference_margins,
    build_feature_matrix,
    make_synthetic_corpus,
)
from tests.helpers import get_physical_plan, collect_sorted_tuples
from wryscope.execution import materialize
from wryscope.models import experiments, selection
from wryscope.models.experiments import (
    MAIN_LEARNER,
    PROBE_LEARNER,
    Holdout,
    StudySettings,
)
from wryscope.models.training import Learner
from wryscope.operators.preparation import union_with_tag
from wryscope.operators.sampling import with_domain_balance, with_folds
from wryscope.sources.store import Workspace

SETTINGS = StudySettings(
    feature_sets=("style", "unigram_style", "bigram"),
    defaults={"LR": 1.0, "SVM": 1.0, "RF": 20},
    grids={"LR": (0.01, 1.0, 10.0), "SVM": (0.01, 1.0), "RF": (10, 20)},
    forest_depth=6,
)
# Depth-6 trees use few of the bigram features, and style features are weak predictors of the label.
RANDOM_FOREST_MIN_SCORES = {"style": 0.3, "unigram_style": 0.7, "bigram": 0.05}


@pytest.fixture(scope="module")
def news(spark):
    return make_synthetic_corpus(spark, "news", 600)


@pytest.fixture(scope="module")
def forum(spark):
    return make_synthetic_corpus(spark, "gen", 250)


@pytest.fixture(scope="module")
def both(news, forum):
    return materialize(union_with_tag({"news": news, "gen": forum}))


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("studies")))


class LocalSplit:
    """A holdout split collected into NumPy arrays on the driver."""

    def __init__(self, corpus_df, feature_set="unigram_style", settings=SETTINGS):
        self.rows = Holdout(corpus_df, settings).all_rows.toPandas()
        self.train = (self.rows["split"] == "train").to_numpy()
        self.labels, self.folds = (
            self.rows["is_sarcastic"].to_numpy(),
            self.rows["fold"].to_numpy(),
        )
        self.x = build_feature_matrix(feature_set, self.rows[self.train], self.rows)

    def fold_f1(self, folds, fold, learner):
        return compute_reference_f1(
            self.x,
            self.labels,
            ~np.isnan(folds) & (folds != fold),
            folds == fold,
            learner,
        )

    def test_f1(self, learner, source=None):
        test_mask = ~self.train & (
            (self.rows["source"] == source).to_numpy() if source else True
        )
        return compute_reference_f1(self.x, self.labels, self.train, test_mask, learner)

    def nested(self, model):
        """Run nested cross-validation, yielding the best hyperparameter and its F1 for each outer fold."""
        for outer_fold in range(5):
            inner_folds = np.array(
                [folds[outer_fold] for folds in self.rows["inner_folds"]], dtype=float
            )
            best = max(
                SETTINGS.candidates(model),
                key=lambda learner: sum(
                    self.fold_f1(inner_folds, fold, learner) for fold in range(3)
                ),
            )
            yield best.param, self.fold_f1(self.folds, outer_fold, best)


def test_grid_search(both):
    settings = StudySettings(grids=SETTINGS.grids, folds=3, inner_folds=0)
    split = LocalSplit(both, settings=settings)
    candidates = settings.candidates("LR")
    mean_f1 = {
        learner: np.mean(
            [split.fold_f1(split.folds, fold, learner) for fold in range(3)]
        )
        for learner in candidates
    }
    best = max(mean_f1, key=mean_f1.get)
    results = (
        experiments.grid_search(Holdout(both, settings), "LR")
        .orderBy("param")
        .collect()
    )
    assert [row.f1 for row in results] == pytest.approx(
        list(mean_f1.values()), abs=0.003
    )
    test_results = [
        (row.param, row.chosen, row.test_f1)
        for row in results
        if row.chosen or row.test_f1
    ]
    assert test_results == [(best.param, True, pytest.approx(split.test_f1(best)))]


def test_out_of_fold_predictions_have_no_data_leakage(news):
    folds_df = with_folds(news)
    pdf = folds_df.toPandas().merge(
        experiments.predict_out_of_fold(folds_df, "unigram").toPandas(), validate="1:1"
    )
    assert len(pdf) == 600
    for fold in range(5):
        train_mask = (pdf["fold"] != fold).to_numpy()
        x = build_feature_matrix("unigram", pdf[train_mask], pdf)
        margins = compute_reference_margins(
            x, pdf["is_sarcastic"].to_numpy(), train_mask, PROBE_LEARNER
        )[~train_mask]
        assert list(pdf["score"][~train_mask]) == pytest.approx(
            1 / (1 + np.exp(-margins)), abs=1e-5
        )


def test_features_can_be_fitted_within_each_fold(news):
    folds_df = with_folds(news)
    pdf = folds_df.toPandas()
    results = experiments.compare_fit_scopes(folds_df, "bigram").collect()
    labels = pdf["is_sarcastic"].to_numpy()
    folds = pdf["fold"].to_numpy()
    assert len({result.f1 for result in results}) == 2
    for result in results:
        scores = []
        for fold in range(5):
            x = build_feature_matrix(
                "bigram",
                pdf if result.fitted_on == "all_rows" else pdf[folds != fold],
                pdf,
            )
            scores.append(
                compute_reference_f1(
                    x, labels, folds != fold, folds == fold, PROBE_LEARNER
                )
            )
        assert (result.n, result.f1) == (600, pytest.approx(np.mean(scores), abs=0.003))


def test_coefficients_distinguish_shared_and_domain_specific_tokens(news, forum):
    coef_pdf = (
        experiments.compare_token_coefficients({"news": news, "gen": forum})
        .toPandas()
        .set_index("token")
    )
    assert (coef_pdf.loc["totally"] > 1).all() and (coef_pdf.loc["senate"] < -1).all()
    assert list(coef_pdf.loc["area"].isna()) == [False, True] and list(
        coef_pdf.loc["yeah"].isna()
    ) == [True, False]


def test_logistic_regression_grid_search_uses_batched_fitting(both, monkeypatch):
    monkeypatch.setattr(
        selection,
        "fit_model",
        lambda *_: pytest.fail("A candidate scanned the rows on its own."),
    )
    holdout = Holdout(both, replace(SETTINGS, folds=3, inner_folds=0))
    assert collect_sorted_tuples(
        experiments.grid_search(holdout, "LR", "style"), "param", "n"
    ) == [(0.01, 680), (1, 680), (10, 680)]


def track_calling_threads(monkeypatch, target, name):
    """Patch a function and return a set that accumulates the IDs of the threads that call it."""
    thread_ids = set()
    original_fn = getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: thread_ids.add(threading.get_ident())
        or original_fn(*args, **kwargs),
    )
    return thread_ids


def test_out_of_fold_scoring_avoids_vector_parsing(news):
    predictions_df = experiments.predict_out_of_fold(
        with_folds(news, 2), "unigram", settings=replace(SETTINGS, folds=2)
    )
    assert (
        "json" not in get_physical_plan(predictions_df).lower()
        and predictions_df.count() == 600
    )


def test_per_fold_featurization_is_limited_to_two_threads(news, monkeypatch):
    thread_ids = track_calling_threads(monkeypatch, selection, "cross_validate_batched")
    training_set = experiments.TrainingSet(
        with_folds(news, 3), replace(SETTINGS, folds=3, features_per_fold=True)
    )
    assert (
        training_set.cross_validate("style", [PROBE_LEARNER]).count() == 3
        and len(thread_ids) == 2
    )


def test_transfer_trains_on_two_threads_and_avoids_vector_parsing(
    news, forum, monkeypatch
):
    thread_ids = track_calling_threads(
        monkeypatch, experiments.TrainingSet, "classifier"
    )
    counts_df = experiments.transfer_confusion_counts(
        experiments.TrainingSet(news, SETTINGS), forum
    )
    assert (
        "json" not in get_physical_plan(counts_df).lower()
        and counts_df.count() == 3
        and len(thread_ids) == 2
    )


def test_predict_all_matches_classifier_scores_without_vector_parsing(both):
    holdout = Holdout(both, replace(SETTINGS, folds=0))
    bulk_df = holdout.predict_all(MAIN_LEARNER)
    reference_df = holdout.classifier("unigram_style", MAIN_LEARNER).predict(
        holdout.all_rows, "source", "row_id"
    )
    actual, expected = (
        [row[2] for row in collect_sorted_tuples(df, "source", "row_id", "score")]
        for df in (bulk_df, reference_df)
    )
    assert (
        actual == pytest.approx(expected, abs=1e-12)
        and "json" not in get_physical_plan(bulk_df).lower()
    )
