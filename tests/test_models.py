"""Test individual Spark ML models against exact reference solutions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    fit_reference_coefficients,
    build_feature_matrix,
    make_synthetic_corpus,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wryscope.models import training
from wryscope.models.classifier import Classifier, top_tokens_by_coefficient
from wryscope.models.features import FeatureSet, fit_feature_sets
from wryscope.models.training import Learner
from wryscope.operators.evaluation import area_under_roc
from wryscope.operators.scaling import StyleScaler
from wryscope.plans.labelling import label_comments, store_headline_classifier
from wryscope.sources.files import MissingInputError


@pytest.fixture(scope="module")
def corpus(spark):
    return make_synthetic_corpus(spark, "news", 500)


@pytest.fixture(scope="module")
def feature_sets(corpus):
    return fit_feature_sets(corpus)


@pytest.mark.parametrize(
    "learner",
    [Learner("LR", 1), Learner("LR", 100, balanced=True), Learner("LR", 0.01)],
)
def test_logistic_regression_converges_to_reference_coefficients(
    corpus, feature_sets, learner
):
    model = Classifier.fit(corpus, feature_sets["unigram_style"], learner).model
    rows = corpus.toPandas()
    expected = fit_reference_coefficients(
        build_feature_matrix("unigram_style", rows, rows),
        rows["is_sarcastic"].to_numpy(),
        learner,
    )
    assert np.append(model.coefficients.toArray(), model.intercept) == pytest.approx(
        expected, abs=1e-3
    )


def test_conditioning_row_reduces_iterations_without_changing_coefficients(
    corpus, feature_sets, monkeypatch
):
    conditioned = Classifier.fit(
        corpus, feature_sets["unigram_bigram"], Learner("LR", 1)
    ).model
    monkeypatch.setattr(training, "_conditioned", lambda examples, *_: examples)
    unconditioned = Classifier.fit(
        corpus, feature_sets["unigram_bigram"], Learner("LR", 1)
    ).model
    assert (
        2 * conditioned.summary.totalIterations < unconditioned.summary.totalIterations
    )
    assert conditioned.coefficients.toArray() == pytest.approx(
        unconditioned.coefficients.toArray(), abs=1e-3
    )


def test_standardization_during_fit_matches_prescaling(corpus, feature_sets):
    standardized = Classifier.fit(
        corpus,
        FeatureSet("style", None, StyleScaler()),
        Learner("LR", 0.1, standardize=True),
    )
    prescaled = Classifier.fit(corpus, feature_sets["style"], Learner("LR", 0.1))
    scores = [
        [row[1] for row in collect_sorted_tuples(classifier.predict(corpus, "row_id"))]
        for classifier in (standardized, prescaled)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-5)


@pytest.mark.parametrize("model", ["LR", "SVM", "RF"])
def test_training_error_names_missing_class(corpus, feature_sets, model):
    with pytest.raises(ValueError, match=r"label 1 \(Sarcastic\)"):
        Classifier.fit(
            corpus.where("is_sarcastic = 0"), feature_sets["style"], Learner(model, 1)
        )


def test_training_rejects_invalid_labels(corpus, feature_sets):
    with pytest.raises(ValueError, match="some have the label -1"):
        Classifier.fit(
            corpus.replace(0, -1, ["is_sarcastic"]),
            feature_sets["style"],
            Learner("LR", 1),
        )


def test_predicts_base_rate_for_texts_without_terms(corpus):
    no_terms_df = corpus.withColumn("cleaned_headline", F.lit("a b c"))
    features = fit_feature_sets(no_terms_df, ["bigram"])["bigram"]
    base_rate = corpus.where("is_sarcastic = 1").count() / 500
    for learner, tolerance in ((Learner("LR", 1), 1e-6), (Learner("RF", 100), 0.01)):
        scores = (
            Classifier.fit(no_terms_df, features, learner)
            .predict(no_terms_df)
            .select("score")
            .distinct()
        )
        assert collect_sorted_tuples(scores) == [
            (pytest.approx(base_rate, abs=tolerance),)
        ]


def test_injected_signal_tokens_rank_highest(spark, corpus, feature_sets):
    classifier = Classifier.fit(corpus, feature_sets["unigram"], Learner("LR", 1))
    tokens = top_tokens_by_coefficient(classifier.token_coefficients(spark), 2)
    assert collect_sorted_tuples(tokens, "side", "token") == [
        ("normal", "report"),
        ("normal", "senate"),
        ("sarcastic", "area"),
        ("sarcastic", "totally"),
    ]


def test_coefficient_ties_are_broken_by_token(spark):
    tokens = top_tokens_by_coefficient(
        make_df(spark, [("b", 1.0), ("a", 1.0)], "token string, coefficient double")
    )
    assert {
        (rank, token) for rank, token in collect_sorted_tuples(tokens, "rank", "token")
    } == {(1, "a"), (2, "b")}


def test_random_forest_builds_large_trees_with_holdout_auc_close_to_logistic_regression(
    spark,
):
    df = make_synthetic_corpus(spark, "news", 3_500)
    train_df = df.where("row_id < 1490")
    test_df = df.where("row_id >= 1490")
    features = fit_feature_sets(train_df, ["unigram_style"])["unigram_style"]
    forest, linear = (
        Classifier.fit(train_df, features, Learner(*args, True))
        for args in (("RF", 20), ("LR", 1))
    )
    aucs = [
        area_under_roc(classifier.predict(test_df, "is_sarcastic"), []).first()["auc"]
        for classifier in (forest, linear)
    ]
    assert aucs[0] > aucs[1] - 0.05 and forest.model.totalNumNodes > 20 * 300


@pytest.mark.parametrize(
    ("name", "learner"),
    [
        ("style", Learner("RF", 3, forest_depth=3)),
        ("bigram", Learner("SVM", 1)),
        ("unigram_style", Learner("LR", 1)),
    ],
)
def test_reloaded_classifier_matches_original_and_runs_in_jvm(
    corpus, feature_sets, workspace, name, learner
):
    classifier = Classifier.fit(corpus, feature_sets[name], learner)
    classifier.save(workspace.table("model"))
    predictions = Classifier.load(workspace.table("model")).predict(corpus, "row_id")
    assert collect_sorted_tuples(predictions) == collect_sorted_tuples(
        classifier.predict(corpus, "row_id")
    )
    assert not any(
        node in get_physical_plan(predictions)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_raw_comment_predictions_depend_only_on_text(spark, corpus, workspace):
    texts = [
        None,
        "too short",
        "Area man TOTALLY agrees!",
        "Area man TOTALLY agrees!",
        "The senate report, 2025",
    ]
    rows = [
        (i, "sarc" if i % 2 else None, None, text, None) for i, text in enumerate(texts)
    ]
    comments = make_df(spark, rows, "forum_comments")
    with pytest.raises(MissingInputError, match="Run store_headline_classifier first"):
        label_comments(comments, workspace)
    store_headline_classifier(corpus, workspace)
    results = [
        row[1:] for row in collect_sorted_tuples(label_comments(comments, workspace))
    ]
    assert [predicted for _, predicted in results] == [None, None, 1, 1, 0]
    assert results[0] == results[1] == (None, None) and results[2] == results[3]


@pytest.mark.parametrize("size", [0, 3, 100])
def test_bulk_vectorization_matches_row_wise(spark, size):
    # Synthetic cleaned texts with repeated terms, single-character tokens and bigrams that would span two texts.
    texts = ["aa bb aa bb aa", None, "bb", "", "aa é bb", "x", "éé 𝔞 𝔞𝔞 cc aa", "bb aa"]
    df = make_df(
        spark, list(enumerate(texts)), "row_id bigint, cleaned_headline string"
    )
    for features in fit_feature_sets(
        df, ["unigram", "bigram", "unigram_bigram"], size
    ).values():
        for input_df in (df.coalesce(1), df.where("row_id = 3")):
            bulk_df, row_wise_df = (
                features.vectorize(input_df.dropna(), in_bulk)
                for in_bulk in (True, False)
            )
            assert_same_rows(bulk_df.collect(), row_wise_df.collect())


def test_bulk_training_vectors_match_row_wise_without_json_round_trip(
    corpus, feature_sets
):
    for features in feature_sets.values():
        bulk_df, row_wise_df = features.vectors_in_bulk(
            corpus, "row_id"
        ), features.with_vector(corpus)
        actual, expected = (
            [row.features.toArray() for row in sorted(df.collect())]
            for df in (bulk_df, row_wise_df)
        )
        assert (
            np.allclose(actual, expected, rtol=1e-14, atol=0)
            and "json" not in get_physical_plan(bulk_df).lower()
        )
