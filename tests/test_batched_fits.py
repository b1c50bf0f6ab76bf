"""Check models from batched sweeps against exact optima, Spark ML and a reference tree traversal."""

import weakref
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    fit_reference_coefficients,
    build_feature_matrix,
    make_synthetic_corpus,
)
from tests.helpers import collect_sorted_tuples
from wryscope.models import linear as linear_fits
from wryscope.models import passes, training
from wryscope.models.batched import predict, train
from wryscope.models.classifier import Classifier
from wryscope.models.features import FeatureSet, fit_feature_sets
from wryscope.models.forest import SplitCandidates, build_split_candidates, grow_forest
from wryscope.operators.evaluation import area_under_roc
from wryscope.operators.scaling import StyleScaler

Learner = partial(training.Learner, tolerance=1e-12)


@pytest.fixture(scope="module")
def corpus(spark):
    return make_synthetic_corpus(spark, "news", 500)


@pytest.fixture(scope="module")
def feature_sets(corpus):
    return fit_feature_sets(corpus)


def coefficients(model):
    return np.concatenate([model.terms, model.dense[1:], model.dense[:1]])


def fit(df, features, learner):
    return train(df, features, [F.lit(True)], [learner])[0][0]


def score_rows(df, features, model):
    return predict(df, features, [F.lit(True)], [[model]], ["row_id", "is_sarcastic"])


def test_linear_models_converge_to_optimum_on_each_subset(corpus, feature_sets):
    learners = [
        Learner("LR", 1),
        Learner("LR", 100, balanced=True),
        Learner("LR", 0.01),
        Learner("SVM", 1),
    ]
    models_by_subset = train(
        corpus,
        feature_sets["unigram_style"],
        [F.lit(True), F.col("row_id") < 200],
        learners,
    )
    corpus_pdf = corpus.toPandas()
    x = build_feature_matrix("unigram_style", corpus_pdf, corpus_pdf)
    labels = corpus_pdf["is_sarcastic"].to_numpy()
    for subset, models in zip(
        [corpus_pdf.index, corpus_pdf.index[corpus_pdf["row_id"] < 200]],
        models_by_subset,
        strict=True,
    ):
        for learner, model in zip(learners, models, strict=True):
            assert coefficients(model) == pytest.approx(
                fit_reference_coefficients(x[subset], labels[subset], learner), abs=1e-3
            )


@pytest.mark.parametrize(
    "learner", [Learner("SVM", 0.1, tolerance=1e-7), Learner("RF", 60, forest_depth=8)]
)
def test_holdout_auc_matches_spark_ml(corpus, feature_sets, learner):
    features = feature_sets["unigram"]
    train_df = corpus.where("row_id < 300")
    test_df = corpus.where("row_id >= 300")
    spark_ml_auc_df = area_under_roc(
        Classifier.fit(train_df, features, learner).predict(test_df, "is_sarcastic"), []
    )
    batched_auc_df = area_under_roc(
        score_rows(test_df, features, fit(train_df, features, learner)), []
    )
    assert batched_auc_df.first()["auc"] == pytest.approx(
        spark_ml_auc_df.first()["auc"], abs=0.03
    )


def test_cache_eviction_between_passes_does_not_change_model(
    spark, corpus, feature_sets, monkeypatch
):
    baseline_model = fit(corpus, feature_sets["style"], Learner("LR", 1))
    run_pass = passes._sum_tallies
    monkeypatch.setattr(
        passes,
        "_sum_tallies",
        lambda *args: spark.catalog.clearCache() or run_pass(*args),
    )
    uncached_model = fit(corpus.repartition(7), feature_sets["style"], Learner("LR", 1))
    assert np.array_equal(coefficients(uncached_model), coefficients(baseline_model))


def test_tree_aggregation_across_many_tasks_produces_same_models(
    corpus, feature_sets, monkeypatch
):
    learners = [Learner("LR", 1), Learner("RF", 5, forest_depth=3)]
    ((linear, forest),) = train(corpus, feature_sets["style"], [F.lit(True)], learners)
    monkeypatch.setattr(passes, "MAX_ROWS_PER_TASK", 50)
    monkeypatch.setattr(passes, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(passes, "FAN_IN", 3)
    ((multistage_linear, multistage_forest),) = train(
        corpus.repartition(5), feature_sets["style"], [F.lit(True)], learners
    )
    assert coefficients(multistage_linear) == pytest.approx(
        coefficients(linear), abs=1e-5
    )
    assert np.array_equal(multistage_forest.shares, forest.shares)


def test_split_thresholds_are_computed_per_subset_and_include_rare_values(corpus):
    question_mark_count = (
        F.when(F.col("row_id") >= 300, 99)
        .when(F.col("row_id") % 100 == 0, 5)
        .otherwise(0)
    )
    df = corpus.withColumn("question_mark_count", question_mark_count)
    unscaled_features = FeatureSet("style", None, StyleScaler())
    low_id_splits, high_id_splits = build_split_candidates(
        df, unscaled_features, [F.col("row_id") < 300, F.col("row_id") >= 300]
    )
    assert (set(low_id_splits.cuts[-1]), set(high_id_splits.cuts[-1])) == ({0, 5}, {99})


def test_forest_scores_match_reference_traversal_and_achieve_high_holdout_auc(
    corpus, feature_sets
):
    features = feature_sets["unigram_style"]
    forest = fit(
        corpus.where("row_id < 300"), features, Learner("RF", 30, True, forest_depth=8)
    )
    trees = forest.trees
    corpus_pdf = corpus.toPandas().sort_values("row_id")
    x = build_feature_matrix("unigram_style", corpus_pdf, corpus_pdf).astype(np.float32)
    above_threshold = (x[:, features.n_terms :, None] > trees.questions.cuts).reshape(
        len(x), -1
    )

    def traverse_tree(split_outcomes, tree):
        leaf = 0
        for split, (parent, candidate) in enumerate(
            zip(trees.parents[tree], trees.asked[tree], strict=True)
        ):
            leaf = split + 1 if leaf == parent and split_outcomes[candidate] else leaf
        return forest.shares[tree, leaf]

    expected = [
        np.mean([traverse_tree(split_outcomes, tree) for tree in range(30)])
        for split_outcomes in np.hstack([x[:, :-6] > 0, above_threshold])
    ]
    predictions_df = score_rows(corpus, features, forest)
    assert [
        row[1] for row in collect_sorted_tuples(predictions_df, "row_id", "score")
    ] == pytest.approx(expected)
    assert (
        area_under_roc(predictions_df.where("row_id >= 300"), []).first()["auc"] > 0.8
    )


def test_smaller_forest_is_prefix_of_larger_forest(corpus, feature_sets):
    small_learner, large_learner = (
        Learner("RF", n_trees, forest_depth=3) for n_trees in (4, 9)
    )
    ((standalone_forest,),) = train(
        corpus, feature_sets["unigram_style"], [F.lit(True)], [small_learner]
    )
    ((prefix_forest, _),) = train(
        corpus,
        feature_sets["unigram_style"],
        [F.lit(True)],
        [small_learner, large_learner],
    )
    assert np.array_equal(standalone_forest.shares, prefix_forest.shares)


def test_trees_choose_lowest_impurity_split_on_bootstrap_sample():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=4_000)
    label_match_probs = np.array([0.6, 1.0, 0.8])
    term_indices = [
        np.flatnonzero((rng.random(3) < label_match_probs) == label) for label in labels
    ]
    columns = {
        "indices": term_indices,
        "measures": pa.array([[]] * len(labels), pa.list_(pa.float32())),
        "is_sarcastic": labels,
        "draw": rng.integers(-(2**63), 2**63, size=len(labels)),
    }
    block = passes.Block(pa.record_batch(columns))
    forest_fit = grow_forest(
        SplitCandidates(3, np.zeros((0, 1))),
        np.tile([0, 1, 2], (50, 1, 1)),
        np.ones(2),
        1,
        4,
    )
    sample_counts = next(forest_fit)(block).astype(float)
    assert (
        sample_counts.sum(axis=0) == pytest.approx(4_000, rel=0.07)
        and sample_counts.sum(axis=0).std() > 30
    )
    with pytest.raises(StopIteration) as exc_info:
        forest_fit.send(forest_fit.send(sample_counts)(block))
    assert np.array_equal(exc_info.value.value.scores(block), labels)


def test_limiting_concurrent_fits_produces_same_models(
    corpus, feature_sets, monkeypatch
):
    learners = [Learner("LR", cost) for cost in (0.1, 1, 10)]
    (baseline_models,) = train(corpus, feature_sets["style"], [F.lit(True)], learners)
    run_pass = passes._sum_tallies
    active_fit_counts = []
    monkeypatch.setattr(passes, "MAX_OPEN_FITS", 2)
    monkeypatch.setattr(
        passes,
        "_sum_tallies",
        lambda *args: active_fit_counts.append(len(args[-1][0])) or run_pass(*args),
    )
    (throttled_models,) = train(corpus, feature_sets["style"], [F.lit(True)], learners)
    assert max(active_fit_counts) == 2
    assert np.array_equal(
        list(map(coefficients, throttled_models)),
        list(map(coefficients, baseline_models)),
    )


def test_partial_sums_are_aggregated_before_collect(corpus, feature_sets, monkeypatch):
    blocks_df = passes._pack_blocks(
        feature_sets["style"].vectorize(corpus), [F.lit(True)], 8, 1
    )
    to_arrow = type(blocks_df).toArrow
    collected_tables = []
    monkeypatch.setattr(
        type(blocks_df),
        "toArrow",
        lambda df: collected_tables.append(to_arrow(df)) or collected_tables[-1],
    )
    assert passes._sum_tallies(blocks_df, 8, {0: {0: len}}) == {0: 500}
    assert [len(table) for table in collected_tables] == [1]


def test_forests_on_shared_block_match_forests_on_filtered_blocks(corpus, feature_sets):
    features = feature_sets["unigram_style"]
    columns = (
        "is_sarcastic",
        *passes.vector_columns(),
        F.xxhash64("row_id").alias("draw"),
    )
    (batch,) = (
        features.vectorize(corpus)
        .select(*columns)
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    shared_block = passes.Block(batch)
    folds = np.arange(500) % 3

    def fit_leaf_probabilities(candidates, block):
        forest_fit = grow_forest(
            candidates, candidates.draw(10, 6, 1), np.ones(2), 1, 4
        )
        total = None
        with pytest.raises(StopIteration) as exc_info:
            while True:
                total = forest_fit.send(total)(block).astype(float)
        return exc_info.value.value.shares

    for fold, candidates in enumerate(
        build_split_candidates(
            corpus, features, [F.col("row_id") % 3 != n for n in range(3)]
        )
    ):
        expected = fit_leaf_probabilities(
            candidates, passes.Block(batch.filter(folds != fold))
        )
        assert np.array_equal(
            fit_leaf_probabilities(
                candidates, passes.Subset(shared_block, folds != fold)
            ),
            expected,
        )


@pytest.mark.parametrize("name", ["style", "bigram", "unigram_style"])
def test_stacked_gradients_match_individual_gradients(
    corpus, feature_sets, name, monkeypatch
):
    features = feature_sets[name]
    rng = np.random.default_rng(0)
    subsets = [F.lit(True), F.when(F.col("row_id") % 3 != 0, F.col("row_id") < 300)]
    packed_rows = passes._pack_blocks(
        features.vectorize(corpus), subsets, 2, 1
    ).collect()
    blocks = [
        passes.Block(pa.ipc.open_stream(row.block).read_next_batch())
        for row in packed_rows
    ]

    def make_aggregator(loss):
        terms = rng.normal(size=features.n_terms)
        dense = rng.normal(size=features.n_measures + 1)
        return linear_fits._GradientAndLoss(
            linear_fits.LinearModel(terms, dense), loss, rng.random(2)
        )

    losses = [linear_fits.log_loss, linear_fits.squared_hinge] * 6
    aggregators_by_subset = {
        subset: dict(enumerate(map(make_aggregator, losses), start=12 * subset))
        for subset in (0, 1)
    }
    stacked_sums = passes._aggregate_blocks(blocks, aggregators_by_subset)
    monkeypatch.setattr(passes, "MIN_STACKED", 25)
    individual_sums = passes._aggregate_blocks(blocks, aggregators_by_subset)
    assert all(
        stacked_sums[fit_id] == pytest.approx(individual_sums[fit_id], rel=1e-9)
        for fit_id in range(24)
    )


def test_active_fits_release_references_to_consumed_sums():
    vectors = {
        "indices": [[0], [1]],
        "weights": [[1.0], [1.0]],
        "measures": [[1.0], [2.0]],
    }
    block = passes.Block(
        pa.record_batch({**vectors, "is_sarcastic": [0, 1], "draw": [3, 4]})
    )
    forest_fit = grow_forest(
        SplitCandidates(2, np.ones((1, 1))),
        np.zeros((5, 3, 1), dtype=np.int32),
        np.ones(2),
        1,
        4,
    )
    for active_fit, n_passes in (
        (linear_fits.fit_linear(linear_fits.log_loss, np.ones(2), 2, 1e-7), 1),
        (forest_fit, 2),
    ):
        aggregator = next(active_fit)
        for _ in range(n_passes):
            total = aggregator(block).astype(float)
            aggregator = active_fit.send(total)
            total_ref = weakref.ref(total)
        del total
        assert total_ref() is None


def test_task_count_bounds_task_size_and_uses_multiple_of_parallelism_for_large_inputs():
    assert [
        passes._task_count(n_rows, 12)
        for n_rows in (500, 900_000, 9_000_000, 50_000_000)
    ] == [2, 12, 24, 108]
