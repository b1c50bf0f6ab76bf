"""Training, tuning and comparing classifiers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.columns import CLEANED, FORUM, KEY, LABEL, NEWS, TEXT
from wryscope.execution import materialize, stored
from wryscope.models import experiments
from wryscope.models.experiments import (
    MAIN_FEATURES,
    MAIN_LEARNER,
    PROBE_LEARNER,
    Holdout,
    StudySettings,
    TrainingSet,
)
from wryscope.models.selection import outer_fold_results
from wryscope.operators import evaluation, misreading
from wryscope.operators.preparation import filter_labelled
from wryscope.operators.sampling import INNER_FOLDS, with_folds
from wryscope.operators.sentiment import score_sentiment
from wryscope.plans import labelling, workflows
from wryscope.plans.combined_study import CombinedStudy
from wryscope.plans.news_study import TRANSFER_SCHEMA, NewsStudy
from wryscope.queries.inputs import Inputs, materialize_labelled, new_workspace
from wryscope.sources.files import MissingInputError

log = logging.getLogger(__name__)

NO_CV_SETTINGS = StudySettings(folds=0)


def _load_headlines(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_labelled(Inputs(spark, folder).news())


def _load_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_labelled(Inputs(spark, folder).combined())


def _news_study(spark: SparkSession, folder: str) -> NewsStudy:
    return NewsStudy(_load_headlines(spark, folder), new_workspace(spark, "news-study"))


def _combined_study(spark: SparkSession, folder: str) -> CombinedStudy:
    return CombinedStudy(
        _load_corpus(spark, folder), new_workspace(spark, "combined-study")
    )


def _predictions(spark: SparkSession, folder: str, model: str, score: str) -> DataFrame:
    holdout = Holdout(_load_corpus(spark, folder), NO_CV_SETTINGS)
    return holdout.predict_all(holdout.settings.learner(model)).withColumnRenamed(
        "score", score
    )


def logistic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's sarcasm probability using logistic regression on word and style features."""
    return _predictions(spark, folder, "LR", "probability")


def svm_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's margin from a linear SVM trained on word and style features."""
    return _predictions(spark, folder, "SVM", "margin")


def forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's vote share from a random forest trained on word and style features."""
    return _predictions(spark, folder, "RF", "probability")


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word and style contributions and the top word for each of the main classifier's predictions."""
    holdout = Holdout(_load_corpus(spark, folder), NO_CV_SETTINGS)
    passthrough_columns = [*KEY, LABEL, "split"]
    contributions = holdout.classifier(MAIN_FEATURES, MAIN_LEARNER).explain(
        holdout.all_rows, *passthrough_columns
    )
    probability = 1 / (
        1 + F.exp(-(F.col("intercept") + F.col("word_part") + F.col("style_part")))
    )
    return contributions.select(
        *passthrough_columns,
        probability.alias("probability"),
        *contributions.columns[len(passthrough_columns) :],
    )


def screen_false_praise(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many positive-scoring test texts, sarcastic and sincere, a predicted-sarcasm filter removes."""
    inputs = Inputs(spark, folder)
    keep = [*KEY, LABEL]
    holdout = Holdout(stored(filter_labelled(inputs.combined())), NO_CV_SETTINGS)
    predictions = holdout.classifier(MAIN_FEATURES, MAIN_LEARNER).predict(
        holdout.test_rows, *keep, TEXT
    )
    scores = score_sentiment(
        predictions, inputs.table("sentiment_lexicon"), [*keep, "predicted"]
    )
    return misreading.sarcasm_filter_impact(scores)


def classify_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Save a classifier trained on headlines, then load it and classify every raw comment."""
    workspace = new_workspace(spark, "classifier")
    labelling.store_headline_classifier(_load_headlines(spark, folder), workspace)
    return labelling.label_comments(
        Inputs(spark, folder).texts("forum_comments"), workspace
    )


def style_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficients of a logistic regression trained only on headline style features."""
    training_set = TrainingSet(
        materialize_labelled(Inputs(spark, folder).news().drop(CLEANED))
    )
    return training_set.classifier("style", PROBE_LEARNER).style_coefficients(spark)


def token_coefficients_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each token's coefficient between models trained on headlines and on comments."""
    inputs = Inputs(spark, folder)
    corpora = {
        NEWS: materialize_labelled(inputs.news()),
        FORUM: materialize_labelled(inputs.forum()),
    }
    return experiments.compare_token_coefficients(corpora)


def logistic_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the main classifier's C by three-fold cross-validation, then refit and evaluate on the test set."""
    holdout = Holdout(
        _load_corpus(spark, folder), StudySettings(folds=INNER_FOLDS, inner_folds=0)
    )
    return experiments.grid_search(holdout, "LR").select(
        F.col("param").alias("c"),
        "n",
        F.col("f1").alias("mean_f1"),
        "f1_std",
        "chosen",
        "test_f1",
    )


def logistic_nested_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Run nested cross-validation on the main classifier and return the selected C and its F1 per outer fold."""
    fold_results = outer_fold_results(
        materialize(Holdout(_load_corpus(spark, folder)).nested_counts("LR"))
    )
    return fold_results.select(
        F.col("fold").alias("outer_fold"),
        "n",
        F.col("param").alias("best_c"),
        "inner_f1",
        "f1",
    )


def out_of_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each headline's sarcasm probability using a model and vocabulary fitted only on the other folds."""
    predictions = experiments.predict_out_of_fold(
        with_folds(_load_headlines(spark, folder)), "unigram_bigram"
    )
    return predictions.withColumnRenamed("score", "probability")


def vocabulary_fit_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cross-validated headline metrics for vocabularies fitted with and without the held-out folds."""
    return experiments.compare_fit_scopes(
        with_folds(_load_headlines(spark, folder)), "unigram_bigram"
    )


def news_baseline_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate five feature sets and three untuned model families on the headlines."""
    return _news_study(spark, folder).baseline


def leakage_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return a headline classifier's 20 most predictive tokens for each class."""
    return _news_study(spark, folder).leakage_tokens()


def cross_domain_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the F1 drop per feature set when a model trained on headlines is evaluated on comments."""
    try:
        comments = materialize_labelled(Inputs(spark, folder).forum())
    except MissingInputError as error:
        log.warning(
            "%s There is nothing to transfer to, so no model is trained.", error
        )
        return spark.createDataFrame([], TRANSFER_SCHEMA)
    return _news_study(spark, folder).transfer_to(comments)


def transfer_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall and F1 on the comments for each feature set's headline model."""
    comments = materialize_labelled(Inputs(spark, folder).forum())
    counts = experiments.transfer_confusion_counts(
        TrainingSet(_load_headlines(spark, folder)), comments
    )
    return evaluation.class_report(counts, ["feature_set"])


def combined_nested_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Run nested cross-validation for five feature sets and three model families on the combined corpus."""
    return _combined_study(spark, folder).nested_sweep


def best_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics for the best model from the nested sweep."""
    return _combined_study(spark, folder).best_model_report()


def holdout_domain_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main classifier's holdout metrics for headlines, comments and both combined."""
    return _combined_study(spark, folder).domain_results()


def holdout_roc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the main classifier's full ROC curve on the holdout set."""
    return evaluation.roc_points(
        Holdout(_load_corpus(spark, folder), NO_CV_SETTINGS).test(MAIN_LEARNER), []
    )


def balanced_domain_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether training on equal numbers of headlines and comments evens out performance across sources."""
    return _combined_study(spark, folder).balance_experiment()


def run_modeling_study(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed corpora, run every experiment on them and summarise the results."""
    inputs = Inputs(spark, folder)
    workspace = inputs.workspace_with(inputs.available_corpora(), "modeling-study")
    return workflows.run_modeling_study(workspace, workspace)


def run_full_study(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corpora from the raw inputs, run all reports and experiments, and summarise the results."""
    inputs = Inputs(spark, folder)
    return workflows.run_full_study(
        inputs.texts("headline_lines"),
        inputs.texts("comment_files"),
        inputs.table("sentiment_lexicon"),
        inputs.table("stop_words"),
        new_workspace(spark, "full-study"),
    )
