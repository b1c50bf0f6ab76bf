"""Training and inference jobs: train and save a classifier once, then load it to label raw comments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wryscope.columns import ROW_ID
from wryscope.models.classifier import Classifier
from wryscope.models.experiments import (
    MAIN_FEATURES,
    PROBE_LEARNER,
    StudySettings,
    TrainingSet,
)
from wryscope.operators.preparation import align_comment_schema, filter_labelled
from wryscope.sources.files import MissingInputError
from wryscope.sources.store import Workspace

CLASSIFIER = "headline_classifier"


def store_headline_classifier(
    news: DataFrame, workspace: Workspace, settings: StudySettings = StudySettings()
) -> None:
    """Train on word and style features of the news corpus, and save the vocabulary, scaler and model together."""
    TrainingSet(filter_labelled(news), settings).classifier(
        MAIN_FEATURES, PROBE_LEARNER
    ).save(workspace.table(CLASSIFIER))


def label_comments(raw_comments: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the saved classifier's sarcasm ``probability`` and ``predicted`` label for batch or streaming input."""
    table = workspace.table(CLASSIFIER)
    if not table.exists():
        raise MissingInputError(
            f"There is no classifier at {table.location}. Run store_headline_classifier first."
        )
    scored = Classifier.load(table).classify(align_comment_schema(raw_comments), ROW_ID)
    return scored.withColumnRenamed("score", "probability")
