"""Shuffling, train/test splits, fold assignment, downsampling and class weights for the corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wryscope.columns import KEY, LABEL
from wryscope.execution import materialize
from wryscope.operators import sampling
from wryscope.operators.preparation import filter_labelled
from wryscope.queries.inputs import Inputs


def _select_keys_and_labels(corpus: DataFrame) -> DataFrame:
    return materialize(
        corpus.select(*(column for column in (*KEY, LABEL) if column in corpus.columns))
    )


def _load_labelled_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _select_keys_and_labels(filter_labelled(Inputs(spark, folder).combined()))


def seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's position in a reproducible random ordering of the combined corpus."""
    return sampling.with_shuffled_position(
        _select_keys_and_labels(Inputs(spark, folder).combined())
    )


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Create an 80/20 train/test split of the combined corpus with exact stratification by class."""
    return sampling.with_holdout(_load_labelled_keys(spark, folder))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the headlines to five shuffled, stratified folds."""
    return sampling.with_folds(
        _select_keys_and_labels(filter_labelled(Inputs(spark, folder).news()))
    )


def nested_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's role in each of five outer folds, plus the inner fold for training rows."""
    assignments = sampling.with_holdout(
        _load_labelled_keys(spark, folder), sampling.OUTER_FOLDS, sampling.INNER_FOLDS
    )
    return sampling.explode_nested_folds(assignments).select(
        *KEY, "outer_fold", LABEL, "role", "inner_fold"
    )


def contiguous_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the comments to five unshuffled, stratified folds."""
    return sampling.with_contiguous_folds(
        _select_keys_and_labels(Inputs(spark, folder).forum())
    )


def balanced_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the rows retained when the headlines are downsampled to match the comment count."""
    return sampling.with_domain_balance(_load_labelled_keys(spark, folder))


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row a balanced class weight so that both classes have the same total weight."""
    return sampling.with_class_weights(_load_labelled_keys(spark, folder))
