"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wryscope.plans.labelling import store_headline_classifier
from wryscope.queries.inputs import Inputs, materialize_labelled, new_workspace
from wryscope.streaming import corpora, monitors


def stream_prepare_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the processed forum corpus from a stream of comments."""
    comments = Inputs(spark, folder).stream("forum_comments")
    return corpora.prepare_comment_stream(
        comments, new_workspace(spark, "forum-stream")
    ).catch_up()


def stream_prepare_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Build a deduplicated, processed news corpus from a stream of raw JSON lines."""
    lines = Inputs(spark, folder).stream("headline_lines")
    return corpora.prepare_headline_stream(
        lines, new_workspace(spark, "news-stream")
    ).catch_up()


def stream_classify_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a headline classifier, then apply it to a stream of comments."""
    inputs = Inputs(spark, folder)
    workspace = new_workspace(spark, "prediction-stream")
    store_headline_classifier(materialize_labelled(inputs.news()), workspace)
    return corpora.classify_comment_stream(
        inputs.stream("forum_comments"), workspace
    ).catch_up()


def stream_daily_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily row counts and class balance for both raw streams."""
    inputs = Inputs(spark, folder)
    workspace = new_workspace(spark, "balance-stream")
    job = monitors.watch_class_balance(
        inputs.stream("news_headlines"), inputs.stream("forum_comments"), workspace
    )
    return job.catch_up()


def stream_misleading_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily percentage of sarcastic comments that each scorer classifies as positive."""
    inputs = Inputs(spark, folder)
    workspace = new_workspace(spark, "sentiment-stream")
    job = monitors.watch_misleading_rate(
        inputs.stream("forum_comments"), inputs.table("sentiment_lexicon"), workspace
    )
    return job.catch_up()


def stream_eval_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts and F1 for each run from a stream of logged predictions."""
    predictions = Inputs(spark, folder).stream("run_predictions")
    return monitors.watch_run_metrics(
        predictions, new_workspace(spark, "metrics-stream")
    ).catch_up()
