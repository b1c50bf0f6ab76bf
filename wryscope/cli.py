"""Command-line interface: ``python -m wryscope``, or ``spark-submit wryscope/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wryscope.columns import NEWS
from wryscope.execution import repartition_small_scan
from wryscope.models.experiments import StudySettings
from wryscope.models.features import FEATURE_SETS
from wryscope.plans import ingest, labelling, workflows
from wryscope.plans.archive import ORIGIN, INITIAL_ORIGIN, NewsArchive
from wryscope.plans.corpora import export_corpora, read_corpus
from wryscope.queries import (
    corpora,
    exploration,
    features,
    modeling,
    run_log,
    sentiment,
    splits,
    streams,
)
from wryscope.queries.inputs import Inputs
from wryscope.session import build_session
from wryscope.sources.delimited import read_comment_files
from wryscope.sources.files import MissingInputError
from wryscope.sources.json_lines import read_headline_json, read_headline_lines
from wryscope.sources.store import Workspace
from wryscope.sources.tables import load_english_stop_words, read_parquet
from wryscope.streaming.corpora import (
    classify_comment_stream,
    prepare_comment_stream,
    prepare_headline_stream,
)
from wryscope.streaming.monitors import (
    watch_class_balance,
    watch_misleading_rate,
    watch_run_metrics,
)

MAX_DISPLAY_ROWS = 50

# Job name -> (job builder, streaming input tables, static input tables).
STREAM_JOBS = {
    "headlines": (prepare_headline_stream, ["headline_lines"], []),
    "comments": (prepare_comment_stream, ["forum_comments"], []),
    "predictions": (classify_comment_stream, ["forum_comments"], []),
    "class-balance": (watch_class_balance, ["news_headlines", "forum_comments"], []),
    "misleading-rate": (
        watch_misleading_rate,
        ["forum_comments"],
        ["sentiment_lexicon"],
    ),
    "run-metrics": (watch_run_metrics, ["run_predictions"], []),
}


def get_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in analysis functions, keyed by name."""
    return {
        name: function
        for module in (
            corpora,
            exploration,
            sentiment,
            splits,
            features,
            modeling,
            run_log,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result = get_analyses()[options.name](spark, options.tables)
    return (
        Workspace(spark, options.workspace).table(options.name).replace(result)
        if options.workspace
        else result
    )


def _load_word_lists(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    lexicon = read_parquet(spark, options.lexicon, "sentiment_lexicon")
    if options.stop_words:
        return lexicon, read_parquet(spark, options.stop_words, "stop_words")
    return lexicon, load_english_stop_words(spark)


def _build_study_settings(options: argparse.Namespace) -> StudySettings:
    return StudySettings(
        feature_sets=tuple(options.feature_sets),
        models=tuple(options.models),
        features_per_fold=options.features_per_fold,
        batched_sweeps=not options.unbatched,
        seed=options.seed,
    )


def _stages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.workspace)
    if options.parquet:
        headlines = read_parquet(spark, options.headlines, "news_headlines")
        comments = repartition_small_scan(
            read_parquet(spark, options.comments, "forum_comments")
        )
    else:
        headlines = read_headline_json(spark, options.headlines)
        comments = workflows.ingested_comments(
            read_comment_files(spark, options.comments), workspace
        )
    return workflows.run_corpus_stages(
        headlines, comments, *_load_word_lists(spark, options), workspace
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Workspace(spark, options.corpora or options.workspace)
    target = Workspace(spark, options.workspace)
    return workflows.run_modeling_study(source, target, _build_study_settings(options))


def _everything(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return workflows.run_full_study(
        read_headline_lines(spark, options.headlines),
        read_comment_files(spark, options.comments),
        *_load_word_lists(spark, options),
        Workspace(spark, options.workspace),
        _build_study_settings(options),
    )


def _deliver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.workspace)
    archive = NewsArchive(workspace)
    staging = Workspace(spark, f"{options.workspace}/deliveries/{options.name}")
    archive.start(read_corpus(workspace, NEWS))
    archive.refresh_vocabulary(INITIAL_ORIGIN)
    ingest.ingest_headline_lines(read_headline_lines(spark, options.headlines), staging)
    merged = archive.merge(staging.table(ingest.RAW_HEADLINES).read(), options.name)
    archive.refresh_vocabulary(options.name)
    return merged.groupBy(ORIGIN).count()


def _label(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.workspace)
    if options.retrain or not workspace.table(labelling.CLASSIFIER).exists():
        labelling.store_headline_classifier(read_corpus(workspace, NEWS), workspace)
    staging = Workspace(spark, f"{options.workspace}/labelling")
    comments = workflows.ingested_comments(
        read_comment_files(spark, options.comments), staging
    )
    return workspace.table("comment_predictions").replace(
        labelling.label_comments(comments, workspace)
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return export_corpora(
        Workspace(spark, options.workspace), Workspace(spark, options.to)
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    build_job, streaming, static = STREAM_JOBS[options.job]
    inputs = Inputs(spark, options.tables)
    job = build_job(
        *map(inputs.stream, streaming),
        *map(inputs.table, static),
        Workspace(spark, options.workspace),
    )
    if not options.every:
        return job.catch_up()
    job.follow(options.every)
    spark.streams.awaitAnyTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    tables, inputs, models, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    tables.add_argument(
        "--tables", required=True, help="folder of Parquet input tables"
    )
    inputs.add_argument(
        "--headlines", required=True, help="JSON-lines files of raw headlines"
    )
    inputs.add_argument("--comments", required=True, help="CSV files of raw comments")
    inputs.add_argument(
        "--lexicon", required=True, help="Parquet table of sentiment terms"
    )
    inputs.add_argument(
        "--stop-words",
        help="Parquet table of stop words; Spark's English list by default",
    )
    defaults = StudySettings()
    models.add_argument(
        "--feature-sets", nargs="+", choices=FEATURE_SETS, default=defaults.feature_sets
    )
    models.add_argument(
        "--models", nargs="+", choices=defaults.models, default=defaults.models
    )
    models.add_argument(
        "--features-per-fold",
        action="store_true",
        help="refit vocabularies within every fold",
    )
    models.add_argument(
        "--unbatched",
        action="store_true",
        help="cross-validate one model at a time with Spark ML",
    )
    models.add_argument("--seed", type=int, default=defaults.seed)
    output.add_argument(
        "--workspace",
        required=True,
        help="folder for tables and reports; reuse it to resume",
    )

    parser = argparse.ArgumentParser(
        prog="wryscope", description="Sarcasm analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparsers.add_parser("list", help="list the ready-made analyses")
    analyze = add_command("analyze", _analyze, "run one ready-made analysis", tables)
    analyze.add_argument("name", choices=get_analyses(), metavar="NAME")
    analyze.add_argument("--workspace", help="folder in which to store the result")

    add_command(
        "all", _everything, "run everything from raw files", inputs, models, output
    )
    stages = add_command(
        "stages", _stages, "prepare and describe both corpora", inputs, output
    )
    stages.add_argument(
        "--parquet",
        action="store_true",
        help="the headlines and comments are Parquet tables",
    )
    study = add_command(
        "study", _study, "run the modelling study on prepared corpora", models, output
    )
    study.add_argument(
        "--corpora", help="workspace that holds the corpora, if it is another one"
    )

    deliver = add_command(
        "deliver",
        _deliver,
        "add new headlines to the archive and refresh its vocabulary",
        output,
    )
    deliver.add_argument(
        "name", help="names the delivery; the same name is taken in only once"
    )
    deliver.add_argument(
        "--headlines", required=True, help="JSON-lines files of raw headlines"
    )
    label = add_command(
        "label",
        _label,
        "label comments with a classifier trained on the prepared headlines",
        output,
    )
    label.add_argument("--comments", required=True, help="CSV files of raw comments")
    label.add_argument(
        "--retrain",
        action="store_true",
        help="train again even if a classifier is stored",
    )
    export = add_command(
        "export", _export, "copy the news, forum and combined corpora to CSV", output
    )
    export.add_argument("--to", required=True, help="folder for the copies")
    stream = add_command(
        "stream", _stream, "run a streaming job until it has caught up", tables, output
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        help="keep running and look for input at this interval, such as '5 minutes'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, function in get_analyses().items():
            print(f"{name:30} {inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wryscope").setLevel(logging.INFO)
    try:
        options.run(build_session(), options).show(MAX_DISPLAY_ROWS, truncate=100)
    except MissingInputError as exc:
        raise SystemExit(str(exc)) from exc
