"""Entry points that orchestrate multiple jobs. On a rerun, each workflow skips its completed stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import FORUM, NEWS
from wryscope.execution import run_concurrently
from wryscope.models.experiments import PROBE_LEARNER, StudySettings
from wryscope.operators.preparation import union_with_tag
from wryscope.operators.profiling import count_rows
from wryscope.plans import corpora, ingest, reports
from wryscope.plans.combined_study import CombinedStudy
from wryscope.plans.news_study import NewsStudy
from wryscope.plans.resume import fingerprint, reuse_or_run
from wryscope.plans.sweeps import REPORT_DECIMALS
from wryscope.sources.store import Workspace

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "stage_no int, stage string, feature_set string, model string, f1 double, auc double, accuracy double"


def _run_stage(
    job: Callable[..., DataFrame],
    texts: DataFrame | Mapping[str, DataFrame],
    *word_lists: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Run ``job`` unless it has already completed for these inputs. Return its name and row counts."""
    tables = list(texts.values()) if isinstance(texts, Mapping) else [texts]

    def run() -> DataFrame:
        log.info("Running %s", job.__name__)
        result = job(texts, *word_lists, workspace)
        counts = count_rows(
            rows_in=reduce(DataFrame.union, (table.select() for table in tables)),
            rows_out=result,
        )
        return counts.select(F.lit(job.__name__).alias("stage"), "*")

    return reuse_or_run(
        workspace.table(f"stages/{job.__name__}"),
        fingerprint([*tables, *word_lists]),
        run,
    )


def run_corpus_stages(
    raw_headlines: DataFrame,
    raw_comments: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Run all stages before modelling and return their row counts. Downstream stages read the stored corpora."""
    run_stage = partial(_run_stage, workspace=workspace)
    stage_counts = [
        run_stage(corpora.inspect_headlines, raw_headlines),
        run_stage(corpora.prepare_headlines, raw_headlines),
        run_stage(
            reports.explore_headlines, corpora.read_corpus(workspace, NEWS), stop_words
        ),
        run_stage(corpora.prepare_comments, raw_comments),
        run_stage(
            reports.sentiment_report, corpora.available_corpora(workspace), lexicon
        ),
        run_stage(corpora.combine_corpora, corpora.both_corpora(workspace)),
    ]
    numbered = (
        counts.select(F.lit(stage_no).alias("stage_no"), "*")
        for stage_no, counts in enumerate(stage_counts, start=1)
    )
    return reduce(DataFrame.unionByName, numbered)


def run_modeling_study(
    corpus_workspace: Workspace,
    workspace: Workspace,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run all experiments on the corpora stored in ``corpus_workspace`` and return the final summary.

    If the forum corpus is missing, log a warning and run only the baseline and the leakage probe.
    """
    available = corpora.available_corpora(corpus_workspace)

    def run() -> DataFrame:
        tasks = [partial(_study_news, available, workspace, settings)]
        if FORUM in available:
            tasks.append(partial(_study_both, available, workspace, settings))
        summary = workspace.spark.createDataFrame(
            chain.from_iterable(run_concurrently(tasks)), SUMMARY_SCHEMA
        )
        workspace.report("final_summary", summary, ["stage_no"], REPORT_DECIMALS)
        return summary.coalesce(1)

    return reuse_or_run(
        workspace.table("study_summary"), fingerprint(available.values(), settings), run
    )


def _run_section(
    name: str, run: Callable[[], DataFrame], workspace: Workspace, cache_key: str
) -> DataFrame:
    """Run a study section, or reuse its stored result if it has already completed for these corpora and settings."""
    return reuse_or_run(workspace.table(f"sections/{name}"), cache_key, run)


def _study_news(
    available: Mapping[str, DataFrame], workspace: Workspace, settings: StudySettings
) -> list[tuple]:
    study = NewsStudy(available[NEWS], workspace, settings)
    best = study.best_baseline
    _run_section(
        "leakage",
        study.leakage_tokens,
        workspace,
        fingerprint([available[NEWS]], settings),
    )
    summary_rows = [
        (1, "news_baseline", best["feature_set"], best["model"], best["f1"], None, None)
    ]
    if FORUM in available:
        cache_key = fingerprint(available.values(), settings)
        transfer_metrics = _run_section(
            "transfer",
            partial(study.transfer_to, available[FORUM]),
            workspace,
            cache_key,
        )
        unigram_metrics = transfer_metrics.filter(F.col("feature_set") == "unigram")
        summary_rows += [
            (2, "transfer", "unigram", PROBE_LEARNER.model, row["gen_f1"], None, None)
            for row in unigram_metrics.take(1)
        ]
    return summary_rows


def _study_both(
    available: Mapping[str, DataFrame], workspace: Workspace, settings: StudySettings
) -> list[tuple]:
    study = CombinedStudy(union_with_tag(available), workspace, settings)
    cache_key = fingerprint(available.values(), settings)
    best_config = (study.winner["feature_set"], study.winner["model"])
    report = _run_section("best_model", study.best_model_report, workspace, cache_key)
    overall = report.filter(F.col("class_name") == "Overall").first()
    _run_section("balance", study.balance_experiment, workspace, cache_key)
    return [
        (3, "combined_cv", *best_config, study.winner["cv_f1"], None, None),
        (
            4,
            "combined_test",
            *best_config,
            overall["f1"],
            overall["auc"],
            overall["accuracy"],
        ),
    ]


def ingested_comments(comment_files: DataFrame, workspace: Workspace) -> DataFrame:
    """Ingest a CSV batch once and return the raw comments. Invalid files and records are quarantined."""
    _run_stage(ingest.ingest_comment_files, comment_files, workspace=workspace)
    return workspace.table(ingest.RAW_COMMENTS).read()


def run_full_study(
    headline_lines: DataFrame,
    comment_files: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    workspace: Workspace,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Ingest the raw input, build the three corpora and write all reports. Return the final summary."""
    _run_stage(ingest.ingest_headline_lines, headline_lines, workspace=workspace)
    raw_headlines = workspace.table(ingest.RAW_HEADLINES).read()
    run_corpus_stages(
        raw_headlines,
        ingested_comments(comment_files, workspace),
        lexicon,
        stop_words,
        workspace,
    )
    return run_modeling_study(workspace, workspace, settings)
