"""Jobs that inspect raw texts and build, combine and export the processed corpora."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import FORUM, NEWS, ROW_ID, SOURCE
from wryscope.execution import run_concurrently
from wryscope.operators import preparation, profiling
from wryscope.operators.sampling import SEED, shuffle_rows
from wryscope.sources.files import MissingInputError
from wryscope.sources.json_lines import HEADLINE_FIELDS
from wryscope.sources.store import Workspace

log = logging.getLogger(__name__)

CORPUS_TABLES = {NEWS: "news_corpus", FORUM: "forum_corpus"}
COMBINED_CORPUS = "combined_corpus"

_PRODUCING_JOBS = {NEWS: "prepare_headlines", FORUM: "prepare_comments"}


def read_corpus(workspace: Workspace, source: str) -> DataFrame:
    """Read the processed corpus for ``source``. If it is missing, raise an error naming the upstream job."""
    table = workspace.table(CORPUS_TABLES[source])
    if not table.exists():
        raise MissingInputError(
            f"There is no corpus at {table.location}. Run {_PRODUCING_JOBS[source]} first."
        )
    return table.read()


def both_corpora(workspace: Workspace) -> dict[str, DataFrame]:
    """Read the processed corpora, keyed by source. Both are required."""
    return {source: read_corpus(workspace, source) for source in CORPUS_TABLES}


def available_corpora(workspace: Workspace) -> dict[str, DataFrame]:
    """Read the processed corpora, keyed by source. The forum corpus is optional."""
    return with_forum_if_present(
        read_corpus(workspace, NEWS), lambda: read_corpus(workspace, FORUM)
    )


def with_forum_if_present(
    news: DataFrame, load_forum: Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Return both corpora keyed by source. If the forum corpus is missing, warn and return only the news."""
    try:
        return {NEWS: news, FORUM: load_forum()}
    except MissingInputError as exc:
        log.warning("%s Carrying on with the news alone.", exc)
        return {NEWS: news}


def inspect_headlines(raw_headlines: DataFrame, workspace: Workspace) -> DataFrame:
    """Profile the raw headlines. Return their size, null and duplicate counts, and class balance."""
    fields = [name for name in HEADLINE_FIELDS if name in raw_headlines.columns]
    quality_profile, *_ = run_concurrently(
        [
            lambda: workspace.table("headline_inspection").replace(
                profiling.profile_data_quality(raw_headlines, fields)
            ),
            lambda: workspace.report(
                "headline_columns",
                profiling.profile_columns(raw_headlines),
                ["column_no"],
            ),
            lambda: workspace.report(
                "headline_preview", profiling.preview_rows(raw_headlines), [ROW_ID]
            ),
        ]
    )
    return quality_profile


def prepare_headlines(raw_headlines: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return the processed news corpus, and report how many rows were dropped."""
    corpus = workspace.table(CORPUS_TABLES[NEWS]).replace(
        preparation.process_headlines(raw_headlines)
    )
    workspace.report("headlines_dropped", _count_dropped_rows(raw_headlines, corpus))
    return corpus


def prepare_comments(raw_comments: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return the processed forum corpus, and report on the rows before and after the length filter."""
    labelled = preparation.filter_labelled(
        preparation.align_comment_schema(raw_comments)
    )
    style_stats = profiling.style_by_class(preparation.with_style(labelled))
    corpus, _ = run_concurrently(
        [
            lambda: workspace.table(CORPUS_TABLES[FORUM]).replace(
                preparation.process_comments(raw_comments)
            ),
            lambda: workspace.report(
                "comment_style_by_class", style_stats, ["class_name"], decimals=2
            ),
        ]
    )
    workspace.report(
        "comments_dropped_as_too_short", _count_dropped_rows(labelled, corpus)
    )
    return corpus


def _count_dropped_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    counts = profiling.count_rows(rows_before=before, rows_after=after)
    return counts.withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def combine_corpora(
    corpora: Mapping[str, DataFrame], workspace: Workspace, seed: int = SEED
) -> DataFrame:
    """Write and return the union of the stored ``corpora`` in random order, and report class and source balance."""
    unioned = preparation.union_with_tag(corpora)
    balance = profiling.class_and_source_balance(unioned)
    combined, _ = run_concurrently(
        [
            lambda: workspace.table(COMBINED_CORPUS).replace(
                shuffle_rows(unioned, seed)
            ),
            lambda: workspace.report(
                "corpus_distribution", balance, [SOURCE, "class_name"], decimals=1
            ),
        ]
    )
    return combined


def export_csv(
    corpus: DataFrame, workspace: Workspace, name: str = COMBINED_CORPUS
) -> DataFrame:
    """Export a corpus as CSV for external tools, and return the data read back from the files."""
    return workspace.csv(name).replace(corpus)


def export_corpora(workspace: Workspace, target: Workspace) -> DataFrame:
    """Export the three stored corpora to ``target`` as CSV. Return the row count read back from each export."""
    corpora = {
        name: workspace.table(name).read()
        for name in (*CORPUS_TABLES.values(), COMBINED_CORPUS)
    }
    exports = run_concurrently(
        partial(export_csv, corpus, target, name) for name, corpus in corpora.items()
    )
    return profiling.count_rows(**dict(zip(corpora, exports, strict=True)))
