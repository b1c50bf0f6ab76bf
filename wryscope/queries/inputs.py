"""Query inputs: the tables in an input folder and the corpora derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wryscope.columns import FORUM, NEWS, TEXT
from wryscope.execution import (
    run_concurrently,
    new_output_path,
    materialize,
    repartition_small_scan,
    stored,
)
from wryscope.operators.preparation import (
    union_with_tag,
    filter_labelled,
    process_comments,
    process_headlines,
)
from wryscope.plans.archive import NewsArchive
from wryscope.plans.corpora import CORPUS_TABLES, with_forum_if_present
from wryscope.sources.files import matching_paths
from wryscope.sources.json_lines import select_valid_headlines, parse_headline_lines
from wryscope.sources.store import Workspace
from wryscope.sources.tables import read_table, stream_parquet, get_table_location

DELIVERY = "delivery"


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder containing the tables of ``wryscope.sources.tables`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.folder, name)

    def optional_table(self, name: str) -> DataFrame | None:
        """Read an optional input table, or return None if it is missing."""
        return (
            self.table(name)
            if any(matching_paths(self.spark, get_table_location(self.folder, name)))
            else None
        )

    def texts(self, name: str) -> DataFrame:
        """Read an input table, repartitioning small scans to parallelise expensive per-row processing."""
        return repartition_small_scan(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_parquet(self.spark, get_table_location(self.folder, name), name)

    def news(self, *extra_columns: str) -> DataFrame:
        """Return the processed news corpus."""
        return process_headlines(self.table("news_headlines"), *extra_columns)

    def forum(self) -> DataFrame:
        """Return the processed forum corpus."""
        return process_comments(self.texts("forum_comments"))

    def both_corpora(self) -> dict[str, DataFrame]:
        """Return the processed corpora keyed by source. Both sources are required."""
        return {NEWS: self.news(), FORUM: self.forum()}

    def combined(self) -> DataFrame:
        """Union both processed corpora, tagging each row with its source."""
        return union_with_tag(self.both_corpora())

    def available_corpora(self) -> dict[str, DataFrame]:
        """Return the processed corpora keyed by source, omitting the forum corpus if it is missing."""
        return with_forum_if_present(self.news(), self.forum)

    def workspace_with(
        self, corpora: Mapping[str, DataFrame], purpose: str
    ) -> Workspace:
        """Create a workspace and write the given corpora to it."""
        workspace = new_workspace(self.spark, purpose)
        run_concurrently(
            partial(workspace.table(CORPUS_TABLES[source]).replace, corpora[source])
            for source in corpora
        )
        return workspace

    def archive_with_delivery(self) -> NewsArchive:
        """Create an archive from the news corpus and merge in the valid records from the raw headline lines."""
        archive = NewsArchive(new_workspace(self.spark, "archive"))
        archive.start(self.news())
        archive.merge(
            materialize(
                select_valid_headlines(
                    parse_headline_lines(self.texts("headline_lines"))
                )
            ),
            DELIVERY,
        )
        return archive


def materialize_labelled(corpus: DataFrame) -> DataFrame:
    """Materialize the labelled rows, without raw text, as Parquet so later scans benefit from column pruning."""
    return stored(filter_labelled(corpus).drop(TEXT))


def new_workspace(spark: SparkSession, purpose: str) -> Workspace:
    """Create an empty workspace in the shared folder for a query's output tables and reports."""
    return Workspace(spark, new_output_path(spark, purpose))
