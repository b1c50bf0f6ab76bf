"""Storage for output tables and reports, with atomic overwrites, retry-safe writes and no deletes.

Each write goes to a new numbered directory, such as ``00000002-full`` or ``00000003-part-batch7``, and
is committed only once Spark writes its ``_SUCCESS`` marker. A table consists of its latest committed ``full``
directory plus the committed ``part`` directories after it. Readers therefore always see a consistent
snapshot, even on object stores that cannot rename directories. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wryscope.execution import run_concurrently
from wryscope.operators.rounding import round_float_columns
from wryscope.sources.delimited import CSV_DIALECT
from wryscope.sources.files import MissingInputError, matching_paths

log = logging.getLogger(__name__)

_FOLDER_NAME = re.compile(r"(\d{8})-(full|part)(?:-([\w.-]+))?", re.ASCII)
_SUCCESS_MARKER = "/_SUCCESS"


class _Commit(NamedTuple):
    path: str
    number: int
    replaces_earlier: bool
    tag: str | None


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``location``. A ``tag`` identifies a write, so a retry can detect that it was committed."""

    spark: SparkSession
    location: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._finished())

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self._tagged(tag))

    def latest_tag(self) -> str | None:
        """Return the tag of the latest commit, if any."""
        return next((commit.tag for commit in self._finished()), None)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._load(
            [commit.path for commit in _iter_active_commits(self._finished())], schema
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read only the rows written by the latest commit with this tag."""
        return self._load(self._tagged(tag)[:1], None)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        return self._load([self._write(df, "full", tag).path], df.schema)

    def append(self, df: DataFrame, tag: str) -> None:
        """Append ``df`` to the table, unless a write with this tag has already been committed."""
        if not self.holds(tag):
            self._write(df, "part", tag)

    def _write(self, df: DataFrame, commit_type: str, tag: str | None) -> _Commit:
        version = self._next_number()
        dir_name = f"{version:08d}-{commit_type}" + ("" if tag is None else f"-{tag}")
        if not _FOLDER_NAME.fullmatch(dir_name):
            raise ValueError(
                f"The tag {tag!r} may hold only letters, digits, '.', '_' and '-'."
            )
        path = f"{self.location}/{dir_name}"
        writer = df.write.format(self.file_format).options(**self.options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        log.info("Wrote %s", path)
        return _Commit(path, version, commit_type == "full", tag)

    def _next_number(self) -> int:
        return next((commit.number for commit in self._writes("*")), 0) + 1

    def _load(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        if not paths:
            raise MissingInputError(f"Cannot find a finished write at {self.location}.")
        return self.spark.read.load(paths, self.file_format, schema, **self.options)

    def _tagged(self, tag: str) -> list[str]:
        return [
            commit.path
            for commit in self._writes(f"*-{tag}{_SUCCESS_MARKER}")
            if commit.tag == tag
        ]

    def _finished(self) -> Iterator[_Commit]:
        return self._writes(f"*{_SUCCESS_MARKER}")

    def _writes(self, pattern: str) -> Iterator[_Commit]:
        """Yield the writes whose directory or success marker matches ``pattern``, latest first."""
        for path in matching_paths(self.spark, f"{self.location}/{pattern}"):
            commit_dir = path.removesuffix(_SUCCESS_MARKER)
            if name_match := _FOLDER_NAME.fullmatch(commit_dir.rpartition("/")[2]):
                yield _Commit(
                    commit_dir,
                    int(name_match[1]),
                    name_match[2] == "full",
                    name_match[3],
                )


class TableWriter(StoredTable):
    """A single-writer table handle that lists commits once and tracks them in memory, avoiding a listing per write.

    Only active commits are tracked, so ``holds`` does not find the tags of superseded ones.
    """

    def __init__(self, table: StoredTable):
        super().__init__(table.spark, table.location, table.file_format, table.options)
        self._numbers = count(table._next_number())
        self._current = list(_iter_active_commits(table._finished()))

    def n_writes(self) -> int:
        """Return the number of commits in the current snapshot."""
        return len(self._current)

    def _write(self, df: DataFrame, commit_type: str, tag: str | None) -> _Commit:
        self._current = list(
            _iter_active_commits([super()._write(df, commit_type, tag), *self._current])
        )
        return self._current[0]

    def _next_number(self) -> int:
        return next(self._numbers)

    def _tagged(self, tag: str) -> list[str]:
        return [commit.path for commit in self._current if commit.tag == tag]

    def _finished(self) -> Iterator[_Commit]:
        return iter(self._current)


def _iter_active_commits(commits_latest_first: Iterable[_Commit]) -> Iterator[_Commit]:
    for commit in commits_latest_first:
        yield commit
        if commit.replaces_earlier:
            return


class Report(NamedTuple):
    """The arguments of ``Workspace.report``."""

    name: str
    rows: DataFrame
    order: Sequence[Column | str] = ()
    decimals: int | None = None


@dataclass(frozen=True)
class Workspace:
    """The output directory of a study: Parquet under ``tables/`` and CSV under ``reports/``."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> StoredTable:
        """Return a Parquet table for downstream jobs."""
        return StoredTable(self.spark, f"{self.root}/tables/{name}")

    def csv(self, name: str) -> StoredTable:
        """Return a CSV table for users and external tools."""
        return StoredTable(
            self.spark, f"{self.root}/reports/{name}", "csv", CSV_DIALECT
        )

    def stream_state(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/streams/{name}"

    def report(
        self,
        name: str,
        rows: DataFrame,
        order: Sequence[Column | str] = (),
        decimals: int | None = None,
    ) -> None:
        """Write a small summary as a single CSV file, optionally sorting rows and rounding float columns."""
        report_df = rows.repartition(1)
        if order:
            report_df = report_df.sortWithinPartitions(*order)
        self.csv(name).replace(
            report_df
            if decimals is None
            else round_float_columns(report_df, decimals, half_even=True)
        )

    def write_reports(self, *reports: Report) -> None:
        """Write several reports concurrently."""
        run_concurrently(partial(self.report, *report) for report in reports)
