"""Helpers for running streaming jobs, with exactly-once append and overwrite sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wryscope.execution import run_concurrently
from wryscope.sources.store import StoredTable, TableWriter, Workspace


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start. ``result`` reads the output written so far.

    Checkpoints are stored in the workspace, so a job rebuilt on the same workspace resumes where
    the previous run stopped.
    """

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def follow(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start long-running queries with a processing-time trigger of ``interval``."""
        return [
            writer.trigger(processingTime=interval).start() for writer in self.writers
        ]

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        run_concurrently(
            writer.trigger(availableNow=True).start().awaitTermination
            for writer in self.writers
        )
        return self.result()


def build_checkpointed_writer(
    stream: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to the workspace under ``name``."""
    return stream.writeStream.option("checkpointLocation", workspace.stream_state(name))


def make_idempotent_batch_writer(
    table: StoredTable, write_batch: Callable[[DataFrame, TableWriter, str], object]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that writes tagged batches to ``table`` via ``write_batch``, skipping replays.

    The table's commits are listed only when the stream starts or restarts. Later batches reuse the cached writer.
    """
    writer_cache: dict[int, TableWriter] = {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_writer = writer_cache.pop(batch_id, None) or TableWriter(table)
        tag = f"batch{batch_id}"
        if table_writer.latest_tag() == tag:
            # The replayed batch is already committed, but must still be evaluated to update any streaming state.
            batch_df.count()
        else:
            write_batch(batch_df, table_writer, tag)
        writer_cache[batch_id + 1] = table_writer

    return process_batch


def read_or_empty(table: StoredTable, schema: StructType | str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has no commits yet."""
    return (
        table.read(schema)
        if table.exists()
        else table.spark.createDataFrame([], schema).limit(0)
    )


def build_append_job(stream: DataFrame, workspace: Workspace, name: str) -> StreamJob:
    """Append a stateless stream to a Parquet table through Spark's transactional file sink."""
    location = workspace.table(name).location
    writer = (
        build_checkpointed_writer(stream, workspace, name)
        .format("parquet")
        .option("path", location)
    )
    return StreamJob(
        [writer], lambda: workspace.spark.read.schema(stream.schema).parquet(location)
    )


def build_overwrite_job(
    aggregates: DataFrame, workspace: Workspace, name: str
) -> StreamJob:
    """Overwrite a stored table with the complete result of a small streaming aggregation after each micro-batch."""
    table = workspace.table(name)
    overwrite_table = make_idempotent_batch_writer(
        table,
        lambda batch_df, table_writer, tag: table_writer.replace(
            batch_df.repartition(1), tag
        ),
    )
    writer = (
        build_checkpointed_writer(aggregates, workspace, name)
        .outputMode("complete")
        .foreachBatch(overwrite_table)
    )
    return StreamJob([writer], lambda: read_or_empty(table, aggregates.schema))
