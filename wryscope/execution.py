"""Helpers for materializing intermediate results, tuning query plans and running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 12


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="wryscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for runs with no explicit output path."""
    return f"{get_shared_dir(spark)}/wryscope/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back.

    Unlike ``materialize``, this allows column pruning and gives the planner size statistics.
    """
    spark = frame.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_output_path(spark, "table")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stored`` function bound to a new scratch directory, which is deleted on exit."""
    folder = new_output_path(spark, "scratch")
    try:
        yield partial(stored, folder=folder)
    finally:
        file_system, path = resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores by its first column (the id). Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df


def join_group_columns(
    df: DataFrame, group_df: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Left join ``group_df``, which has one row per group, onto ``df``.

    Spark estimates an aggregate to be as large as its input, so an inner join might broadcast ``df``.
    A left join can only broadcast ``group_df``, and does so once runtime statistics show that it is small.
    """
    return df.join(group_df, list(keys), "left")


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by numeric keys so that the result can be joined back to skewed data.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which a plain
    aggregate on the join key does not. Emitting the keys as aggregates forces another shuffle of the result.
    """
    grouped = df.groupBy(*(F.col(key).alias(f"_by_{key}") for key in keys))
    return grouped.agg(*(F.min(key).alias(key) for key in keys), *aggregates).drop(
        *(f"_by_{key}" for key in keys)
    )


def split_unique_and_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique keys and rows with duplicate keys. Key comparison is null-safe.

    Only the key columns are aggregated. Duplicate keys are stored so that Spark knows their size and,
    when there are few, can broadcast them instead of shuffling ``df``.
    """
    key_col = get_unused_column_name(df, "key")
    duplicate_keys = stored(
        df.groupBy(*keys)
        .count()
        .filter("count > 1")
        .select(F.struct(*keys).alias(key_col))
    )
    join_condition = F.struct(*keys) == F.col(key_col)
    return df.join(duplicate_keys, join_condition, "left_anti"), df.join(
        duplicate_keys, join_condition, "left_semi"
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown through an expensive expression so that downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference.
    It does not push through a generator, and exploding a one-element array preserves every row.
    """
    return F.explode(F.array(expr))


def run_concurrently(
    actions: Iterable[Callable[[], T]], max_workers: int = MAX_CONCURRENT_JOBS
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
