"""Running totals and row numbers over groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.execution import materialize

# monotonically_increasing_id() starts each partition at a multiple of this value.
_ROWS_PER_PARTITION_ID = 1 << 33


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and group total ``total_<name>`` of each value column.

    A plain window would process a whole group in one task. Instead, each group is split into ordered
    buckets, the bucket sums give each bucket its offset, and the window spans only one bucket.

    ``bucket`` must be non-decreasing in ``order_by``; passing it causes ``df`` to be read twice. By default
    the buckets are ranges of the sorted rows, which works for any distribution. Group keys must not be
    null and ``order_by`` must have no ties within a group.
    """
    bucketed = (
        _with_range_buckets(df, [*group_cols, *order_by])
        if bucket is None
        else df.withColumn("_bucket", bucket)
    )
    keys = [*group_cols, "_bucket"]

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_sums = bucketed.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = bucket_sums.select(
        *keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_start_{name}"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The window needs this shuffle anyway. Without the hint, size estimates may lead Spark to broadcast the large side.
    return bucketed.join(offsets.hint("shuffle_hash"), keys).select(
        *df.columns,
        *(
            (F.col(f"_start_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(f"total_{name}" for name in value_cols),
    )


def running_maximum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    value_col: str,
    bucket: Column,
) -> DataFrame:
    """Replace ``value_col`` with its running maximum per group, ignoring nulls. See ``running_totals`` for ``bucket``."""
    bucketed = df.withColumn("_bucket", bucket)
    keys = [*group_cols, "_bucket"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_maxima = bucketed.groupBy(*keys).agg(F.max(value_col).alias(value_col))
    preceding_maxima = bucket_maxima.select(
        *keys, F.max(value_col).over(preceding_window).alias("_start")
    )
    running_max = F.greatest(
        "_start", F.max(value_col).over(Window.partitionBy(*keys).orderBy(order_by))
    )
    return (
        bucketed.join(preceding_maxima.hint("shuffle_hash"), keys)
        .withColumn(value_col, running_max)
        .select(*df.columns)
    )


def _with_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and split each partition into a few dozen buckets, enough to hash evenly across tasks.

    Range partition boundaries are sampled, so the result is checkpointed to keep it stable across reads.
    """
    index_in_partition = F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    bucket = F.spark_partition_id() * _ROWS_PER_PARTITION_ID + F.floor(
        F.sqrt(index_in_partition) / 16
    )
    return materialize(df.orderBy(*order_by).withColumn("_bucket", bucket))


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``position``, a consecutive zero-based row number within each group. See ``running_totals``."""
    numbered = running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order_by, ["_row"], bucket
    )
    return numbered.select(*df.columns, (F.col("running__row") - 1).alias("position"))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a one-based ``rank``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= n)
