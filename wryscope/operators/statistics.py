"""Grouped statistics for summaries, histograms, box plots and heat maps.

Groups are classes and domains, so they can be heavily skewed. The exact statistics first aggregate
the rows to one count per distinct value, and never collect a group's values in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.execution import join_group_columns, materialize
from wryscope.operators.ranking import running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Keeps a value that lies on a bin edge in the upper bin despite floating-point error.
EDGE_TOLERANCE = 1e-9


def value_counts(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return the ``count`` of each distinct non-null ``value`` per group, materialised for reuse."""
    return materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, F.col(column).alias("value"))
        .count()
    )


def describe(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of a column per group."""
    return _describe_counts(value_counts(df, group_cols, column), group_cols)


def _describe_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    value = F.col("value").cast("double")
    count = F.col("count")
    n = F.sum("count")
    # asinh is linear near zero and logarithmic further out, so both scores and lengths spread across buckets.
    bucket = F.floor(F.asinh("value") * 256)
    means = counts.groupBy(*group_cols).agg((F.sum(value * count) / n).alias("mean"))
    return (
        join_group_columns(
            running_totals(counts, group_cols, ["value"], ["count"], bucket),
            means,
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            F.max("mean").alias("mean"),
            F.sqrt(
                F.try_divide(F.sum(count * (value - F.col("mean")) ** 2), n - 1)
            ).alias("std"),
            F.min(value).alias("lowest"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("highest"),
        )
    )


def _quantile(probability: float) -> Column:
    """Interpolate linearly between the two sorted values around the zero-based position ``probability * (n - 1)``."""
    position = probability * (F.col("total_count") - 1)
    lower, upper = (
        F.min(F.when(F.col("running_count") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def box_plot(
    df: DataFrame, group_cols: Sequence[str], column: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers at the furthest values within ``iqr_factor`` IQRs, and outlier counts."""
    counts = value_counts(df, group_cols, column)
    quartiles = _describe_counts(counts, group_cols).select(
        *group_cols, "n", *QUARTILES
    )
    value = F.col("value")
    margin = iqr_factor * (F.col("q3") - F.col("q1"))
    lower_fence = F.col("q1") - margin
    upper_fence = F.col("q3") + margin
    inlier_value = F.when(value.between(lower_fence, upper_fence), value)
    return (
        join_group_columns(counts, quartiles, group_cols)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(value < lower_fence, F.col("count")).otherwise(0)).alias(
                "n_below"
            ),
            F.sum(F.when(value > upper_fence, F.col("count")).otherwise(0)).alias(
                "n_above"
            ),
        )
    )


def histogram(
    df: DataFrame, group_cols: Sequence[str], column: str, bins: int
) -> DataFrame:
    """Count values in equal-width bins from each group's ``lo`` to its ``hi``, including empty bins.

    The last bin includes ``hi``. A group with a single distinct value gets a range of width 1 around it.
    """
    counts = value_counts(df, group_cols, column)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = counts.groupBy(*group_cols).agg(
        (F.min("value") - padding).alias("lo"), (F.max("value") + padding).alias("hi")
    )
    lo, span = F.col("lo"), F.col("hi") - F.col("lo")
    bin_index = F.least(
        F.floor(bins * (F.col("value") - lo) / span + EDGE_TOLERANCE), F.lit(bins - 1)
    )
    binned = join_group_columns(counts, ranges, group_cols).select(
        *ranges.columns, bin_index.cast("int").alias("bin"), "count"
    )
    empty_bins = ranges.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        F.lit(0).alias("count"),
    )
    return (
        binned.unionByName(empty_bins)
        .groupBy(*group_cols, "bin", "lo", "hi")
        .agg(F.sum("count").alias("n"))
        .withColumn("lower_edge", lo + F.col("bin") * span / bins)
        .withColumn("upper_edge", lo + (F.col("bin") + 1) * span / bins)
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair in one pass; null if either is constant."""
    stddevs = {
        name: F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in columns
    }
    pairs = (
        F.struct(
            F.array(F.lit(a), F.lit(b)).alias("names"),
            F.try_divide(F.covar_pop(a, b), stddevs[a] * stddevs[b]).alias(
                "correlation"
            ),
        )
        for a, b in combinations_with_replacement(columns, 2)
    )
    upper_triangle = df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
    full_matrix = upper_triangle.withColumn(
        "names", F.explode(F.array_distinct(F.array("names", F.reverse("names"))))
    )
    return full_matrix.select(
        F.col("names")[0].alias("column_a"),
        F.col("names")[1].alias("column_b"),
        "correlation",
    )


def sketch_quartiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate per-group quartiles of ``columns`` in one pass, with relative rank error at most ``1 / accuracy``."""
    probabilities = list(QUARTILES.values())
    sketches = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n"),
            F.min(name).cast("double").alias("lowest"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, accuracy
            ).alias("quartiles"),
            F.max(name).cast("double").alias("highest"),
        )
        for name in columns
    )
    stats = (
        df.groupBy(*group_cols)
        .agg(F.array(*sketches).alias("sketches"))
        .select(*group_cols, F.inline("sketches"))
    )
    quartiles = (
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    )
    return stats.select(*group_cols, "measure", "n", "lowest", *quartiles, "highest")
