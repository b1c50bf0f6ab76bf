"""Data profiling: row counts, nulls, duplicates, and class and domain distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import ALL, LABEL, ROW_ID, SOURCE, STYLE_MEASURES
from wryscope.functions.labels import class_name
from wryscope.functions.links import extract_outlet
from wryscope.functions.numbers import percent
from wryscope.operators.preparation import union_with_tag


def count_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with the row count of each named table."""
    tagged = union_with_tag({name: df.select() for name, df in tables.items()}, "table")
    return tagged.agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's position, data type, and non-null and null counts in a single pass."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(pos).alias("column_no"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("n_rows"),
            F.count(name).alias("n_filled"),
            (F.count("*") - F.count(name)).alias("n_null"),
        )
        for pos, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def preview_rows(df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows in input order."""
    return df.orderBy(ROW_ID).limit(count)


def profile_data_quality(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows, columns, duplicate rows, nulls per field and rows per label, considering only ``fields``."""

    def build_metric(measure: str, subject: Column | str, n: Column | int) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(subject).alias("subject"),
            F.lit(n).cast("long").alias("n"),
        )

    n_rows = F.sum("count")
    metrics = F.array(
        build_metric("rows", ALL, n_rows),
        build_metric("duplicates", ALL, n_rows - F.count("*")),
        build_metric("class", F.col(LABEL).cast("string"), n_rows),
        *(
            build_metric(
                "nulls", name, F.sum(F.when(F.col(name).isNull(), F.col("count")))
            )
            for name in fields
        ),
    )
    per_label = (
        df.groupBy(*fields)
        .count()
        .groupBy(LABEL)
        .agg(metrics.alias("tallies"))
        .select(F.inline("tallies"))
    )
    default_metrics = F.array(
        build_metric("rows", ALL, 0),
        build_metric("duplicates", ALL, 0),
        build_metric("columns", ALL, len(fields)),
        *(build_metric("nulls", name, 0) for name in fields),
    )
    all_metrics = per_label.filter(F.col("subject").isNotNull()).union(
        df.sparkSession.tvf.inline(default_metrics)
    )
    pct = percent(F.col("n"), F.sum("n").over(Window.partitionBy("measure")))
    return (
        all_metrics.groupBy("measure", "subject")
        .agg(F.sum("n").alias("n"))
        .withColumn("pct", F.when(F.col("measure") == "class", pct))
    )


def _with_percentage(counts: DataFrame, total: Column) -> DataFrame:
    """Insert ``pct`` after ``n`` in per-class or per-domain counts, using the aggregate ``total`` as denominator."""
    collected = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("rows"), total.alias("whole")
    )
    pct_index = counts.columns.index("n") + 1
    return collected.select(F.inline("rows"), "whole").select(
        *counts.columns[:pct_index],
        percent(F.col("n"), F.col("whole")).alias("pct"),
        *counts.columns[pct_index:],
    )


def class_and_source_balance(corpus: DataFrame) -> DataFrame:
    """Count rows per source and class, with subtotals under 'all' and percentages of the whole corpus."""
    counts = corpus.groupBy(
        SOURCE, class_name(F.col(LABEL)).alias("class_name")
    ).count()
    totals = (
        counts.cube(SOURCE, "class_name").agg(F.sum("count").alias("n")).fillna(ALL)
    )
    return _with_percentage(totals, F.max("n"))


def style_by_class(texts: DataFrame) -> DataFrame:
    """Compute each class's size, percentage and mean style measures. Null texts are counted but not averaged."""
    means = (F.avg(measure).alias(f"mean_{measure}") for measure in STYLE_MEASURES)
    class_stats = texts.groupBy(class_name(F.col(LABEL)).alias("class_name")).agg(
        F.count("*").alias("n"), *means
    )
    return _with_percentage(class_stats, F.sum("n"))


def label_purity_by_outlet(headlines: DataFrame) -> DataFrame:
    """Compute the percentage of each outlet's labelled headlines that belong to its majority class."""
    outlet_counts = headlines.groupBy(
        extract_outlet(F.col("article_link")).alias("outlet")
    ).agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("n_sarcastic"))
    n_majority = F.greatest("n_sarcastic", F.col("n") - F.col("n_sarcastic"))
    return outlet_counts.withColumn("majority_pct", percent(n_majority, F.col("n")))
