"""Standardisation of style measures and comparison of style across domains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import LABEL, NEWS, SOURCE, STYLE_MEASURES


def _scale(measure: str) -> Column:
    """Return the population standard deviation, or 1 for a constant measure."""
    return F.when(F.min(measure) == F.max(measure), 1.0).otherwise(
        F.stddev_pop(measure)
    )


def _centre(measure: str) -> Column:
    """Return the mean, avoiding floating-point summation error for a constant measure."""
    return F.when(F.min(measure) == F.max(measure), F.min(measure)).otherwise(
        F.avg(measure)
    )


@dataclass(frozen=True)
class StyleScaler:
    """Standard scaler with a centre and a divisor per style measure. Both are None if fitted on empty input."""

    centres: tuple[float | None, ...] = (0.0,) * len(STYLE_MEASURES)
    divisors: tuple[float | None, ...] = (1.0,) * len(STYLE_MEASURES)

    @classmethod
    def fit(cls, corpus: DataFrame) -> StyleScaler:
        """Fit a scaler that standardises each measure to zero mean and unit variance over ``corpus``."""
        centres, divisors = corpus.agg(
            F.array(*map(_centre, STYLE_MEASURES)),
            F.array(*map(_scale, STYLE_MEASURES)),
        ).first()
        return cls(tuple(centres), tuple(divisors))

    def columns(self) -> list[Column]:
        """Return the scaled measures as columns named ``z_<measure>``."""
        return [
            ((F.col(measure).cast("double") - centre) / divisor).alias(f"z_{measure}")
            for measure, centre, divisor in zip(
                STYLE_MEASURES, self.centres, self.divisors, strict=True
            )
        ]


def style_shift_between_sources(corpus: DataFrame, baseline: str = NEWS) -> DataFrame:
    """Compute the mean, standard deviation, mean z-score against ``baseline`` and class gap per source and measure."""

    def class_mean(measure: str, label: int) -> Column:
        return F.avg(F.when(F.col(LABEL) == label, F.col(measure)))

    def baseline_stat(stat: str) -> Column:
        return F.max(F.when(F.col(SOURCE) == baseline, F.col(stat))).over(
            Window.partitionBy("measure")
        )

    stat_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            _centre(measure).alias("mean"),
            F.stddev_pop(measure).alias("std"),
            _scale(measure).alias("divisor"),
            (class_mean(measure, 1) - class_mean(measure, 0)).alias("class_gap"),
        )
        for measure in STYLE_MEASURES
    )
    stats = (
        corpus.groupBy(SOURCE)
        .agg(F.array(*stat_structs).alias("figures"))
        .select(SOURCE, F.inline("figures"))
    )
    z_mean = (F.col("mean") - baseline_stat("mean")) / baseline_stat("divisor")
    return stats.select(
        SOURCE, "measure", "mean", "std", z_mean.alias("z_mean"), "class_gap"
    )
