"""Classification metrics computed from the confusion matrix columns ``tp``, ``fp``, ``fn`` and ``tn``.

Ratios with a zero denominator evaluate to 0. ``pos_label`` selects the positive class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wryscope.functions.numbers import ratio_or_zero

# Confusion matrix cell -> (true label, predicted label).
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def _confusion_cell(label: int, predicted: int) -> Column:
    return F.col(
        next(
            name
            for name, cell in CONFUSION_MATRIX_CELLS.items()
            if cell == (label, predicted)
        )
    )


def total_count() -> Column:
    """Return the total number of predictions."""
    return F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")


def correct_count(pos_label: int = 1) -> Column:
    """Return the number of rows correctly predicted as ``pos_label``."""
    return _confusion_cell(pos_label, pos_label)


def support(pos_label: int = 1) -> Column:
    """Return the number of rows whose true label is ``pos_label``."""
    return _confusion_cell(pos_label, 0) + _confusion_cell(pos_label, 1)


def _predicted_count(pos_label: int) -> Column:
    return _confusion_cell(0, pos_label) + _confusion_cell(1, pos_label)


def accuracy() -> Column:
    """Return the fraction of predictions that are correct."""
    return ratio_or_zero(correct_count(0) + correct_count(1), total_count())


def precision(pos_label: int = 1) -> Column:
    """Return the fraction of ``pos_label`` predictions that are correct."""
    return ratio_or_zero(correct_count(pos_label), _predicted_count(pos_label))


def recall(pos_label: int = 1) -> Column:
    """Return the fraction of actual ``pos_label`` rows that are predicted correctly."""
    return ratio_or_zero(correct_count(pos_label), support(pos_label))


def f1(pos_label: int = 1) -> Column:
    """Return the harmonic mean of precision and recall."""
    return ratio_or_zero(
        2 * correct_count(pos_label), support(pos_label) + _predicted_count(pos_label)
    )
