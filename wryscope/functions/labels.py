"""Expressions that map forum annotations to class labels, and labels to display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wryscope.columns import CLASS_NAMES


def annotation_to_label(annotation: Column) -> Column:
    """Map 'sarc' to 1, 'notsarc' to 0 and any other annotation to null. Matching is exact."""
    return F.when(annotation == "sarc", 1).when(annotation == "notsarc", 0)


def is_binary(label: Column) -> Column:
    """Check whether a label is 0 or 1."""
    return label.isin(0, 1)


def class_name(label: Column) -> Column:
    """Return the label's display name, or 'Unlabelled' for anything other than 0 and 1."""
    return (
        F.when(label == 0, CLASS_NAMES[0])
        .when(label == 1, CLASS_NAMES[1])
        .otherwise("Unlabelled")
    )
