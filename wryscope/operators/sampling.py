"""Exact, seeded, stratified splits.

A seeded hash of the row key gives each class a random order that does not depend on storage or
partitioning. Each split is defined by cut points in that order. Two passes over the label and key columns
find the boundary rows. Every row is then assigned to a part by comparing its hash with theirs, so the
corpus itself never goes through a Spark shuffle. These functions read their input several times: pass a
stored or materialised table whose labels are all 0 or 1.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import FORUM, KEY, LABEL, NEWS, ROW_ID, SOURCE
from wryscope.execution import with_pushdown_barrier
from wryscope.functions.literals import array_literal
from wryscope.operators.ranking import with_position

SEED = 42
TEST_SHARE = Fraction(1, 5)
OUTER_FOLDS = 5
INNER_FOLDS = 3
LABELS = (0, 1)

# Maps each label to the positions in its sort order at which a new part begins.
CutPoints = Mapping[int, Sequence[int]]


def random_order(rows: DataFrame, salt: str, seed: int = SEED) -> Column:
    """Build a unique sort key from a seeded hash and the row key. Different salts give independent orders."""
    key_cols = [column for column in KEY if column in rows.columns]
    return F.struct(
        F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols).alias("draw"), *key_cols
    )


def _hash_bucket(rows: DataFrame, sort_key: Column) -> Column:
    """Bucket by the leading hash bits: at least 16 buckets per shuffle partition, capped at 2**18 in total."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright(
        sort_key["draw"], 64 - min((16 * num_partitions).bit_length(), 18)
    )


class ShuffledClasses:
    """A seeded random ordering of the rows within each class."""

    def __init__(self, rows: DataFrame, salt: str, seed: int = SEED):
        sort_key = random_order(rows, salt, seed)
        self._key = F.struct(LABEL, sort_key.alias("order"))
        self._draws = rows.select(
            LABEL, self._key.alias("key"), _hash_bucket(rows, sort_key).alias("range")
        )
        bucket_counts = (
            self._draws.groupBy(LABEL, "range")
            .count()
            .toArrow()
            .to_pandas()
            .sort_values("range")
        )
        self._ranges = {
            label: bucket_counts[bucket_counts[LABEL] == label] for label in LABELS
        }
        self.sizes = {
            label: int(self._ranges[label]["count"].sum()) for label in LABELS
        }

    def with_parts(
        self, rows: DataFrame, cuts_by_column: Mapping[str, CutPoints]
    ) -> DataFrame:
        """Add one column per entry in ``cuts_by_column``, holding the zero-based index of each row's part."""
        all_cuts = {
            (label, cut)
            for cuts in cuts_by_column.values()
            for label in LABELS
            for cut in (0, *cuts[label])
        }
        boundaries = sorted(
            (label, position)
            for label, position in all_cuts
            if position < self.sizes[label]
        )
        boundary_keys = array_literal(
            self._keys_at(boundaries), dict(self._draws.dtypes)["key"]
        )
        # The combined cut points divide the sort order into segments; each output column maps segments to its parts.
        descending_keys = F.sort_array(
            F.array_append(boundary_keys, self._key), asc=False
        )
        segment_index = (
            len(boundaries) - F.array_position(descending_keys, self._key)
        ).cast("int")

        def part_index(cuts: CutPoints) -> Column:
            part_by_segment = [
                bisect_right(cuts[label], position) for label, position in boundaries
            ]
            return F.get(array_literal(part_by_segment, "int"), "_stretch")

        segmented = rows.withColumn("_stretch", with_pushdown_barrier(segment_index))
        return segmented.withColumns(
            {name: part_index(cuts) for name, cuts in cuts_by_column.items()}
        ).drop("_stretch")

    def _keys_at(self, positions: Sequence[tuple[int, int]]) -> list[dict]:
        """Look up the sort keys at these (label, position) pairs, sorting only the hash buckets that contain them."""
        locations = [self._address(label, position) for label, position in positions]
        candidates = self._draws.where(
            F.col("range").isin([bucket for _, bucket, _ in locations])
        )
        numbered = candidates.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(LABEL, "range").orderBy("key")),
        )
        matches = numbered.where(
            F.col("place").isin([row_number for _, _, row_number in locations])
        ).collect()
        keys_by_location = {
            (row[LABEL], row["range"], row["place"]): row["key"] for row in matches
        }
        return [
            keys_by_location[location].asDict(recursive=True) for location in locations
        ]

    def _address(self, label: int, position: int) -> tuple[int, int, int]:
        bucket_counts = self._ranges[label]
        offsets = (bucket_counts["count"].cumsum() - bucket_counts["count"]).to_numpy()
        bucket_index = np.searchsorted(offsets, position, side="right") - 1
        return (
            label,
            int(bucket_counts["range"].iloc[bucket_index]),
            position - int(offsets[bucket_index]) + 1,
        )


def allocate_proportionally(
    sample_size: int, sizes: Mapping[int, int]
) -> dict[int, int]:
    """Allocate ``sample_size`` across labels by the largest remainder method; ties go to the smaller label."""
    total = max(sum(sizes.values()), 1)
    allocation = {label: sample_size * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sample_size * sizes[label] % total), label)
    )
    for label in labels_by_remainder[: sample_size - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def fold_cut_points(sizes: Mapping[int, int], folds: int) -> dict[int, list[int]]:
    """Compute cut points for folds whose sizes differ by at most one, both per label and in total.

    Fold sizes are allocated round-robin, with each label continuing where the previous one stopped.
    """
    cuts, offset = {}, 0
    for label, size in sizes.items():
        cuts[label] = list(
            accumulate(
                len(range((fold - offset) % folds, size, folds))
                for fold in range(folds - 1)
            )
        )
        offset += size
    return cuts


def _inner_fold_cut_points(
    sizes: Mapping[int, int], outer_cuts: CutPoints, held_out_fold: int, folds: int
) -> CutPoints:
    """Compute each label's inner fold cut points over the rows outside the held-out outer fold."""
    held_out_bounds = {
        label: [0, *outer_cuts[label], sizes[label]][held_out_fold : held_out_fold + 2]
        for label in sizes
    }
    train_cuts = fold_cut_points(
        {
            label: sizes[label] - (end - start)
            for label, (start, end) in held_out_bounds.items()
        },
        folds,
    )
    return {
        label: [cut if cut < start else cut + end - start for cut in train_cuts[label]]
        for label, (start, end) in held_out_bounds.items()
    }


def with_folds(
    rows: DataFrame, folds: int = OUTER_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column using shuffled, stratified k-fold assignment."""
    classes = ShuffledClasses(rows, "folds", seed)
    return classes.with_parts(rows, {"fold": fold_cut_points(classes.sizes, folds)})


def with_holdout(
    rows: DataFrame,
    folds: int = 0,
    inner_folds: int = 0,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add an exactly stratified ``split``, marking ``test_share`` of the rows (rounded up) as 'test'.

    With ``folds``, train rows also get a stratified ``fold``. With ``inner_folds`` as well, they get the
    array ``inner_folds``: their inner fold within each outer training set, null for their own fold.
    The split is the same with and without folds.
    """
    classes = ShuffledClasses(rows, "holdout", seed)
    test_sizes = allocate_proportionally(
        math.ceil(sum(classes.sizes.values()) * test_share), classes.sizes
    )
    train_sizes = {label: classes.sizes[label] - test_sizes[label] for label in LABELS}

    cuts_by_column: dict[str, CutPoints] = {
        "split": {label: [train_sizes[label]] for label in LABELS}
    }
    split_cols = [F.when(F.col("split") == 0, "train").otherwise("test").alias("split")]
    if folds:
        cuts_by_column["fold"] = fold_cut_points(train_sizes, folds)
        outer_fold = F.when(F.col("split") == 0, F.col("fold"))
        split_cols.append(outer_fold.alias("fold"))
        if inner_folds:
            cuts_by_column |= {
                f"inner{fold}": _inner_fold_cut_points(
                    train_sizes, cuts_by_column["fold"], fold, inner_folds
                )
                for fold in range(folds)
            }
            inner_fold_cols = (
                F.when(outer_fold != fold, F.col(f"inner{fold}"))
                for fold in range(folds)
            )
            split_cols.append(F.array(*inner_fold_cols).alias("inner_folds"))
    return classes.with_parts(rows, cuts_by_column).select(*rows.columns, *split_cols)


def explode_nested_folds(rows: DataFrame) -> DataFrame:
    """Explode the output of ``with_holdout`` by outer fold, adding each row's ``role`` and ``inner_fold``."""
    role = F.when(F.col("split") == "test", "holdout").when(
        F.col("fold") == F.col("outer_fold"), "validate"
    )
    exploded = rows.select(
        "*", F.posexplode_outer("inner_folds").alias("outer_fold", "inner_fold")
    )
    return exploded.withColumn("role", role.otherwise("fit")).drop(
        "split", "fold", "inner_folds"
    )


def with_contiguous_folds(rows: DataFrame, folds: int = OUTER_FOLDS) -> DataFrame:
    """Add an unshuffled, stratified ``fold``. Each fold is a contiguous block of every class in row ID order."""
    class_stats = (
        rows.groupBy(LABEL)
        .agg(F.min(ROW_ID).alias("first"), F.count("*").alias("n"))
        .collect()
    )
    sizes = {
        row[LABEL]: row["n"]
        for row in sorted(class_stats, key=lambda row: row["first"])
    }
    cut_indicators = (
        ((F.col(LABEL) == label) & (F.col("position") >= cut)).cast("int")
        for label, cuts in fold_cut_points(sizes, folds).items()
        for cut in cuts
    )
    return (
        with_position(rows, [LABEL], [ROW_ID])
        .withColumn("fold", sum(cut_indicators, F.lit(0)))
        .drop("position")
    )


def with_domain_balance(
    corpus: DataFrame, larger: str = NEWS, smaller: str = FORUM, seed: int = SEED
) -> DataFrame:
    """Flag as ``selected`` a stratified sample of ``larger`` the size of ``smaller``, plus all other sources."""
    classes = ShuffledClasses(corpus.where(F.col(SOURCE) == larger), "balance", seed)
    sample_size = min(
        corpus.where(F.col(SOURCE) == smaller).count(), sum(classes.sizes.values())
    )
    cuts = {
        label: [n_selected]
        for label, n_selected in allocate_proportionally(
            sample_size, classes.sizes
        ).items()
    }
    assigned = classes.with_parts(corpus, {"selected": cuts})
    return assigned.withColumn(
        "selected", (F.col(SOURCE) != larger) | (F.col("selected") == 0)
    )


def with_class_weights(rows: DataFrame) -> DataFrame:
    """Add a balanced class ``weight``: classes have equal total weight, and the weights sum to the row count."""
    sizes = dict(rows.groupBy(LABEL).count().collect())
    mean_class_size = sum(sizes.values()) / max(len(sizes), 1)
    class_size = (
        F.when(F.col(LABEL) == 0, sizes.get(0)).otherwise(sizes.get(1)).cast("long")
    )
    return rows.withColumn("weight", mean_class_size / class_size)


def shuffle_rows(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the rows in a reproducible random order."""
    return rows.orderBy(random_order(rows, "shuffle", seed))


def with_shuffled_position(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Add each row's zero-based ``position`` in the order produced by ``shuffle_rows``."""
    sort_key = random_order(rows, "shuffle", seed)
    return with_position(rows, [], [sort_key], _hash_bucket(rows, sort_key))
