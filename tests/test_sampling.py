"""Test that splits have exact sizes and are independent of partitioning and row order."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings as example_settings
from hypothesis import strategies as st

from tests.helpers import make_df, get_physical_plan, settings, collect_sorted_tuples
from wryscope.operators import sampling

CLASS_SIZES_STRATEGY = st.fixed_dictionaries(
    {0: st.integers(0, 10**13), 1: st.integers(0, 10**13)}
)


def corpus(spark, news, forum=(0, 0)):
    """Build a DataFrame with the given class sizes per source. Row IDs overlap between the two sources."""
    rows = [
        (source, 2**40 + i, int(i >= sizes[0]))
        for source, sizes in (("news", news), ("gen", forum))
        for i in range(sum(sizes))
    ]
    return make_df(spark, rows, "source string, row_id bigint, is_sarcastic int")


def assert_balanced_folds(labels_and_folds, num_folds):
    counts = Counter(labels_and_folds)
    assert {fold for _, fold in counts} <= set(range(num_folds))
    for labels in ([0], [1], [0, 1]):
        sizes = [
            sum(counts[label, fold] for label in labels) for fold in range(num_folds)
        ]
        assert max(sizes) - min(sizes) <= 1


@example_settings(database=None)
@given(CLASS_SIZES_STRATEGY, st.fractions(0, 1))
def test_allocation_is_proportional_to_class_sizes(sizes, fraction):
    total = sum(sizes.values())
    sample_size = math.ceil(total * fraction)
    allocation = sampling.allocate_proportionally(sample_size, sizes)
    assert sum(allocation.values()) == sample_size
    assert all(
        abs(allocation[label] * total - sample_size * sizes[label]) * 2 <= total
        for label in sizes
    )


def test_allocation_tie_goes_to_normal_class():
    assert sampling.allocate_proportionally(3, {1: 7, 0: 7}) == {0: 2, 1: 1}


@example_settings(database=None)
@given(CLASS_SIZES_STRATEGY, st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one(sizes, num_folds):
    cut_points = sampling.fold_cut_points(sizes, num_folds)
    fold_sizes = np.array(
        [np.diff([0, *cut_points[label], sizes[label]]) for label in sizes]
    )
    assert np.ptp(fold_sizes, axis=1).max() <= 1 and np.ptp(fold_sizes.sum(axis=0)) <= 1


@pytest.mark.parametrize(
    "news, forum",
    [
        ((3_011, 1_502), (333, 340)),
        ((7, 2), (0, 1)),
        ((0, 9), (0, 0)),
        ((0, 0), (0, 0)),
    ],
)
def test_nested_folds_have_exact_sizes(spark, news, forum):
    df = corpus(spark, news, forum)
    assignments = sampling.explode_nested_folds(
        sampling.with_holdout(df, 5, 3)
    ).collect()
    sizes = {label: news[label] + forum[label] for label in (0, 1)}
    test_keys = {
        row[:2] for row in sampling.with_holdout(df).collect() if row.split == "test"
    }
    assert len(assignments) == 5 * sum(sizes.values())

    validation_rows = [row for row in assignments if row.role == "validate"]
    assert (
        len({row[:2] for row in validation_rows})
        == len(validation_rows)
        == sum(sizes.values()) - len(test_keys)
    )
    assert_balanced_folds(
        [(row.is_sarcastic, row.outer_fold) for row in validation_rows], 5
    )
    for outer_fold in range(5):
        fold_rows = [row for row in assignments if row.outer_fold == outer_fold]
        holdout_rows = [row for row in fold_rows if row.role == "holdout"]
        assert {row[:2] for row in holdout_rows} == test_keys
        expected = sampling.allocate_proportionally(
            math.ceil(len(fold_rows) / 5), sizes
        )
        assert Counter(row.is_sarcastic for row in holdout_rows) == Counter(expected)
        assert all(
            (row.inner_fold is not None) == (row.role == "fit") for row in fold_rows
        )
        assert_balanced_folds(
            [
                (row.is_sarcastic, row.inner_fold)
                for row in fold_rows
                if row.role == "fit"
            ],
            3,
        )


def test_folds_are_balanced_and_independent_of_input_order(spark):
    rows = collect_sorted_tuples(
        sampling.with_folds(corpus(spark, (2_003, 4))), "row_id", "is_sarcastic", "fold"
    )
    assert_balanced_folds([row[1:] for row in rows], 5)
    delta_counts = Counter(np.diff([row[2] for row in rows]) % 5)
    assert all(300 < delta_counts[delta] < 500 for delta in range(5))


def test_holdout_split_matches_sorting_by_hash(spark):
    df = corpus(spark, (400, 100), (200, 300))
    split_df = sampling.with_holdout(df).orderBy(
        "is_sarcastic", sampling.random_order(df, "holdout")
    )
    assert [row.split for row in split_df.collect()] == ["train"] * 480 + [
        "test"
    ] * 120 + ["train"] * 320 + ["test"] * 80


@pytest.mark.parametrize(
    "news, forum, kept",
    [
        ((700, 301), (50, 51), (71, 30)),
        ((3, 4), (50, 51), (3, 4)),
        ((5, 5), (0, 0), (0, 0)),
    ],
)
def test_downsampling_matches_smaller_domain_size(spark, news, forum, kept):
    rows = sampling.with_domain_balance(corpus(spark, news, forum)).collect()
    assert len(rows) == sum(news) + sum(forum) and None not in {
        row.selected for row in rows
    }
    counts = Counter((row.source, row.is_sarcastic) for row in rows if row.selected)
    assert [
        counts[source, label] for source in ("news", "gen") for label in (0, 1)
    ] == [*kept, *forum]


def test_shuffling_mixes_sources_and_assigns_contiguous_positions(spark):
    df = corpus(spark, (1_000, 1_000), (250, 250))
    positions = collect_sorted_tuples(
        sampling.with_shuffled_position(df), "position", "source", "row_id"
    )
    assert [row[0] for row in positions] == list(range(2_500))
    assert [row[1:] for row in positions] == [
        row[:2] for row in sampling.shuffle_rows(df).collect()
    ]
    for values in (
        [row[1] == "news" for row in positions],
        [row[2] - 2**40 for row in positions],
    ):
        assert abs(np.corrcoef(range(2_500), values)[0, 1]) < 5 / math.sqrt(2_500)


@pytest.mark.parametrize(
    "draw",
    [
        sampling.with_folds,
        sampling.with_holdout,
        sampling.with_domain_balance,
        sampling.with_shuffled_position,
    ],
)
def test_sampling_depends_only_on_rows_and_seed(spark, draw):
    df = corpus(spark, (300, 200), (60, 70))
    expected = collect_sorted_tuples(draw(df))
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_sorted_tuples(draw(df.repartition(3, "source"))) == expected
    assert collect_sorted_tuples(draw(df, seed=7)) != expected


def test_splitting_does_not_shuffle_the_corpus(spark):
    assert "Exchange" not in get_physical_plan(
        sampling.with_holdout(corpus(spark, (30, 20)), 5, 3)
    )
