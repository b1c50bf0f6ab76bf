"""A random forest for sparse text features, trained in shared passes.

Spark ML's forest stores every row densely, which turns a ten-word headline into 40 kB. Here rows stay
sparse. A split is a boolean predicate: either a text contains a term, or a style measure exceeds a
threshold. Each pass counts the matching rows in the highest-impurity leaves of every tree and then splits
those leaves, so the size of the counts and trees depends on the hyperparameters, not on the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.models.features import FeatureSet
from wryscope.models.passes import Block, Fit

SPLITS_PER_LEVEL = 4

# Evenly spaced quantiles plus the upper tail, where counts of rare punctuation first become nonzero.
CUT_QUANTILES = [*(step / 20 for step in range(1, 20)), 0.97, 0.98, 0.99, 0.995, 0.999]

# A row's count in a bootstrap sample is Poisson(1). The lookup table holds 4,096 quantiles of that distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(4096) + 0.5) / 4096
).astype(np.uint8)


@dataclass(frozen=True, eq=False)
class SplitCandidates:
    """One candidate split per term, then one per threshold in ``cuts``, which has a row per style measure."""

    n_terms: int
    cuts: np.ndarray

    def draw(self, n_trees: int, depth: int, seed: int) -> np.ndarray:
        """Sample candidate splits on ``sqrt(n_features)`` random features for each tree and level."""
        n_measures, n_cuts = self.cuts.shape
        n_features = self.n_terms + n_measures
        feature_rng, cut_rng = np.random.default_rng(seed).spawn(2)
        subsets = [
            feature_rng.choice(n_features, math.isqrt(n_features), False)
            for _ in range(n_trees * depth)
        ]
        features = np.reshape(subsets, (n_trees, depth, math.isqrt(n_features)))
        style_splits = (
            self.n_terms
            + (features - self.n_terms) * n_cuts
            + cut_rng.integers(n_cuts, size=features.shape)
        )
        return np.where(features < self.n_terms, features, style_splits).astype(
            np.int32
        )


def build_split_candidates(
    rows: DataFrame, features: FeatureSet, subsets: Sequence[Column]
) -> list[SplitCandidates]:
    """Build the split candidates for each subset, with thresholds at quantiles of that subset's own rows."""
    if features.scaler is None:
        return [
            SplitCandidates(features.n_terms, np.zeros((0, len(CUT_QUANTILES))))
        ] * len(subsets)
    subset_df = rows.select(
        "*", F.posexplode(F.array(*subsets)).alias("subset", "is_member")
    ).filter("is_member")
    cuts = (
        F.approx_percentile(measure.cast("float"), CUT_QUANTILES)
        for measure in features.scaler.columns()
    )
    cuts_by_subset = dict(subset_df.groupBy("subset").agg(F.array(*cuts)).collect())
    return [
        SplitCandidates(features.n_terms, np.array(cuts_by_subset[subset]))
        for subset in range(len(subsets))
    ]


def _pack_bitsets(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, which has a flag per row, into 64-bit words."""
    packed = np.zeros(
        (*flags.shape[:-1], 8 * math.ceil(flags.shape[-1] / 64)), dtype=np.uint8
    )
    packed[..., : math.ceil(flags.shape[-1] / 8)] = np.packbits(
        flags, axis=-1, bitorder="little"
    )
    return packed.view("<i8")


def _evaluate_splits(questions: SplitCandidates, block: Block) -> np.ndarray:
    """Return a bitset of matching rows for each candidate split, followed by an empty sentinel bitset.

    All forests share one array per block, so the bitsets for style splits are valid only until the next call.
    """

    def build_term_bitsets() -> np.ndarray:
        bitsets = np.zeros(
            (questions.n_terms + questions.cuts.size + 1, math.ceil(len(block) / 64)),
            dtype="<i8",
        )
        np.add.at(
            bitsets.ravel(),
            block.terms * bitsets.shape[1] + (block.rows >> 6),
            1 << (block.rows & 63),
        )
        return bitsets

    matches = block.shared("answers", build_term_bitsets)
    above_threshold = block.dense[1:, None] > questions.cuts[..., None]
    matches[questions.n_terms : -1] = _pack_bitsets(
        above_threshold.reshape(-1, len(block))
    )
    return matches


@dataclass(frozen=True, eq=False)
class Trees:
    """Split ``s`` of tree ``t`` moves the rows of leaf ``parents[t, s]`` that match candidate ``asked[t, s]``
    into the new leaf ``s + 1``. All rows start in leaf 0. An unused split has its own new leaf as parent.
    """

    questions: SplitCandidates
    parents: np.ndarray
    asked: np.ndarray

    def members(self, matches: np.ndarray) -> np.ndarray:
        """Return a row membership bitset for each leaf of each tree."""
        tree = np.arange(len(self.parents))
        members = np.zeros(
            (self.parents.shape[1] + 1, len(tree), matches.shape[1]),
            dtype=matches.dtype,
        )
        members[0] = ~0
        for leaf, (parents, split_ids) in enumerate(
            zip(self.parents.T, self.asked.T), start=1
        ):
            parent_members = members[parents, tree]
            members[leaf] = parent_members & matches[split_ids]
            members[parents, tree] = parent_members ^ members[leaf]
        return members

    def paths(self, leaves: np.ndarray, splits_per_level: int) -> _LeafPaths:
        """Return the decision path to each leaf in ``leaves``, which has a row per tree."""
        tree = np.tile(np.arange(len(leaves)), leaves.shape[1])
        leaf = leaves.T.ravel()
        split_ids, matched = [], []
        for start in reversed(range(0, self.parents.shape[1], splits_per_level)):
            matched.append((start < leaf) & (leaf <= start + splits_per_level))
            leaf = np.where(
                matched[-1], self.parents[tree, (leaf - 1) * matched[-1]], leaf
            )
            splits = (
                self.parents[tree, start : start + splits_per_level] == leaf[:, None]
            )
            split_ids.append(
                np.where(
                    splits.any(axis=1),
                    self.asked[tree, start + splits.argmax(axis=1)],
                    -1,
                )
            )
        # A leaf with no path to the root is unused. Require a match on the empty sentinel so it gets no rows.
        split_ids = np.array([*split_ids, np.full(len(leaf), -1)])
        matched = np.array([*matched, leaf != 0])
        return _LeafPaths(
            leaves.T.shape,
            _group_leaves_by_condition_count(split_ids, matched),
            _group_leaves_by_condition_count(split_ids, ~matched & (split_ids >= 0)),
        )


def _group_leaves_by_condition_count(
    split_ids: np.ndarray, mask: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group leaves by how many splits ``mask`` selects. Each group is (leaf indices, a column of split IDs per leaf)."""
    lengths = mask.sum(axis=0)
    compacted = np.take_along_axis(
        split_ids, np.argsort(~mask, axis=0, kind="stable"), axis=0
    ).astype(np.int32)
    return [
        (np.flatnonzero(lengths == n), compacted[:n, lengths == n])
        for n in np.unique(lengths)
        if n
    ]


@dataclass(frozen=True, eq=False)
class _LeafPaths:
    """The splits that a row must match (``affirmed``) and must not match (``denied``) to reach each selected leaf."""

    shape: tuple[int, int]
    affirmed: list[tuple[np.ndarray, np.ndarray]]
    denied: list[tuple[np.ndarray, np.ndarray]]

    def members(self, matches: np.ndarray, row_mask: np.ndarray) -> np.ndarray:
        """Return membership bitsets by leaf and tree, restricted to the rows in the ``row_mask`` bitset."""
        members = np.tile(row_mask, (math.prod(self.shape), 1))
        for leaves, split_ids in self.affirmed:
            members[leaves] &= np.bitwise_and.reduce(matches.take(split_ids, axis=0))
        for leaves, split_ids in self.denied:
            members[leaves] &= ~np.bitwise_or.reduce(matches.take(split_ids, axis=0))
        return members.reshape(*self.shape, -1)


@dataclass(frozen=True, eq=False)
class Forest:
    """A fitted forest. A row's score is the weighted fraction of sarcastic rows in its leaf, averaged over trees."""

    trees: Trees
    shares: np.ndarray
    threshold = 0.5

    def scores(self, block: Block) -> np.ndarray:
        leaves = _decode_bitset_membership(
            self.trees.members(_evaluate_splits(self.trees.questions, block))[1:],
            len(block),
        )
        return sum(
            leaf_probs[leaf]
            for leaf_probs, leaf in zip(self.shares, leaves, strict=True)
        ) / len(self.shares)

    def first(self, n_trees: int) -> Forest:
        """Return the first ``n_trees`` trees, equivalent to training a smaller forest with the same seed."""
        trees = replace(
            self.trees,
            parents=self.trees.parents[:n_trees],
            asked=self.trees.asked[:n_trees],
        )
        return Forest(trees, self.shares[:n_trees])


def grow_forest(
    questions: SplitCandidates,
    sampled_splits: np.ndarray,
    class_weights: np.ndarray,
    seed: int,
    splits_per_level: int,
) -> Fit:
    """Grow trees on bootstrap samples, choosing among ``sampled_splits`` by weighted Gini impurity.

    Leaves in the same tree and level share one random feature subset. A row is split at most once per level,
    so the candidate features along its path are as independent as if they were sampled per leaf.
    """
    n_trees, depth, n_candidates = sampled_splits.shape
    n_splits = depth * splits_per_level if n_candidates else 0
    parents = np.tile(
        np.arange(1, n_splits + 1, dtype=np.min_scalar_type(n_splits)), (n_trees, 1)
    )
    split_ids = np.zeros((n_trees, n_splits), dtype=sampled_splits.dtype)
    salts = np.random.default_rng(seed).integers(
        1 << 64, size=n_trees, dtype=np.uint64
    ) | np.uint64(1)
    leaf_counts = np.zeros((2, n_trees, n_splits + 1))
    leaf_counts[:, :, 0] = yield partial(_bootstrap_sample_sizes, salts=salts)

    def impurity(class_counts: np.ndarray) -> np.ndarray:
        normal = class_counts[0] * class_weights[0]
        sarcastic = class_counts[1] * class_weights[1]
        return normal * sarcastic / (normal + sarcastic + np.finfo(float).tiny)

    tree, slot = np.ogrid[:n_trees, :splits_per_level]
    for offset in range(0, n_splits, splits_per_level):
        candidates = sampled_splits[:, offset // splits_per_level]
        active_leaves = np.argsort(-impurity(leaf_counts), kind="stable")[
            :, :splits_per_level
        ]
        paths = Trees(questions, parents[:, :offset], split_ids[:, :offset]).paths(
            active_leaves, splits_per_level
        )
        match_counts = yield partial(
            _count_split_matches,
            questions=questions,
            opened=paths,
            tried=candidates,
            salts=salts,
        )

        parent_counts = leaf_counts[:, tree, active_leaves]
        split_impurity = impurity(match_counts) + impurity(
            parent_counts[..., None] - match_counts
        )
        best = split_impurity.argmin(axis=2)
        has_gain = split_impurity[tree, slot, best] < impurity(parent_counts) * (
            1 - 1e-12
        )
        child_counts = match_counts[:, tree, slot, best] * has_gain
        parents[tree, offset + slot] = np.where(
            has_gain, active_leaves, offset + slot + 1
        )
        split_ids[tree, offset + slot] = candidates[tree, best] * has_gain
        leaf_counts[:, tree, active_leaves] -= child_counts
        leaf_counts[:, tree, offset + slot + 1] += child_counts
        # These arrays are far larger than the trees and would otherwise stay in memory throughout the next pass.
        del match_counts, split_impurity

    normal, sarcastic = leaf_counts * class_weights[:, None, None]
    return Forest(
        Trees(questions, parents, split_ids),
        sarcastic / (normal + sarcastic + np.finfo(float).tiny),
    )


def _bootstrap_counts(row_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive bootstrap counts from the row hashes and tree salts, so the samples never need to be stored."""
    return _BOOTSTRAP_COUNT_LOOKUP[
        ((row_hashes * salts) >> np.uint64(52)).view(np.int64)
    ]


def _bootstrap_sample_sizes(block: Block, salts: np.ndarray) -> np.ndarray:
    """Count the bootstrap-sampled rows by label and tree."""
    return np.array(
        [
            _bootstrap_counts(block.draws[block.labels == label], salts[:, None]).sum(
                axis=1
            )
            for label in (0, 1)
        ]
    )


def _count_split_matches(
    block: Block,
    questions: SplitCandidates,
    opened: _LeafPaths,
    tried: np.ndarray,
    salts: np.ndarray,
) -> np.ndarray:
    """Count matching sampled rows by label, tree, active leaf (``opened``) and candidate split (``tried``).

    Term matches are sparse and counted individually; threshold matches are dense and counted with bitsets.
    Term occurrences and bootstrap samples do not depend on the subset, so they are computed once for all folds.
    """
    (source, row_mask), (n_active, _) = block.origin(), opened.shape
    matches = _evaluate_splits(questions, source)
    members = opened.members(matches, _pack_bitsets(row_mask))
    counts = np.zeros((2, *tried.shape, n_active), dtype=np.int32)
    if questions.n_terms:
        find_occurrences = partial(
            _sampled_term_occurrences,
            source,
            questions.n_terms,
            tried,
            salts,
            n_active + 1,
        )
        indices, offsets, weights = source.shared(
            ("holders", tried.tobytes(), salts.tobytes(), n_active), find_occurrences
        )
        by_leaf = np.zeros((2, *tried.shape, n_active + 1), dtype=np.int32)
        np.add.at(
            by_leaf.ravel(),
            offsets + _decode_bitset_membership(members, len(source)).take(indices),
            weights,
        )
        counts = by_leaf[..., 1:]
    tree, candidate = np.nonzero(tried >= questions.n_terms)
    if len(tree):
        bit_planes = source.shared(
            ("digits", salts[tree].tobytes()),
            partial(_bootstrap_bit_planes, source, salts[tree]),
        )
        above_threshold = members[:, tree] & matches[tried[tree, candidate]]
        for label, bit in np.ndindex(bit_planes.shape[:2]):
            popcounts = np.bitwise_count(
                (above_threshold & bit_planes[label, bit]).view(np.uint64)
            )
            counts[label, tree, candidate] += (
                popcounts.sum(axis=2, dtype=np.int32).T << bit
            )
    return counts.transpose(0, 1, 3, 2)


def _sampled_term_occurrences(
    block: Block, n_terms: int, tried: np.ndarray, salts: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat (tree, row) index, count array offset and bootstrap count of each sampled term match."""
    rows_by_term = block.rows[
        np.argsort(block.terms.astype(np.min_scalar_type(n_terms)), kind="stable")
    ]
    doc_freq = np.bincount(block.terms, minlength=n_terms + 1)
    terms = np.minimum(tried.ravel(), n_terms)
    positions = np.repeat(np.arange(len(terms)), doc_freq[terms])
    rows = rows_by_term[
        np.arange(len(positions))
        + (np.cumsum(doc_freq)[terms] - np.cumsum(doc_freq[terms]))[positions]
    ]
    counts = _bootstrap_counts(block.draws[rows], salts[positions // tried.shape[1]])
    sampled = np.flatnonzero(counts > 0)
    positions = positions[sampled]
    rows = rows[sampled]
    offsets = (block.labels[rows] * tried.size + positions) * n_slots
    return (
        positions // tried.shape[1] * len(block) + rows,
        offsets,
        counts[sampled].astype(np.int32),
    )


def _bootstrap_bit_planes(block: Block, salts: np.ndarray) -> np.ndarray:
    """Encode the rows' bootstrap counts as bitsets indexed by label, bit position and salt."""
    unique_salts, inverse = np.unique(salts, return_inverse=True)
    counts = np.array([_bootstrap_counts(block.draws, salt) for salt in unique_salts])
    bit_planes = np.array(
        [
            _pack_bitsets(counts & (1 << bit))[inverse]
            for bit in range(int(_BOOTSTRAP_COUNT_LOOKUP[-1]).bit_length())
        ]
    )
    return np.array(
        [bit_planes & _pack_bitsets(block.labels == label) for label in (0, 1)]
    )


def _decode_bitset_membership(disjoint_sets: np.ndarray, n_rows: int) -> np.ndarray:
    """For each tree and row, return the 1-based index of the bitset containing the row, or 0 if none does."""
    set_ids = np.arange(1, len(disjoint_sets) + 1)
    membership = np.zeros(
        (disjoint_sets.shape[1], n_rows), dtype=np.min_scalar_type(len(disjoint_sets))
    )
    for bit in reversed(range(len(disjoint_sets).bit_length())):
        bit_plane = np.bitwise_or.reduce(disjoint_sets[(set_ids >> bit) & 1 == 1])
        membership += membership + np.unpackbits(
            bit_plane.view(np.uint8), axis=1, count=n_rows, bitorder="little"
        )
    return membership
