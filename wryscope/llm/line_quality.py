"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's unary potential is a weighted sum of its own features and those of the previous and next lines. Transition
potentials model dependencies between adjacent labels. Forward-backward computes each line's marginal probability of
being good, and the document score is the length-weighted mean of these marginals. Labels are only available per
document, so training lines inherit their document's label. Documents are concatenated for training so that the CRF
also learns transitions between good and bad lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.execution import scratch_tables
from wryscope.llm.learning import (
    minimize_rprop,
    sample_labelled_documents,
    sigmoid,
    sample_within_budget,
)
from wryscope.llm.texts import (
    CHARACTER_CLASSES,
    classify_code_points,
    to_code_points,
    with_measures,
)

_NUM_LEXICAL_FEATURES = 8
_NUM_FEATURES = _NUM_LEXICAL_FEATURES + len(CHARACTER_CLASSES)
_SPLICED_LINES = 64


@dataclass(frozen=True)
class LineCRF:
    """A fitted CRF. ``transitions[a, b]`` is the potential of label ``b`` following ``a``, where 1 means good."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add the document ``score`` and ``line_scores``, the probability that each non-blank line is good.

        Scores depend only on the text, which is not truncated. Null or blank texts score 0. Rows are scored
        independently without a shuffle, so duplicates get the same score. Existing columns with either name are
        overwritten.
        """
        return with_measures(
            documents, "score double, line_scores array<double>", self._scores
        )

    def _scores(self, texts: Sequence[bytes]) -> Iterator[tuple]:
        lines_per_doc = [_split_lines(text) for text in texts]
        line_counts = np.array([len(lines) for lines in lines_per_doc])
        features = np.concatenate(
            [
                _add_neighbour_features(_extract_line_features(lines))
                for lines in lines_per_doc
            ]
        )
        marginals, _ = forward_backward(
            features @ self.weights + self.bias, line_counts, self.transitions
        )
        for lines, line_scores in zip(
            lines_per_doc, np.split(marginals, line_counts.cumsum()[:-1]), strict=True
        ):
            lengths = np.fromiter(map(len, lines), float)
            yield min(line_scores @ lengths / max(lengths.sum(), 1), 1.0), line_scores


def fit_line_field(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 10_000,
    max_lines: int = 100_000,
    penalty: float = 1e-4,
    steps: int = 80,
) -> LineCRF:
    """Fit the CRF on a bounded sample by maximising the per-line conditional log-likelihood with an L2 ``penalty``.

    The sample contains whole labelled documents, limited to ``max_documents`` documents and ``max_lines`` lines in
    total. If there are no training lines, the model predicts 0.5 for every line.
    """

    def extract_features(texts: Sequence[bytes]) -> Iterator[tuple]:
        return (
            (_extract_line_features(_split_lines(text)).astype(np.float32).ravel(),)
            for text in texts
        )

    with scratch_tables(documents.sparkSession) as store:
        sample = store(
            sample_labelled_documents(documents, labels, label, max_documents)
        )
        sample = sample_within_budget(
            sample, F.regexp_count("text", F.lit("\n")) + 1, max_lines, max_documents
        )
        rows = with_measures(sample, "features array<float>", extract_features).select(
            "draw", "label", "features"
        )
        rows = rows.toArrow().sort_by("draw")
    matrices = [
        _add_neighbour_features(values.reshape(-1, _NUM_FEATURES))
        for values in rows["features"].to_numpy()
    ]
    if not sum(map(len, matrices)):
        return LineCRF(np.zeros(3 * _NUM_FEATURES), 0.0, np.zeros((2, 2)))
    line_labels = np.repeat(
        rows["label"].to_numpy(), [len(matrix) for matrix in matrices]
    )
    return _fit_crf(np.concatenate(matrices, dtype=float), line_labels, penalty, steps)


def forward_backward(
    unary: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's marginal probability of label 1 and the expected transition counts.

    ``unary`` holds the concatenated log-odds potentials of several chains, and ``lengths`` the length of each chain.
    Messages are also log-odds, which keeps long chains numerically stable. Each step is vectorised across chains.
    """

    def compute_message(log_odds: np.ndarray, trans: np.ndarray) -> np.ndarray:
        return np.logaddexp(trans[0, 1], log_odds + trans[1, 1]) - np.logaddexp(
            trans[0, 0], log_odds + trans[1, 0]
        )

    ends = lengths.cumsum()
    forward, backward = unary.copy(), unary.copy()
    for step in range(1, lengths.max(initial=0)):
        is_active = lengths > step
        forward_idx = (ends - lengths + step)[is_active]
        backward_idx = (ends - 1 - step)[is_active]
        forward[forward_idx] += compute_message(forward[forward_idx - 1], transitions)
        backward[backward_idx] += compute_message(
            backward[backward_idx + 1], transitions.T
        )

    pair_starts = np.delete(np.arange(len(unary)), ends[lengths > 0] - 1)
    alpha = forward[pair_starts]
    beta = backward[pair_starts + 1]
    pairwise = np.stack(
        [np.zeros(len(pair_starts)), beta, alpha, alpha + beta]
    ) + transitions.reshape(4, 1)
    pairwise = np.exp(pairwise - pairwise.max(axis=0))
    return sigmoid(forward + backward - unary), (pairwise / pairwise.sum(axis=0)).sum(
        axis=1
    ).reshape(2, 2)


def _fit_crf(
    features: np.ndarray, targets: np.ndarray, penalty: float, steps: int
) -> LineCRF:
    # Floor the standard deviation so that a feature that is nearly constant in the sample cannot dominate at inference.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    features -= mean
    features /= std
    line_idx = np.arange(len(targets))
    lengths = np.bincount(line_idx // _SPLICED_LINES)
    successor_idx = line_idx[line_idx % _SPLICED_LINES > 0]
    observed = np.bincount(
        2 * targets[successor_idx - 1] + targets[successor_idx], minlength=4
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected = forward_backward(
            features @ params[5:] + params[4], lengths, params[:4].reshape(2, 2)
        )
        error = marginals - targets
        return (
            np.r_[expected.ravel() - observed, error.sum(), error @ features]
            / len(targets)
            + penalty * params
        )

    params = minimize_rprop(gradient, np.zeros(5 + features.shape[1]), steps)
    weights = params[5:] / std
    return LineCRF(weights, params[4] - weights @ mean, params[:4].reshape(2, 2))


def _split_lines(text: bytes) -> list[str]:
    return [
        line
        for line in map(str.strip, text.decode(errors="replace").split("\n"))
        if line
    ]


def _extract_line_features(lines: Sequence[str]) -> np.ndarray:
    """Return one row per line: its lexical features followed by the fraction of characters in each class."""
    occurrences, lexical_features = Counter(lines), []
    for previous_line, line in zip(["", *lines], lines, strict=False):
        words = line.split()
        lexical_features.append(
            (
                min(len(words), 200) ** 0.25,
                min(len(line) / len(words), 20),
                len(set(words)) / len(words),
                sum(map(eq, words, words[1:])) / len(words),
                line[0].isupper(),
                line[-1] in '.!?"。',
                1 - 1 / occurrences[line],
                line == previous_line,
            )
        )
    lengths = np.fromiter(map(len, lines), np.int64)
    n_classes = len(CHARACTER_CLASSES)
    bins = np.repeat(np.arange(len(lines)) * n_classes, lengths) + classify_code_points(
        to_code_points("".join(lines))
    )
    class_fractions = (
        np.bincount(bins, minlength=len(lines) * n_classes).reshape(-1, n_classes)
        / lengths[:, None]
    )
    return np.hstack(
        [np.array(lexical_features).reshape(-1, _NUM_LEXICAL_FEATURES), class_fractions]
    )


def _add_neighbour_features(features: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each row, padding with the first and last rows at the edges."""
    padded = np.concatenate([features[:1], features, features[-1:]])
    return np.hstack([features, padded[:-2], padded[2:]])
