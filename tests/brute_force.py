"""Dense, single-node reference implementations of the features and linear models, plus a small synthetic corpus."""

import math
import random
from collections import Counter

import numpy as np

from tests.helpers import make_df
from wryscope.columns import STYLE_MEASURES
from wryscope.execution import materialize
from wryscope.functions.terms import NGRAM_SIZES
from wryscope.models.features import FEATURE_SETS
from wryscope.operators.preparation import process_texts

FILLER_WORDS = [
    prefix + suffix
    for prefix in "bcdfg"
    for suffix in ("ab", "eck", "il", "on", "up", "ust")
]
CUE_WORDS = {
    "news": (["report", "senate"], ["area", "totally"]),
    "gen": (["evidence", "senate"], ["yeah", "totally"]),
}


def make_synthetic_texts(source, n_rows):
    """Generate (id, text, label) rows where cue words and exclamation marks predict the label. Includes edge cases."""
    rng = random.Random(source)
    rows = [
        (-1, "a b c", 1),
        (-2, "same words twice", 0),
        (-3, "same words twice", 1),
        (-4, "long text " * 300, 0),
    ]
    for row_id in range(n_rows - len(rows)):
        label = int(rng.random() < 0.4)
        cues = [
            rng.choice(CUE_WORDS[source][label if rng.random() < 0.85 else 1 - label])
            for _ in range(2)
        ]
        words = rng.sample(cues + rng.choices(FILLER_WORDS, k=6), rng.randint(4, 8))
        rows.append(
            (row_id, " ".join(words) + "!" * (rng.random() < 0.1 + 0.3 * label), label)
        )
    return rows


def make_synthetic_corpus(spark, source, n_rows):
    texts_df = make_df(
        spark,
        make_synthetic_texts(source, n_rows),
        "row_id bigint, headline string, is_sarcastic int",
    )
    return materialize(process_texts(texts_df).coalesce(2))


def _count_terms(texts, ngram_kind):
    for text in texts:
        tokens = [word for word in text.split() if len(word) > 1]
        yield Counter(
            " ".join(tokens[i : i + n])
            for n in NGRAM_SIZES[ngram_kind]
            for i in range(len(tokens) - n + 1)
        )


def build_feature_matrix(feature_set, train_pdf, input_pdf, scale=True):
    """Fit the feature set on ``train_pdf`` and return the feature matrix for ``input_pdf`` (both pandas DataFrames)."""
    ngram_kind, has_style = FEATURE_SETS[feature_set]
    blocks = []
    if ngram_kind:
        doc_freq = Counter(
            term
            for counts in _count_terms(train_pdf["cleaned_headline"], ngram_kind)
            for term in counts
        )
        idf = {
            term: math.log((1 + len(train_pdf)) / (1 + doc_freq[term])) + 1
            for term in sorted(doc_freq)
        }
        tfidf = np.array(
            [
                [
                    (1 + math.log(counts[term])) * idf[term] if term in counts else 0
                    for term in idf
                ]
                for counts in _count_terms(input_pdf["cleaned_headline"], ngram_kind)
            ]
        )
        blocks.append(
            tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)
        )
    if has_style:
        train_style, style = (
            pdf[list(STYLE_MEASURES)].to_numpy(float) for pdf in (train_pdf, input_pdf)
        )
        blocks.append(
            (style - train_style.mean(0))
            / np.where(train_style.std(0) > 0, train_style.std(0), 1)
            if scale
            else style
        )
    return np.hstack(blocks)


def fit_reference_coefficients(x, labels, learner):
    """Fit coefficients (intercept last) with the damped Newton method. 'SVM' uses the squared hinge loss."""
    x, signs = np.column_stack([x, np.ones(len(x))]), 2 * labels - 1
    costs = learner.param * (
        len(labels) / 2 / np.bincount(labels)[labels]
        if learner.balanced
        else np.ones(len(x))
    )
    penalty = np.append(np.ones(x.shape[1] - 1), 0)

    def evaluate_objective(coefs):
        margins = signs * (x @ coefs)
        if learner.model == "LR":
            error_probs = np.exp(-np.logaddexp(0, margins))
            losses = np.logaddexp(0, -margins)
            derivatives = -error_probs
            curvatures = error_probs * (1 - error_probs)
        else:
            slack = np.maximum(1 - margins, 0)
            losses = slack**2
            derivatives = -2 * slack
            curvatures = 2.0 * (slack > 0)
        return (
            costs @ losses + penalty @ coefs**2 / 2,
            x.T @ (costs * derivatives * signs) + penalty * coefs,
            costs * curvatures,
        )

    coefs = np.zeros(x.shape[1])
    for _ in range(60):
        objective, gradient, curvatures = evaluate_objective(coefs)
        step = np.linalg.solve(x.T * curvatures @ x + np.diag(penalty), gradient)
        if gradient @ step < 1e-16:
            break
        while evaluate_objective(coefs - step)[0] > objective + 1e-9:
            step /= 2
        coefs -= step
    return coefs


def compute_reference_margins(x, labels, train_mask, learner):
    """Fit on the rows selected by ``train_mask`` and return the margins for all rows of ``x``."""
    coefs = fit_reference_coefficients(x[train_mask], labels[train_mask], learner)
    return x @ coefs[:-1] + coefs[-1]


def compute_hinge_margins(x, labels, train_mask, cost):
    """Fit a hinge-loss SVM on the training rows with SMO (maximal violating pair) and return margins for all rows."""
    x_train = x[train_mask]
    signs = 2.0 * labels[train_mask] - 1
    gram = x_train @ x_train.T
    duals = np.zeros(len(signs))
    gradient = signs.copy()
    lower = np.minimum(cost * signs, 0)
    upper = np.maximum(cost * signs, 0)
    while True:
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return x @ (duals @ x_train) + gradient[i]
        curvature = max(gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12)
        step = min(
            (gradient[i] - gradient[j]) / curvature,
            upper[i] - duals[i],
            duals[j] - lower[j],
        )
        duals[[i, j]] += step, -step
        gradient -= step * (gram[i] - gram[j])


def compute_reference_f1(x, labels, train_mask, test_mask, learner):
    predicted = compute_reference_margins(x, labels, train_mask, learner)[test_mask] > 0
    actual = labels[test_mask] == 1
    return 2 * (predicted & actual).sum() / max(predicted.sum() + actual.sum(), 1)
