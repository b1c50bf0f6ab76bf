"""Toxicity scoring using Spark ML gradient-boosted trees on a few dense features, with isotonic calibration.

No word list is bundled: the lexicon of words and stems is learned from the labels, in whatever languages they cover.
A lexicon overfits its training texts, so training features use out-of-fold lexicons to avoid target leakage.
The trees are then trained on all folds but one, and the calibration is fitted on the held-out fold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.execution import scratch_tables
from wryscope.llm.learning import sample_labelled_documents
from wryscope.llm.odd_sketch import OddSketcher
from wryscope.llm.texts import (
    CHARACTER_CLASSES,
    EMPHASIS,
    LOWER,
    PAUSE,
    SYMBOL,
    UPPER,
    classify_code_points,
    to_code_points,
    with_measures,
)
from wryscope.operators.ranking import top_n_per_group

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros".split()
)
FEATURES = (
    *(
        f"{kind}_{measure}"
        for kind in ("word", "stem")
        for measure in ("density", "variety", "evidence")
    ),
    "second_person_rate",
    "second_person_proximity",
    "obfuscated_word_rate",
    "capital_rate",
    "emphasis_rate",
    "punctuation_rate",
    "symbol_rate",
    "stretched_letter_rate",
)

# Map leetspeak digits and symbols back to letters.
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"\w++(?:[@$!*]++\w++)*+")
_STEM_LENGTH = 5
_NUM_FOLDS = 5
_MIN_EVIDENCE = 4.0
_VOTES_PER_TEXT = 3
_ROWS_PER_TRAINING_TASK = 10_000

# Maps each word or stem (marked by a trailing hyphen) to its log-likelihood ratio for the toxic class.
Lexicon = Mapping[str, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, boosted trees and calibration model. Without trees, any text with words scores ``base_rate``."""

    lexicon: Lexicon
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability that ``text`` as a whole is toxic.

        Texts that are null or have no words score 0. Rows are scored independently, with no shuffle or deduplication.
        """
        df = documents.select(
            F.struct("*").alias("document"), "text", F.lit(0).alias("fold")
        )
        df = _with_features(df, [self.lexicon])
        if self.trees:
            df = self.calibration.transform(self.trees.transform(df))
        score = F.when(
            F.col("has_words"), F.col("score") if self.trees else self.base_rate
        ).otherwise(0.0)
        passthrough_cols = (
            F.col("document")[name].alias(name)
            for name in documents.columns
            if name.lower() != "score"
        )
        return df.select(*passthrough_cols, score.alias("score"))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on up to ``max_documents`` labelled documents, with up to ``max_terms`` lexicon terms.

    If either class has fewer than five texts, skip training and return a model that predicts the smoothed base rate.
    """
    with scratch_tables(documents.sparkSession) as store:
        sample = sample_labelled_documents(documents, labels, label, max_documents)
        sample = store(
            sample.select(F.xxhash64("doc_id", "text").alias("draw"), "label", "text")
        )
        deduplicated = (
            _drop_near_duplicates(sample)
            .toArrow()
            .sort_by([("label", "ascending"), ("draw", "ascending")])
        )
        folds = deduplicated.append_column(
            "fold", [np.arange(len(deduplicated)) % _NUM_FOLDS]
        )
        class_counts = np.zeros((_NUM_FOLDS + 1, 2), int)
        np.add.at(
            class_counts, (folds["fold"].to_numpy(), folds["label"].to_numpy()), 1
        )
        n_clean, n_toxic = class_counts.sum(axis=0).tolist()
        base_rate = (n_toxic + 0.5) / (n_clean + n_toxic + 2)
        if min(n_clean, n_toxic) < _NUM_FOLDS:
            return ToxicityModel({}, base_rate)

        sample = sample.join(
            F.broadcast(documents.sparkSession.createDataFrame(folds.drop("label"))),
            "draw",
        )
        terms = store(
            with_measures(sample, "terms array<string>", _extract_distinct_terms).drop(
                "text"
            )
        )
        lexicons = _fit_fold_lexicons(
            terms,
            (n_toxic - class_counts[:, 1])
            / (n_clean + n_toxic - class_counts.sum(axis=1)),
            max_terms,
        )
        features_df = store(
            _with_features(sample, lexicons).select("draw", "fold", "label", "features")
        )
        features_df = features_df.coalesce(
            math.ceil((n_clean + n_toxic) / _ROWS_PER_TRAINING_TASK)
        )
        gbt = GBTClassifier(
            maxIter=trees,
            maxDepth=depth,
            stepSize=0.2,
            maxBins=128,
            minInstancesPerNode=3,
            seed=0,
        )
        gbt_model = (
            gbt.fit(features_df.filter(F.col("fold") > 0))
            .setPredictionCol("")
            .setProbabilityCol("")
        )
        isotonic = IsotonicRegression(
            featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
        )
        calibration = isotonic.fit(
            gbt_model.transform(features_df.filter(F.col("fold") == 0))
        )
    return ToxicityModel(lexicons[-1], base_rate, gbt_model, calibration)


def extract_text_features(text: str, lexicon: Lexicon) -> list[float] | None:
    """Return the feature values in ``FEATURES`` order, or None if the text has no words."""
    words, n_obfuscated = _words(text)
    if not words:
        return None
    distinct_words = set(words)
    word_hits = {word: lexicon[word] for word in distinct_words & lexicon.keys()}
    stem_hits = {
        word: lexicon[stem]
        for word in distinct_words
        if (stem := word[:_STEM_LENGTH] + "-") in lexicon
    }

    def find_positions(targets: Mapping | set) -> np.ndarray:
        return np.flatnonzero(
            np.fromiter(map(targets.__contains__, words), bool) if targets else []
        )

    features, hit_positions = [], []
    for hits in (word_hits, stem_hits):
        hit_positions.append(find_positions(hits))
        features += [
            len(hit_positions[-1]) / len(words),
            len(hits),
            max(hits.values(), default=0.0),
        ]
    pronoun_positions = find_positions(distinct_words & SECOND_PERSON)
    features += [
        len(pronoun_positions) / len(words),
        _second_person_proximity(np.concatenate(hit_positions), pronoun_positions),
        n_obfuscated / len(words),
    ]

    code_points = to_code_points(text)
    char_classes = classify_code_points(code_points)
    counts = np.bincount(char_classes, minlength=len(CHARACTER_CLASSES))
    is_elongated = (
        (code_points[2:] == code_points[1:-1])
        & (code_points[2:] == code_points[:-2])
        & (char_classes[2:] <= UPPER)
    )
    rates = np.array(
        [
            counts[EMPHASIS],
            counts[PAUSE],
            counts[SYMBOL],
            np.count_nonzero(is_elongated),
        ]
    ) / len(words)
    return [*features, counts[UPPER] / max(counts[UPPER] + counts[LOWER], 1), *rates]


def _words(text: str) -> tuple[list[str], int]:
    """Return the lowercased words with leetspeak normalized, and the number of obfuscated words."""
    words = _WORD.findall(text.lower())
    if "".join(words).isalpha():
        return words, 0
    obfuscated = {word for word in words if not word.isalpha() and not word.isdigit()}
    normalized = [
        word.translate(_LEETSPEAK_TRANSLATION) if word in obfuscated else word
        for word in words
    ]
    return normalized, sum(map(obfuscated.__contains__, words))


def _second_person_proximity(
    hit_positions: np.ndarray, pronoun_positions: np.ndarray
) -> float:
    """Return the inverse minimum word distance from a lexicon hit to a second-person word, or 0 if either is absent."""
    if not len(hit_positions) or not len(pronoun_positions):
        return 0.0
    next_indices = pronoun_positions.searchsorted(hit_positions)
    return 1 / max(
        np.abs(
            pronoun_positions.take([next_indices - 1, next_indices], mode="clip")
            - hit_positions
        ).min(),
        1,
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return ``draw`` and ``label`` for texts with the smallest ``draw`` of their label in all their MinHash buckets.

    Near-duplicates of a toxic text would otherwise make its harmless words look toxic.
    """
    fingerprints = OddSketcher().fingerprints
    banded = with_measures(
        sample,
        "bands array<bigint>",
        lambda texts: (row[-1:] for row in fingerprints(texts)),
    )
    bands = banded.select(
        "draw",
        "label",
        F.size("bands").alias("n_bands"),
        F.explode("bands").alias("band"),
    )
    representatives = bands.groupBy("band", "label", "n_bands").agg(
        F.min("draw").alias("draw")
    )
    return (
        representatives.groupBy("draw", "label", "n_bands")
        .count()
        .filter("count = n_bands")
        .select("draw", "label")
    )


def _extract_distinct_terms(texts: Sequence[bytes]) -> Iterator[tuple]:
    for text in texts:
        words = set(_words(text.decode(errors="replace"))[0])
        yield (
            [
                *words,
                *{
                    word[:_STEM_LENGTH] + "-"
                    for word in words
                    if len(word) >= _STEM_LENGTH
                },
            ],
        )


def _fit_fold_lexicons(
    documents: DataFrame, toxic_priors: np.ndarray, max_terms: int
) -> list[dict[str, float]]:
    """Fit one out-of-fold lexicon per fold, followed by one lexicon on all folds.

    A candidate term occurs in at least two toxic texts, and far more often in them than expected by chance. Each
    toxic text then votes for its top-scoring candidates, filtering out terms that merely co-occur with real insults.
    """
    terms = documents.select("draw", "fold", "label", F.explode("terms").alias("term"))
    term_counts = terms.groupBy("term").agg(
        *(
            _counts_excluding_fold(*fold_prior)
            for fold_prior in enumerate(toxic_priors.tolist())
        )
    )
    n_toxic = F.col("toxic")
    n_total = F.col("seen")
    prior = F.col("share")
    rate = F.try_divide(n_toxic, n_total)
    log_likelihood_ratio = n_toxic * F.log(rate / prior) + F.coalesce(
        (n_total - n_toxic) * F.log((1 - rate) / (1 - prior)), F.lit(0.0)
    )
    candidates = (
        term_counts.filter(F.col(f"without_{_NUM_FOLDS}.toxic") >= 2)
        .select(
            "term",
            F.posexplode(F.array(*term_counts.columns[1:])).alias("left_out", "counts"),
        )
        .select("term", "left_out", "counts.*")
        .filter((n_toxic >= 2) & (2 * n_toxic >= n_total * (1 + prior)))
        .select("term", "left_out", log_likelihood_ratio.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    order_by = [F.desc("evidence"), "term"]
    candidates = top_n_per_group(candidates, ["left_out"], order_by, max_terms).drop(
        "rank"
    )
    matches = (
        terms.filter(F.col("label") == 1)
        .join(F.broadcast(candidates), "term")
        .filter("fold != left_out")
    )
    votes = top_n_per_group(matches, ["left_out", "draw"], order_by, _VOTES_PER_TEXT)
    lexicons: list[dict[str, float]] = [{} for _ in toxic_priors]
    for held_out_fold, term, score in (
        votes.select("left_out", "term", "evidence").distinct().collect()
    ):
        lexicons[held_out_fold][term] = score
    return lexicons


def _counts_excluding_fold(fold: int, toxic_prior: float) -> Column:
    is_train = F.col("fold") != fold
    n_toxic = F.count_if(is_train & (F.col("label") == 1)).alias("toxic")
    n_total = F.count_if(is_train).alias("seen")
    return F.struct(n_toxic, n_total, F.lit(toxic_prior).alias("share")).alias(
        f"without_{fold}"
    )


def _with_features(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Add ``has_words`` and the ``features`` vector, computed with the lexicon for each row's ``fold``."""

    def extract_features(
        texts: Sequence[bytes], folds: Sequence[int]
    ) -> Iterator[tuple]:
        for text, fold in zip(texts, folds, strict=True):
            features = extract_text_features(
                text.decode(errors="replace"), lexicons[fold]
            )
            yield features is not None, np.array(features or [0] * len(FEATURES), float)

    features_df = with_measures(
        df, "has_words boolean, features array<double>", extract_features, "fold"
    )
    return features_df.withColumn("features", array_to_vector("features"))
