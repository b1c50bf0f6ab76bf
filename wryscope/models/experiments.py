"""Modelling study settings, and experiments that return DataFrames without saving results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import KEY, LABEL, ROW_ID, SOURCE
from wryscope.execution import run_concurrently, materialize
from wryscope.functions import metrics
from wryscope.models import selection
from wryscope.models.classifier import Classifier
from wryscope.models.features import FEATURE_SETS, FeatureSet, fit_feature_sets
from wryscope.models.forest import SPLITS_PER_LEVEL
from wryscope.models.training import FOREST_DEPTH, FOREST_ROWS, TOLERANCE, Learner
from wryscope.operators import evaluation, sampling
from wryscope.operators.ngrams import merge_term_counts, count_terms
from wryscope.operators.preparation import union_with_tag
from wryscope.operators.run_log import MODELS
from wryscope.operators.scaling import StyleScaler
from wryscope.operators.tfidf import VOCABULARY_SIZE, Vocabulary, select_vocabularies

# The main classifier: logistic regression on unigram and style features, with balanced class weights.
MAIN_FEATURES = "unigram_style"
MAIN_LEARNER = Learner("LR", 1.0, balanced=True)

# The model used for coefficient analysis and cross-domain transfer.
PROBE_LEARNER = Learner("LR", 1.0)

# Each feature set in training caches its vectors and holds its in-progress fits. Two are enough to saturate the cores.
MAX_CONCURRENT_FEATURE_SETS = 2


@dataclass(frozen=True)
class StudySettings:
    """Study configuration. ``defaults`` and ``grids`` hold each model family's default and candidate hyperparameters.

    By default, cross-validation fits vocabularies and scalers once on all rows. With ``features_per_fold`` it fits
    them on each outer training split, which avoids leakage but cannot share work between folds.

    Models are fitted by Spark ML. The two sweeps and the cross-validation of logistic models, whose optima are the
    same either way, use ``wryscope.models.batched`` unless ``batched_sweeps`` is disabled. Its trees split only the
    ``batched_splits_per_level`` highest-impurity leaves per level, whereas Spark ML splits all of them.
    """

    feature_sets: Sequence[str] = tuple(FEATURE_SETS)
    models: Sequence[str] = MODELS
    defaults: Mapping[str, float] = field(
        default_factory=lambda: {"LR": 1.0, "SVM": 1.0, "RF": 100}
    )
    grids: Mapping[str, Sequence[float]] = field(
        default_factory=lambda: {
            "LR": (0.01, 0.1, 1.0, 10.0, 100.0),
            "SVM": (0.01, 0.1, 1.0, 10.0),
            "RF": (100, 200),
        }
    )
    balanced_families: Sequence[str] = ("LR", "RF")
    folds: int = sampling.OUTER_FOLDS
    inner_folds: int = sampling.INNER_FOLDS
    features_per_fold: bool = False
    vocabulary_size: int = VOCABULARY_SIZE
    forest_depth: int = FOREST_DEPTH
    forest_rows: int = FOREST_ROWS
    tolerance: float = TOLERANCE
    batched_sweeps: bool = True
    batched_splits_per_level: int = SPLITS_PER_LEVEL
    seed: int = sampling.SEED

    def learner(self, model: str, param: float | None = None) -> Learner:
        """Build a learner for the combined corpus, using the model family's default if ``param`` is None."""
        value = self.defaults[model] if param is None else param
        limits = {
            "forest_depth": self.forest_depth,
            "forest_rows": self.forest_rows,
            "tolerance": self.tolerance,
        }
        return Learner(model, value, balanced=model in self.balanced_families, **limits)

    def candidates(self, *models: str) -> list[Learner]:
        """Return a learner for every grid point of the given model families."""
        return [
            self.learner(model, param)
            for model in models
            for param in self.grids[model]
        ]


class TrainingSet:
    """Labelled training data that caches its fitted feature sets and classifiers to avoid refitting."""

    def __init__(self, df: DataFrame, settings: StudySettings = StudySettings()):
        self.rows = df
        self.settings = settings
        self._feature_sets: dict[str, FeatureSet] = {}
        self._classifiers: dict[tuple[str, Learner], Classifier] = {}

    def feature_sets(self, *names: str) -> list[FeatureSet]:
        """Return the named feature sets, fitted on demand. Request several at once to count terms in one pass."""
        missing = [name for name in names if name not in self._feature_sets]
        self._feature_sets.update(
            fit_feature_sets(self.rows, missing, self.settings.vocabulary_size)
        )
        return [self._feature_sets[name] for name in names]

    def classifier(self, feature_set: str, learner: Learner) -> Classifier:
        """Return the cached classifier, fitting it on all rows on first use."""
        if (feature_set, learner) not in self._classifiers:
            fitted = Classifier.fit(
                self.rows, *self.feature_sets(feature_set), learner, self.settings.seed
            )
            self._classifiers[feature_set, learner] = fitted
        return self._classifiers[feature_set, learner]

    def cross_validate(
        self,
        feature_set: str,
        learners: Sequence[Learner],
        nested: bool = False,
        raw_style: bool = False,
        in_sweep: bool = False,
    ) -> DataFrame:
        """See ``selection.cross_validate``. Rows must have fold assignments. ``raw_style`` skips scaling."""
        settings = self.settings
        folds = range(self.settings.folds)
        validate = selection.cross_validate
        if settings.batched_sweeps and (
            in_sweep or all(learner.model == "LR" for learner in learners)
        ):
            validate = partial(
                selection.cross_validate_batched,
                splits_per_level=settings.batched_splits_per_level,
            )

        def evaluate_folds(
            training_set: TrainingSet, held_out_folds: Sequence[int]
        ) -> DataFrame:
            (features,) = training_set.feature_sets(feature_set)
            if raw_style and features.scaler:
                features = replace(features, scaler=StyleScaler())
            inner_folds = settings.inner_folds if nested else 0
            return validate(
                self.rows,
                features,
                learners,
                held_out_folds,
                inner_folds,
                settings.seed,
            )

        if not settings.features_per_fold:
            return evaluate_folds(self, folds)
        training_sets = {
            fold: TrainingSet(self.rows.filter(F.col("fold") != fold), settings)
            for fold in folds
        }
        fold_tasks = (
            partial(evaluate_folds, training_sets[fold], [fold]) for fold in folds
        )
        return reduce(
            DataFrame.unionByName,
            run_concurrently(fold_tasks, MAX_CONCURRENT_FEATURE_SETS),
        )


class Holdout(TrainingSet):
    """A train/test split of a combined corpus, with nested folds assigned to the training rows."""

    def __init__(self, corpus: DataFrame, settings: StudySettings = StudySettings()):
        self.all_rows = sampling.with_holdout(
            corpus, settings.folds, settings.inner_folds, seed=settings.seed
        )
        self.test_rows = self.all_rows.filter(F.col("split") == "test")
        super().__init__(self.all_rows.filter(F.col("split") == "train"), settings)

    def predict_all(
        self, learner: Learner, feature_set: str = MAIN_FEATURES
    ) -> DataFrame:
        """Return the score and predicted label for both training and test rows."""
        return self.classifier(feature_set, learner).predict(
            self.all_rows, *KEY, LABEL, "split", in_bulk=True
        )

    def test(self, learner: Learner, feature_set: str = MAIN_FEATURES) -> DataFrame:
        """Return the source, label, score and predicted label for the test rows."""
        return self.classifier(feature_set, learner).predict(
            self.test_rows, SOURCE, LABEL, in_bulk=True
        )

    def nested_counts(
        self, *models: str, feature_set: str = MAIN_FEATURES, in_sweep: bool = False
    ) -> DataFrame:
        """Run nested cross-validation over the hyperparameter grids of the given model families."""
        return self.cross_validate(
            feature_set,
            self.settings.candidates(*models),
            nested=True,
            in_sweep=in_sweep,
        )


def evaluate_by_domain(predictions: DataFrame) -> DataFrame:
    """Compute the row count, confusion counts, F1 and accuracy for each domain ``slice`` and for 'all'."""
    slices = evaluation.metrics_by_domain(
        evaluation.confusion_counts(predictions, [SOURCE])
    )
    return slices.select(
        "slice", "n", *metrics.CONFUSION_MATRIX_CELLS, "f1", "accuracy"
    )


def transfer_confusion_counts(
    training_set: TrainingSet, corpus: DataFrame, learner: Learner = PROBE_LEARNER
) -> DataFrame:
    """Compute confusion counts per ``feature_set`` on a corpus not used to fit the features or the model."""
    names = training_set.settings.feature_sets
    training_set.feature_sets(*names)

    def evaluate_feature_set(name: str) -> DataFrame:
        return evaluation.confusion_counts(
            training_set.classifier(name, learner).predict(corpus, LABEL, in_bulk=True),
            [],
        )

    tables = run_concurrently(
        (partial(evaluate_feature_set, name) for name in names),
        MAX_CONCURRENT_FEATURE_SETS,
    )
    return union_with_tag(dict(zip(names, tables, strict=True)), "feature_set")


def grid_search(
    holdout: Holdout, model: str, feature_set: str = MAIN_FEATURES
) -> DataFrame:
    """Cross-validate a model family's grid on the training rows, then refit and test the ``chosen`` candidate."""
    counts = holdout.cross_validate(feature_set, holdout.settings.candidates(model))
    ranked = materialize(selection.rank_candidates(counts))
    best_learner = holdout.settings.learner(
        model, ranked.filter("chosen").first()["param"]
    )
    (test_f1,) = (
        evaluation.confusion_counts(holdout.test(best_learner, feature_set), [])
        .select(metrics.f1())
        .first()
    )
    return ranked.withColumn("test_f1", F.when(F.col("chosen"), test_f1))


def compare_fit_scopes(
    df: DataFrame,
    feature_set: str,
    learner: Learner = PROBE_LEARNER,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Compare cross-validation metrics for features ``fitted_on`` 'all_rows' versus each 'training_part'."""

    def compute_metrics(per_fold: bool) -> DataFrame:
        training_set = TrainingSet(df, replace(settings, features_per_fold=per_fold))
        return evaluation.summarize_folds(
            training_set.cross_validate(feature_set, [learner]), []
        )

    all_rows_metrics, per_fold_metrics = run_concurrently(
        partial(compute_metrics, per_fold) for per_fold in (False, True)
    )
    return union_with_tag(
        {"all_rows": all_rows_metrics, "training_part": per_fold_metrics}, "fitted_on"
    )


def predict_out_of_fold(
    df: DataFrame,
    term_kind: str,
    learner: Learner = PROBE_LEARNER,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Predict each ``fold`` of ``df`` with a vocabulary and a model fitted only on the other folds."""
    counts = materialize(count_terms(df, term_kind, ["fold"]))

    def predict_fold(fold: int) -> DataFrame:
        is_train = F.col("fold") != fold
        table = select_vocabularies(
            merge_term_counts(counts.filter(is_train)),
            [term_kind],
            settings.vocabulary_size,
        )
        features = FeatureSet(
            term_kind, Vocabulary.from_table(table, [term_kind])[term_kind], None
        )
        classifier = Classifier.fit(
            df.filter(is_train), features, learner, settings.seed
        )
        return classifier.predict(
            df.filter(~is_train), ROW_ID, LABEL, "fold", in_bulk=True
        )

    fold_tasks = (partial(predict_fold, fold) for fold in range(settings.folds))
    return reduce(
        DataFrame.unionByName, run_concurrently(fold_tasks, MAX_CONCURRENT_FEATURE_SETS)
    )


def compare_token_coefficients(
    corpora: Mapping[str, DataFrame], settings: StudySettings = StudySettings()
) -> DataFrame:
    """Fit a unigram model per labelled corpus and full outer join the ``<name>_coefficient`` columns on ``token``."""

    def fit_coefficients(name: str) -> DataFrame:
        classifier = TrainingSet(corpora[name], settings).classifier(
            "unigram", PROBE_LEARNER
        )
        return classifier.token_coefficients(corpora[name].sparkSession).toDF(
            "token", f"{name}_coefficient"
        )

    tables = run_concurrently(partial(fit_coefficients, name) for name in corpora)
    return reduce(lambda left, right: left.join(right, "token", "full"), tables)
