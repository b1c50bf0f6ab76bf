"""The five feature sets compared in the experiments: TF-IDF features, style features, or both."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wryscope.columns import STYLE_MEASURES
from wryscope.execution import run_concurrently
from wryscope.functions.literals import array_literal
from wryscope.operators.scaling import StyleScaler
from wryscope.operators.tfidf import VOCABULARY_SIZE, Vocabulary, vocabulary_table

# Feature set name -> (vocabulary kind or None, whether to append the style measures).
FEATURE_SETS = {
    "style": (None, True),
    "unigram": ("unigram", False),
    "unigram_style": ("unigram", True),
    "bigram": ("bigram", False),
    "unigram_bigram": ("unigram_bigram", False),
}


@dataclass(frozen=True)
class FeatureSet:
    """A fitted vectorizer that maps texts to sparse vectors: TF-IDF weights, then scaled style measures."""

    name: str
    vocabulary: Vocabulary | None
    scaler: StyleScaler | None

    @property
    def n_terms(self) -> int:
        """The number of term features, which come first in the vector."""
        return 0 if self.vocabulary is None else len(self.vocabulary)

    @property
    def n_measures(self) -> int:
        """The number of style measures, which come last in the vector."""
        return 0 if self.scaler is None else len(STYLE_MEASURES)

    @property
    def vector_size(self) -> int:
        """The size of the vectors from ``with_vector``. Spark ML needs at least one feature, even if always 0."""
        return max(self.n_terms + self.n_measures, 1)

    def measures(self) -> Column:
        """Return the scaled style measures as an array column."""
        return F.array(*(() if self.scaler is None else self.scaler.columns())).cast(
            "array<double>"
        )

    def vectorize(self, corpus: DataFrame, in_bulk: bool = False) -> DataFrame:
        """Add sparse term ``indices`` and ``weights``, and dense ``measures``. Supports streaming DataFrames.

        ``in_bulk`` produces the same vectors faster on large tables, but transfers the texts out of the JVM.
        """
        if self.vocabulary is None:
            empty_terms = {
                "indices": F.array().cast("array<int>"),
                "weights": F.array().cast("array<double>"),
            }
            return corpus.withColumns({**empty_terms, "measures": self.measures()})
        with_weights = (
            self.vocabulary.with_weights_in_bulk
            if in_bulk
            else self.vocabulary.with_weights
        )
        return with_weights(corpus).drop("tf").withColumn("measures", self.measures())

    def sparse_vector(self) -> list[Column]:
        """Combine the output of ``vectorize`` into one sparse vector: ``n_features``, ``indices`` and ``weights``."""
        size = self.n_terms + self.n_measures
        return [
            F.lit(size).alias("n_features"),
            F.concat(
                "indices", array_literal(list(range(self.n_terms, size)), "int")
            ).alias("indices"),
            F.concat("weights", self.measures()).alias("weights"),
        ]

    def with_vector(self, corpus: DataFrame) -> DataFrame:
        """Add the ``features`` column used by Spark ML estimators and models. Supports streaming DataFrames."""
        if self.vocabulary is None:
            return corpus.withColumn("features", array_to_vector(self.measures()))
        # Spark SQL has no constructor for sparse ML vectors, but it can parse their struct representation from JSON.
        parsed = F.from_json(
            F.to_json(F.array(self._stored_form())), ArrayType(VectorUDT())
        )
        return self.vectorize(corpus).select(
            *corpus.columns, F.explode(parsed).alias("features")
        )

    def vectors_in_bulk(self, corpus: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Return ``keep_cols`` and the same ``features`` column as ``with_vector``, optimised for large tables."""
        if self.vocabulary is None:
            return self.with_vector(corpus).select(*keep_cols, "features")
        struct_df = self.vectorize(corpus, in_bulk=True).select(
            *keep_cols, self._stored_form().alias("features")
        )
        # Arrow transfers ML vectors as structs, so an identity map with a VectorUDT output schema converts them.
        return struct_df.mapInArrow(
            lambda batches: batches, struct_df.schema[:-1].add("features", VectorUDT())
        )

    def _stored_form(self) -> Column:
        _, indices, weights = self.sparse_vector()
        vector_type = F.lit(0).cast("byte").alias("type")
        size = F.lit(self.vector_size).alias("size")
        return F.struct(vector_type, size, indices, weights.alias("values"))


def fit_feature_sets(
    corpus: DataFrame,
    names: Iterable[str] = FEATURE_SETS,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> dict[str, FeatureSet]:
    """Fit several feature sets on the same rows, computing term counts and style statistics only once."""
    specs = {name: FEATURE_SETS[name] for name in names}
    kinds = sorted({kind for kind, _ in specs.values() if kind})
    needs_style = any(has_style for _, has_style in specs.values())
    vocabularies, scaler = run_concurrently(
        [
            lambda: (
                Vocabulary.from_table(
                    vocabulary_table(corpus, kinds, vocabulary_size), kinds
                )
                if kinds
                else {}
            ),
            lambda: StyleScaler.fit(corpus) if needs_style else None,
        ]
    )
    return {
        name: FeatureSet(name, vocabularies.get(kind), scaler if has_style else None)
        for name, (kind, has_style) in specs.items()
    }


def vectorize_corpus(
    corpus: DataFrame, feature_sets: Iterable[FeatureSet], *key_cols: str
) -> DataFrame:
    """Build one sparse vector per text and feature set in a single pass. Style measures are stored even if 0."""
    by_vocabulary: dict[Vocabulary | None, list[FeatureSet]] = {}
    for features in feature_sets:
        by_vocabulary.setdefault(features.vocabulary, []).append(features)
    wide_df = corpus
    for group in by_vocabulary.values():
        vectors = (
            F.struct(
                F.lit(features.name).alias("feature_set"), *features.sparse_vector()
            ).alias(f"_{features.name}")
            for features in group
        )
        wide_df = group[0].vectorize(wide_df).select(*wide_df.columns, *vectors)
    return wide_df.select(
        *key_cols, F.inline(F.array(*wide_df.columns[len(corpus.columns) :]))
    )
