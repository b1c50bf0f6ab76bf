"""A classifier that bundles fitted features with a Spark ML model for prediction, inspection and persistence."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.columns import STYLE_MEASURES, TEXT
from wryscope.functions.literals import array_literal
from wryscope.models.features import FEATURE_SETS, FeatureSet
from wryscope.models.training import (
    Learner,
    count_classes,
    fit_model,
    materialize_vectors,
    with_predictions,
)
from wryscope.operators.preparation import is_long_enough, with_cleaned_text, with_style
from wryscope.operators.ranking import top_n_per_group
from wryscope.operators.sampling import SEED
from wryscope.operators.scaling import StyleScaler
from wryscope.operators.tfidf import Vocabulary
from wryscope.sources.store import StoredTable

_STORAGE_SCHEMA = pa.schema(
    {
        "feature_set": pa.string(),
        "model_folder": pa.string(),
        "terms": pa.list_(pa.string()),
        **dict.fromkeys(("idf", "centres", "divisors"), pa.list_(pa.float64())),
    }
)


@dataclass(frozen=True)
class Classifier:
    """A text classifier consisting of a fitted feature set and a trained model."""

    features: FeatureSet
    model: Model

    @classmethod
    def fit(
        cls, df: DataFrame, features: FeatureSet, learner: Learner, seed: int = SEED
    ) -> Classifier:
        """Train on all rows of the labelled ``df``."""
        n_rows, (class_counts,) = count_classes(df, [F.lit(True)])
        vectors = materialize_vectors(df, features, n_rows)
        return cls(
            features,
            fit_model(vectors, features.vector_size, class_counts, learner, seed),
        )

    def predict(
        self, corpus: DataFrame, *passthrough_cols: str, in_bulk: bool = False
    ) -> DataFrame:
        """Return ``passthrough_cols``, ``score`` and the ``predicted`` label for each row of a processed corpus.

        Rows stay in the JVM unless they are vectorized with ``in_bulk``, which is faster on large tables.
        """
        vectors = (
            self.features.vectors_in_bulk(corpus, *passthrough_cols)
            if in_bulk
            else self.features.with_vector(corpus)
        )
        return with_predictions(
            vectors.select(*passthrough_cols, "features"), self.model
        ).drop("features")

    def classify(self, texts: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Preprocess a batch or stream of raw texts and run ``predict``. Null or too-short texts get null results."""
        processed = with_style(
            with_cleaned_text(
                texts.select(*passthrough_cols, F.coalesce(TEXT, F.lit("")).alias(TEXT))
            )
        )
        scored = self.predict(
            processed.withColumn("usable", is_long_enough()),
            *passthrough_cols,
            "usable",
        )
        prediction_cols = (
            F.when(F.col("usable"), F.col(name)).alias(name)
            for name in ("score", "predicted")
        )
        return scored.select(*passthrough_cols, *prediction_cols)

    def explain(self, corpus: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Decompose a linear model's margin for each text into ``intercept``, ``word_part`` and ``style_part``.

        ``top_term`` has the largest absolute contribution (lowest index on ties), or is null if no term matches.
        """
        term_coefs, style_coefs = (
            array_literal(values, "double") for values in self._coefficients()
        )
        terms = array_literal(self._terms(), "string")

        def sum_array(values: Column) -> Column:
            return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

        def build_contribution(index: Column, weight: Column) -> Column:
            value = F.get(term_coefs, index) * weight
            return F.struct(
                (-F.abs(value)).alias("order"),
                index.alias("index"),
                value.alias("value"),
            )

        contributions = self.features.vectorize(corpus).withColumn(
            "parts", F.zip_with("indices", "weights", build_contribution)
        )
        return contributions.select(
            *passthrough_cols,
            F.lit(self.model.intercept).alias("intercept"),
            sum_array(F.col("parts.value")).alias("word_part"),
            sum_array(
                F.zip_with("measures", style_coefs, lambda value, coef: value * coef)
            ).alias("style_part"),
            F.get(terms, F.array_min("parts")["index"]).alias("top_term"),
            F.array_min("parts")["value"].alias("top_contribution"),
        )

    def token_coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's signed ``coefficient`` for every ``token`` in the vocabulary."""
        table = pa.table(
            {"token": self._terms(), "coefficient": self._coefficients()[0]}
        )
        return spark.createDataFrame(table, "token string, coefficient double")

    def style_coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``feature`` and ``coefficient`` rows for a linear model's scaled style measures and intercept."""
        values = [*self._coefficients()[1], self.model.intercept]
        return spark.createDataFrame(
            pa.table({"feature": [*STYLE_MEASURES, "intercept"], "coefficient": values})
        )

    def save(self, table: StoredTable) -> None:
        """Save the model as a Spark ML pipeline, then commit it by writing one row with its path and features."""
        row = {
            "feature_set": self.features.name,
            "model_folder": f"models/{uuid.uuid4().hex}",
        }
        PipelineModel([self.model]).save(f"{table.location}/{row['model_folder']}")
        if self.features.vocabulary is not None:
            row |= {
                "terms": self._terms(),
                "idf": self.features.vocabulary.terms["idf"].tolist(),
            }
        if self.features.scaler is not None:
            row |= {
                "centres": self.features.scaler.centres,
                "divisors": self.features.scaler.divisors,
            }
        table.replace(
            table.spark.createDataFrame(pa.Table.from_pylist([row], _STORAGE_SCHEMA))
        )

    @classmethod
    def load(cls, table: StoredTable) -> Classifier:
        """Load the classifier most recently written by ``save``."""
        row = table.read().first()
        term_kind, has_style = FEATURE_SETS[row["feature_set"]]
        features = FeatureSet(
            row["feature_set"],
            (
                Vocabulary(
                    term_kind, pd.DataFrame({"term": row["terms"], "idf": row["idf"]})
                )
                if term_kind
                else None
            ),
            (
                StyleScaler(tuple(row["centres"]), tuple(row["divisors"]))
                if has_style
                else None
            ),
        )
        return cls(
            features,
            PipelineModel.load(f"{table.location}/{row['model_folder']}").stages[0],
        )

    def _terms(self) -> list[str]:
        return (
            []
            if self.features.vocabulary is None
            else self.features.vocabulary.terms["term"].tolist()
        )

    def _coefficients(self) -> tuple[list[float], list[float]]:
        values = self.model.coefficients.toArray().tolist()
        n_terms = self.features.n_terms
        return values[:n_terms], values[n_terms : n_terms + self.features.n_measures]


def top_tokens_by_coefficient(coefficients: DataFrame, count: int = 20) -> DataFrame:
    """Return the tokens most indicative of each ``side`` ('sarcastic' and 'normal'), ranked from 1."""
    class_scores = F.stack(
        F.lit(2),
        F.lit("sarcastic"),
        F.col("coefficient"),
        F.lit("normal"),
        -F.col("coefficient"),
    )
    ranked = top_n_per_group(
        coefficients.select("*", class_scores.alias("side", "push")),
        ["side"],
        [F.desc("push"), "token"],
        count,
    )
    return ranked.select("side", "rank", "token", "coefficient")
