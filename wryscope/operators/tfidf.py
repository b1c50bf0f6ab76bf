"""TF-IDF with a capped vocabulary, smoothed IDF, sublinear term frequency and L2 normalisation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wryscope.columns import CLEANED, SOURCE
from wryscope.execution import with_pushdown_barrier, materialize
from wryscope.functions.numbers import percent
from wryscope.functions.terms import NGRAM_SIZES, ngram_size, extract_ngrams
from wryscope.operators.ngrams import DOC_COUNT_SENTINEL, count_terms, with_tokens
from wryscope.operators.preparation import union_with_tag

VOCABULARY_SIZE = 10_000

# Terms are counted at full parallelism, then hashed into this many partitions to bound the final top-k merge.
_MERGED_BUCKETS = 16

# Spark ML rejects an empty vocabulary, so always append a placeholder that cannot match a real term.
_PLACEHOLDER_TERM = " "


def select_vocabularies(
    counts: DataFrame, kinds: Iterable[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Select the most frequent terms of each n-gram kind from ``count_terms`` output, with their index and IDF.

    Code point order breaks ties at the size limit and determines the indices.
    """
    is_doc_count_row = F.col("term") == DOC_COUNT_SENTINEL
    top_terms = {
        kind: counts.where(
            is_doc_count_row | ngram_size(F.col("term")).isin(*NGRAM_SIZES[kind])
        )
        .repartition(_MERGED_BUCKETS, F.xxhash64("term"))
        .orderBy(is_doc_count_row.desc(), F.desc("occurrences"), "term")
        .limit(size + 1)
        for kind in kinds
    }
    # The DOC_COUNT_SENTINEL row sorts before every real term.
    term_window = Window.partitionBy("vocabulary").orderBy("term")
    doc_count = F.first("n_texts").over(term_window)
    indexed = union_with_tag(top_terms, "vocabulary").select(
        "vocabulary",
        "term",
        (F.row_number().over(term_window) - 2).alias("term_index"),
        "occurrences",
        "n_texts",
        (F.log((1 + doc_count) / (1 + F.col("n_texts"))) + 1).alias("idf"),
    )
    return indexed.where(F.col("term_index") >= 0)


def vocabulary_table(
    corpus: DataFrame, kinds: Iterable[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Fit vocabularies for several n-gram kinds in one pass over the corpus."""
    kinds = list(kinds)
    counts = (
        count_terms(corpus, kinds[0])
        if len(kinds) == 1
        else materialize(count_terms(corpus, "unigram_bigram"))
    )
    return select_vocabularies(counts, kinds, size)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A fitted vocabulary: ``terms`` lists ``term`` and ``idf`` in index order.

    Its size is capped at fit time, so it can be sent to every task and TF-IDF weighting needs no shuffle.
    """

    kind: str
    terms: pd.DataFrame

    def __len__(self) -> int:
        return len(self.terms)

    @classmethod
    def from_table(
        cls, table: DataFrame, kinds: Iterable[str]
    ) -> dict[str, Vocabulary]:
        """Load the result of ``select_vocabularies``."""
        terms_pdf = (
            table.select("vocabulary", "term_index", "term", "idf")
            .toArrow()
            .to_pandas()
            .sort_values("term_index")
        )
        return {
            kind: cls(
                kind, terms_pdf.loc[terms_pdf["vocabulary"] == kind, ["term", "idf"]]
            )
            for kind in kinds
        }

    @classmethod
    def fit(
        cls, corpus: DataFrame, kind: str, size: int = VOCABULARY_SIZE
    ) -> Vocabulary:
        """Fit one vocabulary."""
        return cls.from_table(vocabulary_table(corpus, [kind], size), [kind])[kind]

    def with_counts(self, corpus: DataFrame) -> DataFrame:
        """Add each text's n-grams as ``terms`` and its in-vocabulary counts as the sparse vector ``term_counts``."""
        with_terms = (
            with_tokens(corpus)
            .withColumn("terms", extract_ngrams(F.col("tokens"), self.kind))
            .drop("tokens")
        )
        return self._counter.transform(with_terms)

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            [*self.terms["term"], _PLACEHOLDER_TERM], "terms", "term_counts"
        )

    def with_weights(self, corpus: DataFrame) -> DataFrame:
        """Add parallel arrays for each text's in-vocabulary terms: ascending ``indices``, ``tf`` and ``weights``."""
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense([*self.terms["idf"], 0.0]),
            inputCol="term_counts",
            outputCol="linear",
        )
        vectors = idf_scaler.transform(
            self.with_counts(corpus).withMetadata("term_counts", {})
        )
        counts = F.unwrap_udt("term_counts")
        linear_tfidf = F.unwrap_udt("linear")
        sublinear_tfidf = F.zip_with(
            counts["values"],
            linear_tfidf["values"],
            lambda tf, value: (1 + F.log(tf)) * (value / tf),
        )
        unnormalized = vectors.select(
            *corpus.columns,
            counts["indices"].alias("indices"),
            counts["values"].alias("tf"),
            sublinear_tfidf.alias("weights"),
        )
        norm = F.sqrt(
            F.aggregate(
                "weights", F.lit(0.0), lambda acc, weight: acc + weight * weight
            )
        )
        return (
            unnormalized.select("*", with_pushdown_barrier(norm).alias("_norm"))
            .withColumn(
                "weights",
                F.transform("weights", lambda weight: weight / F.col("_norm")),
            )
            .drop("_norm")
        )

    def with_weights_in_bulk(self, corpus: DataFrame) -> DataFrame:
        """Add the same ``indices`` and ``weights`` as ``with_weights``, using a vectorised Arrow UDF."""
        ngram_sizes = NGRAM_SIZES[self.kind]
        vocab_terms = self.terms["term"].tolist()
        idf = self.terms["idf"].to_numpy(float)

        @F.arrow_udf("indices array<int>, weights array<double>")
        def compute_tfidf(texts: pa.Array) -> pa.Array:
            words = pc.split_pattern(texts, " ")
            is_token = pc.greater(pc.utf8_length(words.flatten()), 1)
            tokens = words.flatten().filter(is_token)
            doc_ids = words.value_parent_indices().filter(is_token).to_numpy()
            n_features, matches = max(len(vocab_terms), 1), []
            for n in ngram_sizes:
                ngram_count = max(len(tokens) - n + 1, 0)
                shifted_tokens = (
                    tokens[start : start + ngram_count] for start in range(n)
                )
                ngrams = pc.binary_join_element_wise(
                    *shifted_tokens, pa.scalar(" ", tokens.type)
                )
                term_ids = (
                    pc.index_in(ngrams, pa.array(vocab_terms, tokens.type))
                    .fill_null(-1)
                    .to_numpy()
                )
                matches.append(
                    (doc_ids[:ngram_count] * n_features + term_ids)[
                        (term_ids >= 0) & (doc_ids[:ngram_count] == doc_ids[n - 1 :])
                    ]
                )
            flat_indices, tf = np.unique(np.concatenate(matches), return_counts=True)
            row_indices, term_indices = np.divmod(flat_indices, n_features)
            weights = (1 + np.log(tf)) * idf[term_indices]
            weights /= np.sqrt(np.bincount(row_indices, weights * weights))[row_indices]
            offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
                np.int32
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (term_indices.astype(np.int32), weights)
            ]
            return pa.StructArray.from_arrays(list_arrays, ["indices", "weights"])

        return corpus.withColumn("_vector", compute_tfidf(CLEANED)).select(
            *corpus.columns, "_vector.*"
        )

    def term_weights(self, corpus: DataFrame, *key_cols: str) -> DataFrame:
        """Return TF-IDF weights in long format, with one row per text and in-vocabulary term."""
        exploded = self.with_weights(corpus).select(
            *key_cols,
            F.inline(F.arrays_zip("indices", "tf", "weights")).alias(
                "term_index", "tf", "weight"
            ),
        )
        term_table = pa.table(
            {"term_index": range(len(self)), "term": self.terms["term"]}
        )
        term_lookup = F.broadcast(
            corpus.sparkSession.createDataFrame(
                term_table, "term_index int, term string"
            )
        )
        return exploded.join(term_lookup, "term_index").select(
            *key_cols, "term", "term_index", F.col("tf").cast("long"), "weight"
        )


def coverage(corpus: DataFrame, vocabularies: Mapping[str, Vocabulary]) -> DataFrame:
    """Compute term occurrence coverage and count the texts with no in-vocabulary terms, per vocabulary and source."""
    with_stats = corpus
    for name, vocabulary in vocabularies.items():
        in_vocab_count = F.aggregate(
            F.unwrap_udt("term_counts")["values"], F.lit(0.0), lambda acc, tf: acc + tf
        )
        stats = F.struct(
            F.lit(name).alias("vocabulary"),
            F.size("terms").alias("terms"),
            in_vocab_count.cast("long").alias("known"),
        )
        with_stats = vocabulary.with_counts(with_stats).select(
            *with_stats.columns, stats.alias(f"_{name}")
        )
    return (
        with_stats.select(
            SOURCE, F.inline(F.array(*(f"_{name}" for name in vocabularies)))
        )
        .groupBy("vocabulary", SOURCE)
        .agg(
            F.count("*").alias("n_texts"),
            F.sum("terms").alias("occurrences"),
            F.sum("known").alias("known_occurrences"),
            percent(F.sum("known"), F.sum("terms")).alias("coverage_pct"),
            F.count_if(F.col("known") == 0).alias("n_empty"),
        )
    )
