"""Predefined queries for the training-data operators. Each takes a SparkSession and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.llm.learning import is_held_out
from wryscope.llm.line_quality import fit_line_field
from wryscope.llm.mixing import (
    round_robin_weights,
    compute_sampling_rates,
    with_copy_counts,
    word_count,
)
from wryscope.llm.near_duplicates import find_near_duplicate_groups
from wryscope.llm.odd_sketch import OddSketcher
from wryscope.llm.packing import tokenize_and_chunk, pack_chunks
from wryscope.llm.pii import detect_pii, fit_pii_crf
from wryscope.llm.pii_patterns import PATTERN_KINDS
from wryscope.llm.quality_rules import assess_quality
from wryscope.llm.tokens import resolve_tokenizer_path
from wryscope.llm.top_k import quantize_embedding, find_top_k_inner_products
from wryscope.llm.toxicity import fit_toxicity
from wryscope.sources.files import require_input
from wryscope.sources.tables import get_table_location

SOURCE_WEIGHTS = round_robin_weights((1, 2, 3))
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table, including any extra columns."""
    return spark.read.parquet(
        require_input(spark, get_table_location(folder, name), f"the table {name}")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of 0.85 or more."""
    return find_near_duplicate_groups(
        _read_texts(spark, folder), OddSketcher(shingle_words=3, threshold=0.85)
    )


def compression_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression metrics and pass/fail result under the default quality rules."""
    return assess_quality(_read_texts(spark, folder)).drop("text")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, quantizing vectors to steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize_embedding("embedding", 256).alias("vector")
    )
    return find_top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score documents with the line quality model, trained without held-out labels. Scores >= 0.3 count as good."""
    texts = _read_texts(spark, folder)
    return _select_predictions(
        fit_line_field(texts, _read_training_labels(spark, folder)).score(texts), 0.3
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without held-out labels."""
    texts = _read_texts(spark, folder)
    return _select_predictions(
        fit_toxicity(texts, _read_training_labels(spark, folder)).score(texts), 0.5
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the pattern-validated spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    texts = _read_texts(spark, folder)
    validated_spans = F.filter("spans", lambda span: span.checked)
    return detect_pii(texts, fit_pii_crf(texts)).select(
        "doc_id",
        *map(count_validated, PATTERN_KINDS),
        F.sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "source"
    )
    mix_plan = with_copy_counts(
        documents.withColumn("size", word_count()),
        compute_sampling_rates(documents, SOURCE_WEIGHTS),
    )
    n_sampled_words = F.col("size") * F.col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in packed 4,096-token sequences, with a checksum replacing its token ids."""
    chunks = tokenize_and_chunk(
        _read_texts(spark, folder),
        resolve_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
